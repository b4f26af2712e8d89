"""Time-ordered window operations that avoid sorting all of a key's rows in one task.

Each key's rows are split into time buckets of ``TIME_BUCKET_DURATION``, and skewed buckets (bursts)
are split further. Windows run within each bucket, and only summary rows cross bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import time_bucket_micros
from callsift.operators.lookup import salt_count

TIME_BUCKET_DURATION = timedelta(minutes=1)
# Sampled rows needed to treat a bucket as a burst; corresponds to about one task's share of rows.
_BURST_SAMPLES = 4


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak_col: str,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    total_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns over each key's rows, ordered by ``ts`` and then ``tiebreak_col``.

    ``previous`` and ``following`` give the nearest non-null value before and after the row, and
    ``total_before`` the sum over all earlier rows; each is null if there is no such row.

    The same windows run twice: over one summary row per bucket to compute each bucket's carry-over
    values, and then within each bucket, seeded with that carry-over row. ``df`` is read three
    times, so it should be materialized or come directly from a shuffle.
    """
    previous, following, total_before = (
        previous or {},
        following or {},
        total_before or {},
    )
    input_cols = {**previous, **following, **total_before}

    def apply_windows(
        rows: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        preceding_window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = preceding_window.orderBy(*map(F.asc_nulls_first, order_cols))
        desc_window = preceding_window.orderBy(*map(F.desc_nulls_first, order_cols))
        return rows.withColumns(
            {name: F.last(name, ignorenulls=True).over(asc_window) for name in previous}
            | {name: F.sum(name).over(asc_window) for name in total_before}
            | {
                name: F.last(name, ignorenulls=True).over(desc_window)
                for name in following
            }
        )

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("ts", tiebreak_col))

    bucketed = _with_time_bucket(df, keys, tiebreak_col).withColumns(input_cols)
    bucket_summaries = bucketed.groupBy(*keys, "_piece").agg(
        *[F.max_by(name, sort_key_if_not_null(name)).alias(name) for name in previous],
        *[F.min_by(name, sort_key_if_not_null(name)).alias(name) for name in following],
        *[F.sum(name).alias(name) for name in total_before],
    )
    carry_over = apply_windows(bucket_summaries, keys, ["_piece"]).dropna(
        "all", subset=list(input_cols)
    )
    seeded = bucketed.unionByName(carry_over, allowMissingColumns=True)
    windowed = apply_windows(seeded, [*keys, "_piece"], ["ts", tiebreak_col])
    return windowed.filter(F.col("ts").isNotNull()).drop("_piece")


def match_first_answer(
    df: DataFrame,
    keys: Sequence[str],
    is_answer: Column,
    answer_id_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return the non-answer rows, each with ``answer``: the first answer 0 to ``tolerance`` later.

    ``answer`` is a struct of ``ts`` and ``id``, or null; ties go to the lowest ``answer_id_col``.
    This forward as-of match uses a single ``scan_in_order`` instead of a self-join.
    """
    ts, answer = F.col("ts"), F.col("answer")
    candidate = F.when(is_answer, F.struct(ts, F.col(answer_id_col).alias("id")))
    # Sort answers last within a timestamp, so that rows with the same timestamp can match them.
    ranked = df.withColumn(
        "_rank", F.struct(is_answer.alias("is_answer"), answer_id_col)
    )
    return (
        scan_in_order(ranked, keys, "_rank", following={"answer": candidate})
        .filter(~is_answer)
        .withColumn("answer", F.when(answer["ts"] - ts <= F.lit(tolerance), answer))
        .drop("_rank")
    )


def _with_time_bucket(
    df: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add ``_piece``, a time-ordered bucket id: bucket start plus split points up to this row.

    Split points are the rows of a small sample that fall in a burst; usually there are none.
    """
    bucket_start = time_bucket_micros(F.col("ts"), TIME_BUCKET_DURATION)
    sort_key = F.struct("ts", tiebreak_col)
    split_points = (
        df.orderBy(F.xxhash64(*keys, sort_key), sort_key)
        .limit(salt_count(df))
        .groupBy(*keys, bucket_start)
        .agg(F.collect_list(sort_key).alias("sampled"))
        .filter(F.size("sampled") >= _BURST_SAMPLES)
        .agg(F.flatten(F.collect_list("sampled")))
    )
    split_offset = F.size(
        F.filter("_piece", lambda split_point: split_point <= sort_key)
    )
    return df.withColumn("_piece", split_points.scalar()).withColumn(
        "_piece", bucket_start + split_offset
    )
