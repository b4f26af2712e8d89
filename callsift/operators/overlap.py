"""Compute the peak concurrency of each key's time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import floor_to, from_epoch_micros, to_micros
from callsift.operators.ordered import TIME_BUCKET_DURATION


def compute_peak_overlap(
    df: DataFrame, keys: Sequence[str], start_us: Column, end_us: Column
) -> DataFrame:
    """Run a sweep line over each key's half-open intervals ``[start, end)``, where end > start.

    Returns the keys with ``intervals``, ``peak`` (the maximum number of concurrent intervals),
    ``peak_ts`` (when the peak is first reached) and ``busy_us`` (the time with any interval open).

    Each time bucket is swept independently, starting from a count of zero. Only the bucket
    summaries are combined, each offset by the intervals that earlier buckets leave open. The true
    count is never negative, so a bucket can be idle only while it is at its own minimum.
    """
    event_time, level = F.col("at"), F.col("level")
    endpoints = F.array(
        F.struct(start_us.alias("at"), F.lit(1).alias("step")),
        F.struct(end_us.alias("at"), F.lit(-1).alias("step")),
    )
    bucket_window = Window.partitionBy(*keys, "piece").orderBy("at")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_summaries = (
        df.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("opened"))
        .withColumn("piece", floor_to(event_time, to_micros(TIME_BUCKET_DURATION)))
        .withColumns(
            {
                "level": F.sum("step").over(bucket_window),
                "lasts": F.lead(event_time).over(bucket_window) - event_time,
            }
        )
        .withColumns(
            {
                "top": F.max(level).over(full_bucket_window),
                "low": F.min(level).over(full_bucket_window),
            }
        )
        .groupBy(*keys, "piece", "top", "low")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("step").alias("net"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.min(F.when(level == F.col("top"), event_time)).alias("top_at"),
            F.sum(F.when(level == F.col("low"), F.col("lasts"))).alias("time_at_low"),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("piece")
    open_after = F.sum("net").over(key_window)
    open_before = open_after - F.col("net")
    idle_within_us = F.when(open_before + F.col("low") == 0, F.col("time_at_low"))
    busy_after_us = F.when(
        open_after > 0, F.lead("first_at").over(key_window) - F.col("last_at")
    )
    peak_sort_key = F.struct(-F.col("top"), "top_at")
    span_us = F.col("last_at") - F.col("first_at")
    return (
        bucket_summaries.withColumns(
            {
                "top": open_before + F.col("top"),
                "busy": span_us
                - F.zeroifnull(idle_within_us)
                + F.zeroifnull(busy_after_us),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("opened").alias("intervals"),
            F.max("top").alias("peak"),
            from_epoch_micros(F.min_by("top_at", peak_sort_key)).alias("peak_ts"),
            F.sum("busy").alias("busy_us"),
        )
    )
