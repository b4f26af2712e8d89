"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.totals import AggregateSpec, merge_aggregates, window_aggregates
from callsift.operators.lookup import lookup
from callsift.sources.scratch import checkpointed


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the percentiles of integer column ``value``.

    Uses the nearest-rank method: percentile p is the smallest value greater than or equal to at
    least p percent of the group's non-null values; it is null if there are none.

    Spark's built-in exact percentile holds all values of a group in one task's memory. Here a
    histogram locates the bins that contain the target ranks, and only those bins are sorted. Values
    are binned by square root, so the bins per group and the distinct values per bin are both on the
    order of the square root of the maximum value, regardless of the row count.
    """
    value_col = F.col(value)
    value_count = F.col("_found")
    aggregate_inputs = {name: column for name, (_, column) in aggregates.items()}
    bin_id = F.floor(F.signum(value_col) * F.sqrt(F.abs(value_col.cast("double"))))
    indexed = df.withColumns(
        {**aggregate_inputs, "_row": F.monotonically_increasing_id()}
    )
    projected = checkpointed(indexed.select(*keys, value, *aggregates, "_row"))
    binned = projected.withColumn("_bin", bin_id)

    group_window = Window.partitionBy(*keys)
    count_before = F.col("_before")
    group_size = F.col("_size")
    contains_target_rank = F.exists(
        F.lit(list(percentiles.values())),
        lambda percent: (percent * group_size).between(
            count_before * 100 + 1, (count_before + value_count) * 100
        ),
    )
    target_bins = checkpointed(
        binned.groupBy(*keys, "_bin")
        .agg(F.count(value).alias("_found"), *merge_aggregates(aggregates))
        .withColumns(
            {
                "_before": F.sum(value_count).over(group_window.orderBy("_bin"))
                - value_count,
                "_size": F.sum(value_count).over(group_window),
                **window_aggregates(aggregates, group_window),
            }
        )
        .filter(contains_target_rank | (group_size == 0))
        .drop("_found")
    )

    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value)
    return (
        lookup(
            binned.drop(*aggregates), target_bins, [*keys, "_bin"], ["_row"], "inner"
        )
        .groupBy(*target_bins.columns, value)
        .agg(F.count(value).alias("_found"))
        .withColumn("_rank", count_before + F.sum(value_count).over(bin_window))
        .groupBy(*keys, *aggregates)
        .agg(
            *[
                F.min(
                    F.when(F.col("_rank") * 100 >= percent * group_size, value_col)
                ).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
