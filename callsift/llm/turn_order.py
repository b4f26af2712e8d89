"""Compute turn numbers and running totals, splitting long conversations across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.totals import (
    AggregateSpec,
    partial_aggregates,
    window_aggregates,
)
from callsift.sources.scratch import Materializer


def with_depth(df: DataFrame, order: Sequence[str], store: Materializer) -> DataFrame:
    """Add ``depth``, the 1-based row number within each ``conv_id``. ``order`` must have no ties."""
    range_partitioned = df.repartitionByRange("conv_id", *order)
    partitioned_df = store(
        range_partitioned.withColumn("piece", F.spark_partition_id())
    )
    return with_running_totals(partitioned_df, order, depth=(F.sum, F.lit(1))).drop(
        "piece"
    )


def with_running_totals(
    partitioned_df: DataFrame, order: Sequence[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Add running totals per conversation, scanning each partition (``piece``) separately.

    The totals of all preceding partitions are prepended to each partition as a carry-over row.
    """
    conversation_window = Window.partitionBy("conv_id").orderBy("piece")
    carry_over = (
        partitioned_df.groupBy("conv_id", "piece")
        .agg(*partial_aggregates(aggregates))
        .withColumns(
            window_aggregates(
                aggregates,
                conversation_window.rowsBetween(Window.unboundedPreceding, -1),
            )
        )
        .dropna("all", subset=list(aggregates))
    )
    values_df = partitioned_df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    partition_window = Window.partitionBy("conv_id", "piece").orderBy("is_own", *order)
    return (
        values_df.withColumn("is_own", F.lit(True))
        .unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            window_aggregates(
                aggregates, partition_window.rowsBetween(Window.unboundedPreceding, 0)
            )
        )
        .filter("is_own")
        .drop("is_own")
    )
