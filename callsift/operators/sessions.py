"""Sessionize each key's events by inactivity gap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import time_bucket_micros
from callsift.functions.totals import (
    AggregateSpec,
    partial_aggregates,
    merge_aggregates,
)


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Return one row per session: the keys, ``start_ts``, ``end_ts`` and the aggregated measures.

    An event more than ``gap`` after the previous one starts a new session. Events are
    pre-aggregated per time bucket before sorting, so even a hot key contributes only one row per
    ``gap`` of elapsed time to its window.
    """
    return merge_spans(
        aggregate_slot_spans(events, keys, gap, measures), keys, gap, measures
    )


def aggregate_slot_spans(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Aggregate events per time bucket of length ``gap``; a bucket's events share one session."""
    time_bucket = time_bucket_micros(F.col("ts"), gap).alias("_slot")
    return (
        events.groupBy(*keys, time_bucket)
        .agg(*partial_aggregates(_add_span_measures(measures)))
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta | Column,
    measures: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Merge a key's spans (time buckets or earlier sessions) that overlap or lie within ``gap``."""
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        F.col("start_ts") - max_previous_end > F.lit(gap)
    )
    return (
        spans.withColumn("_opened_at", F.when(is_session_start, F.col("start_ts")))
        .withColumn("_session", F.max("_opened_at").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*merge_aggregates(_add_span_measures(measures)))
        .drop("_session")
    )


def _add_span_measures(
    measures: Mapping[str, AggregateSpec],
) -> dict[str, AggregateSpec]:
    return {
        "start_ts": (F.min, F.col("ts")),
        "end_ts": (F.max, F.col("ts")),
        **measures,
    }
