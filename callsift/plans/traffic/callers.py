"""Traffic patterns per peer IP. Requests without a peer IP are excluded; duplicates count once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import epoch_micros, to_micros, micros_between
from callsift.operators.copies import deduplicate_requests
from callsift.operators.overlap import compute_peak_overlap
from callsift.operators.router import has_outcome, process_requests
from callsift.operators.routes import HEALTH_PREFIX
from callsift.operators.sessions import sessionize, aggregate_slot_spans
from callsift.sources.tables import load


def peer_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize requests by peer IP across all functions, splitting on inactivity over ``gap``.

    ``recovered`` is true if a request was handled after an unauthorized one in the same session.
    """
    requests = deduplicate_requests(
        process_requests(_load_requests_with_peer_ip(spark, data_dir)),
        "ts",
        "peer_ip",
        "path",
        "outcome",
    )
    sort_key = F.struct("ts", "request_id")
    is_unauthorized = has_outcome("unauthorized")
    is_handled = has_outcome("handled")
    aggregations = {
        "requests": (F.sum, F.lit(1)),
        "unauthorized": (F.sum, is_unauthorized.cast("int")),
        "handled": (F.sum, is_handled.cast("int")),
        "first": (F.min, F.struct("ts", "request_id", "path")),
        "last": (F.max, F.struct("ts", "request_id", "outcome")),
        "first_refused": (F.min, F.when(is_unauthorized, sort_key)),
        "last_handled": (F.max, F.when(is_handled, sort_key)),
    }
    return sessionize(requests, ["peer_ip"], gap, aggregations).select(
        "peer_ip",
        "start_ts",
        "end_ts",
        "requests",
        F.col("first.path").alias("entry_path"),
        "unauthorized",
        "handled",
        F.col("last.outcome").alias("last_outcome"),
        (F.col("first_refused") < F.col("last_handled"))
        .eqNullSafe(True)
        .alias("recovered"),
    )


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer IP's busiest sliding minute and its end time, for tuning rate limits.

    Each request is treated as a 60-second interval starting at its timestamp, so the peak rate is
    the maximum number of overlapping intervals.
    """
    requests = deduplicate_requests(
        _load_requests_with_peer_ip(spark, data_dir), "ts", "peer_ip"
    )
    start_us = epoch_micros(F.col("ts"))
    return compute_peak_overlap(
        requests, ["peer_ip"], start_us, start_us + to_micros(timedelta(minutes=1))
    ).select(
        "peer_ip",
        F.col("intervals").alias("requests"),
        F.col("peak").alias("peak_per_minute"),
        "peak_ts",
    )


def health_probe_gaps(
    spark: SparkSession,
    data_dir: str,
    longer_than: timedelta = timedelta(seconds=30),
    at_most: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find gaps between consecutive health probes for each function and peer IP.

    Gaps longer than ``at_most`` are treated as shutdowns and excluded. No reportable gap fits in a
    time slot of size ``longer_than``, so only the first and last probe of each slot need sorting.
    """
    prober_keys = ["function_name", "peer_ip"]
    candidates = _load_requests_with_peer_ip(spark, data_dir).filter(
        F.col("path").startswith(HEALTH_PREFIX)
    )
    probes = process_requests(candidates).filter(has_outcome("health"))
    prev_probe_ts = F.lag("end_ts").over(
        Window.partitionBy(*prober_keys).orderBy("start_ts")
    )
    return (
        aggregate_slot_spans(probes, prober_keys, longer_than, {})
        .select(
            *prober_keys,
            prev_probe_ts.alias("gap_start"),
            F.col("start_ts").alias("gap_end"),
        )
        .withColumn("gap_us", micros_between(F.col("gap_start"), F.col("gap_end")))
        .filter(F.col("gap_us").between(to_micros(longer_than) + 1, to_micros(at_most)))
    )


def _load_requests_with_peer_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "requests").filter(F.col("peer_ip").isNotNull())
