"""Alert on peer IPs with repeated authentication failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.functions.times import floor_time
from callsift.operators.lookup import broadcast_if_small
from callsift.operators.router import has_outcome, process_requests
from callsift.sources import schemas
from callsift.sources.folded_table import MergeOnReadTable
from callsift.sources.ledger import Ledger, collect_nearby_hours, with_hour
from callsift.streaming import runtime
from callsift.streaming.replay import replay
from callsift.streaming.runtime import StreamSettings

# Interval between sliding window starts. Each window spans two intervals.
SLIDE_DURATION = timedelta(minutes=5)

_ALERT_KEY = ["peer_ip", "window_start"]
_ALERTS_SCHEMA = (
    "peer_ip string, window_start timestamp_ntz, failures bigint, function_count bigint, "
    "reasons bigint"
)


def start_auth_failure_alerts(
    spark: SparkSession, settings: StreamSettings, threshold: int = 5
) -> StreamingQuery:
    """Alert on IPs with at least ``threshold`` distinct unauthorized requests in a window.

    An alert is written to ``alerts`` by the batch that reaches the threshold and is updated by
    further failures, however late they arrive. Failures are recorded in ``auth_failures`` and each
    batch recomputes the windows it affects, so duplicates and batch retries do not change counts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = Ledger(
            batch_df.sparkSession, f"{settings.output}/auth_failures", batch_df.schema
        )
        ledger.append(batch_df, batch_id)
        affected_keys = broadcast_if_small(
            _assign_sliding_windows(batch_df).select(_ALERT_KEY).distinct()
        )
        alerts = (
            _assign_sliding_windows(
                ledger.during(collect_nearby_hours(batch_df, SLIDE_DURATION))
            )
            .join(affected_keys, _ALERT_KEY, "left_semi")
            .distinct()
            .groupBy(*_ALERT_KEY)
            .agg(
                F.count("*").alias("failures"),
                F.count_distinct("function_name").alias("function_count"),
                F.count_distinct("auth_error").alias("reasons"),
            )
            .filter(F.col("failures") >= threshold)
        )
        _alerts_table(batch_df.sparkSession, settings.output).append(
            alerts, batch_id, settings.retention
        )

    requests = runtime.read_source_stream(spark, settings, schemas.REQUESTS).dropna(
        subset=["peer_ip"]
    )
    failures = (
        process_requests(requests)
        .filter(has_outcome("unauthorized"))
        .select("request_id", "ts", "peer_ip", "function_name", "auth_error")
        .transform(with_hour, F.col("ts"))
    )
    return runtime.for_each_batch(failures, settings, process_batch)


def read_auth_failure_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by ``start_auth_failure_alerts``."""
    return _alerts_table(spark, output).read()


def stream_auth_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests through ``start_auth_failure_alerts`` and return the alerts."""
    output = replay(spark, data_dir, "requests", start_auth_failure_alerts)
    return read_auth_failure_alerts(spark, output)


def _assign_sliding_windows(failures: DataFrame) -> DataFrame:
    latest_start = floor_time(F.col("ts"), SLIDE_DURATION)
    return failures.withColumn(
        "window_start",
        F.explode(F.array(latest_start - F.lit(SLIDE_DURATION), latest_start)),
    )


def _alerts_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    def get_latest_counts(alerts: DataFrame) -> DataFrame:
        """Return the maximum counts per alert, which are the latest as counts never decrease."""
        counts = (F.max(name).alias(name) for name in alerts.drop(*_ALERT_KEY).columns)
        return alerts.groupBy(*_ALERT_KEY).agg(*counts)

    return MergeOnReadTable(
        spark, f"{output}/alerts", _ALERTS_SCHEMA, get_latest_counts
    )
