"""Streaming count aggregations for dashboards.

Counts accumulate in a small merge-on-read table, so the latest windows are visible immediately
and late-arriving rows are still added to the correct window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.functions.text import byte_length
from callsift.functions.times import floor_time
from callsift.operators.crashes import crash_cause
from callsift.operators.log_lines import with_access_entry, with_record
from callsift.operators.router import process_requests
from callsift.sources import schemas
from callsift.sources.folded_table import MergeOnReadTable
from callsift.sources.tables import run_concurrently, write_table
from callsift.streaming import runtime, sinks
from callsift.streaming.copies import for_each_deduplicated_batch
from callsift.streaming.replay import replay
from callsift.streaming.runtime import StreamSettings

WINDOW_DURATION = timedelta(minutes=5)
LATE_THRESHOLD = timedelta(hours=1)

_OUTCOME_WINDOWS_SCHEMA = (
    "window_start timestamp_ntz, function_name string, outcome string, "
    "requests bigint, body_bytes bigint"
)
_LOG_COUNTS_SCHEMA = (
    "function_name string, hour_start timestamp_ntz, line_count bigint, requests bigint, "
    "server_errors bigint, error_records bigint, crashes bigint"
)


def start_outcome_windows(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that totals distinct requests and body bytes per window, function and outcome.

    Results go to ``outcome_windows``. A request stored more than ``LATE_THRESHOLD`` after its event
    time is not counted; its ID is written to ``too_late``. Lateness depends only on the row itself,
    so batch boundaries do not affect it.
    """
    ts, is_late = F.col("ts"), F.col("too_late")
    requests = process_requests(
        runtime.read_source_stream(spark, settings, schemas.REQUESTS)
    ).select(
        "request_id",
        "stored_at",
        "function_name",
        "outcome",
        floor_time(ts, WINDOW_DURATION).alias("window_start"),
        byte_length(F.col("body")).alias("body_bytes"),
        (F.col("stored_at") - ts > F.lit(LATE_THRESHOLD)).alias("too_late"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = _outcome_windows_table(batch.sparkSession, settings.output)
        counts = _aggregate_by_window(
            batch.filter(~is_late).withColumn("requests", F.lit(1))
        )

        def write_late_ids(table_path: sinks.TablePathResolver) -> None:
            write_table(
                batch.filter(is_late).select("request_id"), table_path("too_late")
            )

        run_concurrently(
            batch.sparkSession,
            lambda: table.append(counts, batch_id, settings.retention),
            lambda: sinks.write_batch(
                spark, settings, batch_id, ["too_late"], write_late_ids
            ),
        )

    return for_each_deduplicated_batch(
        requests, settings, ["request_id"], "stored_at", process_batch
    )


def read_outcome_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written by ``start_outcome_windows``."""
    return _outcome_windows_table(spark, output).read().drop("day")


def read_late_request_ids(spark: SparkSession, output: str) -> DataFrame:
    """Read the IDs of the requests that ``start_outcome_windows`` excluded as late."""
    return sinks.read_table(spark, output, "too_late", "request_id bigint")


def stream_outcome_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests through ``start_outcome_windows`` and return the counts."""
    return read_outcome_windows(
        spark, replay(spark, data_dir, "requests", start_outcome_windows)
    )


def start_log_error_counts(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that counts distinct log lines and errors per function and hour.

    ``log_counts`` holds the counts of all lines, access log lines, server errors among those,
    error records and crashes.
    """
    ts = F.col("ts")
    flags = {
        "requests": F.col("access").isNotNull(),
        "server_errors": F.col("access.status_code") >= 500,
        "error_records": F.col("level") == "error",
        "crashes": crash_cause().isNotNull(),
    }
    parsed = with_record(
        with_access_entry(
            runtime.read_source_stream(spark, settings, schemas.LOG_LINES)
        )
    )
    lines = parsed.select(
        "instance_id",
        "line_no",
        ts,
        "function_name",
        *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "hour_start": floor_time(ts, timedelta(hours=1)),
            "line_count": F.lit(1),
        }
        counts = _aggregate_by_hour(batch.withColumns(derived_columns))
        _log_counts_table(batch.sparkSession, settings.output).append(
            counts, batch_id, settings.retention
        )

    return for_each_deduplicated_batch(
        lines, settings, ["instance_id", "line_no"], "ts", process_batch
    )


def read_log_error_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written by ``start_log_error_counts``."""
    return _log_counts_table(spark, output).read().drop("day")


def stream_log_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded log lines through ``start_log_error_counts`` and return the counts."""
    output = replay(spark, data_dir, "log_lines", start_log_error_counts, arrival="ts")
    return read_log_error_counts(spark, output)


def _outcome_windows_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{output}/outcome_windows",
        _OUTCOME_WINDOWS_SCHEMA,
        _aggregate_by_window,
    )


def _log_counts_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{output}/log_counts", _LOG_COUNTS_SCHEMA, _aggregate_by_hour
    )


def _aggregate_by_window(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("requests", "body_bytes"))
    return counts.groupBy("window_start", "function_name", "outcome").agg(*sums)


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    count_columns = (
        "line_count",
        "requests",
        "server_errors",
        "error_records",
        "crashes",
    )
    sums = (F.sum(F.col(name).cast("bigint")).alias(name) for name in count_columns)
    return counts.groupBy("function_name", "hour_start").agg(*sums)
