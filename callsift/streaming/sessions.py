"""Incrementally sessionize requests by the token's subject claim."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.functions.times import to_micros
from callsift.functions.totals import AggregateSpec
from callsift.operators.bearer import with_subject
from callsift.operators.router import has_outcome, process_requests
from callsift.operators.sessions import merge_spans, sessionize
from callsift.sources import schemas
from callsift.sources.folded_table import MergeOnReadTable
from callsift.streaming import runtime
from callsift.streaming.copies import for_each_deduplicated_batch
from callsift.streaming.replay import replay
from callsift.streaming.runtime import StreamSettings

SESSION_GAP = timedelta(minutes=30)

_SESSIONS_SCHEMA = (
    "sub string, gap_us bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, requests bigint, "
    "handled bigint"
)


def start_subject_sessions(
    spark: SparkSession, settings: StreamSettings, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Start a query that maintains ``sessions`` per subject, split on inactivity over ``gap``.

    Each batch writes sessions for its own requests only, and sessions within ``gap`` of each other
    are merged on read. A late request therefore extends a session or merges two at no extra cost.
    Spark's session windows cannot do this: they emit a session only after the watermark has passed
    it, and drop data that arrives later.
    """
    processed_requests = process_requests(
        runtime.read_source_stream(spark, settings, schemas.REQUESTS), every_token=True
    )
    requests = with_subject(processed_requests).select(
        "request_id", "ts", "sub", has_outcome("handled").alias("handled")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sessions = sessionize(batch, ["sub"], gap, _session_aggregations())
        sessions = sessions.withColumn("gap_us", F.lit(to_micros(gap)).cast("bigint"))
        _sessions_table(batch.sparkSession, settings.output).append(
            sessions, batch_id, settings.retention
        )

    return for_each_deduplicated_batch(
        requests, settings, ["request_id"], "ts", process_batch
    )


def read_subject_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions written by ``start_subject_sessions``."""
    return _sessions_table(spark, output).read().drop("gap_us")


def stream_subject_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests through ``start_subject_sessions`` and return the sessions."""
    return read_subject_sessions(
        spark, replay(spark, data_dir, "requests", start_subject_sessions)
    )


def _session_aggregations() -> dict[str, AggregateSpec]:
    return {
        "requests": (F.sum, F.lit(1)),
        "handled": (F.sum, F.col("handled").cast("int")),
    }


def _sessions_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the sessions table. Each row stores its gap, so readers need not supply it."""

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        gap = F.col("gap_us") * F.lit(timedelta(microseconds=1))
        return merge_spans(sessions, ["sub", "gap_us"], gap, _session_aggregations())

    return MergeOnReadTable(
        spark, f"{output}/sessions", _SESSIONS_SCHEMA, merge_sessions
    )
