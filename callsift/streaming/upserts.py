"""Upsert streaming change events into the table of current application objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsift.operators.bodies import is_decoded
from callsift.operators.copies import deduplicate_invocations
from callsift.operators.objects import decode_triggers
from callsift.plans.triggers.objects import merge_changes, read_objects
from callsift.sources import schemas
from callsift.sources.tables import run_concurrently, write_table
from callsift.streaming import runtime, sinks
from callsift.streaming.replay import replay
from callsift.streaming.runtime import StreamSettings


def start_object_upserts(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that merges calls into ``objects`` and writes undecodable ones to ``rejected``.

    The merge is idempotent and order-independent, so the stream is stateless: a late change never
    overwrites a newer value or restores an object that was deleted later.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rejected = deduplicate_invocations(
            batch.filter(~is_decoded()), "client_error", "error_detail"
        )

        def write_rejected(table_path: sinks.TablePathResolver) -> None:
            write_table(rejected, table_path("rejected"))

        run_concurrently(
            batch.sparkSession,
            lambda: merge_changes(
                batch, f"{settings.output}/objects", settings.retention
            ),
            lambda: sinks.write_batch(
                spark, settings, batch_id, ["rejected"], write_rejected
            ),
        )

    triggers = decode_triggers(
        runtime.read_source_stream(spark, settings, schemas.INVOCATIONS)
    )
    return runtime.for_each_batch(
        triggers.drop("body", "payload_json"), settings, process_batch
    )


def read_object_upserts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current objects, as of the calls processed by ``start_object_upserts``."""
    return read_objects(spark, f"{output}/objects")


def read_rejected_calls(spark: SparkSession, output: str) -> DataFrame:
    """Read the distinct calls that ``start_object_upserts`` could not decode, with their errors."""
    schema = "invocation_id bigint, client_error string, error_detail string"
    return sinks.read_table(spark, output, "rejected", schema).distinct()


def stream_object_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded calls through ``start_object_upserts`` and return the objects."""
    return read_object_upserts(
        spark, replay(spark, data_dir, "invocations", start_object_upserts)
    )
