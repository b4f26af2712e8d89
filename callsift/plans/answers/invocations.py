"""Acknowledge or reject direct JSON calls, and store the responses and the function log."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.json_values import JsonField
from callsift.operators import bodies, call_logs, envelopes, handlers
from callsift.operators.handlers import Handler
from callsift.operators.objects import TRIGGER_FIELDS
from callsift.plans.answers.sample_handlers import check_change
from callsift.sources import schemas
from callsift.sources.responses import write_responses
from callsift.sources.scratch import new_scratch_path
from callsift.sources.tables import (
    load,
    read_table,
    table_path,
    run_concurrently,
    write_table,
)

RESPONSE_COLUMNS = (
    "invocation_id",
    "ts",
    "outcome",
    "status_code",
    "content_type",
    "response_body",
)
DEFAULT_FIELDS = {
    name: TRIGGER_FIELDS[name]
    for name in ("table_slug", "phase", "action", "user_id", "object_ids", "amount")
}


def answer_calls(
    calls: DataFrame,
    handler: Handler | None = None,
    context: Any = None,
    debug: bool = False,
    fields: Mapping[str, JsonField] = DEFAULT_FIELDS,
) -> DataFrame:
    """Add each call's response envelope. ``handler`` receives ``fields`` and may override it."""
    if handler is None:
        return envelopes.process_invocations(calls)
    processed = envelopes.process_invocations(calls, fields)
    return handlers.apply_invocation_handler(
        processed, handler, context, debug, list(fields)
    )


def write_responses_and_log(
    answered: DataFrame,
    responses: str,
    log_path: str,
    log_errors: bool,
    format: str = "parquet",
) -> DataFrame:
    """Write processed calls to ``responses`` and ``log_path``, and return the stored responses.

    The log combines records from ``function_log`` and the handler, with tokens redacted.
    Handler records are read from the stored responses, so the handler runs only once per call.
    """
    records = call_logs.redact_log_tokens(
        call_logs.function_log(answered, errors=log_errors)
    )
    if "handler_log" not in answered.columns:
        return run_concurrently(
            answered.sparkSession,
            lambda: write_responses(answered, responses, format),
            lambda: write_table(records, log_path, format),
        )[0]
    stored = write_responses(answered, responses, format)
    handler_records = call_logs.extract_handler_records(stored).drop("ts")
    write_table(
        records.unionByName(handler_records, allowMissingColumns=True), log_path, format
    )
    return stored


def answer_invocations(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    handler: Handler | None = None,
    context: Any = None,
    debug: bool = False,
    fields: Mapping[str, JsonField] = DEFAULT_FIELDS,
    log_errors: bool = False,
    source_format: str = "parquet",
    output_format: str = "parquet",
) -> DataFrame:
    """Process the invocations at ``source`` and return the stored responses.

    Writes ``responses`` (partitioned by status code) and ``function_log`` under ``output``. A rerun
    overwrites both. Each is written in a separate pass with no shuffle: the log contains every
    payload, so a shared cache would be as large as the input.
    """
    if handler is not None:
        handlers.validate_handlers(handler)
    calls = read_table(spark, source, schemas.INVOCATIONS, source_format)
    processed = answer_calls(calls, handler, context, debug, fields)
    paths = f"{output}/responses", f"{output}/function_log"
    return write_responses_and_log(processed, *paths, log_errors, output_format)


def process_invocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the ``done`` or ``error`` envelope for every recorded call."""
    source = table_path(data_dir, "invocations")
    stored = answer_invocations(
        spark, source, output or new_scratch_path(spark, "invocations")
    )
    return stored.select(*RESPONSE_COLUMNS)


def process_invocations_with_handler(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    handler: Handler = check_change,
) -> DataFrame:
    """Apply a trigger handler and return each call's stored response and last handler log entry."""
    source = table_path(data_dir, "invocations")
    output = output or new_scratch_path(spark, "invocations")
    last_log = F.try_element_at("handler_log", F.lit(-1))
    return answer_invocations(spark, source, output, handler=handler).select(
        *RESPONSE_COLUMNS,
        last_log["level"].alias("log_level"),
        last_log["message"].alias("log_message"),
    )


def decode_bodies(
    spark: SparkSession, data_dir: str, fields: Mapping[str, JsonField] = DEFAULT_FIELDS
) -> DataFrame:
    """Extract ``fields`` from each call's body as typed columns, or report why it was rejected."""
    decoded = bodies.decode_bodies(load(spark, data_dir, "invocations"), fields)
    return decoded.select("invocation_id", "client_error", "error_detail", *fields)


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response envelope for every call without writing any output."""
    decoded = bodies.decode_bodies(load(spark, data_dir, "invocations"))
    return envelopes.build_responses(decoded).select(
        "invocation_id", "status_code", "content_type", "response_body"
    )


def function_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the function log with error logging enabled, giving one record per call."""
    decoded = bodies.decode_bodies(load(spark, data_dir, "invocations"))
    return call_logs.function_log(decoded, errors=True)
