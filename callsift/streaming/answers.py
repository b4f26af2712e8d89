"""Stateless, shuffle-free streaming jobs that generate responses to requests and direct calls."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.functions.json_values import JsonField
from callsift.operators.call_logs import split_handler_logs
from callsift.operators.cors import DEFAULT_POLICY, CorsPolicy
from callsift.operators.deployments import with_deployment
from callsift.operators.handlers import Handler, apply_handler, validate_handlers
from callsift.operators.lookup import with_key_totals
from callsift.operators.router import process_requests
from callsift.operators.routes import DEFAULT_ROUTES, Route
from callsift.plans.answers.invocations import (
    DEFAULT_FIELDS,
    answer_calls,
    write_responses_and_log,
)
from callsift.plans.answers.requests import body_summary
from callsift.plans.answers.sample_handlers import ROUTE_HANDLERS
from callsift.sources import schemas
from callsift.sources.responses import write_responses
from callsift.sources.tables import load, write_table
from callsift.streaming import runtime, sinks
from callsift.streaming.replay import replay
from callsift.streaming.runtime import StreamSettings

_RESPONSE_SCHEMA = "ts timestamp_ntz, outcome string, status_code int, content_type string, response_body string"


def start_requests(
    spark: SparkSession,
    settings: StreamSettings,
    routes: Sequence[Route] | DataFrame = DEFAULT_ROUTES,
    policy: CorsPolicy | DataFrame = DEFAULT_POLICY,
    handler: Handler | Mapping[str, Handler] | None = None,
    context: Any = None,
    debug: bool = False,
    deployments: DataFrame | None = None,
) -> StreamingQuery:
    """Append one response per incoming request to ``responses``, partitioned by status code.

    Requests are not deduplicated, and late ones are processed normally. Handler logs are written
    to ``handler_failures`` and ``handler_log``. Responses include handler error details if
    ``debug`` is set or the active deployment in ``deployments`` is a debug build.
    """
    if handler is not None:
        validate_handlers(handler)

    def write_outputs(
        batch_df: DataFrame, resolve_path: sinks.TablePathResolver
    ) -> None:
        responses = process_requests(batch_df, routes, policy)
        expose_errors = F.lit(debug)
        if handler is not None:
            if deployments is not None:
                responses = with_deployment(responses, deployments)
                expose_errors |= F.col("debug_build").eqNullSafe(True)
            responses = apply_handler(responses, handler, context, expose_errors)
        stored_responses = write_responses(responses, resolve_path("responses"))
        if handler is not None:
            for name, log in split_handler_logs(stored_responses).items():
                write_table(log, resolve_path(name))

    requests = runtime.read_source_stream(spark, settings, schemas.REQUESTS)
    return _start_response_stream(
        requests,
        settings,
        write_outputs,
        ["responses", "handler_failures", "handler_log"],
    )


def read_request_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses published by ``start_requests``."""
    schema = (
        f"request_id bigint, {_RESPONSE_SCHEMA}, route_id string, auth_error string"
    )
    return sinks.read_table(spark, output, "responses", schema)


def read_handler_failures(spark: SparkSession, output: str) -> DataFrame:
    """Read the handler failures from ``start_requests``, with error messages and stack traces."""
    schema = "request_id bigint, ts timestamp_ntz, function_name string, message string"
    return sinks.read_table(
        spark, output, "handler_failures", f"{schema}, stack string"
    )


def stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests through ``start_requests`` and return the responses."""
    output = replay(spark, data_dir, "requests", start_requests, deliveries=2)
    return read_request_responses(spark, output)


def stream_route_handlers(
    spark: SparkSession, data_dir: str, handlers: Mapping[str, Handler] = ROUTE_HANDLERS
) -> DataFrame:
    """Replay all recorded requests with per-function configuration and per-route handlers."""
    start_query = partial(
        start_requests,
        routes=load(spark, data_dir, "route_rules"),
        policy=load(spark, data_dir, "cors_policies"),
        deployments=load(spark, data_dir, "deployments"),
        handler=handlers,
    )
    output = replay(spark, data_dir, "requests", start_query, deliveries=2)
    schema = (
        f"request_id bigint, route_id string, cors_allowed boolean, {_RESPONSE_SCHEMA}"
    )
    responses = sinks.read_table(
        spark, output, "responses", f"{schema}, handler_error string"
    )
    return responses.select("*", *body_summary()).drop("ts", "response_body")


def start_invocations(
    spark: SparkSession,
    settings: StreamSettings,
    handler: Handler | None = None,
    context: Any = None,
    debug: bool = False,
    fields: Mapping[str, JsonField] = DEFAULT_FIELDS,
    log_errors: bool = False,
) -> StreamingQuery:
    """Append each call's response envelope to ``responses`` and its logs to ``function_log``.

    Each batch has its own directory in both tables and is published only after both writes finish,
    which keeps the outputs consistent. See ``answer_invocations`` for the options.
    """
    if handler is not None:
        validate_handlers(handler)

    def write_outputs(
        batch_df: DataFrame, resolve_path: sinks.TablePathResolver
    ) -> None:
        responses = answer_calls(batch_df, handler, context, debug, fields)
        write_responses_and_log(
            responses,
            resolve_path("responses"),
            resolve_path("function_log"),
            log_errors,
        )

    calls = runtime.read_source_stream(spark, settings, schemas.INVOCATIONS)
    return _start_response_stream(
        calls, settings, write_outputs, ["responses", "function_log"]
    )


def read_invocation_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``start_invocations`` responses with a ``log_records`` count per invocation ID."""
    key_schema = "invocation_id bigint"
    tables = {
        "responses": f"{key_schema}, {_RESPONSE_SCHEMA}",
        "function_log": key_schema,
    }
    responses, logs = sinks.read_tables(spark, output, tables)
    is_log_record = F.col("outcome").isNull()
    # Duplicate calls differ only in file name and row index, so salt the key with those.
    salt_columns = {
        "file": F.col("_metadata.file_name"),
        "row": F.col("_metadata.row_index"),
    }
    combined_df = responses.withColumns(salt_columns).unionByName(
        logs.withColumns(salt_columns), allowMissingColumns=True
    )
    with_log_counts = with_key_totals(
        combined_df,
        ["invocation_id"],
        list(salt_columns),
        log_records=(F.sum, is_log_record.cast("int")),
    )
    return with_log_counts.filter(~is_log_record).drop(*salt_columns)


def stream_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded calls through ``start_invocations`` and return the responses."""
    output = replay(spark, data_dir, "invocations", start_invocations, deliveries=2)
    return read_invocation_responses(spark, output)


def _start_response_stream(
    calls: DataFrame,
    settings: StreamSettings,
    write_outputs: Callable[[DataFrame, sinks.TablePathResolver], None],
    tables: Sequence[str],
) -> StreamingQuery:
    """Start a query that passes ``write_outputs`` each batch and a path resolver for ``tables``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(
            calls.sparkSession,
            settings,
            batch_id,
            tables,
            partial(write_outputs, batch_df),
        )

    return runtime.for_each_batch(calls, settings, process_batch, cache=False)
