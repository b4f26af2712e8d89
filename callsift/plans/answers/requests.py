"""Replay recorded requests through the router, and store the responses and logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import call_logs, handlers, router
from callsift.operators.cors import DEFAULT_POLICY, CorsPolicy
from callsift.operators.deployments import with_deployment
from callsift.operators.handlers import Handler
from callsift.operators.routes import DEFAULT_ROUTES, Route
from callsift.plans.answers.sample_handlers import (
    ROLE_QUOTAS,
    measure_url,
    quota_for_role,
)
from callsift.sources import responses, schemas
from callsift.sources.scratch import new_scratch_path
from callsift.sources.tables import load, read_table, table_path, write_table

RESPONSE_COLUMNS = (
    "request_id",
    "ts",
    "outcome",
    "status_code",
    "content_type",
    "response_body",
)


def answer_requests(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    routes: Sequence[Route] | DataFrame = DEFAULT_ROUTES,
    policy: CorsPolicy | DataFrame = DEFAULT_POLICY,
    handler: Handler | Mapping[str, Handler] | None = None,
    context: Any = None,
    debug: bool = False,
    source_format: str = "parquet",
    output_format: str = "parquet",
) -> DataFrame:
    """Process the requests at ``source`` and return the stored responses.

    Under ``output``, writes ``responses`` (partitioned by status code, with the CORS result and the
    claims accepted on protected routes), ``access_log`` and, with a handler, ``handler_failures``
    and ``handler_log``. A rerun overwrites them. The logs are derived from the stored responses, so
    the input is read once and the handler runs only once per request.
    """
    if handler is not None:
        handlers.validate_handlers(handler)
    requests = read_table(spark, source, schemas.REQUESTS, source_format)
    processed = router.process_requests(requests, routes, policy)
    if handler is not None:
        processed = handlers.apply_handler(processed, handler, context, debug)

    stored = responses.write_responses(processed, f"{output}/responses", output_format)
    write_table(call_logs.access_log(stored), f"{output}/access_log", output_format)
    if handler is not None:
        for name, log in call_logs.split_handler_logs(stored).items():
            write_table(log, f"{output}/{name}", output_format)
    return stored


def process_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return each request's response, using the default routes and CORS policy."""
    stored = _answer_recorded_requests(spark, data_dir, output)
    return stored.select(*RESPONSE_COLUMNS, "route_id", "auth_error")


def process_requests_by_config(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return each request's response, using its function's routes and CORS policy."""
    rules = load(spark, data_dir, "route_rules")
    policies = load(spark, data_dir, "cors_policies")
    return _answer_recorded_requests(
        spark, data_dir, output, routes=rules, policy=policies
    ).select(
        "request_id",
        "function_name",
        "route_id",
        "cors_allowed",
        "outcome",
        "status_code",
        "auth_error",
    )


def process_requests_with_handler(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    handler: Handler = measure_url,
) -> DataFrame:
    """Store and return each request's response, applying ``handler`` to accepted requests."""
    stored = _answer_recorded_requests(spark, data_dir, output, handler=handler)
    return stored.select(*RESPONSE_COLUMNS, "handler_error")


def write_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all responses as JSON Lines and read back only the error status partitions."""
    processed = router.process_requests(load(spark, data_dir, "requests")).select(
        *RESPONSE_COLUMNS
    )
    path = f"{output or new_scratch_path(spark, 'export')}/responses"
    return responses.write_responses(processed, path, "json").filter(
        F.col("status_code") >= 400
    )


def apply_handler(
    spark: SparkSession, data_dir: str, handler: Handler = measure_url
) -> DataFrame:
    """Dry-run a handler: return its response to each accepted request without writing output."""
    results = handlers.apply_handler(_load_handled_requests(spark, data_dir), handler)
    return results.select("request_id", "status_code", "response_body", "handler_error")


def apply_handler_with_context(
    spark: SparkSession,
    data_dir: str,
    handler: Handler = quota_for_role,
    context: Any = ROLE_QUOTAS,
) -> DataFrame:
    """Apply a handler to each accepted request, using the debug flag deployed at request time.

    Debug builds include a failure's cause and stack trace in the body; see ``body_summary``.
    """
    handlers.validate_handlers(handler)
    debug = F.col("debug")
    with_build = with_deployment(
        _load_handled_requests(spark, data_dir), load(spark, data_dir, "deployments")
    ).withColumn("debug", F.col("debug_build").eqNullSafe(True))
    return handlers.apply_handler(with_build, handler, context, debug).select(
        "request_id", debug, "status_code", "handler_error", *body_summary()
    )


def body_summary() -> tuple[Column, Column]:
    """Return the response body's ``first_line`` and ``has_trace`` (whether more lines follow)."""
    body = F.col("response_body")
    first_line = F.substring_index(body, "\n", 1)
    has_trace = F.length(body) > F.length(first_line) + 1
    return first_line.alias("first_line"), has_trace.alias("has_trace")


def _answer_recorded_requests(
    spark: SparkSession, data_dir: str, output: str | None, **options: Any
) -> DataFrame:
    source = table_path(data_dir, "requests")
    return answer_requests(
        spark, source, output or new_scratch_path(spark, "responses"), **options
    )


def _load_handled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = router.process_requests(load(spark, data_dir, "requests"))
    return processed.filter(router.has_outcome("handled"))
