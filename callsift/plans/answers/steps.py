"""Run individual router steps over all recorded requests.

These queries help explain a request's response. Unless noted otherwise, each returns one row per
input row, including duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.json_values import JsonField
from callsift.functions.text import byte_length
from callsift.operators import bearer, call_logs, cors, route_tables, router, routes
from callsift.operators.copies import deduplicate_requests
from callsift.operators.headers import merge_headers
from callsift.sources import tables
from callsift.sources.tables import load

DEFAULT_CLAIMS = {
    "sub": JsonField("sub"),
    "role": JsonField("role"),
    "locale": JsonField("profile.locale"),
    "exp": JsonField("exp", "bigint"),
    "scopes": JsonField("scopes", "array<string>"),
}

_ROUTE_COLUMNS = ("route_id", "route_param", "requires_token", "method_allowed")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests in a form safe to share, reducing headers to names and bodies to sizes."""
    requests = tables.read_requests(spark, tables.table_path(data_dir, "requests"))
    # These support codegen, unlike array_compact and array_sort, which are higher-order functions.
    header_names = F.sort_array(F.array_except("headers.name", F.array(F.lit(None))))
    return requests.select(
        "request_id",
        "ts",
        "function_name",
        "method",
        "path",
        header_names.alias("header_names"),
        byte_length(F.col("body")).alias("body_bytes"),
        "body_read_error",
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct request and header name, with credentials redacted.

    ``header_values`` are in the order sent; ``first_value`` is the one that the router reads.
    """
    merged = deduplicate_requests(
        merge_headers(load(spark, data_dir, "requests")), "merged_headers"
    )
    return merged.select("request_id", F.inline("merged_headers")).withColumn(
        "first_value", F.get("header_values", 0)
    )


def validate_bearer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request's token is well-formed, regardless of path, and report any error."""
    validated = bearer.validate_bearer(load(spark, data_dir, "requests"))
    return validated.select(
        "request_id", F.col("token_accepted").alias("accepted"), "auth_error"
    )


def extract_claims(
    spark: SparkSession, data_dir: str, fields: Mapping[str, JsonField] = DEFAULT_CLAIMS
) -> DataFrame:
    """Extract selected, unverified claims as typed columns for requests with well-formed tokens."""
    validated = bearer.validate_bearer(load(spark, data_dir, "requests"))
    return bearer.extract_claims(validated.filter("token_accepted"), fields).select(
        "request_id", *fields, bearer.claim_count().alias("claim_count")
    )


def classify_cors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests as preflight, cross-origin or neither, and apply the default policy."""
    classified = cors.classify_cors(load(spark, data_dir, "requests"))
    return classified.select("request_id", "cors_kind", "cors_allowed")


def classify_cors_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each request against its function's CORS policy and report any denial reason."""
    classified = cors.classify_cors_by_policy(
        load(spark, data_dir, "requests"), load(spark, data_dir, "cors_policies")
    )
    return classified.select(
        "request_id", "cors_kind", "cors_allowed", F.col("cors_denial").alias("denial")
    )


def match_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default route that matches each request's path, if any."""
    matched = routes.match_routes(load(spark, data_dir, "requests"))
    return matched.select("request_id", *_ROUTE_COLUMNS)


def match_route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's best-matching rule in its function's route table, if any."""
    matched = route_tables.match_route_table(
        load(spark, data_dir, "requests"), load(spark, data_dir, "route_rules")
    )
    return matched.select("request_id", "rule_id", *_ROUTE_COLUMNS)


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the access log (status and response size per request) using the default routes."""
    return call_logs.access_log(
        router.process_requests(load(spark, data_dir, "requests"))
    )
