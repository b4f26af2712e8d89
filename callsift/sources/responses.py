"""The response table: one row per processed call, partitioned by status code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsift.sources.tables import write_table

# Allowlist of columns to persist. Request headers, bodies and tokens are deliberately excluded.
STORABLE_COLUMNS = (
    "request_id",
    "invocation_id",
    "ts",
    "function_name",
    "method",
    "path",
    "outcome",
    "status_code",
    "content_type",
    "response_body",
    "rule_id",
    "route_id",
    "cors_kind",
    "cors_allowed",
    "auth_error",
    "claims_json",
    "handler_error",
    "handler_log",
)


def select_storable_columns(responses: DataFrame) -> DataFrame:
    """Select only the response columns that are safe to persist."""
    available_columns = set(responses.columns)
    return responses.select(
        *[name for name in STORABLE_COLUMNS if name in available_columns]
    )


def write_responses(
    responses: DataFrame, path: str, format: str = "parquet"
) -> DataFrame:
    """Write responses partitioned by ``status_code`` and return the stored table.

    Queries for rejections benefit from partition pruning. Each task writes its own rows, which
    avoids skew from the dominant status code. A rerun overwrites the table.
    """
    return write_table(
        select_storable_columns(responses), path, format, split_by=["status_code"]
    )
