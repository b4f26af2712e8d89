"""Build the access, function and handler logs for a function's calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions import json_values
from callsift.functions.secrets import mask_tokens
from callsift.functions.text import byte_length
from callsift.operators.bodies import is_decoded
from callsift.operators.handler_calls import ERROR_FORMAT

# Log message prefix for a successfully decoded call.
REQUEST_LOG_PREFIX = "Request:"


def access_log(responses: DataFrame) -> DataFrame:
    """Return one log entry per response, regardless of status, without headers or bodies."""
    return responses.select(
        "request_id",
        "ts",
        "method",
        "path",
        "status_code",
        byte_length(F.col("response_body")).alias("response_bytes"),
    )


def function_log(
    decoded: DataFrame, function_name: str | None = None, errors: bool = False
) -> DataFrame:
    """Return an ``info`` record per decoded call and, if ``errors``, an ``error`` per rejected call.

    An info message is the prefix followed by the payload as compact JSON. If given,
    ``function_name`` overrides the column of that name in every record.
    """
    message_head = F.when(is_decoded(), REQUEST_LOG_PREFIX).otherwise(
        F.format_string(ERROR_FORMAT, "client_error", "error_detail")
    )
    logged_calls = decoded if errors else decoded.filter(is_decoded())
    return logged_calls.select(
        "invocation_id",
        (
            F.col("function_name") if function_name is None else F.lit(function_name)
        ).alias("function_name"),
        F.when(is_decoded(), "info").otherwise("error").alias("level"),
        message_head.alias("message_head"),
        F.concat_ws(
            " ", message_head, json_values.compact(F.col("payload_json"))
        ).alias("message"),
    )


def redact_log_tokens(log: DataFrame) -> DataFrame:
    """Redact ``function_log`` output for storage, as payloads and errors may contain tokens."""
    return log.withColumns(
        {name: mask_tokens(F.col(name)) for name in ("message_head", "message")}
    )


def extract_handler_records(responses: DataFrame) -> DataFrame:
    """Return one row per handler log record, with call metadata. Failures also have a ``stack``."""
    id_column = "request_id" if "request_id" in responses.columns else "invocation_id"
    return responses.select(id_column, "ts", "function_name", F.inline("handler_log"))


def split_handler_logs(responses: DataFrame) -> dict[str, DataFrame]:
    """Split ``extract_handler_records`` output into ``handler_failures`` and ``handler_log``."""
    failed_responses = responses.filter(F.col("status_code") == 500)
    return {
        "handler_failures": extract_handler_records(failed_responses).filter(
            F.col("stack").isNotNull()
        ),
        "handler_log": extract_handler_records(responses)
        .filter(F.col("stack").isNull())
        .drop("stack"),
    }
