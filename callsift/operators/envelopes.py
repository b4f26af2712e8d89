"""Build ``done`` or ``error`` response envelopes for direct JSON invocations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.json_values import JsonField
from callsift.operators.bodies import READ_FAILED, decode_bodies, is_decoded
from callsift.operators.handler_calls import JSON_CONTENT

# Response body for a successfully decoded invocation.
DONE_ENVELOPE = '{"status":"done","data":null}'


def build_responses(decoded_df: DataFrame) -> DataFrame:
    """Add ``outcome``, ``status_code``, ``content_type`` and ``response_body`` to decoded calls.

    The outcome is ``read_error`` (400) if the body is unreadable, ``decode_error`` (500) if it
    cannot be decoded, and ``done`` (200) otherwise. The payload is never echoed.
    """
    is_done = is_decoded()
    read_failed = F.col("client_error") == READ_FAILED
    error = F.struct(
        F.col("error_detail").alias("error"), F.col("client_error").alias("message")
    )
    error_envelope = _to_json_lowercase_escapes(
        F.struct(F.lit("error").alias("status"), error.alias("data"))
    )
    return decoded_df.withColumns(
        {
            "outcome": F.when(is_done, "done")
            .when(read_failed, "read_error")
            .otherwise("decode_error"),
            "status_code": F.when(is_done, 200).when(read_failed, 400).otherwise(500),
            "content_type": F.lit(JSON_CONTENT),
            "response_body": F.when(is_done, DONE_ENVELOPE).otherwise(error_envelope),
        }
    )


def process_invocations(
    invocations: DataFrame, fields: Mapping[str, JsonField] | None = None
) -> DataFrame:
    """Decode calls and build responses in one narrow pass, using only the body and read error."""
    return build_responses(decode_bodies(invocations, fields))


def _to_json_lowercase_escapes(value: Column) -> Column:
    """Serialise to JSON with lowercase hex digits in escapes, to match handler responses."""
    # Protect escaped backslashes with a newline placeholder, which to_json never emits unescaped.
    text = F.replace(F.to_json(value), F.lit("\\\\"), F.lit("\n"))
    for code_point in 0x0B, 0x0E, 0x0F, *range(0x1A, 0x20):
        text = F.replace(
            text, F.lit(f"\\u{code_point:04X}"), F.lit(f"\\u{code_point:04x}")
        )
    return F.replace(text, F.lit("\n"), F.lit("\\\\"))
