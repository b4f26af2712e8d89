"""Strictly decode call bodies and flag those that are unreadable or malformed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import json_values
from callsift.functions.json_values import JsonField
from callsift.functions.text import byte_length, decode_utf8
from callsift.operators.columns import Steps, with_steps
from callsift.operators.parsing import with_json

# Client-facing error messages. Clients match on the exact text, so do not fix the misspelling.
READ_FAILED = "error when getting request"
DECODE_FAILED = "error when unmarshl request"


def decode_bodies(
    calls: DataFrame, fields: Mapping[str, JsonField] | None = None
) -> DataFrame:
    """Parse each ``body`` as a single JSON object or ``null`` without dropping any rows.

    Decoded rows get ``payload`` (variant), ``payload_json`` (the raw text) and one typed column per
    entry in ``fields``, with no length limit on keys or strings. Rejected rows get nulls in those
    columns and the reason in ``client_error`` and ``error_detail``. A non-null ``body_read_error``,
    even an empty string, rejects the row without parsing it.
    """
    body = F.col("body")
    is_readable = F.col("body_read_error").isNull() & (byte_length(body) > 0)
    calls_with_text = calls.withColumn(
        "payload_json", F.when(is_readable, decode_utf8(body))
    )
    parsed = with_json(calls_with_text, "payload_json", "payload")
    return with_steps(parsed, _decode_result_steps(tuple((fields or {}).items())))


@cache
def _decode_result_steps(fields: tuple[tuple[str, JsonField], ...]) -> Steps:
    read_error = F.col("body_read_error")
    error_detail = F.col("error_detail")
    payload_json = F.col("payload_json")
    payload = F.col("payload")
    rejection_reason = (
        F.when(read_error.isNotNull(), read_error)
        .when(payload_json.isNull(), "empty body")
        .when(payload.isNull(), "malformed JSON")
        .when(
            ~(json_values.is_object(payload) | F.is_variant_null(payload)),
            "not a JSON object",
        )
    )
    client_error = F.when(read_error.isNotNull(), READ_FAILED).when(
        error_detail.isNotNull(), DECODE_FAILED
    )
    return [
        {"error_detail": rejection_reason},
        {
            "client_error": client_error,
            "payload": F.when(is_decoded(), payload),
            "payload_json": F.when(is_decoded(), payload_json),
            **{name: field.read(payload, payload_json) for name, field in fields},
        },
    ]


def is_decoded() -> Column:
    """Return whether ``decode_bodies`` accepted the row."""
    return F.col("error_detail").isNull()
