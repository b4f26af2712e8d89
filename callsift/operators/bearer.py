"""Validate the format of bearer tokens and extract their claims.

This is not authentication: the signature, algorithm and expiry are never verified, so all claims
are untrusted caller input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import json_values, tokens
from callsift.functions.headers import header
from callsift.functions.json_values import JsonField
from callsift.functions.text import null_if_empty
from callsift.functions.times import epoch_micros
from callsift.operators.columns import Steps, with_pushdown_barrier, with_steps
from callsift.operators.parsing import segment_text_steps, with_json

# Client-facing error messages, in validation order.
BAD_HEADER = "Invalid Authorization header"
BAD_FORMAT = "Invalid JWT format"
BAD_ENCODING = "Failed to decode token payload"
BAD_PAYLOAD = "Invalid token payload"


def validate_bearer(requests: DataFrame, only: Column | None = None) -> DataFrame:
    """Validate each request's token without dropping any rows.

    Adds ``token_accepted``, ``auth_error`` (the first failed check), ``token`` (raw: do not write
    it to sinks) and, for accepted tokens, ``claims`` (variant) and ``claims_json`` (JSON text).
    A JSON ``null`` payload is accepted and has null claims.

    If ``only`` is given, rows that do not match it skip decoding: they are neither accepted nor
    given an error.
    """
    auth_header = header("authorization")
    header_step = {
        "_authorization": auth_header if only is None else F.when(only, auth_header)
    }
    decoded = with_steps(requests, [header_step, *_format_validation_steps()])
    return with_steps(
        with_json(decoded, "claims_json", "claims"), _payload_validation_steps()
    )


@cache
def _format_validation_steps() -> Steps:
    auth_header = F.col("_authorization")
    segments = F.col("_segments")
    error = (
        F.when(auth_header.isNull(), F.lit(None))
        .when(segments.isNull(), BAD_HEADER)
        .when(F.size(segments) != 3, BAD_FORMAT)
        .when(F.col("claims_json").isNull(), BAD_ENCODING)
    )
    return [
        {"token": tokens.bearer_token(auth_header)},
        {"_segments": tokens.segments(F.col("token"))},
        *segment_text_steps(
            F.when(F.size(segments) == 3, F.get(segments, 1)), "claims_json"
        ),
        {"auth_error": error},
    ]


@cache
def _payload_validation_steps() -> Steps:
    payload_json = F.col("claims_json")
    payload = F.col("claims")
    has_claims = json_values.is_object(payload)
    is_accepted = has_claims | F.is_variant_null(payload)
    error = F.when(payload_json.isNotNull() & ~is_accepted, BAD_PAYLOAD)
    return [
        {
            "token_accepted": is_accepted,
            "auth_error": F.coalesce("auth_error", error),
            "claims": F.when(has_claims, payload),
            "claims_json": F.when(has_claims, payload_json),
        }
    ]


def extract_claims(validated: DataFrame, fields: Mapping[str, JsonField]) -> DataFrame:
    """Add one typed column per claim in ``fields`` to the output of ``validate_bearer``."""
    claim_columns = F.col("claims"), F.col("claims_json")
    return validated.withColumns(
        {name: field.read(*claim_columns) for name, field in fields.items()}
    )


@cache
def claim(path: str, type: str = "string") -> Column:
    """Return one claim of a validated request, or null if it is missing or has another type."""
    return JsonField(path, type).read(F.col("claims"), F.col("claims_json"))


def subject_claim() -> Column:
    """Return the ``sub`` claim of a validated request, or null if it is empty."""
    return null_if_empty(claim("sub"))


def with_subject(validated: DataFrame) -> DataFrame:
    """Add the subject claim as ``sub`` and drop the requests that have none."""
    return validated.withColumn("sub", with_pushdown_barrier(subject_claim())).filter(
        F.col("sub").isNotNull()
    )


def is_expired(exp: Column) -> Column:
    """Return whether ``exp``, in epoch seconds, is at or before the request's ``ts``."""
    # Compare in whole seconds, because a very large expiry would overflow as microseconds.
    return exp <= F.unix_seconds(F.timestamp_micros(epoch_micros(F.col("ts"))))


def claim_count() -> Column:
    """Count the distinct top-level claim names of a validated request."""
    claims = F.col("claims")
    names = F.map_keys(json_values.try_get_as("map<string,binary>", claims))
    return F.zeroifnull(F.array_size(names))
