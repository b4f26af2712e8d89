"""Detect tokens that could never pass a signature check, without verifying any signature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import json_values, tokens
from callsift.functions.json_values import JsonField
from callsift.functions.text import ascii_lower
from callsift.operators.columns import with_pushdown_barrier, with_steps
from callsift.operators.parsing import segment_text_steps, with_json

HEAD, PAYLOAD, SIGNATURE = range(3)


def token_segment(index: int) -> Column:
    """Return the segment at ``index`` of a validated request's token."""
    return F.get(tokens.segments(F.col("token")), index)


def with_token_flaw(validated_requests: DataFrame) -> DataFrame:
    """Add ``flaw`` to validated requests; null if the token is missing or has no detected flaw.

    The value is the first of ``unreadable_header``, ``no_algorithm``, ``algorithm_none`` and
    ``empty_signature`` that applies.
    """
    header = F.col("token_head")
    algorithm = JsonField("alg").read(header)
    flaw = (
        F.when(F.col("token").isNull(), F.lit(None))
        .when(~json_values.is_object(header), "unreadable_header")
        .when(F.col("_algorithm").isNull(), "no_algorithm")
        .when(ascii_lower(F.col("_algorithm")) == "none", "algorithm_none")
        .when(token_segment(SIGNATURE) == "", "empty_signature")
    )
    decoded = with_steps(
        validated_requests, segment_text_steps(token_segment(HEAD), "token_head")
    )
    parsed = with_json(decoded, "token_head", "token_head")
    return with_steps(
        parsed, [{"_algorithm": algorithm}, {"flaw": with_pushdown_barrier(flaw)}]
    ).drop(header)
