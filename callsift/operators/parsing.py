"""Strict decoding of JSON and base64 columns, evaluating each expensive step once per row."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import tokens
from callsift.functions.json_limits import make_parsable
from callsift.functions.json_values import parse_json_strict
from callsift.functions.text import decode_utf8
from callsift.operators.columns import Steps, with_pushdown_barrier, with_steps


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Parse column ``text`` into variant column ``name``; null unless exactly one RFC 8259 value.

    For duplicate keys the last value wins. To allow this, the function enables
    ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_steps(df, _json_steps(text, name))


@cache
def _json_steps(text: str, name: str) -> Steps:
    return [
        {"_text": make_parsable(F.col(text))},
        {name: with_pushdown_barrier(parse_json_strict(F.col("_text")))},
    ]


def segment_text_steps(segment: Column, name: str) -> Steps:
    """Build steps that decode a token segment into ``name``; null unless unpadded base64url."""
    encoded = F.col("_encoded")
    decoded = F.col("_decoded")
    return [
        {"_encoded": segment},
        {"_decoded": tokens.decode_base64url_lenient(encoded)},
        {
            name: F.when(
                tokens.is_strict_base64url(encoded, decoded), decode_utf8(decoded)
            )
        },
    ]
