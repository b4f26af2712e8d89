"""Expressions that parse bearer tokens without verifying them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BEARER_PREFIX = "Bearer "


def bearer_token(authorization: Column) -> Column:
    """Extract the token after exactly ``Bearer`` and one space; null for other header values."""
    return F.when(
        authorization.startswith(BEARER_PREFIX),
        F.substr(authorization, F.lit(len(BEARER_PREFIX) + 1)),
    )


def segments(token: Column) -> Column:
    """Split a token on dots, keeping empty segments."""
    return F.split(token, r"\.", -1)


def decode_base64url_lenient(segment: Column) -> Column:
    """Decode a segment using Spark's base64 rules; null on failure. See ``is_strict_base64url``."""
    standard_base64 = F.replace(
        F.replace(segment, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
    )
    return F.try_to_binary(standard_base64, F.lit("base64"))


def is_strict_base64url(segment: Column, decoded: Column) -> Column:
    """Check whether a leniently decoded segment is strictly unpadded URL-safe base64.

    Spark skips padding and whitespace, so such input decodes to fewer bytes than its length
    implies. Checking the length is several times cheaper than matching the alphabet with a regex.
    """
    length = F.octet_length(segment).cast("bigint")
    return (
        decoded.isNotNull()
        & (length % 4 != 1)
        & (F.octet_length(decoded) == F.shiftright(length * 3, 2))
        & ~segment.contains("+")
        & ~segment.contains("/")
    )
