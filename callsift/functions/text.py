"""String expression helpers."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, as HTTP does for names, methods and origins."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def byte_length(value: Column) -> Column:
    """Return the size of a string or binary value in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(value), F.lit(0))


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def string_array(values: Iterable[str]) -> Column:
    """A literal ``array<string>``, which keeps its type when it is empty."""
    return F.array(*[F.lit(value) for value in values]).cast("array<string>")


def fingerprint(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used to avoid shuffling long or sensitive values."""
    return F.unhex(F.sha2(value, 256))


def lower_hex(raw: Column) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(raw))
