"""Expressions over a request's ``headers``: an array of (name, value) in the order sent."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.text import ascii_lower


@cache
def header(name: str) -> Column:
    """Return a header's first value by case-insensitive ASCII name; empty if missing or null."""
    headers = F.col("headers")
    lower_name = name.lower()
    if "k" in lower_name:
        # UTF8_LCASE would also match the Kelvin sign to "k". No other ASCII letter is affected.
        names = F.transform(headers["name"], ascii_lower)
    else:
        # Unlike a lambda, a collated search stays inside whole-stage code generation.
        names = headers["name"].cast("array<string collate UTF8_LCASE>")
    index = F.array_position(names, lower_name).cast("int") - 1
    return F.coalesce(F.get(headers, index)["value"], F.lit(""))


def lowercase_header_names(headers: Column) -> Column:
    """Lowercase header names, preserving values and order."""
    return F.transform(
        headers, lambda entry: entry.withField("name", ascii_lower(entry["name"]))
    )
