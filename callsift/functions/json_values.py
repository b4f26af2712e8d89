"""Strict JSON parsing and typed accessors without type coercion.

Spark's variant casts are lenient: they turn ``7`` into ``"7"`` and ``1.5`` into ``1``. Tokens and
bodies are untrusted input, so these accessors return null on a type mismatch instead.

Accessors take a path of object keys, because extracting a nested variant first would re-encode it.
``schema_of_variant`` is only called on scalars: on a deeply nested value it overflows the stack
and crashes the executor.

Variants contain placeholders for oversized keys and strings; see ``json_limits``. Pass the source
text to ``JsonField.read`` to restore the original values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions import json_limits
from callsift.functions.json_limits import STRING_PATTERN


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one RFC 8259 value.

    Spark's parser is strict but ignores trailing content after the first value. There is none if
    the text parses as the sole value of both an array and an object, since any continuation valid
    in one is a syntax error in the other. Most objects can skip one or both of these checks.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        return F.json_array_length(
            F.concat(F.lit(prefix), text, F.lit(suffix))
        ).eqNullSafe(1)

    opens_object = text.startswith("{")
    closes_only_at_end = opens_object & (F.instr(text, "}") == F.length(text))
    cannot_close_array = opens_object & (F.regexp_instr(text, F.lit(r"\}\s*\]")) == 0)
    is_single_value = closes_only_at_end | (
        parses_when_wrapped("[", "]")
        & (cannot_close_array | parses_when_wrapped('[{"":', "}]"))
    )
    return F.try_parse_json(F.when(is_single_value, text))


def try_get_as(sql_type: str, value: Column, *keys: str) -> Column:
    """Extract the value at ``keys`` with Spark's lenient cast; null if missing or not castable."""
    path_parts = []
    for key in map(json_limits.parsed_key, keys):
        if '"' in key and "'" in key:
            raise ValueError(f"a key cannot hold both kinds of quotation mark: {key!r}")
        path_parts.append(f"['{key}']" if '"' in key else f'["{key}"]')
    return F.try_variant_get(value, "$" + "".join(path_parts), sql_type)


def get_variant(value: Column, *keys: str) -> Column:
    """Return the value as a variant: SQL null if missing, variant null for JSON ``null``."""
    return try_get_as("variant", value, *keys) if keys else value


def is_present(value: Column, *keys: str) -> Column:
    """Check whether the value exists and is not JSON ``null``."""
    return try_get_as("string", value, *keys).isNotNull()


def is_object(value: Column, *keys: str) -> Column:
    """Check whether the value is an object, without traversing its members."""
    return try_get_as("struct<_:boolean>", value, *keys).isNotNull()


def as_string(value: Column, *keys: str) -> Column:
    """Extract a JSON string. Any value casts to ``string``, but only strings cast to ``binary``."""
    return try_get_as("binary", value, *keys).cast("string")


def as_strings(value: Column, *keys: str) -> Column:
    """Extract the string elements of an array in order, skipping other types."""
    return F.array_compact(try_get_as("array<binary>", value, *keys)).cast(
        "array<string>"
    )


def as_integer(value: Column, *keys: str) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent."""
    number = try_get_as("bigint", value, *keys)
    scalar = F.when(number.isNotNull(), get_variant(value, *keys))
    return F.when(F.schema_of_variant(scalar) == "BIGINT", number)


def as_double(value: Column, *keys: str) -> Column:
    """Extract any JSON number as a double."""
    return F.when(
        type_name(value, *keys) == "number", try_get_as("double", value, *keys)
    )


def as_boolean(value: Column, *keys: str) -> Column:
    """Extract a JSON boolean."""
    return F.when(
        type_name(value, *keys) == "boolean", try_get_as("boolean", value, *keys)
    )


def as_json(value: Column, *keys: str) -> Column:
    """Extract any value as JSON text."""
    return F.to_json(get_variant(value, *keys))


def type_name(value: Column, *keys: str) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null`` for a value.

    Missing values are also reported as ``null``.
    """
    return _type_name(
        try_get_as("binary", value, *keys), try_get_as("string", value, *keys)
    )


def member_types(value: Column, text: Column | None = None) -> Column:
    """Return the ``name`` and ``type_name`` of each member of an object parsed from ``text``."""

    def describe_member(entry: Column, string_value: Column) -> Column:
        name = (
            entry["key"]
            if text is None
            else json_limits.restore_key(entry["key"], text)
        )
        return F.struct(
            name.alias("name"),
            _type_name(entry["value"], string_value).alias("type_name"),
        )

    binary_map = try_get_as("map<string,binary>", value)
    string_map = try_get_as("map<string,string>", value)
    return F.zip_with(
        F.map_entries(binary_map), F.map_values(string_map), describe_member
    )


def _type_name(binary_value: Column, text: Column) -> Column:
    return (
        F.when(binary_value.isNotNull(), "string")
        .when(text.isNull(), "null")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


_READERS = {
    "string": as_string,
    "bigint": as_integer,
    "double": as_double,
    "boolean": as_boolean,
    "array<string>": as_strings,
    "json": as_json,
}
_RESTORERS = {
    "string": json_limits.restored_string,
    "array<string>": json_limits.restored_strings,
    "json": json_limits.restored_json,
}


@dataclass(frozen=True)
class JsonField:
    """A JSON field to extract into a column.

    ``path`` is dot-separated (``"profile.locale"``), or a tuple of keys if a key contains a dot.
    ``type`` is ``string``, ``bigint``, ``double``, ``boolean``, ``array<string>`` or ``json``
    (any value, as JSON text).
    """

    path: str | tuple[str, ...]
    type: str = "string"

    def __post_init__(self) -> None:
        if self.type not in _READERS:
            raise ValueError(
                f"unknown field type {self.type!r}; choose from {sorted(_READERS)}"
            )

    def read(self, value: Column, text: Column | None = None) -> Column:
        """Extract this field from a ``value`` parsed from ``text``; null if missing or mistyped."""
        keys = self.path.split(".") if isinstance(self.path, str) else self.path
        extracted = _READERS[self.type](value, *keys)
        if text is None or self.type not in _RESTORERS:
            return extracted
        return _RESTORERS[self.type](extracted, text)


def compact(text: Column) -> Column:
    """Strip whitespace between tokens in valid JSON, leaving numbers and escapes unchanged."""
    stripped = F.regexp_replace(
        text, rf'\G((?:[^" \t\r\n]++|{STRING_PATTERN})*+)[ \t\r\n]*+', "$1"
    )
    has_whitespace = reduce(or_, [text.contains(char) for char in " \t\r\n"])
    return F.when(has_whitespace, stripped).otherwise(text)


def normalize_json_values(text: Column) -> Column:
    """Replace every string value in valid JSON with an empty string and every number with 0.

    Keys, nesting and types are preserved, so documents with the same structure produce the same
    output.
    """
    strings_cleared = F.regexp_replace(
        text, rf'\G((?:[^"]++|{STRING_PATTERN}\s*+:)*+){STRING_PATTERN}', '$1""'
    )
    number_pattern = rf'\G(?<kept>(?:[^"0-9-]++|{STRING_PATTERN})*+)[0-9-][0-9eE.+-]*+'
    return F.regexp_replace(strings_cleared, number_pattern, "${kept}0")
