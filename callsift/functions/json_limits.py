"""Rewrite JSON to fit Spark's parser limits, and restore the original values after parsing.

An oversized key or string is replaced with a *placeholder*: a label plus fixed padding. A key's
label is its SHA-256 hash, so lookup by name still works and the last duplicate key still takes
precedence. A string's label is its segment index in the source text, from which it is restored on
demand. Input that already looks like a placeholder is also replaced, so callers cannot forge one.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal. Possessive quantifiers avoid a regex stack overflow on long strings.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_NUMBER = (
    r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?+(?:[eE]([+-]?)(?=[0-9])0*+([0-9]*+))?+\z"
)

# Maximum number, key and string lengths accepted by Spark's parser.
_MAX_NUMBER = 1000
_MAX_KEY = 50_000
_MAX_STRING = 20_000_000
# In documents over _MAX_STRING, strings above this byte size are also replaced to keep the variant
# small.
_LARGE_STRING_THRESHOLD = 2**20
# Further digits cannot affect rounding to a double, provided a nonzero sticky digit is retained.
_SIGNIFICANT_DIGITS = 800

_PADDING = _MAX_KEY // 2
_PLACEHOLDER = rf"([0-9a-f]++)#{{{_PADDING}}}"
_FULL_PLACEHOLDER = rf"\A{_PLACEHOLDER}\z"

# A segment is either a run of tokens known to be within the limits, or any other single token.
_NUMBER = "[0-9-][0-9eE.+-]"
_SHORT_TOKENS = (
    rf'(?:[^"0-9-]++|"(?:[^"\\]|\\.){{0,{_PADDING}}}+"'
    rf"|{_NUMBER}{{0,{_MAX_NUMBER - 1}}}+(?![0-9eE.+-]))++"
)
_SEGMENT = rf"(?s){_SHORT_TOKENS}|{STRING_PATTERN}(?:\s*+:)?|{_NUMBER}*+|.++"


def make_parsable(text: Column) -> Column:
    """Rewrite tokens that Spark's parser rejects or misreads, without changing JSON validity.

    Oversized numbers are shortened to an equivalent double, oversized keys and strings become
    placeholders, and ``replace_lone_surrogates`` is applied to the result.
    """
    has_long_token = (F.octet_length(text) > _MAX_NUMBER) & ~text.rlike(
        rf"(?s)\A{_SHORT_TOKENS}\z"
    )
    return (
        F.when(
            has_long_token,
            replace_lone_surrogates(F.array_join(_shorten_segments(text), "")),
        )
        .when(text.contains("\\u"), replace_lone_surrogates(text))
        .otherwise(text)
    )


def replace_lone_surrogates(text: Column) -> Column:
    """Replace escaped lone surrogates in JSON with U+FFFD; Spark would read them as ``?``."""
    pattern = rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
    return F.regexp_replace(text, pattern, "$1\ufffd")


def parsed_key(key: str) -> str:
    """Return the lookup name for ``key`` in JSON rewritten by ``make_parsable``."""
    if len(key.encode("utf-16-be")) <= 2 * _MAX_KEY and not re.fullmatch(
        _PLACEHOLDER, key
    ):
        return key
    return hashlib.sha256(key.encode()).hexdigest() + "#" * _PADDING


def restored_string(string: Column, text: Column) -> Column:
    """Restore a placeholder string from the source ``text``; other strings are unchanged."""
    index = F.regexp_extract(string, _FULL_PLACEHOLDER, 1).try_cast("int")
    is_placeholder = _may_have_placeholders(text) & index.isNotNull()
    return F.when(
        is_placeholder, _unescape(F.get(_split_segments(text), index))
    ).otherwise(string)


def restored_strings(strings: Column, text: Column) -> Column:
    """Apply ``restored_string`` to each element of an array."""
    restored = F.transform(strings, lambda string: restored_string(string, text))
    return F.when(_may_have_placeholders(text), restored).otherwise(strings)


def restore_key(key: Column, text: Column) -> Column:
    """Restore a placeholder key from the source ``text``; other keys are unchanged."""
    original = restored_json(F.format_string('"%s":', key), text)
    return F.when(key.rlike(_FULL_PLACEHOLDER), _unescape(original)).otherwise(key)


def restored_json(json: Column, text: Column) -> Column:
    """Restore the original keys and strings in JSON serialised from the parsed ``text``."""

    def restore(lookup: Column) -> Column:
        def restore_segment(segment: Column) -> Column:
            position = F.array_position(lookup["shortened"], segment).cast("int")
            return F.coalesce(F.get(lookup["sent"], position - 1), segment)

        return replace_lone_surrogates(
            F.array_join(F.transform(_split_segments(json), restore_segment), "")
        )

    # Wrap the lookup in a single-element array so the text is split once, not once per segment.
    lookup = F.struct(
        _split_segments(text).alias("sent"), _shorten_segments(text).alias("shortened")
    )
    restored = F.get(F.transform(F.array(lookup), restore), 0)
    return F.when(_may_have_placeholders(text), restored).otherwise(json)


def _may_have_placeholders(text: Column) -> Column:
    return F.octet_length(text) > _PADDING


def _split_segments(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SEGMENT), 0)


def _unescape(segment: Column) -> Column:
    """Decode a string or key. Unlike the variant parser, ``from_json`` has a configurable limit."""
    literal = replace_lone_surrogates(F.regexp_extract(segment, STRING_PATTERN, 0))
    array_json = F.concat(F.lit("["), literal, F.lit("]"))
    return F.get(
        F.from_json(array_json, "array<string>", {"maxStringLen": str(2**31 - 1)}), 0
    )


def _shorten_segments(text: Column) -> Column:
    def build_placeholder(label: Column, width: int, suffix: str) -> Column:
        return F.concat(F.lit('"'), F.rpad(label, width + _PADDING, "#"), F.lit(suffix))

    def shorten_segment(segment: Column, index: Column) -> Column:
        content = _unescape(segment)
        size = F.octet_length(segment)
        is_key = segment.rlike(rf"\A{_VALID_STRING}[ \t\r\n]*+:\z")
        exceeds_key_limit = F.octet_length(F.encode(content, "UTF-16BE")) > 2 * _MAX_KEY
        is_string = segment.rlike(rf"\A{_VALID_STRING}\z")
        is_large = (size > _LARGE_STRING_THRESHOLD) & (
            F.octet_length(text) > _MAX_STRING
        )
        matches_placeholder = content.rlike(_FULL_PLACEHOLDER)
        index_label = F.format_string("%09d", index)
        return (
            F.when(size <= _MAX_NUMBER, segment)
            .when(segment.rlike(_VALID_NUMBER), _shorten_number(segment))
            .when(
                is_key & (exceeds_key_limit | matches_placeholder),
                build_placeholder(F.sha2(content, 256), 64, '":'),
            )
            .when(
                is_string & (is_large | matches_placeholder),
                build_placeholder(index_label, 9, '"'),
            )
            .otherwise(segment)
        )

    return F.transform(_split_segments(text), shorten_segment)


def _shorten_number(number: Column) -> Column:
    sign, integer_part, fraction, exponent_sign, exponent = (
        F.regexp_extract(number, _VALID_NUMBER, group) for group in range(1, 6)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    sticky_digit = (
        F.substr(digits, F.lit(_SIGNIFICANT_DIGITS + 1)).rlike("[1-9]").cast("int")
    )
    # Truncation is safe: a 12-digit exponent already exceeds the digit count of any possible input.
    parsed_exponent = F.concat(
        exponent_sign, F.lit("0"), F.left(exponent, F.lit(12))
    ).try_cast("bigint")
    adjusted_exponent = parsed_exponent + F.length(digits) - F.length(fraction)
    significand = F.left(digits, F.lit(_SIGNIFICANT_DIGITS))
    return F.format_string(
        "%s0.%s%se%s", sign, significand, sticky_digit, adjusted_exponent
    )
