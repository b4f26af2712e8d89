"""Parse the access log lines and JSON log records emitted by function instances."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.json_values import JsonField
from callsift.operators.columns import Steps, with_pushdown_barrier, with_steps
from callsift.operators.parsing import with_json

# Timestamp prefix of a log line.
TIMESTAMP_PATTERN = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# TIMESTAMP "METHOD URL PROTOCOL" from ADDRESS:PORT - STATUS SIZE in DURATION
_ACCESS_PARTS = (
    "method",
    "path",
    "peer",
    "status",
    "size",
    "minutes",
    "whole",
    "fraction",
    "unit",
)
_ACCESS_LINE_PATTERN = (
    TIMESTAMP_PATTERN + r' "([^ ]++) https?://[^ /]++(/[^ ?]*+)[^ ]*+ [^ ]+"'
    r" from ([^ ]+):[0-9]++ - ([0-9]{3}) ([0-9]++)B"
    r" in (?:([0-9]++)m)?([0-9]++)(?:\.([0-9]++))?(ns|µs|ms|s)"
)
# Decimal places to shift when converting each unit to nanoseconds.
_UNIT_DIGITS = {"ns": 0, "µs": 3, "ms": 6, "s": 9}
_NANOS_PER_MINUTE = 60 * 10**9

_ERROR_MESSAGE_PATTERN = r"(?s)\AError: (.*?), ErrorMessage: (.*)\z"


def trimmed_line() -> Column:
    """Return ``line`` without the trailing spaces and carriage returns left by log shippers."""
    return F.expr(r"trim(TRAILING ' \r' FROM line)")


def with_access_entry(lines: DataFrame) -> DataFrame:
    """Add ``access``: a struct for a well-formed access line, null for any other line.

    Its fields are ``method``, ``path`` (without the query string), ``peer_ip``, ``status_code``,
    ``response_bytes`` and ``duration_ns``. Lines whose numbers overflow 64 bits are malformed.
    """
    return with_steps(lines, _access_steps())


@cache
def _access_steps() -> Steps:
    # A single regex pass rewrites a matching line to its space-separated capture groups, which
    # contain no spaces. Non-matching lines yield empty fields.
    captures = F.regexp_replace(
        "line",
        rf"(?s)\A(?:{_ACCESS_LINE_PATTERN}[ \r]*+\z|.*+)",
        " ".join(f"${index + 1}" for index in range(len(_ACCESS_PARTS))),
    )
    fields = {name: F.get("_parts", index) for index, name in enumerate(_ACCESS_PARTS)}
    size = fields["size"].try_cast("bigint")
    duration = F.col("_duration_ns")
    entry = F.struct(
        fields["method"].alias("method"),
        fields["path"].alias("path"),
        F.replace(F.replace(fields["peer"], F.lit("[")), F.lit("]")).alias("peer_ip"),
        fields["status"].try_cast("int").alias("status_code"),
        size.alias("response_bytes"),
        duration.alias("duration_ns"),
    )
    # Nest the conditions to avoid casting empty fields, each of which would raise inside Spark.
    valid_entry = F.when(duration.isNotNull(), F.when(size.isNotNull(), entry))
    return [
        {"_parts": F.split(captures, " ", -1)},
        {"_duration_ns": F.when(fields["unit"] != "", _to_nanoseconds(fields))},
        {"access": with_pushdown_barrier(valid_entry)},
    ]


def parse_access_entries(lines: DataFrame) -> DataFrame:
    """Filter to access lines and replace ``line`` with its parsed columns. Duplicates are kept."""
    parsed = with_access_entry(lines).filter(F.col("access").isNotNull())
    return parsed.select("*", "access.*").drop("line", "access")


def _to_nanoseconds(fields: dict[str, Column]) -> Column:
    """Convert to nanoseconds by shifting the decimal point as text, avoiding float rounding."""
    unit_digits = F.create_map(
        *[F.lit(item) for pair in _UNIT_DIGITS.items() for item in pair]
    )
    fraction = F.rpad(
        fields["fraction"], F.try_element_at(unit_digits, fields["unit"]), F.lit("0")
    )
    minutes = F.concat(F.lit("0"), fields["minutes"]).try_cast("bigint")
    return F.try_add(
        F.try_multiply(minutes, F.lit(_NANOS_PER_MINUTE)),
        F.concat(fields["whole"], fraction).try_cast("bigint"),
    )


def with_record(lines: DataFrame) -> DataFrame:
    """Add ``level`` and ``message``; null unless the line is a JSON object with both as strings.

    A message of the form ``Error: C, ErrorMessage: D`` also populates ``client_error`` and
    ``error_detail``.
    """
    starts_with_brace = F.expr(r"startswith(trim(LEADING ' \t\r\n' FROM line), '{')")
    candidates = lines.withColumn("record", F.when(starts_with_brace, F.col("line")))
    return with_steps(with_json(candidates, "record", "record"), _record_steps()).drop(
        "record"
    )


@cache
def _record_steps() -> Steps:
    fields = ("level", "message")
    message = F.col("message")
    is_record = F.col("level").isNotNull() & message.isNotNull()
    is_error = message.rlike(_ERROR_MESSAGE_PATTERN)
    return [
        {name: JsonField(name).read(F.col("record"), F.col("line")) for name in fields},
        {name: F.when(is_record, F.col(name)) for name in fields},
        {
            "client_error": F.when(
                is_error, F.regexp_extract(message, _ERROR_MESSAGE_PATTERN, 1)
            ),
            "error_detail": F.when(
                is_error, F.regexp_extract(message, _ERROR_MESSAGE_PATTERN, 2)
            ),
        },
    ]
