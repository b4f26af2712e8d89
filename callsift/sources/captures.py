"""Read and validate raw JSON Lines request captures, in which any line may be malformed."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions import json_values as js
from callsift.functions.headers import lowercase_header_names
from callsift.functions.json_limits import restored_string
from callsift.operators.columns import Steps, with_pushdown_barrier, with_steps
from callsift.operators.lookup import broadcast_if_small
from callsift.operators.parsing import with_json
from callsift.sources import schemas
from callsift.sources.scratch import stored

FAULTS = ("malformed", "missing_field", "bad_value")
REQUIRED_FIELDS = ("request_id", "ts", "function_name", "method", "path")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
)
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line in a directory as ``file_name`` and ``line``, splitting only on line feeds.

    Spark's reader strips a leading byte order mark (BOM). An initial scan detects affected files by
    comparing file size with bytes read, so the BOM can be restored. Only compressed files lose it.
    """
    line = F.col("line")
    join_keys = ["file_path", "line_hash"]
    is_first_block = F.col("file_block_start") == 0
    lines = (
        spark.read.schema("line string")
        .text(input_dir, lineSep="\n")
        .select("_metadata.*", line, F.xxhash64(line).alias("line_hash"))
    )
    # The last line may lack a line feed, so a 3-byte BOM may show up as only a 2-byte difference.
    bom_lines = stored(
        lines.filter(~F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN))
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy("file_path", "file_size")
        .agg(
            F.sum(F.octet_length(line) + 1).alias("read_bytes"),
            F.min_by("line_hash", F.when(is_first_block, F.col("place"))).alias(
                "line_hash"
            ),
        )
        .filter(F.col("file_size") - F.col("read_bytes") >= 2)
        .select(join_keys),
        "marked-lines",
    )
    if bom_lines.isEmpty():
        return lines.select("file_name", line)

    # If a file's first line has duplicates, the BOM can be prepended to any one of them.
    bom_lines = broadcast_if_small(bom_lines)
    duplicate_window = Window.partitionBy(join_keys).orderBy(join_keys)
    restored = F.concat_ws(
        "", F.when(F.row_number().over(duplicate_window) == 1, "\ufeff"), line
    )
    other_lines = lines.join(bom_lines, join_keys, "left_anti").select(
        "file_name", line
    )
    return other_lines.union(
        lines.join(bom_lines, join_keys, "left_semi").select("file_name", restored)
    )


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with parsed request columns, lowercasing header names and keeping all rows.

    ``fault`` is null for a valid line. Otherwise it is ``malformed`` (not a single JSON object),
    ``missing_field`` or ``bad_value``, and the request columns are null. Spark's JSON reader is too
    lenient for this: it coerces types and accepts trailing text after the object.
    """
    parsed = with_json(lines, "line", "parsed_line")
    return with_steps(parsed, _request_steps()).drop("line", "parsed_line")


@cache
def _request_steps() -> Steps:
    field_parsers = {
        "request_id": js.as_integer,
        "ts": _as_timestamp,
        "function_name": _as_text,
        "peer_ip": _as_text,
        "method": _as_text,
        "path": _as_text,
        "headers": _as_headers,
        "body": _as_bytes,
        "body_read_error": _as_text,
    }
    document = F.col("parsed_line")

    def is_missing(name: str) -> Column:
        return F.when(F.col(name).isNull(), ~js.is_present(document, name))

    fault = (
        F.when(~js.is_object(document), "malformed").when(
            reduce(or_, [is_missing(name) for name in REQUIRED_FIELDS]), "missing_field"
        )
        # Present but parsed as null; is_missing is itself null for a successfully parsed field.
        .when(reduce(or_, [~is_missing(name) for name in field_parsers]), "bad_value")
    )
    return [
        {name: parse(document, name) for name, parse in field_parsers.items()},
        {"fault": with_pushdown_barrier(fault)},
        {name: F.when(is_valid(), F.col(name)) for name in field_parsers},
    ]


def is_valid() -> Column:
    """Return whether the line passed validation in ``parse_capture_lines``."""
    return F.col("fault").isNull()


def with_verdict(parsed_lines: DataFrame) -> DataFrame:
    """Add ``verdict``: the fault, ``loaded`` for a request's last valid line, else ``superseded``.

    The last lines are computed from the IDs alone and joined back on the unique ``line_id``, so a
    heavily duplicated request does not cause skew. ``parsed_lines`` is scanned twice.
    """
    last_lines = (
        parsed_lines.filter(is_valid())
        .groupBy("request_id")
        .agg(F.max("line_id").alias("line_id"))
        .select("line_id", F.lit("loaded").alias("verdict"))
    )
    return parsed_lines.join(last_lines, "line_id", "left").withColumn(
        "verdict", F.coalesce("fault", "verdict", F.lit("superseded"))
    )


def _as_text(document: Column, name: str) -> Column:
    return restored_string(js.as_string(document, name), F.col("line"))


def _as_timestamp(document: Column, name: str) -> Column:
    return F.regexp_substr(
        js.as_string(document, name), F.lit(_TIMESTAMP_PATTERN)
    ).try_cast("timestamp_ntz")


def _as_bytes(document: Column, name: str) -> Column:
    text = _as_text(document, name)
    is_valid_base64 = text.rlike(_BASE64_PATTERN) & (F.octet_length(text) % 4 == 0)
    return F.unbase64(F.when(is_valid_base64, text))


def _as_headers(document: Column, name: str) -> Column:
    def restore_header(entry: Column) -> Column:
        fields = (
            restored_string(entry[key], F.col("line")).alias(key)
            for key in ("name", "value")
        )
        return F.struct(*fields)

    # Any name or value casts to string, but only strings cast to binary. Entries that are not
    # objects become null.
    lenient = js.try_get_as(schemas.HEADERS, document, name)
    strict = js.try_get_as("array<struct<name:binary,value:binary>>", document, name)
    has_valid_types = F.array_compact(strict).cast(schemas.HEADERS) == lenient
    return F.when(
        has_valid_types, lowercase_header_names(F.transform(lenient, restore_header))
    )
