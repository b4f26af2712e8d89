"""List the nested fields and types that occur in JSON documents."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_NAMES = {
    str: "string",
    int: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
_FIELDS_TYPE = "array<struct<json_path:string,json_type:string,occurrences:bigint>>"
_ARROW_FIELDS_TYPE = pa.list_(
    pa.struct(
        [
            ("json_path", pa.string()),
            ("json_type", pa.string()),
            ("occurrences", pa.int64()),
        ]
    )
)


def extract_json_fields(normalized_json: Column) -> Column:
    """Return every (``json_path``, ``json_type``, ``occurrences``) in a normalized JSON document.

    The input must come from ``json_values.normalize_json_values``. The root path is ``$``. An
    object member appends ``/`` and its key, escaping ``~`` as ``~0`` and ``/`` as ``~1``; an array
    element appends ``/*``. This is a Python UDF because Spark has no expression that recurses to
    arbitrary depth. Group by the normalized JSON first to run it once per shape instead of per row.
    """

    @F.arrow_udf(_FIELDS_TYPE)
    def count_fields_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_fields(text) for text in texts.to_pylist()], _ARROW_FIELDS_TYPE
        )

    return count_fields_udf(normalized_json)


def _count_fields(normalized_json: str) -> list[tuple[bytes, str, int]]:
    counts: Counter[tuple[bytes, str]] = Counter()
    stack = [(b"$", json.loads(normalized_json))]
    while stack:
        path, value = stack.pop()
        counts[path, _TYPE_NAMES[type(value)]] += 1
        if isinstance(value, list):
            stack.extend((path + b"/*", element) for element in value)
        elif isinstance(value, dict):
            for key, member in value.items():
                segment = (
                    key.replace("~", "~0").replace("/", "~1").encode(errors="replace")
                )
                stack.append((path + b"/" + segment, member))
    return [(path, json_type, count) for (path, json_type), count in counts.items()]
