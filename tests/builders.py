"""Builders for small test input rows. All tokens, passwords and addresses are synthetic."""

import base64
import json
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from callsift.sources.schemas import TABLES as SPARK_SCHEMAS

MIDNIGHT = datetime(2025, 3, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct([("name", pa.string()), ("value", pa.string())])
    ),
}


def to_arrow_table(table_name, rows):
    columns = (column.split() for column in SPARK_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(output_dir, **tables):
    for name in SPARK_SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return round(value, 9) if isinstance(value, float) else value

    return Counter(map(normalize, rows.collect() if hasattr(rows, "collect") else rows))


def collect_sorted(df, sort_key, *columns):
    """Collect one column as values, or several as tuples, ordered by ``sort_key``."""
    rows = sorted(df.select(sort_key, *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def at(seconds=0, micros=0):
    return MIDNIGHT + timedelta(seconds=seconds, microseconds=micros)


def segment(content):
    raw = content if isinstance(content, bytes) else json.dumps(content).encode()
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def bearer(claims, signature="c2ln", header=None):
    return f"Bearer {segment(header or {'alg': 'HS256'})}.{segment(claims)}.{signature}"


def request(request_id, ts=MIDNIGHT, *, authorization=None, headers=(), **overrides):
    all_headers = [("Authorization", authorization)] * (
        authorization is not None
    ) + list(headers)
    return {
        "request_id": request_id,
        "ts": ts,
        "stored_at": ts,
        "function_name": "orders",
        "peer_ip": "10.0.0.1",
        "method": "POST",
        "path": "/v1/template/url",
        "headers": [
            header and {"name": header[0], "value": header[1]} for header in all_headers
        ],
    } | overrides


def invocation(invocation_id, body=b"{}", ts=MIDNIGHT, **overrides):
    return {
        "invocation_id": invocation_id,
        "ts": ts,
        "stored_at": ts,
        "function_name": "orders",
        "body": json.dumps(body).encode() if isinstance(body, dict) else body,
    } | overrides


def change_invocation(invocation_id, ts, action, object_ids, **data):
    data |= {
        "table_slug": "order",
        "phase": "AFTER",
        "action": action,
        "object_ids": object_ids,
    }
    return invocation(invocation_id, {"data": data}, ts)


def log_line(line_no, line, instance_id=1, ts=MIDNIGHT, function_name="orders"):
    return {
        "instance_id": instance_id,
        "line_no": line_no,
        "ts": ts,
        "function_name": function_name,
        "line": line,
    }


def access_line(
    duration="1.5ms", status=200, url="http://h/p", peer="10.0.0.1", size="29"
):
    request_prefix = f'2025/03/09 00:00:00 "GET {url} HTTP/1.1" from {peer}:4000'
    return f"{request_prefix} - {status} {size}B in {duration}"


def crash_header(cause):
    return f"2025/03/09 00:00:00.000001 user function error: {cause}"


def record_line(level, message):
    return json.dumps({"level": level, "function": "orders", "message": message})


def capture_text(request_id, **fields):
    required_fields = {
        "request_id": request_id,
        "ts": "2025-03-09T02:30:00.000008",
        "function_name": "orders",
        "method": "GET",
        "path": "/health/liveness",
    }
    return json.dumps(required_fields | fields)


def capture_lines(*texts):
    return [
        {"line_id": n, "file_name": "a.jsonl", "line": text}
        for n, text in enumerate(texts)
    ]


def route_rule(rule_id, path_regex, **overrides):
    return {
        "rule_id": rule_id,
        "function_name": "orders",
        "priority": 10,
        "route_id": f"route{rule_id}",
        "path_regex": path_regex,
        "requires_token": False,
        "has_handler": True,
    } | overrides
