"""Tests for batch job inputs and outputs. Tokens and malformed lines are synthetic."""

import base64
import json

import pytest

from callsift.plans.answers import captures, invocations, requests
from callsift.plans.triggers.objects import merge_object_changes
from callsift.sources import schemas
from callsift.sources.captures import parse_capture_lines
from callsift.sources.tables import FORMATS, load, read_requests, write_table
from tests import builders as b

TOKEN = b.bearer({"sub": "ann"})
ORIGIN = ("Origin", "https://a.test")
REQUESTS = [
    b.request(
        1, b.at(9000, 8), authorization=TOKEN, headers=[ORIGIN], body=b"private\xff"
    ),
    b.request(2, headers=[("Cookie", "private"), (None, None)], body_read_error=""),
    b.request(3, path="/nowhere\n", authorization=TOKEN, peer_ip=None, body=b""),
]


def list_subdirectories(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


@pytest.mark.parametrize("format", FORMATS)
def test_requests_and_responses_round_trip_in_all_formats(
    spark, frame, tmp_path, format
):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    requests_df = frame("requests", REQUESTS)
    assert b.to_multiset(write_table(requests_df, source, format)) == b.to_multiset(
        requests_df
    )
    names = b.collect_sorted(
        read_requests(spark, source, format), "request_id", "headers.name"
    )
    assert names == [["authorization", "origin"], ["cookie", None], ["authorization"]]

    responses_df = requests.answer_requests(
        spark, source, output, source_format=format, output_format=format
    )
    text_content_type = "text/plain; charset=utf-8"
    assert b.collect_sorted(
        responses_df, "request_id", "ts", "content_type", "response_body"
    ) == [
        (b.at(9000, 8), None, ""),
        (b.MIDNIGHT, text_content_type, "Invalid Authorization header\n"),
        (b.MIDNIGHT, text_content_type, "404 page not found\n"),
    ]


def test_request_job_omits_sensitive_data_and_overwrites_on_rerun(
    spark, data_dir, tmp_path
):
    (tmp_path / "unrelated").mkdir()
    requests.process_requests(spark, data_dir(requests=REQUESTS), str(tmp_path))
    assert list_subdirectories(tmp_path) == ["access_log", "responses", "unrelated"]
    assert list_subdirectories(tmp_path / "responses") == [
        f"status_code={n}" for n in (200, 401, 404)
    ]

    responses_df, log_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("responses", "access_log")
    )
    assert b.collect_sorted(
        responses_df, "request_id", "cors_kind", "cors_allowed", "claims_json"
    ) == [
        ("actual", True, json.dumps({"sub": "ann"})),
        ("none", False, None),
        ("none", False, None),
    ]
    assert b.collect_sorted(log_df, "request_id", "response_bytes") == [0, 29, 19]
    output_text = str(responses_df.collect() + log_df.collect())
    assert "private" not in output_text and "eyJ" not in output_text

    rerun_df = requests.process_requests(
        spark, data_dir(requests=REQUESTS[:1]), str(tmp_path)
    )
    assert rerun_df.count() == spark.read.parquet(f"{tmp_path}/access_log").count() == 1


def test_invocation_job_logs_each_decoded_call(spark, data_dir, tmp_path):
    input_dir = data_dir(
        invocations=[b.invocation(1, b"{ }")] * 2 + [b.invocation(2, b"{")]
    )
    for _ in range(2):
        assert (
            invocations.process_invocations(spark, input_dir, str(tmp_path)).count()
            == 3
        )
    assert list_subdirectories(tmp_path / "responses") == [
        "status_code=200",
        "status_code=500",
    ]
    log_df = spark.read.parquet(f"{tmp_path}/function_log")
    assert b.to_multiset(log_df) == {
        (1, "orders", "info", "Request:", "Request: {}"): 2
    }


def test_capture_lines_report_first_validation_error(frame):
    valid_line = b.capture_text(1)
    expected_faults = {
        valid_line + " \r": None,
        valid_line[:-1] + ',"method":1,"method":"PUT","Path":1}': None,
        b.capture_text(
            -(2**63), body="", headers=[{}, {"name": None, "more": 1}]
        ): None,
        None: "malformed",
        "null": "malformed",
        valid_line + valid_line: "malformed",
        f"[{valid_line}]": "malformed",
        b.capture_text("1", path=None): "missing_field",
        valid_line.replace("path", "Path"): "missing_field",
        b.capture_text(1.0): "bad_value",
        b.capture_text(2**63): "bad_value",
        b.capture_text(1, ts="2025-03-09T02:30:00"): "bad_value",
        b.capture_text(1, ts="2025-02-29T00:00:00.000000"): "bad_value",
        b.capture_text(1, ts="2025-03-09T24:00:00.000000"): "bad_value",
        b.capture_text(1, headers={"name": "a"}): "bad_value",
        b.capture_text(1, headers=[{"name": "a", "value": 1}]): "bad_value",
        b.capture_text(1, body="YQ"): "bad_value",
        b.capture_text(1, body="YQ==YQ=="): "bad_value",
        b.capture_text(1, peer_ip=1): "bad_value",
    }
    df = parse_capture_lines(frame("capture_lines", b.capture_lines(*expected_faults)))
    assert (
        dict(zip(expected_faults, b.collect_sorted(df, "line_id", "fault")))
        == expected_faults
    )


def test_ingest_writes_table_readable_by_downstream_jobs(spark, data_dir, tmp_path):
    headers = [{"name": "X-Tag", "value": "2"}, {"name": "x-TAG", "value": "1"}]
    latest = b.capture_text(7, headers=headers, body=base64.b64encode(b"\xff").decode())
    input_dir = data_dir(
        capture_lines=b.capture_lines(b.capture_text(7), latest, latest[:-1])
    )
    for _ in range(2):
        result_df = captures.ingest_capture_files(spark, input_dir, str(tmp_path))
    assert b.collect_sorted(result_df, "line_id", "verdict") == [
        "superseded",
        "loaded",
        "malformed",
    ]
    assert b.to_multiset(spark.read.parquet(f"{tmp_path}/quarantine")) == {
        ("a.jsonl", 2, "malformed"): 1
    }

    written_df = spark.read.parquet(f"{tmp_path}/requests.parquet")
    assert ", ".join(map(" ".join, written_df.dtypes)) == schemas.REQUESTS
    loaded_df = load(spark, str(tmp_path), "requests").select("headers", "body")
    assert b.to_multiset(loaded_df) == {((("x-tag", "2"), ("x-tag", "1")), b"\xff"): 1}


def test_upsert_replaces_recaptured_request_and_is_idempotent(
    spark, data_dir, tmp_path
):
    rows = [b.request(1, b.at(-86400)), b.request(2), b.request(2)]
    input_dir = data_dir(
        requests=rows, capture_lines=b.capture_lines(*map(b.capture_text, (1, 3)))
    )
    for _ in range(2):
        merged_df = captures.upsert_responses(spark, input_dir, str(tmp_path))
        assert b.collect_sorted(
            merged_df, "request_id", "merge_action", "ts", "outcome"
        ) == [
            ("replaced", b.at(9000, 8), "health"),
            ("kept", b.MIDNIGHT, "unauthorized"),
            ("inserted", b.at(9000, 8), "health"),
        ]


def test_incremental_upsert_adds_requests_and_preserves_replacements(
    spark, data_dir, tmp_path
):
    lines = b.capture_lines(b.capture_text(1))
    initial_dir = data_dir(requests=[b.request(1)], capture_lines=lines)
    captures.upsert_responses(spark, initial_dir, str(tmp_path))
    updated_dir = data_dir(requests=[b.request(1), b.request(2)])
    merged_df = captures.upsert_responses(spark, updated_dir, str(tmp_path))
    assert b.collect_sorted(merged_df, "request_id", "merge_action", "outcome") == [
        ("replaced", "health"),
        ("kept", "unauthorized"),
    ]


def test_bom_prefixed_line_is_invalid_anywhere_in_file(spark, tmp_path):
    valid = b.capture_text(1)
    with_bom = "\ufeff" + b.capture_text(2)
    file_contents = [
        with_bom,
        f"{with_bom}\n{valid}\n",
        f"{valid}\n{with_bom}",
        f"{valid}\n",
        valid,
    ]
    file_contents.append("\n".join([with_bom, *[valid] * 50]))
    (tmp_path / "in").mkdir()
    for index, text in enumerate(file_contents):
        (tmp_path / "in" / f"{index}.jsonl").write_text(text, encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    responses_df = captures.answer_capture_files(
        session, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert b.to_multiset(responses_df.select("request_id")) == {(1,): 54}


def test_late_arriving_changes_are_applied_in_event_time_order(
    spark, data_dir, tmp_path
):
    day = 86400
    rows = [
        b.change_invocation(
            1,
            b.at(0),
            "CREATE",
            ["kept", "deleted"],
            fields={"state": "new", "amount": 1},
        ),
        b.change_invocation(
            2, b.at(2 * day), "UPDATE", ["kept"], fields={"state": "newest"}
        ),
        b.change_invocation(3, b.at(2 * day), "DELETE", ["deleted"]),
        b.change_invocation(
            4,
            b.at(day),
            "UPDATE",
            ["kept", "deleted"],
            fields={"state": "x", "amount": 2},
        ),
    ]
    rows[-1]["stored_at"] = b.at(9 * day)
    input_dir = data_dir(invocations=rows)
    for _ in range(2):
        merged_df = merge_object_changes(spark, input_dir, str(tmp_path))
        assert b.to_multiset(merged_df) == {
            ("order", "kept", "newest", 2, b.at(2 * day)): 1
        }
