"""Tests for body decoding, envelopes and the function log. Malformed bodies are synthetic."""

from callsift.functions.json_values import JsonField
from callsift.operators.bodies import decode_bodies
from callsift.operators.call_logs import function_log
from callsift.operators.envelopes import process_invocations
from tests import builders as b

BODY_CASES = [
    (None, None, "decode_error", 500, "empty body"),
    (b"", None, "decode_error", 500, "empty body"),
    (b" ", None, "decode_error", 500, "malformed JSON"),
    (b"{}", None, "done", 200, None),
    (b'\r\n {"data":{"k":"\xff"}}\t', None, "done", 200, None),
    (b"null", None, "done", 200, None),
    (b"[1]", None, "decode_error", 500, "not a JSON object"),
    (b'"{}"', None, "decode_error", 500, "not a JSON object"),
    (b'{"data":', None, "decode_error", 500, "malformed JSON"),
    (b"{},{}", None, "decode_error", 500, "malformed JSON"),
    (b'{"a":NaN}', None, "decode_error", 500, "malformed JSON"),
    (b'{"a":1,}', None, "decode_error", 500, "malformed JSON"),
    (b"\xef\xbb\xbf{}", None, "decode_error", 500, "malformed JSON"),
    (b"[" * 100_000, None, "decode_error", 500, "malformed JSON"),
    (b"{}", "unexpected EOF", "read_error", 400, "unexpected EOF"),
    (b"{}", "", "read_error", 400, ""),
]


def test_bodies_map_to_expected_outcomes(frame):
    rows = [
        b.invocation(n, case[0], body_read_error=case[1])
        for n, case in enumerate(BODY_CASES)
    ]
    df = process_invocations(frame("invocations", rows))
    actual = b.collect_sorted(
        df, "invocation_id", "outcome", "status_code", "error_detail"
    )
    assert actual == [case[2:] for case in BODY_CASES]


def test_envelopes_serialize_to_exact_json(frame):
    rows = [
        b.invocation(0, None),
        b.invocation(1),
        b.invocation(2, body_read_error='"<é📦>"\\/\n'),
    ]
    df = process_invocations(frame("invocations", rows))
    assert b.collect_sorted(df, "invocation_id", "response_body") == [
        '{"status":"error","data":{"error":"empty body","message":"error when unmarshl request"}}',
        '{"status":"done","data":null}',
        '{"status":"error","data":{"error":"\\"<é📦>\\"\\\\/\\n",'
        '"message":"error when getting request"}}',
    ]


def test_duplicate_keys_use_last_value_without_merging(frame):
    rows = [
        b.invocation(
            0, b'{"data":{"a":"old","b":"old"},"Data":{"b":"x"},"data":{"a":"new"}}'
        )
    ]
    fields = {"a": JsonField("data.a"), "b": JsonField("data.b")}
    df = decode_bodies(frame("invocations", rows), fields)
    assert b.collect_sorted(df, "invocation_id", *fields) == [("new", None)]


def test_errors_are_logged_only_when_enabled(frame):
    rows = [b.invocation(0, b'{ "a b" : 1e999 }'), b.invocation(1, b"[]")]
    decoded_df = decode_bodies(frame("invocations", rows))
    columns = "invocation_id", "function_name", "level", "message"
    assert b.collect_sorted(function_log(decoded_df), *columns) == [
        ("orders", "info", 'Request: {"a b":1e999}')
    ]
    assert b.collect_sorted(function_log(decoded_df, "named", errors=True), *columns)[
        1
    ] == (
        "named",
        "error",
        "Error: error when unmarshl request, ErrorMessage: not a JSON object",
    )
