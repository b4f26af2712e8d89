"""Tests for user-defined handlers applied after routing. All tokens are synthetic."""

import json
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsift.operators.bodies import decode_bodies, is_decoded
from callsift.operators.envelopes import process_invocations
from callsift.operators.handler_calls import (
    Call,
    CallRefusedError,
    Response,
    call_handler,
)
from callsift.operators.handlers import apply_handler, apply_invocation_handler
from callsift.operators.router import process_requests
from callsift.operators.routes import Route
from callsift.plans.answers.invocations import answer_invocations
from callsift.plans.answers.requests import answer_requests, apply_handler_with_context
from tests import builders as b

RESPONSE_COLUMNS = (
    "outcome",
    "status_code",
    "content_type",
    "response_body",
    "handler_error",
)


@pytest.fixture
def accepted(frame):
    def build(count, *extra_rows):
        rows = [
            b.request(n, authorization=b.bearer({"sub": "ann"})) for n in range(count)
        ]
        return process_requests(frame("requests", [*rows, *extra_rows]).coalesce(1))

    return build


def test_handler_failures_are_isolated_per_row(accepted):
    def handler(request):
        match request.request_id:
            case 0:
                raise RuntimeError("boom \ud800")
            case 1:
                sys.exit("left")
            case 2:
                return 200, {1, 2}
            case 3:
                return "200", {}
        return 201, {"é": ["\ud800"]}

    df = apply_handler(accepted(5, b.request(9)), handler)
    unauthorized_body = "Invalid Authorization header\n"
    assert b.collect_sorted(df, "request_id", *RESPONSE_COLUMNS) == [
        ("handler_error", 500, None, "", "user function error: boom \\ud800"),
        ("handler_error", 500, None, "", "user function error: left"),
        (
            "handled",
            500,
            "application/json",
            '{"error":"Error marshalling response"}',
            None,
        ),
        (
            "handler_error",
            500,
            None,
            "",
            "user function error: invalid status code '200'",
        ),
        ("handled", 201, "application/json", '{"é":["\\ud800"]}', None),
        ("unauthorized", 401, "text/plain; charset=utf-8", unauthorized_body, None),
    ]


def test_debug_column_enables_error_and_traceback_per_row(accepted):
    def exploding(request):
        raise ValueError("boom")

    df = apply_handler(accepted(2), exploding, debug=F.col("request_id") == 1)
    default_body, debug_body = b.collect_sorted(df, "request_id", "response_body")
    assert default_body == ""
    assert (
        debug_body.startswith("user function error: boom\nTraceback")
        and "exploding" in debug_body
    )


def test_handler_receives_context_request_and_claims(frame):
    def echo(context, request):
        fields = (
            request.ts.isoformat(),
            request.claims,
            request.headers["x-tag"],
            request.payload(),
        )
        return 200, [
            context,
            *fields,
            request.header("X-Tag"),
            request.header("absent"),
        ]

    row = b.request(
        1,
        b.at(9000, 8),
        authorization=b.bearer({"n": 2**70}),
        headers=[("X-Tag", "a"), None, ("x-tag", None)],
        body=b'{"k":1}',
    )
    df = apply_handler(process_requests(frame("requests", [row])), echo, {"shared": 1})
    assert json.loads(df.select("response_body").first()[0]) == [
        {"shared": 1},
        "2025-03-09T02:30:00.000008",
        {"n": 2**70},
        ["a", ""],
        {"k": 1},
        "a",
        "",
    ]


def test_handler_accepts_same_bodies_as_decoder(frame):
    bodies = [
        b"",
        b"null",
        b"[]",
        b"{}x",
        b'{"a":NaN}',
        b"\xef\xbb\xbf{}",
        b'{"a":"\xff"}',
    ]
    bodies += [b'{"a":%s}' % (b"9" * 5000), b'{"a":"\t"}', b"[" * 100_000]
    rows = [
        b.request(n, authorization=b.bearer({}), body=body)
        for n, body in enumerate(bodies)
    ]
    routed_df = process_requests(frame("requests", rows))
    handled_df = apply_handler(
        routed_df, lambda request: (200, bool(request.payload()))
    )
    assert b.collect_sorted(
        handled_df, "request_id", F.col("handler_error").isNull()
    ) == b.collect_sorted(decode_bodies(routed_df), "request_id", is_decoded())


def test_supports_per_route_handlers(frame):
    rows = [b.request(0, path="/a/7"), b.request(1, path="/b")]
    routed_df = process_requests(
        frame("requests", rows), [Route("a", "/a/(.*)"), Route("b", "/b")]
    )
    df = apply_handler(routed_df, {"a": lambda request: (200, request.route_param)})
    assert b.collect_sorted(df, "request_id", "response_body") == ['"7"', ""]


def test_job_calls_handler_once_per_accepted_request(spark, data_dir, tmp_path):
    counter = spark.sparkContext.accumulator(0)

    def count_calls(request):
        counter.add(1)
        return 200, 1 // request.request_id

    rows = [b.request(n, authorization=b.bearer({})) for n in range(3)] + [b.request(3)]
    source = f"{data_dir(requests=rows)}/requests.parquet"
    assert (
        answer_requests(spark, source, str(tmp_path), handler=count_calls).count() == 4
    )
    assert counter.value == 3
    (failure,) = spark.read.parquet(f"{tmp_path}/handler_failures").collect()
    assert failure.request_id == 0 and "by zero" in failure.message

    source = f"{data_dir(invocations=[b.invocation(1), b.invocation(2, b'')])}/invocations.parquet"
    answer_invocations(
        spark, source, f"{tmp_path}/direct", handler=lambda call: counter.add(1)
    )
    assert counter.value == 4


def test_empty_plain_text_and_refused_responses(accepted):
    def handler(request):
        request.log(f"seen {request.request_id}", "debug")
        if request.request_id == 5:
            raise CallRefusedError("no stock", 7, 409)
        responses = (
            None,
            (204, None),
            (200, None),
            Response(202, "é", "text/plain"),
            Response(200, 1),
        )
        return responses[request.request_id]

    df = apply_handler(accepted(6), handler)
    envelope = '{"status":"error","data":{"error":"7","message":"no stock"}}'
    assert b.collect_sorted(df, "request_id", *RESPONSE_COLUMNS[:-1]) == [
        ("handled", 200, None, ""),
        ("handled", 204, None, ""),
        ("handled", 200, "application/json", "null"),
        ("handled", 202, "text/plain", "é"),
        ("handler_error", 500, None, ""),
        ("refused", 409, "application/json", envelope),
    ]
    *_, failure_log, refusal_log = b.collect_sorted(df, "request_id", "handler_log")
    assert [entry.level for entry in failure_log] == ["debug", "error"]
    assert [entry.message for entry in refusal_log] == [
        "seen 5",
        "Error: no stock, ErrorMessage: 7",
    ]


def test_handler_receives_only_requested_fields(accepted):
    df = apply_handler(
        accepted(1), lambda request: (200, request.headers), needs=["body"]
    )
    assert df.first().response_body == "{}"


def test_invocation_handler_receives_payload(frame):
    rows = [b.invocation(1, {"n": "\x1f"}), b.invocation(2, b"null")]
    rows.append(b.invocation(3, body_read_error="\x1f\\u001F"))
    responses_df = process_invocations(frame("invocations", rows))
    df = apply_invocation_handler(responses_df, lambda call: call.payload())
    assert b.collect_sorted(df, "invocation_id", "response_body") == [
        r'{"status":"done","data":{"n":"\u001f"}}',
        '{"status":"done","data":null}',
        r'{"status":"error","data":{"error":"\u001f\\u001F",'
        '"message":"error when getting request"}}',
    ]


def test_tokens_leaked_by_handler_are_redacted_in_all_outputs(
    spark, data_dir, tmp_path
):
    def careless(call):
        call.log(call.payload())
        raise ValueError(call.payload())

    token = b.bearer({"sub": "ann"})
    body = json.dumps({"token": token}).encode()
    input_dir = data_dir(
        requests=[b.request(1, authorization=token, body=body)],
        invocations=[b.invocation(1, body)],
    )
    for name, job in ("requests", answer_requests), ("invocations", answer_invocations):
        job(
            spark,
            f"{input_dir}/{name}.parquet",
            f"{tmp_path}/{name}",
            handler=careless,
            debug=True,
        )
    output = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    )
    assert "eyJ" not in output and "Bearer ***" in output
    assert (
        "careless"
        in spark.read.parquet(f"{tmp_path}/requests/handler_failures").first().stack
    )
    assert spark.read.parquet(f"{tmp_path}/requests/handler_log").count() == 1
    log_df = spark.read.parquet(f"{tmp_path}/invocations/function_log")
    assert b.to_multiset(
        log_df.select("level", F.col("stack").contains("careless"))
    ) == {
        ("info", None): 2,
        ("error", True): 1,
    }


async def deferred(request):
    return 200, None


@pytest.mark.parametrize(
    "handler",
    ["text", lambda: 1, lambda a, b, c: 1, lambda request, *, extra: 1, deferred],
)
def test_rejects_invalid_handlers_before_reading_data(spark, tmp_path, handler):
    missing_path = str(tmp_path / "missing")
    with pytest.raises(TypeError, match="neither handler"):
        answer_requests(spark, missing_path, missing_path, handler=handler)
    with pytest.raises(TypeError, match="neither handler"):
        apply_handler_with_context(spark, missing_path, handler)


def test_traceback_reports_location_message_and_cause_of_each_failure():
    def get_traceback(case_id):
        def fail(call):
            if case_id < 2:
                raise ValueError(f"small {case_id}")
            raise KeyError(case_id) from (
                OSError("unreachable") if case_id == 3 else None
            )

        return call_handler(fail, Call(), debug=False).handler_log[-1][2]

    first_tb, second_tb, key_error_tb, chained_tb = map(get_traceback, range(4))
    assert "raise ValueError" in first_tb and second_tb == first_tb.replace(
        "small 0", "small 1"
    )
    assert "raise ValueError" not in key_error_tb and key_error_tb.endswith(
        "KeyError: 2\n"
    )
    assert "OSError: unreachable" in chained_tb and chained_tb.endswith("KeyError: 3\n")
