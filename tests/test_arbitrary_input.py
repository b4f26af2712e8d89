"""Fuzz tests: corrupt input never fails a job or drops a row. All test data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from callsift.operators.call_logs import function_log
from callsift.operators.crashes import assemble_crash_reports
from callsift.operators.envelopes import build_responses
from callsift.operators.handlers import apply_handler
from callsift.operators.headers import merge_headers
from callsift.operators.objects import decode_triggers
from callsift.operators.router import process_requests
from callsift.operators.token_flaws import with_token_flaw
from callsift.plans.answers.sample_handlers import measure_url
from callsift.plans.logs.lines import classify_lines
from callsift.sources.captures import parse_capture_lines
from tests import builders as b

NUM_ROWS = 3000


@pytest.fixture
def damaged(spark):
    """Return a factory for DataFrames of randomly corrupted strings, including invalid UTF-8."""
    rng = random.Random(14)

    def corrupt(text):
        raw = bytearray(text.encode())
        for _ in range(rng.choice([0, 0, 1, 3])):
            offset = rng.randrange(len(raw))
            raw[offset : offset + 1] = rng.randbytes(rng.randrange(1, 3))
        return bytes(raw)

    def build(**texts):
        rows = [(n, *map(corrupt, texts.values())) for n in range(NUM_ROWS)]
        df = spark.createDataFrame(rows, ["n", *texts])
        return df.withColumns(
            {name: F.col(name).cast("string") for name in texts}
        ).selectExpr(
            "*",
            "TIMESTAMP_NTZ '2025-03-09' AS ts",
            "'orders' AS function_name",
            "CAST(NULL AS string) AS body_read_error",
        )

    return build


def evaluate_and_count(df):
    """Force evaluation of every column and return the row count."""
    return df.select(
        F.sum((F.octet_length(F.to_json(F.struct("*"))) > 0).cast("int"))
    ).first()[0]


def test_corrupt_requests_preserve_row_count(damaged):
    origin = F.struct(F.lit("Origin").alias("name"), F.col("path").alias("value"))
    requests_df = damaged(
        method="POST",
        path="/v1/template/url",
        peer_ip="10.0.0.1",
        name="Authorization",
        value=b.bearer({"sub": "ann", "profile": {"tags": ["a"]}}),
        body='{"data":{"url":"https://a.test"}}',
    ).withColumns(
        {
            "request_id": F.col("n"),
            "headers": F.array(F.struct("name", "value"), origin),
            "body": F.col("body").cast("binary"),
        }
    )
    responses_df = apply_handler(process_requests(requests_df), measure_url)
    assert evaluate_and_count(merge_headers(with_token_flaw(responses_df))) == NUM_ROWS
    handler_errors = {row[0] for row in responses_df.select("handler_error").collect()}
    assert handler_errors == {None, "user function error: missing url"}


def test_corrupt_invocations_preserve_row_count(damaged):
    body = b.change_invocation(1, b.at(), "UPDATE", ["a"], fields={"amount": 12})[
        "body"
    ].decode()
    invocations_df = damaged(body=body).withColumns(
        {"invocation_id": F.col("n"), "body": F.col("body").cast("binary")}
    )
    decoded_df = decode_triggers(invocations_df)
    assert evaluate_and_count(build_responses(decoded_df)) == NUM_ROWS
    assert evaluate_and_count(function_log(decoded_df, errors=True)) == NUM_ROWS


def test_corrupt_capture_lines_preserve_row_count(damaged):
    line = b.capture_text(1, body="YQ==", headers=[{"name": "a", "value": "b"}])
    assert evaluate_and_count(parse_capture_lines(damaged(line=line))) == NUM_ROWS


@pytest.mark.parametrize(
    "line",
    [b.access_line("1m2.5s"), b.record_line("error", "Error: a, ErrorMessage: eyJb")],
)
def test_corrupt_log_lines_preserve_row_count(damaged, line):
    lines_df = damaged(line=line).withColumns(
        {"instance_id": F.lit(1), "line_no": F.col("n")}
    )
    classified_df = classify_lines(lines_df, assemble_crash_reports(lines_df))
    assert evaluate_and_count(classified_df) == NUM_ROWS
