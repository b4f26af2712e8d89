"""Test log parsing, redaction and search. Passwords and tokens are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from callsift.functions import secrets
from callsift.operators import lookup
from callsift.operators.crashes import assemble_crash_reports, expand_report_lines
from callsift.operators.log_lines import with_access_entry
from callsift.plans.logs.lines import (
    redact_log_secrets,
    search_logs,
    split_instance_logs,
)
from tests import builders as b


def numbered_log_lines(texts):
    return [b.log_line(line_no, text) for line_no, text in enumerate(texts, start=1)]


def test_durations_are_exact_up_to_64_bits(frame):
    durations = {
        "850ns": 850,
        "0.9ns": 0,
        "15.2µs": 15_200,
        "15.2us": None,
        "15.2\u03bcs": None,
        "0.0000019ms": 1,
        "4.35s": 4_350_000_000,
        "1m0.5s": 60_500_000_000,
        "2m3ms": 120_003_000_000,
        "0." + "9" * 60 + "s": 999_999_999,
        "0" * 60 + "1s": 10**9,
        "9223372036.854775807s": 2**63 - 1,
        "9223372036.854775808s": None,
        "153722868m0s": None,
        "1m": None,
        "1.s": None,
        "1h1m1s": None,
        "1s\n": None,
        "1s \r ": 10**9,
    }
    df = with_access_entry(
        frame("log_lines", numbered_log_lines(map(b.access_line, durations)))
    )
    assert (
        dict(zip(durations, b.collect_sorted(df, "line_no", "access.duration_ns")))
        == durations
    )


def test_parses_access_line_fields(frame):
    texts = [
        b.access_line(
            url="https://h:1/a%20b?next=/c?d", peer="[2001:db8::1]", status="007"
        ),
        b.access_line(url="ftp://h/p"),
        b.access_line(size=str(2**63)),
        " " + b.access_line(),
        None,
    ]
    valid_entry, *invalid_entries = b.collect_sorted(
        with_access_entry(frame("log_lines", numbered_log_lines(texts))),
        "line_no",
        "access",
    )
    assert tuple(valid_entry) == ("GET", "/a%20b", "2001:db8::1", 7, 29, 1_500_000)
    assert invalid_entries == [None] * 4


def test_secrets_are_redacted_and_counted(frame):
    cases = {
        "Config: {{f} {h 1 u pw true} {h 2 u two false}}": (
            "Config: {{f} {h 1 u *** true} {h 2 u two false}}",
            1,
            0,
        ),
        "Config: { 0   false} {h 1 u pw true}": (
            "Config: { 0   false} {h 1 u pw true}",
            0,
            0,
        ),
        "Config: { 1  eyJ$1 true} eyJ": ("Config: { 1  *** true} ***", 1, 1),
        " Config: {h 1 u pw true}": (" Config: {h 1 u pw true}", 0, 0),
        "xeyJa.eyJb-_.c] EYJ eyJé": ("x***] EYJ ***é", 0, 2),
        None: (None, 0, 0),
    }
    line = F.col("line")
    output_cols = (
        secrets.redact(line),
        secrets.password_count(line),
        secrets.token_count(line),
    )
    assert b.collect_sorted(
        frame("log_lines", numbered_log_lines(cases)), "line_no", *output_cols
    ) == [*cases.values()]


@pytest.mark.parametrize("block_lines", [1, 4, 2**16])
def test_crash_reports_are_independent_of_block_boundaries(frame, block_lines):
    rng = random.Random(9)
    kinds = ["call()"] * 12 + ["head", "site", " \r", None, "lost"]
    line_kinds = (
        ["head"] + ["call()"] * 150 + ["site", " \r"] + rng.choices(kinds, k=900)
    )
    kind_by_line = {
        n: kind for n, kind in enumerate(line_kinds, start=-20) if kind != "lost"
    }

    expected = []
    for start in (n for n, kind in kind_by_line.items() if kind == "head"):
        end = start + 1
        while kind_by_line.get(end) in ("call()", "site"):
            end += 1
        sites = [
            f"/app/handlers/{n}" for n in range(start, end) if kind_by_line[n] == "site"
        ]
        expected.append(
            (start, end - start, (sites + [None])[0], kind_by_line.get(end) == " \r")
        )

    def format_line(n, kind):
        return {"head": b.crash_header("x"), "site": f"\t/app/handlers/{n} +0x1"}.get(
            kind, kind
        )

    rows = [b.log_line(n, format_line(n, kind)) for n, kind in kind_by_line.items()] * 2
    rng.shuffle(rows)
    reports_df = assemble_crash_reports(
        frame("log_lines", rows), block_lines=block_lines
    )
    assert b.to_multiset(
        reports_df.select("line_no", "line_count", "site", "complete")
    ) == b.to_multiset(expected)
    assert b.to_multiset(expand_report_lines(reports_df, block_lines)) == b.to_multiset(
        (1, start, n)
        for start, count, *_ in expected
        for n in range(start, start + count)
    )


@pytest.mark.parametrize("limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_search_filters_by_text_function_and_time_with_context(
    spark, data_dir, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    texts = {1: "A.*", 2: "aa", 3: None, 4: "xa.* eyJsecret", 6: "far", 9: "a.*"}
    rows = [b.log_line(n, text, ts=b.at(n)) for n, text in texts.items()]
    rows.append(
        b.log_line(5, "a.*", instance_id=2, ts=b.at(5), function_name="billing")
    )
    result_df = search_logs(
        spark, data_dir(log_lines=rows * 2), "A.*", 1, "orders", b.at(4), b.at(9)
    )
    assert b.collect_sorted(
        result_df, "line_no", "line_no", "is_hit", "clean_line"
    ) == [
        (3, False, None),
        (4, True, "xa.* ***"),
    ]


def test_output_log_tables_preserve_all_lines_and_redact_secrets(
    spark, data_dir, tmp_path
):
    texts = [
        "Config:  &{{f} {host 6379 user secret true} f}",
        b.access_line(url="http://h/eyJsecret"),
        '{"level":"error","message":"Error: ey\\u004asecret, ErrorMessage: eyJsecret"}',
        b.crash_header("bad token eyJsecret"),
        "\t/app/handlers/eyJsecret",
        "",
        None,
    ]
    input_dir = data_dir(log_lines=numbered_log_lines(texts) * 2)
    for _ in range(2):
        classified_df = split_instance_logs(spark, input_dir, str(tmp_path))
    assert b.collect_sorted(classified_df, "line_no", "error_detail") == [
        None,
        None,
        "eyJsecret",
        *[None] * 4,
    ]
    expected_counts = {
        "access": 1,
        "records": 1,
        "crashes": 1,
        "crash_lines": 2,
        "unrecognised": 3,
    }
    expected_counts["line_kinds"] = len(texts)
    outputs = {
        name: spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name in expected_counts
    }
    assert {name: len(rows) for name, rows in outputs.items()} == expected_counts
    assert "secret" not in str(outputs)

    redact_log_secrets(spark, input_dir, str(tmp_path))
    redacted_df = spark.read.parquet(f"{tmp_path}/clean_lines")
    assert b.to_multiset(redacted_df.select("ts", "function_name")) == {
        (b.MIDNIGHT, "orders"): len(texts)
    }
