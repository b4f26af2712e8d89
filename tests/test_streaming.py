"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from callsift.catalog import STREAMS
from callsift.operators.routes import Route
from callsift.plans.answers import invocations
from callsift.plans.answers.sample_handlers import check_change, deny_deletes
from callsift.streaming import (
    alerts,
    answers,
    copies,
    counts,
    preflights,
    runtime,
    sessions,
    upserts,
)
from callsift.streaming.runtime import StreamSettings
from tests import awkward
from tests import builders as b
from tests.expected import run_reference_sql

JOBS = {
    "requests": ("requests", answers.read_request_responses),
    "invocations": ("invocations", answers.read_invocation_responses),
    "outcome_windows": ("requests", counts.read_outcome_windows),
    "log_error_counts": ("log_lines", counts.read_log_error_counts),
    "auth_failure_alerts": ("requests", alerts.read_auth_failure_alerts),
    "subject_sessions": ("requests", sessions.read_subject_sessions),
    "preflight_followups": ("requests", preflights.read_preflight_followups),
    "object_upserts": ("invocations", upserts.read_object_upserts),
}


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "source").mkdir()
    paths = (str(tmp_path / name) for name in ("source", "output", "progress"))
    return StreamSettings(*paths)


def write_source_file(settings, table, rows, days_old=0):
    file = Path(settings.source, f"{len(os.listdir(settings.source))}.parquet")
    pq.write_table(b.to_arrow_table(table, rows), file)
    os.utime(file, (time.time(), time.time() - days_old * 86400))


def count_rows_per_file(settings):
    files = [
        *Path(settings.output).rglob("*.parquet"),
        *Path(settings.progress).rglob("*.parquet"),
    ]
    return {file: pq.read_metadata(file).num_rows for file in files}


@pytest.fixture
def run(spark, settings):
    """Return a function that writes source rows, runs a streaming job and reads its output."""

    def write_and_run(job, rows, days_old=0):
        table, read_output = JOBS[job]
        write_source_file(settings, table, rows, days_old)
        STREAMS[job](spark, settings).awaitTermination()
        return read_output(spark, settings.output)

    return write_and_run


@pytest.mark.parametrize("job", JOBS)
def test_stream_handles_unordered_data_crash_old_file_and_idle_restart(
    spark, settings, run, data_dir, job
):
    table, read_output = JOBS[job]
    rows = awkward.generate_tables()[table]
    run(job, rows[0::3])

    original_for_each_batch = runtime.for_each_batch

    def crash_before_commit(stream_df, settings, write_batch, **options):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("lost the machine")

        return original_for_each_batch(stream_df, settings, write_and_crash, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "for_each_batch", crash_before_commit)
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            run(job, rows[1::3])

    run(job, rows[2::3], days_old=30)
    STREAMS[job](spark, settings).awaitTermination()
    _, expected = run_reference_sql(f"stream_{job}", data_dir(**{table: rows}))
    assert b.to_multiset(read_output(spark, settings.output)) == expected


def test_late_request_merges_two_sessions_across_midnight(run):
    def make_request(request_id, minute):
        return b.request(
            request_id, b.at(60 * minute), authorization=b.bearer({"sub": "ann"})
        )

    assert (
        run("subject_sessions", [make_request(1, -30), make_request(2, 30)]).count()
        == 2
    )
    merged_df = run("subject_sessions", [make_request(3, 0), make_request(1, -30)])
    assert b.to_multiset(merged_df) == {("ann", b.at(-1800), b.at(1800), 3, 3): 1}


def test_preflight_retains_earliest_followup_across_midnight(run):
    origin = ("Origin", "https://a.test")
    preflight_headers = [origin, ("Access-Control-Request-Method", "post")]
    steps = [
        (
            b.request(1, b.at(-4), method="OPTIONS", headers=preflight_headers),
            (None, None),
        ),
        (b.request(2, b.at(6), headers=[origin]), (2, 10_000_000)),
        (b.request(3, b.at(1), headers=[origin]), (3, 5_000_000)),
        (b.request(4, b.at(-40_000), headers=[origin]), (3, 5_000_000)),
    ]
    for row, followup in steps:
        assert b.to_multiset(run("preflight_followups", [row])) == {
            (1, True, *followup): 1
        }


def test_late_requests_are_quarantined_once(spark, settings, run):
    on_time = b.request(1, stored_at=b.at(3600))
    late = b.request(2, stored_at=b.at(3600, 1))
    run("outcome_windows", [on_time, late])
    windows_df = run("outcome_windows", [late])
    assert b.to_multiset(windows_df) == {
        (b.MIDNIGHT, "orders", "unauthorized", 1, 0): 1
    }
    quarantined_df = spark.read.parquet(f"{settings.output}/too_late")
    assert b.to_multiset(quarantined_df.select("request_id")) == {(2,): 1}


def test_upserts_objects_per_batch_and_quarantines_malformed_calls(
    spark, settings, run
):
    malformed = b.invocation(9, b"[]")
    assert (
        run(
            "object_upserts",
            [b.change_invocation(1, b.at(1), "CREATE", ["a"]), malformed],
        ).count()
        == 1
    )
    assert run(
        "object_upserts", [b.change_invocation(3, b.at(3), "DELETE", ["a"]), malformed]
    ).isEmpty()
    assert run(
        "object_upserts", [b.change_invocation(2, b.at(2), "CREATE", ["a"])]
    ).isEmpty()
    assert b.to_multiset(upserts.read_rejected_calls(spark, settings.output)) == {
        (9, "error when unmarshl request", "not a JSON object"): 1
    }


@pytest.mark.parametrize("limit", [0, 3])
def test_deduplicates_across_batches_in_dense_and_sparse_hours(run, monkeypatch, limit):
    monkeypatch.setattr(copies, "BROADCAST_LIMIT_IDS", limit)
    lines = [b.log_line(n, None, ts=b.at(-1 if n < 2 else 0)) for n in range(10)]
    run("log_error_counts", lines[1:-1])
    counts_df = run("log_error_counts", lines)
    assert b.collect_sorted(counts_df, "hour_start", "line_count") == [2, 8]


@pytest.mark.parametrize(
    "job",
    [
        "object_upserts",
        "subject_sessions",
        "preflight_followups",
        "auth_failure_alerts",
    ],
)
def test_rows_written_per_batch_do_not_grow_with_table_size(settings, run, job):
    preflight_headers = [
        ("Origin", "https://a.test"),
        ("Access-Control-Request-Method", "POST"),
    ]
    make_row = {
        "object_upserts": lambda n: b.change_invocation(n, b.at(n), "CREATE", [str(n)]),
        "subject_sessions": lambda n: b.request(
            n, authorization=b.bearer({"sub": str(n)})
        ),
        "preflight_followups": lambda n: b.request(
            n, method="OPTIONS", headers=preflight_headers
        ),
        "auth_failure_alerts": lambda n: b.request(n, peer_ip=str(n // 5)),
    }[job]

    def measure_rows_written(start, end):
        existing_files = count_rows_per_file(settings)
        run(job, [make_row(n) for n in range(start, end)])
        return sum(
            count
            for file, count in count_rows_per_file(settings).items()
            if file not in existing_files
        )

    _, small_table_writes, _, large_table_writes = (
        measure_rows_written(*ids) for ids in pairwise([0, 100, 110, 1000, 1010])
    )
    assert 10 <= small_table_writes == large_table_writes <= 20


def test_batch_is_visible_only_after_all_tables_are_written(spark, settings, run):
    def failing_write(*args):
        raise RuntimeError("lost the machine")

    run("invocations", [b.invocation(1)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(invocations, "write_table", failing_write)
        run("invocations", [b.invocation(2)])
    assert spark.read.parquet(f"{settings.output}/responses").count() == 2
    assert answers.read_invocation_responses(spark, settings.output).count() == 1
    assert b.to_multiset(run("invocations", []).select("log_records")) == {(1,): 2}


def test_invocation_stream_accepts_handler_and_logs_errors(spark, settings):
    write_source_file(
        settings,
        "invocations",
        [b.change_invocation(1, b.at(), "CREATE", ["a"]), b.invocation(2, b"")],
    )
    answers.start_invocations(
        spark, settings, check_change, log_errors=True
    ).awaitTermination()
    log_df = spark.read.parquet(f"{settings.output}/function_log").filter(
        "message NOT LIKE 'Request%'"
    )
    assert b.collect_sorted(log_df, "invocation_id", "level", "message") == [
        ("info", "Changed: 1"),
        ("error", "Error: error when unmarshl request, ErrorMessage: empty body"),
    ]


def test_release_build_logs_stack_trace_but_omits_it_from_response(spark, settings):
    write_source_file(
        settings,
        "requests",
        [b.request(1, method="DELETE", authorization=b.bearer({}))],
    )
    query = answers.start_requests(
        spark, settings, [Route("all", ".*")], handler=deny_deletes
    )
    query.awaitTermination()
    (failure,) = answers.read_handler_failures(spark, settings.output).collect()
    assert failure.message == "user function error: denied:Bearer ***"
    assert "deny_deletes" in failure.stack and "eyJ" not in failure.stack
    assert (
        answers.read_request_responses(spark, settings.output).first().response_body
        == ""
    )


def test_long_running_stream_accepts_routes_and_handler(spark, settings):
    interval_settings = replace(
        settings, interval=timedelta(milliseconds=200), batch_bytes=1
    )
    for request_id in (1, 2):
        write_source_file(settings, "requests", [b.request(request_id)])
    query = answers.start_requests(
        spark,
        interval_settings,
        [Route("all", ".*")],
        handler=lambda request: (200, request.request_id),
    )
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress.batchId >= 1
    finally:
        query.stop()
    responses_df = answers.read_request_responses(spark, settings.output)
    assert b.collect_sorted(responses_df, "request_id", "response_body") == ["1", "2"]


def test_active_deployment_controls_error_details_in_response(spark, frame, settings):
    def hook(request):
        raise ValueError("no such hook")

    builds = [
        (1, b.at(10), True),
        (3, b.at(20), False),
        (2, b.at(20), True),
        (4, b.at(30), None),
    ]
    columns = "deployment_id", "deployed_at", "debug_build", "function_name"
    rows = [
        b.request(second, b.at(second), path="/hook") for second in (9, 10, 19, 20, 30)
    ]
    rows += [
        b.request(40, b.at(15), path="/ping"),
        b.request(41, b.at(15), path="/other"),
    ]
    write_source_file(settings, "requests", rows)
    answers.start_requests(
        spark,
        settings,
        frame(
            "route_rules",
            [b.route_rule(1, f"/{name}", route_id=name) for name in ("hook", "ping")],
        ),
        handler={"hook": hook, "ping": lambda request: (200, "pong")},
        deployments=frame(
            "deployments", [dict(zip(columns, [*build, "orders"])) for build in builds]
        ),
    ).awaitTermination()

    responses_df = answers.read_request_responses(spark, settings.output)
    responses = b.collect_sorted(
        responses_df, "request_id", "status_code", "response_body"
    )
    assert [status for status, _ in responses] == [500, 500, 500, 500, 500, 200, 404]
    assert ["no such hook" in body for _, body in responses[:5]] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert [body for _, body in responses[3:6]] == ["", "", '"pong"']
    failures_df = answers.read_handler_failures(spark, settings.output).filter(
        "stack LIKE '%hook%'"
    )
    assert b.collect_sorted(failures_df, "request_id", "request_id") == [
        9,
        10,
        19,
        20,
        30,
    ]
