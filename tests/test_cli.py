"""Tests that CLI commands dispatch to their jobs. Tokens and malformed lines are synthetic."""

import pytest

from callsift.catalog import QUERIES, STREAMS
from callsift.cli import main
from callsift.plans.answers.captures import read_latest_responses
from callsift.plans.answers.upkeep import read_daily_totals
from callsift.plans.triggers.objects import read_objects
from callsift.streaming.answers import read_request_responses
from callsift.streaming.counts import read_log_error_counts
from tests import builders as b


@pytest.fixture
def cli(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_list_prints_all_queries_and_streams(cli, capsys):
    cli("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES) + len(STREAMS)


def test_run_writes_result_alongside_job_outputs(spark, cli, data_dir, tmp_path):
    input_dir = data_dir(invocations=[b.invocation(1)])
    cli("run", "process_invocations", input_dir, tmp_path, "--format", "json")
    assert spark.read.json(f"{tmp_path}/process_invocations").first().outcome == "done"
    assert (tmp_path / "function_log").is_dir()


def test_answer_requests_accepts_routes_handler_and_context(
    spark, cli, data_dir, tmp_path
):
    input_dir = data_dir(
        requests=[
            b.request(1, path="/quota", authorization=b.bearer({"role": "guest"}))
        ],
        route_rules=[b.route_rule(1, "/quota", requires_token=True)],
    )
    cli(
        *("answer-requests", f"{input_dir}/requests.parquet", tmp_path),
        *("--routes", f"{input_dir}/route_rules.parquet"),
        *("--policies", f"{input_dir}/cors_policies.parquet"),
        *("--handler", "callsift.plans.answers.sample_handlers:quota_for_role"),
        *("--context", '{"guest": 3}'),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/responses").first().response_body
        == '{"quota":3}'
    )


def test_answer_invocations_can_log_errors(spark, cli, data_dir, tmp_path):
    input_dir = data_dir(invocations=[b.invocation(1, None)])
    cli(
        "answer-invocations",
        f"{input_dir}/invocations.parquet",
        tmp_path,
        "--log-errors",
    )
    assert spark.read.parquet(f"{tmp_path}/function_log").first().level == "error"


def test_answer_captures_reports_invalid_lines(spark, cli, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    valid_line = b.capture_text(1).replace(", ", ",\r")
    (tmp_path / "in" / "a.jsonl").write_text(
        f"{valid_line}\r\n\n{{\n{{}}\n{valid_line}", newline=""
    )
    cli("answer-captures", tmp_path / "in", tmp_path / "out")
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "bad_value: 0 invalid lines",
        "malformed: 2 invalid lines",
        "missing_field: 1 invalid lines",
    ]
    assert spark.read.json(f"{tmp_path}/out/responses/status_code=200").count() == 2


def test_merge_commands_write_target_tables(spark, cli, data_dir, tmp_path):
    input_dir = data_dir(
        invocations=[b.change_invocation(1, b.at(), "CREATE", ["a"])],
        capture_lines=b.capture_lines(b.capture_text(1)),
    )
    cli("merge-changes", f"{input_dir}/invocations.parquet", tmp_path / "objects")
    cli("merge-recordings", f"{input_dir}/capture_lines.parquet", tmp_path / "latest")
    assert read_objects(spark, f"{tmp_path}/objects").first().object_id == "a"
    assert (
        read_latest_responses(spark, f"{tmp_path}/latest").first().merge_action
        == "inserted"
    )


def test_search_and_stream(spark, cli, frame, tmp_path):
    source = f"{tmp_path}/log_lines.parquet"
    rows = [b.log_line(1, "before"), b.log_line(2, b.crash_header("x"))]
    frame("log_lines", rows).write.save(source)
    cli(
        "search-logs",
        "USER",
        tmp_path,
        tmp_path,
        "--context",
        0,
        "--since",
        "2025-03-09",
    )
    assert b.to_multiset(spark.read.parquet(f"{tmp_path}/hits").select("line_no")) == {
        (2,): 1
    }

    checkpoint_dir = tmp_path / "progress"
    cli("stream", "log_error_counts", source, tmp_path, checkpoint_dir)
    assert read_log_error_counts(spark, str(tmp_path)).first().crashes == 1
    with pytest.raises(SystemExit, match="does not take debug"):
        cli("stream", "log_error_counts", source, tmp_path, checkpoint_dir, "--debug")


def test_stream_accepts_routes_handlers_and_debug(
    spark, cli, frame, data_dir, tmp_path
):
    frame("requests", [b.request(1, method="DELETE")]).write.save(f"{tmp_path}/in")
    cli(
        *(
            "stream",
            "requests",
            tmp_path / "in",
            tmp_path,
            tmp_path / "progress",
            "--debug",
        ),
        *(
            "--routes",
            data_dir(route_rules=[b.route_rule(1, ".*")]) + "/route_rules.parquet",
        ),
        *(
            "--route-handler",
            "route1",
            "callsift.plans.answers.sample_handlers:deny_deletes",
        ),
    )
    (response,) = read_request_responses(spark, str(tmp_path)).collect()
    assert response.response_body.startswith("user function error: denied:\nTraceback")


def test_archive_erase_and_expire(spark, cli, data_dir, tmp_path, capsys):
    rows = [b.request(1, authorization=b.bearer({"sub": "ann"})), b.request(2)]
    (tmp_path / "subjects.txt").write_text("ann\n\n")
    cli("archive", data_dir(requests=rows), tmp_path)
    cli("erase", tmp_path, tmp_path / "subjects.txt", "T1")
    assert "requests: 1 rows erased" in capsys.readouterr().out
    cli("expire", tmp_path, "2025-03-10")
    assert b.to_multiset(
        read_daily_totals(spark, str(tmp_path)).select("expired", "kept")
    ) == {(1, 0): 1}
