"""Test the physical plan properties that determine whether a job scales to large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callsift.catalog import QUERIES
from callsift.operators.crashes import assemble_crash_reports
from callsift.operators.envelopes import process_invocations
from callsift.operators.lookup import join_splitting_hot_keys, with_key_totals
from callsift.operators.ordered import scan_in_order
from callsift.operators.peer_profiles import build_peer_features
from callsift.operators.router import process_requests
from callsift.plans.logs.lines import classify_lines
from callsift.sources.captures import parse_capture_lines, is_valid
from callsift.sources.responses import select_storable_columns
from callsift.sources.schemas import TABLES
from callsift.sources.tables import load


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to mimic large inputs."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    new_session.conf.set("spark.sql.debug.maxToStringFields", 200)
    return new_session


def test_router_parses_once_without_shuffle(session, recorded, plan_of):
    responses_df = process_requests(load(session, recorded("sf0.001"), "requests"))
    predicate = (F.col("function_name") == "orders") & (
        F.col("outcome") == "unauthorized"
    )
    plan = plan_of(select_storable_columns(responses_df).filter(predicate))
    assert not re.search("Exchange|Python|Sort", plan)
    assert plan.count("parseJson") == 1
    assert "EqualTo(function_name,orders)" in plan
    assert "body" not in plan.split("ReadSchema")[1]


def test_process_invocations_parses_once_without_shuffle(session, recorded, plan_of):
    plan = plan_of(
        select_storable_columns(
            process_invocations(load(session, recorded("sf0.001"), "invocations"))
        )
    )
    assert not re.search("Exchange|Python|Sort", plan)
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize("name", ["match_route_table", "classify_cors_by_policy"])
def test_small_config_tables_are_broadcast(session, recorded, plan_of, name):
    plan = plan_of(QUERIES[name](session, recorded("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.split("BroadcastQueryStage")[0]


@pytest.mark.parametrize(
    "name",
    [
        "auth_failure_report",
        "claim_profile",
        "expired_token_use",
        "payload_schema_profile",
        "peer_sessions",
        "replay_sample",
        "shared_tokens",
        "subject_activity",
        "tampered_tokens",
        "traffic_rollup",
        "trigger_activity",
        "unfinished_changes",
    ],
)
def test_reports_scan_and_parse_once_without_shuffling_large_columns(
    session, recorded, plan_of, name
):
    plan = plan_of(QUERIES[name](session, recorded("sf0.001")))
    assert (plan.count("FileScan"), plan.count("parseJson")) == (1, 1)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
    assert not re.search(r"Exchange .*\b(headers|body|claims_json|payload_json)#", plan)


@pytest.mark.parametrize("name", ["replay_sample", "top_not_found_paths"])
def test_top_n_limit_is_applied_before_shuffle(session, recorded, plan_of, name):
    plan = plan_of(QUERIES[name](session, recorded("sf0.001")))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_largest_codegen_stages_stay_below_jit_method_size_limit(
    session, recorded, capsys
):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    tables = {name: load(session, recorded("sf0.001"), name) for name in TABLES}
    lines_df = tables["log_lines"]
    captures_df = parse_capture_lines(tables["capture_lines"]).filter(is_valid())
    stages = {
        "router": select_storable_columns(process_requests(tables["requests"])),
        "configured router": select_storable_columns(
            process_requests(
                tables["requests"], tables["route_rules"], tables["cors_policies"]
            )
        ),
        "captures": select_storable_columns(process_requests(captures_df)),
        "log split": classify_lines(lines_df, assemble_crash_reports(lines_df)),
        "features": build_peer_features(tables["requests"]),
    }
    method_sizes = {}
    for name, df in stages.items():
        df.explain("codegen")
        method_sizes[name] = max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )
    assert max(method_sizes.values()) < 8000, str(method_sizes)


@pytest.mark.parametrize(
    ("hot_key", "second"), [("1", "id"), ("null", "id"), ("1", "0")]
)
def test_hot_key_is_spread_across_partitions_even_with_equal_timestamps(
    session, hot_key, second
):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(50_000).selectExpr(
        "id",
        f"if(id % 10 = 0, id, {hot_key}) AS key",
        f"timestampadd(SECOND, {second}, TIMESTAMP_NTZ '2025-03-09') AS ts",
    )
    for result_df in (
        join_splitting_hot_keys(
            skewed_df, session.range(50_000).toDF("key"), "key", ["id"], "left"
        ),
        with_key_totals(skewed_df, ["key"], ["id"], size=(F.sum, F.lit(1))),
        scan_in_order(skewed_df, ["key"], "id", previous={"before": F.col("id")}),
    ):
        rows = result_df.withColumn("task", F.spark_partition_id()).collect()
        partition_sizes = Counter(row.task for row in rows)
        assert partition_sizes.total() == 50_000
        assert max(partition_sizes.values()) < 0.15 * 50_000
