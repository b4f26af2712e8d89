"""Evaluate the ML jobs on held-out data and injected patterns. Tokens are synthetic."""

import hashlib
import random
import re
import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from callsift.cli import main
from callsift.functions.headers import header
from callsift.operators.peer_profiles import compute_outcome_shares
from callsift.operators.route_tables import match_route_table
from callsift.operators.router import OUTCOMES, process_requests
from callsift.plans.models.abuse import abusive_peer_scores, score_later_traffic
from callsift.plans.models.forecast import traffic_forecast
from callsift.plans.models.route_suggestions import route_rule_suggestions
from callsift.plans.models.segments import peer_segments
from callsift.plans.models.templates import error_message_templates
from callsift.sources.tables import load
from tests import builders as b

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()


@pytest.fixture(scope="module", autouse=True)
def session_has_observed(spark):
    """Observe a metric to make the session non-serializable, which the models must tolerate."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def test_abuse_scores_rank_held_out_peers_without_label_leakage(
    spark, recorded, tmp_path
):
    input_dir = recorded("sf0.1")
    labels = (
        pq.read_table(f"{input_dir}/peer_labels.parquet")
        .to_pandas()
        .set_index("peer_ip")
    )
    scores = (
        abusive_peer_scores(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("peer_ip")
    )
    assert scores.score.between(0, 1).all()
    is_held_out = labels.index.map(
        lambda ip: hashlib.sha256(ip.encode()).hexdigest()[0] in "0123"
    )

    holdout = scores.join(labels[is_held_out].dropna().astype(bool), how="inner")
    assert holdout.held_out.all()
    margins = np.subtract.outer(
        *(holdout.score[holdout.abusive == v].values for v in (True, False))
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.8
    report = (
        spark.read.json(f"{tmp_path}/abuse_model_quality").where("held_out").first()
    )
    assert report.area_under_roc == pytest.approx(auc, abs=0.002)

    model_path = f"{tmp_path}/abuse_model"
    main(
        ["score-peers", f"{input_dir}/requests.parquet", model_path, str(tmp_path)],
        spark,
    )
    cli_scores = spark.read.parquet(f"{tmp_path}/peer_scores").toPandas()
    assert np.allclose(cli_scores.score, scores.score[cli_scores.peer_ip], atol=1e-9)

    labels.loc[is_held_out, "abusive"] = True
    labels.reset_index().to_parquet(tmp_path / "peer_labels.parquet")
    shutil.copyfile(f"{input_dir}/requests.parquet", tmp_path / "requests.parquet")
    retrained_scores = abusive_peer_scores(spark, str(tmp_path)).toPandas()
    assert np.allclose(
        retrained_scores.score, scores.score[retrained_scores.peer_ip], atol=1e-9
    )


def test_saved_model_matches_trained_model_on_later_traffic(spark, recorded, tmp_path):
    input_dir = recorded("sf0.1")
    scores = (
        score_later_traffic(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("peer_ip")
    )
    assert np.allclose(scores.score, scores.score_before_saving, rtol=0, atol=1e-9)
    report = (
        spark.read.json(f"{tmp_path}/later_traffic_quality").where("held_out").first()
    )
    assert report.area_under_roc >= 0.8

    requests = pq.read_table(
        f"{input_dir}/requests.parquet", columns=["request_id", "ts", "peer_ip"]
    )
    requests = requests.to_pandas().dropna().drop_duplicates()
    in_test_period = requests.ts >= "2025-03-10"
    assert (
        scores.requests.to_dict()
        == requests.peer_ip[in_test_period].value_counts().to_dict()
    )
    assert (
        scores.seen_before == scores.index.isin(requests.peer_ip[~in_test_period])
    ).all()


def test_single_class_labels_produce_constant_scores(spark, data_dir):
    rows = [
        b.request(n, peer_ip=f"10.0.0.{n % 7}", path=f"/{n % 3}") for n in range(30)
    ]
    labels = [{"peer_ip": f"10.0.0.{n}", "abusive": True} for n in range(7)]
    df = abusive_peer_scores(spark, data_dir(requests=rows * 2, peer_labels=labels))
    assert b.to_multiset(df.select("requests", "score")) == {(5, 0.5): 2, (4, 0.5): 5}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_variance_and_use_nearest_centroid(
    spark, recorded, tmp_path, scale
):
    segments_df = peer_segments(spark, recorded(scale), str(tmp_path))
    profiles_df = compute_outcome_shares(load(spark, recorded(scale), "requests"))
    peers = segments_df.join(profiles_df, ["peer_ip", "requests"]).toPandas()
    shares = peers[list(OUTCOMES)].values
    centroids = peers.groupby("segment")[list(OUTCOMES)].mean()
    assert set(peers.segment) <= set(range(8))

    assigned_sq_dist = ((shares - centroids.loc[peers.segment].values) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((shares[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.97
    assert assigned_sq_dist.sum() <= 0.4 * ((shares - shares.mean(axis=0)) ** 2).sum()

    saved_segments = (
        spark.read.parquet(f"{tmp_path}/segments").toPandas().sort_values("segment")
    )
    assert list(saved_segments.peers) == list(peers.groupby("segment").size())
    assert np.allclose(saved_segments[list(OUTCOMES)], centroids)


def test_identical_profiles_form_single_segment(spark, data_dir):
    rows = [b.request(n, peer_ip=f"10.0.0.{n % 2}") for n in range(5)]
    assert b.to_multiset(
        peer_segments(spark, data_dir(requests=rows)).select("segment")
    ) == {(0,): 2}


def test_forecast_outperforms_hourly_mean_on_held_out_day(spark, recorded):
    forecasts = traffic_forecast(spark, recorded("sf0.1")).toPandas()
    assert set(forecasts.groupby("function_name").size()) == {24}
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    squared_error = (
        forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0) ** 2
    ).sum()
    assert squared_error.forecast < squared_error.baseline


def test_forecast_excludes_target_day_from_training(spark, data_dir):
    day_seconds = 86400
    history = [
        b.request(n, b.at(7200 - days * day_seconds))
        for n, days in enumerate([1, 1, 1, 5])
    ] * 2
    target = [b.request(10, b.at(7300)), b.request(11, function_name="new")]
    backtest_df = traffic_forecast(spark, data_dir(requests=history + target))
    forecast_df = traffic_forecast(spark, data_dir(requests=history), date(2025, 3, 9))
    assert b.to_multiset(backtest_df.drop("actual")) == b.to_multiset(
        forecast_df.drop("actual")
    )
    assert b.to_multiset(backtest_df.drop("forecast")) == b.to_multiset(
        ("orders", b.at(3600 * hour), *((1, 2.0) if hour == 2 else (0, 0.0)))
        for hour in range(24)
    )


def test_templates_mask_variable_tokens_and_flag_new_errors(spark, data_dir):
    rng = random.Random(12)
    texts = [
        b.record_line(
            "error", f"quota reached: team {team} of site {site} used {n} calls"
        )
        for n, (team, site) in enumerate(zip(WORDS * 2, rng.sample(WORDS, 12) * 2))
    ]
    texts += [
        b.crash_header(f'key "{w} {w}" is locked at 0x{n}f.')
        for n, w in enumerate(WORDS)
    ]
    texts += [b.record_line("info", "no error"), None]
    rows = [b.log_line(n, text) for n, text in enumerate(texts)] * 2
    new_error = "quota reached: team leader is away, used eyJsecret calls"
    rows.append(b.log_line(99, b.record_line("error", new_error), ts=b.at(3 * 86400)))

    df = error_message_templates(spark, data_dir(log_lines=rows))
    assert b.to_multiset(
        df.select("source", "template", "messages", "wordings", "is_new")
    ) == b.to_multiset(
        [
            (
                "record",
                "quota reached: team <*> of site <*> used <*> calls",
                24,
                12,
                False,
            ),
            ("crash", "key <*> is locked at <*>.", 12, 1, False),
            (
                "record",
                "quota reached: team leader is away, used *** calls",
                1,
                1,
                True,
            ),
        ]
    )


def test_suggested_rules_match_unseen_valid_paths_and_reject_scans(spark, data_dir):
    rng = random.Random(13)
    scanner_paths = ["/admin", "/.env", "/backup.zip", "/docs/.git", "/oak/7.bak"]

    def generate_valid_path():
        name = "".join(rng.choices(WORDS, k=3))
        number = rng.randrange(9999)
        return rng.choice([f"/items/{number}", "/search.v2", f"/docs/{name}", "/known"])

    token = b.bearer({"sub": "ann"})
    rows = [
        b.request(
            n,
            path=generate_valid_path(),
            peer_ip=f"10.0.0.{n % 20}",
            authorization=token,
        )
        for n in range(600)
    ]
    rows += [
        b.request(n, path=rng.choice(scanner_paths), peer_ip=f"10.9.9.{n % 20}")
        for n in range(600, 999)
    ]
    input_dir = data_dir(requests=rows, route_rules=[b.route_rule(1, "/known")])
    rules = route_rule_suggestions(spark, input_dir).collect()

    def matches_any_rule(path):
        return any(re.fullmatch(rule.path_regex, path) for rule in rules)

    expected = {"/items/[0-9]+", r"/search\.v2", "/docs/[^/.][^/]*"}
    assert {rule.path_regex for rule in rules} == expected
    assert all(rule.methods == ["POST"] and rule.requires_token for rule in rules)
    assert all(
        matches_any_rule(path)
        for path in {generate_valid_path() for _ in range(200)} - {"/known"}
    )
    assert not any(map(matches_any_rule, scanner_paths))


def test_infers_deep_route_and_counts_requests_with_null_peer_ip(spark, data_dir):
    token = b.bearer({})
    names = [prefix + suffix for prefix in WORDS for suffix in WORDS]
    rows = [
        b.request(
            n,
            path=f"/a/b/c/d/e/f/{name}",
            peer_ip=f"10.0.0.{n % 5}",
            authorization=token,
        )
        for n, name in enumerate(names)
    ]
    rows.append(b.request(200, path="/a/b/c/d/e/f/g", peer_ip=None, method="PUT"))
    rows.append(b.request(201, path="/x" * 5000, authorization=token))
    (rule,) = route_rule_suggestions(spark, data_dir(requests=rows)).collect()
    assert rule.path_regex == "/a/b/c/d/e/f/[^/.][^/]*"
    assert (rule.methods, rule.requests, rule.callers) == (["POST", "PUT"], 145, 5)


def test_rules_from_first_week_generalize_to_second_week(spark, recorded, tmp_path):
    input_dir = recorded("sf0.1")
    in_test_period = F.col("ts") >= "2025-03-10"
    requests_df = load(spark, input_dir, "requests")
    rules_df = load(spark, input_dir, "route_rules")
    requests_df.where(~in_test_period).write.parquet(f"{tmp_path}/requests.parquet")
    rules_df.write.parquet(f"{tmp_path}/route_rules.parquet")
    suggestions_df = route_rule_suggestions(spark, str(tmp_path)).selectExpr(
        "*",
        "0 AS priority",
        "0L AS rule_id",
        "'new' AS route_id",
        "true AS has_handler",
    )
    unmatched_df = process_requests(requests_df.where(in_test_period), rules_df).where(
        "route_id IS NULL"
    )
    # Among abusive peers, token forgers and flooders use valid paths; scanners never send a token.
    peers_df = requests_df.groupBy("peer_ip").agg(
        F.bool_and(header("authorization") == "").alias("bare")
    )
    peer_type = F.when(~F.col("abusive"), "harmless").when(
        F.col("abusive") & F.col("bare"), "scanner"
    )
    match_rates = dict(
        match_route_table(
            unmatched_df.select(requests_df.columns), suggestions_df.checkpoint()
        )
        .join(
            peers_df.join(load(spark, input_dir, "peer_labels"), "peer_ip"), "peer_ip"
        )
        .groupBy(peer_type)
        .agg(F.count("rule_id") / F.count("*"))
        .collect()
    )
    assert match_rates["harmless"] > 0.6 and match_rates["scanner"] < 0.05
