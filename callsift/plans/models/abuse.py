"""Score caller IPs for scanning, token forgery and flooding with a supervised model."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import time_literal
from callsift.operators.peer_profiles import FEATURES, build_peer_features
from callsift.sources.scratch import checkpointed, new_scratch_path
from callsift.sources.tables import claim_output_path, load, write_table

# Score assigned to every IP when no model could be trained.
DEFAULT_SCORE = 0.5
_SCORE_BINS = 10_000


def is_held_out() -> Column:
    """Flag the holdout set: a deterministic, hash-based 25% of IPs used only for evaluation."""
    return F.substring(F.sha2("peer_ip", 256), 1, 1).isin("0", "1", "2", "3")


def train_abuse_model(training_data: DataFrame) -> PipelineModel:
    """Fit a classifier on the ``abusive`` label, or return an empty model if a class is missing.

    Regularised logistic regression tolerates some label noise and has a unique optimum, so the
    scores do not depend on how the training data is partitioned.
    """
    if not training_data.agg(F.bool_or("abusive") & ~F.bool_and("abusive")).first()[0]:
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4),
    ]
    labelled = training_data.withColumn("label", F.col("abusive").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def build_score_column(model: PipelineModel) -> Column:
    """Build a column that scores the features from 0 to 1; higher means more likely abusive.

    Uses a plain expression, as a newly fitted model would serialise its training summary into
    every task.
    """
    if not model.stages:
        return F.lit(DEFAULT_SCORE)
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    log_odds = (
        sum(F.col(name) * weight for name, weight in weights) + regression.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def score_traffic(requests: DataFrame, model_path: str) -> DataFrame:
    """Score the IPs in new traffic with the model saved by ``abusive_peer_scores``."""
    score = build_score_column(PipelineModel.load(model_path)).alias("score")
    return build_peer_features(requests).select("peer_ip", "requests", score)


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute class counts and ROC AUC for the labelled IPs, grouped by ``held_out``.

    AUC is the probability that an abusive IP scores higher than a benign one, and is null if either
    class is missing. It is computed from a fine-grained score histogram to avoid sorting the IPs.
    """
    abusive = F.col("abusive")
    harmless = F.col("harmless")
    negatives_below = (
        F.sum(harmless).over(Window.partitionBy("held_out").orderBy("bin"))
        - harmless / 2
    )
    total_pairs = F.sum(abusive).cast("double") * F.sum(harmless)
    return (
        scored.filter(abusive.isNotNull())
        .groupBy("held_out", F.floor(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(abusive).alias("abusive"), F.count_if(~abusive).alias("harmless")
        )
        .withColumn("won", abusive * negatives_below)
        .groupBy("held_out")
        .agg(
            F.sum(abusive).alias("abusive_peers"),
            F.sum(harmless).alias("harmless_peers"),
            F.try_divide(F.sum("won"), total_pairs).alias("area_under_roc"),
        )
    )


def abusive_peer_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the labelled IPs outside the holdout set, then score every IP.

    The model uses only behavioural features, never the IP itself. Writes ``abuse_model`` (for
    ``score_traffic``) and ``abuse_model_quality`` under ``output``.
    """
    output = output or new_scratch_path(spark, "abuse")
    peers = _build_labelled_peers(
        load(spark, data_dir, "requests"), load(spark, data_dir, "peer_labels")
    )
    scored = peers.withColumn(
        "score", build_score_column(_train_and_save(peers, output))
    )
    write_table(evaluate_auc(scored), f"{output}/abuse_model_quality", "json")
    return scored.select("peer_ip", "requests", "held_out", "score")


def score_later_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 3, 10),
) -> DataFrame:
    """Train on traffic before ``cutoff``, then score the IPs in all traffic from ``cutoff`` on.

    ``score`` comes from the reloaded model and ``score_before_saving`` from the in-memory one.
    Writes ``abuse_model`` and ``later_traffic_quality`` under ``output``.
    """
    output = output or new_scratch_path(spark, "abuse")
    is_before_cutoff = F.col("ts") < time_literal(cutoff)
    requests = load(spark, data_dir, "requests")
    labels = load(spark, data_dir, "peer_labels")
    historical_peers = _build_labelled_peers(requests.filter(is_before_cutoff), labels)
    fitted_model = _train_and_save(historical_peers, output)
    score_cols = {
        "score": build_score_column(PipelineModel.load(f"{output}/abuse_model")),
        "score_before_saving": build_score_column(fitted_model),
    }
    scored = _build_labelled_peers(
        requests.filter(~is_before_cutoff), labels
    ).withColumns(score_cols)
    write_table(evaluate_auc(scored), f"{output}/later_traffic_quality", "json")
    return (
        scored.join(
            historical_peers.select("peer_ip", F.lit(True).alias("seen_before")),
            "peer_ip",
            "left",
        )
        .fillna(False, ["seen_before"])
        .select("peer_ip", "requests", "seen_before", "held_out", *score_cols)
    )


def _build_labelled_peers(requests: DataFrame, labels: DataFrame) -> DataFrame:
    peers = build_peer_features(requests).join(labels, "peer_ip", "left")
    return checkpointed(peers.withColumn("held_out", is_held_out()))


def _train_and_save(peers: DataFrame, output: str) -> PipelineModel:
    model = train_abuse_model(
        peers.filter(~F.col("held_out") & F.col("abusive").isNotNull())
    )
    model.write().overwrite().save(
        claim_output_path(peers.sparkSession, f"{output}/abuse_model")
    )
    return model
