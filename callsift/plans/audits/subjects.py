"""Audits of subject activity. A subject is a token's non-empty, unverified ``sub`` claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.times import day_of
from callsift.operators.bearer import claim, validate_bearer, with_subject
from callsift.operators.components import connected_components
from callsift.operators.copies import deduplicate_requests
from callsift.operators.lookup import with_key_totals
from callsift.operators.router import has_outcome, process_requests
from callsift.sources.scratch import new_scratch_path
from callsift.sources.tables import load, write_table

# 2**14 registers: at most 16 KB per sketch, and a standard error below one percent.
SKETCH_PRECISION = 14


def subject_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subject's distinct requests, functions, IPs, active period and latest role."""
    requests = deduplicate_requests(
        with_subject(
            process_requests(load(spark, data_dir, "requests"), every_token=True)
        ),
        "sub",
        "ts",
        "function_name",
        "peer_ip",
        claim("role").alias("role"),
        has_outcome("handled").alias("handled"),
    )
    # Pre-aggregate, because Spark expands the input rows to compute multiple distinct counts.
    pre_aggregated = requests.groupBy("sub", "function_name", "peer_ip").agg(
        F.count("*").alias("requests"),
        F.count_if("handled").alias("handled"),
        F.min("ts").alias("first_ts"),
        F.max(F.struct("ts", "request_id", "role")).alias("last"),
    )
    return pre_aggregated.groupBy("sub").agg(
        F.sum("requests").alias("requests"),
        F.sum("handled").alias("handled"),
        F.count_distinct("function_name").alias("function_count"),
        F.count_distinct("peer_ip").alias("peers"),
        F.min("first_ts").alias("first_ts"),
        F.max("last")["ts"].alias("last_ts"),
        F.max("last")["role"].alias("last_role"),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subjects that are transitively connected through shared IP addresses.

    This shows the reach of a stolen token or a ring of accounts. Each cluster uses its minimum
    subject as its ID and includes counts of its distinct ``subjects`` and ``peers``.
    """
    requests = load(spark, data_dir, "requests").filter(F.col("peer_ip").isNotNull())
    # Prefix node IDs by type so that a subject cannot collide with an identical IP address.
    edges = with_subject(validate_bearer(requests)).select(
        F.concat(F.lit("s"), "sub").alias("subject"),
        F.concat(F.lit("p"), "peer_ip").alias("peer"),
    )
    node, sub = F.col("node"), F.col("sub")
    members = connected_components(edges.distinct()).withColumn(
        "sub", F.when(node.startswith("s"), F.substr(node, F.lit(2)))
    )
    clustered = with_key_totals(
        members,
        ["component"],
        ["node"],
        cluster_id=(F.min, sub),
        subjects=(F.sum, sub.isNotNull().cast("bigint")),
        peers=(F.sum, sub.isNull().cast("bigint")),
    )
    return clustered.filter(sub.isNotNull()).select(
        "sub", "cluster_id", "subjects", "peers"
    )


def build_daily_subject_sketches(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of subjects per function and day, unaffected by duplicates."""
    return (
        with_subject(validate_bearer(requests))
        .groupBy("function_name", day_of(F.col("ts")).alias("day"))
        .agg(F.hll_sketch_agg("sub", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_active_subjects(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct subjects using only the daily sketches."""
    day_offset = F.col("days_later")
    daily_estimate = F.max(F.when(day_offset == 0, F.hll_sketch_estimate("sketch")))
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy("function_name", F.date_add("day", day_offset).alias("day"))
        .agg(
            daily_estimate.alias("subjects_1d"),
            F.greatest(
                daily_estimate, F.hll_sketch_estimate(F.hll_union_agg("sketch"))
            ).alias("subjects_7d"),
        )
        .filter(F.col("subjects_1d").isNotNull())
    )


def approx_active_subjects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and seven-day active subjects per function, from stored daily sketches."""
    sketches = build_daily_subject_sketches(load(spark, data_dir, "requests"))
    path = f"{output or new_scratch_path(spark, 'active-subjects')}/subject_sketches"
    return estimate_active_subjects(write_table(sketches, path))
