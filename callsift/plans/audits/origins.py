"""Audit of cross-origin requests denied by each function's CORS policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import ascii_lower
from callsift.operators.columns import with_pushdown_barrier
from callsift.operators.copies import deduplicate_requests
from callsift.operators.cors import classify_cors_by_policy
from callsift.operators.router import has_outcome, process_requests
from callsift.sources.tables import load


def cors_denial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated CORS denials by function, origin and reason.

    Only browsers enforce a denial, so ``handled_anyway`` counts the denied calls that still reached
    a handler. ``origin`` is lowercased, and empty for a preflight without an origin.
    """
    classified = classify_cors_by_policy(
        load(spark, data_dir, "requests"), load(spark, data_dir, "cors_policies")
    ).withColumn("denial", with_pushdown_barrier(F.col("cors_denial")))
    # CORS policies do not affect routing outcomes, so only the denied requests need to be routed.
    denied = deduplicate_requests(
        process_requests(
            classified.dropna(subset=["denial"]), load(spark, data_dir, "route_rules")
        ),
        "ts",
        "function_name",
        "peer_ip",
        ascii_lower(F.col("origin")).alias("origin"),
        "denial",
        (F.col("cors_kind") == "preflight").alias("preflight"),
        has_outcome("handled").alias("handled"),
    )
    return denied.groupBy("function_name", "origin", "denial").agg(
        F.count_if("preflight").alias("preflights"),
        F.count_if(~F.col("preflight")).alias("actuals"),
        F.count_if("handled").alias("handled_anyway"),
        F.count_distinct("peer_ip").alias("peers"),
        F.max("ts").alias("last_ts"),
    )
