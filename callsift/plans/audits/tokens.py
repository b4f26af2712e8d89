"""Audits of the bearer tokens that the router accepts without signature verification.

Each audit deduplicates redelivered requests. Tokens and signatures are hashed before the first
shuffle, so their raw values never appear in the results or in Spark's shuffle files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions import json_values
from callsift.functions.text import fingerprint, lower_hex
from callsift.functions.times import day_of
from callsift.operators.bearer import claim, is_expired, subject_claim, validate_bearer
from callsift.operators.columns import with_pushdown_barrier
from callsift.operators.copies import deduplicate_requests
from callsift.operators.ordered import scan_in_order
from callsift.operators.router import has_outcome, process_requests
from callsift.operators.token_flaws import (
    PAYLOAD,
    SIGNATURE,
    token_segment,
    with_token_flaw,
)
from callsift.sources.tables import load


def auth_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authentication failures by day, function and error, with the top source IP.

    ``share`` is the fraction of all requests to the function on that day. Ties for
    ``top_peer_ip`` go to the IP that sorts first.
    """
    peer_ip, hits = F.col("peer_ip"), F.col("hits")
    group_cols = ["day", "function_name", "auth_error"]
    requests = deduplicate_requests(
        process_requests(load(spark, data_dir, "requests")),
        day_of(F.col("ts")).alias("day"),
        "function_name",
        "auth_error",
        F.when(has_outcome("unauthorized"), peer_ip).alias("peer_ip"),
    )
    daily_total = F.sum("failures").over(Window.partitionBy("day", "function_name"))
    return (
        requests.groupBy(*group_cols, peer_ip)
        .agg(F.count("*").alias("hits"))
        .groupBy(*group_cols)
        .agg(
            F.sum(hits).alias("failures"),
            F.count(peer_ip).alias("peers"),
            F.min_by(
                peer_ip, F.when(peer_ip.isNotNull(), F.struct(-hits, peer_ip))
            ).alias("top_peer_ip"),
        )
        .withColumn("share", F.col("failures") / daily_total)
        .filter(F.col("auth_error").isNotNull())
    )


def expired_token_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handled requests whose token was at or past its ``exp``, per function and day."""
    exp = F.col("exp")
    expired = is_expired(exp)
    handled_requests = deduplicate_requests(
        _load_handled_requests(spark, data_dir).withColumn(
            "exp", claim("exp", "bigint")
        ),
        "function_name",
        day_of(F.col("ts")).alias("day"),
        exp.isNull().alias("no_expiry"),
        F.when(expired, exp).alias("expired_at"),
        F.when(expired, subject_claim()).alias("expired_subject"),
    )
    return handled_requests.groupBy("function_name", "day").agg(
        F.count("*").alias("handled"),
        F.count_if("no_expiry").alias("no_expiry"),
        F.count("expired_at").alias("expired"),
        F.count_distinct("expired_subject").alias("expired_subjects"),
        F.min("expired_at").alias("oldest_exp"),
    )


def unsigned_token_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handled requests whose token cannot pass signature verification, with its ``flaw``."""
    flawed_requests = with_token_flaw(_load_handled_requests(spark, data_dir)).filter(
        F.col("flaw").isNotNull()
    )
    return deduplicate_requests(
        flawed_requests, "function_name", "peer_ip", claim("sub").alias("sub"), "flaw"
    )


def tampered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signatures used with more than one payload, which indicates payload tampering.

    The payload of the earliest request is treated as the original. ``altered_handled`` counts the
    requests that reached a handler with any other payload.
    """
    processed_requests = process_requests(
        load(spark, data_dir, "requests"), every_token=True
    )
    signed_requests = deduplicate_requests(
        processed_requests.filter(
            F.col("token_accepted") & ~F.col("token").endswith(".")
        ),
        "ts",
        fingerprint(token_segment(SIGNATURE)).alias("signature"),
        fingerprint(token_segment(PAYLOAD)).alias("payload"),
        claim("sub").alias("sub"),
        has_outcome("handled").alias("handled"),
    )
    payload_stats = signed_requests.groupBy("signature", "payload").agg(
        F.count("*").alias("requests"),
        F.count_if("handled").alias("handled"),
        F.min(F.struct("ts", "request_id", "sub")).alias("first"),
    )
    return (
        payload_stats.groupBy("signature")
        .agg(
            F.count("*").alias("payloads"),
            F.sum("requests").alias("requests"),
            F.sum("handled").alias("handled"),
            F.min(F.struct("first", "handled")).alias("original"),
        )
        .filter(F.col("payloads") > 1)
        .select(
            lower_hex(F.col("signature")).alias("signature_sha256"),
            "payloads",
            "requests",
            F.col("original.first.request_id").alias("first_request_id"),
            F.col("original.first.sub").alias("first_sub"),
            (F.col("handled") - F.col("original.handled")).alias("altered_handled"),
        )
    )


def shared_tokens(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find tokens that switch between IP addresses, a sign of theft or sharing.

    A switch is a use from a different IP at most ``within`` after the token's previous use.
    """
    ts = F.col("ts")
    peer_ip = F.col("peer_ip")
    previous_use = F.col("before")
    validated = validate_bearer(
        load(spark, data_dir, "requests").filter(peer_ip.isNotNull())
    )
    token_uses = deduplicate_requests(
        validated.filter("token_accepted"),
        ts,
        peer_ip,
        fingerprint(F.col("token")).alias("token"),
    )
    is_ip_switch = (previous_use["peer_ip"] != peer_ip) & (
        ts - previous_use["ts"] <= F.lit(within)
    )
    return (
        scan_in_order(
            token_uses,
            ["token"],
            "request_id",
            previous={"before": F.struct(ts, peer_ip)},
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(peer_ip).alias("peers"),
            F.count_if(is_ip_switch).alias("switches"),
            F.min(F.when(is_ip_switch, ts)).alias("first_switch_ts"),
        )
        .filter(F.col("switches") > 0)
        .withColumn("token", lower_hex(F.col("token")))
        .withColumnRenamed("token", "token_sha256")
    )


def claim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level claims by name and JSON type, with counts and first and last seen times."""
    claims = F.col("claims")
    requests = deduplicate_requests(
        validate_bearer(load(spark, data_dir, "requests")).filter(claims.isNotNull()),
        "ts",
        fingerprint(F.col("token")).alias("token"),
        with_pushdown_barrier(
            json_values.member_types(claims, F.col("claims_json"))
        ).alias("types"),
    )
    # A token has one set of claims, so pre-aggregating by token avoids a distinct count later.
    token_stats = requests.groupBy("token", "types").agg(
        F.count("*").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        token_stats.select("*", F.inline("types").alias("claim", "json_type"))
        .groupBy("claim", "json_type")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("tokens"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def _load_handled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_requests(load(spark, data_dir, "requests")).filter(
        has_outcome("handled")
    )
