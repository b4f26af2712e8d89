"""Reports on the payloads and failure modes of direct invocations. Duplicates count once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import json_values
from callsift.functions.json_limits import replace_lone_surrogates
from callsift.functions.text import byte_length, fingerprint
from callsift.functions.times import day_of
from callsift.operators.bodies import decode_bodies, is_decoded
from callsift.operators.copies import deduplicate_invocations
from callsift.operators.json_shapes import extract_json_fields
from callsift.operators.objects import decode_triggers, explode_distinct
from callsift.operators.ordered import match_first_answer
from callsift.operators.sessions import sessionize
from callsift.sources.tables import load


def trigger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invocations, distinct objects and distinct users per day, table, phase and action.

    All decoded invocations are included; missing fields are grouped as null.
    """
    trigger_keys = ["table_slug", "phase", "action"]
    invocations = deduplicate_invocations(
        decode_triggers(load(spark, data_dir, "invocations")).filter(is_decoded()),
        day_of(F.col("ts")).alias("day"),
        *trigger_keys,
        "user_id",
        F.array_distinct("object_ids").alias("object_ids"),
    )
    return (
        invocations.select(
            "*", F.posexplode_outer("object_ids").alias("position", "object_id")
        )
        .groupBy("day", *trigger_keys)
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("invocations"),
            F.count_distinct("object_id").alias("objects"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nested fields and types in each function's payloads, with first and last seen times.

    ``invocations`` counts the invocations containing a path and type; ``occurrences`` counts the
    individual values. Payloads are grouped by structure, so each distinct shape is traversed once.
    """
    decoded = decode_bodies(load(spark, data_dir, "invocations")).filter(is_decoded())
    normalized_payload = json_values.normalize_json_values(F.col("payload_json")).alias(
        "skeleton"
    )
    shapes = (
        deduplicate_invocations(decoded, "ts", "function_name", normalized_payload)
        .groupBy("function_name", "skeleton")
        .agg(
            F.count("*").alias("calls"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    return (
        shapes.select(
            "*",
            F.inline(extract_json_fields(replace_lone_surrogates(F.col("skeleton")))),
        )
        .groupBy("function_name", "json_path", "json_type")
        .agg(
            F.sum("calls").alias("invocations"),
            F.sum(F.col("calls") * F.col("occurrences")).alias("occurrences"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def retried_invocations(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find invocations retried under new IDs, which a stateless handler processes more than once.

    Returns one row per sequence of invocations with the same function and body bytes, each at most
    ``gap`` after the previous one. Bodies are compared by SHA-256 hash to avoid shuffling them.
    """
    body = F.col("body")
    readable = load(spark, data_dir, "invocations").filter(
        F.col("body_read_error").isNull() & (byte_length(body) > 0)
    )
    invocations = deduplicate_invocations(
        readable, "ts", "function_name", fingerprint(body).alias("body")
    )
    sort_key = F.struct("ts", "invocation_id")
    aggregations = {
        "attempts": (F.sum, F.lit(1)),
        "first": (F.min, sort_key),
        "last": (F.max, sort_key),
    }
    return (
        sessionize(invocations, ["function_name", "body"], gap, aggregations)
        .filter(F.col("attempts") > 1)
        .select(
            F.col("first.invocation_id").alias("first_invocation_id"),
            F.col("last.invocation_id").alias("last_invocation_id"),
            "function_name",
            "attempts",
            F.col("start_ts").alias("first_ts"),
            F.col("end_ts").alias("last_ts"),
        )
    )


def unfinished_changes(
    spark: SparkSession, data_dir: str, timeout: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Find BEFORE invocations with no matching AFTER invocation within ``timeout``.

    Returns one row per BEFORE invocation and object. A matching AFTER invocation has the same
    table, action and object, and may target any function.
    """
    phase = F.col("phase")
    triggers = (
        decode_triggers(load(spark, data_dir, "invocations"))
        .filter(phase.isin("BEFORE", "AFTER"))
        .dropna(subset=["table_slug", "action"])
    )
    object_events = deduplicate_invocations(
        triggers,
        explode_distinct("object_ids").alias("object_id"),
        "ts",
        "table_slug",
        "action",
        (phase == "AFTER").alias("confirms"),
    )
    change_keys = ["object_id", "table_slug", "action"]
    return (
        match_first_answer(
            object_events, change_keys, F.col("confirms"), "invocation_id", timeout
        )
        .filter(F.col("answer").isNull())
        .drop("confirms", "answer")
    )
