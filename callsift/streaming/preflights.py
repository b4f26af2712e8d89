"""Match CORS preflights to their follow-up requests to detect calls that browsers abandoned."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.functions.text import fingerprint
from callsift.functions.times import micros_between, time_bucket_micros
from callsift.operators.cors import classify_cors
from callsift.operators.lookup import broadcast_if_small
from callsift.operators.ordered import match_first_answer
from callsift.sources import schemas
from callsift.sources.ledger import Ledger, collect_nearby_hours, with_hour
from callsift.sources.scratch import stored_briefly
from callsift.streaming import runtime
from callsift.streaming.replay import replay
from callsift.streaming.runtime import StreamSettings

FOLLOWUP_WINDOW = timedelta(seconds=10)

_PREFLIGHTS_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, target binary, cors_allowed boolean, "
    "followup struct<ts:timestamp_ntz,id:bigint>, hour bigint, day date"
)


def start_preflight_followups(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that pairs each preflight with its first matching call in ``FOLLOWUP_WINDOW``.

    A matching call is a cross-origin request with the same function, peer IP, path and origin that
    uses the requested method. An unmatched preflight is written to ``preflights`` immediately and
    updated when its call arrives, regardless of arrival order or lateness. To support this, calls
    are recorded in ``cross_origin_calls``; each batch reads only the hours around its own rows.
    """
    ts, peer_ip = F.col("ts"), F.col("peer_ip")
    join_key = F.array("function_name", peer_ip, "path", "origin", "cors_method")
    # A request with a null peer IP must never match, so give it a unique join key.
    unique_key = F.array(F.col("request_id").cast("string"))
    cross_origin = (
        classify_cors(runtime.read_source_stream(spark, settings, schemas.REQUESTS))
        .filter(F.col("cors_kind") != "none")
        .select(
            "request_id",
            ts,
            fingerprint(F.to_json(F.nvl2(peer_ip, join_key, unique_key))).alias(
                "target"
            ),
            "cors_allowed",
            (F.col("cors_kind") == "actual").alias("is_call"),
        )
    )
    process_batch = partial(_match_batch, settings=settings)
    return runtime.for_each_batch(with_hour(cross_origin, ts), settings, process_batch)


def read_preflight_followups(spark: SparkSession, output: str) -> DataFrame:
    """Read the preflights with their follow-up ID and wait time, both null if unmatched."""
    return (
        _preflights_table(spark, output)
        .read()
        .select(
            F.col("request_id").alias("preflight_id"),
            "cors_allowed",
            F.col("followup.id").alias("followup_id"),
            micros_between(F.col("ts"), F.col("followup.ts")).alias("wait_us"),
        )
    )


def stream_preflight_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests through the matching job and return the preflights."""
    output = replay(spark, data_dir, "requests", start_preflight_followups)
    return read_preflight_followups(spark, output)


def _match_batch(batch: DataFrame, number: int, settings: StreamSettings) -> None:
    """Match and append new preflights, and update stored preflights that a new call follows."""
    spark = batch.sparkSession
    output = settings.output
    is_call = F.col("is_call")
    hours = collect_nearby_hours(batch, FOLLOWUP_WINDOW)
    preflights_table = _preflights_table(spark, output)
    new_calls = batch.filter(is_call).drop("cors_allowed", "is_call")
    new_preflights = batch.filter(~is_call).drop("is_call")
    calls_table = Ledger(spark, f"{output}/cross_origin_calls", new_calls.schema)
    calls_table.append(new_calls, number)

    calls = _find_match_candidates(
        calls_table.during(hours), new_preflights, FOLLOWUP_WINDOW
    ).unionByName(new_calls)
    stored_preflights = _find_match_candidates(
        preflights_table.during(hours).drop("followup"), new_calls, -FOLLOWUP_WINDOW
    )
    candidates = (
        new_preflights.unionByName(stored_preflights)
        .withColumn("is_call", F.lit(False))
        .unionByName(calls.withColumn("is_call", F.lit(True)), allowMissingColumns=True)
    )
    with stored_briefly(candidates.distinct(), "preflights") as deduplicated:
        matched = match_first_answer(
            deduplicated, ["target"], is_call, "request_id", FOLLOWUP_WINDOW
        )
        preflights_table.append(
            matched.withColumnRenamed("answer", "followup"), number, settings.retention
        )


def _find_match_candidates(
    stored_df: DataFrame, new_df: DataFrame, max_offset: timedelta
) -> DataFrame:
    """Return stored rows that share a new row's target and may be within ``max_offset`` of it."""
    ts, join_keys = F.col("ts"), ["target", "slot"]
    buckets = [
        time_bucket_micros(bound, FOLLOWUP_WINDOW)
        for bound in (ts, ts + F.lit(max_offset))
    ]
    lookup_df = new_df.select("target", F.explode(F.array(*buckets)).alias("slot"))
    bucketed_df = stored_df.withColumn("slot", time_bucket_micros(ts, FOLLOWUP_WINDOW))
    return bucketed_df.join(broadcast_if_small(lookup_df), join_keys, "left_semi").drop(
        "slot"
    )


def _preflights_table(spark: SparkSession, output: str) -> Ledger:
    def keep_earliest_followup(matches: DataFrame) -> DataFrame:
        group_columns = matches.drop("followup").columns
        return matches.groupBy(*group_columns).agg(F.min("followup").alias("followup"))

    return Ledger(
        spark, f"{output}/preflights", _PREFLIGHTS_SCHEMA, keep_earliest_followup
    )
