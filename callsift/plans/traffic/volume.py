"""Reports on traffic volume, distribution and data quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.text import byte_length
from callsift.functions.times import day_of, to_micros, micros_between
from callsift.operators.copies import deduplicate_requests
from callsift.operators.lookup import null_safe_join
from callsift.operators.router import process_requests
from callsift.sources.tables import load

# Number of partial sketches to build before the final merge, which runs in a single task.
_SKETCH_GROUPS = 64


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct requests, rejections, peer IPs and body bytes, with subtotals.

    ``depth`` is the number of dimensions (function, day, route, outcome) a row is grouped by; 0 is
    the grand total. Unmatched paths have the route ``none``.
    """
    dimensions = ["function_name", "day", "route_id", "outcome"]
    requests = deduplicate_requests(
        process_requests(load(spark, data_dir, "requests")),
        "function_name",
        day_of(F.col("ts")).alias("day"),
        F.coalesce("route_id", F.lit("none")).alias("route_id"),
        "outcome",
        "peer_ip",
        (F.col("status_code") >= 400).alias("rejected"),
        byte_length(F.col("body")).alias("body_bytes"),
    )
    # The rollup expands its input fivefold, so pre-aggregate by peer IP at the finest grain.
    per_peer = requests.groupBy(*dimensions, "peer_ip").agg(
        F.count("*").alias("requests"),
        F.count_if("rejected").alias("rejected"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    return (
        per_peer.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("requests").alias("requests"),
            F.sum("rejected").alias("rejected"),
            F.count_distinct("peer_ip").alias("peers"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        .select("depth", *dimensions, "requests", "rejected", "peers", "body_bytes")
    )


def recording_quality(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Report duplicates, late arrivals and unreadable bodies per source table, function and day.

    ``delivered`` counts all rows; every other metric uses deduplicated calls. Lag is the time from
    ``ts`` to ``stored_at``.
    """

    def load_deliveries(table: str, id_col: str) -> DataFrame:
        return load(spark, data_dir, table).select(
            F.lit(table).alias("source_table"),
            F.col(id_col).alias("call_id"),
            "function_name",
            day_of(F.col("ts")).alias("day"),
            micros_between(F.col("ts"), F.col("stored_at")).alias("lag_us"),
            F.col("body_read_error").isNotNull().alias("unreadable"),
            byte_length(F.col("body")).alias("body_bytes"),
        )

    deliveries = load_deliveries("requests", "request_id").union(
        load_deliveries("invocations", "invocation_id")
    )
    calls = deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("copies"))
    return calls.groupBy("source_table", "function_name", "day").agg(
        F.sum("copies").alias("delivered"),
        F.count("*").alias("calls"),
        F.count_if(F.col("lag_us") > to_micros(late_after)).alias("late"),
        F.max("lag_us").alias("max_lag_us"),
        F.count_if("unreadable").alias("read_errors"),
        F.max("body_bytes").alias("max_body_bytes"),
    )


def replay_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20
) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` requests per function and outcome.

    The IDs with the lowest SHA-256 hashes are selected, so the sample is deterministic regardless
    of row order. ``weight`` is the number of distinct requests each sampled row represents. Each
    task shuffles only its local top rows per stratum.
    """
    stratum_keys = ["function_name", "outcome"]
    requests = deduplicate_requests(
        process_requests(load(spark, data_dir, "requests")),
        *stratum_keys,
        "method",
        "path",
    )
    hash_window = Window.partitionBy(*stratum_keys).orderBy(
        F.sha2(F.col("request_id").cast("string"), 256)
    )
    sampled = requests.withColumn("place", F.row_number().over(hash_window)).filter(
        F.col("place") <= per_stratum
    )
    weights = requests.groupBy(*stratum_keys).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_stratum))).alias("weight")
    )
    return null_safe_join(sampled, weights, stratum_keys).drop("place")


def approx_frequent_targets(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find (method, path) pairs that make up at least ``share`` of all rows, including duplicates.

    Uses a fixed-size frequent-items sketch instead of exact counts, because scanners make path
    cardinality unbounded. The sketch is sized to keep the error in ``estimate`` below a quarter of
    ``share``, so every target reaching ``share`` is reported and none below half of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    max_items_tracked = int(16 / share)
    top_k = int(2 / share)
    partial_sketches = (
        load(spark, data_dir, "requests")
        .select(F.to_json(F.array("method", "path")).alias("target"))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(target, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    target = F.from_json("item", "array<string>")
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
        .select("rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= F.col("rows") * (0.75 * share))
        .select(target[0], target[1], "count")
        .toDF("method", "path", "estimate")
    )
