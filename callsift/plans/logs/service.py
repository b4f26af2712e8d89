"""Latency, availability and capacity metrics from access logs. Duplicate lines are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import day_of, epoch_micros, micros_between
from callsift.functions.totals import AggregateSpec
from callsift.operators.copies import deduplicate_log_lines
from callsift.operators.deployments import with_deployment
from callsift.operators.log_lines import parse_access_entries, with_access_entry
from callsift.operators.overlap import compute_peak_overlap
from callsift.operators.percentiles import exact_percentiles
from callsift.operators.routes import HEALTH_PREFIX
from callsift.sources.tables import load

# KLL sketch size: uses at most about 200 KB, for a rank error of about 0.04 percent.
QUANTILE_SKETCH_SIZE = 8192


def daily_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles per function, excluding health probes.

    ``availability_7d`` is the fraction of requests without a server error over a rolling window
    of the current day and the six preceding days.
    """
    calls = _load_served_calls(spark, data_dir).withColumn("day", day_of(F.col("ts")))
    percentiles = {"p50_ns": 50, "p95_ns": 95, "p99_ns": 99}
    daily_stats = exact_percentiles(
        calls,
        ["function_name", "day"],
        "duration_ns",
        percentiles,
        **_request_count_measures(),
    )
    window_7d = (
        Window.partitionBy("function_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    successes_7d = F.sum(F.col("requests") - F.col("server_errors")).over(window_7d)
    return daily_stats.withColumn(
        "availability_7d", successes_7d / F.sum("requests").over(window_7d)
    )


def deployment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployment's error rate and exact p95 latency with the previous deployment's.

    Health probes are excluded, and deployments that served no requests are skipped.
    """
    calls = with_deployment(
        _load_served_calls(spark, data_dir), load(spark, data_dir, "deployments")
    )
    group_cols = ["deployment_id", "function_name", "deployed_at"]
    deployment_stats = exact_percentiles(
        calls.dropna(subset=["deployment_id"]),
        group_cols,
        "duration_ns",
        {"p95_ns": 95},
        **_request_count_measures(),
    ).withColumn("error_rate", F.col("server_errors") / F.col("requests"))
    deployment_window = Window.partitionBy("function_name").orderBy("deployed_at")
    return deployment_stats.select(
        "deployment_id",
        "function_name",
        "requests",
        "error_rate",
        "p95_ns",
        *[
            F.lag(name).over(deployment_window).alias(f"previous_{name}")
            for name in ("deployment_id", "error_rate", "p95_ns")
        ],
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's peak number of in-flight requests and its total busy time.

    A line is logged when its request ends, so the start time is the timestamp minus the duration.
    Durations are rounded up to whole microseconds, with a minimum of one.
    """
    calls = deduplicate_log_lines(
        _load_access_entries(spark, data_dir), "ts", "function_name", "duration_ns"
    )
    end = epoch_micros(F.col("ts"))
    start = end - F.expr("greatest(duration_ns - 1, 0) div 1000 + 1")
    return compute_peak_overlap(
        calls, ["function_name"], start, end
    ).withColumnsRenamed({"intervals": "requests", "peak": "peak_in_flight"})


def cold_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report instance starts, time to first response and instance lifetime, per function and day.

    Line 1 marks the start of an instance; instances missing it are excluded. The per-instance
    aggregates are all min or max, which duplicates cannot affect, so no deduplication is needed.
    """
    ts = F.col("ts")
    line_no = F.col("line_no")
    start_ts = F.col("start.ts")
    instance_stats = (
        with_access_entry(load(spark, data_dir, "log_lines"))
        .groupBy("instance_id")
        .agg(
            F.max(F.when(line_no == 1, F.struct(ts, "function_name"))).alias("start"),
            F.min_by(ts, F.when(F.col("access").isNotNull(), line_no)).alias(
                "first_answer"
            ),
            F.max(ts).alias("last_seen"),
        )
        .filter(start_ts.isNotNull())
        .select(
            "start.function_name",
            day_of(start_ts).alias("day"),
            micros_between(start_ts, F.col("first_answer")).alias("wait_us"),
            micros_between(start_ts, F.col("last_seen")).alias("life_us"),
        )
    )
    wait_us = F.col("wait_us")
    return exact_percentiles(
        instance_stats,
        ["function_name", "day"],
        "wait_us",
        {"median_wait_us": 50},
        starts=(F.sum, F.lit(1)),
        answered=(F.sum, wait_us.isNotNull().cast("int")),
        max_wait_us=(F.max, wait_us),
        life_us=(F.sum, F.col("life_us")),
    ).select(
        "function_name",
        "day",
        "starts",
        "answered",
        "median_wait_us",
        "max_wait_us",
        "life_us",
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per function and status, in one pass with bounded memory.

    Each estimate is an observed duration; ``requests`` is exact.
    """
    quantiles = {"p50_ns": 0.5, "p90_ns": 0.9, "p99_ns": 0.99}
    group_cols = ["function_name", "status_code"]
    return (
        deduplicate_log_lines(
            _load_access_entries(spark, data_dir), *group_cols, "duration_ns"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("requests"),
            F.kll_sketch_agg_bigint("duration_ns", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .select(
            *group_cols,
            "requests",
            *[
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
                for name, rank in quantiles.items()
            ],
        )
    )


def _load_access_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_entries(load(spark, data_dir, "log_lines"))


def _load_served_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    served_calls = _load_access_entries(spark, data_dir).filter(
        ~F.col("path").startswith(HEALTH_PREFIX)
    )
    return deduplicate_log_lines(
        served_calls, "ts", "function_name", "status_code", "duration_ns"
    )


def _request_count_measures() -> dict[str, AggregateSpec]:
    is_server_error = F.col("status_code") >= 500
    return {
        "requests": (F.sum, F.lit(1)),
        "server_errors": (F.sum, is_server_error.cast("int")),
    }
