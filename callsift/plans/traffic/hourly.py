"""Hourly request counts and anomaly detection per function."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import day_of
from callsift.operators.copies import deduplicate_requests
from callsift.sources.scratch import checkpointed
from callsift.sources.tables import load


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Count distinct requests per ``function_name``, ``day`` and ``hour``, omitting empty hours."""
    deduplicated = deduplicate_requests(
        requests,
        "function_name",
        day_of(F.col("ts")).alias("day"),
        F.hour("ts").alias("hour"),
    )
    return deduplicated.groupBy("function_name", "day", "hour").agg(
        F.count("*").alias("requests")
    )


def explode_hours() -> Column:
    """Generate one row for each hour of the day."""
    return F.explode(F.sequence(F.lit(0), F.lit(23)))


def hour_start(day: Column) -> Column:
    """Return the start timestamp of the row's ``hour`` on ``day``."""
    return F.timestamp_add("HOUR", F.col("hour"), day.cast("timestamp_ntz"))


def traffic_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 8.0
) -> DataFrame:
    """Find hours in which a function's traffic is far above or below its hour-of-day baseline.

    ``usual`` is the median over all days with any traffic, counting empty hours as 0. ``score`` is
    the difference from it divided by the median absolute deviation (MAD), which is floored at 1.
    Unlike the standard deviation, the MAD is robust to outliers.
    """
    counts = checkpointed(hourly_counts(load(spark, data_dir, "requests")))
    days = counts.agg(F.collect_set("day")).scalar()
    time_spine = (
        counts.select("function_name")
        .distinct()
        .withColumn("days", days)
        .select("function_name", F.explode("days").alias("day"))
        .withColumn("hour", explode_hours())
    )
    hour_window = Window.partitionBy("function_name", "hour")
    deviation = F.col("requests") - F.col("usual")
    median_abs_deviation = F.median(F.abs(deviation)).over(hour_window)
    return (
        time_spine.join(counts, time_spine.columns, "left")
        .withColumn("requests", F.zeroifnull("requests"))
        .withColumn("usual", F.median("requests").over(hour_window))
        .withColumn("score", deviation / F.greatest(median_abs_deviation, F.lit(1.0)))
        .filter(F.abs("score") >= threshold)
        .withColumn("hour_start", hour_start(F.col("day")))
        .select("function_name", "hour_start", "requests", "usual", "score")
    )
