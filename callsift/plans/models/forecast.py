"""Forecast each function's hourly traffic a day ahead, for capacity planning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import EPOCH
from callsift.plans.traffic.hourly import explode_hours, hour_start, hourly_counts
from callsift.sources.scratch import checkpointed
from callsift.sources.tables import load


def compute_day_factor(daily_totals: Mapping[date, int], target: date) -> float:
    """Return mean traffic for the target's day type (weekday or weekend) relative to all days.

    The ratio is smoothed with a prior of half an average day, so one outlier cannot dominate it.
    """
    if not daily_totals:
        return 1.0
    daily_mean = fmean(daily_totals.values())
    is_weekend = target.weekday() >= 5
    day_type_totals = [
        total
        for day, total in daily_totals.items()
        if (day.weekday() >= 5) == is_weekend
    ]
    return (sum(day_type_totals) / daily_mean + 0.5) / (len(day_type_totals) + 0.5)


def forecast_hours(history: DataFrame, num_days: int, day_factor: float) -> DataFrame:
    """Compute each function's ``baseline`` and ``forecast`` from ``num_days`` of ``hourly_counts``.

    The baseline is the mean for each hour of day. As that is noisy, the forecast shrinks it towards
    the hourly profile pooled across all functions, in proportion to how much of the deviation
    could be noise (James-Stein shrinkage), then scales it by ``day_factor``.
    """
    count = F.col("requests").cast("double")
    baseline = F.col("baseline")
    moments = history.groupBy("function_name", "hour").agg(
        (F.sum(count) / num_days).alias("baseline"),
        (F.sum(count * count) / num_days).alias("mean_square"),
    )
    hour_grid = (
        history.select("function_name").distinct().withColumn("hour", explode_hours())
    )
    function_window = Window.partitionBy("function_name")
    hour_window = Window.partitionBy("hour")

    hourly_total = F.col("everyone")
    pooled_baseline = F.col("shared")
    sampling_variance = F.sum(F.col("mean_square") - baseline**2).over(
        function_window
    ) / max(num_days - 1, 1)
    squared_deviation = F.sum((baseline - pooled_baseline) ** 2).over(function_window)
    shrinkage = F.greatest(
        F.least(F.try_divide(sampling_variance, squared_deviation), F.lit(1.0)),
        F.lit(0.0),
    )
    return (
        hour_grid.join(moments, hour_grid.columns, "left")
        .fillna(0.0, ["baseline", "mean_square"])
        .withColumn("everyone", F.sum(baseline).over(hour_window))
        .withColumn(
            "shared",
            F.sum(baseline).over(function_window)
            * hourly_total
            / F.sum(hourly_total).over(function_window),
        )
        .withColumn(
            "forecast",
            day_factor * ((1 - shrinkage) * baseline + shrinkage * pooled_baseline),
        )
        .select("function_name", "hour", "baseline", "forecast")
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, target: date | None = None
) -> DataFrame:
    """Forecast the 24 hours of ``target`` from the preceding days, alongside the actual counts.

    The target defaults to the last recorded day, which makes this a backtest. Days without traffic
    are excluded from the history.
    """
    counts = checkpointed(hourly_counts(load(spark, data_dir, "requests")))
    day = F.col("day")
    daily_totals = dict(counts.groupBy(day).agg(F.sum("requests")).collect())
    target = target or max(daily_totals, default=EPOCH.date())
    historical_totals = {
        past_day: total for past_day, total in daily_totals.items() if past_day < target
    }

    forecast = forecast_hours(
        counts.filter(day < target),
        max(len(historical_totals), 1),
        compute_day_factor(historical_totals, target),
    )
    return forecast.join(
        counts.filter(day == target), ["function_name", "hour"], "left"
    ).select(
        "function_name",
        hour_start(F.lit(target)).alias("hour_start"),
        F.zeroifnull("requests").alias("actual"),
        "baseline",
        "forecast",
    )
