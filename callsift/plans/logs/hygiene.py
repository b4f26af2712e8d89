"""Reports on log completeness, leaked secrets and instance configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import secrets
from callsift.functions.times import day_of
from callsift.operators.copies import deduplicate_log_lines
from callsift.operators.log_lines import with_record
from callsift.sources.tables import load

# Logged when an instance cannot reach its cache; the instance then continues without one.
CACHE_FAILURE = "Error creating cache client"

_CACHE_SETTINGS_PATTERN = r"\{([^ {}]* [0-9]+ [^ {}]* [^ {}]* (?:true|false))\}"


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate log lines, per function and first day of the instance.

    Instances number their lines from 1, so each missing number below an instance's maximum is a
    ``lost`` line. Check this report before relying on counts derived from the logs.
    """
    line_no, lost = F.col("line_no"), F.col("lost")
    instance_stats = (
        load(spark, data_dir, "log_lines")
        .groupBy("instance_id", line_no, "ts", "function_name")
        .agg(F.count("*").alias("copies"))
        .groupBy("instance_id")
        .agg(
            F.min(F.struct(line_no, "ts", "function_name")).alias("first"),
            F.count("*").alias("lines"),
            F.sum(F.col("copies") - 1).alias("repeated"),
            (F.greatest(F.max(line_no), F.lit(0)) - F.count_if(line_no > 0)).alias(
                "lost"
            ),
        )
    )
    return instance_stats.groupBy(
        "first.function_name", day_of(F.col("first.ts")).alias("day")
    ).agg(
        F.count("*").alias("instances"),
        F.count_if(lost > 0).alias("instances_with_losses"),
        *[F.try_sum(name).alias(name) for name in ("lines", "repeated", "lost")],
    )


def secret_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``password`` and ``token`` leaks per function, with first and last seen times.

    Use it to decide which credentials to rotate and which logging to fix. It contains no secrets.
    """
    line = F.col("line")
    secret_counts = F.create_map(
        F.lit("password"),
        secrets.password_count(line),
        F.lit("token"),
        secrets.token_count(line),
    )
    leaks = (
        load(spark, data_dir, "log_lines")
        .select("*", F.explode(secret_counts).alias("secret", "printed"))
        .filter(F.col("printed") > 0)
    )
    return (
        deduplicate_log_lines(leaks, "ts", "function_name", "secret", "printed")
        .groupBy("function_name", "secret")
        .agg(
            F.sum("printed").alias("leaks"),
            F.count_distinct("instance_id").alias("instances"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def cache_settings_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each function's startup cache settings, with instance and failure counts.

    Multiple rows for a function indicate a config change or drift. Each instance is grouped by the
    first settings it logged, and counts as ``failed`` if it logged a cache client creation error.
    """
    line = F.col("line")
    settings = F.col("start.settings")
    fields = F.split(F.regexp_extract(line, _CACHE_SETTINGS_PATTERN, 1), " ")
    host, port, user, password, enabled = (
        F.get("printed", index) for index in range(5)
    )
    redacted_settings = F.struct(
        F.concat(host, F.lit(":"), port).alias("cache_address"),
        user.alias("cache_user"),
        (password != "").alias("has_password"),
        (enabled == "true").alias("enabled"),
    )
    startup_record = F.struct(
        "line_no", "ts", "function_name", redacted_settings.alias("settings")
    )
    is_startup = enabled.isNotNull()
    is_failure = F.col("message").startswith(CACHE_FAILURE)
    return (
        with_record(load(spark, data_dir, "log_lines"))
        .withColumn("printed", F.when(line.startswith(secrets.CONFIG_PREFIX), fields))
        .filter(is_startup | is_failure)
        .groupBy("instance_id")
        .agg(
            F.min(F.when(is_startup, startup_record)).alias("start"),
            F.max(is_failure).alias("failed"),
        )
        .filter(settings.isNotNull())
        .groupBy("start.function_name", settings)
        .agg(
            F.count("*").alias("instances"),
            F.count_if("failed").alias("failed"),
            F.min("start.ts").alias("first_ts"),
            F.max("start.ts").alias("last_ts"),
        )
        .select(
            "function_name", "settings.*", "instances", "failed", "first_ts", "last_ts"
        )
    )
