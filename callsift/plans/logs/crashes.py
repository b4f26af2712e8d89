"""Assemble crash reports and group them by crash signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import crashes
from callsift.operators.deployments import with_deployment
from callsift.sources.tables import load


def assemble_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash report in the logs with its cause, length and failure site in user code."""
    return crashes.assemble_crash_reports(load(spark, data_dir, "log_lines"))


def crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crashes by signature, with the deployment in which each group first appeared.

    A signature consists of the function, the crash site (``unknown`` if the stack trace has none)
    and the cause with its numbers replaced by ``#``.
    """
    groups = (
        assemble_crash_reports(spark, data_dir)
        .groupBy(
            "function_name",
            F.coalesce("site", F.lit("unknown")).alias("site"),
            F.regexp_replace("cause", "[0-9]+", "#").alias("cause_pattern"),
        )
        .agg(
            F.count("*").alias("crashes"),
            F.count_distinct("instance_id").alias("instances"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return with_deployment(
        groups, load(spark, data_dir, "deployments"), at="first_ts"
    ).select(*groups.columns, F.col("deployment_id").alias("first_deployment_id"))
