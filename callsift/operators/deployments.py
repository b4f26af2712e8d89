"""Point-in-time join of each row to the deployment that was active at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.lookup import lookup


def with_deployment(df: DataFrame, deployments: DataFrame, at: str = "ts") -> DataFrame:
    """Add ``deployment_id``, ``deployed_at`` and ``debug_build``; null before the first release.

    The active deployment is the function's latest one as of column ``at``, with ties broken by
    the highest ID. Deployments are converted to non-overlapping validity intervals, so each row
    matches at most one and ``df`` does not need to be sorted.
    """
    window = Window.partitionBy("function_name").orderBy("deployed_at", "deployment_id")
    intervals = deployments.withColumn(
        "_replaced_at", F.lead("deployed_at").over(window)
    )
    row_ts = F.col(at)
    replaced_at = F.col("_replaced_at")
    is_active = (F.col("deployed_at") <= row_ts) & (
        replaced_at.isNull() | (row_ts < replaced_at)
    )
    return lookup(df, intervals, ["function_name"], [at], condition=is_active).drop(
        "_replaced_at"
    )
