"""Test that multi-pass jobs return the same rows after losing shuffle output and caches mid-run."""

import pytest
from pyspark.sql import DataFrameWriter

from callsift.catalog import QUERIES
from tests.builders import to_multiset
from tests.expected import run_reference_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached RDD blocks from the local session's only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name",
    [
        "invocation_cascades",
        "function_reach",
        "identity_clusters",
        "object_state_history",
        "daily_service_levels",
        "merge_object_changes",
    ],
)
def test_recovers_from_executor_loss_before_writes_and_collect(
    spark, recorded, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    df = QUERIES[name](spark, recorded("sf0.001"))
    simulate_executor_loss(spark)
    assert to_multiset(df) == run_reference_sql(name, recorded("sf0.001"))[1]
