"""Reports on invocation cascades, in which one function triggers the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.copies import deduplicate_invocations
from callsift.operators.graphs import find_roots, find_shortest_paths
from callsift.operators.lookup import with_key_totals
from callsift.sources.scratch import stored, stored_briefly
from callsift.sources.tables import load


def invocation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each invocation to the root of its cascade, to detect runaway triggers.

    A root has no parent, or a parent that was not recorded. An invocation whose ancestor chain
    contains a cycle has a null ``root_id``, ``depth`` and ``cascade_size``.
    """
    invocations = load(spark, data_dir, "invocations").select(
        "invocation_id", "parent_id"
    )
    has_root = F.when(F.col("root").isNotNull(), 1)
    cascades = with_key_totals(
        find_roots(invocations.toDF("id", "parent")),
        ["root"],
        ["id"],
        cascade_size=(F.sum, has_root),
    )
    return cascades.select(
        F.col("id").alias("invocation_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "cascade_size",
    )


def function_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the function call graph, with minimum hop counts.

    A function that reaches itself is part of a cycle. ``direct_calls`` counts the invocations of
    the target that the source triggered directly.
    """
    invocations = deduplicate_invocations(
        load(spark, data_dir, "invocations"), "parent_id", "function_name"
    )
    # Pre-aggregate by parent so that invocations with high fan-out do not skew the join.
    child_counts = invocations.groupBy(
        "parent_id", F.col("function_name").alias("target")
    ).count()
    parents = invocations.select(
        F.col("invocation_id").alias("parent_id"),
        F.col("function_name").alias("source"),
    )
    edge_keys = ["source", "target"]
    direct_calls = (
        child_counts.join(parents, "parent_id")
        .groupBy(*edge_keys)
        .agg(F.sum("count").alias("calls"))
    )
    with stored_briefly(direct_calls, "function-links") as edges:
        reachable_pairs = (
            find_shortest_paths(edges)
            .join(edges, edge_keys, "left")
            .select(
                F.col("source").alias("source_function"),
                F.col("target").alias("target_function"),
                "hops",
                F.zeroifnull("calls").alias("direct_calls"),
            )
        )
        return stored(reachable_pairs, "function-reach")
