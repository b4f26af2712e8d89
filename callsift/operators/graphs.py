"""Graph traversal to any depth: roots in a forest and shortest paths in a directed graph.

Both algorithms double the distance covered per iteration, so a path of length n takes about log n
iterations. Each iteration is checkpointed to shared storage to truncate lineage and survive
executor loss. Only the final result is retained.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.lookup import join_splitting_hot_keys
from callsift.sources.scratch import (
    scratch_tables,
    stored,
    stored_briefly,
    temporary_folder,
)
from callsift.sources.tables import read_table

_ANCESTOR_SCHEMA = "id bigint, ancestor bigint, depth bigint"


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``id``, given (``id``, ``parent``) rows.

    Duplicate rows are allowed. A root is a node whose parent is null or unknown. Nodes in or
    descended from a cycle have no root and get nulls.

    Uses pointer jumping: each unresolved node advances to its ancestor's ancestor. Distances to a
    root have no gaps, so if an iteration resolves no nodes, only cycles and their descendants
    remain. Ancestors in the same input batch are resolved locally before any shuffle.
    """
    with temporary_folder(nodes.sparkSession, "root-passes") as checkpoint_dir:
        return stored(_resolve_ancestors(nodes, checkpoint_dir), "roots")


def _resolve_ancestors(nodes: DataFrame, checkpoint_dir: str) -> DataFrame:
    spark = nodes.sparkSession
    is_resolved = F.col("settled")
    batch_ancestors = (
        nodes.select("id", "parent")
        .mapInArrow(
            lambda batches: map(_resolve_ancestors_in_batch, batches), _ANCESTOR_SCHEMA
        )
        .groupBy("id")
        .agg(
            F.max_by("ancestor", "depth").alias("ancestor"),
            F.max("depth").alias("depth"),
        )
    )
    with stored_briefly(batch_ancestors, "nodes") as pointers:
        known_ids = pointers.selectExpr("id AS ancestor", "id AS found")
        join_splitting_hot_keys(
            pointers, known_ids, "ancestor", ["id"], "left"
        ).selectExpr(
            "id",
            "coalesce(found, id) AS ancestor",
            "if(found IS NULL, 0, depth) AS depth",
            "found IS NULL AS settled",
        ).write.parquet(
            f"{checkpoint_dir}/pass=0"
        )

    for iteration in count():
        checkpoints = read_table(
            spark, checkpoint_dir, f"{_ANCESTOR_SCHEMA}, settled boolean, pass int"
        )
        latest = checkpoints.filter(F.col("pass") == iteration).drop("pass")
        all_nodes = checkpoints.filter(is_resolved | (F.col("pass") == iteration)).drop(
            "pass"
        )
        if not _is_partially_resolved(latest):
            break
        ancestors = all_nodes.toDF("ancestor", "next", "further", "next_settled")
        unresolved = latest.filter(~is_resolved)
        join_splitting_hot_keys(
            unresolved, ancestors, "ancestor", ["id"], "inner"
        ).selectExpr(
            "id",
            "next AS ancestor",
            "depth + further AS depth",
            "next_settled AS settled",
        ).write.parquet(
            f"{checkpoint_dir}/pass={iteration + 1}"
        )

    return all_nodes.selectExpr(
        "id", "if(settled, ancestor, NULL) AS root", "if(settled, depth, NULL) AS depth"
    )


def _resolve_ancestors_in_batch(nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Return each node's furthest in-batch ancestor and distance, or its parent and 1 if none."""
    ids, parents = nodes.columns
    parent_idx = pc.index_in(parents, ids).fill_null(-1).to_numpy()
    ancestor_idx = np.where(parent_idx < 0, np.arange(len(ids)), parent_idx)
    distance = (parent_idx >= 0).astype(np.int64)
    for _ in range(len(ids).bit_length()):
        ancestor_idx, distance = (
            ancestor_idx[ancestor_idx],
            distance + distance[ancestor_idx],
        )
    ancestors = pc.if_else(distance > 0, ids.take(ancestor_idx), parents)
    return pa.record_batch(
        {"id": ids, "ancestor": ancestors, "depth": np.maximum(distance, 1)}
    )


def _is_partially_resolved(nodes: DataFrame) -> bool:
    return bool(nodes.agg(F.bool_or("settled") & ~F.bool_and("settled")).first()[0])


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` per connected pair, given distinct (``source``, ``target``) edges.

    Once all shortest paths up to length n are known, any longer one must start with one of length
    exactly n. Only those paths are extended, and iteration stops when there are none.
    """
    hops = F.col("hops")
    paths = edges.select("source", "target", F.lit(1).alias("hops"))
    max_hops = 1
    with scratch_tables(edges.sparkSession, "chain-passes") as checkpoint:
        while not (frontier := paths.filter(hops == max_hops)).isEmpty():
            suffixes = paths.select(F.col("source").alias("via"), "target", hops)
            extended_paths = (
                frontier.select("source", F.col("target").alias("via"))
                .join(suffixes, "via")
                .select("source", "target", (hops + max_hops).alias("hops"))
            )
            pairs = paths.union(extended_paths).groupBy("source", "target")
            paths, max_hops = (
                checkpoint(pairs.agg(F.min(hops).alias("hops"))),
                max_hops * 2,
            )
        return stored(paths, "chains")
