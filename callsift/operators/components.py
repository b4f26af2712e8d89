"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.lookup import skew_aware_join
from callsift.sources.scratch import Materializer, scratch_tables, stored

# Number of edges a task holds in memory at a time.
CHUNK_LINKS = 500_000
# Once the graph fits in a tenth of a chunk, more passes are not worthwhile; one task finishes it.
_REMAINDER_SHARE = 10


def connected_components(
    links: DataFrame, chunk_links: int = CHUNK_LINKS, store: Materializer | None = None
) -> DataFrame:
    """Return each ``node`` and its ``component`` label, given undirected edges as two string columns.

    Each pass partitions the edges by node, splitting those of high-degree nodes, and contracts each
    bounded chunk into local components labeled by their lowest-ranked node. Local components that
    share a node form the edges of the next, smaller graph. Ranks are rehashed in every pass, so even
    a long chain shrinks by a constant factor (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Labels are then propagated from the last pass back to the first.
    Only the result is retained, in its own table or through ``store`` if one is given.
    """
    with scratch_tables(links.sparkSession, "component-passes") as store_pass:
        levels = []
        is_best_group = F.col("group") == F.col("component")
        while True:
            memberships = store_pass(
                _assign_best_groups(links, len(levels), chunk_links)
            )
            levels.append(memberships.filter(is_best_group).select("node", "component"))
            links = memberships.filter(~is_best_group).select("group", "component")
            if (remaining_count := links.count()) <= chunk_links // _REMAINDER_SHARE:
                break
            links = links.distinct()
        if remaining_count:
            final_level = _find_local_components(
                links.toDF("node", "neighbour").coalesce(1), len(levels), chunk_links
            )
            levels.append(
                store_pass(
                    final_level.select("node", F.col("group").alias("component"))
                )
            )

        resolved = levels.pop()
        for level in reversed(levels):
            label_mapping = resolved.toDF("component", "renamed")
            relabeled = skew_aware_join(
                level, label_mapping, "component", ["node"], "left"
            )
            resolved = relabeled.select(
                "node", F.coalesce("renamed", "component").alias("component")
            )
        return store(resolved) if store else stored(resolved, "components")


def _assign_best_groups(links: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Return each node's groups (at most one per chunk), with the lowest-ranked as ``component``."""
    src, dst = (F.col(name) for name in links.columns)
    symmetric_edges = F.array(
        F.struct(src.alias("node"), dst.alias("neighbour")),
        F.struct(dst.alias("node"), src.alias("neighbour")),
    )
    rank_window = Window.partitionBy("node").orderBy("group_rank", "group")
    return (
        links.select(F.inline(symmetric_edges))
        .hint("rebalance", "node")
        # Use a total order so that a retried task produces the same chunks as the failed attempt.
        .sortWithinPartitions("node", "neighbour")
        .transform(_find_local_components, seed, chunk_links)
        .withColumns(
            {
                "component": F.first("group").over(rank_window),
                "repeated": F.lag("group").over(rank_window).eqNullSafe(F.col("group")),
            }
        )
        .filter(~F.col("repeated"))
        .select("node", "group", "component")
    )


def _find_local_components(links: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Return one row per ``node`` and chunk, with its local component (``group``, ``group_rank``)."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_links):
            yield from _find_chunk_components(chunk).to_batches()

    return links.select(
        "node",
        F.xxhash64(F.lit(seed), "node").alias("rank"),
        "neighbour",
        F.xxhash64(F.lit(seed), "neighbour").alias("neighbour_rank"),
    ).mapInArrow(find_components, "node string, group string, group_rank bigint")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_chunk_components(links: pa.Table) -> pa.Table:
    endpoints = links.select(["node", "rank"]), links.select(
        ["neighbour", "neighbour_rank"]
    )
    nodes = (
        pa.concat_tables(
            endpoint.rename_columns(["node", "rank"]) for endpoint in endpoints
        )
        .group_by(["node", "rank"])
        .aggregate([])
        .sort_by([("rank", "ascending"), ("node", "ascending")])
    )
    src, dst = (
        pc.index_in(endpoint[0], nodes["node"]).to_numpy() for endpoint in endpoints
    )

    # Union-find on nodes indexed by rank: attach the higher root to the lower, then compress paths.
    parent = np.arange(nodes.num_rows)
    while (parent[src] != parent[dst]).any():
        roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]

    groups = nodes.take(parent)
    return pa.table(
        {"node": nodes["node"], "group": groups["node"], "group_rank": groups["rank"]}
    )
