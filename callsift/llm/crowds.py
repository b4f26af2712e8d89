"""Count the edges within dense clusters of similar sets without enumerating them.

Members of a cluster (``crowd``) are delta-encoded against its consensus, the shingles present in
most members. A member's *excess* is how far its difference size exceeds its share of the distance
allowed between matching sets. Two members match if their differences overlap by at least half the
sum of their excess.

- Members with no excess form the *core*, in which every pair matches.
- Each rare shingle defines a small bucket that is compared pairwise. For all other pairs, the
  shingle can be treated as unique to its member.
- Members that could overlap enough with only a few others, such as pages that share only
  boilerplate, are compared with just those candidates.
- Members *far* from the consensus of a large cluster are bucketed by ``crowd_paths``.
- All remaining pairs are compared in bounded-size tiles, each returning one row per member.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.totals import partial_aggregates, merge_aggregates
from callsift.llm.arrays import lookup_sorted, from_list_array
from callsift.llm.corpus import in_few_files
from callsift.llm.crowd_paths import jaccard_lower_bound, plan_paths, with_buckets
from callsift.operators.lookup import (
    broadcast_if_small,
    skew_aware_join,
    join_splitting_hot_keys,
)
from callsift.sources.scratch import Materializer

# Approximate limits on the number of members and difference shingles on one side of a tile.
TILE_MEMBERS = 1024
TILE_SHINGLES = 2**20
# When there are few pairs overall, tiles shrink as far as this so that every partition gets work.
MIN_TILE_MEMBERS = 128
# In a cluster larger than one tile, a shingle is rare if it occurs in at most this many members.
MAX_RARE_FREQUENCY = 16
# Approximate number of candidates that counts as "only a few" in the module docstring.
SMALL_CLUSTER_SIZE = 256

_BLOCK_COLUMNS = 2048
_ROUNDING_TOLERANCE = 1e-6
# Within a bucket, all pairs are compared except core-core and far-far pairs.
_ORDINARY, _CORE, _FAR = _KINDS = range(3)
_COMPARISON_COLUMNS = ("node", "copies", "size", "own", "difference")


def find_dense_cluster_edges(
    members: DataFrame,
    threshold: float,
    store: Materializer,
    tile_members: int = TILE_MEMBERS,
    recall: float = 0.999,
) -> DataFrame:
    """Summarize edges among materialized rows of ``crowd``, ``node``, ``copies`` and ``shingles``.

    For each ``node``, the sum of ``links`` equals the total ``copies`` of the members similar to it.
    The (``node``, ``other``) pairs have the same connected components as the full similarity graph.
    Edges between two far members are found with at least ``recall``; all others are always found.
    """
    members, rare_shingles = _split_rare_shingles(
        _delta_encode(members, threshold, store), tile_members, store
    )
    in_core = F.col("kind") == _CORE
    excess = F.col("excess")
    diff_size = F.size("difference")
    distance_budget = (1 - threshold) / (1 + threshold) * F.col(
        "size"
    ) + _ROUNDING_TOLERANCE
    members = store(
        members.withColumn("excess", F.col("own") + diff_size - distance_budget)
        .withColumn(
            "kind",
            F.when(excess < -2 * _ROUNDING_TOLERANCE, _CORE).otherwise(_ORDINARY),
        )
        .withColumn("likeness", jaccard_lower_bound(excess, F.col("difference")))
        # Upper bound on the excess of any member that matches this one.
        .withColumn("reach", diff_size - F.col("own") + distance_budget)
    )
    rare_shingle_edges = _find_rare_shingle_edges(members, rare_shingles, threshold)

    cluster_stats = store(in_few_files(_summarize_clusters(members)))
    members = skew_aware_join(members, cluster_stats, "crowd", ["node"])
    core_edges = members.filter(in_core).select(
        "node",
        F.col("core_head").alias("other"),
        F.col("core_copies") - F.col("copies"),
    )
    is_large = F.col("outer") > tile_members
    split_condition = None if cluster_stats.filter(is_large).isEmpty() else is_large
    rows = _assign_buckets(
        members.filter(F.col("outer") > 0), split_condition, recall, store
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tiles = _in_tiles(rows, tile_members, store).groupBy(
        "tile", "bucket", "low", "high"
    )
    tile_edges = tiles.applyInArrow(compare, "node bigint, other bigint, links bigint")
    return tile_edges.union(core_edges).union(rare_shingle_edges)


def is_similar(
    shared: np.ndarray, total_size: np.ndarray, threshold: float
) -> np.ndarray:
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return shared / (total_size - shared) >= threshold


def symmetric_edges() -> Column:
    """Emit a ``node``-``other`` edge in both directions, weighted by the destination's copy count."""
    edges = F.stack(
        F.lit(2), "node", "other", "other_copies", "other", "node", "copies"
    )
    return edges.alias("node", "other", "links")


def _delta_encode(
    members: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Encode members as ``lacking`` and ``added`` shingles, dropping any with too many unique ones."""
    cluster_sizes = store(
        in_few_files(members.groupBy("crowd").agg(F.count("*").alias("headcount")))
    )
    shingle_counts = members.withColumn("shingle", F.explode("shingles")).groupBy(
        "crowd", "shingle"
    )
    shingle_counts = shingle_counts.agg(
        F.count("*").alias("count"), F.min("node").alias("node")
    )
    majority_shingle = F.when(2 * F.col("count") > F.col("headcount"), F.col("shingle"))
    # One row per member with unique shingles, plus a null-node row per cluster for shared shingles.
    shingle_stats = store(
        skew_aware_join(shingle_counts, cluster_sizes, "crowd", ["shingle"])
        .groupBy(
            "crowd",
            "headcount",
            F.when(F.col("count") == 1, F.col("node")).alias("node"),
        )
        .agg(
            F.count("*").alias("own"),
            F.collect_list(majority_shingle).alias("consensus"),
        )
        .transform(in_few_files)
    )
    consensus = shingle_stats.filter(F.col("node").isNull()).select(
        "crowd", "headcount", "consensus"
    )
    size = F.size("shingles")
    max_overlap = size - F.zeroifnull("own")
    return store(
        members.join(
            broadcast_if_small(shingle_stats.select("node", "own").dropna()),
            "node",
            "left",
        )
        .filter(is_similar(max_overlap, size + max_overlap, threshold))
        .transform(join_splitting_hot_keys, consensus, "crowd", ["node"], "inner")
        .select(
            *("crowd", "headcount", "node", "copies"),
            size.alias("size"),
            F.array_except("consensus", "shingles").alias("lacking"),
            F.array_except("shingles", "consensus").alias("added"),
        )
    )


def _split_rare_shingles(
    members: DataFrame, tile_members: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return members with rare shingles reduced to a count (``own``), and postings for shared ones."""
    postings = members.select(
        "crowd", "headcount", "node", F.explode("added").alias("shingle")
    )
    postings = postings.withColumn("key", F.xxhash64("crowd", "shingle"))
    max_frequency = F.when(
        F.col("headcount") > tile_members, MAX_RARE_FREQUENCY
    ).otherwise(1)
    rare_keys = (
        postings.groupBy("key", "headcount")
        .count()
        .filter(F.col("count") <= max_frequency)
        .drop("headcount")
    )
    rare_shingles = skew_aware_join(
        postings, store(in_few_files(rare_keys)), "key", ["node"]
    )
    rare_or_empty = F.coalesce("rare", F.array())
    rare_by_node = rare_shingles.groupBy("node").agg(
        F.collect_list("shingle").alias("rare")
    )
    return members.join(rare_by_node, "node", "left").select(
        *("crowd", "node", "copies", "size"),
        F.size(rare_or_empty).alias("own"),
        F.concat("lacking", F.array_except("added", rare_or_empty)).alias("difference"),
    ), rare_shingles.filter(F.col("count") > 1)


def _find_rare_shingle_edges(
    members: DataFrame, rare_shingles: DataFrame, threshold: float
) -> DataFrame:
    """Find edges that need rare shingles to meet the threshold; no other step finds these."""

    def join_pair_attributes(pairs: DataFrame, **columns: Column) -> DataFrame:
        left = members.select(
            "node", *[value.alias(name) for name, value in columns.items()]
        )
        right = left.toDF("other", *[f"other_{name}" for name in columns])
        return pairs.join(left, "node").join(right, "other")

    later_nodes = F.slice("nodes", F.col("place") + 2, MAX_RARE_FREQUENCY)
    rare_overlap = F.col("count")
    max_diff_overlap = rare_overlap + F.least("length", "other_length")
    total_size = F.col("size") + F.col("other_size")
    max_distance = F.expr("own + other_own + length + other_length")
    overlap = (total_size - max_distance) / 2 + F.size(
        F.array_intersect("difference", "other_difference")
    )
    return (
        rare_shingles.groupBy("key")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select("nodes", F.posexplode("nodes").alias("place", "node"))
        .select("node", F.explode(later_nodes).alias("other"))
        .groupBy("node", "other")
        .count()
        .transform(
            join_pair_attributes, excess=F.col("excess"), length=F.size("difference")
        )
        .filter(2 * max_diff_overlap >= F.col("excess") + F.col("other_excess"))
        .transform(
            join_pair_attributes,
            **{name: F.col(name) for name in _COMPARISON_COLUMNS[1:]},
        )
        .filter(is_similar(overlap + rare_overlap, total_size, threshold))
        .filter(~is_similar(overlap, total_size, threshold))
        .select(symmetric_edges())
    )


def _summarize_clusters(members: DataFrame) -> DataFrame:
    """Compute each cluster's non-core count (``outer``), core statistics and ``usual_reach``.

    ``usual_reach`` is the median of the maximum reach per hash bucket, so few members exceed it.
    """
    in_core = F.col("kind") == _CORE
    aggregates = {
        "outer": (F.sum, (~in_core).cast("long")),
        "core_copies": (F.sum, F.when(in_core, F.col("copies"))),
        "core_head": (F.min, F.when(in_core, F.col("node"))),
    }
    return (
        members.groupBy("crowd", F.pmod(F.xxhash64("node"), F.lit(SMALL_CLUSTER_SIZE)))
        .agg(*partial_aggregates(aggregates), F.max("reach").alias("reach"))
        .groupBy("crowd")
        .agg(*merge_aggregates(aggregates), F.median("reach").alias("usual_reach"))
    )


def _assign_buckets(
    members: DataFrame,
    split_condition: Column | None,
    recall: float,
    store: Materializer,
) -> DataFrame:
    """Return one row per member and comparison ``bucket``, with its ``kind`` in that bucket."""

    def assign_to_bucket(df: DataFrame, bucket_name: str, kind: Column) -> DataFrame:
        bucket_columns = F.xxhash64("crowd", F.lit(bucket_name)).alias(
            "bucket"
        ), kind.alias("kind")
        return df.select(
            *_COMPARISON_COLUMNS,
            *bucket_columns,
            F.array().cast("array<bigint>").alias("earlier"),
        )

    has_high_reach, kind = F.col("reach") > F.col("usual_reach"), F.col("kind")
    is_remote = ~has_high_reach & (
        F.col("excess") > F.greatest("usual_reach", F.lit(0))
    )
    remote_candidates = members.filter(is_remote | has_high_reach)
    rows = assign_to_bucket(
        remote_candidates, "remote", F.when(is_remote, _FAR).otherwise(_CORE)
    )
    members = members.filter(~is_remote)
    if split_condition is not None:
        plans = store(in_few_files(plan_paths(members.filter(split_condition), recall)))
        members = skew_aware_join(members, plans, "crowd", ["node"], "left")
        is_far = F.col("likeness") >= F.col("least_likeness")
        rows = rows.union(
            store(with_buckets(members.filter(is_far), store).select(rows.columns))
        )
        kind = F.when(is_far, _FAR).otherwise(kind)
    return rows.union(assign_to_bucket(members, "whole", kind))


def _in_tiles(rows: DataFrame, tile_members: int, store: Materializer) -> DataFrame:
    """Hash rows into blocks by ``bucket`` and ``kind``, and replicate each to its block's tiles.

    Tiles are randomly ordered and range-partitioned to balance row counts. Hash partitioning with
    about one tile per partition would leave a third of the partitions idle and give others several.
    """
    kind = F.col("kind")

    def sum_by_kind(value: Column) -> Column:
        return F.array(
            *[
                F.sum(F.when(kind == kind_id, value).otherwise(0.0))
                for kind_id in _KINDS
            ]
        )

    aggregates = sum_by_kind(F.lit(1)).alias("members"), sum_by_kind(
        F.size("difference")
    ).alias("shingles")
    buckets = store(in_few_files(rows.groupBy("bucket").agg(*aggregates)))
    n = F.col("members")
    num_pairs = (
        n[_ORDINARY] * (n[_ORDINARY] / 2 + n[_CORE] + n[_FAR]) + n[_CORE] * n[_FAR]
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = math.sqrt(
        (buckets.agg(F.sum(num_pairs)).first()[0] or 0) / num_partitions
    )
    block_size = min(max(block_size, MIN_TILE_MEMBERS), tile_members)

    block_counts = F.zip_with(
        n, "shingles", lambda a, b: F.ceil(a / block_size + b / TILE_SHINGLES)
    )
    buckets = buckets.select("bucket", block_counts.alias("blocks"))
    n = F.col("blocks")
    offsets = F.array(F.lit(0), n[0], n[0] + n[1], n[0] + n[1] + n[2])
    start = F.get(offsets, kind)
    end = F.get(offsets, kind + 1)
    partner = F.col("partner")
    return (
        skew_aware_join(rows, buckets, "bucket", ["node"])
        .withColumn("block", start + F.pmod(F.xxhash64("node"), end - start))
        .withColumn("skipped", F.when(kind == _ORDINARY, 0).otherwise(end - start))
        .filter(F.col("skipped") < offsets[3])
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0), offsets[3] - F.col("skipped") - 1)),
        )
        .withColumn(
            "partner", partner + F.when(partner >= start, F.col("skipped")).otherwise(0)
        )
        .select(
            *("bucket", "block", "earlier", *_COMPARISON_COLUMNS),
            F.least("block", partner).alias("low"),
            F.greatest("block", partner).alias("high"),
        )
        .withColumn("tile", F.xxhash64("bucket", "low", "high"))
        .repartitionByRange("tile")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    rows = tile.filter(pc.equal(tile["block"], tile["low"]))
    columns = tile.filter(pc.equal(tile["block"], tile["high"]))
    on_diagonal = tile["low"][0] == tile["high"][0]
    total_sizes, rare_counts = (
        np.add.outer(rows[name], columns[name], dtype=float) for name in ("size", "own")
    )
    overlap = (
        total_sizes
        - rare_counts
        - _pairwise_distances(rows["difference"], columns["difference"])
    ) / 2
    adjacency = is_similar(overlap, total_sizes, threshold)
    # Count each pair only in the first run where both members share a bucket.
    num_earlier_runs = len(tile["earlier"][0])
    earlier_buckets = (
        from_list_array(side["earlier"])[0].reshape(len(side), num_earlier_runs).T
        for side in (rows, columns)
    )
    for row_buckets, column_buckets in zip(*earlier_buckets):
        adjacency &= row_buckets[:, None] != column_buckets
    if on_diagonal:
        np.fill_diagonal(adjacency, True)
    row_representatives, column_representatives = _find_representatives(adjacency)
    if on_diagonal:
        np.fill_diagonal(adjacency, False)

    sides = [(rows, row_representatives, adjacency @ columns["copies"].to_numpy())]
    if not on_diagonal:
        sides.append(
            (columns, column_representatives, rows["copies"].to_numpy() @ adjacency)
        )
    return pa.concat_tables(
        pa.table(
            {
                "node": side["node"].filter(degrees > 0),
                "other": rows["node"].take(representatives[degrees > 0]),
                "links": degrees[degrees > 0],
            }
        )
        for side, representatives, degrees in sides
    )


def _pairwise_distances(rows: pa.ChunkedArray, columns: pa.ChunkedArray) -> np.ndarray:
    """Return the symmetric difference size for every pair of sets from ``rows`` and ``columns``."""
    sides = [from_list_array(rows), from_list_array(columns)]
    common_shingles = np.intersect1d(sides[0][0], sides[1][0])
    lengths = [np.diff(offsets) for _, offsets in sides]
    incidences = []
    for (shingles, _), set_sizes in zip(sides, lengths):
        positions, found = lookup_sorted(common_shingles, shingles)
        incidences.append(
            (np.repeat(np.arange(len(set_sizes)), set_sizes)[found], positions[found])
        )

    distances = (lengths[0][:, None] + lengths[1]).astype(float)
    for start in range(0, len(common_shingles), _BLOCK_COLUMNS):
        blocks = []
        for (set_indices, positions), set_sizes in zip(incidences, lengths):
            in_block = (positions >= start) & (positions < start + _BLOCK_COLUMNS)
            blocks.append(
                np.zeros(
                    (len(set_sizes), min(len(common_shingles), _BLOCK_COLUMNS)),
                    np.float32,
                )
            )
            blocks[-1][set_indices[in_block], positions[in_block] - start] = 1
        distances -= 2 * (blocks[0] @ blocks[1].T)
    return distances


def _find_representatives(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column that has an edge with the first row in its connected component."""
    row_labels = np.full(adjacency.shape[0], -1)
    column_labels = np.full(adjacency.shape[1], -1)
    for representative in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [representative] if row_labels[representative] < 0 else []
        while len(frontier):
            row_labels[frontier] = representative
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (column_labels < 0)
            )
            column_labels[neighbors] = representative
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & (row_labels < 0)
            )
    return row_labels, column_labels
