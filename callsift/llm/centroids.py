"""Sum values over every subtree of a forest by centroid decomposition.

A component's *centroid* is its deepest node whose subtree has more than half of its load. Removing
that node leaves one component under each of its children and one above it, none with more than half
the load. The centroid's subtree total is added to the nodes on the path from the centroid to the
component's root, since only their subtrees lose those nodes. The components are then split
recursively, so a chain or a star of n nodes takes about log n levels.

Each level runs one aggregation and two joins over all components at once. Once a component is small
enough, its remaining levels run locally in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.corpus import in_few_files
from callsift.operators.lookup import lookup, salt_count
from callsift.sources.scratch import Materializer

# A component is finished in a single task if its load is at most the average load per partition,
# clamped to this range. Its load is an upper bound on its node count.
MIN_TASK_LOAD, TASK_LOAD = 2**9, 2**15

# Takes nodes with their ``address`` and ``centroid``, and a table of all centroids. Adds a
# ``branch`` column: the child of the centroid whose subtree contains the node, or null if none does.
BranchAssigner = Callable[[DataFrame, DataFrame], DataFrame]


def compute_subtree_totals(
    forest: DataFrame,
    values: Sequence[str],
    with_branch: BranchAssigner,
    store: Materializer,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Sum the long columns ``values`` over each ``node`` and all of its descendants.

    ``forest`` contains each ``node``, its ``parent``, its root (``top``) and its ``load``: any
    number that exceeds the sum of its children's loads, such as its subtree size. ``address``
    holds whatever ``with_branch`` needs to assign the node to a branch.
    """
    nodes = forest.select("node", "parent", "top", "load", "address", *values)
    nodes = nodes.withColumns(
        {_carry_column_name(name): F.lit(0).cast("long") for name in values}
    )
    centroids = _find_centroids(nodes, 0, store)
    deferred_dfs = []
    num_partitions = int(forest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_load = centroids.agg(F.sum("top_load")).first()[0] or 0
    task_load = min(max(total_load // num_partitions, MIN_TASK_LOAD), task_load)
    while True:
        nodes = store(_split(nodes, centroids, values, with_branch, store))
        centroids = _find_centroids(nodes, task_load, store)
        if centroids.isEmpty():
            break
        deferred_dfs.append(
            lookup(nodes, centroids.select("top"), ["top"], ["node"], "left_anti")
        )

    small_components = reduce(DataFrame.unionByName, deferred_dfs, nodes)
    num_buckets = max(
        small_components.count() // task_load, salt_count(small_components)
    )
    return small_components.groupBy(
        F.pmod(F.xxhash64("top"), F.lit(num_buckets))
    ).applyInArrow(
        lambda components: _decompose_locally(components, values),
        nodes.select("node", *values).schema,
    )


def _carry_column_name(name: str) -> str:
    """Return the name of the column that accumulates a value from a node's detached descendants."""
    return f"gained_{name}"


def _find_centroids(
    nodes: DataFrame, load_threshold: int, store: Materializer
) -> DataFrame:
    """Return ``top``, ``top_load``, ``centroid`` and ``centroid_load`` for each large component."""
    roots = nodes.filter(
        (F.col("node") == F.col("top")) & (F.col("load") > load_threshold)
    )
    roots = store(in_few_files(roots.select("top", F.col("load").alias("top_load"))))
    if roots.isEmpty():
        return roots.withColumns(
            {"centroid": F.col("top"), "centroid_load": F.col("top_load")}
        )
    return store(
        lookup(nodes, roots, ["top"], ["node"], "inner")
        .filter(2 * F.col("load") > F.col("top_load"))
        .groupBy("top", "top_load")
        .agg(
            F.min_by("node", "load").alias("centroid"),
            F.min("load").alias("centroid_load"),
        )
        .transform(in_few_files)
    )


def _split(
    nodes: DataFrame,
    centroids: DataFrame,
    values: Sequence[str],
    with_branch: BranchAssigner,
    store: Materializer,
) -> DataFrame:
    """Split components at ``centroids`` and return their nodes, with each centroid a singleton."""
    assigned = store(
        with_branch(lookup(nodes, centroids, ["top"], ["node"], "inner"), centroids)
    )
    is_centroid = F.col("node") == F.col("centroid")
    load = F.col("load")
    totals = (
        assigned.filter(is_centroid | F.col("branch").isNotNull())
        .groupBy("top")
        .agg(F.struct(*[F.sum(name).alias(name) for name in values]).alias("cut"))
    )
    on_path = ~is_centroid & (2 * load > F.col("top_load"))

    def carry_delta(name: str) -> Column:
        subtree_total = F.col("cut")[name]
        return (
            F.when(on_path, subtree_total)
            .when(is_centroid, subtree_total - F.col(name))
            .otherwise(0)
        )

    new_load = (
        F.when(on_path, load - F.col("centroid_load"))
        .when(is_centroid, 1)
        .otherwise(load)
    )
    return (
        lookup(assigned, store(in_few_files(totals)), ["top"], ["node"], "inner")
        .withColumns(
            {
                "top": F.coalesce(F.when(is_centroid, F.col("node")), "branch", "top"),
                "load": new_load,
                **{
                    _carry_column_name(name): F.col(_carry_column_name(name))
                    + carry_delta(name)
                    for name in values
                },
            }
        )
        .select(nodes.columns)
    )


def _decompose_locally(components: pa.Table, values: Sequence[str]) -> pa.Table:
    """Run the remaining levels in memory, vectorized over a batch of complete components."""
    node_ids = components["node"].combine_chunks()
    indices = np.arange(len(components))
    roots = pc.index_in(components["top"], node_ids).to_numpy()
    parents = pc.index_in(components["parent"], node_ids).fill_null(0).to_numpy()
    parents = np.where(roots == indices, indices, parents)
    loads = components["load"].to_numpy().copy()
    node_values = np.stack([components[name].to_numpy() for name in values], axis=1)
    totals = node_values + np.stack(
        [components[_carry_column_name(name)].to_numpy() for name in values], axis=1
    )

    while (parents != indices).any():
        is_heavy = 2 * loads > loads[roots]
        on_path = np.zeros(len(indices), bool)
        on_path[parents[is_heavy & (parents != indices)]] = True
        is_centroid = is_heavy & ~on_path
        parents = np.where(is_centroid | is_centroid[parents], indices, parents)
        new_roots = _find_roots(parents)

        cut_totals = np.zeros_like(node_values)
        is_cut = is_centroid | (new_roots != roots)
        np.add.at(cut_totals, roots[is_cut], node_values[is_cut])
        totals[on_path] += cut_totals[roots[on_path]]
        totals[is_centroid] += cut_totals[roots[is_centroid]] - node_values[is_centroid]

        cut_loads = np.zeros_like(loads)
        cut_loads[roots[is_centroid]] = loads[is_centroid]
        loads[on_path] -= cut_loads[roots[on_path]]
        roots = new_roots
    return pa.table([node_ids, *totals.T], ["node", *values])


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents
