"""Approximate nearest neighbour search by Euclidean distance, using sharded Vamana graphs.

Input rows have ``vec_id`` and ``embedding``. Rows are dropped if the id is null, or if the
embedding is null, all zero or has a null or non-finite component. Vectors of different dimensions
are never neighbours. Duplicate ids count once, at their minimum distance. An empty table produces
an empty index, and searching it returns no results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    positions_in_groups,
    run_offsets,
)
from callsift.llm.pruned_graph import (
    Graph,
    GraphSettings,
    beam_search,
    build_graph,
    squared_distances,
)
from callsift.sources.scratch import stored

# Shards are limited by row count, to preserve recall, and by vector bytes. Each task searches one
# shard group for one block of queries, keeping the block and its running top-k in memory.
SHARD_ROWS = 16_384
SHARD_BYTES = 64 * 2**20
SHARD_GROUP_BYTES = 128 * 2**20
BLOCK_BYTES = 128 * 2**20

_SEARCH_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_ROW_BYTES = 24
_NODES_SCHEMA = "shard int, node int, ids array<bigint>, embedding {}, edges array<int>, is_entry boolean"

# Returns the candidate nodes for each query's k nearest neighbours, padded with -1.
_CandidateGenerator = Callable[[Graph, np.ndarray, int], np.ndarray]


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index the vectors as a scratch table of graph nodes; write it out to keep it.

    Rows are hash-partitioned into shards, so dense clusters and heavily duplicated vectors do not
    cause skew. Within a shard, identical vectors share one node that lists all their ``ids``.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, total_bytes = valid_vectors.agg(
        F.count("*"), F.sum(_embedding_bytes(valid_vectors))
    ).first()
    num_shards = (
        math.ceil(max(num_rows / shard_rows, (total_bytes or 0) / SHARD_BYTES)) or 1
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        points, first_indices, node_ids = np.unique(
            _to_matrix(rows), axis=0, return_index=True, return_inverse=True
        )
        graph = build_graph(points, settings)
        ids = rows["vec_id"].to_numpy()
        num_nodes = len(points)
        return pa.table(
            {
                "shard": rows["shard"][:num_nodes],
                "node": np.arange(num_nodes, dtype=np.int32),
                "ids": to_list_array(
                    ids[np.lexsort((ids, node_ids))],
                    sizes_to_offsets(np.bincount(node_ids)),
                ),
                "embedding": rows["embedding"].take(first_indices),
                "edges": to_list_array(
                    graph.edges.ravel(), np.arange(num_nodes + 1) * settings.degree
                ),
                "is_entry": np.isin(np.arange(num_nodes), graph.entries),
            }
        )

    return stored(
        valid_vectors.distinct()
        .withColumn("shard", _hash_partition_id(num_shards))
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(
            build_shard, _NODES_SCHEMA.format(dict(valid_vectors.dtypes)["embedding"])
        ),
        "graph-index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_rows: int | None = None,
) -> DataFrame:
    """Beam-search every shard for each query's ``k`` nearest neighbours, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the distance in
    double precision. Ties go to the smaller id. Each task handles one shard group and one block of
    queries, and reduces the results to the top ``k`` per query before the shuffle.
    """

    def generate_candidates(
        graph: Graph, query_vectors: np.ndarray, count: int
    ) -> np.ndarray:
        return beam_search(graph, query_vectors, max(beam, count))[0]

    return _find_nearest(index, queries, k, block_rows, generate_candidates)


def search_exhaustively(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int | None = None
) -> DataFrame:
    """Run a brute-force version of ``search`` to get the ground truth for measuring recall."""

    def generate_candidates(
        graph: Graph, query_vectors: np.ndarray, count: int
    ) -> np.ndarray:
        return np.tile(np.arange(len(graph.points)), (len(query_vectors), 1))

    return _find_nearest(index, queries, k, block_rows, generate_candidates)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    num_matched, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_matched / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .withColumn("dimensions", F.size("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        from_list_array(rows["embedding"])[0].astype(float).reshape(rows.num_rows, -1)
    )


def _embedding_bytes(vectors: DataFrame) -> Column:
    return F.size("embedding") * (
        4 if dict(vectors.dtypes)["embedding"] == "array<float>" else 8
    )


def _find_nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int | None,
    generate_candidates: _CandidateGenerator,
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).distinct()
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    max_shard, total_bytes = index.agg(
        F.max("shard"), F.sum(_embedding_bytes(index) + 4 * F.size("edges"))
    ).first()
    num_shard_groups = min(
        max(math.ceil((total_bytes or 0) / SHARD_GROUP_BYTES), parallelism),
        (max_shard or 0) + 1,
    )
    num_queries, total_bytes = valid_queries.agg(
        F.count("*"), F.sum(_embedding_bytes(valid_queries) + k * _RESULT_ROW_BYTES)
    ).first()
    num_blocks = (
        math.ceil(
            num_queries / block_rows if block_rows else (total_bytes or 0) / BLOCK_BYTES
        )
        or 1
    )

    def search_shard_group(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        order = np.lexsort((nodes["node"], nodes["shard"]))
        top_k = _RESULT_SCHEMA.empty_table()
        for start, end in pairwise(run_offsets(nodes["shard"].to_numpy()[order])):
            shard_results = _search_shard(
                nodes.take(order[start:end]), query_block, k, generate_candidates
            )
            top_k = _top_k_per_query([top_k, shard_results], k)
        return top_k

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k, pending = _RESULT_SCHEMA.empty_table(), []
        for batch in batches:
            pending.append(pa.table(batch))
            if sum(map(len, pending)) > len(top_k):
                top_k = _top_k_per_query([top_k, *pending], k)
                pending = []
            if top_k.nbytes > BLOCK_BYTES:
                yield from top_k.to_batches()
                top_k = _RESULT_SCHEMA.empty_table()
        yield from _top_k_per_query([top_k, *pending], k).to_batches()

    group_keys = ("block", "shelf", "dimensions")
    schema = "query_id bigint, vec_id bigint, score double"
    nodes = index.select(
        "*",
        _explode_range(num_blocks).alias("block"),
        F.size("embedding").alias("dimensions"),
    )
    query_blocks = valid_queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_range(num_shard_groups).alias("shelf"),
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        nodes.withColumn("shelf", F.col("shard") % num_shard_groups)
        .groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_shard_group, schema)
        .mapInArrow(merge_top_k, schema)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _top_k_per_query(tables: Iterable[pa.Table], k: int) -> pa.Table:
    """Merge result tables, keeping the ``k`` nearest distinct ids per query."""
    results = pa.concat_tables(tables).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    results = results.aggregate([("score", "min")]).rename_columns(_RESULT_SCHEMA.names)
    results = results.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    return results.filter(
        positions_in_groups(np.diff(run_offsets(results["query_id"].to_numpy()))) < k
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, generate_candidates: _CandidateGenerator
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows:
        edges = from_list_array(nodes["edges"])[0].reshape(nodes.num_rows, -1)
        graph = Graph(
            _to_matrix(nodes), edges, np.flatnonzero(nodes["is_entry"].to_numpy())
        )
        (ids, id_offsets), query_vectors = from_list_array(nodes["ids"]), _to_matrix(
            queries
        )
        # Take up to k + 1 ids per node, since one of them may be the query's own.
        id_counts = np.minimum(np.diff(id_offsets), k + 1)
        for start in range(0, queries.num_rows, _SEARCH_BATCH_SIZE):
            query_batch = query_vectors[start : start + _SEARCH_BATCH_SIZE]
            query_ids = queries["vec_id"][start : start + _SEARCH_BATCH_SIZE].to_numpy()
            for row, candidates in enumerate(
                generate_candidates(graph, query_batch, k + 1)
            ):
                node_ids = candidates[candidates >= 0]
                sq_distances = squared_distances(
                    graph.points, node_ids, query_batch, np.full(len(node_ids), row)
                )
                counts = id_counts[node_ids]
                vec_ids = ids[
                    np.repeat(id_offsets[node_ids], counts)
                    + positions_in_groups(counts)
                ]
                results.append(
                    _top_k(
                        query_ids[row],
                        vec_ids,
                        np.repeat(np.sqrt(sq_distances), counts),
                        k,
                    )
                )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_RESULT_SCHEMA)


def _top_k(
    query_id: int, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    order = order[ids[order] != query_id][:k]
    return np.full(len(order), query_id), ids[order], scores[order]
