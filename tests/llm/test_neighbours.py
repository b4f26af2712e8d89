"""Tests for graph-based nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from callsift.llm.neighbours import build_index, recall, search, search_exhaustively
from callsift.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from tests.builders import to_multiset
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(points, query_id, k=10):
    distances = np.sqrt(np.square(points.astype(float) - points[query_id]).sum(axis=1))
    nearest_ids = [
        vec_id for vec_id in np.argsort(distances, kind="stable") if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, int(n), float(distances[n]))
        for rank, n in enumerate(nearest_ids, 1)
    ]


def test_recall_across_shards_and_blocks_with_dense_cluster(table):
    points = np.random.default_rng(1).normal(size=(3000, 24)).astype(np.float32)
    points[::3] = points[0] + points[::3] / 100
    vectors = with_conflicting_columns(
        table(enumerate(points.tolist()), VECTORS_SCHEMA)
    )
    index = build_index(vectors, shard_rows=1100)
    queries = vectors.filter("vec_id % 50 = 0")
    assert to_multiset(index.selectExpr("explode(ids)")) == to_multiset(
        (n,) for n in range(3000)
    )
    assert index.select("shard").distinct().count() == 3

    ground_truth = search_exhaustively(index, queries, block_rows=25)
    assert to_multiset(ground_truth) == to_multiset(
        row for n in range(0, 3000, 50) for row in brute_force_neighbours(points, n)
    )
    neighbours = search(index, queries, beam=32, block_rows=25)
    assert recall(neighbours, ground_truth) >= 0.95
    assert recall(neighbours.filter("rank <= 5"), ground_truth) == pytest.approx(
        0.5, abs=0.02
    )


def test_each_task_shuffles_only_top_k_across_its_shards(table, monkeypatch):
    points = np.random.default_rng(3).normal(size=(1200, 6)).astype(np.float32)
    vectors = table(enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=30)
    shuffle_inputs = []
    dataframe_cls = type(vectors)
    repartition = dataframe_cls.repartition
    monkeypatch.setattr(
        dataframe_cls,
        "repartition",
        lambda *args: shuffle_inputs.append(args[0]) or repartition(*args),
    )
    neighbours = search(index, vectors.filter("vec_id % 100 = 0"))
    assert to_multiset(neighbours) == to_multiset(
        row for n in range(0, 1200, 100) for row in brute_force_neighbours(points, n)
    )
    assert set(
        to_multiset(
            shuffle_inputs[0].selectExpr("spark_partition_id()", "query_id")
        ).values()
    ) == {10}


def test_search_handles_invalid_vectors_ties_and_duplicates(table):
    rows = [
        (0, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (4, [0.0, -1.0]),
        (4, [0.0, -1.0]),
        (4, [9.0, 9.0]),
    ]
    rows += [
        (3, [1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        (7, None),
        (8, []),
    ]
    rows += [
        (9, [0.0, -0.0]),
        (10, [1.0, None]),
        (11, [np.nan, 1.0]),
        (12, [-np.inf, 1.0]),
    ]
    vectors = table(rows, VECTORS_SCHEMA)
    neighbours = search(
        build_index(vectors), vectors.filter("vec_id = 0 OR vec_id > 5")
    )
    assert to_multiset(neighbours) == to_multiset(
        [(0, 1, 3, 0.0), (0, 2, 4, 2**0.5), (0, 3, 5, 2**0.5)]
    )


def test_search_returns_smallest_ids_among_many_identical_vectors(table):
    vectors = table([(n, [3e38, 1e-38]) for n in range(600)], VECTORS_SCHEMA)
    neighbours = search(
        build_index(vectors, shard_rows=200), vectors.filter("vec_id = 2"), k=3
    )
    assert to_multiset(neighbours) == to_multiset(
        [(2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 3, 0.0)]
    )


def test_empty_index_returns_no_neighbours(table):
    neighbours = search(
        build_index(table([], VECTORS_SCHEMA)), table([(1, [1.0])], VECTORS_SCHEMA)
    )
    assert neighbours.isEmpty() and recall(neighbours, neighbours) == 1


def test_relaxed_pruning_keeps_diverse_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, -3], [20, 0]], float)

    def prune_edges(alpha):
        settings = GraphSettings(degree=4, alpha=alpha)
        return robust_prune(
            points, np.array([0]), np.array([[4, 3, 2, 1]]), settings
        ).tolist()

    assert prune_edges(1.0) == [[1, 3, -1, -1]]
    assert prune_edges(1.2) == [[1, 3, 4, -1]]


def test_all_nodes_are_reachable_and_narrow_beam_expands_few_nodes():
    points = np.random.default_rng(2).normal(size=(800, 8))
    graph = build_graph(points, GraphSettings(degree=3, build_beam=8))
    assert graph.edges.shape == (800, 3)
    assert set(beam_search(graph, points[:1], 800)[0][0]) == set(range(800))
    assert beam_search(graph, points[:20], 8)[1].shape[1] < 50
