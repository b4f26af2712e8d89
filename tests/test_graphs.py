"""Tests comparing the iterative graph operators with pure-Python reference traversals."""

import random
from collections import defaultdict

import pytest

from callsift.operators.components import connected_components
from callsift.operators.graphs import find_roots, find_shortest_paths
from callsift.sources.files import Folder
from callsift.sources.scratch import get_checkpoint_dir
from tests.builders import to_multiset


def distances_from(start, adjacency):
    """Return the shortest distance to each node reachable in one or more hops, using BFS."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {target for node in frontier for target in adjacency[node]} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize("scattered", [False, True])
def test_find_roots_handles_deep_chains_high_fan_out_and_cycles(spark, scattered):
    rng = random.Random(6)
    parents = {n: n - 1 for n in range(1025)}
    parents |= {n: 700 for n in range(2000, 2400)}
    parents |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001}
    parents |= {n: n - 1 for n in range(3004, 3100)}
    parents |= {
        n: rng.choice([None, *rng.sample(range(4000, 4300), 9)])
        for n in range(4000, 4300)
    }

    def get_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    rows = [*parents.items(), *rng.sample(list(parents.items()), 200)]
    if scattered:
        rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id bigint, parent bigint")
    assert to_multiset(find_roots(df)) == to_multiset(
        (n, *get_root_and_depth(n)) for n in parents
    )


def test_find_roots_returns_null_when_graph_has_only_cycles(spark):
    df = spark.createDataFrame([(1, 2), (2, 1)], "id bigint, parent bigint")
    assert to_multiset(find_roots(df)) == to_multiset(
        [(1, None, None), (2, None, None)]
    )


def test_shortest_paths_match_bfs(spark):
    edges = [(n, (n + 1) % 19) for n in range(19)] + [
        (3, 7),
        (7, 30),
        (30, 30),
        (40, 0),
    ]
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    expected = [
        (source, target, hops)
        for source in list(adjacency)
        for target, hops in distances_from(source, adjacency).items()
    ]
    df = spark.createDataFrame(edges, "source int, target int")
    assert to_multiset(find_shortest_paths(df)) == to_multiset(expected)


@pytest.mark.parametrize("chunk_links", [10**6, 20])
def test_connected_components_match_bfs_regardless_of_chunk_size(spark, chunk_links):
    rng = random.Random(8)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(300)] + [
        ("alone", "alone"),
        ("", "📦"),
    ]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    adjacency = defaultdict(list)
    for u, v in edges:
        adjacency[u].append(v)
        adjacency[v].append(u)

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", chunk_links)
    df = session.createDataFrame(edges, "one string, other string")
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(df, chunk_links).collect():
        nodes_by_component[component].append(node)
    expected = {tuple(sorted(distances_from(node, adjacency))) for node in adjacency}
    assert to_multiset(map(sorted, nodes_by_component.values())) == to_multiset(
        expected
    )


def test_only_final_results_remain_in_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    edges_df = spark.range(3).selectExpr("id", "id + 1")
    before = set(checkpoint_dir.list("."))
    find_roots(edges_df.toDF("id", "parent"))
    find_shortest_paths(edges_df.toDF("source", "target"))
    connected_components(
        edges_df.selectExpr("string(id) AS one", "string(id + 1) AS other")
    )
    added = sorted(
        name.rpartition("-")[0] for name in set(checkpoint_dir.list(".")) - before
    )
    assert added == ["chains", "components", "roots"]
