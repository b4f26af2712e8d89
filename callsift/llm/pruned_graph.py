"""Build and search the directed Vamana graph for one shard of vectors (Subramanya et al., 2019).

Points are inserted in batches of doubling size. A greedy search finds each point's candidate
neighbours, robust pruning keeps a diverse subset, and reverse edges are added. The searches in a
batch are vectorized, with one NumPy step per hop.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from callsift.llm.arrays import positions_in_groups

# A beam entry is a squared distance with its lowest bits replaced by the node id and an "expanded"
# flag. Distances are non-negative, so the packed entries sort by distance.
_NODE_BITS = 20
MAX_NODES = 2**_NODE_BITS - 1
_LOW_BITS = np.uint64(2 ** (_NODE_BITS + 1) - 1)
_EMPTY = np.uint64(2**64 - 1)

_ENTRY_POINTS = 16
_BATCH_SIZE = 256
# Limits the number of vector elements gathered in one chunk.
_VALUES_PER_CHUNK = 2**21


class GraphSettings(NamedTuple):
    """Maximum out-degree, construction beam width and pruning relaxation factor.

    An edge is pruned if its destination is at least ``alpha`` times closer to an already selected
    neighbour than to its source.
    """

    degree: int = 40
    build_beam: int = 64
    alpha: float = 1.2


class Graph(NamedTuple):
    """Distinct points, their out-edges padded with -1, and the search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build_graph(points: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a graph over distinct points in which every node is reachable from the entry points."""
    if len(points) > MAX_NODES:
        raise ValueError(f"a shard may have {MAX_NODES} distinct vectors at most")
    order = np.random.default_rng(0).permutation(len(points))
    medoid = np.square(points - points.mean(axis=0)).sum(axis=1).argmin()
    order = np.concatenate([[medoid], order[order != medoid]])

    # Extra capacity for reverse edges avoids most of the pruning.
    edges = np.full((len(points), 2 * settings.degree), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
        partial_graph = Graph(points, edges, order[: min(num_inserted, _ENTRY_POINTS)])
        _, visited = beam_search(partial_graph, points[batch], settings.build_beam)
        edges[batch, : settings.degree] = robust_prune(points, batch, visited, settings)
        _add_reverse_edges(points, edges, batch, settings)
        num_inserted += len(batch)

    overfull = np.flatnonzero(edges[:, settings.degree] >= 0)
    edges[overfull, : settings.degree] = robust_prune(
        points, overfull, edges[overfull], settings
    )
    edges = edges[:, : settings.degree].copy()
    return Graph(points, edges, _ensure_reachability(edges, order[:_ENTRY_POINTS]))


def beam_search(
    graph: Graph, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``width`` nearest nodes found, nearest first, and its expanded nodes.

    Both are padded with -1. Uses one byte per query-node pair, so pass a few hundred queries.
    """
    beam = np.full((len(queries), width), _EMPTY)
    seen = np.zeros((len(queries), len(graph.points) + 1), bool)
    seen[:, -1] = True
    active, visited = np.arange(len(queries)), []
    candidates = np.broadcast_to(graph.entries, (len(queries), len(graph.entries)))
    while len(active):
        rows, columns = np.nonzero(~seen[active[:, None], candidates])
        nodes = candidates[rows, columns]
        seen[active[rows], nodes] = True
        distances = squared_distances(graph.points, nodes, queries, active[rows])
        new_entries = np.full(candidates.shape, _EMPTY)
        new_entries[rows, columns] = (
            distances.view(np.uint64) & ~_LOW_BITS | nodes.astype(np.uint64) << 1
        )
        beam[active] = np.sort(np.hstack([beam[active], new_entries]))[:, :width]

        unexpanded = beam[active] & 1 == 0
        active = active[unexpanded.any(axis=1)]
        best = unexpanded.argmax(axis=1)[unexpanded.any(axis=1)]
        beam[active, best] |= 1
        visited.append(np.full(len(queries), -1))
        visited[-1][active] = _decode_node_ids(beam[active, best])
        candidates = graph.edges[visited[-1][active]]
    return _decode_node_ids(beam), np.stack(visited, axis=1)


def squared_distances(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the row-wise squared distances between ``points[nodes]`` and ``queries[rows]``."""
    distances = np.empty(len(nodes))
    chunk_size = 2**15 // points.shape[1] + 1
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        diffs = points[nodes[chunk]]
        diffs -= queries[rows[chunk]]
        distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-edges from its candidates.

    Repeatedly picks the nearest candidate that no already selected neighbour makes redundant.
    """
    neighbours = np.full((len(nodes), settings.degree), -1, np.int32)
    chunk_size = (
        _VALUES_PER_CHUNK
        // (candidates.shape[1] * max(candidates.shape[1], points.shape[1]))
        + 1
    )
    for start in range(0, len(nodes), chunk_size):
        chunk_candidates = candidates[start : start + chunk_size]
        rows = np.arange(len(nodes[start : start + chunk_size]))
        diffs = (
            points[chunk_candidates] - points[nodes[start : start + chunk_size], None]
        )
        sq_dist_to_node = np.einsum("ijk,ijk->ij", diffs, diffs)
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        remaining = np.where(chunk_candidates >= 0, sq_dist_to_node, np.inf)
        for slot in range(settings.degree):
            best = remaining.argmin(axis=1)
            has_candidate = np.isfinite(remaining[rows, best])
            neighbours[start + rows[has_candidate], slot] = chunk_candidates[
                rows, best
            ][has_candidate]
            sq_dist_to_best = (
                sq_dist_to_node
                + sq_dist_to_node[rows, best, None]
                - 2 * dot_products[rows, best]
            )
            remaining[settings.alpha**2 * sq_dist_to_best <= sq_dist_to_node] = np.inf
            remaining[rows, best] = np.inf
    return neighbours


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, -1, ((entries & _LOW_BITS) >> 1).astype(np.intp))


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    rows, columns = np.nonzero(edges[batch] >= 0)
    neighbours = edges[batch][rows, columns]
    order = np.argsort(neighbours, kind="stable")
    nodes, new_edge_counts = np.unique(neighbours, return_counts=True)
    degrees = (edges[nodes] >= 0).sum(axis=1)

    capacity = edges.shape[1]
    new_degrees = degrees + new_edge_counts
    merged = np.full((len(nodes), max(capacity, new_degrees.max())), -1, np.int32)
    merged[:, :capacity] = edges[nodes]
    slots = np.repeat(degrees, new_edge_counts) + positions_in_groups(new_edge_counts)
    merged[np.repeat(np.arange(len(nodes)), new_edge_counts), slots] = batch[
        rows[order]
    ]
    edges[nodes], overfull = merged[:, :capacity], new_degrees > capacity
    edges[nodes[overfull]] = -1
    pruned = robust_prune(points, nodes[overfull], merged[overfull], settings)
    edges[nodes[overfull], : settings.degree] = pruned


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points, extended to cover any nodes that pruning left unreachable."""
    reached = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    reached[-1] = True
    while not reached.all():
        if not len(frontier):
            frontier = np.array([reached.argmin()])
            entry_points = np.append(entry_points, frontier)
        reached[frontier] = True
        neighbours = edges[frontier].ravel()
        frontier = np.unique(neighbours[~reached[neighbours]])
    return entry_points
