"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsift.llm import crowds
from callsift.llm.chosen_path import (
    JoinSettings,
    keep_one_per_class,
    find_similarity_clusters,
)
from callsift.operators import lookup
from callsift.sources.scratch import scratch_tables
from tests.builders import to_multiset
from tests.llm import corpora as c


def shingles(text):
    words = c.alphanumeric_words(text)
    return {
        tuple(words[n : n + 5]) or text for n in range(max(len(words) - 4, bool(text)))
    }


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    for (doc_id, _), degree, members in zip(rows, degrees, clusters):
        ids = {rows[member][0] for member in members} - {None}
        yield doc_id, min(ids, default=None), degree, len(members)


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = c.random_text(rng, 1)
    return edited


@pytest.mark.parametrize("limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_clusters_and_edge_counts_match_brute_force(documents, rng, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    template = c.words(rng, 120)
    boilerplate = c.words(rng, 60)
    chain = [c.words(rng, 100)]
    texts = [apply_random_edits(rng, template, rng.randrange(5)) for _ in range(250)]
    texts += [boilerplate + c.words(rng, rng.randrange(4, 25)) for _ in range(120)]
    for _ in range(60):
        original = c.words(rng, rng.randrange(3, 150))
        texts += [
            apply_random_edits(rng, original, rng.randrange(3))
            for _ in range(rng.randint(1, 5))
        ]
        chain.append(apply_random_edits(rng, chain[-1], 2))
    rows = (
        list(zip(rng.sample(range(5000), 5000), map(" ".join, texts + chain)))
        + c.EDGE_CASE_ROWS
    )
    result = find_similarity_clusters(documents(rows), JoinSettings(tile_members=40))
    assert to_multiset(result) == to_multiset(brute_force_clusters(rows))


def test_threshold_is_inclusive_and_similarity_uses_full_text(documents, rng):
    base = c.words(rng, 14)
    long_text = c.random_text(rng, 60_000)
    rows = [
        (1, " ".join(base)),
        (2, ", ".join(base[:12]).title()),
        (3, " ".join(base[3:])),
    ]
    rows += [
        (4, long_text),
        (5, f"{long_text} more"),
        (6, f"{long_text} {c.random_text(rng, 30_000)}"),
    ]
    assert to_multiset(
        find_similarity_clusters(documents(rows)).select("doc_id", "class_id")
    ) == to_multiset([(1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (6, 6)])


def test_keeps_one_row_per_cluster(documents, rng):
    text = c.random_text(rng, 80)
    rows = [
        (None, text),
        (3, text),
        (2, f"{text} x"),
        (2, f"{text} x"),
        (4, "!!"),
        (5, "!!"),
    ]
    docs = c.with_conflicting_columns(documents(rows + c.EDGE_CASE_ROWS))
    deduped = keep_one_per_class(docs)
    assert to_multiset(deduped.select("doc_id", "text")) == to_multiset(
        {(2, f"{text} x"), (4, "!!"), *c.EDGE_CASE_ROWS}
    )
    assert deduped.columns == docs.columns and c.preserves_conflicting_columns(deduped)


def test_handles_empty_input(documents):
    assert keep_one_per_class(documents([])).isEmpty()


def test_skips_comparisons_for_near_duplicates_and_boilerplate_only_overlap(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_compare_tile", None)
    unique_shingles = "sequence(20 * id, 20 * id + if(id < 20000, 0, 12))"
    members = spark.range(30_000).selectExpr(
        "0L AS crowd",
        "id AS node",
        "2L AS copies",
        f"sequence(-50L, -1L) || {unique_shingles} AS shingles",
    )
    with scratch_tables(spark, "crowd") as store:
        edges = crowds.find_dense_cluster_edges(members, 0.8, store)
        assert to_multiset(edges.toDF("node", "other", "links").drop("node")) == {
            (0, 39_998): 20_000
        }


def test_tiles_use_distinct_partitions_when_enough_are_available(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 64)
    members = session.range(1000).selectExpr(
        *(
            "0L AS bucket",
            "0 AS kind",
            "id AS node",
            "1L AS copies",
            "9 AS size",
            "0 AS own",
        ),
        *("array(id) AS difference", "array(id) AS earlier"),
    )
    with scratch_tables(session, "tiles") as store:
        tiles = crowds._in_tiles(members, crowds.TILE_MEMBERS, store)
        assignments = set(
            tiles.select("low", "high", F.spark_partition_id().alias("task")).collect()
        )
    assert len(assignments) == len({tile.task for tile in assignments}) == 36


def test_higher_recall_requires_more_runs():
    assert [JoinSettings(recall=recall).runs for recall in (0.9, 0.999)] == [5, 14]
    assert 0.5 < JoinSettings().least_agreement / JoinSettings().samples < 0.6


@pytest.fixture
def comparisons(monkeypatch):
    """Record the total number of candidate pairs across the tiles of each join."""
    pair_counts = []
    original_in_tiles = crowds._in_tiles

    def spy_in_tiles(*args):
        tiles = original_in_tiles(*args)
        pair_count_expr = "count_if(block = low) * count_if(block = high) / if(low = high, 2, 1) AS pairs"
        pairs_per_tile = tiles.groupBy("bucket", "low", "high").agg(
            F.expr(pair_count_expr)
        )
        pair_counts.append(pairs_per_tile.agg(F.sum("pairs")).first()[0])
        return tiles

    monkeypatch.setattr(crowds, "_in_tiles", spy_in_tiles)
    return pair_counts


def cluster_by_matrix_product(texts):
    """Return each text's index, cluster ID and degree, using a shingle incidence matrix product."""
    inverted_index = {}
    for row, text in enumerate(texts):
        for shingle in shingles(text):
            inverted_index.setdefault(shingle, []).append(row)
    sizes = np.bincount(np.concatenate(list(inverted_index.values()))).astype(
        np.float32
    )
    frequent_vectors = [
        np.bincount(rows, minlength=len(texts))
        for rows in inverted_index.values()
        if rows[99:]
    ]
    overlap = np.array(frequent_vectors, np.float32).T @ np.array(
        frequent_vectors, np.float32
    )
    for rows in inverted_index.values():
        if 1 < len(rows) < 100:
            overlap[np.ix_(rows, rows)] += 1
    np.fill_diagonal(overlap, 0)
    src, dst = np.nonzero(9 * overlap >= 4 * (sizes[:, None] + sizes))
    cluster_ids = np.arange(len(texts))
    while (cluster_ids[src] != cluster_ids[dst]).any():
        np.minimum.at(cluster_ids, src, cluster_ids[dst])
    return zip(range(len(texts)), cluster_ids, np.bincount(src, minlength=len(texts)))


def test_clusters_templated_pages_with_few_comparisons(documents, rng, comparisons):
    template = c.words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, template, 5)) for _ in range(10_000)]
    texts += [
        " ".join(apply_random_edits(rng, text.split(), 1))
        for text in texts[:20] + texts[:1] * 40
    ]
    result = find_similarity_clusters(documents(enumerate(texts))).drop("class_size")
    assert to_multiset(result) == to_multiset(cluster_by_matrix_product(texts))
    assert comparisons[0] < len(texts) ** 2 / 2 / 20
