"""Test multi-stage exact deduplication against an in-memory grouping by text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callsift.llm import exact_copies
from callsift.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from callsift.llm.queries import exact_copy_groups
from tests.builders import to_multiset
from tests.llm import corpora as c


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.fixture
def rows(rng):
    texts = [c.random_text(rng, rng.randrange(1, 9)) for _ in range(300)]
    long_text = c.random_text(rng, 200_000)
    texts += (
        rng.choices(texts[:60], k=200)
        + ["a third of all"] * 250
        + [long_text, long_text, f"{long_text} "]
    )
    return [
        *zip(rng.sample(range(-99, 5000), 5000), rng.sample(texts, len(texts))),
        *c.EDGE_CASE_ROWS,
    ]


def test_duplicate_groups_match_reference(documents, rows):
    result = find_exact_duplicates(
        c.with_conflicting_columns(documents(rows).repartition(11))
    )
    assert to_multiset(result.drop("digest")) == to_multiset(
        reference_duplicate_groups(rows)
    )
    expected_digests = (
        (doc_id, hashlib.sha256((text or "").encode()).digest())
        for doc_id, text in rows
    )
    assert to_multiset(result.select("doc_id", "digest")) == to_multiset(
        expected_digests
    )


@pytest.mark.parametrize("digest", [lambda text: F.lit(0), F.length])
def test_hash_collisions_and_saturated_prefilter_do_not_merge_groups(
    documents, rows, monkeypatch, digest
):
    monkeypatch.setattr(exact_copies, "MAX_SIEVE_CELLS", 1)
    result = find_exact_duplicates(documents(rows).repartition(5), digest=digest)
    assert to_multiset(result.drop("digest")) == to_multiset(
        reference_duplicate_groups(rows)
    )


def test_distinct_texts_with_same_digest_and_salt_are_not_merged(
    documents, rows, monkeypatch
):
    monkeypatch.setattr(exact_copies, "salt_count", lambda _: 1)
    result = find_exact_duplicates(documents(rows), digest=F.length)
    assert to_multiset(result.drop("digest")) == to_multiset(
        reference_duplicate_groups(rows)
    )


def test_shuffles_only_preaggregated_duplicate_candidates(spark, monkeypatch):
    shuffled_counts = []
    original_merge = exact_copies._merge_by_salt
    monkeypatch.setattr(
        exact_copies,
        "_merge_by_salt",
        lambda df: shuffled_counts.append(df.count()) or original_merge(df),
    )
    docs = spark.range(0, 90_000, 1, 6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    representatives = find_exact_duplicates(docs).filter("kept AND group_size > 1")
    assert to_multiset(representatives.select("keep_id", "group_size")) == {
        (89_997, 30_000): 1
    }
    assert 6 <= shuffled_counts[0] < 50


def test_keeps_one_unmodified_row_per_group(documents):
    rows = [(1, "Same"), (3, "same"), (2, "SAME"), (None, "same"), *c.EDGE_CASE_ROWS]
    docs = c.with_conflicting_columns(documents(rows))
    deduped = drop_exact_duplicates(docs, normalise=F.lower)
    expected = {(3, "same"), *c.EDGE_CASE_ROWS} - {(9001, None), (None, None)}
    assert to_multiset(deduped.select("doc_id", "text")) == to_multiset(expected)
    assert deduped.columns == docs.columns and c.preserves_conflicting_columns(deduped)


def test_handles_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )


def test_report_matches_reference_sql(spark, recorded):
    dataset_dir = recorded("sf0.01")
    assert to_multiset(exact_copy_groups(spark, dataset_dir)) == c.run_reference_sql(
        "exact_copy_groups", dataset_dir
    )
