"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import duckdb
import pytest

from callsift.duckdb_sql import build_statement
from callsift.llm import decontamination
from callsift.llm.decontamination import drop_contaminated, find_contamination
from callsift.llm.queries import benchmark_overlap
from callsift.operators import lookup
from tests.builders import to_multiset
from tests.llm import corpora as c

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items, window_size):
    ngram_index = {}
    for item_id, text in items:
        words = c.alphanumeric_words(text)
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            ngram_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words = c.alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize(
    ("window", "gram", "large"), [(10, 5, False), (7, 2, True), (4, 4, False)]
)
def test_finds_all_matching_windows(
    table, documents, rng, monkeypatch, window, gram, large
):
    if large:
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", 1)

    def make_repetitive_text(num_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [
        (n % 25, make_repetitive_text(rng.choice([6, 9, 10, 11, 40])))
        for n in range(30)
    ]
    items += [
        (100, None),
        (101, "..."),
        (None, "without an"),
        (102, "TWICE"),
        (103, "b " * 30),
    ]
    docs = [
        (n, make_repetitive_text(rng.randrange(120))) for n in range(150)
    ] + c.EDGE_CASE_ROWS
    docs.append((200, c.random_text(rng, 200_000) + " " + items[0][1]))
    result = find_contamination(
        documents(docs), table(items, ITEMS_SCHEMA), window, gram
    )
    assert to_multiset(result) == to_multiset(
        brute_force_contamination(docs, items, window)
    )


def test_drops_full_window_matches_and_keeps_shorter_overlaps(table, documents, rng):
    item_words = c.words(rng, 30)
    excerpts = [
        item_words[start : start + size] for size in (9, 10) for start in range(21)
    ]
    docs = [
        (n, f"{c.random_text(rng, n)} {' '.join(excerpt)} end")
        for n, excerpt in enumerate(excerpts)
    ]
    df = c.with_conflicting_columns(documents(docs + c.EDGE_CASE_ROWS))
    filtered = drop_contaminated(
        df, c.with_conflicting_columns(table([(1, " ".join(item_words))], ITEMS_SCHEMA))
    )
    assert to_multiset(filtered.select("doc_id", "text")) == to_multiset(
        docs[:21] + c.EDGE_CASE_ROWS
    )
    assert filtered.columns == df.columns and c.preserves_conflicting_columns(filtered)


def test_handles_empty_inputs(table, documents):
    assert find_contamination(documents([]), table([(1, "a")], ITEMS_SCHEMA)).isEmpty()
    assert to_multiset(
        find_contamination(documents([(1, "a b")]), table([], ITEMS_SCHEMA))
    ) == {(1, 2, (), ()): 1}


def test_report_matches_reference_sql(spark, recorded):
    dataset_dir = recorded("sf0.01")
    with duckdb.connect() as conn:
        for name in "documents", "benchmark":
            conn.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(build_statement("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_overlap(spark, dataset_dir)) == to_multiset(expected)
