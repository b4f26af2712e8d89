"""Tests for divergences computed from run-length encoded counts against a per-term reference."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from callsift.llm import source_divergence, term_counts
from callsift.llm.queries import source_divergences
from callsift.llm.source_divergence import (
    distinctive_terms,
    pair_divergences,
    run_length_encode_counts,
    with_totals,
)
from callsift.llm.term_counts import TermCounts, count_terms
from callsift.operators import lookup
from tests.builders import to_multiset
from tests.llm import corpora as c

DOCS_SCHEMA = "lang string, source string, text string"


def reference_term_counts(rows):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))
    vocabularies = {
        lang: [term for term, n in frequencies.items() if n >= 3]
        for lang, frequencies in doc_frequencies.items()
    }
    return {lang: (counts[lang], vocabularies[lang]) for lang in counts}


def smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_findings(findings_by_key, top_k=None):
    for key, findings in findings_by_key.items():
        findings.sort(key=lambda finding: (-finding[1], finding[0].encode()))
        yield from (
            (*key, *finding, rank) for rank, finding in enumerate(findings[:top_k], 1)
        )


def reference_divergence_audit(counts_by_lang, top_k):
    pairs = defaultdict(list)
    terms = defaultdict(list)
    for lang, (counts, vocabulary) in counts_by_lang.items():
        p = {
            source: smoothed_frequencies(source_counts, vocabulary)
            for source, source_counts in counts.items()
        }
        q = smoothed_frequencies(sum(counts.values(), Counter()), vocabulary)
        for source_a, source_b in permutations(counts, 2):
            divergence = sum(
                (p[source_a][t] - p[source_b][t]) ** 2 // p[source_b][t]
                for t in vocabulary
            )
            pairs[lang, source_a].append((source_b, divergence))
        for source, frequencies in p.items():
            overrepresented = (
                t for t in vocabulary if counts[source][t] and frequencies[t] > q[t]
            )
            terms[lang, source] = [
                (t.decode(), (frequencies[t] - q[t]) ** 2 // q[t])
                for t in overrepresented
            ]
    return to_multiset(rank_findings(pairs)), to_multiset(rank_findings(terms, top_k))


def run_divergence_audit(counts, top_k):
    counts = with_totals(counts)
    return to_multiset(pair_divergences(counts)), to_multiset(
        distinctive_terms(counts, top_k)
    )


@pytest.fixture
def rows(rng):
    def make_text():
        return (
            rng.choice(" ,7_\n")
            .join(c.words(rng, rng.randrange(40), c.SYLLABLES[-7:]))
            .title()
        )

    sources = ["hot"] * 4 + ["a", "b", "É", "𝔷", "￮", "", None]
    doc_rows = [
        (rng.choice(["x", "y", "", None]), rng.choice(sources), make_text())
        for _ in range(900)
    ]
    doc_rows += [
        ("x", "mute", None),
        ("x", "silent", "12 ?"),
        ("x", "long", c.random_text(rng, 100_000)),
    ]
    doc_rows += [
        ("rare", "a", "once"),
        ("rare", "b", "twice twice twice"),
        ("none", "a", ""),
    ]
    return doc_rows + [("lone", "a", "the same row")] * 3


@pytest.mark.parametrize("limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_audit_matches_per_term_reference(table, rows, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(term_counts, "POOL_BYTES", 20_000)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 100)
    counts = count_terms(c.with_conflicting_columns(table(rows, DOCS_SCHEMA)))
    assert run_divergence_audit(counts, 7) == reference_divergence_audit(
        reference_term_counts(rows), 7
    )


def test_large_counts_are_scaled_exactly_without_overflow(table):
    counts = {
        "a": Counter({b"the": 7 * 10**12 + 1, b"x": 1}),
        "b": Counter({b"x": 10**10}),
    }
    vocabulary = [
        ("en", "the", [(0, 7 * 10**12 + 1)]),
        ("en", "x", [(0, 1), (1, 10**10)]),
    ]
    input_counts = TermCounts(
        table([("en", "a", 0), ("en", "b", 1)], "lang string, source string, slot int"),
        table(
            vocabulary,
            "lang string, term string, counts array<struct<slot:int,count:bigint>>",
        ),
    )
    assert run_divergence_audit(input_counts, 5) == reference_divergence_audit(
        {"en": (counts, [b"the", b"x"])}, 5
    )


def test_run_length_encoding_compresses_equal_counts(table, rng):
    words = sorted(set(c.words(rng, 3000)))[:2000]
    words_by_source = {"a": words[::2] * 2, "b": words[1::2], "c": words[::5]}
    rows = [
        ("en", source, " ".join(source_words))
        for source, source_words in words_by_source.items()
    ]
    columns = run_length_encode_counts(
        count_terms(table(rows, DOCS_SCHEMA), min_documents=1)
    ).collect()
    assert sum(len(column.ends) for column in columns) <= 12
    decoded = Counter()
    for column in columns:
        run_lengths = np.diff(column.ends, prepend=0)
        decoded.update(
            (column.slot, count) for count in np.repeat(column.counts, run_lengths)
        )
    assert decoded == {
        **{(0, 0): 1000, (0, 2): 1000, (1, 0): 1000, (1, 1): 1000},
        **{(2, 0): 1600, (2, 1): 400},
    }


def test_empty_table(table):
    assert run_divergence_audit(count_terms(table([], DOCS_SCHEMA)), 5) == ({}, {})


def test_report_matches_reference_sql(spark, recorded):
    data_dir = recorded("sf0.01")
    assert to_multiset(source_divergences(spark, data_dir)) == c.run_reference_sql(
        "source_divergences", data_dir
    )
