"""Test language ID code lengths against a reference PPM coder, using synthetic languages."""

import base64
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from callsift.llm.language_id import (
    code_lengths,
    identify_languages,
    filter_by_language_confidence,
    train_language_models,
)
from callsift.llm.queries import document_languages
from tests.builders import to_multiset, collect_sorted
from tests.llm import corpora as c

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = {"aa": c.SYLLABLES[:12], "bb": c.SYLLABLES[6:]}


def reference_bits(train_texts, text, order):
    def iter_contexts(data):
        padded = b"\xff" * order + data
        for pos in range(order, len(padded)):
            yield [padded[pos - depth : pos] for depth in range(order, -1, -1)], padded[
                pos
            ]

    next_byte_counts, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair for data in train_texts for pair in iter_contexts(data)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture
def labelled(rng):
    return [
        (n, c.random_text(rng, 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(30)
    ]


@pytest.mark.parametrize("order", [0, 3, 7])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    table, labelled, rng, order
):
    models = train_language_models(table(labelled, LABELLED_SCHEMA), order)
    texts = [c.random_text(rng, 20).encode(), "Unseen \0 漢".encode(), b"b", b""]
    for lang, bits in zip(models.trees, code_lengths(models, texts)):
        train_texts = [text.encode() for _, text, label in labelled if label == lang]
        assert bits == pytest.approx(
            [reference_bits(train_texts, text, order) for text in texts]
        )
    bits = code_lengths(
        models, [b"baco", *(b"baco" + bytes([byte]) for byte in range(256))]
    )
    assert np.exp2(bits[:, :1] - bits[:, 1:]).sum(axis=1) == pytest.approx([1, 1])


def test_handles_edge_cases_and_drops_low_confidence_texts(
    table, documents, labelled, rng
):
    invalid_rows = [(1, "zzz", None), (2, None, "cc"), (3, "", "cc")]
    train_docs = c.with_conflicting_columns(
        table(labelled + invalid_rows, LABELLED_SCHEMA)
    )
    models = train_language_models(train_docs, sample_bytes=10_000)
    assert list(models.trees) == ["aa", "bb"]
    mixed_language_text = c.random_text(rng, 20_000, LANGUAGES["aa"]) + c.random_text(
        rng, 150_000, LANGUAGES["bb"]
    )
    high_confidence = [(None, c.random_text(rng, 9, LANGUAGES["aa"]))] * 2 + [
        (1, mixed_language_text)
    ]
    low_confidence = [
        (2, None),
        (3, ""),
        (4, "12 …"),
        (5, base64.b64encode(rng.randbytes(99)).decode()),
    ]
    docs = c.with_conflicting_columns(documents(high_confidence + low_confidence))

    predictions = identify_languages(docs.where("doc_id < 5"), models)
    assert collect_sorted(predictions, "doc_id", "lang_pred", "score") == [
        ("bb", 1),
        *[("und", 0)] * 3,
    ]
    filtered = filter_by_language_confidence(docs, models)
    assert to_multiset(filtered.select("doc_id", "text")) == to_multiset(
        high_confidence
    )
    assert filtered.columns == docs.columns and c.preserves_conflicting_columns(
        filtered
    )


def test_handles_ties_and_empty_inputs(table, documents):
    tied_models = train_language_models(
        table([(1, "abc", "y"), (2, "abc", "x")], LABELLED_SCHEMA), sample_bytes=1
    )
    assert identify_languages(documents([(1, "abc")]), tied_models).first()[1:3] == (
        "x",
        0.5,
    )
    assert identify_languages(documents([]), tied_models).isEmpty()
    empty_models = train_language_models(table([], LABELLED_SCHEMA))
    assert to_multiset(identify_languages(documents([(1, "abc")]), empty_models)) == {
        (1, "und", 0.0, None): 1
    }
    assert to_multiset(
        filter_by_language_confidence(documents([(1, "abc"), (2, "1")]), empty_models)
    ) == {(1, "abc"): 1}


def test_held_out_accuracy(spark, recorded):
    docs = spark.read.parquet(f"{recorded('sf0.01')}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, recorded("sf0.01")).join(docs, "doc_id").toPandas()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.99


def test_redistributes_unused_sample_budget_and_counts_all_contexts(table, rng):
    rows = [(n, c.random_text(rng, 12), "large") for n in range(3000)]
    rows += [(n, c.random_text(rng, 2), f"small {n}") for n in range(200)]
    models = train_language_models(table(rows, LABELLED_SCHEMA), sample_bytes=100_000)
    level_totals = {
        lang: [level.counts.sum() for level in tree]
        for lang, tree in models.trees.items()
    }
    assert level_totals.pop("large") == pytest.approx([97_000] * 5, rel=0.1)
    assert level_totals == {
        lang: [len(text.encode())] * 5 for _, text, lang in rows[3000:]
    }


def test_many_noisy_labels_do_not_drop_documents(spark, recorded):
    docs = spark.read.parquet(f"{recorded('sf0.001')}/documents.parquet")
    noisy_docs = docs.selectExpr(
        "doc_id", "left(text, 300) AS text", "explode(sequence(1, 5)) AS n"
    )
    noisy_docs = noisy_docs.selectExpr(
        "doc_id", "text", "concat(doc_id, '/', n) AS lang"
    )
    models = train_language_models(docs.select(noisy_docs.columns).union(noisy_docs))
    assert len(models.strays) == 1000
    assert (
        filter_by_language_confidence(docs.repartition(8), models).count()
        == docs.count()
    )
