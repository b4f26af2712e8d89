"""Test log-frequency Bloom filter counts and n-gram model scores against exact values."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from callsift.llm import language_model
from callsift.llm.language_model import NgramSettings, score_texts, train_ngram_model
from callsift.llm.log_bloom import LogQuantizer, build_shard, probe
from callsift.llm.queries import language_model_scores
from tests.builders import to_multiset
from tests.llm import corpora as c


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [None, *(text or "").encode().lower().split(), None]
    return [
        [tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_scores(train_rows, eval_rows, order):
    counts = Counter(
        gram
        for _, text in train_rows
        for grams in ngrams(text, order)
        for gram in grams
    )
    smoothed_total = (
        sum(count + 1 for gram, count in counts.items() if len(gram) == 1) + 1
    )
    for doc_id, text in eval_rows:
        n_tokens = 0
        n_known = 0
        base_score = 0.0
        score = 0.0
        for unigram, *higher_order_grams in ngrams(text, order):
            prob = (counts[unigram] + 1) / smoothed_total
            n_tokens = n_tokens + 1
            n_known = n_known + (counts[unigram] > 0)
            base_score = base_score + log10(prob)
            for gram in higher_order_grams:
                if counts[gram[:-1]]:
                    prob = (prob + counts[gram] / counts[gram[:-1]]) / 2
            score += log10(prob)
        yield doc_id, n_tokens, n_known, base_score, score


@pytest.fixture
def texts(rng):
    vocabulary = [*c.words(rng, 40), "É", "é", "A", "a", "a,", "x\u00a0y"]
    delimited_words = [
        word + delimiter for word in vocabulary for delimiter in (" ", "\n", "\x0b\r")
    ]
    return [
        (n, "".join(rng.choices(delimited_words, k=rng.randrange(60))))
        for n in range(200)
    ]


def to_sorted_array(rows):
    return np.array(sorted([row[0] or -1, *row[1:]] for row in rows))


@pytest.mark.parametrize("order", [1, 3])
def test_high_precision_filter_matches_exact_model(documents, texts, rng, order):
    train_rows = texts[:150] + c.EDGE_CASE_ROWS
    eval_rows = [*texts, *c.EDGE_CASE_ROWS, (500, c.random_text(rng, 100_000))]
    settings = NgramSettings(order, LogQuantizer(1.002), bits_per_entry=2000)
    model = train_ngram_model(
        c.with_conflicting_columns(documents(train_rows)), settings, 4000
    )
    result = score_texts(
        c.with_conflicting_columns(documents(eval_rows)), model
    ).collect()
    assert to_sorted_array(result) == pytest.approx(
        to_sorted_array(reference_scores(train_rows, eval_rows, order))
    )


@pytest.mark.parametrize(("learnt", "shard_bytes"), [(150, 30_000), (2, 20)])
def test_sharded_scores_match_broadcast_scores(
    documents, texts, monkeypatch, learnt, shard_bytes
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    model = train_ngram_model(
        documents(texts[:learnt]), NgramSettings(bits_per_entry=3), shard_bytes
    )
    docs = documents(texts + c.EDGE_CASE_ROWS)
    assert to_multiset(score_texts(docs, model, broadcast_limit=0)) == to_multiset(
        score_texts(docs, model)
    )


@pytest.mark.parametrize("slice_bytes", [1, 3000])
def test_probes_are_batched_regardless_of_shard_count(
    spark, documents, texts, monkeypatch, slice_bytes
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    docs = documents(texts)
    probe_calls = spark.sparkContext.accumulator(0)
    model = train_ngram_model(docs, shard_bytes=20 if slice_bytes > 1 else 5000)
    expected = to_multiset(score_texts(docs, model))
    monkeypatch.setattr(
        language_model, "probe", lambda *args: probe_calls.add(1) or probe(*args)
    )
    assert to_multiset(score_texts(docs, model, broadcast_limit=0)) == expected
    assert 20 < probe_calls.value < 60


@pytest.mark.parametrize("chosen", [None, "false"])
def test_training_and_scoring_preserve_shuffle_cleanup_config(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if chosen:
        session.conf.set(config_key, chosen)
    docs = session.sql("SELECT 1 AS doc_id, 'a b' AS text")
    assert (
        score_texts(docs, train_ngram_model(docs), broadcast_limit=0).first().n_known
        == 3
    )
    assert session.conf.get(config_key, None) == chosen


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = np.random.default_rng(5).integers(2**64, size=100_000, dtype=np.uint64)
    quantizer = LogQuantizer(1.5)
    counts = 50_000 // np.arange(1, 100_001)
    levels = quantizer.levels(counts)
    shard = build_shard(keys, levels, 10)
    errors = probe(shard, np.array([0, len(shard)]), keys, quantizer) - levels
    assert (
        errors.min() == 0 and np.mean(errors > 0) < 0.03 and np.mean(errors > 1) < 0.002
    )
    assert quantizer.counts(levels) == pytest.approx(counts, rel=0.25)


def test_handles_empty_training_corpus(documents):
    model = train_ngram_model(documents([]))
    for limit in 0, 1000:
        assert to_multiset(score_texts(documents([(1, "a")]), model, limit)) == {
            (1, 2, 0, 0.0, 0.0): 1
        }
        assert score_texts(documents([]), model, limit).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, recorded):
    scores = language_model_scores(spark, recorded("sf0.01")).toPandas()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum()
        > 0.95 * scores.base_score[scores.held_out].sum()
    )
