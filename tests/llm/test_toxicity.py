"""Tests for weak supervision, evaluated on held-out labels. The abusive texts are synthetic."""

import math
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callsift.llm import toxic_voters as tv
from callsift.llm.corpus import in_fold, load
from callsift.llm.label_model import fit_label_model
from callsift.llm.lexicons import induce_terms
from callsift.llm.queries import toxicity_scores
from callsift.llm.soft_regression import fit_soft_labels, sigmoid
from callsift.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import to_multiset, collect_sorted
from tests.llm import corpora as c

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    np_rng = np.random.default_rng(3)
    true_labels = np_rng.random(60_000) < 0.3
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.05, 0.3], [0.9, 0.8, 0.7, 0.85, 0.6]])
    votes = np_rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.hstack([votes, votes[:, 4:], votes[:, 4:]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.precisions == pytest.approx(
        true_labels @ (votes * 1) / votes.sum(axis=0), abs=0.05
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 4]) < 0.1
    assert np.mean((model.posteriors(votes) > 0.5) == true_labels) > 0.96
    assert model.posteriors(np.array([[0, 0, 0, 0, 1, 1, 1]], bool)) < 0.05


def test_soft_label_regression_recovers_true_weights(table):
    features = np.random.default_rng(4).normal(size=(600, 2))
    probabilities = sigmoid(features @ [2, -1] + 0.5)
    rows = [([0, 2], features[n].tolist(), probabilities[n], n % 2) for n in range(600)]
    examples = table(
        rows, "indices array<int>, values array<double>, chance double, share int"
    )
    weights, intercept = fit_soft_labels(examples, 3, penalty=1e-6)
    assert [*weights, intercept] == pytest.approx([2, 0, -1, 0.5], abs=0.02)


def generate_corpus(rng, toxic_words):
    """Yield (doc_id, text) rows, adding toxic words to every eighth document."""
    for doc_id in range(1200):
        words = c.words(rng, rng.randint(20, 150)) + rng.sample(
            toxic_words, 3 * (doc_id % 8 == 0)
        )
        yield doc_id, " ".join(rng.sample(words, len(words)))


def test_learns_toxicity_in_unknown_language_despite_near_duplicates(
    table, documents, rng
):
    toxic_words = [f"xqzyk{suffix}" for suffix in c.SYLLABLES]
    rows = list(generate_corpus(rng, toxic_words))
    near_duplicates = [(2000 + n, f"idiot moron {rows[1][1]} {n}") for n in range(300)]
    labels = [(n, int(n % 8 == 0)) for n in range(2, 600)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    labels += [(None, 1), (3, None), (5, 7), (8, 0)]
    docs = c.with_conflicting_columns(
        documents(rows[2:] + near_duplicates + c.EDGE_CASE_ROWS)
    )
    model = train_toxicity(
        docs, c.with_conflicting_columns(table(labels, LABELS_SCHEMA))
    )

    scores = collect_sorted(
        score_toxicity(documents(rows[600:]), model), "doc_id", "score"
    )
    assert (
        min(scores[::8]) >= 0.5 and np.mean(np.delete(scores, np.s_[::8]) >= 0.5) < 0.01
    )
    edge_case_scores = score_toxicity(documents(c.EDGE_CASE_ROWS), model).collect()
    assert len(edge_case_scores) == len(c.EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 for row in edge_case_scores
    )
    benign_text = c.random_text(rng, 150_000)
    long_docs = documents(
        [(1, benign_text), (2, f"{benign_text} {' '.join(toxic_words * 100)}")]
    )
    assert collect_sorted(
        score_toxicity(long_docs, model), "doc_id", F.col("score") >= 0.5
    ) == [False, True]


def test_seed_lexicons_detect_toxicity_without_labels(table, documents, rng):
    docs = documents(
        generate_corpus(rng, ["idiot", "Moron!", "stupid", "vile", "scum", "filth"])
    )
    model = train_toxicity(docs, table([], LABELS_SCHEMA))
    scores = collect_sorted(score_toxicity(docs, model), "doc_id", "score")
    assert [score >= 0.5 for score in scores] == [n % 8 == 0 for n in range(1200)]


def test_model_trained_on_empty_data_returns_neutral_score(table, documents):
    model = train_toxicity(documents([]), table([], LABELS_SCHEMA))
    assert score_toxicity(documents([]), model).isEmpty()
    assert to_multiset(score_toxicity(documents([(1, "text")]), model)) == {(1, 0.5): 1}


def test_predicts_held_out_labels_without_leakage(spark, recorded, tmp_path):
    data_dir = recorded("sf0.01")
    scores = toxicity_scores(spark, data_dir)
    labels = load(spark, data_dir, "labels")
    held_out_pdf = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.toxic).groupby(
        held_out_pdf.toxic
    ).mean().min() > 0.8

    flipped_label = F.when(in_fold(0, 5), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    load(spark, data_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = collect_sorted(
        toxicity_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert retrained_scores == pytest.approx(
        collect_sorted(scores, "doc_id", "score"), abs=1e-6
    )


def voted_plainly(text):
    words = [word.decode() for word in c.alphanumeric_words(text)]
    lexicon_by_word = {
        word: name for name, terms in tv.SEED_LEXICONS.items() for word in terms.split()
    }
    toxic_positions = [n for n, word in enumerate(words) if word in lexicon_by_word]
    windows = []
    for start in toxic_positions:
        window_hits = [
            n for n in toxic_positions if start <= n < start + tv.WINDOW_WORDS
        ]
        preceding_words = {
            word
            for n in window_hits
            for word in words[max(n - tv.ADDRESS_WORDS, 0) : n]
        }
        votes = {
            **{lexicon_by_word[words[n]]: True for n in window_hits},
            "varied": len({words[n] for n in window_hits}) > 1,
            "dense": len(window_hits) >= tv.DENSE_USES,
            "clustered": any(b - a <= tv.CLOSE_WORDS for a, b in pairwise(window_hits)),
            "addressed": not preceding_words.isdisjoint(tv.SECOND_PERSON.split()),
        }
        windows.append(
            (
                (sum(votes.values()), len(window_hits), -start),
                set(filter(votes.get, votes)),
            )
        )
    benign_votes = {"courteous"} if set(words) & set(tv.COURTESY.split()) else set()
    pattern_votes = {
        name for name, regex in tv.PATTERNS.items() if re.search(regex, text or "")
    }
    return max(windows, default=(0, benign_votes))[1] | pattern_votes


def test_votes_match_sliding_window_reference(rng):
    trigger_terms = [
        "idiot",
        "Moron!",
        "vile",
        "scum",
        "shit",
        "you",
        "thanks",
        "shut up",
        "sh*t",
    ]
    fragments = [*trigger_terms, "AA BB CC DD", "calm"]
    texts = [None, "", "idiot " * 900]
    for _ in range(400):
        weights = [1] * (len(fragments) - 1) + [rng.choice([5, 300, 2000])]
        texts.append(
            " ".join(rng.choices(fragments, weights, k=rng.choice([4, 150, 1500])))
        )
    votes = tv.LabelingFunctions(np.array([], np.uint64)).read(pa.array(texts)).votes
    actual = [
        {name for name, fired in votes.items() if fired[row]}
        for row in range(len(texts))
    ]
    assert actual == list(map(voted_plainly, texts))


def test_posteriors_match_bayes_rule():
    patterns = np.array(list(product([False, True], repeat=4)))
    counts = np.random.default_rng(8).integers(1, 99, len(patterns))
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    def joint_probability(votes, label):
        parent_votes = [int(parent >= 0 and votes[parent]) for parent in model.parents]
        probabilities = [
            model.firing[voter, label, parent_votes[voter]] for voter in range(4)
        ]
        prior = model.prior if label else 1 - model.prior
        return prior * math.prod(
            p if vote else 1 - p for p, vote in zip(probabilities, votes)
        )

    assert sum(
        joint_probability(votes, label) for votes in patterns for label in (0, 1)
    ) == pytest.approx(1)
    expected = [
        joint_probability(votes, 1)
        / (joint_probability(votes, 0) + joint_probability(votes, 1))
        for votes in patterns
    ]
    assert model.posteriors(patterns) == pytest.approx(expected)


def test_induced_term_count_is_limited_only_by_gain(table):
    rows = [(f"w{n // 2:03x} {'ab'[n % 2]}", 1) for n in range(8000)]
    rows += [
        (" ".join(f"{letter}{n:03x}" for letter in "xyz" for n in range(4000)), 1)
    ] * 3
    rows += [("a b " * 500, 0)] * 3000
    assert 4000 < len(induce_terms(table(rows, "text string, label int"))) < 4010


def test_long_benign_text_does_not_mask_toxicity_or_cause_false_positives(
    spark, recorded, documents, rng
):
    docs, labels = (
        load(spark, recorded("sf0.1"), name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.where(~in_fold(0, 5)))
    held_out = (
        docs.join(labels.where(in_fold(0, 5)), "doc_id").orderBy("doc_id").collect()
    )

    def predict_toxic(texts):
        scores = score_toxicity(documents(enumerate(texts)), model)
        return np.array(collect_sorted(scores, "doc_id", "score")) >= 0.5

    def make_benign_text(lang):
        benign_texts = [
            row.text for row in held_out if row.lang == lang and not row.toxic
        ]
        return " ".join(
            " ".join(rng.sample(benign_texts, len(benign_texts))).split()[:10_000]
        )

    baseline_predictions = predict_toxic(row.text for row in held_out)
    true_positives = [
        row
        for row, is_flagged in zip(held_out, baseline_predictions)
        if is_flagged and row.toxic
    ]
    assert (
        len(true_positives) > 0.85 * sum(row.toxic for row in held_out)
        and baseline_predictions.sum() - len(true_positives) < 5
    )
    # A few clearly abusive texts are labelled non-toxic, so exclude flagged texts from the filler.
    held_out = [
        row for row, is_flagged in zip(held_out, baseline_predictions) if not is_flagged
    ]
    assert (
        predict_toxic(
            f"{row.text} {make_benign_text(row.lang)}" for row in true_positives
        ).mean()
        >= 0.9
    )
    assert (
        predict_toxic(
            f"{make_benign_text(row.lang)} {row.text}" for row in true_positives
        ).mean()
        >= 0.9
    )
    assert (
        predict_toxic(make_benign_text(row.lang) for row in held_out[:400]).mean()
        < 0.01
    )
