"""Score toxicity using weak supervision.

Lexicon- and pattern-based labeling functions vote on every document. A label model estimates their
accuracies and correlations from their agreement and assigns each document a probability of being
toxic. A logistic regression is trained on these soft labels and is the only model used for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import to_list_array, iter_chunks, segment_sums
from callsift.llm.corpus import select_texts
from callsift.llm.label_model import LabelModel, fit_label_model
from callsift.llm.lexicons import induce_terms
from callsift.llm.soft_regression import fit_soft_labels, sigmoid
from callsift.llm.toxic_voters import SEED_LEXICONS, LabelingFunctions
from callsift.operators.lookup import broadcast_if_small
from callsift.sources.scratch import scratch_tables

# Vote patterns are collected to the driver, and n labeling functions can produce 2 ** n of them.
MAX_LABELING_FUNCTIONS = 22

_EXAMPLES_PER_TASK = 8_000


class ToxicityModel(NamedTuple):
    """The labeling functions, the fitted label model and the linear classifier's parameters."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicons: Mapping[str, str] = SEED_LEXICONS,
    max_labels: int = 30_000,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train a model from documents and ``labels`` (``doc_id``, ``toxic``), which may be empty.

    Up to ``max_labels`` labels, sampled by hash, are used to induce lexicons in addition to
    ``seed_lexicons`` and to anchor the label model. The label model is fitted to the votes on all
    documents, then labels about ``max_examples`` distinct texts to train the classifier.

    Labels other than 0 or 1, or with a null id, are ignored. An id with both labels counts as
    toxic. Only the lexicographically smallest text per id is used for lexicon induction.
    """
    docs = select_texts(docs)
    gold_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")
        )
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        docs = docs.join(broadcast_if_small(store(gold_labels)), "doc_id", "left")
        labeled_docs = (
            docs.dropna().groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        labeling_functions = LabelingFunctions(
            induce_terms(store(labeled_docs.drop("doc_id").distinct())), seed_lexicons
        )
        if len(labeling_functions.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there are more than {MAX_LABELING_FUNCTIONS} voters; merge some of the seeds"
            )
        label_model, doc_count = _fit_label_model(docs, labeling_functions)
        hash_bucket = F.pmod(F.xxhash64("text"), F.lit(doc_count or 1))
        num_shards = min(doc_count, max_examples) // _EXAMPLES_PER_TASK + 1
        sample = (
            docs.filter(hash_bucket < max_examples)
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        examples = _build_training_examples(
            sample.withColumn("share", hash_bucket % num_shards),
            labeling_functions,
            label_model,
        )
        return ToxicityModel(
            labeling_functions,
            label_model,
            *fit_soft_labels(examples, labeling_functions.feature_count),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    A text is scored by its most toxic window. Null text is treated as empty, duplicate rows are
    preserved, and empty input returns no rows. A model trained on no documents scores every text
    as 0.5.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            _, indices, values, offsets = model.voters.read(chunk["text"])
            logits = (
                segment_sums(model.weights[indices] * values, offsets) + model.intercept
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(logits)})

    return select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")


def _fit_label_model(
    docs: DataFrame, labeling_functions: LabelingFunctions
) -> tuple[LabelModel, int]:
    """Fit the label model to the votes on all rows and return it with the row count."""
    bit_masks = 1 << np.arange(len(labeling_functions.names))

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pattern = bit_masks @ np.stack(
                list(labeling_functions.read(chunk["text"]).votes.values())
            )
            yield pa.record_batch({"pattern": pattern, "label": chunk["label"]})

    patterns = docs.select("text", "label").mapInArrow(
        encode_votes, "pattern bigint, label int"
    )
    pattern_counts = patterns.groupBy("pattern", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    votes = pattern_counts["pattern"].to_numpy()[:, None] & bit_masks > 0
    counts = pattern_counts["count"].to_numpy()
    labels = pattern_counts["label"].to_numpy().astype(float)
    return fit_label_model(
        votes, counts, labels, labeling_functions.suspicion(votes)
    ), int(counts.sum())


def _build_training_examples(
    sample: DataFrame, labeling_functions: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    """Return each row's features and soft label (``chance``), using the gold label if present."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            votes, indices, values, offsets = labeling_functions.read(chunk["text"])
            posteriors = label_model.posteriors(np.stack(list(votes.values()), axis=1))
            labels = np.asarray(chunk["label"]).astype(float)
            yield pa.record_batch(
                {
                    "indices": to_list_array(indices, offsets),
                    "values": to_list_array(values, offsets),
                    "chance": np.where(np.isnan(labels), posteriors, labels),
                    "share": chunk["share"],
                }
            )

    schema = "indices array<int>, values array<double>, chance double, share bigint"
    return sample.mapInArrow(featurize, schema)
