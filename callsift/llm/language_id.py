"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded using
the longest context it was seen after, at the cost of one escape for each longer context. Escapes
follow method C, with full exclusion. The models are static, so a text's code length is exact and
independent of other texts. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import byte_length
from callsift.llm.arrays import (
    sizes_to_offsets,
    distinct,
    lookup_sorted,
    iter_chunks,
    segment_sums,
)
from callsift.llm.corpus import limit_arrow_batch_size, select_texts
from callsift.llm.words import BYTE_MASKS, texts_to_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_LETTER = r"\p{L}"
# Pads contexts at the start of a text; this byte never occurs in UTF-8.
_PADDING = b"\xff" * 7


class ContextLevel(NamedTuple):
    """Statistics for all contexts of one length in a context tree.

    Each n-gram packs a context and its next byte into an integer, with that byte least significant.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count in the next shorter context of the bytes seen after this one; excluded on escape.
    excluded: np.ndarray


class LanguageModels(NamedTuple):
    """Per-language context trees, with one level for each context length from 0 to ``order``.

    ``strays`` holds the singleton languages, which have only one training document. It is empty
    if every language is a singleton.
    """

    order: int
    trees: dict[str, list[ContextLevel]]
    strays: frozenset[str] = frozenset()


def train_language_models(
    docs: DataFrame, order: int = 4, sample_bytes: int = 2**25
) -> LanguageModels:
    """Train a context tree on ``text`` for each ``lang``, ignoring nulls and empty texts.

    The ``sample_bytes`` budget is split equally across languages, and unused quota is
    redistributed. A language over its quota is downsampled by hash, keeping whole documents and
    always at least one. Contexts are not pruned, so only the sample size bounds how much data is
    collected and broadcast.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be from 0 to 7")
    labelled = (
        limit_arrow_batch_size(docs)
        .select(
            "lang",
            "text",
            byte_length(F.col("text")).alias("bytes"),
            (F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) / 2**52).alias("lot"),
        )
        .filter(F.col("lang").isNotNull() & (F.col("bytes") > 0))
    )
    lang_stats_df = labelled.groupBy("lang").agg(
        F.sum("bytes"), F.min("lot"), F.count("*")
    )
    lang_stats = lang_stats_df.take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_stats:
        return LanguageModels(order, {})
    quota = _max_min_fair_share([size for _, size, _, _ in lang_stats], sample_bytes)
    sample_rates = {
        lang: max(quota / size, min_rate) for lang, size, min_rate, _ in lang_stats
    }
    sample_rate_map = F.map_from_arrays(
        F.lit(list(sample_rates)), F.lit(list(sample_rates.values()))
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for lang in pc.unique(chunk["lang"]):
                texts = texts_to_bytes(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
                ngrams, counts = np.unique(
                    _byte_ngrams(texts, order), return_counts=True
                )
                columns = [pa.repeat(lang, len(ngrams)), ngrams.view(np.int64), counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

    ngram_counts = (
        labelled.filter(F.col("lot") <= sample_rate_map[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(sample_rates):
        lang_rows = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = _build_context_tree(
            lang_rows["gram"].to_numpy().view(np.uint64),
            lang_rows["count"].to_numpy(),
            order,
        )
    singleton_langs = frozenset(
        lang for lang, _, _, doc_count in lang_stats if doc_count == 1
    )
    return LanguageModels(
        order,
        trees,
        singleton_langs if len(singleton_langs) < len(trees) else frozenset(),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row.

    ``score`` is the predicted language's posterior probability under a uniform prior, and
    ``bits_per_byte`` is its mean code length. A singleton language (``models.strays``) can be
    predicted, but never lowers another language's score. Ties go to the first language by name.
    Null texts, texts without letters, and all texts if no languages were trained get ``und``, a
    score of 0 and a null code length. Duplicate rows each get an output row, and empty input yields
    no rows.
    """
    prediction = _prediction_column(docs.sparkSession, models, F.col("text"))
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def filter_by_language_confidence(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.9,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Return the rows confidently identified as one of the trained languages, unchanged.

    Drops texts that are ``und``, are ambiguous between languages, or compress poorly under every
    model, such as encoded data and unknown scripts. If no languages were trained, only texts
    without letters are dropped.
    """
    if not models.trees:
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = _prediction_column(docs.sparkSession, models, F.col("text"))
    return (
        limit_arrow_batch_size(docs)
        .select(F.struct("*").alias("doc"), prediction.alias("verdict"))
        .filter(F.col("verdict.score") >= min_score)
        .filter(F.col("verdict.bits_per_byte") <= max_bits_per_byte)
        .select("doc.*")
    )


def code_lengths(models: LanguageModels, texts: list[bytes]) -> np.ndarray:
    """Return code lengths in bits, with one row per language and one column per text."""
    ngrams, inverse = distinct(_byte_ngrams(texts, models.order))
    offsets = sizes_to_offsets([len(text) for text in texts])
    return np.array(
        [
            segment_sums(_bits(tree, ngrams)[inverse], offsets)
            for tree in models.trees.values()
        ]
    )


def _max_min_fair_share(sizes: Sequence[int], budget: int) -> float:
    """Return the max-min fair cap on each size that keeps the total within ``budget``."""
    for n_allocated, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - n_allocated) > budget:
            return budget / (len(sizes) - n_allocated)
        budget -= size
    return max(sizes)


def _prediction_column(
    spark: SparkSession, models: LanguageModels, text: Column
) -> Column:
    order = models.order
    singleton_langs = models.strays
    broadcast_trees = spark.sparkContext.broadcast(
        {lang: list(map(tuple, tree)) for lang, tree in models.trees.items()}
    )

    def predict(texts: pa.Array) -> pa.Array:
        trees = {
            lang: [ContextLevel(*level) for level in tree]
            for lang, tree in broadcast_trees.value.items()
        }
        local_models = LanguageModels(order, trees, singleton_langs)
        batches = [pa.record_batch({"text": texts})]
        return pa.concat_arrays(
            [
                _predict_batch(local_models, chunk["text"])
                for chunk in iter_chunks(batches)
            ]
        )

    udf = F.arrow_udf(predict, "lang_pred string, score double, bits_per_byte double")
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return udf.asNondeterministic()(text)


def _predict_batch(models: LanguageModels, texts: pa.Array) -> pa.StructArray:
    predicted_langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER).fill_null(False))
    is_scorable = has_letter & bool(models.trees)
    if is_scorable.any():
        scorable_texts = texts_to_bytes(texts.filter(is_scorable))
        bits = code_lengths(models, scorable_texts)
        predicted_langs[is_scorable] = np.array(list(models.trees), object)[
            bits.argmin(axis=0)
        ]
        softmax_mask = np.arange(len(bits))[:, None] == bits.argmin(axis=0)
        softmax_mask[[lang not in models.strays for lang in models.trees]] = True
        scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(
            axis=0, where=softmax_mask
        )
        bits_per_byte[is_scorable] = bits.min(axis=0) / [
            len(text) for text in scorable_texts
        ]
    return pa.StructArray.from_arrays(
        [
            pa.array(predicted_langs, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )


def _byte_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Pack each byte of the texts and its ``order`` preceding bytes into one integer."""
    data = _PADDING.join([b"", *texts, b"\0"])
    ngrams = (
        np.ndarray(len(data) - 7, ">u8", data, strides=(1,)) & BYTE_MASKS[order + 1]
    )
    starts = sizes_to_offsets([len(text) + len(_PADDING) for text in texts])
    return np.concatenate(
        [ngrams[start : start + len(text)] for start, text in zip(starts, texts)]
    )


def _build_context_tree(
    max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    levels: list[ContextLevel] = []
    for depth in range(order + 1):
        ngrams, inverse = np.unique(
            max_order_ngrams & BYTE_MASKS[depth + 1], return_inverse=True
        )
        counts = np.bincount(inverse, max_order_counts)
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(8), return_inverse=True
        )
        lower_order_counts = np.zeros(len(ngrams))
        if levels:
            lower_order_counts = levels[-1].counts[
                lookup_sorted(levels[-1].grams, ngrams & BYTE_MASKS[depth])[0]
            ]
        totals = np.bincount(context_indices, counts)
        distinct_counts = np.bincount(context_indices)
        levels.append(
            ContextLevel(
                ngrams,
                counts,
                contexts,
                totals,
                distinct_counts,
                np.bincount(context_indices, lower_order_counts),
            )
        )
    return levels


def _bits(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[pending] & BYTE_MASKS[depth + 1]
        context_indices, context_found = lookup_sorted(
            level.contexts, suffixes >> np.uint64(8)
        )
        ngram_indices, ngram_found = lookup_sorted(level.grams, suffixes)
        weight = np.where(
            ngram_found, level.counts[ngram_indices], level.kinds[context_indices]
        )
        total_weight = (
            level.totals[context_indices] + level.kinds[context_indices] - excluded
        )
        bits[pending] += np.log2(np.where(context_found, total_weight / weight, 1))
        pending = pending[~ngram_found]
        excluded = np.where(context_found, level.excluded[context_indices], 0)[
            ~ngram_found
        ]
    bits[pending] += np.log2(max(256 - len(tree[0].grams), 1))
    return bits
