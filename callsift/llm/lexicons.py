"""Learn the words and stems that predict a label from labelled texts in any language."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    to_list_array,
    distinct,
    lookup_sorted,
    from_list_array,
    iter_chunks,
    mix64,
)
from callsift.llm.words import (
    ALPHANUMERIC,
    BYTE_MASKS,
    TokenizedTexts,
    pack_leading_bytes,
    split_words,
    texts_to_bytes,
)

STEM_BYTES = (5, 6, 7, 8)

# A candidate's minimum document frequency in positive texts, and minimum lift over negative texts.
_MIN_TEXTS, _MIN_LIFT = 2, 25
# Multiplier on a text's weight per selected term it contains, and minimum gain to select a term.
_DISCOUNT, _MIN_GAIN = 0.7, 1.5


def word_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a row per distinct word (its hash, then stem hashes or 0) and each word's row index."""
    hashes, inverse = distinct(words.hashes)
    occurrences = np.empty(len(hashes), np.intp)
    occurrences[inverse] = np.arange(len(inverse))
    starts = words.starts[occurrences]
    lengths = (words.ends - words.starts)[occurrences]
    prefixes = pack_leading_bytes(words.data, starts, lengths)
    stems = [
        mix64(prefixes & BYTE_MASKS[size]) * (lengths >= size) for size in STEM_BYTES
    ]
    return np.stack([hashes, *stems], axis=1), inverse


def induce_terms(labelled: DataFrame) -> np.ndarray:
    """Return the terms that predict ``label`` 1 in a bounded table of ``text``, most useful first.

    Candidates are far more frequent in positive texts than in negative ones. Greedy selection favors
    terms that occur in many poorly covered positive texts and few negative ones, so rare words from
    one heavily duplicated text do not displace those of a low-resource language. Selection stops
    when no term reaches the minimum gain. Each selected term discounts the texts that contain it,
    which limits the result to a few terms per positive text.
    """
    candidates = _find_candidate_terms(labelled).sort_by("term")
    terms = candidates["term"].to_numpy()
    negative_counts = candidates["other_texts"].to_numpy()

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(texts_to_bytes(chunk["text"]), ALPHANUMERIC)
            text_terms, text_ids, _ = _terms_by_text(words)
            term_ids, is_match = lookup_sorted(terms, text_terms)
            order = np.lexsort((term_ids[is_match], text_ids[is_match]))
            offsets = np.searchsorted(
                text_ids[is_match][order], np.arange(chunk.num_rows + 1)
            )
            yield pa.record_batch(
                {
                    "terms": to_list_array(
                        term_ids[is_match][order].astype("i4"), offsets
                    )
                }
            )

    positives = labelled.filter(F.col("label") == 1).select("text")
    matches = positives.mapInArrow(match_candidates, "terms array<int>").toArrow()
    term_ids, offsets = from_list_array(matches["terms"])
    order = np.argsort(term_ids, kind="stable")
    text_ids = np.repeat(np.arange(matches.num_rows), np.diff(offsets))[order]
    postings = np.split(
        text_ids, np.searchsorted(term_ids[order], np.arange(1, len(terms)))
    )
    return terms[
        _select_terms_greedily(postings, negative_counts, matches.num_rows)
    ].view(np.uint64)


def _select_terms_greedily(
    postings: list[np.ndarray], negative_counts: np.ndarray, text_count: int
) -> list[int]:
    """Select terms greedily, given each term's positive texts and its count of negative texts.

    Gains never increase, so a term is re-evaluated only when it reaches the top of the heap.
    """
    weights, selected = np.ones(text_count), []
    heap = [(-np.inf, term) for term in range(len(negative_counts))]
    while heap:
        cached_priority, term = heapq.heappop(heap)
        gain = weights[postings[term]].sum().round(6) - _MIN_GAIN * np.sqrt(
            negative_counts[term]
        )
        if gain < _MIN_GAIN:
            continue
        if (priority := -gain / np.sqrt(1 + negative_counts[term])) == cached_priority:
            selected.append(term)
            weights[postings[term]] *= _DISCOUNT
        else:
            heapq.heappush(heap, (priority, term))
    return selected


def _terms_by_text(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term (as a signed long), text index and frequency of each term-text pair."""
    term_table, word_rows = word_terms(words)
    terms, term_ids = distinct(term_table.ravel())
    term_ids = term_ids.reshape(term_table.shape)[word_rows]
    pairs = term_ids * len(words.bounds) + words.owners()[:, None]
    pairs, counts = np.unique(pairs[(term_table != 0)[word_rows]], return_counts=True)
    term_ids, text_ids = np.divmod(pairs, len(words.bounds))
    return terms[term_ids].view(np.int64), text_ids, counts


def _find_candidate_terms(labelled: DataFrame) -> pa.Table:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2**22):
            words = split_words(texts_to_bytes(chunk["text"]), ALPHANUMERIC)
            text_terms, text_ids, counts = _terms_by_text(words)
            terms, inverse = distinct(text_terms)
            is_positive = np.asarray(chunk["label"])[text_ids] == 1
            weight_arrays = (
                is_positive,
                is_positive * counts,
                ~is_positive,
                ~is_positive * counts,
            )
            sums = [
                np.bincount(inverse, weights).astype(np.int32)
                for weights in weight_arrays
            ]
            yield pa.record_batch([terms, *sums], ["term", *count_cols])

    count_cols = ["texts", "uses", "other_texts", "other_uses"]
    bytes_by_label = dict(
        labelled.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    expected_count = (
        (F.col("other_uses") + 1)
        * bytes_by_label.get(1, 0)
        / max(bytes_by_label.get(0, 0), 1)
    )
    return (
        labelled.mapInArrow(
            count_terms,
            ", ".join(["term bigint", *(f"{name} int" for name in count_cols)]),
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter(
            (F.col("texts") >= _MIN_TEXTS)
            & (F.col("uses") >= _MIN_LIFT * expected_count)
        )
        .toArrow()
    )
