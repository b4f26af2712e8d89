"""Detect benchmark contamination in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. The
selection depends only on the window, so a document and a benchmark item that share a window also
share a fingerprint. Documents are joined to items on fingerprints, and each candidate match is
extended word by word in both directions. Matches shorter than a window are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import to_list_array, iter_chunks, mix64
from callsift.llm.corpus import DOC_KEY, select_keyed_texts, join_results
from callsift.llm.words import (
    ALPHANUMERIC,
    MAX_WINDOW,
    TokenizedTexts,
    hash_ngrams,
    split_words,
    texts_to_bytes,
    find_window_minima,
    is_within_one_text,
)
from callsift.operators.lookup import skew_aware_join, null_safe_join
from callsift.sources.scratch import Materializer, scratch_tables, stored

# Cap the Bloom filter, which prunes most document fingerprints before the join, at 32 MB.
MAX_SIEVE_CELLS = 2**22

_FINGERPRINT_SCHEMA = (
    "fingerprint bigint, position bigint, before array<bigint>, after array<bigint>"
)
# Three 6-bit fields of a fingerprint select bits within a cell; the remaining bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters: the window size and the maximum n-gram size, both in words."""

    window: int
    longest_gram: int

    @property
    def gram(self) -> int:
        return min(self.window, self.longest_gram)


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words in each document row that match a window of a benchmark item's ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is any ``window`` consecutive words of an item. A shorter item is a single window,
    unless it has no words. Null text has no words.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (ascending zero-based positions) and the matching
    ``item_ids`` (sorted strings). Items with the same id are reported once; an item with a null id
    contributes to ``hit_words`` but is not listed. Duplicate document rows each get an output row.
    Empty ``docs`` yields no rows, and empty ``items`` yields no matches.
    """
    with scratch_tables(docs.sparkSession, "winnowing") as store:
        word_counts, matches = _scan_documents(docs, items, window, gram, store)
        report = null_safe_join(word_counts, matches, DOC_KEY).select(
            "doc_id",
            "n_words",
            F.coalesce("hit_words", F.array()).alias("hit_words"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        return stored(report, "contamination")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows where ``find_contamination`` finds a match and return the rest unchanged."""
    with scratch_tables(docs.sparkSession, "winnowing") as store:
        _, matches = _scan_documents(docs, items, window, gram, store)
        contaminated = stored(matches.select(*DOC_KEY), "contaminated")
    return join_results(docs, contaminated, "left_anti").select("doc.*")


def _scan_documents(
    docs: DataFrame, items: DataFrame, window: int, gram: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row and the matches of each contaminated document."""
    if not 1 <= gram <= window <= MAX_WINDOW:
        raise ValueError(
            f"gram must be from 1 to window, and window at most {MAX_WINDOW}"
        )
    item_fingerprints = store(_fingerprint_items(items, window, gram))
    doc_fingerprints = store(_fingerprint_documents(docs, item_fingerprints, gram))
    doc_anchors = _with_anchors(
        doc_fingerprints.select(*DOC_KEY, F.inline("marks")), "before", "after"
    )
    item_anchors = _with_anchors(item_fingerprints, "item_before", "item_after")

    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = (
        F.col("position")
        + F.least("window", F.lit(gram))
        + _common_prefix_length("after", "item_after")
    )
    matches = (
        skew_aware_join(doc_anchors, item_anchors, "anchor", DOC_KEY)
        .select(*DOC_KEY, "item_ids", "window", start.alias("first"), end.alias("end"))
        .filter(F.col("end") - F.col("first") >= F.col("window"))
        .groupBy(*DOC_KEY)
        .agg(
            _sorted_union(F.sequence("first", F.col("end") - 1)).alias("hit_words"),
            _sorted_union(F.col("item_ids")).alias("item_ids"),
        )
    )
    return doc_fingerprints.drop("marks"), matches


def _with_anchors(fingerprints: DataFrame, *context_cols: str) -> DataFrame:
    """Explode each fingerprint into one row per context column, with ``anchor`` as the join key.

    The key hashes the fingerprint with the nearer half of that context. Any full-window match
    agrees on at least one of these halves. Including them in the key avoids a Cartesian product
    of all the documents and items that contain a common phrase.
    """
    anchors = [
        F.xxhash64(
            "fingerprint", F.lit(i), F.slice(col_name, 1, F.ceil(F.size(col_name) / 2))
        )
        for i, col_name in enumerate(context_cols)
    ]
    return fingerprints.withColumn("anchor", F.explode(F.array(*anchors))).drop(
        "fingerprint"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two equal-length arrays."""
    is_equal = F.zip_with(left_col, right_col, lambda left, right: left == right)
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _sorted_union(arrays: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _fingerprint_items(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Compute item fingerprints and their context words, deduplicating phrases across items."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(texts_to_bytes(chunk["text"]), ALPHANUMERIC)
            text_indices = words.owners()
            window_sizes = np.minimum(words.counts, window)
            for window_size in np.unique(window_sizes[window_sizes > 0]):
                scheme = _WinnowingScheme(int(window_size), gram)
                positions, fingerprints = _winnow(words, text_indices, scheme)
                mask = window_sizes[text_indices[positions]] == window_size
                batch = _build_fingerprint_batch(
                    words,
                    text_indices,
                    positions[mask],
                    fingerprints[mask],
                    scheme,
                    outside=0,
                )
                batch = batch.append_column(
                    "item_id", chunk["item_id"].take(text_indices[positions[mask]])
                )
                yield batch.append_column(
                    "window", pa.repeat(window_size, batch.num_rows)
                )

    return (
        items.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(
            fingerprint_batches, f"{_FINGERPRINT_SCHEMA}, item_id string, window bigint"
        )
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .groupBy("fingerprint", "window", "item_before", "item_after")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, gram: int
) -> DataFrame:
    """Compute each row's ``n_words`` and the fingerprints that may match an item (``marks``)."""
    count, window_sizes = item_fingerprints.agg(
        F.count("*"), F.collect_set("window")
    ).first()
    schemes = [
        _WinnowingScheme(window, gram) for window in sorted(window_sizes) or [gram]
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, count)
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(texts_to_bytes(chunk["text"]), ALPHANUMERIC)
            batch = chunk.select(DOC_KEY).append_column(
                "n_words", pa.array(words.counts)
            )
            yield batch.append_column(
                "marks", _candidate_fingerprints(words, schemes, bloom_filter.value)
            )

    schema = f"doc_id bigint, text_hash bigint, n_words bigint, marks array<struct<{_FINGERPRINT_SCHEMA}>>"
    return select_keyed_texts(docs).mapInArrow(fingerprint_batches, schema)


def _build_bloom_filter(item_fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of the item fingerprints. Saturation only adds false positives."""
    cells = np.zeros(min(4 * count + 1, MAX_SIEVE_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >>> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = F.shiftrightunsigned("fingerprint", _CELL_SHIFT) % len(cells)
    cell_masks = (
        item_fingerprints.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _candidate_fingerprints(
    words: TokenizedTexts, schemes: Sequence[_WinnowingScheme], sieve: np.ndarray
) -> pa.ListArray:
    text_indices = words.owners()
    batches = []
    batch_text_indices = []
    for scheme in schemes:
        positions, fingerprints = _winnow(words, text_indices, scheme)
        cells = sieve[(fingerprints >> _CELL_SHIFT) % len(sieve)]
        may_match = np.ones(len(fingerprints), bool)
        for shift in _BIT_SHIFTS:
            may_match &= (cells >> (fingerprints >> shift & 63) & 1).astype(bool)
        batches.append(
            _build_fingerprint_batch(
                words,
                text_indices,
                positions[may_match],
                fingerprints[may_match],
                scheme,
                outside=1,
            )
        )
        batch_text_indices.append(text_indices[positions[may_match]])
    candidate_text_indices = np.concatenate(batch_text_indices)
    order = np.argsort(candidate_text_indices, kind="stable")
    offsets = np.searchsorted(
        candidate_text_indices[order], np.arange(len(words.bounds))
    )
    candidates = pa.concat_arrays([batch.to_struct_array() for batch in batches]).take(
        order
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), candidates)


def _winnow(
    words: TokenizedTexts, text_indices: np.ndarray, scheme: _WinnowingScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and fingerprint of each window's leftmost minimum-hash n-gram."""
    ngram_hashes = hash_ngrams(words.hashes, scheme.gram)
    is_valid_window = is_within_one_text(text_indices, scheme.window)
    positions = find_window_minima(
        ngram_hashes, scheme.window - scheme.gram + 1, is_valid_window
    )
    return positions, mix64(ngram_hashes[positions] + np.uint64(scheme.window))


def _build_fingerprint_batch(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    scheme: _WinnowingScheme,
    outside: int,
) -> pa.RecordBatch:
    """Build a batch of fingerprints with the context word hashes on each side, nearest first.

    Context beyond the ends of a text is padded with the ``outside`` sentinel. Documents and items
    use different sentinels so that their padding never matches.
    """
    start = words.bounds[text_indices[positions], None]
    end = words.bounds[text_indices[positions] + 1, None]
    offsets = np.arange(scheme.window - scheme.gram)

    def get_context_hashes(indices: np.ndarray) -> pa.ListArray:
        hashes = words.hashes[np.clip(indices, start, end - 1)]
        hashes[(indices < start) | (indices >= end)] = outside
        return to_list_array(
            hashes.ravel(), np.arange(len(positions) + 1) * len(offsets)
        )

    return pa.record_batch(
        {
            "fingerprint": fingerprints.view(np.int64),
            "position": positions - start.ravel(),
            "before": get_context_hashes(positions[:, None] - 1 - offsets),
            "after": get_context_hashes(positions[:, None] + scheme.gram + offsets),
        }
    )
