"""Remove duplicate sentence spans across a corpus (following Raffel et al., 2020).

A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace, optionally
after a closing quote or bracket. The CJK forms need no whitespace. Run-on sentences are split at
content-defined boundaries, so every copy is split the same way. Sentences are compared by their
words, ignoring whitespace and ASCII case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    iter_chunks,
    positions_in_groups,
)
from callsift.llm.corpus import DOC_KEY, select_keyed_texts, select_texts, join_results
from callsift.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    hash_groups,
    split_words,
    texts_to_bytes,
    find_window_minima,
    is_within_one_text,
)
from callsift.sources.scratch import stored

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
# Maps each CJK terminator to an ASCII replacement of the same byte length.
_FULLWIDTH_TERMINATORS = {
    "。".encode(): b".  ",
    "！".encode(): b"!  ",
    "？".encode(): b"?  ",
}
# Sentences longer than RUN_ON_WORDS are split into parts of at most _PART_WORDS words.
RUN_ON_WORDS, _PART_WORDS = 48, 10

_CHUNKS_PER_BLOCK = 24
_SIZE_BITS = 32
_REMOVAL_SCHEMA = "text string, removed_sentences bigint, removed_words bigint"


class SpanRule(NamedTuple):
    """Thresholds that define a span: consecutive sentences too long to repeat by chance.

    A span has at least ``sentences`` sentences and ``min_words`` words, or at least ``long_words``
    words regardless of sentence count.

    A quoted passage may start and end inside long sentences, with too little in between to form a
    span. The two partial sentences are then included and compared as far as the passage extends,
    in steps of ``edge_words``. Every passage of ``passage_words`` words therefore contains a span,
    regardless of its position.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    edge_words: int = 11

    @property
    def passage_words(self) -> int:
        """Passage length that leaves ``long_words`` after both edges are rounded down to a step."""
        return self.long_words + 2 * (self.edge_words - 1)


class _Sentences(NamedTuple):
    """Sentence boundaries: ``bounds`` indexes ``words``, and ``text_bounds`` indexes ``bounds``.

    ``stops`` holds the boundaries from punctuation and line breaks, before run-ons are split.
    """

    words: TokenizedTexts
    stops: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``removed_sentences`` and ``removed_words`` per row.

    A sentence is removed if it belongs to a span that also occurs earlier in the same document or
    in one with a smaller id. Null ids sort last, and ties on id are broken by text hash. Rows with
    the same id and text count as one document and share its result. Texts with nothing to remove,
    including nulls, are returned unchanged; fully removed texts become empty strings. Empty input
    returns no rows.
    """
    return _with_span_removals(select_texts(docs), rule).select("doc.doc_id", "cut.*")


def deduplicate_documents(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Clean ``text`` as in ``remove_repeated_spans`` and drop rows whose text is fully removed."""
    is_fully_removed = (F.col("cut.removed_sentences") > 0) & (F.col("cut.text") == "")
    doc = F.col("doc").withField("text", F.col("cut.text"))
    return (
        _with_span_removals(docs, rule)
        .where(~is_fully_removed)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the ``DOC_KEY`` and ``gaps`` of each document that has duplicate spans.

    ``gaps`` is a flat, sorted list of [start, end) sentence index pairs to remove.

    Each block of rows is deduplicated locally first and contributes one occurrence of each span to
    the global comparison. This limits skew: even a very common span adds only one row per block.
    """
    if min(rule) < 1:
        raise ValueError("a span needs at least one sentence and one word")

    def extract_chunk_spans(chunk: pa.RecordBatch) -> tuple:
        # Copy the keys so they don't keep the batch's texts in memory.
        keys = chunk.select(DOC_KEY).take(np.arange(chunk.num_rows))
        return keys, *_extract_spans(texts_to_bytes(chunk["text"]), rule)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_spans = map(extract_chunk_spans, iter_chunks(batches))
        while chunks := list(islice(chunk_spans, _CHUNKS_PER_BLOCK)):
            yield from _flag_block_duplicates(chunks).to_batches()

    schema = "doc_id bigint, text_hash bigint, span bigint, first int, size int, repeat boolean"
    span_window = Window.partitionBy("span").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "first"
    )
    # Pack each duplicate's range into one long; expand it to sentence indices after the shuffle.
    packed_range = F.shiftleft(F.col("first").cast("long"), _SIZE_BITS) + F.col("size")
    next_indices = F.transform("gone", lambda index: index + 1)
    gaps = F.concat(
        F.array_except("gone", next_indices), F.array_except(next_indices, "gone")
    )
    return stored(
        select_keyed_texts(docs)
        .mapInArrow(hash_spans, schema)
        .withColumn("rank", F.rank().over(span_window))
        .where(F.col("repeat") | (F.col("rank") > 1))
        .groupBy(*DOC_KEY)
        .agg(
            F.flatten(
                F.transform(F.collect_set(packed_range), _covered_sentences)
            ).alias("gone")
        )
        .select(*DOC_KEY, F.sort_array(gaps).alias("gaps")),
        "repeated-spans",
    )


def _covered_sentences(place: Column) -> Column:
    start = F.shiftright(place, _SIZE_BITS)
    return F.sequence(
        start.cast("int"), (start + place % 2**_SIZE_BITS - 1).cast("int")
    )


def _flag_block_duplicates(chunks: Sequence[tuple]) -> pa.Table:
    """Return the spans of a block's distinct documents, flagging local duplicates as ``repeat``."""
    key_batches, text_index_parts, *span_parts = zip(*chunks)
    keys, (starts, sizes, hashes) = pa.Table.from_batches(key_batches), map(
        np.concatenate, span_parts
    )
    span_counts = np.concatenate(
        [
            np.bincount(indices, minlength=len(batch))
            for batch, indices in zip(key_batches, text_index_parts)
        ]
    )
    unique_rows = (
        keys.append_column("row", [np.arange(len(keys))])
        .group_by(DOC_KEY, use_threads=False)
        .aggregate([("row", "min")])
        .sort_by([(name, "ascending") for name in DOC_KEY])["row_min"]
        .to_numpy()
    )
    text_indices = np.repeat(unique_rows, span_counts[unique_rows])
    order = sizes_to_offsets(span_counts)[text_indices] + positions_in_groups(
        span_counts[unique_rows]
    )

    span_keys = hashes[order].view(np.int64)
    is_duplicate = pd.Series(span_keys).duplicated().to_numpy()
    # Known duplicates need no global comparison, so salt their keys to spread them across tasks.
    span_keys[is_duplicate] += np.flatnonzero(is_duplicate)
    key_columns = {name: keys[name].take(text_indices) for name in DOC_KEY}
    range_columns = {
        "first": starts[order].astype(np.int32),
        "size": sizes[order].astype(np.int32),
    }
    return pa.table(
        {**key_columns, "span": span_keys, **range_columns, "repeat": is_duplicate}
    )


def _split_sentences(texts: list[bytes]) -> _Sentences:
    for terminator, replacement in _FULLWIDTH_TERMINATORS.items():
        texts = [text.replace(terminator, replacement) for text in texts]
    words = split_words(texts, NON_SPACE)
    data = np.frombuffer(words.data, np.uint8)
    last = data[words.ends - 1]
    second_last = data[words.ends - 2]
    is_boundary = np.concatenate(
        [
            [True],
            _IS_TERMINATOR[last]
            | _IS_CLOSING_PUNCTUATION[last] & _IS_TERMINATOR[second_last],
        ]
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True

    stops = np.flatnonzero(is_boundary)
    lengths = np.diff(stops)
    run_on_indices = np.flatnonzero(np.repeat(lengths > RUN_ON_WORDS, lengths))
    is_valid_window = is_within_one_text(
        np.cumsum(is_boundary[run_on_indices]), _PART_WORDS
    )
    is_boundary[
        run_on_indices[
            find_window_minima(
                words.hashes[run_on_indices], _PART_WORDS, is_valid_window
            )
        ]
    ] = True
    bounds = np.flatnonzero(is_boundary)
    return _Sentences(words, stops, bounds, np.searchsorted(bounds, words.bounds))


def _extract_spans(texts: list[bytes], rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return each candidate span's text index, first sentence, size and hash, ordered by text."""
    sentences = _split_sentences(texts)
    candidates = _full_sentence_spans(sentences, rule), _partial_sentence_spans(
        sentences, rule
    )
    starts, sizes, hashes = map(np.concatenate, zip(*candidates))
    order = np.argsort(starts, kind="stable")
    text_indices = np.searchsorted(sentences.text_bounds, starts[order], "right") - 1
    return (
        text_indices,
        starts[order] - sentences.text_bounds[text_indices],
        sizes[order],
        hashes[order],
    )


def _full_sentence_spans(
    sentences: _Sentences, rule: SpanRule
) -> tuple[np.ndarray, ...]:
    """Return the start, size and hash of the shortest spans starting and ending at each sentence.

    These fully cover every longer span, so longer spans don't need to be hashed.
    """
    words, _, bounds, text_bounds = sentences
    indices = np.arange(len(bounds))

    def find_bounds_after(num_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds + num_words)

    def find_bounds_before(num_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds - num_words, "right") - 1

    min_ends = np.maximum(indices + rule.sentences, find_bounds_after(rule.min_words))
    max_starts = np.minimum(
        indices - rule.sentences, find_bounds_before(rule.min_words)
    )
    starts = np.concatenate(
        [indices, np.maximum(max_starts, find_bounds_before(rule.long_words))]
    )
    ends = np.concatenate(
        [np.minimum(min_ends, find_bounds_after(rule.long_words)), indices]
    )
    in_range = (starts >= 0) & (ends < len(bounds))
    packed_ranges, _ = np.unique(
        starts[in_range] * len(bounds) + ends[in_range], return_counts=True
    )
    starts, ends = np.divmod(packed_ranges, len(bounds))
    in_same_text = ends <= text_bounds[np.searchsorted(text_bounds, starts, "right")]
    starts, sizes = starts[in_same_text], (ends - starts)[in_same_text]
    return (
        starts,
        sizes,
        _hash_runs(hash_groups(words.hashes, np.diff(bounds)), starts, sizes),
    )


def _partial_sentence_spans(
    sentences: _Sentences, rule: SpanRule
) -> tuple[np.ndarray, ...]:
    """Return a span's start, size and hash for each passage whose full sentences don't form one.

    The hash depends only on the passage's content, so all copies of the passage match.
    """
    words, stops, bounds, _ = sentences
    length = rule.passage_words
    sentence_ids = np.repeat(np.arange(len(stops) - 1), np.diff(stops))
    starts = np.flatnonzero(is_within_one_text(words.owners(), length))
    inner_start = sentence_ids[starts] + 1
    inner_end = sentence_ids[starts + length - 1]
    inner_words = stops[inner_end] - stops[inner_start]
    has_span = (inner_end - inner_start >= rule.sentences) & (
        inner_words >= rule.min_words
    )
    uncovered = np.flatnonzero(
        (inner_words >= 0) & (inner_words < rule.long_words) & ~has_span
    )

    starts, ends = starts[uncovered], starts[uncovered] + length
    starts += (stops[inner_start[uncovered]] - starts) % rule.edge_words
    ends -= (ends - stops[inner_end[uncovered]]) % rule.edge_words
    packed_ranges, _ = np.unique(
        starts * (length + 1) + ends - starts, return_counts=True
    )
    starts, sizes = np.divmod(packed_ranges, length + 1)
    first_sentences = np.searchsorted(bounds, starts, "right") - 1
    sentence_counts = np.searchsorted(bounds, starts + sizes) - first_sentences
    return first_sentences, sentence_counts, _hash_runs(words.hashes, starts, sizes)


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return hash_groups(
        hashes[np.repeat(starts, sizes) + positions_in_groups(sizes)], sizes
    )


def _with_span_removals(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each row as ``doc`` and its result as ``cut``. Only affected texts go to the UDF."""
    has_duplicates = F.col("gaps").isNotNull()
    # Mark the UDF nondeterministic so a filter on its result doesn't evaluate it a second time.
    removal_udf = F.arrow_udf(_remove_sentences, _REMOVAL_SCHEMA).asNondeterministic()
    removal = removal_udf(
        F.when(has_duplicates, F.col("doc.text")), F.coalesce("gaps", F.array())
    )
    text = F.when(has_duplicates, F.col("cut.text")).otherwise(F.col("doc.text"))
    return (
        join_results(docs, find_repeated_spans(docs, rule), "left")
        .withColumn("cut", removal)
        .select("doc", F.col("cut").withField("text", text).alias("cut"))
    )


def _remove_sentences(texts: pa.Array, gaps: pa.Array) -> pa.Array:
    rows = []
    for chunk in iter_chunks([pa.record_batch({"text": texts, "gaps": gaps})]):
        raw_texts, (gap_values, gap_offsets) = texts_to_bytes(
            chunk["text"]
        ), from_list_array(chunk["gaps"])
        words, _, bounds, text_bounds = _split_sentences(raw_texts)
        starts, offset = words.starts[bounds[:-1]], 0
        for i, text in enumerate(raw_texts):
            first, end = text_bounds[i : i + 2]
            ranges = gap_values[gap_offsets[i] : gap_offsets[i + 1]].reshape(-1, 2)
            if len(ranges):
                cleaned = _remove_byte_ranges(
                    text, np.append(starts[first:end] - offset, len(text))[ranges]
                )
                rows.append(
                    (
                        cleaned,
                        np.diff(ranges).sum(),
                        np.diff(bounds[first + ranges]).sum(),
                    )
                )
            else:
                rows.append((text, 0, 0))
            offset += len(text) + 1
    cleaned, removed_sentences, removed_words = zip(*rows)
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned, pa.binary()).view(pa.string()),
            pa.array(removed_sentences),
            pa.array(removed_words),
        ],
        ["text", "removed_sentences", "removed_words"],
    )


def _remove_byte_ranges(text: bytes, gaps: np.ndarray) -> bytes:
    """Remove byte ranges, keeping the whitespace from whichever side has more line breaks."""
    parts, offset = [], 0
    for start, end in gaps.tolist():
        prefix = text[offset:start]
        removed = text[start:end]
        body = prefix.rstrip()
        separators = prefix[len(body) :], removed[len(removed.rstrip()) :]
        if body and end < len(text):
            body += max(separators, key=lambda separator: separator.count(b"\n"))
        parts.append(body)
        offset = end
    return b"".join([*parts, text[offset:]])
