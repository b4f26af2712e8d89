"""Compute exact term counts for each source in a corpus, keyed by the term's text.

Each task pre-aggregates one buffer of texts at a time and packs the counts into one row per bucket
of a language's vocabulary. A frequent term therefore adds only one shuffle entry per buffer and
source, and a large source is spread across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    from_binary_array,
    iter_buffered_tables,
    release_memory,
    run_offsets,
)
from callsift.llm.corpus import in_few_files, limit_arrow_batch_size, shuffles_released
from callsift.llm.words import LETTERS, split_words, texts_to_bytes
from callsift.operators.lookup import lookup
from callsift.sources.scratch import stored

# Bytes of text a task counts at once, and approximate bytes of text per vocabulary bucket.
POOL_BYTES = 16 * 2**20
BUCKET_BYTES = 8 * 2**20

# Each count entry holds a source's slot and the term's occurrence and document counts there.
_NUMERIC_FIELDS = ("slot", "count", "documents")
_PACKED_SCHEMA = "lang string, bucket bigint, terms binary, numbers binary"
_VOCABULARY_SCHEMA = (
    "lang string, term string, counts array<struct<slot:int,count:bigint>>"
)
_MERGE_THRESHOLD = 2**20


class TermCounts(NamedTuple):
    """The materialised source and vocabulary tables.

    ``sources`` has one row per observed ``lang`` and ``source``. Its ``slot`` ranks the source
    within the language by text size, from 0 for the largest. ``vocabulary`` has one row per
    ``lang`` and ``term``, with non-zero ``counts`` as (``slot``, ``count``) structs sorted by slot.
    """

    sources: DataFrame
    vocabulary: DataFrame


def count_terms(docs: DataFrame, min_documents: int = 3) -> TermCounts:
    """Count terms per ``lang`` and ``source``, requiring ``min_documents`` documents per language.

    A term is a run of ASCII letters and non-ASCII characters in ``text``, with ASCII letters
    lowercased. Nulls in these three columns are treated as empty strings, and other columns are
    ignored. Duplicate rows are each counted, sources without terms are still listed, and empty
    input returns empty tables.
    """
    texts = limit_arrow_batch_size(docs).select(
        *[
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("lang", "source", "text")
        ]
    )
    lang_window = Window.partitionBy("lang")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lang_bytes = F.sum("bytes").over(lang_window)
    # Use at least as many buckets as shuffle partitions, unless the language is very small.
    num_buckets = F.greatest(
        lang_bytes / BUCKET_BYTES,
        F.least(lang_bytes / 2**16, F.lit(num_partitions)),
        F.lit(1),
    )
    sources = (
        texts.groupBy("lang", "source")
        .agg(F.sum(F.octet_length("text")).alias("bytes"))
        .withColumn(
            "slot",
            F.row_number().over(lang_window.orderBy(F.desc("bytes"), "source")) - 1,
        )
        .select("lang", "source", "slot", F.ceil(num_buckets).alias("buckets"))
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_bucket(batches, min_documents)

    with shuffles_released(docs.sparkSession):
        sources = stored(in_few_files(sources), "sources")
        vocabulary = (
            lookup(texts, sources, ["lang", "source"], ["text"], "inner")
            .drop("source")
            .mapInArrow(
                partial(_count_partition_terms, pool_bytes=POOL_BYTES), _PACKED_SCHEMA
            )
            .groupBy("lang", "bucket")
            .applyInArrow(merge, _VOCABULARY_SCHEMA)
        )
        return TermCounts(sources.drop("buckets"), stored(vocabulary, "vocabulary"))


def _count_partition_terms(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    for table in iter_buffered_tables(batches, pool_bytes):
        for lang in pc.unique(table["lang"]):
            lang_docs = table.filter(pc.equal(table["lang"], lang)).sort_by("slot")
            yield _pack_counts(
                lang, *_count_batch_terms(lang_docs), lang_docs["buckets"][0].as_py()
            )


def _count_batch_terms(docs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the term id and numeric fields of each count entry.

    ``docs`` must be sorted by slot.
    """
    texts = texts_to_bytes(docs["text"])
    data = b" ".join([*texts, b""]).lower()
    is_letter = np.frombuffer(data.translate(LETTERS), bool)
    starts, ends = np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    letters = np.frombuffer(data, np.uint8)[is_letter]
    encoded_terms = pc.dictionary_encode(
        to_binary_array(letters, sizes_to_offsets(ends - starts))
    )
    terms_per_text = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
    )

    term_doc_keys = encoded_terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys, counts = np.unique(
        term_doc_keys | np.repeat(np.arange(len(texts)), terms_per_text),
        return_counts=True,
    )
    term_ids = term_doc_keys >> 32
    slots = docs["slot"].to_numpy()[term_doc_keys & 0xFFFFFFFF]
    offsets = run_offsets(term_ids << 32 | slots)
    numeric_fields = (
        slots[offsets[:-1]],
        np.diff(sizes_to_offsets(counts)[offsets]),
        np.diff(offsets),
    )
    return (
        encoded_terms.dictionary,
        term_ids[offsets[:-1]],
        np.stack(numeric_fields, axis=1).astype("<u4"),
    )


def _pack_counts(
    lang: pa.Scalar,
    vocabulary: pa.Array,
    terms: np.ndarray,
    numbers: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack count entries into one row per bucket, as space-terminated terms and numeric fields."""
    space, empty = (pa.scalar(text, vocabulary.type) for text in (b" ", b""))
    vocabulary = pc.binary_join_element_wise(vocabulary, empty, space)
    hashes = split_words(
        [from_binary_array(vocabulary, np.uint8).tobytes()], LETTERS
    ).hashes
    buckets = (hashes % np.uint64(num_buckets)).astype(np.int64)[terms]
    order = np.argsort(buckets, kind="stable")
    bucket_offsets = run_offsets(buckets[order])
    bucketed_terms = vocabulary.take(terms[order])
    byte_offsets = sizes_to_offsets(byte_lengths(bucketed_terms))
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(bucket_offsets) - 1),
            "bucket": buckets[order[bucket_offsets[:-1]]],
            "terms": to_binary_array(
                from_binary_array(bucketed_terms, np.uint8),
                byte_offsets[bucket_offsets],
            ),
            "numbers": to_binary_array(numbers[order], bucket_offsets),
        }
    )


def _merge_bucket(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> pa.RecordBatch:
    """Merge a bucket's partial counts into its vocabulary.

    Memory use scales with the number of distinct (term, slot) pairs rather than the input size.
    """

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["term", "slot"], use_threads=False)
        sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
        return sums.rename_columns(["term", *_NUMERIC_FIELDS])

    tables: list[pa.Table] = []
    for batch in batches:
        encoded_terms = from_binary_array(batch["terms"], np.uint8)
        is_space = encoded_terms == ord(" ")
        lengths = np.diff(np.flatnonzero(is_space), prepend=-1) - 1
        terms = to_binary_array(encoded_terms[~is_space], sizes_to_offsets(lengths))
        numeric_fields = from_binary_array(batch["numbers"], "<u4")
        columns = numeric_fields.reshape(-1, len(_NUMERIC_FIELDS)).T.astype(
            np.int64, order="C"
        )
        tables.append(pa.table([terms, *columns], ["term", *_NUMERIC_FIELDS]))
        if sum(map(len, tables[1:])) > max(len(tables[0]), _MERGE_THRESHOLD):
            tables = [merge_counts(tables)]

    totals = merge_counts(tables)
    encoded_terms = pc.dictionary_encode(totals["term"].combine_chunks())
    terms = encoded_terms.indices.to_numpy()
    slots = totals["slot"].to_numpy().astype(np.int32)
    frequent_rows = np.flatnonzero(
        (np.bincount(terms, totals["documents"]) >= min_documents)[terms]
    )
    frequent_rows = frequent_rows[
        np.lexsort((slots[frequent_rows], terms[frequent_rows]))
    ]
    offsets = run_offsets(terms[frequent_rows])
    counts = pa.record_batch(
        {
            "slot": slots[frequent_rows],
            "count": totals["count"].to_numpy()[frequent_rows],
        }
    )
    release_memory()
    return pa.record_batch(
        {
            "lang": pa.repeat(batch["lang"][0], len(offsets) - 1),
            "term": encoded_terms.dictionary.take(
                terms[frequent_rows[offsets[:-1]]]
            ).view(pa.string()),
            "counts": pa.ListArray.from_arrays(
                offsets.astype(np.int32), counts.to_struct_array()
            ),
        }
    )
