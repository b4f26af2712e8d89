"""Measure how each source's term distribution diverges from other sources and from the corpus.

A term's probability in a source is its add-one smoothed estimate, scaled by 10**9, rounded down and
incremented by one. The divergence of probabilities p and q is the chi-square term
``(p - q)² div q``. All calculations use exact integer arithmetic.

Two sources must be compared on every term in their language, including terms that neither uses.
Most counts are 0 or 1, so the vocabulary is sorted to group equal counts, and each source's column
of counts is run-length encoded. Comparing a pair then takes one step per run boundary in either
column, with the divergence weighted by run length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    run_offsets,
    slice_by_size,
)
from callsift.llm.corpus import in_few_files
from callsift.llm.term_counts import TermCounts
from callsift.operators.lookup import lookup
from callsift.sources.scratch import stored

SCALE = 10**9
# Approximate number of non-zero counts per block when splitting the count columns.
BLOCK_COUNTS = 2**16

_RUN_BATCH_SIZE = 2**20
_RLE_COLUMNS_SCHEMA = (
    "lang string, block bigint, slot int, ends array<bigint>, counts array<bigint>"
)
_PAIRS_SCHEMA = "lang string, slot int, other_slot int, value bigint"


def with_totals(counts: TermCounts) -> TermCounts:
    """Add the probability denominators ``total`` and ``language_total`` to the sources table.

    Each is the total number of term occurrences plus the language's vocabulary size.
    """
    exploded_counts = counts.vocabulary.select(
        "lang", F.posexplode("counts").alias("place", "use")
    )
    source_totals = exploded_counts.groupBy("lang", "use.slot").agg(
        F.sum("use.count").alias("uses"), F.count_if(F.col("place") == 0).alias("terms")
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("terms").over(lang_window)
    sources = (
        counts.sources.join(source_totals, ["lang", "slot"], "left")
        .fillna(0, ["uses", "terms"])
        .select(
            *("lang", "source", "slot"),
            (F.col("uses") + vocab_size).alias("total"),
            (F.sum("uses").over(lang_window) + vocab_size).alias("language_total"),
        )
    )
    return counts._replace(sources=stored(in_few_files(sources), "source-totals"))


def pair_divergences(counts: TermCounts) -> DataFrame:
    """Return the divergence of each ``source`` from every ``other`` source in the same ``lang``.

    ``counts`` must come from ``with_totals``. ``value`` is the divergence summed over the
    language's terms, or 0 if there are none. ``rank`` starts at 1 for the most divergent other
    source, with ties broken by name. A language with a single source produces no rows.
    """
    sources = counts.sources.select("lang", "slot", "source")
    other_sources = sources.toDF("lang", "other_slot", "other")
    probs = F.transform(
        "counts", lambda term_count: _smoothed_probability(term_count, F.col("total"))
    )
    encoded_counts = lookup(
        run_length_encode_counts(counts), counts.sources, ["lang", "slot"], ["block"]
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    return (
        encoded_counts.select("lang", "block", "slot", "ends", probs.alias("shares"))
        .groupBy("lang", "block")
        .applyInArrow(_intersect_runs, _PAIRS_SCHEMA)
        .groupBy("lang", "slot", "other_slot")
        .agg(F.sum("value").alias("value"))
        .join(other_sources, ["lang", "other_slot"])
        .join(sources, ["lang", "slot"])
        .select(
            "lang",
            "source",
            "other",
            "value",
            F.row_number().over(rank_window).alias("rank"),
        )
    )


def distinctive_terms(counts: TermCounts, top: int = 200) -> DataFrame:
    """Return the ``top`` overrepresented terms of each ``source`` relative to its ``lang``.

    ``counts`` must come from ``with_totals``. ``value`` is the divergence of the source's
    probability for the ``term`` from the language's. ``rank`` starts at 1 for the largest value,
    with ties broken by the term's byte order.
    """
    lang_count = F.aggregate(
        "counts.count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    exploded_counts = counts.vocabulary.withColumn("everywhere", lang_count).select(
        "*", F.inline("counts")
    )
    source_prob = F.col("own")
    lang_prob = F.col("usual")
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (
        lookup(
            exploded_counts.drop("counts"), counts.sources, ["lang", "slot"], ["term"]
        )
        .withColumn("own", _smoothed_probability(F.col("count"), F.col("total")))
        .withColumn(
            "usual", _smoothed_probability(F.col("everywhere"), F.col("language_total"))
        )
        .filter(source_prob > lang_prob)
        .select(
            "lang",
            "source",
            "term",
            _div(
                (source_prob - lang_prob) * (source_prob - lang_prob), lang_prob
            ).alias("value"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
    )


def run_length_encode_counts(counts: TermCounts) -> DataFrame:
    """Run-length encode the sorted term counts, with one row per ``lang``, ``slot`` and ``block``.

    ``counts`` holds each run's value and ``ends`` its end offset, in terms, within the block. Terms
    are sorted by their count in the largest source, then the next largest, and so on. Terms with
    identical counts in all sources are aggregated before the sort. Every language has at least one
    block, which may be empty.
    """
    sources_per_lang = counts.sources.groupBy("lang").agg(F.count("*").alias("width"))
    empty_vectors = sources_per_lang.select(
        "lang", F.array().alias("counts"), F.lit(0).alias("terms")
    )
    count_vectors = counts.vocabulary.groupBy("lang", "counts").agg(
        F.count("*").alias("terms")
    )
    return (
        lookup(
            count_vectors.union(empty_vectors), sources_per_lang, ["lang"], ["counts"]
        )
        .repartitionByRange("lang", "counts")
        .sortWithinPartitions("lang", "counts")
        .mapInArrow(
            partial(_encode_blocks, block_counts=BLOCK_COUNTS), _RLE_COLUMNS_SCHEMA
        )
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _smoothed_probability(term_count: Column, total: Column) -> Column:
    # Counts above about nine billion overflow 64 bits when scaled; only those need slower decimals.
    fast_path = _div(F.try_multiply(term_count + 1, F.lit(SCALE)), total)
    return 1 + F.coalesce(
        fast_path, _div((term_count + 1).cast("decimal(19,0)") * SCALE, total)
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_counts: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        lang_ids = np.asarray(batch["lang"].dictionary_encode().indices)
        for start, end in pairwise(run_offsets(lang_ids)):
            lang_batch = batch[start:end]
            for rows in slice_by_size(
                np.asarray(pc.list_value_length(lang_batch["counts"])), block_counts
            ):
                yield _encode_block(lang_batch[rows], next(block_ids))


def _encode_block(count_vectors: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """Run-length encode sparse ``counts`` rows, weighting each row by its number of ``terms``."""
    num_sources = count_vectors["width"][0].as_py()
    num_rows = len(count_vectors)
    entries = count_vectors["counts"].flatten()
    # In column-major order, runs only start at a non-zero count, just after one, or in row 0.
    positions = np.asarray(entries.field("slot"), np.int64) * num_rows
    positions += np.repeat(
        np.arange(num_rows), np.asarray(pc.list_value_length(count_vectors["counts"]))
    )
    starts = _sorted_unique(
        positions, positions + 1, np.arange(num_sources + 1) * num_rows
    )[:-1]
    values = np.zeros(len(starts), np.int64)
    values[np.searchsorted(starts, positions)] = entries.field("count")
    is_start = (starts % num_rows == 0) | (values != np.roll(values, 1))
    starts = starts[is_start]
    values = values[is_start]

    slots = starts // num_rows
    ends = np.append(starts[1:], num_sources * num_rows) - slots * num_rows
    ends = sizes_to_offsets(np.asarray(count_vectors["terms"]))[ends]
    offsets = np.searchsorted(slots[ends > 0], np.arange(num_sources + 1))
    return pa.record_batch(
        {
            "lang": pa.repeat(count_vectors["lang"][0], num_sources),
            "block": pa.repeat(number, num_sources),
            "slot": np.arange(num_sources, dtype=np.int32),
            "ends": to_list_array(ends[ends > 0], offsets),
            "counts": to_list_array(values[ends > 0], offsets),
        }
    )


def _intersect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the divergence in both directions for every pair of source columns in a block."""
    block = pa.Table.from_batches(batches)
    (ends, offsets), (probs, _) = from_list_array(block["ends"]), from_list_array(
        block["shares"]
    )
    slots = block["slot"].to_numpy()
    run_counts = np.diff(offsets)
    num_terms = ends.max(initial=0)
    # Concatenate the columns so one can be intersected with many others in a single step.
    flat_ends = ends + np.repeat(np.arange(len(slots)), run_counts) * num_terms
    for i in range(len(slots) - 1):
        left_runs = slice(offsets[i], offsets[i + 1])
        for chunk in slice_by_size(
            run_counts[i + 1 :] + run_counts[i], _RUN_BATCH_SIZE
        ):
            right_indices = np.arange(i + 1, len(slots))[chunk]
            right_runs = slice(
                offsets[right_indices[0]], offsets[right_indices[-1] + 1]
            )
            left_ends = (right_indices[:, None] * num_terms + ends[left_runs]).ravel()
            merged_ends = _sorted_unique(left_ends, flat_ends[right_runs])
            p = np.tile(probs[left_runs], len(right_indices))[
                np.searchsorted(left_ends, merged_ends)
            ]
            q = probs[right_runs][np.searchsorted(flat_ends[right_runs], merged_ends)]
            run_lengths = np.diff(merged_ends, prepend=right_indices[0] * num_terms)
            squared_diffs = (p - q) ** 2
            pair_offsets = np.append(
                0,
                np.searchsorted(merged_ends, (right_indices + 1) * num_terms, "right"),
            )
            left_slots = np.full(len(right_indices), slots[i])
            right_slots = slots[right_indices]
            for slot, other_slot, divisor in (left_slots, right_slots, q), (
                right_slots,
                left_slots,
                p,
            ):
                # The cumulative sum may overflow and wrap, but its differences remain correct.
                values = np.diff(
                    sizes_to_offsets(squared_diffs // divisor * run_lengths)[
                        pair_offsets
                    ]
                )
                columns = (
                    pa.repeat(block["lang"][0], len(right_indices)),
                    slot,
                    other_slot,
                    values,
                )
                yield pa.record_batch(
                    list(columns), ["lang", "slot", "other_slot", "value"]
                )


def _sorted_unique(*numbers: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, using a stable sort to merge already sorted inputs."""
    sorted_values = np.sort(np.concatenate(numbers), kind="stable")
    return sorted_values[run_offsets(sorted_values)[:-1]]
