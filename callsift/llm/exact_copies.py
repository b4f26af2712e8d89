"""Exact deduplication using three-stage aggregation to avoid skew from heavily duplicated texts.

1. Each task combines the identical texts in its own partition into *local groups*.
2. The winning rows of those groups are merged by digest and salt, which spreads out hot keys.
3. The per-salt winners, a bounded number for each text, are combined by digest.

Every stage compares full texts. The digest is only a partitioning key, so collisions never merge
different texts. Text is shuffled only while it may still have a duplicate: text with a unique hash
skips the shuffle, and the text column is set to null before the last stage for any digest with a
single salt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.text import fingerprint
from callsift.llm.arrays import iter_buffered_tables
from callsift.llm.corpus import (
    DOC_KEY,
    filter_duplicate_candidates,
    select_keyed_texts,
    shuffles_released,
)
from callsift.operators.lookup import salt, salt_count
from callsift.sources.scratch import Materializer, scratch_tables, stored

# Number of bytes each task buffers before combining duplicates locally.
POOL_BYTES = 32 * 2**20
# Maximum Bloom filter size in 64-bit cells. Saturation shuffles more text but misses no duplicates.
MAX_SIEVE_CELLS = 2**22

_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18

TextFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    digest: TextFunction = fingerprint,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Texts are compared byte for byte, after applying ``normalise`` if given. Null is treated as
    empty, and empty texts are deduplicated like any others. Exactly one row per group is marked
    ``kept``, even among identical rows: one with the highest id, with null ids ranked lowest.
    Other columns are ignored, and empty input yields no rows.
    """
    spark = docs.sparkSession
    with shuffles_released(spark), scratch_tables(spark, "exact-copies") as store:
        return stored(
            _flag_duplicates(docs, normalise, digest, store).drop("text_hash"),
            "copy-groups",
        )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    digest: TextFunction = fingerprint,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks ``kept``, with all columns unchanged."""
    spark = docs.sparkSession
    with shuffles_released(spark), scratch_tables(spark, "exact-copies") as store:
        duplicates = _flag_duplicates(docs, normalise, digest, store).filter(
            F.col("group_size") > 1
        )
        return filter_duplicate_candidates(docs, duplicates, F.col("kept"))


def _flag_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None,
    digest: TextFunction,
    store: Materializer,
) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    normalised_text = F.coalesce(normalise(text), F.lit("")) if normalise else text
    rows = select_keyed_texts(docs).withColumn("text", normalised_text.cast("binary"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_duplicate_bloom_filter(rows, store)
    )
    rows = rows.withColumns(
        {
            "digest": digest(F.col("text")),
            "local_group": F.monotonically_increasing_id(),
        }
    )
    schema = (
        rows.drop("mark", "text").schema.add("text", "binary").add("copies", "long")
    )
    combined = store(
        rows.mapInArrow(partial(_combine_locally, sieve=bloom_filter), schema)
    )
    bloom_filter.unpersist()

    # Only a local group's winner carries its row count, plus its text if that must be shuffled.
    needs_shuffle = F.col("text").isNotNull()
    is_local_winner = F.col("copies").isNotNull()
    groups = _combine_globally(_merge_by_salt(combined.filter(needs_shuffle)))
    members = (
        combined.filter(needs_shuffle | ~is_local_winner)
        .drop("text")
        .join(groups, "local_group")
    )
    is_kept = is_local_winner & (F.col("local_group") == F.col("winner.local_group"))
    unique_rows = combined.filter(is_local_winner & ~needs_shuffle)
    return members.select(
        *DOC_KEY,
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "digest",
    ).union(unique_rows.select(*DOC_KEY, "doc_id", "copies", F.lit(True), "digest"))


def _build_duplicate_bloom_filter(rows: DataFrame, store: Materializer) -> np.ndarray:
    """Build a Bloom filter of the text hashes (``mark``) that occur in more than one row."""
    duplicate_hashes = store(
        rows.groupBy("mark").count().filter(F.col("count") > 1).drop("count")
    )
    cells = np.zeros(min(duplicate_hashes.count() + 1, MAX_SIEVE_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(mark >>> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = F.shiftrightunsigned("mark", _CELL_SHIFT) % len(cells)
    cell_masks = (
        duplicate_hashes.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _may_be_duplicate(hashes: pa.ChunkedArray, sieve: np.ndarray) -> np.ndarray:
    hashes = hashes.to_numpy().view(np.uint64)
    cells = sieve[(hashes >> _CELL_SHIFT) % len(sieve)]
    return np.all(
        [cells >> (hashes >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
    )


def _combine_locally(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Assign each row its winner's ``local_group``. Only winners carry ``copies`` and ``text``."""
    for table in iter_buffered_tables(batches, POOL_BYTES):
        is_candidate = _may_be_duplicate(table["mark"], sieve.value)
        metadata = table.drop_columns(["mark", "text"])
        unique_rows = metadata.filter(~is_candidate)
        unique_rows = unique_rows.append_column(
            "text", pa.nulls(len(unique_rows), table["text"].type)
        )
        yield from unique_rows.append_column(
            "copies", pa.repeat(1, len(unique_rows))
        ).to_batches()

        candidate_indices = np.flatnonzero(is_candidate)
        candidate_indices = candidate_indices[
            pc.array_sort_indices(table["doc_id"].take(candidate_indices), "descending")
        ]
        rows = metadata.take(candidate_indices)
        texts = table["text"].take(candidate_indices).combine_chunks()
        group_ids = pc.dictionary_encode(texts).indices.to_numpy()
        _, winner_indices, group_sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        is_local_winner = winner_indices[group_ids] == np.arange(len(group_ids))
        col_index = rows.schema.get_field_index("local_group")
        yield from (
            rows.set_column(
                col_index,
                rows.field(col_index),
                rows["local_group"].take(winner_indices[group_ids]),
            )
            .append_column("text", pc.if_else(is_local_winner, texts, None))
            .append_column(
                "copies", pa.array(group_sizes[group_ids], mask=~is_local_winner)
            )
            .to_batches()
        )


def _merge_by_salt(local_winners: DataFrame) -> DataFrame:
    """Aggregate to one row per text and salt, collecting its ``local_groups``.

    ``has_rivals`` is true when the digest spans more than one salt.
    """
    salted = local_winners.withColumn(
        "salt", salt(["local_group"], salt_count(local_winners))
    )
    has_multiple_salts = F.count("*").over(Window.partitionBy("digest")) > 1
    salts = (
        salted.select("digest", "salt")
        .distinct()
        .withColumn("has_rivals", has_multiple_salts)
    )
    return (
        salted.join(salts, ["digest", "salt"])
        .groupBy("digest", "salt", "has_rivals", "text")
        .agg(
            F.max(F.struct("doc_id", "local_group")).alias("winner"),
            F.sum("copies").alias("copies"),
            F.collect_list("local_group").alias("local_groups"),
        )
    )


def _combine_globally(salt_winners: DataFrame) -> DataFrame:
    """Map each ``local_group`` to the global ``winner`` and ``group_size`` for its text."""
    has_multiple_salts = F.col("has_rivals")
    text_window = Window.partitionBy("digest", "text", "settled")
    return (
        salt_winners.withColumn("text", F.when(has_multiple_salts, F.col("text")))
        .withColumn("settled", F.when(~has_multiple_salts, F.col("winner.local_group")))
        .select(
            "local_groups",
            F.max("winner").over(text_window).alias("winner"),
            F.sum("copies").over(text_window).alias("group_size"),
        )
        .select(F.explode("local_groups").alias("local_group"), "winner", "group_size")
    )
