"""Pack examples into training sequences as a vector bin packing problem.

An example's size has three dimensions: tokens, segments (always one) and loss tokens. Sequences are
filled with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): of the examples
that still fit, pick the one whose size vector best aligns with the remaining capacity. If splitting
is enabled, a prefix of another example then fills the remainder. Each task packs its own partition
one buffer at a time, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    byte_lengths,
    release_memory,
    slice_by_size,
    segment_sums,
)
from callsift.llm.corpus import limit_arrow_batch_size
from callsift.llm.token_ids import TextEncoder
from callsift.llm.turn_order import with_depth
from callsift.llm.words import texts_to_bytes
from callsift.operators.lookup import skew_aware_join
from callsift.sources.scratch import stored

# The packing buffer holds about this many sequences' worth of tokens, with a cap on its segments.
POOL_SEQUENCES = 512
BUFFER_SEGMENTS = 4096
# Only a task's last sequence needs padding; this much text per task keeps it under 1% of tokens.
TASK_BYTES_PER_TOKEN = 512

_SEQUENCES_PER_BATCH = 64
_SEGMENTS_SCHEMA = (
    "example_id bigint, part bigint, start bigint, length bigint, example_tokens bigint, "
    "loss_tokens bigint, sequence_id bigint, offset bigint, ids binary, loss_mask binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for one sequence. With the defaults, only the token limit has any effect."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


class _Segment(NamedTuple):
    example_id: int | None
    part: int | None
    start: int
    example_tokens: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def sizes(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def between(self, first: int, end: int) -> _Segment:
        # Copy the slices, or a long-buffered segment would keep its whole chunk in memory.
        ids = self.ids[first:end].copy()
        bears_loss = self.bears_loss[first:end].copy()
        return self._replace(start=self.start + first, ids=ids, bears_loss=bears_loss)


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Build one example per row, with every token included in the loss."""
    turn = F.struct("text", F.lit(True).alias("bears_loss"))
    return docs.select(
        F.col("doc_id").alias("example_id"),
        F.lit(0).alias("part"),
        F.array(turn).alias("turns"),
    )


def build_conversation_examples(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_example: int = SequenceLimits().tokens,
) -> DataFrame:
    """Build examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``, in that sort order.

    Only ``loss_roles`` contribute to the loss. Identical rows in a conversation are deduplicated;
    different rows with the same turn number are all kept. A row with a null ``conv_id`` or ``turn``
    becomes a standalone example. An empty table produces no examples.

    To bound example size, a conversation is split into a new part every ``turns_per_example``
    rows. Every turn uses at least one token, so passing the token limit splits only conversations
    that could not fit in a sequence anyway.
    """
    has_keys = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    messages = turns.select("conv_id", "turn", "role", "text")
    order_cols = ["turn", "role", "text"]
    bears_loss = F.coalesce(F.col("role").isin(*loss_roles), F.lit(False))
    turn = F.struct(*order_cols, bears_loss.alias("bears_loss"))

    keyed_rows = messages.filter(has_keys)
    store = partial(stored, label="long-conversations")
    long_convs = store(
        keyed_rows.groupBy("conv_id").count().filter(F.col("count") > turns_per_example)
    )
    parts = keyed_rows.withColumn("part", F.lit(0))
    if not long_convs.isEmpty():
        flagged = skew_aware_join(parts, long_convs, "conv_id", order_cols, "left")
        numbered = with_depth(
            flagged.dropna(subset="count").distinct(), order_cols, store
        )
        split_convs = numbered.withColumn(
            "part", F.floor((F.col("depth") - 1) / turns_per_example)
        )
        parts = flagged.filter(F.col("count").isNull()).unionByName(
            split_convs.drop("depth")
        )
    conv_examples = parts.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )
    standalone_examples = messages.filter(~has_keys).select(
        "conv_id", F.lit(None), F.array(turn)
    )
    return conv_examples.union(standalone_examples).withColumnRenamed(
        "conv_id", "example_id"
    )


def pack(
    examples: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    cut_to_fill: bool = False,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per segment.

    An example has an ``example_id``, a ``part`` and ``turns`` of ``text`` and ``bears_loss``. Each
    turn's token ids are followed by ``eos_token_id``. Null text is treated as empty, and examples
    without turns are dropped. An example that exceeds a limit on its own is split into the longest
    segments that fit; others stay whole. With ``cut_to_fill``, a sequence that cannot fit another
    whole example is also filled with a prefix of one. Duplicate rows are kept, ties go to the
    earlier row, and an empty table produces no segments.

    A segment has its example's ``example_id``, ``part`` and ``example_tokens``; its ``start`` in
    the example, ``length`` and ``loss_tokens``; its ``sequence_id`` and ``offset``; its ``ids`` as
    little-endian 32-bit integers; and its bit-packed ``loss_mask``, least significant bit first.
    The sequences depend on the input partitioning, so write the result out before reusing it.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    # A worker deserializes a broadcast once, so the encoder cached in it is reused across tasks.
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        segments = _tokenize_segments(
            batches, tokenizer_broadcast.value["encoder"], eos_token_id, limits
        )
        sequence_id = TaskContext.get().partitionId() << 32
        for sequences in _pack_buffers(segments, limits, cut_to_fill):
            for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
                yield _to_record_batch(
                    sequences[start:][:_SEQUENCES_PER_BATCH], sequence_id + start
                )
            sequence_id += len(sequences)

    if cut_to_fill:
        total_bytes = examples.agg(
            F.sum(F.octet_length(F.array_join("turns.text", " ")) + 1)
        ).first()[0]
        examples = examples.coalesce(
            max((total_bytes or 0) // (TASK_BYTES_PER_TOKEN * limits.tokens), 1)
        )
    turns = F.transform(
        "turns",
        lambda turn: F.struct(
            turn["text"].alias("text"),
            turn["bears_loss"].eqNullSafe(True).alias("bears_loss"),
        ),
    )
    return (
        limit_arrow_batch_size(examples)
        .filter(F.size("turns") > 0)
        .select(
            F.col("example_id").cast("long"),
            F.col("part").cast("long"),
            turns.alias("turns"),
        )
        .mapInArrow(pack_partition, _SEGMENTS_SCHEMA)
    )


def fill_bins(
    sizes: np.ndarray,
    limits: Sequence[int],
    split_item: Callable[[int, np.ndarray], tuple[int, Sequence[int]]] | None = None,
) -> list[list[int]]:
    """Pack the rows of ``sizes`` with the dot-product heuristic and return each bin's row indices.

    If a bin has capacity left in every dimension but no row fits, ``split_item`` is called with the
    best pending row and the remaining capacity. It splits off the prefix that fits, and returns the
    index of that prefix and the sizes of the remainder.
    """
    capacity = np.array(limits, float)
    demands = np.array(sizes.T, float, order="C")
    weights = demands / capacity[:, None] ** 2
    bins, pending = [], np.ones(len(sizes), bool)
    while pending.any():
        remaining = capacity.copy()
        bin_items = []
        fits = pending.copy()
        while fits.any():
            best = int(((remaining @ weights) * fits).argmax())
            bin_items.append(best)
            remaining -= demands[:, best]
            pending[best] = fits[best] = False
            for demand, available in zip(demands, remaining):
                fits &= demand <= available
        if split_item and remaining.all() and pending.any():
            best = int(((remaining @ weights) * pending).argmax())
            prefix_index, demands[:, best] = split_item(best, remaining.astype(int))
            weights[:, best] = demands[:, best] / capacity**2
            bin_items.append(prefix_index)
        bins.append(bin_items)
    return bins


def _tokenize_segments(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_token_id: int,
    limits: SequenceLimits,
) -> Iterator[_Segment]:
    for batch in batches:
        release_memory()
        turn_counts = np.asarray(pc.list_value_length(batch["turns"]))
        turn_bytes = byte_lengths(batch["turns"].flatten().field("text"))
        for rows in slice_by_size(
            segment_sums(turn_bytes, sizes_to_offsets(turn_counts)), CHUNK_BYTES
        ):
            chunk = batch[rows]
            turns = chunk["turns"].flatten()
            ids, turn_offsets = encoder.encode(texts_to_bytes(turns.field("text")))
            ids = np.insert(ids, turn_offsets[1:], eos_token_id)
            lengths = np.diff(turn_offsets) + 1
            bears_loss = np.repeat(np.asarray(turns.field("bears_loss")), lengths)
            example_offsets = sizes_to_offsets(lengths)[
                sizes_to_offsets(turn_counts[rows])
            ].tolist()
            example_keys = zip(
                chunk["example_id"].to_pylist(), chunk["part"].to_pylist()
            )
            for key, start, end in zip(
                example_keys, example_offsets, example_offsets[1:]
            ):
                example = _Segment(
                    *key, 0, end - start, ids[start:end], bears_loss[start:end]
                )
                offset = 0
                while offset < len(example.ids):
                    length = _max_prefix_length(example.bears_loss[offset:], limits)
                    yield example.between(offset, offset + length)
                    offset += length


def _max_prefix_length(bears_loss: np.ndarray, capacity: SequenceLimits) -> int:
    length = min(len(bears_loss), capacity.tokens)
    if length <= capacity.loss_tokens:
        return int(length)
    return int(
        np.searchsorted(np.cumsum(bears_loss[:length]), capacity.loss_tokens, "right")
    )


def _pack_buffers(
    segments: Iterable[_Segment], limits: SequenceLimits, cut_to_fill: bool
) -> Iterator[list[list[_Segment]]]:
    """Yield the packed sequences of each buffer.

    A buffer's last sequences had the fewest candidates, so they are repacked with the next buffer.
    """

    def split_segment(row: int, remaining: np.ndarray) -> tuple[int, Sequence[int]]:
        segment = buffer[row]
        length = _max_prefix_length(segment.bears_loss, SequenceLimits(*remaining))
        buffer.append(segment.between(0, length))
        buffer[row] = segment.between(length, len(segment.ids))
        return len(buffer) - 1, buffer[row].sizes()

    def pack_buffer() -> list[list[_Segment]]:
        sizes = np.array([segment.sizes() for segment in buffer])
        bins = fill_bins(sizes, limits, split_segment if cut_to_fill else None)
        return [[buffer[row] for row in rows] for rows in bins]

    buffer, buffered_tokens = [], 0
    for segment in segments:
        buffer.append(segment)
        buffered_tokens += len(segment.ids)
        if (
            buffered_tokens >= POOL_SEQUENCES * limits.tokens
            or len(buffer) >= BUFFER_SEGMENTS + limits.segments
        ):
            sequences = pack_buffer()
            num_to_emit = len(sequences) - (
                1 if cut_to_fill else max(len(sequences) // 8, 1)
            )
            yield sequences[:num_to_emit]
            buffer = [
                leftover
                for sequence in sequences[num_to_emit:]
                for leftover in sequence
            ]
            buffered_tokens = sum(len(leftover.ids) for leftover in buffer)
    if buffer:
        yield pack_buffer()


def _to_record_batch(
    sequences: list[list[_Segment]], first_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for example_id, part, start, example_tokens, ids, bears_loss in sequence:
            sizes = len(ids), example_tokens, np.count_nonzero(bears_loss)
            data = (
                ids.astype("<u4").tobytes(),
                np.packbits(bears_loss, bitorder="little").tobytes(),
            )
            rows.append((example_id, part, start, *sizes, sequence_id, offset, *data))
            offset += len(ids)
    fields = (field.split() for field in _SEGMENTS_SCHEMA.split(", "))
    arrow_types = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.record_batch(
        {
            name: pa.array(values, arrow_types[sql_type])
            for (name, sql_type), values in zip(fields, zip(*rows))
        }
    )
