"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to
each text. Null texts are treated as empty. All training n-grams are counted exactly, without
pruning. The counts are then quantized into a filter that takes about two bytes per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    distinct,
    lookup_sorted,
    from_binary_array,
    iter_chunks,
    mix64,
    positions_in_groups,
    run_offsets,
    segment_sums,
)
from callsift.llm.corpus import limit_arrow_batch_size, shuffles_released, select_texts
from callsift.llm.log_bloom import LogQuantizer, build_shard, probe, assign_shards
from callsift.llm.words import NON_SPACE, split_words, texts_to_bytes
from callsift.sources.scratch import scratch_tables, stored, stored_briefly

# Bytes of text that a task counts or scores at a time, and bytes of text per model shard.
BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 8 * 2**20
BROADCAST_LIMIT_BYTES = 192 * 2**20
# Models too large to broadcast are probed in replicated slices; each replica serves several blocks.
SLICE_BYTES = 8 * 2**20
BLOCKS_PER_REPLICA = 8

# Shuffled probes take several times the disk space of their texts, so score in multiple passes.
_SCORING_PASSES = 4
_KEY_BATCH_SIZE = 2**18
_END_TOKEN = GOLDEN_GAMMA
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class NgramSettings(NamedTuple):
    """Maximum n-gram order, Bloom filter precision, and interpolation weight.

    Ten bits per entry give a false positive rate of about 2%.
    """

    order: int = 2
    scale: LogQuantizer = LogQuantizer(1.5)
    bits_per_entry: int = 10
    context_weight: float = 0.5


class TokenTotals(NamedTuple):
    """Total token count and vocabulary size of the training data."""

    tokens: int
    vocabulary: int


class NgramModel(NamedTuple):
    """A materialized table of Bloom filter ``cells`` and exact unigram counts, one row per shard."""

    shards: DataFrame
    shard_count: int
    settings: NgramSettings
    totals: TokenTotals
    cell_count: int

    @property
    def size_bytes(self) -> int:
        """Upper bound on the in-memory size of the full model."""
        return 8 * (self.cell_count + self.shard_count + 2 * self.totals.vocabulary)


def train_ngram_model(
    docs: DataFrame,
    settings: NgramSettings = NgramSettings(),
    shard_bytes: int = SHARD_BYTES,
) -> NgramModel:
    """Count the n-grams of all rows, including duplicates, and build the sharded Bloom filter.

    Tasks pre-aggregate each block of text and emit one packed row per shard, so frequent words do
    not skew the shuffle.
    """
    if (
        settings.order < 1
        or settings.scale.base <= 1
        or not 0 <= settings.context_weight < 1
    ):
        raise ValueError(
            "order must be positive, base above 1, and context_weight in [0, 1)"
        )
    total_bytes = docs.agg(_total_bytes()).first()[0]
    shard_count = total_bytes * max(settings.order - 1, 1) // shard_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BLOCK_BYTES):
            keys, counts = np.unique(
                _ngram_keys(chunk["text"], settings.order)[0], return_counts=True
            )
            yield _partition_by_shard(
                shard_count, keys, counts=counts.astype(np.uint32)
            )

    def build_shard_row(partials: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            from_binary_array(partials["keys"], np.uint64), return_inverse=True
        )
        counts = np.bincount(
            inverse, from_binary_array(partials["counts"], np.uint32)
        ).astype(np.int64)
        cells = build_shard(
            keys, settings.scale.levels(counts), settings.bits_per_entry
        )
        is_unigram = keys & 1 == 1
        arrays = {
            "cells": cells,
            "tokens": keys[is_unigram],
            "counts": counts[is_unigram],
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        sizes = {"n_cells": [len(cells)], "n_kinds": [is_unigram.sum()]}
        total = {"n_tokens": [counts[is_unigram].sum()]}
        return pa.table({"shard": partials["shard"][:1], **packed, **sizes, **total})

    schema = "shard int, cells binary, tokens binary, counts binary, "
    with shuffles_released(docs.sparkSession):
        shards = stored(
            limit_arrow_batch_size(docs.select("text"))
            .mapInArrow(count_ngrams, "shard int, keys binary, counts binary")
            .groupBy("shard")
            .applyInArrow(
                build_shard_row,
                schema + "n_cells bigint, n_kinds bigint, n_tokens bigint",
            ),
            "ngram-model",
        )
    sums = shards.agg(F.sum("n_tokens"), F.sum("n_kinds"), F.sum("n_cells")).first()
    token_count, vocab_size, cell_count = (total or 0 for total in sums)
    return NgramModel(
        shards, shard_count, settings, TokenTotals(token_count, vocab_size), cell_count
    )


def score_texts(
    docs: DataFrame, model: NgramModel, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability from the filter's counts: each order is interpolated
    with the next lower one, down to add-one smoothed unigrams, and unseen contexts are skipped.
    ``base_score`` uses only add-one smoothed unigrams with exact counts. ``n_known`` is the number
    of tokens seen in training. All three are 0 if the model was trained on empty input.

    Models of up to ``broadcast_limit`` bytes are broadcast, which avoids a shuffle. For larger
    models, lookup keys are shuffled to the slice of shards that holds them, with the same result.
    """
    if model.size_bytes <= broadcast_limit:
        return _score_with_broadcast(select_texts(docs), model)
    return _score_with_shuffle(select_texts(docs), model)


def _score_with_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_collect_model(model))
    settings, totals = model.settings, model.totals

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ngrams, lengths = _ngram_keys(chunk["text"], settings.order)
            keys, inverse = distinct(ngrams)
            levels, exact_counts = _lookup_keys(
                keys, settings.scale, *broadcast_model.value
            )
            scores = _compute_scores(
                lengths, levels[inverse], exact_counts[inverse], settings, totals
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **scores})

    return docs.mapInArrow(score_batches, _SCORES_SCHEMA)


def _collect_model(model: NgramModel) -> tuple[np.ndarray, ...]:
    """Collect the filter cells, their shard offsets, the tokens and their counts to the driver."""
    cell_counts = np.ones(model.shard_count, int)
    vocab_sizes = np.zeros(model.shard_count, int)
    for shard, cell_count, vocab_size in model.shards.select(
        "shard", "n_cells", "n_kinds"
    ).collect():
        cell_counts[shard], vocab_sizes[shard] = cell_count, vocab_size
    cell_offsets = sizes_to_offsets(cell_counts)
    token_offsets = sizes_to_offsets(vocab_sizes)
    cells = np.zeros(cell_offsets[-1], np.uint64)
    tokens = np.zeros(token_offsets[-1], np.uint64)
    counts = np.zeros(token_offsets[-1], np.min_scalar_type(model.totals.tokens))
    for row in model.shards.toLocalIterator():
        token_slice = slice(*token_offsets[row.shard : row.shard + 2])
        tokens[token_slice] = np.frombuffer(row.tokens, np.uint64)
        counts[token_slice] = np.frombuffer(row.counts, np.int64)
        cells[slice(*cell_offsets[row.shard : row.shard + 2])] = np.frombuffer(
            row.cells, np.uint64
        )
    return cells, cell_offsets, tokens, counts


def _score_with_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts in multiple passes, keeping only the current pass's texts in scratch storage."""
    spark = docs.sparkSession
    pass_col = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SCORING_PASSES))
    scores = [spark.createDataFrame([], _SCORES_SCHEMA)]
    with shuffles_released(spark), scratch_tables(spark, "ngram-waves") as store:
        for pass_id, pass_bytes in docs.groupBy(pass_col).agg(_total_bytes()).collect():
            block_count = pass_bytes // BLOCK_BYTES + 1
            # Row IDs spread out even duplicate rows, but are nondeterministic until materialized.
            block = F.pmod(
                F.xxhash64(F.monotonically_increasing_id()), F.lit(block_count)
            )
            texts = docs.filter(pass_col == pass_id).withColumn("block", block)
            with stored_briefly(texts, "ngram-blocks") as blocks:
                scores.append(store(_score_blocks(blocks, block_count, model)))
        return stored(reduce(DataFrame.union, scores), "ngram-scores")


def _score_blocks(blocks: DataFrame, block_count: int, model: NgramModel) -> DataFrame:
    """Score each block of texts by shuffling its distinct keys to the model slices for lookup."""
    settings = model.settings
    totals = model.totals
    shard_count = model.shard_count
    span = min(max(SLICE_BYTES * shard_count // model.size_bytes, 1), shard_count)
    replica_count = block_count * span // (BLOCKS_PER_REPLICA * shard_count) + 1

    def build_requests(block: pa.Table) -> pa.Table:
        keys, _ = np.unique(
            _ngram_keys(block["text"], settings.order)[0], return_counts=True
        )
        requests = pa.table(_partition_by_shard(shard_count, keys, span))
        return requests.append_column(
            "block", pa.repeat(block["block"][0], requests.num_rows)
        )

    def probe_slice(key: tuple, requests: pa.Table, shards: pa.Table) -> pa.Table:
        shard_range = range(key[0].as_py(), key[0].as_py() + span)
        return _probe_shards(
            requests, shards.sort_by("shard"), shard_range, shard_count, settings.scale
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, lengths = _ngram_keys(block["text"], settings.order)
        responses, (_, inverse) = responses.sort_by("shard"), distinct(ngrams)
        levels = from_binary_array(responses["levels"], np.int16)[inverse]
        exact_counts = from_binary_array(responses["counts"], np.int64)[inverse]
        scores = _compute_scores(lengths, levels, exact_counts, settings, totals)
        return pa.table({"doc_id": block["doc_id"], **scores})

    requests = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, "shard int, keys binary, block bigint")
        .withColumn(
            "copy", F.pmod(F.xxhash64("block"), F.lit(replica_count)).cast("int")
        )
    )
    slices = model.shards.select(
        "*",
        (F.col("shard") - F.col("shard") % span).alias("first"),
        F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1))).alias("copy"),
    )
    responses = (
        requests.groupBy("shard", "copy")
        .cogroup(slices.groupBy("first", "copy"))
        .applyInArrow(
            probe_slice, "block bigint, shard int, levels binary, counts binary"
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _probe_shards(
    requests: pa.Table,
    shards: pa.Table,
    shard_range: range,
    shard_count: int,
    quantizer: LogQuantizer,
) -> pa.Table:
    """Look up the requested keys in one model slice, batching keys across request rows."""
    cells = [np.zeros(1, np.uint64)] * len(shard_range)
    for shard, shard_cells in zip(shards["shard"].to_pylist(), shards["cells"]):
        cells[shard - shard_range.start] = np.frombuffer(
            shard_cells.as_buffer(), np.uint64
        )
    unigrams = from_binary_array(shards["tokens"], np.uint64), from_binary_array(
        shards["counts"], np.int64
    )
    model_arrays = (
        np.concatenate(cells),
        sizes_to_offsets(list(map(len, cells))),
        *unigrams,
    )

    keys = from_binary_array(requests["keys"], np.uint64)
    levels = np.empty(len(keys), np.int16)
    counts = np.empty(len(keys), np.int64)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = slice(start, start + _KEY_BATCH_SIZE)
        shard_indices = assign_shards(keys[batch], shard_count) - shard_range.start
        levels[batch], counts[batch] = _lookup_keys(
            keys[batch], quantizer, *model_arrays, shard_indices
        )
    offsets = sizes_to_offsets(byte_lengths(requests["keys"]) // keys.itemsize)
    responses = requests.select(["block", "shard"]).append_column(
        "levels", to_binary_array(levels, offsets)
    )
    return responses.append_column("counts", to_binary_array(counts, offsets))


def _total_bytes() -> Column:
    return F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + 1))


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, by order, and each text's token count.

    The end token also acts as the start token, and n-grams never cross text boundaries. Unigram
    keys are odd and all other keys are even.
    """
    words = split_words(texts_to_bytes(texts), NON_SPACE)
    tokens = np.insert(words.hashes, words.bounds[1:], _END_TOKEN) | 1
    lengths = words.counts + 1
    ngrams = tokens
    keys = [tokens]
    positions = positions_in_groups(lengths)
    for context_length in range(1, order):
        ngrams = mix64(np.roll(ngrams, 1) * GOLDEN_GAMMA + tokens) << 1
        keys.append(ngrams[positions >= context_length - 1])
    return np.concatenate(keys), lengths


def _partition_by_shard(
    shard_count: int, keys: np.ndarray, span: int = 1, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and values into one binary row per ``span`` shards, keyed by the first shard."""
    shards = assign_shards(keys, shard_count) // span * span
    offsets = run_offsets(shards)
    packed = {
        name: to_binary_array(array, offsets)
        for name, array in {"keys": keys, **values}.items()
    }
    return pa.record_batch({"shard": shards[offsets[:-1]].astype(np.int32), **packed})


def _lookup_keys(
    keys: np.ndarray,
    quantizer: LogQuantizer,
    cells: np.ndarray,
    offsets: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    shard_indices: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's level in the filter and, for unigrams, its exact count."""
    unigram_indices = np.flatnonzero(keys & 1)
    exact_counts = np.zeros(len(keys), np.int64)
    token_indices, is_known = lookup_sorted(tokens, keys[unigram_indices])
    exact_counts[unigram_indices[is_known]] = counts[token_indices[is_known]]
    return probe(cells, offsets, keys, quantizer, shard_indices), exact_counts


def _compute_scores(
    lengths: np.ndarray,
    levels: np.ndarray,
    exact_counts: np.ndarray,
    settings: NgramSettings,
    totals: TokenTotals,
) -> dict[str, np.ndarray]:
    """Compute the score columns from the lookup results for each key from ``_ngram_keys``."""
    offsets = sizes_to_offsets(lengths)
    positions = positions_in_groups(lengths)
    estimates = settings.scale.counts(levels)
    cursor = len(positions)
    counts = estimates[:cursor]
    exact_counts = exact_counts[:cursor]
    denom = totals.tokens + totals.vocabulary + 1
    probs = np.minimum((counts + 1) / denom, 1)
    for context_length in range(1, settings.order):
        indices = np.flatnonzero(positions >= context_length - 1)
        context_counts = np.zeros(len(positions))
        ngram_counts = np.zeros(len(positions))
        context_counts[indices] = np.roll(counts, 1)[indices]
        ngram_counts[indices], cursor = estimates[
            cursor : cursor + len(indices)
        ], cursor + len(indices)
        # Cap each n-gram's count at its prefix and suffix counts to remove most false positives.
        counts = np.minimum(ngram_counts, np.minimum(context_counts, counts))
        weight = settings.context_weight * (context_counts > 0)
        probs = weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probs
    return {
        "n_tokens": lengths,
        "n_known": segment_sums((exact_counts > 0).astype(np.int64), offsets),
        "base_score": segment_sums(np.log10((exact_counts + 1) / denom), offsets),
        "score": segment_sums(np.log10(probs), offsets),
    }
