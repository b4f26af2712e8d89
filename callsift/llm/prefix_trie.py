"""Build a trie of conversation prefixes and compute the savings from sharing each prefix.

Texts are read once and replaced by hashes. A node's key is the XOR of the 128-bit hashes of its
turns, each hashed with its depth. XOR can be computed in chunks, so a very long conversation is
spread over many tasks, and common prefixes are pre-aggregated before the shuffle. Subtree totals
are computed by ``callsift.llm.centroids``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import fingerprint
from callsift.llm.centroids import TASK_LOAD, compute_subtree_totals
from callsift.llm.corpus import shuffles_released
from callsift.llm.turn_order import with_running_totals, with_depth
from callsift.operators.lookup import (
    broadcast_if_small,
    skew_aware_join,
    null_safe_join,
)
from callsift.sources.scratch import Materializer, scratch_tables, stored

# Chunk sizes: how many turns of one conversation, or ids of one node, a task handles at a time.
PIECE_TURNS = 1024
IDS_PER_CHUNK = 256

_WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """Two materialized tables: ``nodes``, and ``ends`` with each ``conv_id``'s terminal ``node``.

    A node has its key ``node``, its ``parent`` key and its ``depth``; ``conv_id``, the minimum id
    of the ``n_convs`` conversations with this prefix, and its ``parent_conv_id``; the ``n_words``
    of its last turn and its ``n_children``. Its subtree totals are ``n_leaves`` and
    ``saved_tokens``, the words saved by processing each node once instead of once per conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_steps(turns: DataFrame) -> DataFrame:
    """Number the rows of ``conv_id``, ``turn``, ``role`` and ``text``, replacing text with hashes.

    A step has ``conv_id``, ``depth``, ``said`` (the SHA-256 of role and text) and ``n_words``.
    Every conversation starts with an empty step at depth 0. Each row becomes a step, including
    duplicates, ordered by ``turn`` (nulls first), then role and text. A null role or text is
    treated as empty. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    rows = rows.dropna(subset="conv_id").fillna("", ["role", "text"])
    spark = turns.sparkSession
    role = F.col("role")
    text = F.col("text")
    with shuffles_released(spark), scratch_tables(spark, "turn-order") as store:
        ties = store(rows.groupBy("conv_id", "turn").count().filter(F.col("count") > 1))
        hashed_turns = store(
            null_safe_join(rows, broadcast_if_small(ties), ["conv_id", "turn"]).select(
                *("conv_id", "turn"),
                F.when(F.col("count").isNotNull(), F.struct(role, text)).alias(
                    "tie_break"
                ),
                F.monotonically_increasing_id().alias("row"),
                fingerprint(F.concat_ws(":", F.octet_length(role), role, text)).alias(
                    "said"
                ),
                F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
            )
        )
        steps = with_depth(hashed_turns, ["turn", "tie_break", "row"], store)
        depth = F.col("depth")
        step = F.struct(depth, "said", "n_words")
        root_step = F.struct(F.lit(0), F.lit(None), F.lit(0)).cast(
            steps.select(step).schema[0].dataType
        )
        steps_with_root = F.when(depth == 1, F.array(root_step, step)).otherwise(
            F.array(step)
        )
        return stored(steps.select("conv_id", F.inline(steps_with_root)), "turn-steps")


def build_trie(steps: DataFrame, task_load: int = TASK_LOAD) -> Trie:
    """Build a trie from the output of ``turn_steps``, with one node per distinct prefix.

    The root is the empty prefix and has a null parent. Empty input produces no nodes, not even a
    root.
    """
    spark = steps.sparkSession
    with shuffles_released(spark), scratch_tables(spark, "prefix-trie") as store:
        paths = store(_build_paths(store(steps)))
        ends = paths.filter(F.col("depth") == F.col("length")).select("conv_id", "node")
        # A conversation contributes one step to a node's subtree for each remaining turn.
        load = F.sum(F.col("length") - F.col("depth") + 1).alias("load")
        nodes = store(
            paths.groupBy("node", "parent", "depth", "n_words").agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), load
            )
        )
        totals = _aggregate_subtrees(nodes, paths, store, task_load)
        enriched_nodes = (
            _with_parent_child_info(nodes, store).join(totals, "node").drop("load")
        )
        return Trie(stored(enriched_nodes, "trie-nodes"), stored(ends, "trie-ends"))


def compute_terminal_digests(ends: DataFrame) -> DataFrame:
    """Return each terminal ``node`` with ``ends_sha256``, a hash of the ids that end there.

    The ids are hashed as comma-separated decimals in ascending order. SHA-256 cannot be merged from
    partial results, so ids are first concatenated in chunks, which are then hashed incrementally.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunk_id = F.call_function("div", F.col("conv_id"), F.lit(IDS_PER_CHUNK)).alias(
        "piece"
    )
    return (
        ends.groupBy("node", chunk_id)
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
        .mapInArrow(_hash_chunks, "node binary, ends_sha256 string")
    )


def _piece(depth: Column) -> Column:
    return F.call_function("div", depth, F.lit(PIECE_TURNS))


def _build_paths(steps: DataFrame) -> DataFrame:
    """Add each step's ``node`` and ``parent`` keys and its conversation's ``length``."""
    depth = F.col("depth")
    hashes = {half: F.xxhash64(F.lit(half), depth, "said") for half in ("high", "low")}
    chunked_steps = steps.withColumn("piece", _piece(depth))
    lengths = steps.groupBy("conv_id").agg(F.max(depth).alias("length"))
    lengths = lengths.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), _piece(F.col("length"))))
    )

    def build_key(halves: Iterable[Column]) -> Column:
        return F.unhex(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in halves]))

    parent_key = build_key(
        F.col(half).bitwiseXOR(step_hash) for half, step_hash in hashes.items()
    )
    return (
        with_running_totals(
            chunked_steps,
            ["depth"],
            **{half: (F.bit_xor, hashes[half]) for half in hashes},
        )
        .join(lengths, ["conv_id", "piece"])
        .select(
            *("conv_id", "depth", "length", "n_words"),
            build_key(map(F.col, hashes)).alias("node"),
            F.when(depth > 0, parent_key).alias("parent"),
        )
    )


def _with_parent_child_info(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``.

    Only a node shared by several conversations can have multiple children, or a child with a
    different ``conv_id``.
    """
    shared_nodes = nodes.filter(F.col("n_convs") > 1).select(F.hex("node"), "conv_id")
    children = skew_aware_join(
        nodes.withColumn("key", F.hex("parent")),
        store(shared_nodes.toDF("key", "shared_id")),
        "key",
        ["node"],
        "left",
    )
    child_counts = (
        children.dropna(subset="shared_id")
        .groupBy(F.col("parent").alias("node"))
        .count()
    )
    return children.join(child_counts, "node", "left").select(
        *nodes.columns,
        F.when(F.col("depth") > 0, F.coalesce("shared_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        F.coalesce("count", (~_is_leaf()).cast("long")).alias("n_children"),
    )


def _is_leaf() -> Column:
    return F.col("load") == F.col("n_convs")


def _aggregate_subtrees(
    nodes: DataFrame, paths: DataFrame, store: Materializer, task_load: int
) -> DataFrame:
    root = nodes.filter(F.col("depth") == 0).select("node")
    metrics = {
        "n_leaves": _is_leaf().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words"),
    }
    address = F.struct("conv_id", _piece(F.col("depth")).alias("piece"), "depth")
    forest = nodes.withColumns({"top": root.scalar(), "address": address, **metrics})
    return compute_subtree_totals(
        forest, list(metrics), partial(_with_branch, paths), store, task_load
    )


def _with_branch(paths: DataFrame, nodes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each node's ``branch``: the child of its centroid that its conversation passed through.

    Branch rows are replicated to each later chunk of the conversation to avoid hot join keys.
    """
    centroid_keys = centroids.select(F.hex("centroid").alias("key"))
    branches = skew_aware_join(
        paths.withColumn("key", F.hex("parent")), centroid_keys, "key", ["conv_id"]
    )
    branches = branches.select(
        F.col("parent").alias("centroid"),
        "conv_id",
        F.explode(F.sequence(_piece(F.col("depth")), _piece(F.col("length")))).alias(
            "piece"
        ),
        F.col("depth").alias("branch_depth"),
        F.col("node").alias("branch"),
    )
    is_in_branch = F.col("depth") >= F.col("branch_depth")
    keyed_nodes = nodes.select("*", "address.*")
    return null_safe_join(
        keyed_nodes, branches, ["centroid", "conv_id", "piece"], "left", is_in_branch
    )


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for b in batches
            for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    digests = iter_digests()
    while batch_rows := list(islice(digests, 10_000)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch_rows)], ["node", "ends_sha256"]
        )
