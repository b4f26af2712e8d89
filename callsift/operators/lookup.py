"""Skew-aware joins and per-key aggregates that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.totals import (
    AggregateSpec,
    partial_aggregates,
    window_aggregates,
)

BROADCAST_LIMIT_BYTES = 32 * 2**20
# More buckets than both this and the cluster's core count would only replicate the other side more.
MAX_SALT_BUCKETS = 1024
# Bloom filter size in 64-bit words. The broadcast takes a few MB regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**16


def fits_broadcast(df: DataFrame) -> bool:
    """Check a table's size as uncompressed JSON (an overestimate) against the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets: several per shuffle partition, to allow for collisions."""
    spark = df.sparkSession
    max_buckets = max(MAX_SALT_BUCKETS, spark.sparkContext.defaultParallelism)
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), max_buckets)


def salt(spread_by: Sequence[str], count: int) -> Column:
    """Return a salt bucket in ``[0, count)``, hash-based so that task retries are deterministic."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(count)).cast("int")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named keys using null-safe equality, plus an optional extra condition."""
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, predicates), how
    )
    return joined.drop(*right_keys.values())


def lookup(
    facts: DataFrame,
    settings: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a large fact table to a settings table on low-cardinality keys.

    A small settings table is broadcast to avoid shuffling the facts. A larger one is replicated
    once per salt bucket, and the facts are salted by ``spread_by``.
    """
    if fits_broadcast(settings):
        return null_safe_join(facts, F.broadcast(settings), keys, how, condition)
    count = salt_count(facts)
    salted = facts.withColumn("_salt", salt(spread_by, count))
    replicated = settings.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def join_splitting_hot_keys(
    many: DataFrame, one: DataFrame, key: str, spread_by: Sequence[str], how: str
) -> DataFrame:
    """Join rows to a table of any size that has few rows per key.

    Only the hot keys of ``many`` are salted, and only their rows in ``one`` are replicated. Scans
    ``many`` twice.
    """
    count = salt_count(many)
    is_hot = F.col(key).isNull() | _is_hot_key(many, F.col(key))
    salted = many.withColumn(
        "_salt", F.when(is_hot, salt(spread_by, count)).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, count - 1).otherwise(0))
    return salted.join(
        one.withColumn("_salt", F.explode(salts)), [key, "_salt"], how
    ).drop("_salt")


def skew_aware_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join by broadcasting ``one`` if it is small enough, or salting the hot keys of ``many``."""
    if fits_broadcast(one):
        return many.join(F.broadcast(one), key, how)
    return join_splitting_hot_keys(many, one, key, spread_by, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``keys`` and those whose key definitely is not.

    Only a bounded-size Bloom filter is broadcast, and ``rows`` is not shuffled. The first result
    still needs an exact join, as it contains false positives that increase with the number of
    keys. The key must have the same type on both sides.
    """
    word_idx = salt([key], BLOOM_FILTER_WORDS)
    bit_positions = (F.hash(key, F.lit(seed)).bitwiseAND(63) for seed in range(3))
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = F.broadcast(
        keys.groupBy(word_idx.alias("_word")).agg(F.bit_or(key_mask).alias("_bits"))
    )
    may_match = (F.col("_word") == word_idx) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(bloom_filter, may_match, "semi"), rows.join(
        bloom_filter, may_match, "anti"
    )


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: AggregateSpec,
) -> DataFrame:
    """Add per-key aggregates, such as ``size=(F.sum, F.lit(1))``, to each row.

    Equivalent to a window partitioned by ``keys``, but with hot keys split into salt buckets to
    avoid skew. Scans ``df`` three times, so it should be materialized or cheap to recompute.
    """
    bucket = F.when(
        _is_hot_key(df, F.xxhash64(*keys)), salt(spread_by, salt_count(df))
    ).otherwise(0)
    salted = df.withColumn("_salt", bucket)
    key_totals = (
        salted.groupBy(*keys, "_salt")
        .agg(*partial_aggregates(totals))
        .withColumns(window_aggregates(totals, Window.partitionBy(*keys)))
        .dropna("all", subset=list(totals))
    )
    return null_safe_join(salted, key_totals, [*keys, "_salt"]).drop("_salt")


def _is_hot_key(df: DataFrame, key: Column) -> Column:
    """Return whether a key is frequent enough to dominate a task, based on a top-k sketch."""
    top_k = 2 * salt_count(df)
    sketch = F.expr(f"approx_top_k(key, {top_k}, {max(10_000, 4 * top_k)})")
    row_count, top_keys = df.select(key.alias("key")).agg(F.count("*"), sketch).first()
    return key.isin(
        [
            value
            for value, freq in top_keys
            if value is not None and freq * top_k > row_count
        ]
    )
