"""Corpus table schemas and helpers for joining results back to their source documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.lookup import broadcast_if_small, null_safe_join
from callsift.sources.scratch import stored
from callsift.sources.tables import read_table, table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Ids may be duplicated or null, and texts may be heavily duplicated; the composite key avoids skew.
DOC_KEY = ("doc_id", "text_hash")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables from a data directory."""
    return read_table(spark, table_path(data_dir, table_name), TABLES[table_name])


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at a few megabytes unless already configured; return ``df``.

    Default text batches are many times larger, and the JVM and the Python worker each hold two.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless already configured.

    By default cleanup waits for garbage collection, so files from materialized passes accumulate.
    """
    was_unset = spark.conf.get(_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_CLEANUP_SETTING)


def in_few_files(summary: DataFrame) -> DataFrame:
    """Coalesce a result much smaller than its input to one file per core instead of per partition."""
    return summary.coalesce(summary.sparkSession.sparkContext.defaultParallelism)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``."""
    return limit_arrow_batch_size(docs).select(F.col("doc_id").cast("long"), "text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``."""
    return select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents, each wrapped in a ``doc`` struct, to materialized results on ``DOC_KEY``.

    Small results are broadcast to avoid shuffling the text.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("doc"),
    )
    return null_safe_join(keyed_docs, broadcast_if_small(results), DOC_KEY, how)


def filter_duplicate_candidates(
    docs: DataFrame, candidates: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep all non-candidates, plus one row per candidate ``DOC_KEY`` that meets ``keep_condition``."""
    dedup_decisions = stored(
        candidates.groupBy(*DOC_KEY)
        .agg(F.max(keep_condition).alias("wins"), F.count("*").alias("rows"))
        .filter(~F.col("wins") | (F.col("rows") > 1))
        .drop("rows"),
        "rivals",
    )
    retained_docs = join_results(
        docs, dedup_decisions.drop("wins"), "left_anti"
    ).select("doc.*")
    duplicate_keys = dedup_decisions.filter("wins")
    if duplicate_keys.isEmpty():
        return retained_docs
    deduplicated_docs = join_results(docs, duplicate_keys, "left_semi").dropDuplicates(
        list(DOC_KEY)
    )
    return retained_docs.union(deduplicated_docs.select("doc.*"))
