"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Intermediate results are written as Parquet, so
losing an executor requires recomputing at most one stage.

In every stage, texts are processed without truncation, empty input produces empty output, and a
null ID is a valid ID that sorts last when breaking ties. Extra columns pass through the filter
stages unchanged, regardless of their names and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.chosen_path import keep_one_per_class
from callsift.llm.corpus import load
from callsift.llm.decontamination import drop_contaminated
from callsift.llm.language_id import (
    filter_by_language_confidence,
    train_language_models,
)
from callsift.llm.queries import pack_documents
from callsift.llm.repeated_spans import deduplicate_documents
from callsift.sources.scratch import scratch_tables, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still
    classified. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_confidence(docs, train_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Null and empty texts never match and are always kept.
    """
    return keep_one_per_class(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove sentence spans that occurred earlier, and drop documents that become empty.

    The lowest ID counts as the earliest. Texts that were already null or empty are kept, duplicate
    rows have the same spans removed, and ``n_chars`` is recomputed.
    """
    return deduplicate_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark, including all their duplicates.

    Documents with no words are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_spans),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized packed chunks."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), final_stage_name)
