"""Queries that run each operator on the tables in a data directory and return a report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import lower_hex
from callsift.llm import neighbours, packing, source_divergence
from callsift.llm.chosen_path import find_similarity_clusters
from callsift.llm.corpus import in_fold, load
from callsift.llm.decontamination import find_contamination
from callsift.llm.exact_copies import find_exact_duplicates
from callsift.llm.language_id import identify_languages, train_language_models
from callsift.llm.language_model import score_texts, train_ngram_model
from callsift.llm.licenses import known_licenses, scan_licenses
from callsift.llm.prefix_trie import build_trie, compute_terminal_digests, turn_steps
from callsift.llm.repeated_spans import remove_repeated_spans
from callsift.llm.term_counts import count_terms
from callsift.llm.toxicity import score_toxicity, train_toxicity

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
# Capping loss tokens below the token limit balances the loss across sequences.
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=4096, segments=16, loss_tokens=2560)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one fifth of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match all or part of each document."""
    return scan_licenses(load(spark, data_dir, "documents"), known_licenses(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that appeared earlier in the corpus."""
    return remove_repeated_spans(load(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return find_similarity_clusters(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each segment."""
    segments = pack_documents(load(spark, data_dir, "documents"), tokenizer_dir)
    return segments.drop("ids", "loss_mask")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations into training sequences, with loss on assistant turns only."""
    examples = packing.build_conversation_examples(
        load(spark, data_dir, "conversations")
    )
    segments = packing.pack(
        examples, _tokenizer_file(tokenizer_dir), END_ID, INSTRUCTION_LIMITS
    )
    return segments.withColumnRenamed("example_id", "conv_id")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group; the highest id is the one to keep."""
    duplicates = find_exact_duplicates(load(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower_hex(F.col("digest"))).drop(
        "digest"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise term divergence between sources and each one's 200 most distinctive terms."""
    counts = source_divergence.with_totals(
        count_terms(load(spark, data_dir, "documents"))
    )

    def build_section(name: str, results: DataFrame, item_col: str) -> DataFrame:
        label_cols = F.lit(name).alias("part"), F.col(item_col).alias("item")
        return results.select("lang", "source", *label_cols, "value", "rank")

    pairs = build_section("pair", source_divergence.pair_divergences(counts), "other")
    return pairs.union(
        build_section("term", source_divergence.distinctive_terms(counts), "term")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the number of words saved by sharing it."""
    return build_prefix_report(turn_steps(load(spark, data_dir, "conversations")))


def build_prefix_report(steps: DataFrame) -> DataFrame:
    """Return the trie nodes for ``turn_steps``, each with a digest of the ids that end there."""
    trie = build_trie(steps)
    return trie.nodes.join(compute_terminal_digests(trie.ends), "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each segment with its token ``ids`` and their CRC32 checksum."""
    examples = packing.build_document_examples(docs)
    segments = packing.pack(
        examples, _tokenizer_file(tokenizer_dir), END_ID, cut_to_fill=True
    )
    return segments.select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        *("sequence_id", "offset", "loss_tokens", "ids", "loss_mask"),
    )


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
