"""Jaccard self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run buckets the sets by a sampled shingle and recursively splits oversized buckets by further
samples. Small buckets are compared pairwise. Two sets collide in a split with probability equal to
their similarity, so runs are repeated until pairs at the threshold reach the target recall. Every
edge is verified on the full sets, so there are no false positives.

Identical sets are deduplicated into one node. Buckets that remain oversized after a few splits hold
variants of one text and form dense clusters (``crowd``). ``callsift.llm.crowds`` splits these further
on their differences from that text, and counts their edges without enumerating them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import to_list_array, sizes_to_offsets, iter_chunks
from callsift.llm.corpus import (
    DOC_KEY,
    in_few_files,
    filter_duplicate_candidates,
    select_keyed_texts,
)
from callsift.llm.crowds import (
    TILE_MEMBERS,
    symmetric_edges,
    is_similar,
    find_dense_cluster_edges,
)
from callsift.llm.shingles import minhash_signatures, shingle_sets
from callsift.llm.words import texts_to_bytes
from callsift.operators.components import connected_components
from callsift.operators.lookup import (
    broadcast_if_small,
    skew_aware_join,
    null_safe_join,
)
from callsift.sources.scratch import Materializer, scratch_tables, stored


class JoinSettings(NamedTuple):
    """Similarity criteria, target recall at the threshold, and partitioning limits for the join."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_depth: int = 4
    bucket_size: int = 16
    tile_members: int = TILE_MEMBERS

    @property
    def runs(self) -> int:
        """Runs needed for the target recall, even if a pair's bucket is split at every level."""
        miss_probability = max(1 - self.threshold**self.max_depth, 1e-9)
        return math.ceil(
            math.log(0.99 * (1 - self.recall)) / math.log(miss_probability)
        )

    @property
    def samples(self) -> int:
        """Number of MinHash samples per set: one for each split of each run."""
        return self.runs * self.max_depth

    @property
    def least_agreement(self) -> int:
        """Minimum matching samples for a candidate pair; uses 1% of the false-negative budget."""
        n, p = self.samples, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= 0.01 * (1 - self.recall) for cdf in accumulate(binomial_pmf))


def find_similarity_clusters(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for every input row.

    Two rows share an edge if their ``shingle_sets`` meet the similarity threshold, including
    duplicate rows. A cluster is a connected component, identified by its smallest non-null
    ``doc_id``. A null or empty text is a singleton with no edges. Empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession, "chosen-paths") as store:
        clusters = _cluster_documents(docs, settings, store).drop(
            "text_hash", "is_first"
        )
        return stored(clusters, "similarity-classes")


def keep_one_per_class(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per cluster of ``find_similarity_clusters``.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept. All rows with null or empty text are kept.
    """
    with scratch_tables(docs.sparkSession, "chosen-paths") as store:
        candidates = _cluster_documents(docs, settings, store).filter(
            F.col("class_size") > 1
        )
        return filter_duplicate_candidates(docs, candidates, F.col("is_first"))


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, store: Materializer
) -> DataFrame:
    """Return each row's ``DOC_KEY`` and cluster, with ``is_first`` marking the representative."""
    if not (
        0 < settings.threshold <= 1 and 0 < settings.recall < 1 and min(settings) > 0
    ):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and the sizes positive"
        )
    sketches = store(_compute_sketches(docs, settings))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
    nodes = store(
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            F.first("samples"),
        )
        .toDF("digest", "size", "copies", "first", "samples")
        .withColumn("node", F.monotonically_increasing_id())
    )
    clusters = store(
        _summarize_clusters(
            nodes, store(_find_edges(docs, nodes, settings, store)), store
        )
    )
    is_singleton = F.col("head").isNull()
    return skew_aware_join(sketches, clusters, "digest", DOC_KEY, "left").select(
        *DOC_KEY,
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("head.doc_id"))
        .alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | sort_key.eqNullSafe(F.col("head"))).alias("is_first"),
    )


def _compute_sketches(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``DOC_KEY`` and its shingle set's ``digest``, ``size`` and ``samples``."""
    shingle_words = settings.shingle_words
    num_samples = settings.samples

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2**18):
            sets = shingle_sets(texts_to_bytes(chunk["text"]), shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            signatures = minhash_signatures(
                [shingles for shingles in sets if len(shingles)], num_samples
            )
            key_columns = {name: chunk[name] for name in DOC_KEY}
            yield pa.record_batch(
                {
                    **key_columns,
                    "digest": [
                        xxhash.xxh3_128_hexdigest(shingles.tobytes())
                        for shingles in sets
                    ],
                    "size": sizes,
                    "samples": to_list_array(
                        signatures.ravel(), sizes_to_offsets(num_samples * (sizes > 0))
                    ),
                }
            )

    schema = "doc_id bigint, text_hash bigint, digest string, size bigint, samples array<int>"
    return select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def _find_edges(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings, store: Materializer
) -> DataFrame:
    """Return ``node``, ``other`` and ``links`` rows as described in ``find_dense_cluster_edges``."""
    small_buckets, large_buckets = _assign_buckets(nodes, settings, store)
    dense_clusters = _find_connected_components(
        large_buckets.select("node", "head"), store
    ).toDF("node", "crowd")
    nodes = nodes.join(broadcast_if_small(dense_clusters), "node", "left")
    pairs = store(
        in_few_files(_generate_candidate_pairs(small_buckets, nodes, settings))
    )

    candidate_nodes = pairs.select(F.explode(F.array("node", "other")).alias("node"))
    nodes_to_compare = nodes.join(
        candidate_nodes.union(dense_clusters.select("node")), "node", "left_semi"
    )
    nodes_to_compare = store(
        in_few_files(nodes_to_compare.select("first.*", "node", "copies", "crowd"))
    )
    sets = store(_compute_shingle_sets(docs, nodes_to_compare, settings))

    other_sets = sets.select("node", "copies", "shingles").toDF(
        "other", "other_copies", "others"
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    edges = (
        pairs.join(sets, "node")
        .join(other_sets, "other")
        .filter(
            is_similar(
                overlap, F.size("shingles") + F.size("others"), settings.threshold
            )
        )
        .select(symmetric_edges())
    )
    if dense_clusters.isEmpty():
        return edges
    members = sets.filter(F.col("crowd").isNotNull())
    return edges.union(
        find_dense_cluster_edges(
            members, settings.threshold, store, settings.tile_members, settings.recall
        )
    )


def _assign_buckets(
    nodes: DataFrame, settings: JoinSettings, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Bucket nodes for all runs at once. Return ``node`` and ``path`` rows for small buckets, and
    ``node`` and ``head`` rows for buckets that are still oversized after the last split.
    """
    depth = settings.max_depth
    paths = nodes.select(
        "node",
        "samples",
        F.explode(F.sequence(F.lit(0), F.lit(settings.runs - 1))).alias("path"),
    ).withColumn("samples", F.slice("samples", F.col("path") * depth + 1, depth))
    small_buckets = []
    for level in range(depth):
        paths = paths.drop("head").withColumn(
            "path", F.xxhash64("path", F.col("samples")[level])
        )
        large_buckets = store(
            paths.groupBy("path")
            .agg(F.count("*").alias("members"), F.min("node").alias("head"))
            .filter(F.col("members") > settings.bucket_size)
            .drop("members")
            .transform(in_few_files)
        )
        paths = skew_aware_join(paths, large_buckets, "path", ["node"], "left")
        small_buckets.append(
            paths.filter(F.col("head").isNull()).select("path", "node")
        )
        paths = store(paths.filter(F.col("head").isNotNull()))
        if paths.isEmpty():
            break
    return reduce(DataFrame.union, small_buckets), paths


def _generate_candidate_pairs(
    small_buckets: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the distinct pairs from small buckets that pass the size and signature filters.

    Each node has at most ``runs * bucket_size`` pairs. Pairs within the same dense cluster are
    handled separately.
    """
    later_nodes = F.slice("nodes", F.col("place") + 2, settings.bucket_size)
    sketches = nodes.select("node", "size", "samples", "crowd")
    sizes = F.least("size", "other_size"), F.col("size") + F.col("other_size")
    matches = F.filter(
        F.zip_with("samples", "other_samples", lambda a, b: a == b), lambda a: a
    )
    return (
        small_buckets.groupBy("path")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select("nodes", F.posexplode("nodes").alias("place", "node"))
        .select("node", F.explode(later_nodes).alias("other"))
        .distinct()
        .join(sketches, "node")
        .join(
            sketches.toDF("other", "other_size", "other_samples", "other_crowd"),
            "other",
        )
        .filter(F.coalesce(F.col("crowd") != F.col("other_crowd"), F.lit(True)))
        .filter(is_similar(*sizes, settings.threshold))
        .filter(F.size(matches) >= settings.least_agreement)
        .select("node", "other")
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute ``shingles`` for each given node from the text of its representative document."""
    shingle_words = settings.shingle_words

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(texts_to_bytes(chunk["text"]), shingle_words)
            shingle_lists = to_list_array(
                np.concatenate(sets),
                sizes_to_offsets([len(shingles) for shingles in sets]),
            )
            yield chunk.drop_columns("text").append_column("shingles", shingle_lists)

    return (
        null_safe_join(
            select_keyed_texts(docs), broadcast_if_small(nodes), DOC_KEY, "inner"
        )
        .select("node", "copies", "crowd", "text")
        .dropDuplicates(["node"])
        .mapInArrow(
            shingle_batches,
            "node bigint, copies bigint, crowd bigint, shingles array<bigint>",
        )
    )


def _find_connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``node`` in ``edges`` and its ``component``, both as longs."""
    if edges.isEmpty():
        return edges.toDF("node", "component")
    string_edges = edges.select(*[F.col(name).cast("string") for name in edges.columns])
    components = connected_components(string_edges, store=store)
    return components.select(
        F.col("node").cast("long"), F.col("component").cast("long")
    )


def _summarize_clusters(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``digest``, ``n_links``, ``head`` and ``class_size`` for sets with edges or duplicates."""
    members = store(
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(
            _find_connected_components(edges.select("node", "other"), store),
            "node",
            "left",
        )
        .withColumn("class", F.coalesce("component", "node"))
        .select("digest", "copies", "first", "n_links", "class")
        .transform(in_few_files)
    )
    clusters = members.groupBy("class").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    joined = skew_aware_join(
        members, store(in_few_files(clusters)), "class", ["digest"]
    )
    return joined.select("digest", "n_links", "head", "class_size")
