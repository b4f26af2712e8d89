"""Apply Chosen Path within a large dense cluster, using members' differences from the consensus.

Pages built from one template share most shingles, so sampling the full sets does not separate them.
However, two members *far* from the consensus match only if they deviate from it in much the same
way, so their difference sets must also be similar. Those sets are sampled and split on instead.

A few trial runs select, per cluster, the cutoff for far members and the maximum path depth that
minimize comparisons. If no setting saves comparisons, the cluster is not split. A bucket stops
splitting as soon as it is small enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.corpus import in_few_files
from callsift.operators.columns import with_pushdown_barrier
from callsift.operators.lookup import skew_aware_join
from callsift.sources.scratch import Materializer

TARGET_BUCKET_SIZE = 64

# Search space for each cluster's plan. The maximum depth separates more members than any corpus has.
_LIKENESSES, _DEEPEST = [0.3, 0.45, 0.6, 0.8], 8
_TRIAL_RUNS = 4


def jaccard_lower_bound(excess: Column, difference: Column) -> Column:
    """Compute a per-member bound on the Jaccard similarity of matching members' difference sets.

    A matching pair's similarity is at least the smaller of its two bounds. Members match if their
    difference sets overlap by at least half the sum of their ``excess``.
    """
    size = F.greatest(F.size(difference), excess)
    return F.when(excess > 0, excess / (2 * size - excess)).otherwise(0)


def plan_paths(members: DataFrame, recall: float) -> DataFrame:
    """Choose ``least_likeness``, ``depth`` and ``runs`` for each ``crowd`` worth splitting."""
    min_similarity = F.col("least_likeness")
    depth = F.col("depth")
    bucket_size = F.col("count")
    trial = members.withColumns({"runs": F.lit(_TRIAL_RUNS), "depth": F.lit(_DEEPEST)})
    num_runs = F.ceil(math.log(1 - recall) / F.log1p(-F.pow(min_similarity, depth)))
    far_count = F.sum(bucket_size) / _TRIAL_RUNS
    cost_per_run = (
        F.sum(bucket_size * F.greatest(bucket_size, F.lit(float(TARGET_BUCKET_SIZE))))
        / _TRIAL_RUNS
    )
    return (
        _compute_paths(trial.filter(F.col("likeness") >= min(_LIKENESSES)))
        .withColumn("least_likeness", F.explode(F.lit(_LIKENESSES)))
        .filter((F.col("likeness") >= min_similarity) & (F.col("level") > 0))
        .groupBy("crowd", min_similarity, F.col("level").alias("depth"), "path")
        .count()
        .groupBy("crowd", min_similarity, depth)
        .agg((far_count * far_count - num_runs * cost_per_run).alias("saving"))
        .filter(F.col("saving") > 0)
        .groupBy("crowd")
        .agg(
            F.max(
                F.struct(
                    "saving", min_similarity, depth, num_runs.cast("int").alias("runs")
                )
            ).alias("best")
        )
        .select("crowd", "best.least_likeness", "best.depth", "best.runs")
    )


def with_buckets(far_members: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per planned member and run, with its ``bucket`` and its ``earlier`` buckets.

    Small child buckets of a large bucket are merged to roughly the target bucket size.
    """
    paths = _compute_paths(far_members).select("node", "run", "level", "path", "next")
    large_buckets = paths.groupBy("path").agg(
        F.count("*").alias("members"), F.min("level").alias("top")
    )
    large_buckets = large_buckets.filter(
        (F.col("members") > TARGET_BUCKET_SIZE) | (F.col("top") == 0)
    ).drop("top")
    child_index = F.pmod(
        F.xxhash64("next"), F.ceil(F.col("members") / TARGET_BUCKET_SIZE)
    )
    buckets = (
        skew_aware_join(paths, store(in_few_files(large_buckets)), "path", ["node"])
        .groupBy("node", "run")
        .agg(F.max_by(F.xxhash64("path", child_index), "level").alias("bucket"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("run", "bucket")))["bucket"].alias(
                "earlier"
            )
        )
    )
    return (
        far_members.join(buckets, "node")
        .select("*", F.posexplode("earlier").alias("run", "bucket"))
        .withColumn("earlier", F.slice("earlier", 1, F.col("run")))
    )


def _compute_paths(members: DataFrame) -> DataFrame:
    """Compute each member's ``path`` and ``next`` sample at every ``level`` of every ``run``."""

    def compute_minhash(split_index: Column) -> Column:
        hashes = F.transform(
            "difference", lambda shingle: F.xxhash64(shingle, "run", split_index)
        )
        return F.coalesce(F.array_min(hashes), F.xxhash64("node"))

    samples = F.transform(F.sequence(F.lit(1), "depth"), compute_minhash)
    level = F.col("level")
    return (
        members.withColumn("run", F.explode(F.sequence(F.lit(1), "runs")))
        .withColumn("samples", with_pushdown_barrier(samples))
        .withColumn("level", F.explode(F.sequence(F.lit(0), "depth")))
        .withColumn("path", F.xxhash64("crowd", "run", F.slice("samples", 1, level)))
        .withColumn("next", F.get("samples", level))
    )
