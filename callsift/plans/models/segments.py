"""Unsupervised clustering of caller IPs by their distribution of router outcomes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.peer_profiles import compute_outcome_shares
from callsift.operators.router import OUTCOMES
from callsift.sources.scratch import checkpointed, new_scratch_path
from callsift.sources.tables import load, write_table


def with_segment(profiles: DataFrame, num_segments: int = 8) -> DataFrame:
    """Add ``segment`` to the output of ``compute_outcome_shares``, using k-means on the shares.

    Most IPs share one of a few profiles, so each distinct profile is clustered once, weighted by
    its IP count.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(F.array(*OUTCOMES))
    weighted_profiles = (
        profiles.groupBy(*OUTCOMES).count().withColumn("features", feature_vector)
    )
    # The block solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        seed=1,
        solver="row",
    )
    model = kmeans.fit(checkpointed(weighted_profiles))
    return model.transform(profiles.withColumn("features", feature_vector)).drop(
        "features"
    )


def peer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each IP to one of up to eight segments, such as apps, probes or scanners.

    Writes ``segments`` under ``output``, with each segment's size and the mean outcome shares that
    distinguish it from the others.
    """
    segmented = with_segment(
        checkpointed(compute_outcome_shares(load(spark, data_dir, "requests")))
    )
    summary = segmented.groupBy("segment").agg(
        F.count("*").alias("peers"), *[F.avg(name).alias(name) for name in OUTCOMES]
    )
    write_table(summary, f"{output or new_scratch_path(spark, 'segments')}/segments")
    return segmented.select("peer_ip", "requests", "segment")
