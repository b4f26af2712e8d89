"""Simulate compaction of a stream's response table while a long-running read is in progress."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.times import time_literal
from callsift.sources.scratch import stored
from callsift.sources.tables import split_by_time, load
from callsift.streaming.answers import read_request_responses, start_requests
from callsift.streaming.replay import rehearsal
from callsift.streaming.sinks import TARGET_FILE_BYTES, compact, list_files_smaller_than


def compact_stream_outputs(
    spark: SparkSession,
    data_dir: str,
    reader_opens: datetime = datetime(2025, 3, 10),
    file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = timedelta(days=1),
    batches: int = 10,
) -> DataFrame:
    """Replay requests with compaction and compare the final responses with an earlier snapshot.

    The snapshot is opened once the requests stored before ``reader_opens`` are processed, but is
    materialized only after the remaining batches and two compactions. A final compaction deletes
    all replaced files. For each request, the result has its row count in the table (``copies``)
    and the snapshot (``reader_copies``), and the number of ``small_files`` for its status code.
    """
    requests = load(spark, data_dir, "requests")
    before_snapshot = F.col("stored_at") < time_literal(reader_opens)
    with rehearsal(spark, start_requests) as (output, feed_batch):
        for batch_df in split_by_time(
            requests.filter(before_snapshot), "stored_at", batches // 2
        ):
            feed_batch(batch_df)
        snapshot_df = read_request_responses(spark, output)
        compact(spark, output, "responses", file_bytes, retention)
        for batch_df in split_by_time(
            requests.filter(~before_snapshot), "stored_at", -(-batches // 2)
        ):
            feed_batch(batch_df)
    compact(spark, output, "responses", file_bytes, retention)
    snapshot_counts = snapshot_df.groupBy("request_id").agg(
        F.count("*").alias("reader_copies")
    )
    snapshot_counts = stored(snapshot_counts, "fetched-responses")
    compact(spark, output, "responses", file_bytes, timedelta(0))

    small_file_counts = Counter(
        file.split
        for file in list_files_smaller_than(spark, output, "responses", file_bytes)
    )
    count_map = F.create_map(
        *[F.lit(value) for entry in small_file_counts.items() for value in entry]
    )
    partition_dir = F.format_string("status_code=%d/", "status_code")
    return (
        read_request_responses(spark, output)
        .groupBy(
            "request_id",
            "ts",
            "outcome",
            "status_code",
            "content_type",
            "response_body",
        )
        .agg(F.count("*").alias("copies"))
        .join(snapshot_counts, "request_id", "left")
        .withColumn(
            "small_files",
            F.try_element_at(count_map.cast("map<string,int>"), partition_dir),
        )
        .fillna(0, ["reader_copies", "small_files"])
    )
