"""Replay a recorded table through a streaming job, restarting the job for each batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsift.sources.scratch import new_scratch_path, temporary_folder
from callsift.sources.tables import split_by_time, load
from callsift.streaming.runtime import StreamSettings

Job = Callable[[SparkSession, StreamSettings], StreamingQuery]


@contextmanager
def rehearsal(
    spark: SparkSession, start_job: Job
) -> Iterator[tuple[str, Callable[[DataFrame], None]]]:
    """Yield a new output directory for a job and a function that feeds it a DataFrame as files.

    On each call, the job resumes from its checkpoint, processes the files as one batch and stops.
    """
    work_dir = new_scratch_path(spark, "replay")
    with temporary_folder(spark, "arrivals") as source_dir:
        settings = StreamSettings(
            source_dir, f"{work_dir}/output", f"{work_dir}/progress"
        )

        def run_batch(batch: DataFrame) -> None:
            batch.write.mode("append").parquet(source_dir)
            start_job(spark, settings).awaitTermination()

        yield settings.output, run_batch


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: Job,
    *,
    deliveries: int = 3,
    arrival: str = "stored_at",
) -> str:
    """Replay a table's rows unchanged, in ``arrival`` order, and return the output directory."""
    with rehearsal(spark, start_job) as (output, run_batch):
        for batch in split_by_time(load(spark, data_dir, table), arrival, deliveries):
            run_batch(batch)
    return output
