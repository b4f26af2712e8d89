"""Shared settings, source reader and query startup for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callsift.functions.times import to_micros
from callsift.sources.files import RETENTION
from callsift.sources.scratch import cached

# Takes a micro-batch and its ID. After a crash, the last batch is retried with the same ID.
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamSettings:
    """Paths and runtime options for a streaming job.

    ``progress`` is the checkpoint location. Always keep or reset it together with ``output``.

    ``interval`` is the trigger interval; if unset, the job processes the available data and stops.
    ``batch_bytes`` caps the input size of one batch.

    Jobs compact their output as batches accumulate, and keep replaced files for ``retention``,
    which limits how long a read may take. Append-only tables, such as responses and logs, are
    compacted only if ``file_bytes`` is set; otherwise, ``sinks.compact`` can be run separately.
    """

    source: str
    output: str
    progress: str
    interval: timedelta | None = None
    batch_bytes: int | None = None
    retention: timedelta = RETENTION
    file_bytes: int | None = None


def read_source_stream(
    spark: SparkSession, settings: StreamSettings, schema: str
) -> DataFrame:
    """Stream Parquet files from the source directory, regardless of their age.

    By default, Spark silently skips files more than a week older than the newest. To include them,
    the query must track every file name, at about 300 MB of memory per million files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "3650000d")
    if settings.batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", settings.batch_bytes)
    return reader.parquet(settings.source)


def start(writer: DataStreamWriter, settings: StreamSettings) -> StreamingQuery:
    """Start a query with the configured trigger, resuming from its checkpoint."""
    if settings.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{to_micros(settings.interval)} microseconds"
        )
    return writer.option("checkpointLocation", settings.progress).start()


def for_each_batch(
    rows: DataFrame, settings: StreamSettings, store: BatchWriter, cache: bool = True
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``store``.

    Batches are cached by default; pass ``cache=False`` if ``store`` reads each batch only once.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            store(batch, batch_id)

    return start(
        rows.writeStream.foreachBatch(process_cached_batch if cache else store),
        settings,
    )
