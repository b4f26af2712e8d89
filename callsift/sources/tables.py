"""Read and write typed tables as Parquet, ORC or JSON Lines."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.functions.headers import lowercase_header_names
from callsift.functions.times import time_literal
from callsift.sources import schemas
from callsift.sources.files import Folder, ownership_marker_path

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16

# Options for lossless round trips; by default Spark truncates JSON timestamps to milliseconds.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST"},
}


def format_options(format: str) -> dict[str, str]:
    """Return the reader and writer options for a supported format."""
    if format not in FORMATS:
        raise ValueError(f"unknown format {format!r}; choose from {sorted(FORMATS)}")
    return FORMATS[format]


def read_table(
    spark: SparkSession, path: str, schema: str | StructType, format: str = "parquet"
) -> DataFrame:
    """Read exactly the columns in ``schema`` from a file or directory, without schema inference."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(parsed_schema).options(**format_options(format))
    return reader.format(format).load(path).select(*parsed_schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_requests(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read recorded requests with lowercase header names, ready for ad-hoc SQL.

    For captures that may contain malformed lines, see ``callsift.sources.captures``.
    """
    requests = read_table(spark, path, schemas.REQUESTS, format)
    return requests.withColumn("headers", lowercase_header_names(F.col("headers")))


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` equal time ranges. ``time_col`` must not contain nulls."""
    if num_splits < 1:
        raise ValueError("parts must be at least 1")
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_ts is None:
        return [df]
    splits, remaining_df = [], df
    for i in range(1, num_splits):
        before_cutoff = F.col(time_col) < time_literal(
            min_ts + (max_ts - min_ts) * i / num_splits
        )
        splits.append(remaining_df.filter(before_cutoff))
        remaining_df = df.filter(~before_cutoff)
    return [*splits, remaining_df]


def write_table(
    df: DataFrame, path: str, format: str = "parquet", split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, partitioned by ``split_by``; read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if split_by:
        writer = writer.partitionBy(*split_by)
    writer.options(**format_options(format)).format(format).save(
        claim_output_path(df.sparkSession, path)
    )
    Folder(df.sparkSession, path).note_made()
    return read_table(df.sparkSession, path, df.schema, format)


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as owned by callsift and return it. Refuse paths that hold unrelated data."""
    parent, name = posixpath.split(path.rstrip("/"))
    folder = Folder(spark, parent or ".")
    marker = ownership_marker_path(name)
    if not folder.has(marker):
        if folder.list(name):
            raise FileExistsError(f"{path} holds data that callsift did not write")
        folder.touch(marker)
    return path


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], T],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
