"""Append-only streaming sink tables and their small-file compaction.

Each batch writes a ``batch=N`` directory in every table, then is published by one commit marker.
Compaction merges small files into directories with negative batch IDs and commits each with its
own metadata file. The metadata identifies replaced files by a size threshold and a batch range
instead of listing them, so it stays small regardless of the file count. Replaced files remain in
storage for in-flight readers, and new readers skip them.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.sources.files import RETENTION, Folder
from callsift.sources.tables import write_table
from callsift.streaming.runtime import StreamSettings

TARGET_FILE_BYTES = 8 * 2**20
# Maximum number of small files left after compaction, per partition or unpartitioned table.
MAX_SMALL_FILES = 4
# Number of batches between automatic compactions when ``file_bytes`` is set.
UPKEEP_BATCHES = 8

# Maps a table name to the current batch's output directory in that table.
TablePathResolver = Callable[[str], str]

_LISTING_ATTEMPTS = 5
# Data file path suffix: batch directory, optional partition (e.g. ``status_code=200/``), file name.
_DATA_FILE_PATTERN = r"/(batch=(-?[0-9]+)/((?:[^/]+=[^/]+/)?)[^/]+)$"


class DataFile(NamedTuple):
    """A table's data file. ``name`` is its path relative to the table directory."""

    name: str
    batch: int
    split: str
    size: int


class _CompactedRange(NamedTuple):
    """Compacted files: those under ``size`` bytes in partition ``split``, within a batch range."""

    split: str
    size: int
    first: int
    last: int
    since: float

    def holds(self, file: DataFile) -> bool:
        in_range = self.first <= file.batch <= self.last
        return in_range and file.split == self.split and file.size < self.size


class _CompactionState(NamedTuple):
    version: int = 0
    folders: int = 0
    replaced: Sequence[_CompactedRange] = ()

    def replacement_of(self, file: DataFile) -> _CompactedRange | None:
        return next(
            (
                compacted_range
                for compacted_range in self.replaced
                if compacted_range.holds(file)
            ),
            None,
        )


def write_batch(
    spark: SparkSession,
    settings: StreamSettings,
    number: int,
    tables: Sequence[str],
    write: Callable[[TablePathResolver], object],
) -> None:
    """Write a batch to ``tables`` exactly once using ``write``, and compact them when due."""
    # Skip published batches: one may be retried after a crash, when it may already be compacted.
    if number not in published_batches(spark, settings.output):
        write(partial(batch_folder, settings.output, number=number))
        publish_batch(spark, settings.output, number)
    if settings.file_bytes is not None and (number + 1) % UPKEEP_BATCHES == 0:
        for table in tables:
            compact(
                spark, settings.output, table, settings.file_bytes, settings.retention
            )


def batch_folder(output: str, table: str, number: int) -> str:
    """Return a batch's directory in a table. It may be overwritten until the batch is published."""
    return f"{output}/{table}/batch={number}"


def publish_batch(spark: SparkSession, output: str, number: int) -> None:
    """Atomically make a batch visible in all its tables. Its files must not change afterwards."""
    # Alternate between two commit markers so that one is always intact.
    Folder(spark, output).write_note(f"_published/{number % 2}", {"batch": number})


def published_batches(spark: SparkSession, output: str) -> range:
    """Return the IDs of the batches that have been committed to all their tables."""
    markers = (
        Folder(spark, output).read_note(f"_published/{slot}") for slot in range(2)
    )
    return range(max((marker["batch"] + 1 for marker in markers if marker), default=0))


def read_tables(
    spark: SparkSession, output: str, schemas: Mapping[str, str]
) -> list[DataFrame]:
    """Read a consistent snapshot of several tables, covering the same published batches.

    The snapshot is isolated from concurrent writes and compaction for the retention period.
    """
    failures = 0
    while True:
        states = [_read_compaction_state(spark, output, table) for table in schemas]
        read_snapshot = partial(
            _read_snapshot, spark, output, published_batches(spark, output)
        )
        try:
            tables = list(map(read_snapshot, schemas, schemas.values(), states))
        except Py4JJavaError:
            # Compaction may delete a replaced directory while it is being listed.
            if (failures := failures + 1) == _LISTING_ATTEMPTS:
                raise
        else:
            if states == [
                _read_compaction_state(spark, output, table) for table in schemas
            ]:
                return tables


def read_table(spark: SparkSession, output: str, table: str, schema: str) -> DataFrame:
    """Read a snapshot of a single table. See ``read_tables``."""
    return read_tables(spark, output, {table: schema})[0]


def list_files_smaller_than(
    spark: SparkSession, output: str, table: str, size: int
) -> list[DataFile]:
    """List a table's data files under ``size`` bytes, including replaced files still in storage."""
    if not Folder(spark, output).has(table):
        return []
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    small_files = reader.load(f"{output}/{table}").filter(
        F.col("_metadata.file_size") < size
    )
    matches = (
        (re.search(_DATA_FILE_PATTERN, path), length)
        for path, length in small_files.select("path", "length").collect()
    )
    return [
        DataFile(match[1], int(match[2]), match[3], length)
        for match, length in matches
        if match
    ]


def compact(
    spark: SparkSession,
    output: str,
    table: str,
    file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
) -> list[str]:
    """Compact a table's files smaller than ``file_bytes`` across batches, per partition.

    Safe to run alongside the stream, but not alongside another compaction of the same table. A run
    can be interrupted or retried at any point. It does not shuffle or rewrite larger files.

    Files replaced at least ``retention`` ago are deleted if this process wrote them. The paths of
    the other expired files are returned for their owner to delete; no reader needs them.
    """
    folder, state = Folder(spark, f"{output}/{table}"), _read_compaction_state(
        spark, output, table
    )
    batches = published_batches(spark, output)
    while True:
        size_limit = max(
            [file_bytes, *(compacted_range.size for compacted_range in state.replaced)]
        )
        files, files_by_partition = list_files_smaller_than(
            spark, output, table, size_limit
        ), defaultdict(list)
        for file in files:
            is_live = (
                -state.folders <= file.batch < batches.stop
                and not state.replacement_of(file)
            )
            if is_live and file.size < file_bytes:
                files_by_partition[file.split].append(file)
        file_groups = [
            _select_files_to_compact(group)
            for group in files_by_partition.values()
            if len(group) > MAX_SMALL_FILES
        ]
        if not file_groups:
            break

        _compact_partitions(
            spark, f"{output}/{table}", file_groups, -state.folders - 1, file_bytes
        )
        range_fields = -state.folders, batches.stop - 1, time.time()
        new_ranges = [
            _CompactedRange(group[0].split, group[-1].size + 1, *range_fields)
            for group in file_groups
        ]
        state = _commit(
            spark, output, table, state, [*state.replaced, *new_ranges], new_folders=1
        )

    expired_paths, retained_ranges = [], set()
    for file in files:
        if compacted_range := state.replacement_of(file):
            is_expired = (
                time.time() - compacted_range.since >= retention.total_seconds()
            )
            if is_expired and folder.was_made_here(file.name):
                folder.remove_data_file(file.name)
                continue
            retained_ranges.add(compacted_range)
            expired_paths += [f"{output}/{table}/{file.name}"] * is_expired
    if len(retained_ranges) < len(state.replaced):
        _commit(
            spark,
            output,
            table,
            state,
            [r for r in state.replaced if r in retained_ranges],
        )
    return sorted(expired_paths)


def _read_compaction_state(
    spark: SparkSession, output: str, table: str
) -> _CompactionState:
    commits = (
        Folder(spark, output).read_note(f"_upkeep/{table}/{slot}") for slot in range(2)
    )
    state = max(
        (_CompactionState(**commit) for commit in commits if commit),
        default=_CompactionState(),
    )
    return state._replace(
        replaced=[_CompactedRange(*fields) for fields in state.replaced]
    )


def _commit(
    spark: SparkSession,
    output: str,
    table: str,
    before: _CompactionState,
    replaced: Sequence[_CompactedRange],
    new_folders: int = 0,
) -> _CompactionState:
    state = _CompactionState(before.version + 1, before.folders + new_folders, replaced)
    Folder(spark, output).write_note(
        f"_upkeep/{table}/{state.version % 2}", state._asdict()
    )
    return state


def _select_files_to_compact(files: list[DataFile]) -> list[DataFile]:
    """Return the files sorted by size, excluding the few larger than all smaller files combined.

    This limits write amplification: a row is rewritten only when its file roughly doubles in size,
    regardless of how often compaction runs.
    """
    files = sorted(files, key=lambda file: file.size)
    for _ in range(MAX_SMALL_FILES - 1):
        if 2 * files[-1].size > sum(file.size for file in files):
            files.pop()
    return files


def _compact_partitions(
    spark: SparkSession,
    path: str,
    splits: list[list[DataFile]],
    number: int,
    file_bytes: int,
) -> None:
    """Compact all partitions in one write, overwriting any partial output for batch ``number``."""

    def coalesce_files(files: list[DataFile]) -> DataFrame:
        reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        df = reader.parquet(*[f"{path}/{file.name}" for file in files])
        df = df.coalesce(max(sum(file.size for file in files) // (2 * file_bytes), 1))
        return df.withColumns(parse_partition_columns(files[0].split))

    def parse_partition_columns(partition: str) -> dict[str, Column]:
        return {
            name: F.lit(unquote(value))
            for name, value in re.findall("(.+)=(.+)/", partition)
        }

    compacted_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(coalesce_files, splits),
    )
    write_table(
        compacted_df,
        f"{path}/batch={number}",
        split_by=list(parse_partition_columns(splits[0][0].split)),
    )


def _read_snapshot(
    spark: SparkSession,
    output: str,
    batches: range,
    table: str,
    schema: str,
    state: _CompactionState,
) -> DataFrame:
    reader = spark.read.schema(f"{schema}, batch bigint")
    df = reader.parquet(f"{output}/{table}") if batches else reader.parquet()
    df = df.filter(F.col("batch").between(-state.folders, batches.stop - 1))
    if state.replaced:
        df = df.filter(~_is_replaced(state.replaced))
    return df.select(StructType.fromDDL(schema).names)


def _is_replaced(replaced: Sequence[_CompactedRange]) -> Column:
    """Build a predicate that matches rows from replaced files.

    It uses only the file path and size, so the scan prunes replaced files without opening them.
    """
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    batch_id = F.regexp_extract(path, _DATA_FILE_PATTERN, 2).cast("long")
    partition = F.regexp_extract(path, _DATA_FILE_PATTERN, 3)
    conditions = []
    max_size_by_partition = defaultdict(int)
    # A later batch range contains all earlier ones, so those matter only if their size threshold
    # is higher.
    for compacted_range in reversed(replaced):
        if compacted_range.size > max_size_by_partition[compacted_range.split]:
            max_size_by_partition[compacted_range.split] = compacted_range.size
            in_range = batch_id.between(compacted_range.first, compacted_range.last)
            conditions.append(
                (size < compacted_range.size)
                & (partition == compacted_range.split)
                & in_range
            )
    return reduce(or_, conditions)
