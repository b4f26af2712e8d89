"""Rewrite Parquet partitions in place so that deleted rows are physically removed from storage."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.sources.files import Folder
from callsift.sources.tables import claim_output_path, read_table, run_concurrently

# Files that average fewer rows than this are small enough to be worth a shuffle.
FILE_ROWS = 10_000
# Each in-flight write holds a thread, a query plan and its buffers in driver memory.
MAX_CONCURRENT_WRITES = 4

_STAGED = "_merge/rows"
_PENDING = "_merge/pending"


def collect_partition_values(
    df: DataFrame, partition_col: Column | str
) -> set[date | int]:
    """Collect the distinct days or bucket IDs in ``df``, bounded by the table's partition count."""
    return {row[0] for row in df.select(partition_col).distinct().collect()}


def would_create_small_files(df: DataFrame, partition_col: Column | str) -> bool:
    """Return whether writing one file per task and partition value would produce small files."""
    file_keys = df.select(F.spark_partition_id(), partition_col).toDF(
        "task", "partition"
    )
    avg_rows_per_file = (
        file_keys.groupBy(*file_keys.columns).count().agg(F.avg("count")).first()[0]
    )
    return (avg_rows_per_file or 0) < FILE_ROWS


class PartitionedTable:
    """A single-writer, copy-on-write Parquet table partitioned by a date or integer column.

    Every write is fully staged first, so a failure during staging leaves the table unchanged. Once
    committed, the rows are visible to ``read``, and the next writer completes any interrupted
    publish. Appends move files into their partitions; merges overwrite each partition separately.

    Even a killed run can therefore leave rows behind in only two places: the staging directory,
    which the next write replaces, and a partition that the next write republishes.

    A merge writes rows twice; for frequent small batches see ``MergeOnReadTable``. Writes shuffle
    to reduce the file count; disable ``rebalance`` if rows are already clustered by partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._partition = partition_col
        self._schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return all committed rows, including unpublished ones; empty before the first write."""
        self._folder.create()
        replaced = self._pending()
        if replaced is None:
            return read_table(self._spark, self._path, self._schema)
        staged_df = read_table(self._spark, f"{self._path}/{_STAGED}", self._schema)
        is_replaced = F.col(self._partition).cast("string").isin(replaced)
        return staged_df.union(
            read_table(self._spark, self._path, self._schema).filter(~is_replaced)
        )

    def files(self) -> dict[str, tuple[int, int]]:
        """Map each partition value, as a string, to its file count and total size in bytes."""
        prefix = f"{self._partition}="
        list_dir = self._folder.list
        return {
            name.removeprefix(prefix): (
                sum(file.endswith(".parquet") for file in list_dir(name)),
                self._folder.size(name),
            )
            for name in list_dir(".")
            if name.startswith(prefix)
        }

    def strays(self) -> list[str]:
        """List directories with orphan files, which are not in the table and never rewritten."""
        partitions = [f"{self._partition}={value}" for value in self.files()]
        other_entries = set(self._folder.list(".")) - set(partitions)
        temp_dirs = filter(
            self._folder.has, (f"{name}/_temporary" for name in partitions)
        )
        orphan_dirs = filter(self._folder.has_data, [*other_entries, *temp_dirs])
        return sorted(f"{self._path}/{name}" for name in orphan_dirs)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows atomically without rewriting existing data."""
        self._begin()
        self._stage(df, rebalance)
        self._commit(replaced=[])

    def merge(
        self,
        select_partitions: Callable[[DataFrame], Collection[date | int]],
        rewrite: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions from ``select_partitions`` by applying ``rewrite`` to them."""
        self._begin()
        table = self.read()
        partitions = list(select_partitions(table))
        if not partitions and not self._folder.has(_STAGED):
            return

        self._stage(
            rewrite(table.filter(F.col(self._partition).isin(partitions))), rebalance
        )
        if unexpected_partitions := self._staged_partitions() - set(
            map(str, partitions)
        ):
            raise ValueError(
                f"rows fall outside the touched partitions: {unexpected_partitions}"
            )
        self._commit(replaced=list(map(str, partitions)))

    def _begin(self) -> None:
        claim_output_path(self._spark, self._path)
        if self._pending() is not None:
            self._publish()

    def _pending(self) -> list[str] | None:
        """Return the partitions to replace: empty for an append, None if no write is pending."""
        metadata = self._folder.read_note(_PENDING) or {}
        return [] if metadata.get("adding") else metadata.get("partitions") or None

    def _staged_partitions(self) -> set[str]:
        return {
            name.partition("=")[2] for name in self._folder.list(_STAGED) if "=" in name
        }

    def _stage(self, df: DataFrame, rebalance: bool) -> None:
        df = df.select(self._schema.names)
        output_df = df.hint("rebalance", self._partition) if rebalance else df
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(self._partition).parquet(f"{self._path}/{_STAGED}")
        self._folder.note_made(_STAGED)

    def _commit(self, replaced: list[str]) -> None:
        self._folder.write_note(
            _PENDING, {"partitions": replaced, "adding": not replaced}
        )
        self._publish()
        self._folder.remove(_STAGED)

    def _publish(self) -> None:
        replaced = [f"{self._partition}={value}" for value in self._pending()]
        writes = [partial(self._overwrite, name) for name in replaced]
        run_concurrently(self._spark, *writes, at_once=MAX_CONCURRENT_WRITES)
        for value in () if replaced else self._staged_partitions():
            name = f"{self._partition}={value}"
            for file in self._folder.list(f"{_STAGED}/{name}"):
                # If the store moves by copy and delete, a run may have failed between the two.
                if not self._folder.has(f"{name}/{file}"):
                    self._folder.move(f"{_STAGED}/{name}/{file}", f"{name}/{file}")
        self._folder.write_note(_PENDING, {"partitions": []})

    def _overwrite(self, name: str) -> None:
        """Overwrite a partition directly; a killed dynamic overwrite orphans its staging files."""
        staged_paths = [f"{self._path}/{_STAGED}/{name}"] * self._folder.has(
            f"{_STAGED}/{name}"
        )
        if staged_paths or self._folder.has(name):
            data_schema = StructType(
                [field for field in self._schema if field.name != self._partition]
            )
            df = self._spark.read.schema(data_schema).parquet(*staged_paths)
            num_files = max(len(df.inputFiles()), 1)
            df.coalesce(num_files).write.mode("overwrite").parquet(
                f"{self._path}/{name}"
            )
