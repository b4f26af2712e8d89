"""A merge-on-read table whose append cost depends on the batch size, not the table size."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsift.sources.files import Folder
from callsift.sources.tables import claim_output_path

# Compact a size tier once it has FAN_IN parts. Sizes below SMALL_PART_BYTES are treated as equal.
FAN_IN = 8
SMALL_PART_BYTES = 2**20
# Number of recent commits whose parts are preserved regardless of the retention period.
RETAINED_COMMITS = 4


class MergeOnReadTable:
    """A single-writer table of appended Parquet parts whose rows are merged at read time.

    ``fold`` merges rows while preserving the schema. It must be associative and commutative, e.g.
    a sum or latest value. Each batch is written once as a new part and becomes visible when the
    commit metadata references it, so readers never see a partial batch. Parts of similar size are
    compacted periodically, which rewrites each row about log(batches) times in total. A replaced
    part's directory is reused after its retention period.

    If ``clock`` is set, parts are partitioned by ``day`` and sorted by the ``clock`` time column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        fold: Callable[[DataFrame], DataFrame],
        clock: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._fold = fold
        self._clock = clock
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commits()[-1]["version"]

    def read(self) -> DataFrame:
        """Return the merged rows of all committed batches; empty before the first commit."""
        return self._fold(self.rows()).select(self._schema.names)

    def rows(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the unmerged rows. With ``days``, prune other partitions before listing files."""
        return self._read_parts(list(self._commits()[-1]["parts"]), days)

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        retention: timedelta = timedelta(0),
    ) -> None:
        """Append rows. Pass an increasing ``batch`` ID to make the write idempotent.

        Parts replaced by compaction are kept for ``retention``, which must cover the longest read.
        """
        claim_output_path(self._spark, self._path)
        if batch is not None and batch <= self._commits()[-1]["batch"]:
            return
        self._commit(rows, [], batch, retention)
        while to_compact := _select_parts_to_compact(self._commits()[-1]["parts"]):
            self._commit(
                self._fold(self._read_parts(to_compact)), to_compact, None, retention
            )

    def _commits(self) -> list[dict[str, Any]]:
        commits = (
            self._folder.read_note(f"_commits/{slot}")
            for slot in range(RETAINED_COMMITS)
        )
        empty_commit = {"version": 0, "batch": -1, "parts": {}}
        return sorted(
            filter(None, [empty_commit, *commits]), key=lambda commit: commit["version"]
        )

    def _commit(
        self,
        rows: DataFrame,
        replaced: Sequence[str],
        batch: int | None,
        retention: timedelta,
    ) -> None:
        *_, latest = commits = self._commits()
        retained = {
            name: expiry
            for name, expiry in latest.get("kept_until", {}).items()
            if expiry > time.time()
        }
        in_use = {name for commit in commits for name in commit["parts"]} | set(
            retained
        )
        part = next(
            name for index in count() if (name := f"part-{index}") not in in_use
        )

        rows = rows.select(self._schema.names)
        if self._clock is None:
            writer = rows.write
        else:
            sorted_df = rows.hint("rebalance", "day").sortWithinPartitions(
                "day", self._clock
            )
            # Partition by a copy of ``day``, used only for pruning, so ``day`` stays in the files.
            writer = sorted_df.withColumn("of", sorted_df["day"]).write.partitionBy(
                "of"
            )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self._path}/{part}")

        parts = {
            name: size for name, size in latest["parts"].items() if name not in replaced
        }
        metadata = {
            "version": latest["version"] + 1,
            "batch": latest["batch"] if batch is None else batch,
            "parts": {**parts, part: self._folder.size(part)},
            "kept_until": retained
            | dict.fromkeys(replaced, time.time() + retention.total_seconds()),
        }
        self._folder.write_note(
            f"_commits/{metadata['version'] % RETAINED_COMMITS}", metadata
        )

    def _read_parts(
        self, parts: Sequence[str], days: Collection[date] | None = None
    ) -> DataFrame:
        if days is not None:
            day_dirs = {f"of={day}" for day in days}
            list_dir = self._folder.list
            parts = [
                f"{part}/{name}"
                for part in parts
                for name in list_dir(part)
                if name in day_dirs
            ]
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self._path}/{name}" for name in parts])


def _select_parts_to_compact(part_sizes: dict[str, int]) -> list[str]:
    tiers: dict[int, list[str]] = {}
    for name, size in part_sizes.items():
        tier = int(math.log(max(size / SMALL_PART_BYTES, 1), FAN_IN))
        tiers.setdefault(tier, []).append(name)
    return next((names for names in tiers.values() if len(names) >= FAN_IN), [])
