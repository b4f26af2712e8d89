"""Streaming state that never expires, kept in shared storage instead of on the executors."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.functions.times import EPOCH, day_of, time_bucket_micros
from callsift.sources.folded_table import MergeOnReadTable
from callsift.sources.merged_table import collect_partition_values

HOUR = timedelta(hours=1)


class Ledger(MergeOnReadTable):
    """A merge-on-read table queried by hour. Rows need the columns added by ``with_hour``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
    ) -> None:
        super().__init__(spark, path, schema, fold, clock="hour")

    def during(self, hours: Collection[int]) -> DataFrame:
        """Return the unmerged rows for ``hours``. The scan skips the other hours of those days."""
        days = {(EPOCH + timedelta(microseconds=hour)).date() for hour in hours}
        return self.rows(days).filter(F.col("hour").isin(*hours))


def with_hour(rows: DataFrame, clock: Column) -> DataFrame:
    """Add the ledger's sort column ``hour`` (epoch microseconds) and partition column ``day``."""
    return rows.withColumns(
        {"hour": time_bucket_micros(clock, HOUR), "day": day_of(clock)}
    )


def collect_nearby_hours(rows: DataFrame, margin: timedelta) -> set[int]:
    """Collect the hour buckets within ``margin`` (at most 30 minutes) of any row's ``ts``."""
    bounds = (
        time_bucket_micros(F.col("ts") + F.lit(offset), HOUR)
        for offset in (-margin, margin)
    )
    return collect_partition_values(rows, F.explode(F.array(*bounds)))
