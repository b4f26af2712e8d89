"""Deduplicate a stream regardless of how late rows or their duplicates arrive.

Previously seen IDs are stored in a ledger alongside the checkpoint, and each batch reads only the
hours that its rows fall in. Executors therefore hold no state, and the work per batch does not
grow with the age of the stream. A watermark would be cheaper, but it silently drops late rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.sources.ledger import Ledger, with_hour
from callsift.sources.scratch import stored_briefly
from callsift.sources.tables import run_concurrently
from callsift.streaming import runtime
from callsift.streaming.runtime import BatchWriter, StreamSettings

# Each ID is one or two 64-bit integers, so this limit amounts to at most 32 MB.
BROADCAST_LIMIT_IDS = 2_000_000


def for_each_deduplicated_batch(
    rows: DataFrame,
    settings: StreamSettings,
    ids: Sequence[str],
    clock: str,
    store: BatchWriter,
) -> StreamingQuery:
    """Start a query that passes ``store`` each batch's distinct rows with unseen ``ids``.

    ``clock`` names the timestamp column used to bucket ledger entries by hour.
    """

    def build_ledger_entries(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch")
        return with_hour(batch_df, F.col(clock)).select(
            *ids, batch_id_col, "hour", "day"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = build_ledger_entries(batch_df, batch_id)
        ledger = Ledger(
            batch_df.sparkSession, f"{settings.progress}/seen", incoming_df.schema
        )
        seen_df = _read_duplicate_candidates(incoming_df, ledger, list(ids)).filter(
            F.col("batch") < batch_id
        )
        with stored_briefly(
            batch_df.distinct().join(seen_df, list(ids), "left_anti"), "unseen"
        ) as new_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: store(new_df, batch_id),
                lambda: ledger.append(build_ledger_entries(new_df, batch_id), batch_id),
            )

    return runtime.for_each_batch(rows, settings, process_batch)


def _read_duplicate_candidates(
    incoming_df: DataFrame, ledger: Ledger, ids: list[str]
) -> DataFrame:
    """Read the ledger entries needed to deduplicate the incoming rows.

    Most rows in a batch fall in the last hour or two, but a few late rows span many more hours.
    Their IDs are broadcast so that those ledger hours are scanned without a shuffle.
    """
    hourly_counts = sorted(
        incoming_df.groupBy("hour").count().collect(), key=lambda row: row["count"]
    )
    running_totals = accumulate(row["count"] for row in hourly_counts)
    cutoff = sum(total <= BROADCAST_LIMIT_IDS for total in running_totals)
    sparse_hours = [row.hour for row in hourly_counts[:cutoff]]
    dense_hours = [row.hour for row in hourly_counts[cutoff:]]
    broadcast_ids = F.broadcast(
        incoming_df.filter(F.col("hour").isin(sparse_hours)).select(ids)
    )
    return ledger.during(dense_hours).unionByName(
        ledger.during(sparse_hours).join(broadcast_ids, ids, "left_semi")
    )
