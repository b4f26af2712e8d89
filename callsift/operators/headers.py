"""Merge a request's header entries into one value list per name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.secrets import MASK
from callsift.functions.text import ascii_lower
from callsift.operators.columns import with_pushdown_barrier, with_steps

CREDENTIAL_HEADERS = ("authorization", "cookie", "x-api-key")


def merge_headers(
    requests: DataFrame, masked_names: Sequence[str] = CREDENTIAL_HEADERS
) -> DataFrame:
    """Add ``merged_headers``: one (``header_name``, ``header_values``) entry per lowercase name.

    Values keep their original order, nulls become empty strings, and non-empty values of headers
    in ``masked_names`` are masked. Entries with a null name are dropped. Entries are sorted and
    sliced at each name change to avoid quadratic time on requests with many headers.
    """
    entries = F.col("_entries")
    group_starts = F.col("_starts")

    def to_sortable_entry(entry: Column, position: Column) -> Column:
        return F.struct(
            ascii_lower(entry["name"]).alias("name"),
            position.alias("position"),
            F.coalesce(entry["value"], F.lit("")).alias("value"),
        )

    def mark_group_start(entry: Column, index: Column) -> Column:
        # Null names sort first and equal the null returned for index -1, so never start a group.
        return F.when(
            ~entry["name"].eqNullSafe(F.get(entries, index - 1)["name"]), index
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(entries))
        name = F.get(entries, start)["name"]
        values = F.slice(entries, start + 1, end - start)["value"]
        masked_values = F.transform(
            values, lambda value: F.when(value == "", "").otherwise(MASK)
        )
        return F.struct(
            name.alias("header_name"),
            F.when(name.isin(*masked_names), masked_values)
            .otherwise(values)
            .alias("header_values"),
        )

    steps = [
        {"_entries": F.sort_array(F.transform("headers", to_sortable_entry))},
        {"_starts": F.array_compact(F.transform(entries, mark_group_start))},
        {
            "merged_headers": with_pushdown_barrier(
                F.transform(group_starts, merge_group)
            )
        },
    ]
    return with_steps(requests, steps)
