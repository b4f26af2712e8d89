"""Helpers for two-phase aggregation: compute partial aggregates, then merge them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def partial_aggregates(specs: Mapping[str, AggregateSpec]) -> list[Column]:
    """Build partial aggregates over the input rows, each aliased to its name."""
    return [agg_func(column).alias(name) for name, (agg_func, column) in specs.items()]


def merge_aggregates(specs: Mapping[str, AggregateSpec]) -> list[Column]:
    """Build expressions that merge partial aggregates."""
    return [agg_func(F.col(name)).alias(name) for name, (agg_func, _) in specs.items()]


def window_aggregates(
    specs: Mapping[str, AggregateSpec], window: WindowSpec
) -> dict[str, Column]:
    """Build ``withColumns`` expressions that merge partial aggregates over a window."""
    return {
        name: agg_func(F.col(name)).over(window)
        for name, (agg_func, _) in specs.items()
    }
