"""Deduplicate rows that were delivered more than once.

Rows with the same id are exact duplicates, so a job can project the few narrow columns it needs
before calling ``distinct``. This keeps headers and bodies out of the shuffle, and each task shuffles
at most one copy of a row, however many duplicates it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per request, with ``request_id`` and ``columns``."""
    return requests.select("request_id", *columns).distinct()


def deduplicate_invocations(
    invocations: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per invocation, with ``invocation_id`` and ``columns``."""
    return invocations.select("invocation_id", *columns).distinct()


def deduplicate_log_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per log line, with ``instance_id``, ``line_no`` and ``columns``."""
    return lines.select("instance_id", "line_no", *columns).distinct()
