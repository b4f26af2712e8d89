"""Reassemble multi-line crash reports from unordered log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.text import null_if_empty
from callsift.functions.times import floor_to
from callsift.operators.copies import deduplicate_log_lines
from callsift.operators.handler_calls import FAILURE_PREFIX
from callsift.operators.log_lines import TIMESTAMP_PATTERN, trimmed_line

USER_CODE_FOLDER = "/app/handlers/"
BLOCK_LINES = 2**16

_CRASH_HEADER_PATTERN = rf"(?s)\A{TIMESTAMP_PATTERN}\.[0-9]{{6}} {FAILURE_PREFIX}(.+)\z"


def crash_cause() -> Column:
    """Extract the cause from a crash report header, or return null for any other ``line``."""
    cause = null_if_empty(F.regexp_extract(trimmed_line(), _CRASH_HEADER_PATTERN, 1))
    return F.when(F.col("line").contains(FAILURE_PREFIX), cause)


def assemble_crash_reports(
    lines: DataFrame, user_code: str = USER_CODE_FOLDER, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row per report with its header's IDs, ``ts``, ``function_name`` and ``cause``.

    A report ends at a line that is missing, null, empty or another report's header. ``line_count``
    is its number of lines, ``site`` is its first stack frame location under ``user_code``, and
    ``complete`` is true if it ended at an empty line.

    Consecutive lines are first merged into runs within blocks of ``block_lines``. Only runs at a
    block boundary are then merged across blocks, which distributes a high-volume instance over
    many tasks without limiting report length.
    """
    text = trimmed_line()
    line_no = F.col("line_no")
    cause = F.col("cause")
    frame_location = F.substring_index(F.substr(text, F.lit(2)), " ", 1)
    single_line_runs = deduplicate_log_lines(
        lines.filter(F.col("line").isNotNull()).withColumn("cause", crash_cause()),
        F.when(cause.isNotNull(), F.struct("ts", "function_name", cause)).alias("head"),
        F.when(text.startswith("\t" + user_code), frame_location).alias("site"),
        (text == "").alias("complete"),
    ).withColumns(
        {"last_no": line_no, "line_count": (~F.col("complete")).cast("bigint")}
    )

    block_start = floor_to(line_no, block_lines)
    has_header = F.col("head").isNotNull()
    starts_block = line_no == block_start
    at_boundary = starts_block | (F.col("last_no") == block_start + (block_lines - 1))
    block_runs = _merge_adjacent_runs(single_line_runs, block_start).filter(
        has_header | starts_block
    )
    return (
        _merge_adjacent_runs(block_runs, F.when(~at_boundary, block_start))
        .filter(has_header)
        .select("instance_id", "line_no", "head.*", "line_count", "site", "complete")
    )


def _merge_adjacent_runs(runs: DataFrame, scope: Column) -> DataFrame:
    """Merge each headerless run into an incomplete run just before it, per instance and scope."""
    line_no = F.col("line_no")
    window = Window.partitionBy("instance_id", "_scope").orderBy(line_no)
    is_continuation = (
        F.col("head").isNull()
        & (F.lag("last_no").over(window) + 1 == line_no)
        & ~F.lag("complete").over(window)
    )
    return (
        runs.withColumn("_scope", scope)
        .withColumn("_opened_at", F.when(is_continuation, None).otherwise(line_no))
        .withColumn("_run", F.max("_opened_at").over(window))
        .groupBy("instance_id", "_scope", "_run")
        .agg(
            F.max("head").alias("head"),
            F.min_by("site", F.when(F.col("site").isNotNull(), line_no)).alias("site"),
            F.bool_or("complete").alias("complete"),
            F.max("last_no").alias("last_no"),
            F.sum("line_count").alias("line_count"),
        )
        .withColumnRenamed("_run", "line_no")
        .drop("_scope")
    )


def expand_report_lines(
    reports: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Explode reports into one (``instance_id``, ``report_line_no``, ``line_no``) row per line."""
    first, start = F.col("line_no"), F.col("_start")
    last = first + (F.col("line_count") - 1)
    line_nos = F.sequence(start, start + F.least(last - start, F.lit(block_lines - 1)))
    block_starts = F.sequence(first, last, F.lit(block_lines).cast("bigint"))
    return (
        reports.withColumn("_start", F.explode(block_starts))
        .repartition("instance_id", start)
        .select(
            "instance_id",
            first.alias("report_line_no"),
            F.explode(line_nos).alias("line_no"),
        )
    )
