"""Parse, redact and search instance log lines. Duplicate lines are counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import secrets
from callsift.functions.text import ascii_lower
from callsift.functions.times import time_literal
from callsift.operators import crashes
from callsift.operators.copies import deduplicate_log_lines
from callsift.operators.log_lines import (
    parse_access_entries,
    with_access_entry,
    with_record,
)
from callsift.operators.lookup import broadcast_if_small
from callsift.sources.scratch import checkpointed, new_scratch_path, temporary_folder
from callsift.sources.tables import load, run_concurrently, write_table

LINE_KEY = ["instance_id", "line_no"]
_SOURCE_COLUMNS = [*LINE_KEY, "ts", "function_name"]
_RECORD_COLUMNS = ["level", "message", "client_error", "error_detail"]
_SUMMARY_COLUMNS = ["level", "client_error", "error_detail"]
_ACCESS_COLUMNS = [
    "method",
    "path",
    "peer_ip",
    "status_code",
    "response_bytes",
    "duration_ns",
]


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access log lines into typed rows, with durations exact to the nanosecond."""
    return parse_access_entries(load(spark, data_dir, "log_lines")).distinct()


def parse_and_redact_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into flat, redacted columns, keeping ``line`` only for unparsed rows.

    ``kind`` is ``access``, ``record``, ``config`` or ``other``. ``outline_masked`` flags records
    in which a token was masked in the level or error fields.
    """
    kind = (
        F.when(F.col("access").isNotNull(), "access")
        .when(F.col("level").isNotNull(), "record")
        .when(F.col("line").startswith(secrets.CONFIG_PREFIX), "config")
        .otherwise("other")
    )
    unparsed_line = F.when(~F.col("kind").isin("access", "record"), F.col("line"))
    summary = F.concat_ws(" ", *_SUMMARY_COLUMNS)
    cols_to_mask = ("method", "path", "peer_ip", *_SUMMARY_COLUMNS)
    return (
        with_record(with_access_entry(lines))
        .withColumns(
            {"kind": kind, "outline_masked": secrets.mask_tokens(summary) != summary}
        )
        .select("*", "access.*")
        .drop("access")
        .withColumns({name: secrets.mask_tokens(F.col(name)) for name in cols_to_mask})
        .withColumn("message", secrets.redact(F.col("message")))
        .withColumn("line", secrets.redact(unparsed_line))
    )


def classify_lines(lines: DataFrame, crash_reports: DataFrame) -> DataFrame:
    """Classify each distinct line, labelling unparsed lines in ``crash_reports`` as ``crash``.

    Lines go through ``parse_and_redact_lines`` before they are shuffled.
    """
    is_crash_line = F.col("report_line_no").isNotNull() & F.col("kind").isin(
        "config", "other"
    )
    return (
        parse_and_redact_lines(lines)
        .repartition(*LINE_KEY)
        .distinct()
        .join(crashes.expand_report_lines(crash_reports), LINE_KEY, "left")
        .withColumn("kind", F.when(is_crash_line, "crash").otherwise(F.col("kind")))
    )


def split_logs(lines: DataFrame, output: str) -> DataFrame:
    """Split mixed log lines into typed tables under ``output`` and return the ``line_kinds`` table.

    The other tables are ``access``, ``records``, ``crashes`` (one row per report), ``crash_lines``
    (report text) and ``unrecognised`` (startup and all remaining lines). No password or token is
    written to a table or shuffle file. A rerun overwrites the tables.
    """
    spark, kind = lines.sparkSession, F.col("kind")
    crash_reports = (
        lines.withColumn("line", secrets.redact(F.col("line")))
        .transform(crashes.assemble_crash_reports)
        .withColumn("cause", secrets.redact(F.col("cause")))
    )
    classified = classify_lines(lines, write_table(crash_reports, f"{output}/crashes"))

    # Classify once and stage partitioned by kind, so each table only copies its own partitions.
    with temporary_folder(spark, "split") as staging_dir:
        staged_lines = write_table(
            classified, f"{staging_dir}/lines", split_by=["kind"]
        )

        def write_log_table(
            name: str, columns: Sequence[str], *kinds: str
        ) -> DataFrame:
            df = staged_lines.filter(kind.isin(*kinds)) if kinds else staged_lines
            return write_table(
                df.select(*_SOURCE_COLUMNS, *columns), f"{output}/{name}"
            )

        return run_concurrently(
            spark,
            lambda: write_log_table(
                "line_kinds", ["kind", *_SUMMARY_COLUMNS, "outline_masked"]
            ),
            lambda: write_log_table("access", _ACCESS_COLUMNS, "access"),
            lambda: write_log_table("records", _RECORD_COLUMNS, "record"),
            lambda: write_log_table("crash_lines", ["report_line_no", "line"], "crash"),
            lambda: write_log_table(
                "unrecognised", ["kind", "line"], "config", "other"
            ),
        )[0]


def split_instance_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed log tables and return each line's kind, plus the error fields of records.

    The returned fields are unredacted: the few records with a masked token in those fields are
    re-read from the source.
    """
    lines = load(spark, data_dir, "log_lines")
    line_kinds = split_logs(lines, output or new_scratch_path(spark, "logs"))
    result = line_kinds.filter(~F.col("outline_masked")).drop("outline_masked")
    masked_keys = line_kinds.filter("outline_masked").select(*LINE_KEY, "kind")
    if masked_keys.isEmpty():
        return result
    unredacted_records = with_record(
        lines.join(broadcast_if_small(masked_keys), LINE_KEY)
    )
    return result.union(unredacted_records.select(result.columns).distinct())


def redact_log_secrets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the logs with cache passwords and tokens redacted, and count the redactions.

    Lines are redacted before deduplication, so no secret is written to a shuffle file either.
    """
    line = F.col("line")
    redacted_lines = deduplicate_log_lines(
        load(spark, data_dir, "log_lines"),
        "ts",
        "function_name",
        secrets.redact(line).alias("clean_line"),
        secrets.password_count(line).alias("passwords"),
        secrets.token_count(line).alias("tokens"),
    )
    path = f"{output or new_scratch_path(spark, 'redacted')}/clean_lines"
    return write_table(redacted_lines, path).drop("ts", "function_name")


def search_logs(
    spark: SparkSession,
    data_dir: str,
    text: str = "error",
    context: int = 2,
    function: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return lines containing ``text``, ignoring ASCII case, with ``context`` lines on each side.

    ``function``, ``since`` (inclusive) and ``until`` (exclusive) filter the matches only; context
    lines are selected by line number regardless of those filters. Secrets are redacted.

    The required line keys are computed first. A small key set is broadcast, which avoids shuffling
    the log table; otherwise the join key is per line, so a high-volume instance cannot cause skew.
    """
    if context < 0:
        raise ValueError("context cannot be negative")
    lines = load(spark, data_dir, "log_lines")
    line_no = F.col("line_no")
    is_hit = ascii_lower(F.col("line")).contains(ascii_lower(F.lit(text)))
    if function is not None:
        is_hit &= F.col("function_name") == function
    if since is not None:
        is_hit &= F.col("ts") >= time_literal(since)
    if until is not None:
        is_hit &= F.col("ts") < time_literal(until)

    line_keys = checkpointed(
        lines.filter(is_hit)
        .withColumn("offset", F.explode(F.sequence(F.lit(-context), F.lit(context))))
        .select("instance_id", F.try_add(line_no, "offset").alias("line_no"))
        .distinct()
    )
    selected_lines = lines.join(broadcast_if_small(line_keys), LINE_KEY, "left_semi")
    return deduplicate_log_lines(
        selected_lines,
        "ts",
        "function_name",
        is_hit.eqNullSafe(True).alias("is_hit"),
        secrets.redact(F.col("line")).alias("clean_line"),
    )
