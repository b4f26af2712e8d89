"""Parse raw JSON Lines captures into typed requests and generate their responses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.functions.text import byte_length
from callsift.functions.times import time_literal
from callsift.operators.router import process_requests
from callsift.plans.answers.requests import RESPONSE_COLUMNS
from callsift.sources import captures, schemas
from callsift.sources.files import RETENTION
from callsift.sources.folded_table import MergeOnReadTable
from callsift.sources.responses import write_responses
from callsift.sources.scratch import new_scratch_path, temporary_folder
from callsift.sources.tables import load, run_concurrently, write_table

INVALID_LINES_SCHEMA = "reason string, lines bigint"

_RECORDINGS_SCHEMA = (
    "request_id bigint, in_requests boolean, rank bigint, response struct<ts:timestamp_ntz,"
    "function_name:string,body_bytes:int,outcome:string,status_code:int>"
)


def ingest_lines(
    lines: DataFrame, output: str, stored_at: datetime | None = None
) -> DataFrame:
    """Ingest capture lines and return each line's ``verdict`` with a summary of its request.

    Writes three tables under ``output``, overwriting them on a rerun:

    - ``requests.parquet``: the latest valid recording of each request, so that other jobs can use
      ``output`` as their data directory.
    - ``quarantine``: the locations of invalid lines. Their text is omitted as it may hold tokens.
    - ``verdicts``: the returned rows.

    Capture lines have no storage timestamp, so ``stored_at`` supplies it. It defaults to each
    request's event time.
    """
    spark = lines.sparkSession
    is_valid = captures.is_valid()
    with temporary_folder(spark, "ingest") as temp_dir:
        parsed = write_table(captures.parse_capture_lines(lines), f"{temp_dir}/checked")
        classified = captures.with_verdict(parsed)
        requests = (
            classified.filter(F.col("verdict") == "loaded")
            .withColumn(
                "stored_at",
                F.col("ts") if stored_at is None else time_literal(stored_at),
            )
            .select(*StructType.fromDDL(schemas.REQUESTS).names)
        )
        invalid = parsed.filter(~is_valid).selectExpr(
            "file_name", "line_id", "fault AS verdict"
        )
        verdicts = classified.select(
            *("line_id", "verdict", "request_id", "ts", "method", "path"),
            F.when(is_valid, F.zeroifnull(F.array_size("headers"))).alias(
                "header_count"
            ),
            F.when(is_valid, byte_length(F.col("body"))).alias("body_bytes"),
        )
        *_, stored_verdicts = run_concurrently(
            spark,
            lambda: write_table(requests, f"{output}/requests.parquet"),
            lambda: write_table(invalid, f"{output}/quarantine"),
            lambda: write_table(verdicts, f"{output}/verdicts"),
        )
    return stored_verdicts


def ingest_capture_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ``capture_lines`` table and return one row per line with its verdict."""
    lines = load(spark, data_dir, "capture_lines")
    return ingest_lines(lines, output or new_scratch_path(spark, "ingested"))


def answer_capture_files(
    spark: SparkSession, source: str, output: str, output_format: str = "json"
) -> DataFrame:
    """Process every valid line in the ``source`` directory and return the stored responses.

    Writes ``responses`` (partitioned by status code) and ``invalid_lines`` (rejected line counts
    by reason) under ``output``. A rerun overwrites both. The lines are parsed only once.
    """
    faults = Observation()
    parsed = captures.parse_capture_lines(captures.read_lines(spark, source)).observe(
        faults,
        *[F.count_if(F.col("fault") == name).alias(name) for name in captures.FAULTS],
    )
    processed = process_requests(parsed.filter(captures.is_valid()))
    responses = write_responses(processed, f"{output}/responses", output_format)

    counts = [
        F.struct(F.lit(name), F.lit(n).cast("bigint")) for name, n in faults.get.items()
    ]
    report = spark.range(1, numPartitions=1).select(F.inline(F.array(*counts)))
    write_table(
        report.toDF("reason", "lines"), f"{output}/invalid_lines", output_format
    )
    return responses


def capture_files_to_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ``capture_lines`` table to text files and process them as JSON Lines."""
    with temporary_folder(spark, "capture-files") as temp_dir:
        lines = load(spark, data_dir, "capture_lines").select("line").dropna()
        lines.write.mode("append").text(temp_dir)
        responses = answer_capture_files(
            spark, temp_dir, output or new_scratch_path(spark, "responses")
        )
    return responses.select(*RESPONSE_COLUMNS)


def read_latest_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per request from the table at ``path``, with its ``merge_action``.

    The action is ``kept`` if only ``insert_missing_responses`` wrote the request, ``inserted`` if
    only ``upsert_recordings`` did, and ``replaced`` if both did.
    """
    action = F.when(F.col("rank") < 0, "kept").when(F.col("in_requests"), "replaced")
    return (
        _recordings_table(spark, path)
        .read()
        .select(
            "request_id",
            action.otherwise("inserted").alias("merge_action"),
            "response.*",
        )
    )


def insert_missing_responses(
    requests: DataFrame, path: str, retention: timedelta = RETENTION
) -> None:
    """Insert a response for each distinct request that has none in the table at ``path``."""
    table = _recordings_table(requests.sparkSession, path)
    table.append(
        _with_merge_rank(
            _build_response_records(requests).distinct(), -table.version - 1
        ),
        retention=retention,
    )


def upsert_recordings(
    lines: DataFrame, path: str, retention: timedelta = RETENTION
) -> None:
    """Upsert the response to each request's latest valid capture line into the table at ``path``.

    Any earlier response is replaced in full. The upsert is idempotent and appends one row per input
    request without reading the table. In-progress reads remain valid for ``retention``.
    """
    valid_lines = captures.parse_capture_lines(lines).filter(captures.is_valid())
    latest = F.max_by("response", "line_id").alias("response")
    table = _recordings_table(lines.sparkSession, path)
    responses = (
        _build_response_records(valid_lines, "line_id")
        .groupBy("request_id")
        .agg(latest)
    )
    table.append(_with_merge_rank(responses, table.version + 1), retention=retention)


def upsert_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one stored response per request after upserting late and duplicate recordings."""
    path = f"{output or new_scratch_path(spark, 'upsert')}/latest_responses"
    insert_missing_responses(load(spark, data_dir, "requests"), path)
    upsert_recordings(load(spark, data_dir, "capture_lines"), path)
    return read_latest_responses(spark, path)


def _recordings_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    def merge_by_rank(df: DataFrame) -> DataFrame:
        return df.groupBy("request_id").agg(
            F.bool_or("in_requests").alias("in_requests"),
            F.max("rank").alias("rank"),
            F.max_by("response", "rank").alias("response"),
        )

    return MergeOnReadTable(spark, path, _RECORDINGS_SCHEMA, merge_by_rank)


def _with_merge_rank(responses: DataFrame, rank: int) -> DataFrame:
    """Add merge precedence: the latest upsert ranks highest, or else the earliest insert."""
    return responses.withColumns(
        {"in_requests": F.lit(rank < 0), "rank": F.lit(rank).cast("long")}
    )


def _build_response_records(requests: DataFrame, *extra_cols: str) -> DataFrame:
    body_bytes = byte_length(F.col("body")).alias("body_bytes")
    response = F.struct("ts", "function_name", body_bytes, "outcome", "status_code")
    return process_requests(requests).select(
        *extra_cols, "request_id", response.alias("response")
    )
