"""Archive maintenance: roll up expired responses into daily totals and erase data on request."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.json_values import JsonField
from callsift.functions.text import byte_length, string_array
from callsift.functions.times import day_of, time_literal
from callsift.operators.bearer import claim, validate_bearer
from callsift.operators.bodies import decode_bodies
from callsift.operators.lookup import skew_aware_join, split_by_bloom_filter
from callsift.operators.router import process_requests
from callsift.sources import schemas
from callsift.sources.files import Folder
from callsift.sources.merged_table import (
    PartitionedTable,
    would_create_small_files,
    collect_partition_values,
)
from callsift.sources.scratch import new_scratch_path, scratch_tables
from callsift.sources.tables import split_by_time, load, run_concurrently

# A day partition is compacted when its file count exceeds 1 + size // TARGET_FILE_BYTES.
TARGET_FILE_BYTES = 16 * 2**20

# Daily totals share a partition with their responses, so a single merge updates both. A totals row
# has a null ID, and ``expired`` holds the number of responses it aggregates.
_RESPONSES_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, function_name string, outcome string, status_code int, "
    "content_type string, response_body string, route_id string, auth_error string, "
    "expired bigint, response_bytes bigint"
)
_DAILY_TOTALS_KEY = "day", "function_name", "outcome"
# Schema and ID column of each archive table, in erasure order.
_ARCHIVE_TABLES = {
    "responses": (_RESPONSES_SCHEMA, "request_id"),
    "requests": (schemas.REQUESTS, "request_id"),
    "invocations": (schemas.INVOCATIONS, "invocation_id"),
}


def get_archive_table(spark: SparkSession, archive: str, name: str) -> PartitionedTable:
    """Return an archive's day-partitioned ``responses``, ``requests`` or ``invocations`` table."""
    return PartitionedTable(
        spark, f"{archive}/{name}", f"{_ARCHIVE_TABLES[name][0]}, day date", "day"
    )


def archive_calls(calls: DataFrame, archive: str, name: str) -> None:
    """Append recorded ``requests`` or ``invocations`` to an archive."""
    _append_to_archive(
        calls, archive, name, would_create_small_files(calls, _partition_day())
    )


def archive_responses(requests: DataFrame, archive: str) -> None:
    """Append the router's response for each request to an archive."""
    response_bytes = byte_length(F.col("response_body")).cast("long")
    measures = {"expired": F.lit(None).cast("long"), "response_bytes": response_bytes}
    responses = process_requests(requests).withColumns(measures)
    # Responses are partitioned like their requests, so check those to avoid running the router.
    _append_to_archive(
        responses,
        archive,
        "responses",
        would_create_small_files(requests, _partition_day()),
    )


def read_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return ``expired`` and ``kept`` response counts and bytes by day, function and outcome."""
    return (
        get_archive_table(spark, archive, "responses")
        .read()
        .groupBy(*_DAILY_TOTALS_KEY)
        .agg(
            F.zeroifnull(F.sum("expired")).alias("expired"),
            F.count("request_id").alias("kept"),
            F.sum("response_bytes").alias("response_bytes"),
        )
    )


def expire_responses(spark: SparkSession, archive: str, cutoff: datetime) -> None:
    """Replace archived responses older than ``cutoff`` with totals, and compact small files.

    Only affected partitions are rewritten. A run can safely be interrupted or repeated.
    """
    table = get_archive_table(spark, archive, "responses")
    is_expired = F.col("ts") < time_literal(cutoff)

    def find_affected_partitions(df: DataFrame) -> set:
        fragmented_days = (
            day
            for day, (n, size) in table.files().items()
            if n > 1 + size // TARGET_FILE_BYTES
        )
        expired = df.filter(is_expired & (F.col("day") <= day_of(time_literal(cutoff))))
        return collect_partition_values(expired, "day") | set(
            map(date.fromisoformat, fragmented_days)
        )

    def roll_up_expired(df: DataFrame) -> DataFrame:
        totals = (
            df.filter(is_expired | F.col("expired").isNotNull())
            .groupBy(*_DAILY_TOTALS_KEY)
            .agg(
                F.sum(F.coalesce("expired", F.lit(1))).alias("expired"),
                F.sum("response_bytes").alias("response_bytes"),
            )
        )
        return df.filter(~is_expired).unionByName(totals, allowMissingColumns=True)

    table.merge(find_affected_partitions, roll_up_expired)


def expire_stored_responses(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, ...] = (
        *[datetime(2025, 3, 6)] * 2,
        datetime(2025, 3, 10),
    ),
) -> DataFrame:
    """Archive responses in batches, running expiry after each, and return the daily totals."""
    archive = new_scratch_path(spark, "archive")
    batches = split_by_time(
        load(spark, data_dir, "requests"), "stored_at", len(cutoffs)
    )
    for requests, cutoff in zip(batches, cutoffs):
        archive_responses(requests, archive)
        expire_responses(spark, archive, cutoff)
    return read_daily_totals(spark, archive)


def erase(subjects: DataFrame, archive: str, ticket: str) -> dict[str, int]:
    """Delete the calls of each ``subject`` from an archive and return deleted row counts by table.

    A request and its response are deleted if the token's ``sub`` claim matches a subject. An
    invocation is deleted if its ``user_id`` matches, or if its body contains a subject in double
    quotes, even when the body cannot be decoded.

    The counts are also written to ``receipts/<ticket>.json``, where ``done`` is set on completion.
    Use a new ticket for each subject list, and reuse it to resume an interrupted run. Untracked
    files left in a table's directory by another writer may contain the same rows, so the run fails
    with their paths and is not marked ``done`` until their owner has deleted them.
    """
    spark = subjects.sparkSession
    receipts = Folder(subjects.sparkSession, f"{archive}/receipts")
    tables = {name: get_archive_table(spark, archive, name) for name in _ARCHIVE_TABLES}
    subjects = subjects.select("subject").dropna().distinct()
    with scratch_tables(spark, "erasure") as materialize:
        requests = materialize(
            _find_subject_requests(tables["requests"].read(), subjects)
        )
        invocations = materialize(
            _find_subject_invocations(tables["invocations"].read(), subjects)
        )
        delete_keys = {
            "responses": requests,
            "requests": requests,
            "invocations": invocations,
        }

        def join_delete_keys(name: str, df: DataFrame, how: str) -> DataFrame:
            # Force a sort-merge join: the IDs look small enough on disk to broadcast, but are many
            # times larger in memory.
            return df.join(
                delete_keys[name].drop("day").hint("merge"),
                _ARCHIVE_TABLES[name][1],
                how,
            )

        def apply_deletes(name: str, df: DataFrame) -> DataFrame:
            candidates, unmatched = split_by_bloom_filter(
                df, delete_keys[name], _ARCHIVE_TABLES[name][1]
            )
            return unmatched.unionByName(
                join_delete_keys(name, candidates, "anti").hint("rebalance", "day")
            )

        receipt = receipts.read_note(f"{ticket}.json") or {
            "erased": {
                name: join_delete_keys(name, tables[name].read(), "semi").count()
                for name in tables
            }
        }
        receipts.write_note(f"{ticket}.json", {**receipt, "done": False})
        # Delete responses first, because only their requests link them to a subject.
        for name, table in tables.items():
            days = collect_partition_values(delete_keys[name], "day")
            table.merge(
                lambda _: days, lambda df: apply_deletes(name, df), rebalance=False
            )
    if untracked_files := [
        path for table in tables.values() for path in table.strays()
    ]:
        raise FileExistsError(f"erased rows may remain in {', '.join(untracked_files)}")
    receipts.write_note(f"{ticket}.json", {**receipt, "done": True})
    return receipt["erased"]


def erase_subjects(
    spark: SparkSession, data_dir: str, subjects: tuple[str, ...] = ("svc-nightly",)
) -> DataFrame:
    """Archive all calls, erase ``subjects``, and return the remaining calls with row counts."""
    archive = new_scratch_path(spark, "archive")
    requests = load(spark, data_dir, "requests")
    invocations = load(spark, data_dir, "invocations")
    run_concurrently(
        spark,
        lambda: archive_calls(requests, archive, "requests"),
        lambda: archive_calls(invocations, archive, "invocations"),
        lambda: archive_responses(requests, archive),
    )
    erase(
        spark.range(1).select(F.explode(string_array(subjects)).alias("subject")),
        archive,
        "1",
    )

    def read_remaining(name: str) -> DataFrame:
        columns = (
            F.lit(name).alias("source_table"),
            F.col(_ARCHIVE_TABLES[name][1]).alias("call_id"),
            "ts",
        )
        return get_archive_table(spark, archive, name).read().select(*columns)

    remaining = (
        read_remaining("requests")
        .union(read_remaining("invocations"))
        .union(read_remaining("responses"))
    )
    return remaining.groupBy(*remaining.columns).agg(F.count("*").alias("copies"))


def _partition_day() -> Column:
    return day_of(F.col("ts"))


def _append_to_archive(df: DataFrame, archive: str, name: str, rebalance: bool) -> None:
    table = get_archive_table(df.sparkSession, archive, name)
    table.append(df.withColumn("day", _partition_day()), rebalance)


def _find_subject_requests(requests: DataFrame, subjects: DataFrame) -> DataFrame:
    claims = validate_bearer(requests).select(
        "request_id", "day", claim("sub").alias("subject")
    )
    return (
        skew_aware_join(claims, subjects, "subject", ["request_id"])
        .drop("subject")
        .distinct()
    )


def _find_subject_invocations(invocations: DataFrame, subjects: DataFrame) -> DataFrame:
    """Find invocations that have a subject as their ``user_id`` or quoted in their body.

    Bodies are split on double quotes and the segments used as join keys, so this scales to any
    number of subjects.
    """

    def decode_latin1(value: Column) -> Column:
        return F.decode(value.cast("binary"), "ISO-8859-1")

    body = F.col("body")
    segments = F.col("pieces")
    subject = F.col("subject")
    calls = decode_bodies(invocations, {"user_id": JsonField("data.user_id")}).select(
        "invocation_id", "day", decode_latin1(body).alias("body"), "user_id"
    )
    quoted = F.slice(segments, 2, F.greatest(F.size(segments) - 2, F.lit(0)))
    join_keys = F.array_distinct(
        F.array_append(quoted, decode_latin1(F.col("user_id")))
    )
    exploded = calls.withColumn("pieces", F.split(body, '"')).select(
        "invocation_id", "day", F.explode(join_keys).alias("name")
    )
    targets = subjects.select(decode_latin1(subject).alias("subject"))
    matches = skew_aware_join(
        exploded, targets.toDF("name"), "name", ["invocation_id"]
    ).drop("name")

    # A subject containing a quote spans segments: join on its first segment, then search the body.
    targets_with_quotes = targets.filter(subject.contains('"'))
    if not targets_with_quotes.isEmpty():
        prefixes = targets_with_quotes.withColumn(
            "name", F.substring_index(subject, '"', 1)
        )
        candidates = skew_aware_join(exploded, prefixes, "name", ["invocation_id"])
        matches = matches.unionByName(
            calls.join(
                candidates.select("invocation_id", subject).distinct(), "invocation_id"
            )
            .filter(body.contains(F.concat(F.lit('"'), subject, F.lit('"'))))
            .select("invocation_id", "day")
        )
    return matches.distinct()
