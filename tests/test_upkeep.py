"""Test data expiration and erasure, including interrupted runs. Users and tokens are synthetic."""

import json
import shutil
import time
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsift.operators import lookup
from callsift.plans.answers import upkeep
from callsift.sources.merged_table import PartitionedTable
from tests import builders as b
from tests.test_storage import stopping

SECONDS_PER_DAY = 86400


def read_ids_from_files(directory, column):
    tables = (
        pq.ParquetFile(file).read([column]) for file in directory.rglob("*.parquet")
    )
    return sorted(
        call_id for table in tables for call_id in table[column].drop_null().to_pylist()
    )


def test_expired_responses_are_aggregated_exactly_once_and_deleted(
    spark, frame, tmp_path
):
    archive_dir, cutoff = str(tmp_path), b.at(10)

    def collect_totals():
        totals_df = upkeep.read_daily_totals(spark, archive_dir)
        return b.collect_sorted(totals_df, "day", "expired", "kept", "response_bytes")

    for batch in [(1, -SECONDS_PER_DAY), (2, 9), (4, SECONDS_PER_DAY)], [
        (1, -SECONDS_PER_DAY),
        (3, 10),
        (5, SECONDS_PER_DAY),
    ]:
        rows = [b.request(request_id, b.at(second)) for request_id, second in batch]
        upkeep.archive_responses(frame("requests", rows), archive_dir)
    with stopping(PartitionedTable, "_publish"):
        upkeep.expire_responses(spark, archive_dir, cutoff)
    assert collect_totals() == [(2, 0, 58), (1, 1, 58), (0, 2, 58)]

    upkeep.archive_responses(frame("requests", [b.request(6, b.at(-1))]), archive_dir)
    upkeep.expire_responses(spark, archive_dir, cutoff)
    files = set(tmp_path.rglob("*.parquet"))
    upkeep.expire_responses(spark, archive_dir, cutoff)
    assert collect_totals() == [(3, 0, 87), (1, 1, 58), (0, 2, 58)]
    assert len(files) == 3 and files == set(tmp_path.rglob("*.parquet"))
    assert read_ids_from_files(tmp_path, "request_id") == [3, 4, 5]


@pytest.mark.parametrize("limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_erasure_deletes_exactly_the_listed_subjects(
    spark, frame, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    claims = ["ann", "Ann", "ann ", None, "zoë"]
    requests = [
        b.request(
            n,
            b.at(n // 2 * SECONDS_PER_DAY),
            path="/any",
            authorization=b.bearer({"sub": sub}),
        )
        for n, sub in enumerate(claims)
    ]
    bodies = [
        rb'{"data":{"user_id":"a\u006en"}}',
        b'\xff{x"ann"',
        '["zoë"]'.encode(),
        b'x"a"b"y',
    ]
    bodies += [b'"anna" ann "ann', b'"a"c"', None]
    invocations = [b.invocation(n, body) for n, body in enumerate(bodies)]
    invocations.append(b.invocation(9, b'"ann"', body_read_error=""))
    archive_dir = str(tmp_path)
    upkeep.archive_calls(frame("requests", requests * 2), archive_dir, "requests")
    upkeep.archive_responses(frame("requests", requests * 2), archive_dir)
    upkeep.archive_calls(frame("invocations", invocations), archive_dir, "invocations")
    unaffected_files = set((tmp_path / "requests" / "day=2025-03-10").iterdir())

    subjects_df = spark.createDataFrame(
        [("ann",), ("zoë",), ('a"b',), (None,)], "subject string"
    )
    with stopping(PartitionedTable, "_publish"):
        upkeep.erase(subjects_df, archive_dir, "T1")
    upkeep.erase(subjects_df, archive_dir, "T1")

    assert json.loads((tmp_path / "receipts" / "T1.json").read_text()) == {
        "erased": {"responses": 4, "requests": 4, "invocations": 5},
        "done": True,
    }
    for name in "requests", "responses":
        assert read_ids_from_files(tmp_path / name, "request_id") == [1, 1, 2, 2, 3, 3]
    assert read_ids_from_files(tmp_path / "invocations", "invocation_id") == [4, 5, 6]
    assert set((tmp_path / "requests" / "day=2025-03-10").iterdir()) == unaffected_files
    assert set(upkeep.erase(subjects_df, archive_dir, "T2").values()) == {0}


def generate_invocations(spark, count):
    """Generate one day of invocations in two partitions: every tenth for bob, the rest for ann."""
    return spark.range(0, count, 1, 2).selectExpr(
        "id * 1000003 - 5000000 AS invocation_id",
        "TIMESTAMP_NTZ '2025-03-09' AS ts",
        "TIMESTAMP_NTZ '2025-03-09' AS stored_at",
        "'orders' AS function_name",
        "bigint(null) AS parent_id",
        """binary(if(id % 10 = 0, '["bob"]', '["ann"]')) AS body""",
        "string(null) AS body_read_error",
    )


def test_erasure_does_not_broadcast_ids_of_high_volume_user(
    spark, tmp_path, monkeypatch
):
    upkeep.archive_calls(
        generate_invocations(spark, 100_000), str(tmp_path), "invocations"
    )
    row_counts, original_broadcast = [], F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )

    assert erase_user(spark, tmp_path, "ann")["invocations"] == 90_000
    assert max(row_counts) <= 2**16
    retained_ids = [n * 1000003 - 5000000 for n in range(0, 100_000, 10)]
    assert read_ids_from_files(tmp_path, "invocation_id") == retained_ids


@pytest.mark.parametrize(("count", "shuffled"), [(100, True), (100_000, False)])
def test_archiving_shuffles_only_to_avoid_small_files(spark, tmp_path, count, shuffled):
    upkeep.archive_calls(
        generate_invocations(spark, count), str(tmp_path), "invocations"
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert rows_per_file == ([count] if shuffled else [count // 2] * 2)


def test_erasure_matches_only_quoted_subjects(spark, frame, tmp_path):
    bodies = [
        "".join(chars) for length in range(7) for chars in product('"ab', repeat=length)
    ]
    calls = [b.invocation(n, body.encode()) for n, body in enumerate(bodies)]
    calls.append(b.invocation(-1, rb'{"data":{"user_id":"b\"a"}}'))
    upkeep.archive_calls(frame("invocations", calls), str(tmp_path), "invocations")

    subjects = ["", "a", 'b"a', '"b']
    upkeep.erase(
        spark.createDataFrame(zip(subjects), "subject string"), str(tmp_path), "T1"
    )
    retained_ids = [
        n
        for n, body in enumerate(bodies)
        if not any(f'"{s}"' in body for s in subjects)
    ]
    assert read_ids_from_files(tmp_path, "invocation_id") == retained_ids


def snapshot_during_write(spark, monkeypatch, archive_dir, snapshot_dir, subdir):
    """Simulate a killed job by snapshotting the archive during the first write to `subdir`.

    An extra task in that write blocks the commit while it waits for the other tasks' files
    and copies the archive.
    """

    def wait_and_copy(batches):
        deadline = time.monotonic() + 60
        while not any(archive_dir.glob("**/_temporary/**/*.parquet")):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        time.sleep(0.5)
        shutil.copytree(archive_dir, snapshot_dir)
        yield from ()

    def write_with_snapshot(writer, path, **options):
        if path == str(archive_dir / subdir) and not snapshot_dir.exists():
            df = writer._df
            partition_cols = ["day"] * ("day" in writer._df.columns)
            blocking_df = spark.range(0, 1, 1, 1).mapInArrow(wait_and_copy, df.schema)
            writer = (
                df.union(blocking_df)
                .write.mode("overwrite")
                .partitionBy(*partition_cols)
            )
        original_write(writer, path, **options)

    original_write = type(spark.range(0).write).parquet
    monkeypatch.setattr(type(spark.range(0).write), "parquet", write_with_snapshot)


def create_user_requests(frame, *id_user_pairs):
    rows = [
        b.request(n, authorization=b.bearer({"sub": user})) for n, user in id_user_pairs
    ]
    return frame("requests", rows)


def erase_user(spark, archive_dir, user):
    return upkeep.erase(
        spark.sql("SELECT ? AS subject", [user]), str(archive_dir), user.upper()
    )


@pytest.mark.parametrize("during", ["archiving", "staging", "publishing"])
def test_erasure_purges_rows_after_mid_write_crash(
    spark, frame, tmp_path, monkeypatch, during
):
    archive_dir = tmp_path / "archive"
    snapshot_dir = tmp_path / "killed"
    requests_df = create_user_requests(frame, (1, "ann"), (2, "bob"), (3, "cy"))
    upkeep.archive_calls(requests_df, str(archive_dir), "requests")
    subdir = f"day={b.MIDNIGHT.date()}" if during == "publishing" else "_merge/rows"
    snapshot_during_write(
        spark, monkeypatch, archive_dir, snapshot_dir, f"requests/{subdir}"
    )
    if during == "archiving":
        upkeep.archive_calls(
            create_user_requests(frame, (4, "dee")), str(archive_dir), "requests"
        )
    else:
        erase_user(spark, archive_dir, "ann")
    assert any(snapshot_dir.glob("**/_temporary/**/*.parquet"))

    if during == "archiving":
        erase_user(spark, snapshot_dir, "dee")
        assert read_ids_from_files(snapshot_dir, "request_id") == [1, 2, 3]
    assert erase_user(spark, snapshot_dir, "ann")["requests"] == 1
    assert 1 not in read_ids_from_files(snapshot_dir, "request_id")
    erase_user(spark, snapshot_dir, "bob")
    assert read_ids_from_files(snapshot_dir, "request_id") == [3]


def test_erasure_is_incomplete_while_table_has_untracked_files(spark, frame, tmp_path):
    upkeep.archive_calls(
        create_user_requests(frame, (1, "ann"), (2, "bob")), str(tmp_path), "requests"
    )
    (partition_dir,), staging_dir = (tmp_path / "requests").glob(
        "day=*"
    ), tmp_path / "requests/.spark-staging-1"
    shutil.copytree(partition_dir, staging_dir / partition_dir.name)
    with pytest.raises(FileExistsError, match=staging_dir.name):
        erase_user(spark, tmp_path, "ann")
    assert not json.loads((tmp_path / "receipts/ANN.json").read_text())["done"]

    shutil.rmtree(staging_dir)
    assert erase_user(spark, tmp_path, "ann")["requests"] == 1
    assert json.loads((tmp_path / "receipts/ANN.json").read_text())["done"]
