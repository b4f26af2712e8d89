"""Test recovery from interrupted table writes and handling of the shared scratch directory."""

import shutil
from contextlib import contextmanager
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from callsift.plans.answers.captures import ingest_capture_files
from callsift.sources import folded_table, scratch
from callsift.sources.files import Folder
from callsift.sources.folded_table import MergeOnReadTable
from callsift.sources.merged_table import PartitionedTable
from callsift.sources.tables import load
from tests.builders import to_multiset, request

SCHEMA = "key string, total bigint, part int"


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path), SCHEMA, "part")


def summed(rows):
    return rows.groupBy("key", "part").agg(F.sum("total").alias("total"))


@pytest.fixture
def add(spark, table):
    """Return a non-idempotent merge function that double-counts if it is replayed."""

    def merge(*rows):
        new_df = spark.createDataFrame(rows, SCHEMA)
        table.merge(
            lambda _: {row[2] for row in rows}, lambda df: summed(df.union(new_df))
        )

    return merge


@pytest.fixture
def folded(spark, tmp_path):
    return MergeOnReadTable(spark, str(tmp_path), SCHEMA, summed)


@pytest.fixture
def one(spark):
    return lambda key, total: spark.sql(
        f"SELECT '{key}' AS key, {total}L AS total, 1 AS part"
    )


@contextmanager
def stopping(owner, step):
    def interrupt(*args):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, interrupt)
        yield


def test_batch_append_is_idempotent_and_atomic(folded, one, tmp_path):
    assert folded.read().isEmpty()
    folded.append(one("a", 1), batch=0)
    folded.append(one("a", 1), batch=0)
    with stopping(Folder, "write_note"):
        folded.append(one("a", 10), batch=1)
    (tmp_path / "_commits" / "2").write_text('{"version": 2, "batch": 1, "par')
    assert to_multiset(folded.read()) == {("a", 1, 1): 1}
    folded.append(one("a", 10), batch=1)
    assert to_multiset(folded.read()) == {("a", 11, 1): 1}
    assert len(list(tmp_path.glob("part-*"))) == 2


def test_parts_are_compacted_and_directories_reused(folded, one, tmp_path, monkeypatch):
    monkeypatch.setattr(folded_table, "FAN_IN", 3)
    for num_appends in range(15):
        snapshot_df = folded.read()
        folded.append(one("a", 1))
        assert sum(row.total for row in snapshot_df.collect()) == num_appends
    assert to_multiset(folded.rows()) == {("a", 15, 1): 1}
    assert len(list(tmp_path.glob("part-*"))) <= 7
    assert len(list(tmp_path.glob("_commits/*"))) == folded_table.RETAINED_COMMITS


def test_snapshot_is_preserved_until_retention_expires(
    folded, one, tmp_path, monkeypatch
):
    clock = SimpleNamespace(time=lambda: 0)
    monkeypatch.setattr(folded_table, "time", clock)
    monkeypatch.setattr(folded_table, "FAN_IN", 3)
    folded.append(one("a", 5))
    snapshot_df = folded.read()
    for _ in range(11):
        folded.append(one("a", 1), retention=timedelta(hours=1))
    assert to_multiset(snapshot_df) == {("a", 5, 1): 1}

    part_dirs, clock.time = set(tmp_path.glob("part-*")), lambda: 3600
    for _ in range(6):
        folded.append(one("a", 1), retention=timedelta(hours=1))
    assert set(tmp_path.glob("part-*")) == part_dirs and to_multiset(folded.read()) == {
        ("a", 22, 1): 1
    }


def test_interrupted_append_is_atomic(spark, table, tmp_path):
    rows = [("a", 1, 1), ("b", 1, 2)]
    with stopping(Folder, "write_note"):
        table.append(spark.createDataFrame([("lost", 1, 1)], SCHEMA))
    assert table.read().isEmpty()
    with stopping(Folder, "move"):
        table.append(spark.createDataFrame(rows, SCHEMA))
    assert to_multiset(table.read()) == to_multiset(rows)
    table.append(spark.createDataFrame(rows[:1], SCHEMA))
    assert (
        to_multiset(table.read()) == to_multiset(rows + rows[:1]) and not table.strays()
    )


def test_remove_rejects_paths_not_created_by_this_process(spark, tmp_path):
    (tmp_path / "theirs").touch()
    for name in "theirs", ".":
        with pytest.raises(PermissionError):
            Folder(spark, str(tmp_path)).remove(name)
    assert (tmp_path / "theirs").exists()


def test_unaffected_partitions_are_not_rewritten(table, add, tmp_path):
    assert table.read().isEmpty()
    add(("a", 1, 1), ("b", 1, 2))
    unaffected_files = set((tmp_path / "part=1").iterdir())
    add(("b", 1, 2))
    assert to_multiset(table.read()) == to_multiset([("a", 1, 1), ("b", 2, 2)])
    assert set((tmp_path / "part=1").iterdir()) == unaffected_files


def test_merge_interrupted_during_staging_rolls_back(table, add, tmp_path):
    add(("a", 1, 1))
    with stopping(Folder, "write_note"):
        add(("a", 10, 1), ("b", 10, 2))
    assert to_multiset(table.read()) == {("a", 1, 1): 1}
    add(("a", 100, 1))
    assert to_multiset(table.read()) == {("a", 101, 1): 1}
    assert not list(tmp_path.glob("_merge/**/*.parquet"))


def test_merge_interrupted_during_publishing_rolls_forward(table, add, tmp_path):
    add(("a", 1, 1), ("b", 1, 2))
    with stopping(PartitionedTable, "_publish"):
        add(("a", 10, 1), ("b", 10, 2))
    # Worst case for an overwrite: the old partition is deleted but not yet replaced.
    shutil.rmtree(tmp_path / "part=2")
    assert to_multiset(table.read()) == to_multiset([("a", 11, 1), ("b", 11, 2)])
    add(("a", 100, 1))
    assert to_multiset(table.read()) == to_multiset([("a", 111, 1), ("b", 11, 2)])


def test_merge_clears_partition_with_no_remaining_rows(table, add):
    add(("a", 1, 1))
    table.merge(lambda _: {1, 2}, lambda df: df.withColumn("part", F.lit(2)))
    assert to_multiset(table.read()) == to_multiset([("a", 1, 2)])


def test_merge_rejects_rows_outside_affected_partitions(table, add):
    add(("a", 1, 1), ("b", 1, 2))
    with pytest.raises(ValueError, match="outside the touched"):
        table.merge(lambda _: {1}, lambda df: df.withColumn("part", F.lit(2)))
    assert to_multiset(table.read()) == to_multiset([("a", 1, 1), ("b", 1, 2)])


def test_externally_written_data_is_never_overwritten(spark, data_dir):
    path = data_dir(requests=[request(1)])
    with pytest.raises(FileExistsError, match="requests.parquet"):
        ingest_capture_files(spark, path, output=path)
    with pytest.raises(FileExistsError):
        PartitionedTable(spark, path, SCHEMA, "part").merge(
            lambda _: {1}, lambda df: df
        )
    with pytest.raises(FileExistsError):
        MergeOnReadTable(spark, path, SCHEMA, summed).append(
            spark.createDataFrame([], SCHEMA)
        )
    assert load(spark, path, "requests").count() == 1


def test_temporary_folder_is_removed_on_job_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch.temporary_folder(
        spark, "job"
    ) as path:
        Folder(spark, path).touch("part")
        raise ZeroDivisionError
    assert not Folder(spark, path).has(".")


def fake_session(master, settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(fake_session(master, {}))
