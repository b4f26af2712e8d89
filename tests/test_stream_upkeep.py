"""Test that stream compaction never loses or duplicates rows across reads, writes and failures."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from callsift.cli import main
from callsift.sources.files import Folder
from callsift.sources.tables import write_table
from callsift.streaming import answers, counts, sinks
from callsift.streaming.compaction import compact_stream_outputs
from callsift.streaming.runtime import StreamSettings
from tests import builders as b
from tests.expected import run_reference_sql
from tests.test_storage import stopping
from tests.test_streaming import write_source_file

NO_RETENTION = timedelta(0)


class ParitySink:
    """A test sink that stores sequential integers, partitioned by parity."""

    def __init__(self, spark, output):
        self.spark = spark
        self.output = output
        self.written = 0

    def add(self, num_batches, rows=2):
        for _ in range(num_batches):
            batch_id = len(sinks.published_batches(self.spark, str(self.output)))
            batch_df = self.spark.range(self.written, self.written + rows, 1, 1)
            batch_dir = sinks.batch_folder(str(self.output), "numbers", batch_id)
            write_table(
                batch_df.selectExpr("id", "int(id % 2) AS odd"),
                batch_dir,
                split_by=["odd"],
            )
            sinks.publish_batch(self.spark, str(self.output), batch_id)
            self.written += rows

    def read(self):
        return sinks.read_table(
            self.spark, str(self.output), "numbers", "id bigint, odd int"
        )

    def compact(self, **options):
        return sinks.compact(self.spark, str(self.output), "numbers", **options)

    def files(self):
        return set(self.output.rglob("*.parquet"))

    def is_whole(self, rows=None, count=None):
        return b.to_multiset(rows or self.read()) == b.to_multiset(
            (n, n % 2) for n in range(count or self.written)
        )


@pytest.fixture
def sink(spark, tmp_path):
    return ParitySink(spark, tmp_path / "out put")


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "source").mkdir()
    return StreamSettings(
        *(str(tmp_path / name) for name in ("source", "output", "progress"))
    )


def test_replaced_files_are_deleted_only_after_retention_expires(sink, monkeypatch):
    clock = SimpleNamespace(time=lambda: 0)
    monkeypatch.setattr(sinks, "time", clock)
    assert sink.compact() == []
    sink.add(5)
    first_snapshot_df = sink.read()
    first_files = sink.files()
    sink.compact()
    sink.add(4)
    clock.time = lambda: 86_399
    sink.compact()
    second_snapshot_df = sink.read()
    assert sink.is_whole(first_snapshot_df, 10) and len(sink.files()) == 10 + 2 + 8 + 2

    clock.time = lambda: 86_400
    sink.compact()
    assert len(sink.files()) == 2 + 8 + 2 and not sink.files() & first_files
    sink.compact(retention=NO_RETENTION)
    assert (
        len(sink.files()) == 2 and sink.is_whole(second_snapshot_df) and sink.is_whole()
    )


def test_compaction_skips_large_files_when_target_size_changes(sink):
    sink.add(1, rows=20_000)
    large_files = sink.files()
    sink.add(5, rows=1000)
    sink.compact(file_bytes=30_000)
    sink.add(5)
    sink.compact(file_bytes=1500)
    assert sink.is_whole()
    sink.compact(file_bytes=1, retention=NO_RETENTION)
    assert sink.is_whole() and large_files < sink.files() and len(sink.files()) == 6


@pytest.mark.parametrize("step", ["write_note", "remove", "has_data"])
def test_interrupted_compaction_can_be_retried(sink, step):
    sink.add(5)
    with stopping(Folder, step):
        sink.compact(retention=NO_RETENTION)
    sink.add(1)
    assert sink.is_whole()
    sink.compact(retention=NO_RETENTION)
    assert sink.is_whole() and len(sink.files()) <= 4


def test_uncommitted_compaction_output_is_ignored(sink):
    sink.add(5, rows=1000)
    sink.add(9, rows=1)
    with stopping(Folder, "write_note"):
        sink.compact()
    # At this target size, only the even partition has enough small files to be compacted.
    sink.compact(file_bytes=1500, retention=NO_RETENTION)
    assert sink.is_whole() and len(sink.files()) == 10 + 4 + 1


def test_reader_retries_after_concurrent_compaction(sink, monkeypatch):
    def compact_then_list_batches(*args):
        monkeypatch.undo()
        sink.compact(retention=NO_RETENTION)
        return sinks.published_batches(*args)

    sink.add(5)
    monkeypatch.setattr(sinks, "published_batches", compact_then_list_batches)
    assert sink.is_whole() and len(sink.files()) == 2


def test_cli_compacts_and_lists_files_written_by_another_process(
    spark, sink, tmp_path, capsys
):
    sink.add(5)
    external_sink = ParitySink(spark, shutil.copytree(sink.output, tmp_path / "theirs"))
    original_files = external_sink.files()
    main(["compact", str(external_sink.output), "numbers", "--retention", "0"], spark)
    assert (
        set(map(Path, capsys.readouterr().out.splitlines()))
        == original_files
        < external_sink.files()
    )
    snapshot_df = external_sink.read()
    for file in original_files:
        file.unlink()
    assert (
        external_sink.is_whole(snapshot_df, 10)
        and external_sink.compact(retention=NO_RETENTION) == []
    )


def test_file_count_stays_bounded_over_100_batches(sink):
    max_path_count = 0
    for _ in range(10):
        sink.add(10)
        sink.compact(retention=NO_RETENTION)
        max_path_count = max(max_path_count, len(list(sink.output.rglob("*"))))
        assert len(sink.files()) <= 2 * sinks.MAX_SMALL_FILES
    assert sink.is_whole() and max_path_count < 80


def test_stream_compacts_output_and_replays_batch_without_duplicates(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(sinks, "UPKEEP_BATCHES", 5)
    settings = replace(
        settings, batch_bytes=1, file_bytes=2**20, retention=NO_RETENTION
    )
    for invocation_id in range(5):
        write_source_file(settings, "invocations", [b.invocation(invocation_id)])
    answers.start_invocations(spark, settings).awaitTermination()
    assert len(list(Path(settings.output).rglob("*.parquet"))) == 2

    # Simulate a crash after compaction but before Spark commits the batch to the checkpoint.
    for commit_file in Path(settings.progress, "commits").glob("*4*"):
        commit_file.unlink()
    write_source_file(settings, "invocations", [b.invocation(5)])
    answers.start_invocations(spark, settings).awaitTermination()
    responses_df = answers.read_invocation_responses(spark, settings.output)
    assert b.to_multiset(
        responses_df.select("invocation_id", "log_records")
    ) == b.to_multiset((n, 1) for n in range(6))


def test_stream_compacts_quarantined_rows(spark, settings, monkeypatch):
    monkeypatch.setattr(sinks, "UPKEEP_BATCHES", 2)
    monkeypatch.setattr(sinks, "MAX_SMALL_FILES", 1)
    settings = replace(
        settings, batch_bytes=1, file_bytes=2**20, retention=NO_RETENTION
    )
    for request_id in range(2):
        write_source_file(
            settings, "requests", [b.request(request_id, stored_at=b.at(9999))]
        )
    counts.start_outcome_windows(spark, settings).awaitTermination()
    assert len(list(Path(settings.output, "too_late").rglob("*.parquet"))) == 1
    assert b.to_multiset(
        counts.read_late_request_ids(spark, settings.output)
    ) == b.to_multiset([(0,), (1,)])


def test_compact_stream_outputs_matches_reference_sql(spark, recorded):
    result_df = compact_stream_outputs(spark, recorded("sf0.01"))
    columns, expected = run_reference_sql("stored_response_copies", recorded("sf0.01"))
    rows = result_df.collect()
    assert result_df.columns == [*columns, "small_files"]
    assert b.to_multiset(row[:-1] for row in rows) == expected
    assert {row.small_files for row in rows} <= {1, 2, 3, 4}
