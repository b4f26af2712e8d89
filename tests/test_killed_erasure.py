"""Test erasure recovery after the JVM is killed with SIGKILL. Users and tokens are synthetic."""

import json
import os
import signal
import subprocess
import sys
import time
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from callsift.plans.answers import upkeep
from callsift.session import get_session
from tests import builders as b
from tests.test_upkeep import create_user_requests, erase_user, read_ids_from_files

SLEEP_PREDICATE = "reflect('java.lang.Thread', 'sleep', 100000L) = ''"


def run_blocked_erasure(work_dir):
    """Erase a user, adding sleeping tasks to the publish write to block its commit."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.checkpoint.dir": f"{work_dir}/scratch",
        "spark.local.dir": f"{work_dir}/local",
    }
    spark = get_session("local[4]", spark_conf)
    original_write = DataFrameWriter.parquet

    def write_with_blocked_commit(writer, path, **options):
        if "/requests/day=" in path:
            null_cols = [
                F.lit(None).cast(field.dataType) for field in writer._df.schema
            ]
            blocking_df = (
                spark.range(0, 2, 1, 2).filter(SLEEP_PREDICATE).select(null_cols)
            )
            writer = writer._df.union(blocking_df).write.mode("overwrite")
        original_write(writer, path, **options)

    DataFrameWriter.parquet = write_with_blocked_commit
    erase_user(spark, f"{work_dir}/archive", "ann")


def test_rerun_completes_erasure_after_kill_during_publish(spark, frame, tmp_path):
    archive = tmp_path / "archive"
    requests_df = create_user_requests(frame, (1, "ann"), (2, "bob"), (3, "cy"))
    upkeep.archive_calls(requests_df, str(archive), "requests")

    command = sys.executable, "-m", __name__, tmp_path
    with subprocess.Popen(
        command, cwd=Path(__file__).parent.parent, start_new_session=True
    ) as job:
        try:
            deadline = time.monotonic() + 300
            while not any(archive.glob("requests/day=*/_temporary/0/task_*/*.parquet")):
                assert job.poll() is None and time.monotonic() < deadline
                time.sleep(0.05)
        finally:
            if job.poll() is None:
                os.killpg(job.pid, signal.SIGKILL)

    assert not json.loads((archive / "receipts/ANN.json").read_text())["done"]
    visible_df = upkeep.get_archive_table(spark, str(archive), "requests").read()
    assert b.collect_sorted(visible_df, "request_id", "request_id") == [2, 3]

    assert erase_user(spark, archive, "ann")["requests"] == 1
    assert read_ids_from_files(archive, "request_id") == [2, 3]
    erase_user(spark, archive, "bob")
    assert read_ids_from_files(archive, "request_id") == [3]
    assert json.loads((archive / "receipts/ANN.json").read_text())["done"]


if __name__ == "__main__":
    run_blocked_erasure(sys.argv[1])
