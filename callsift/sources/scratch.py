"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callsift.sources.files import Folder
from callsift.sources.tables import read_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callsift-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, label)
    folder = Folder(spark, path)
    folder.create()
    folder.note_made()
    try:
        yield path
    finally:
        folder.remove(".")


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that plans can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table under the checkpoint directory.

    Unlike ``checkpointed``, this allows column pruning and gives the optimizer the actual size.
    Iterative jobs need that: a checkpoint inherits its plan's size estimate, which every
    subsequent join multiplies.
    """
    return _materialize_as_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results as tables deleted on exit."""
    with temporary_folder(spark, label) as scratch_dir:
        yield lambda df: _materialize_as_table(df, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def stored_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` as a table deleted on exit, so that streams do not leak scratch files."""
    with scratch_tables(df.sparkSession, label) as materialize:
        yield materialize(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` on the executors and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _materialize_as_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)
