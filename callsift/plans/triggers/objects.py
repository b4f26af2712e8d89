"""Reconstruct application objects, their history and their links from change events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import objects
from callsift.operators.objects import OBJECT_STATE_SCHEMA, decode_triggers
from callsift.sources.files import RETENTION
from callsift.sources.folded_table import MergeOnReadTable
from callsift.sources.scratch import new_scratch_path
from callsift.sources.tables import split_by_time, load


def get_object_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the object state table, which includes deleted objects."""
    return MergeOnReadTable(spark, path, OBJECT_STATE_SCHEMA, objects.fold_writes)


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read the currently existing objects from the table at ``path``."""
    return objects.get_existing_objects(get_object_table(spark, path).read())


def merge_changes(
    triggers: DataFrame, path: str, retention: timedelta = RETENTION
) -> None:
    """Merge decoded change events into the object table at ``path``.

    Merges are idempotent and order-independent. Each batch appends one row per changed object
    without reading the table. In-flight reads remain valid for ``retention``.
    """
    changes = objects.fold_writes(objects.build_object_changes(triggers))
    get_object_table(triggers.sparkSession, path).append(changes, retention=retention)


def merge_object_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge all changes into a table in ``stored_at`` order and return the current objects."""
    path = f"{output or new_scratch_path(spark, 'objects')}/objects"
    for batch in split_by_time(
        load(spark, data_dir, "invocations"), "stored_at", loads
    ):
        merge_changes(decode_triggers(batch), path)
    return read_objects(spark, path)


def object_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's numbered versions with their validity intervals."""
    return objects.build_state_history(
        decode_triggers(load(spark, data_dir, "invocations"))
    )


def many_to_many_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between objects that remain after applying all append and delete events."""
    return objects.get_current_links(
        decode_triggers(load(spark, data_dir, "invocations"))
    )
