"""Reconstruct application objects and their links from table trigger invocations.

Changes are applied in order of ``ts`` and then ``invocation_id``, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import json_values
from callsift.functions.json_values import JsonField
from callsift.operators.bodies import decode_bodies
from callsift.operators.copies import deduplicate_invocations
from callsift.operators.lookup import with_key_totals
from callsift.operators.ordered import scan_in_order
from callsift.sources.scratch import checkpointed

# Fields of a table trigger's payload.
TRIGGER_FIELDS = {
    "table_slug": JsonField("data.table_slug"),
    "phase": JsonField("data.phase"),
    "action": JsonField("data.action"),
    "user_id": JsonField("data.user_id"),
    "object_ids": JsonField("data.object_ids", "array<string>"),
    "related_ids": JsonField("data.related_ids", "array<string>"),
    "state": JsonField("data.fields.state"),
    "amount": JsonField("data.fields.amount", "bigint"),
}
OBJECT_ACTIONS = ("CREATE", "UPDATE", "MULTIPLE_UPDATE", "DELETE")
LINK_ACTIONS = ("APPEND_MANY2MANY", "DELETE_MANY2MANY")

OBJECT_KEY = ("table_slug", "object_id")
TRACKED_FIELDS = ("state", "amount")

_VERSION_STAMP_TYPE = "struct<ts:timestamp_ntz,invocation_id:bigint>"
OBJECT_STATE_SCHEMA = (
    "table_slug string, object_id string, deleted boolean, state string, amount bigint, "
    f"deleted_stamp {_VERSION_STAMP_TYPE}, state_stamp {_VERSION_STAMP_TYPE}, amount_stamp {_VERSION_STAMP_TYPE}"
)


def decode_triggers(invocations: DataFrame) -> DataFrame:
    """Extract the table trigger fields with ``decode_bodies``; they are null on rejected rows."""
    return decode_bodies(invocations, TRIGGER_FIELDS)


def explode_distinct(ids_col: str) -> Column:
    """Explode an array of ids into one row per distinct element."""
    return F.explode(F.array_distinct(ids_col))


def build_object_changes(triggers: DataFrame) -> DataFrame:
    """Convert each change to an ``OBJECT_STATE_SCHEMA`` row, versioning only the fields it sets."""
    version_stamp = _version_stamp()
    return _filter_completed_actions(triggers, OBJECT_ACTIONS).select(
        "table_slug",
        explode_distinct("object_ids").alias("object_id"),
        _is_delete().alias("deleted"),
        *[_written_value(field).alias(field) for field in TRACKED_FIELDS],
        version_stamp.alias("deleted_stamp"),
        *[
            F.when(_is_field_written(field), version_stamp).alias(f"{field}_stamp")
            for field in TRACKED_FIELDS
        ],
    )


def fold_writes(writes: DataFrame) -> DataFrame:
    """Merge ``OBJECT_STATE_SCHEMA`` rows into one per object, using last-write-wins per field.

    CREATE and DELETE write every field, so no other history is needed. The merge is idempotent and
    order-independent, so the result can be merged again with more writes, including duplicates. A
    deleted object is kept as a tombstone, so that a late-arriving older change cannot restore it.
    """
    value_cols = ("deleted", *TRACKED_FIELDS)
    return writes.groupBy(*OBJECT_KEY).agg(
        *[F.max_by(name, f"{name}_stamp").alias(name) for name in value_cols],
        *[F.max(f"{name}_stamp").alias(f"{name}_stamp") for name in value_cols],
    )


def get_existing_objects(object_states: DataFrame) -> DataFrame:
    """Return the non-deleted objects, with their values and the time of their last change."""
    return object_states.filter(~F.col("deleted")).select(
        *OBJECT_KEY, *TRACKED_FIELDS, F.col("deleted_stamp.ts").alias("updated_at")
    )


def build_state_history(triggers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each object's ``state``, with ``valid_from`` and ``valid_to``.

    A version begins when the object comes into existence or its state changes, and ends with
    the next version or a DELETE. ``version_no`` is not reset by deletions.
    """
    changes = deduplicate_invocations(
        _filter_completed_actions(triggers, OBJECT_ACTIONS),
        "ts",
        "table_slug",
        explode_distinct("object_ids").alias("object_id"),
        (~_is_delete()).alias("exists"),
        F.when(
            _is_field_written("state"), F.struct(_written_value("state").alias("state"))
        ).alias("write"),
    )
    exists, write = F.col("exists"), F.col("write")
    existed = F.col("existed").eqNullSafe(True)
    state_changed = write.isNotNull() & ~write["state"].eqNullSafe(
        F.col("last_write.state")
    )
    transitions = (
        scan_in_order(
            changes,
            OBJECT_KEY,
            "invocation_id",
            previous={"existed": exists, "last_write": write},
        )
        .filter((exists != existed) | state_changed)
        .select(
            *OBJECT_KEY, "ts", "invocation_id", exists, write["state"].alias("state")
        )
    )
    versions = scan_in_order(
        checkpointed(transitions),
        OBJECT_KEY,
        "invocation_id",
        following={"valid_to": F.col("ts")},
        total_before={"earlier_versions": exists.cast("bigint")},
    )
    return versions.filter(exists).select(
        *OBJECT_KEY,
        (F.zeroifnull("earlier_versions") + 1).alias("version_no"),
        "state",
        F.col("ts").alias("valid_from"),
        "valid_to",
    )


def get_current_links(triggers: DataFrame) -> DataFrame:
    """Return the many-to-many links that exist after all changes, each with ``linked_at``.

    An invocation applies to the cross product of its own object ids and related ids. ``linked_at``
    is the first append after both the last DELETE of the object and the last removal of the link.
    Those two times are salted aggregates, which avoids sorting an object's invocations.
    """
    version_stamp = _version_stamp()
    action = F.col("action")
    salt_cols = ["invocation_id"]
    link_key = [*OBJECT_KEY, "related_id"]

    def is_after(stamp_col: str) -> Column:
        return F.col(stamp_col).isNull() | (version_stamp > F.col(stamp_col))

    object_events = deduplicate_invocations(
        _filter_completed_actions(triggers, (*LINK_ACTIONS, "DELETE")),
        "ts",
        "table_slug",
        action,
        "object_ids",
        "related_ids",
    )
    last_delete = (F.max, F.when(_is_delete(), version_stamp))
    last_removal = (F.max, F.when(action == "DELETE_MANY2MANY", version_stamp))
    link_events = (
        checkpointed(object_events)
        .withColumn("object_id", explode_distinct("object_ids"))
        .transform(with_key_totals, OBJECT_KEY, salt_cols, last_delete=last_delete)
        .filter(is_after("last_delete"))
        .withColumn("related_id", explode_distinct("related_ids"))
        .select(*link_key, "ts", "invocation_id", action)
    )
    return (
        with_key_totals(
            checkpointed(link_events), link_key, salt_cols, last_removal=last_removal
        )
        .filter(is_after("last_removal"))
        .groupBy(*link_key)
        .agg(F.min("ts").alias("linked_at"))
    )


def _filter_completed_actions(
    triggers: DataFrame, actions: tuple[str, ...]
) -> DataFrame:
    return triggers.filter(
        (F.col("phase") == "AFTER")
        & F.col("action").isin(*actions)
        & F.col("table_slug").isNotNull()
    )


def _version_stamp() -> Column:
    return F.struct("ts", "invocation_id")


def _is_delete() -> Column:
    return F.col("action") == "DELETE"


def _is_field_written(field: str) -> Column:
    is_in_payload = json_values.get_variant(
        F.col("payload"), "data", "fields", field
    ).isNotNull()
    return F.col("action").isin("CREATE", "DELETE") | is_in_payload


def _written_value(field: str) -> Column:
    return F.when(~_is_delete(), F.col(field))
