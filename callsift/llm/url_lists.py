"""Match captured URLs against blocklists and allowlists as of each URL's fetch time.

Lists are stored as timestamped entries. An entry's ``pattern`` is a host with an optional path, and
also matches subdomains and subpaths. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import epoch_micros, time_bucket_micros
from callsift.operators.lookup import skew_aware_join, null_safe_join
from callsift.sources.scratch import stored

# In tie-break order, highest precedence first. ``remove`` deletes a pattern from its list.
ACTIONS = ("block", "allow", "remove")

# Skips the scheme, user info and port, and captures the host (group 1) and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?[/\\]{2})?+(?:[^/\\?#]*@)?+"
    r"(\[[^\]/]*+\]|[^/\\?#:\s]*+)[^/\\?#]*+([^?#]*+)"
)

# Time bucket sizes grow by a factor of 16, up to 2 ** 60 microseconds.
_SIZE_STEP, _LARGEST_CELL = 4, 60
_NEVER_EXPIRES = 2**_LARGEST_CELL - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``list_name``, ``pattern``, ``action``, ``listed_at``, ``expires_at``) into
    the half-open intervals [``valid_from``, ``valid_to``) during which each ``target`` is listed.

    An entry is valid until it expires or is superseded by the next one for the same list and
    target. A null ``valid_to`` is open-ended. Timestamp ties are broken by ``ACTIONS`` order, then
    by latest expiry. Entries without a host, a timestamp or a known action are ignored. A null
    ``list_name`` is treated as a list of its own.
    """
    target = F.concat_ws(
        "/", extract_host(F.col("pattern")), extract_path_segments(F.col("pattern"))
    )
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    ranked_entry = F.struct(
        -precedence, F.col("expires_at").isNull(), "expires_at", "action"
    )
    # To limit skew, window over a target's entries per day, then over only the first of each day.
    intraday_window = Window.partitionBy("list_name", "target", "day").orderBy(
        "valid_from"
    )
    cross_day_window = Window.partitionBy("list_name", "target").orderBy("day")
    changes = (
        entries.filter(
            (extract_host(F.col("pattern")) != "") & F.col("listed_at").isNotNull()
        )
        .filter(precedence > 0)
        .groupBy(
            "list_name", target.alias("target"), F.col("listed_at").alias("valid_from")
        )
        .agg(F.max(ranked_entry).alias("entry"))
        .withColumn("day", time_bucket_micros(F.col("valid_from"), timedelta(days=1)))
    )
    next_change_by_day = (
        changes.groupBy("list_name", "target", "day")
        .agg(F.min("valid_from").alias("first"))
        .select(
            "list_name",
            "target",
            "day",
            F.lead("first").over(cross_day_window).alias("later"),
        )
    )
    superseded_at = F.coalesce(F.lead("valid_from").over(intraday_window), "later")
    return (
        null_safe_join(changes, next_change_by_day, ["list_name", "target", "day"])
        .withColumn("valid_to", F.least(superseded_at, "entry.expires_at"))
        .filter(F.col("entry.action") != "remove")
        .filter(F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True)))
        .select("list_name", "target", "entry.action", "valid_from", "valid_to")
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url`` and ``fetched_at`` with a ``blocked`` flag and
    the best matching rule's ``list_name``, ``target``, ``action`` and ``valid_from``.

    Entries active at fetch time are ranked by longest host, then longest path, then block before
    allow, then list name. A capture without a host or a fetch time matches nothing and is not
    blocked. Duplicate rows are preserved. Empty ``captures`` returns no rows, and empty ``entries``
    blocks nothing.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    rules = stored(_bucket_intervals(build_validity_intervals(entries)), "url-rules")
    ranked_rule = F.struct(
        (-F.length(F.substring_index("target", "/", 1))).alias("host_rank"),
        (-F.length("target")).alias("path_rank"),
        (F.col("action") != "block").alias("action_rank"),
        *("list_name", "target", "action", "valid_from"),
    )
    best_matches = (
        skew_aware_join(
            _build_lookup_keys(captures, rules),
            rules.drop("bits"),
            "cell",
            captures.columns,
        )
        .filter(
            (F.col("asked") == F.col("target"))
            & (F.col("valid_from") <= F.col("fetched_at"))
        )
        .filter(F.coalesce(F.col("fetched_at") < F.col("valid_to"), F.lit(True)))
        .groupBy(*captures.columns)
        .agg(F.min(ranked_rule).alias("rule"))
    )
    return null_safe_join(captures, best_matches, captures.columns).select(
        *captures.columns,
        F.col("rule.action").eqNullSafe("block").alias("blocked"),
        *("rule.list_name", "rule.target", "rule.action", "rule.valid_from"),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or outer dots. The scheme is optional."""
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def extract_path_segments(url: Column) -> Column:
    """Return the URL-decoded path segments, dropping empty ones and resolving ``.`` and ``..``."""
    path = F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(" \t\r\n"))
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.array_remove(F.array_remove(F.split(decoded_path, r"[/\\]"), ""), ".")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two buckets of ``2 ** bits`` microseconds it overlaps.

    Each interval uses the smallest bucket size that exceeds its duration. A bucket therefore holds
    few intervals per list, however long the list's history, and the as-of join becomes an equi-join
    with one probe per bucket size.
    """
    start = epoch_micros(F.col("valid_from"))
    end = F.coalesce(epoch_micros(F.col("valid_to")), F.lit(_NEVER_EXPIRES))
    bits = F.ceil(F.length(F.bin(end - start)) / _SIZE_STEP) * _SIZE_STEP
    return (
        intervals.withColumn("bits", F.least(bits, F.lit(_LARGEST_CELL)).cast("int"))
        .withColumn(
            "cell",
            F.explode(F.sequence(_time_bucket_id(start), _time_bucket_id(end - 1))),
        )
        .withColumn("cell", F.xxhash64("target", "bits", "cell"))
    )


def _time_bucket_id(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("bits"))


def _build_lookup_keys(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a join key (``cell``) per capture, matching target (``asked``) and bucket size."""
    host_labels = F.split(F.substring_index("target", "/", 1), r"\.")
    target_parts = F.split("target", "/")
    max_depths = rules.agg(
        F.max(F.size(host_labels)), F.max(F.size(target_parts)) - 1
    ).first()
    max_labels = max_depths[0] or 1
    max_segments = max_depths[1] or 0
    bucket_sizes = rules.groupBy(F.col("target").alias("asked")).agg(
        F.collect_set("bits").alias("sizes")
    )

    def explode_lengths(min_length: int, array_col: str, max_length: int) -> Column:
        return F.explode(
            F.sequence(F.lit(min_length), F.least(F.size(array_col), F.lit(max_length)))
        )

    host_suffix = F.array_join(
        F.slice("labels", -F.col("n_labels"), F.col("n_labels")), "."
    )
    candidates = (
        captures.filter(F.col("url").isNotNull() & F.col("fetched_at").isNotNull())
        .withColumn("labels", F.split(extract_host(F.col("url")), r"\."))
        .withColumn("segments", extract_path_segments(F.col("url")))
        .withColumn("n_labels", explode_lengths(1, "labels", max_labels))
        .withColumn("n_segments", explode_lengths(0, "segments", max_segments))
        .withColumn(
            "asked",
            F.concat_ws("/", host_suffix, F.slice("segments", 1, F.col("n_segments"))),
        )
        .select(*captures.columns, "asked")
    )
    join_key = F.xxhash64(
        "asked", "bits", _time_bucket_id(epoch_micros(F.col("fetched_at")))
    )
    return (
        skew_aware_join(candidates, bucket_sizes, "asked", captures.columns)
        .withColumn("bits", F.explode("sizes"))
        .select(*captures.columns, "asked", join_key.alias("cell"))
    )
