"""Suggest route rules for legitimate traffic that a function's existing rules do not match."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.copies import deduplicate_requests
from callsift.operators.lookup import skew_aware_join, with_key_totals
from callsift.operators.router import KNOWN_METHODS, has_outcome, process_requests
from callsift.sources.scratch import checkpointed
from callsift.sources.tables import load

# A wildcard segment cannot start with a dot, which excludes dotfiles and path traversal.
WILDCARD_SEGMENT = "[^/.][^/]*"

_NUMBER = "[0-9]+"
_UUID = "-".join(["[0-9a-f]+"] * 5)
# Paths that should never get a route: dotfiles and path traversal, empty segments, a trailing
# slash, whitespace, control characters and percent-encoding.
_SUSPICIOUS_PATH_PATTERN = r"\A(?!/)|/\.|//|./\z|[\s\p{Cntrl}%]"


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for classifying an IP as a scanner and for suggesting a rule."""

    # A scanner tries at least this many unmatched path shapes (or rarely repeats one), and less
    # than this share of its requests are "orderly": status below 400, or a well-formed token.
    scanner_paths: int = 3
    scanner_orderly_share: float = 0.5
    # Minimum support for a rule: legitimate callers, and share of the function's legitimate requests.
    callers: int = 3
    request_share: float = 0.01
    # Maximum share of the requests matched by a rule that may come from scanners.
    scanner_share: float = 0.2


def path_shape(path: Column) -> Column:
    """Return the most specific candidate regex for a path, generalising numbers and UUIDs."""

    def generalise_segment(segment: Column) -> Column:
        return (
            F.when(segment.rlike(rf"\A{_NUMBER}\z"), _NUMBER)
            .when(segment.rlike(rf"\A{_UUID}\z"), _UUID)
            .otherwise(F.regexp_replace(segment, r"[.*+?()\[\]{}|^$\\]", r"\\$0"))
        )

    return F.array_join(F.transform(F.split(path, "/", -1), generalise_segment), "/")


def explode_candidate_patterns(shape: Column) -> Column:
    """Explode a shape into candidate patterns, each with a ``fixed`` count and a ``pattern_id``.

    A pattern keeps ``fixed`` leading segments (from one to all, at any depth) and wildcards the
    rest. Patterns are represented by hash IDs, because materialising every regex would take space
    quadratic in the path length.
    """
    num_segments = F.size(F.split(shape, "/", -1)) - 1
    required_prefix = F.regexp_extract(shape, r"(?s)\A.*/(?=/|\\\.|\z)", 0)
    min_fixed = F.least(
        F.greatest(F.regexp_count(required_prefix, F.lit("/")), F.lit(1)), num_segments
    )

    def build_pattern(num_fixed: Column) -> Column:
        pattern_id = F.xxhash64(_leading_segments(shape, num_fixed), num_segments)
        return F.struct(num_fixed.alias("fixed"), pattern_id.alias("pattern_id"))

    return F.inline(
        F.when(
            shape.isNotNull(),
            F.transform(F.sequence(min_fixed, num_segments), build_pattern),
        )
    )


def pattern_regex(shape: Column, num_fixed: Column) -> Column:
    """Build the regex that keeps a shape's first ``num_fixed`` segments and wildcards the rest."""
    num_wildcards = F.size(F.split(shape, "/", -1)) - 1 - num_fixed
    return F.concat(
        _leading_segments(shape, num_fixed),
        F.repeat(F.lit(f"/{WILDCARD_SEGMENT}"), num_wildcards),
    )


def _leading_segments(shape: Column, num_segments: Column) -> Column:
    return F.call_function("substring_index", shape, F.lit("/"), num_segments + 1)


def count_calls_by_address(
    processed_requests: DataFrame, evidence: EvidenceThresholds
) -> DataFrame:
    """Count distinct ``requests`` per IP, function, method and ``shape``, with a ``scanner`` flag.

    ``shape`` is null for requests that need no new rule. Requests without an IP have no caller
    history, so they are flagged as scanner traffic only if the request itself is suspicious.
    """
    path, method = F.col("path"), F.col("method")
    is_unmatched = F.col("route_id").isNull() & ~has_outcome("preflight")
    requests = deduplicate_requests(
        processed_requests,
        "peer_ip",
        "function_name",
        "token_accepted",
        (F.col("token_accepted") | (F.col("status_code") < 400)).alias("orderly"),
        F.when(is_unmatched, method).alias("method"),
        F.when(is_unmatched, path).alias("path"),
    )
    is_suspicious = (
        path.rlike(_SUSPICIOUS_PATH_PATTERN) | ~method.isin(*KNOWN_METHODS)
    ).eqNullSafe(True)
    group_cols = [
        method,
        path_shape(path).alias("shape"),
        is_suspicious.alias("suspect"),
    ]
    call_counts = checkpointed(
        requests.groupBy("peer_ip", "function_name", *group_cols).agg(
            F.count("*").alias("requests"),
            F.count_if("orderly").alias("orderly"),
            F.count_if("token_accepted").alias("with_token"),
        )
    )
    total_requests = F.col("sent")
    is_scanner = (
        F.col("sent_orderly") < evidence.scanner_orderly_share * total_requests
    ) & (F.col("tried") >= F.least(F.lit(evidence.scanner_paths), total_requests / 2))
    return with_key_totals(
        call_counts,
        ["peer_ip"],
        ["function_name", "shape"],
        sent=(F.sum, F.col("requests")),
        sent_orderly=(F.sum, F.col("orderly")),
        tried=(F.sum, F.col("shape").isNotNull().cast("int")),
    ).select(
        *call_counts.columns, F.nvl2("peer_ip", is_scanner, "suspect").alias("scanner")
    )


def suggest_rules(call_counts: DataFrame, evidence: EvidenceThresholds) -> DataFrame:
    """Suggest rules, with their supporting counts, from the output of ``count_calls_by_address``.

    Each legitimate call counts towards the support of all its candidate patterns, and is then
    assigned to the most specific one that meets the minimum support. Frequent paths therefore get
    their own rule, while rare paths under a common prefix share a wildcard rule.
    """
    requests = F.col("requests")
    is_scanner = F.col("scanner")
    min_support = F.col("enough")
    rule_key = ["function_name", "pattern_id"]
    shape_key = ["function_name", "shape"]
    shape = F.col("shape")
    shape_id = F.xxhash64(*shape_key).alias("kind_id")
    legitimate_calls = call_counts.filter(~is_scanner & ~F.col("suspect"))

    shape_counts = with_key_totals(
        legitimate_calls.groupBy(*shape_key).agg(F.sum(requests).alias("requests")),
        ["function_name"],
        ["shape"],
        served=(F.sum, requests),
    ).withColumn("enough", F.col("served") * evidence.request_share)
    candidate_patterns = checkpointed(
        shape_counts.select(
            "function_name",
            shape_id,
            requests,
            min_support,
            explode_candidate_patterns(shape),
        )
    )
    selected_patterns = checkpointed(
        with_key_totals(
            candidate_patterns, rule_key, ["kind_id"], votes=(F.sum, requests)
        )
        .filter(F.col("votes") >= F.greatest(min_support, F.lit(evidence.callers)))
        .groupBy("kind_id", min_support)
        .agg(
            F.max("fixed").alias("fixed"),
            F.max_by("pattern_id", "fixed").alias("pattern_id"),
        )
    )
    unmatched_calls = legitimate_calls.filter(shape.isNotNull()).select("*", shape_id)
    supported_rules = (
        skew_aware_join(unmatched_calls, selected_patterns, "kind_id", ["peer_ip"])
        .groupBy(
            *rule_key,
            min_support,
            pattern_regex(shape, F.col("fixed")).alias("path_regex"),
        )
        .agg(
            F.array_sort(F.collect_set("method")).alias("methods"),
            (2 * F.sum("with_token") > F.sum(requests)).alias("requires_token"),
            F.sum(requests).alias("requests"),
            F.count_distinct("peer_ip").alias("callers"),
        )
        .filter((F.col("callers") >= evidence.callers) & (requests >= min_support))
        .drop("enough")
    )
    scanner_matches = (
        call_counts.filter(is_scanner)
        .select("function_name", requests, explode_candidate_patterns(shape))
        .groupBy(*rule_key)
        .agg(F.sum(requests).alias("scanner_requests"))
    )
    scanner_requests = F.col("scanner_requests")
    return (
        supported_rules.join(scanner_matches, rule_key, "left")
        .fillna(0, ["scanner_requests"])
        .filter(
            scanner_requests <= evidence.scanner_share * (scanner_requests + requests)
        )
        .drop("pattern_id")
    )


def route_rule_suggestions(
    spark: SparkSession,
    data_dir: str,
    evidence: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Suggest rules to add to each function's route table, based on its unmatched traffic.

    Each row has the rule (``path_regex``, the observed ``methods``, and ``requires_token`` if most
    requests carry one), the legitimate ``requests`` and ``callers`` it would serve, and the
    ``scanner_requests`` whose path it would match. Add the rules with the fewest wildcards
    (``free_segments``) first.
    """
    processed_requests = process_requests(
        load(spark, data_dir, "requests"),
        load(spark, data_dir, "route_rules"),
        every_token=True,
    )
    suggestions = suggest_rules(
        checkpointed(count_calls_by_address(processed_requests, evidence)), evidence
    )
    num_wildcards = F.regexp_count("path_regex", F.lit(re.escape(WILDCARD_SEGMENT)))
    return suggestions.withColumn("free_segments", num_wildcards)
