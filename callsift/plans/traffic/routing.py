"""Reports on how well routes match the traffic. Redelivered requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.operators import router
from callsift.operators.bearer import subject_claim
from callsift.operators.copies import deduplicate_requests
from callsift.operators.route_tables import match_route_table, find_matching_rules
from callsift.sources.tables import load

_NUMERIC_SEGMENT_PATTERN = r"(?<![^/])[0-9]++(?![^/])"


def config_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request outcomes under the default routes and each function's own routes.

    Returns one row per function and pair of outcomes, including unchanged pairs. Both outcomes are
    computed in a single pass that decodes each token once.
    """
    default_routed = router.process_requests(
        load(spark, data_dir, "requests"), every_token=True
    )
    requests = deduplicate_requests(
        match_route_table(default_routed, load(spark, data_dir, "route_rules")),
        "function_name",
        F.col("outcome").alias("old_outcome"),
        router.outcome().alias("new_outcome"),
        "peer_ip",
        subject_claim().alias("sub"),
    )
    group_keys = ["function_name", "old_outcome", "new_outcome"]
    return requests.groupBy(*group_keys).agg(
        F.count("*").alias("requests"),
        F.count_distinct("peer_ip").alias("peers"),
        F.count_distinct("sub").alias("subjects"),
        F.min("request_id").alias("example_request_id"),
    )


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests each route rule matches (``matched``) and matches first (``won``).

    A rule is ``used`` if it is ever the first match, ``shadowed`` if it matches requests but an
    earlier rule always takes precedence, and otherwise ``unused``. Rules are evaluated once per
    distinct path rather than once per request.
    """
    rules = load(spark, data_dir, "route_rules")
    path_keys = ["function_name", "path"]
    path_counts = (
        deduplicate_requests(load(spark, data_dir, "requests"), "ts", *path_keys)
        .groupBy(*path_keys)
        .agg(F.count("*").alias("requests"), F.max("ts").alias("last_ts"))
    )
    priority_window = Window.partitionBy(*path_keys).orderBy("priority", "rule_id")
    is_first_match = F.col("place") == 1
    usage = (
        find_matching_rules(path_counts, rules)
        .withColumn("place", F.row_number().over(priority_window))
        .groupBy("rule_id")
        .agg(
            F.sum("requests").alias("matched"),
            F.sum(F.when(is_first_match, F.col("requests"))).alias("won"),
            F.max(F.when(is_first_match, F.col("last_ts"))).alias("last_won_ts"),
        )
    )
    usage_status = (
        F.when(F.col("won") > 0, "used")
        .when(F.col("matched") > 0, "shadowed")
        .otherwise("unused")
    )
    return rules.join(usage, "rule_id", "left").select(
        "rule_id",
        "function_name",
        "route_id",
        F.zeroifnull("matched").alias("matched"),
        F.zeroifnull("won").alias("won"),
        "last_won_ts",
        usage_status.alias("verdict"),
    )


def top_not_found_paths(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each function's most requested not-found paths, to detect missing routes and scans.

    Numeric segments are normalized to ``:id``, so paths that differ only in those segments share
    one ``path_shape``.
    """
    processed = router.process_requests(load(spark, data_dir, "requests"))
    not_found = deduplicate_requests(
        processed.filter(router.has_outcome("not_found")),
        "function_name",
        "peer_ip",
        F.regexp_replace("path", _NUMERIC_SEGMENT_PATTERN, ":id").alias("path_shape"),
    )
    rank_window = Window.partitionBy("function_name").orderBy(
        F.desc("requests"), "path_shape"
    )
    return (
        not_found.groupBy("function_name", "path_shape")
        .agg(F.count("*").alias("requests"), F.count_distinct("peer_ip").alias("peers"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select("function_name", "place", "path_shape", "requests", "peers")
    )
