"""Match requests against a table of per-function route rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators import lookup, path_patterns
from callsift.operators.routes import route_columns

# Literal characters at the start of a regex that no quantifier makes optional.
_LITERAL_PREFIX_PATTERN = r"\A(?:[\w/-](?![*?{]))*+"
# A group of only simple characters and character classes, so any alternation is local to it.
_PLAIN_GROUP_PATTERN = r"\((?:[\w/.*+?:|-]|\[\^?[\w/-]+\])*+\)"


def match_route_table(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each request with its function's best matching rule; see ``routes.match_routes``.

    The lowest ``priority`` wins, then the lowest ``rule_id``, which is also added as a column. A
    rule whose regex is invalid matches nothing.

    A small enough rule table is broadcast, so the requests are never shuffled and may be a
    stream. A larger one is joined to the distinct paths, and the best matches are joined back.
    """
    usable = _prepare_valid_rules(rules)
    select_rule = (
        _select_rule_by_broadcast
        if lookup.fits_broadcast(usable)
        else _select_rule_by_join
    )
    rule = F.col("rule")
    first_group = F.call_function(
        "regexp_extract", F.col("path"), rule["pattern"], F.lit(1)
    )
    route_param = F.when(~rule["is_plain"], _re2_group(rule)).when(
        ~rule["is_literal"], first_group
    )
    return (
        select_rule(requests, usable)
        .withColumns({"rule_id": rule["rule_id"], **route_columns(rule, route_param)})
        .drop("rule", "_re2_groups")
    )


def find_matching_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row of ``targets`` (``function_name``, ``path``) once per matching rule.

    Adds that rule's ``priority`` and ``rule_id``.
    """
    matched = _find_all_matches(targets, _prepare_valid_rules(rules))
    return matched.select(*targets.columns, "rule.priority", "rule.rule_id")


def _prepare_valid_rules(rules: DataFrame) -> DataFrame:
    """Return ``function_name`` and a ``rule`` struct per valid rule; structs sort by precedence.

    Spark recompiles a regex that comes from a column for nearly every row. Each rule therefore also
    stores its literal prefix, which cheaply filters out most paths.
    """

    def compiles_in_jvm(text: Column) -> Column:
        return F.try_reflect(
            F.lit("java.util.regex.Pattern"), F.lit("compile"), text
        ).isNotNull()

    regex = F.make_valid_utf8("path_regex")
    is_plain = path_patterns.is_plain_column(rules, regex)
    pattern = F.format_string(path_patterns.FULL_MATCH_TEMPLATE, regex)
    has_top_level_alternation = F.regexp_replace(
        regex, _PLAIN_GROUP_PATTERN, ""
    ).contains("|")
    prefix = F.when(has_top_level_alternation, "").otherwise(
        F.regexp_extract(regex, _LITERAL_PREFIX_PATTERN, 0)
    )
    rule = F.struct(
        "priority",
        "rule_id",
        "route_id",
        "methods",
        "requires_token",
        "has_handler",
        pattern.alias("pattern"),
        prefix.alias("prefix"),
        (prefix == regex).alias("is_literal"),
        regex.alias("regex"),
        is_plain.alias("is_plain"),
    )
    valid_rules = rules.filter(
        F.when(is_plain, compiles_in_jvm(regex) & compiles_in_jvm(pattern)).otherwise(
            True
        )
    )
    return valid_rules.select("function_name", rule.alias("rule"))


def _select_rule_by_broadcast(requests: DataFrame, usable: DataFrame) -> DataFrame:
    sorted_rules = usable.groupBy("function_name").agg(
        F.sort_array(F.collect_list("rule")).alias("_rules")
    )
    null_rule = F.lit(None).cast(usable.schema["rule"].dataType.simpleString())
    first_match = F.aggregate(
        "_rules",
        null_rule,
        lambda acc, rule: F.coalesce(acc, F.when(_matches_rule(rule), rule)),
    )
    return (
        lookup.null_safe_join(requests, F.broadcast(sorted_rules), ["function_name"])
        .withColumn("_re2_groups", _re2_groups(usable, F.col("_rules")))
        .withColumn("rule", first_match)
        .drop("_rules")
    )


def _select_rule_by_join(requests: DataFrame, usable: DataFrame) -> DataFrame:
    join_keys = ["function_name", "path", "_part"]
    salted_requests = requests.withColumn(
        "_part", lookup.salt(["request_id"], lookup.salt_count(requests))
    )
    best_matches = (
        _find_all_matches(salted_requests.select(*join_keys).distinct(), usable)
        .groupBy(*join_keys)
        .agg(*[F.min_by(name, "rule").alias(name) for name in ("rule", "_re2_groups")])
    )
    return lookup.null_safe_join(salted_requests, best_matches, join_keys).drop("_part")


def _find_all_matches(targets: DataFrame, usable: DataFrame) -> DataFrame:
    rule = F.col("rule")
    matches_prefix = F.col("path").startswith(rule["prefix"])
    return (
        lookup.lookup(
            targets, usable, ["function_name"], ["path"], "inner", matches_prefix
        )
        .withColumn("_re2_groups", _re2_groups(usable, F.array(rule)))
        .filter(_matches_rule(rule))
    )


def _matches_rule(rule: Column) -> Column:
    path = F.col("path")
    return (
        F.when(~path.startswith(rule["prefix"]), False)
        .when(rule["is_literal"], path == rule["prefix"])
        .when(~rule["is_plain"], _re2_group(rule).isNotNull())
        .otherwise(F.regexp_like(path, rule["pattern"]))
    )


def _re2_group(rule: Column) -> Column:
    return F.try_element_at("_re2_groups", rule["regex"])


def _re2_groups(usable: DataFrame, candidate_rules: Column) -> Column:
    """Apply ``extract_first_groups`` to the non-plain candidates whose prefix matches the path.

    No Python UDF is added to the plan if all rules are plain.
    """
    if usable.filter("NOT rule.is_plain").isEmpty():
        return F.lit(None).cast("map<string,string>")
    path = F.col("path")
    re2_rules = F.filter(
        candidate_rules,
        lambda rule: ~rule["is_plain"] & path.startswith(rule["prefix"]),
    )
    return path_patterns.extract_first_groups(
        path, F.array_distinct(re2_rules["regex"])
    )
