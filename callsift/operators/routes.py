"""Match each request's path to a route.

A rule's regex must match the whole raw path; see ``path_patterns`` for the dialect. The rule is
selected by path alone, and the method is checked afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import null_if_empty, string_array
from callsift.operators import path_patterns
from callsift.operators.columns import Steps, with_steps


@dataclass(frozen=True)
class Route:
    """A routing rule. ``methods=None`` allows any method."""

    route_id: str
    path_regex: str
    methods: tuple[str, ...] | None = None
    requires_token: bool = False
    has_handler: bool = True

    def __post_init__(self) -> None:
        if not path_patterns.is_valid(self.path_regex):
            raise ValueError(
                f"route {self.route_id} has an invalid regex: {self.path_regex!r}"
            )
        if self.methods is not None:
            object.__setattr__(self, "methods", tuple(self.methods))


HEALTH_ROUTE = "health"
HEALTH_PREFIX = "/health/"

# Routes for functions that do not configure their own, in priority order.
DEFAULT_ROUTES = (
    Route(HEALTH_ROUTE, "/health/(readiness[^/]*|[^/]*liveness)"),
    Route("template_url", "/v1/template/url", methods=("POST",), requires_token=True),
    Route(
        "template_other", "/v1/template(?:/.*)?", requires_token=True, has_handler=False
    ),
)


def match_routes(
    requests: DataFrame, routes: Sequence[Route] = DEFAULT_ROUTES
) -> DataFrame:
    """Label each request with the first matching route in ``routes``, without a join.

    Adds ``route_id``, ``route_param`` (the first capture group, null if empty),
    ``requires_token``, ``has_handler`` and ``method_allowed``. Unmatched rows are kept, with a null
    route and all flags false.
    """
    return with_steps(requests, _route_steps(tuple(routes)))


@cache
def _route_steps(routes: tuple[Route, ...]) -> Steps:
    path = F.col("path")
    route_index = F.when(F.lit(False), F.lit(None).cast("int"))
    route_param = F.when(F.lit(False), F.lit(None).cast("string"))
    re2_regexes = sorted(
        {r.path_regex for r in routes if not path_patterns.is_plain(r.path_regex)}
    )
    for index, regex in enumerate(route.path_regex for route in routes):
        pattern = path_patterns.FULL_MATCH_TEMPLATE % regex
        if regex in re2_regexes:
            first_group = F.try_element_at("_groups", F.lit(regex))
            is_match = first_group.isNotNull()
        elif re.escape(regex) == regex:
            is_match, first_group = path == regex, F.lit(None)
        else:
            is_match = path.rlike(pattern)
            first_group = F.regexp_extract(path, pattern, 1)
        route_index = route_index.when(is_match, index)
        route_param = route_param.when(F.col("_route") == index, first_group)

    rules = F.array(*[_rule_literal(route) for route in routes]).cast(
        "array<struct<route_id:string,methods:array<string>,"
        "requires_token:boolean,has_handler:boolean>>"
    )
    steps = [
        {"_route": route_index},
        route_columns(F.get(rules, F.col("_route")), route_param),
    ]
    if re2_regexes:
        steps.insert(
            0,
            {
                "_groups": path_patterns.extract_first_groups(
                    path, string_array(re2_regexes)
                )
            },
        )
    return steps


def _rule_literal(route: Route) -> Column:
    any_method = F.lit(None).cast("array<string>")
    return F.struct(
        F.lit(route.route_id),
        any_method if route.methods is None else string_array(route.methods),
        F.lit(route.requires_token),
        F.lit(route.has_handler),
    )


def route_columns(rule: Column, route_param: Column) -> dict[str, Column]:
    """Build the route columns from the matched rule's struct, which is null if none matched."""
    is_method_listed = F.array_contains(rule["methods"], F.col("method")).eqNullSafe(
        True
    )
    return {
        "route_id": rule["route_id"],
        "route_param": null_if_empty(route_param),
        "requires_token": rule["requires_token"].eqNullSafe(True),
        "has_handler": rule["has_handler"].eqNullSafe(True),
        "method_allowed": rule.isNotNull()
        & (rule["methods"].isNull() | is_method_listed),
    }
