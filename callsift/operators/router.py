"""Compute the response that a function's router returns for each recorded request."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators import cors
from callsift.operators.bearer import validate_bearer
from callsift.operators.cors import DEFAULT_POLICY, CorsPolicy
from callsift.operators.route_tables import match_route_table
from callsift.operators.routes import DEFAULT_ROUTES, HEALTH_ROUTE, Route, match_routes

# The router's supported HTTP methods, each outcome's status code, and its plain-text responses.
KNOWN_METHODS = (
    "CONNECT",
    "DELETE",
    "GET",
    "HEAD",
    "OPTIONS",
    "PATCH",
    "POST",
    "PUT",
    "TRACE",
)
STATUS_CODES = {
    "preflight": 200,
    "health": 200,
    "handled": 200,
    "unauthorized": 401,
    "not_found": 404,
    "method_not_allowed": 405,
}
NOT_FOUND_MESSAGE = "404 page not found"
PLAIN_TEXT = "text/plain; charset=utf-8"

OUTCOMES = tuple(STATUS_CODES)


def process_requests(
    requests: DataFrame,
    routes: Sequence[Route] | DataFrame = DEFAULT_ROUTES,
    policy: CorsPolicy | DataFrame = DEFAULT_POLICY,
    *,
    every_token: bool = False,
) -> DataFrame:
    """Compute all responses in one narrow pass, with no shuffle and by default no Python UDFs.

    ``routes`` and ``policy`` either apply to all functions or are per-function tables. Adds
    the columns of the CORS, route and token operators, and ``outcome``, ``status_code``,
    ``content_type`` and ``response_body``. The first matching case determines the outcome:

    1. a preflight, even a denied one: ``preflight``;
    2. an unknown method: ``method_not_allowed``;
    3. a health probe: ``health``;
    4. a protected route and a malformed token: ``unauthorized``, with its ``auth_error``;
    5. no route, or one without a handler: ``not_found``;
    6. a method that the route does not allow: ``method_not_allowed``;
    7. otherwise ``handled``, with an empty body unless ``apply_handler`` follows.

    Like the router, this parses a token only at step 4. Audits that need the claims of all
    requests can set ``every_token``, which does not affect outcomes.
    """
    is_policy_table = isinstance(policy, DataFrame)
    classify = cors.classify_cors_by_policy if is_policy_table else cors.classify_cors
    match = match_route_table if isinstance(routes, DataFrame) else match_routes
    needs_token_check = _outcome_before_token().isNull() & F.col("requires_token")
    return (
        match(requests, routes)
        .transform(validate_bearer, only=None if every_token else needs_token_check)
        .transform(classify, policy)
        .withColumn("outcome", outcome())
        .withColumns(_response_columns())
    )


@cache
def outcome() -> Column:
    """Derive the outcome from a request and its route and token columns."""
    return (
        _outcome_before_token()
        .when(F.col("requires_token") & ~F.col("token_accepted"), "unauthorized")
        .when(~F.col("has_handler"), "not_found")
        .when(~F.col("method_allowed"), "method_not_allowed")
        .otherwise("handled")
    )


@cache
def has_outcome(name: str) -> Column:
    """Return whether a processed request has outcome ``name``, which must be in ``OUTCOMES``."""
    if name not in OUTCOMES:
        raise ValueError(f"unknown outcome {name!r}; choose from {OUTCOMES}")
    return F.col("outcome") == name


@cache
def _outcome_before_token() -> Column:
    return (
        F.when(cors.is_preflight(), "preflight")
        .when(~F.col("method").isin(*KNOWN_METHODS), "method_not_allowed")
        .when(F.col("route_id") == HEALTH_ROUTE, "health")
    )


@cache
def _response_columns() -> dict[str, Column]:
    auth_error = F.when(has_outcome("unauthorized"), F.col("auth_error"))
    message = auth_error.when(has_outcome("not_found"), NOT_FOUND_MESSAGE)
    status_code_map = F.create_map(
        *[F.lit(item) for pair in STATUS_CODES.items() for item in pair]
    )
    return {
        "auth_error": auth_error,
        "status_code": F.element_at(status_code_map, F.col("outcome")),
        "content_type": F.when(message.isNotNull(), PLAIN_TEXT),
        "response_body": F.coalesce(F.concat(message, F.lit("\n")), F.lit("")),
    }
