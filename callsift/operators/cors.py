"""Evaluate requests against a cross-origin (CORS) policy."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.headers import header
from callsift.functions.text import ascii_lower, string_array
from callsift.operators.columns import Steps, with_steps
from callsift.operators.lookup import lookup


@dataclass(frozen=True)
class CorsPolicy:
    """Allowed CORS origins, methods and headers. Matching is ASCII case-insensitive.

    The first ``*`` in an origin is a wildcard, and a ``*`` header entry allows all headers. The
    OPTIONS method and the Origin header are always allowed.
    """

    # Defaults for a function with no configured policy.
    origins: tuple[str, ...] = ("*",)
    methods: tuple[str, ...] = ("GET", "POST", "PUT", "DELETE", "OPTIONS")
    headers: tuple[str, ...] = ("X-API-KEY", "Content-Type", "Authorization")

    def __post_init__(self) -> None:
        for name, entries in vars(self).items():
            object.__setattr__(self, name, tuple(entries))


DEFAULT_POLICY = CorsPolicy()

_ASKED_METHOD = "access-control-request-method"
_ASKED_HEADERS = "access-control-request-headers"
_POLICY_COLUMNS = ("allowed_origins", "allowed_methods", "allowed_headers")


@cache
def is_preflight() -> Column:
    """Return whether a request is a CORS preflight. This does not depend on the policy."""
    return (F.col("method") == "OPTIONS") & (header(_ASKED_METHOD) != "")


def classify_cors(
    requests: DataFrame, policy: CorsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate all requests against a single policy.

    Adds ``origin``, ``cors_kind`` (``preflight``, ``actual`` or ``none``), ``cors_method`` (the
    evaluated method in lowercase; for a preflight, the requested method), ``cors_denial`` (the first
    failed check of ``origin``, ``method`` and ``headers``, or null) and ``cors_allowed``.
    """
    return with_steps(requests, _fixed_policy_steps(policy))


def classify_cors_by_policy(
    requests: DataFrame, policies: DataFrame, default: CorsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate each request against its function's row in ``policies``; see ``classify_cors``.

    A missing row or a null list falls back to ``default``. An empty list allows nothing.
    """
    normalized_policies = policies.select(
        "function_name",
        *[
            F.transform(F.array_compact(name), ascii_lower).alias(name)
            for name in _POLICY_COLUMNS
        ],
    )
    with_policy = lookup(
        requests, normalized_policies, ["function_name"], spread_by=["request_id"]
    )
    return with_steps(with_policy, _per_function_policy_steps(default)).drop(
        *_POLICY_COLUMNS
    )


@cache
def _fixed_policy_steps(policy: CorsPolicy) -> Steps:
    origins, methods, headers = map(_lowercase_array, astuple(policy))
    origin_allowed = (
        F.lit(True) if "*" in policy.origins else _is_origin_allowed(origins)
    )
    return _build_cors_steps(origin_allowed, methods, headers)


@cache
def _per_function_policy_steps(default: CorsPolicy) -> Steps:
    origins, methods, headers = map(
        F.coalesce, _POLICY_COLUMNS, map(_lowercase_array, astuple(default))
    )
    return _build_cors_steps(_is_origin_allowed(origins), methods, headers)


def _lowercase_array(entries: tuple[str, ...]) -> Column:
    # bytes.lower leaves non-ASCII characters unchanged.
    return string_array(entry.encode().lower().decode() for entry in entries)


def _is_origin_allowed(allowed_origins: Column) -> Column:
    origin = ascii_lower(F.col("origin"))

    def matches_origin(pattern: Column) -> Column:
        wildcard_pos = F.instr(pattern, "*")
        matches_wildcard = (
            origin.startswith(F.left(pattern, wildcard_pos - 1))
            & origin.endswith(F.substr(pattern, wildcard_pos + 1))
            & (F.length(origin) >= F.length(pattern) - 1)
        )
        return F.when(wildcard_pos == 0, origin == pattern).otherwise(matches_wildcard)

    return F.exists(allowed_origins, matches_origin)


def _build_cors_steps(
    origin_allowed: Column, methods: Column, headers: Column
) -> Steps:
    origin = F.col("origin")
    kind = F.col("cors_kind")
    method = F.col("cors_method")
    preflight = kind == "preflight"

    method_allowed = (method == "options") | F.array_contains(methods, method)
    requested_headers = F.split(ascii_lower(F.col("_asked_headers")), "[, ]")
    unlisted_headers = F.array_except(
        requested_headers, F.concat(headers, F.lit(["", "origin"]))
    )
    headers_allowed = F.array_contains(headers, "*") | (F.size(unlisted_headers) == 0)
    denial_reason = (
        F.when((origin == "") | ~origin_allowed, "origin")
        .when(~method_allowed, "method")
        .when(preflight & ~headers_allowed, "headers")
    )
    kind_expr = (
        F.when(is_preflight(), "preflight")
        .when(origin != "", "actual")
        .otherwise("none")
    )
    return [
        {"origin": header("origin")},
        {"cors_kind": kind_expr},
        {
            "cors_method": F.when(preflight, header(_ASKED_METHOD)).otherwise(
                F.col("method")
            ),
            "_asked_headers": F.when(preflight, header(_ASKED_HEADERS)),
        },
        {"cors_method": ascii_lower(method)},
        {"cors_denial": F.when(kind != "none", denial_reason)},
        {"cors_allowed": (kind != "none") & F.col("cors_denial").isNull()},
    ]
