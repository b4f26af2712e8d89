"""Test CORS policies, route matching and router check precedence. Tokens are synthetic."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from callsift.functions.headers import header
from callsift.operators import lookup
from callsift.operators.cors import CorsPolicy, classify_cors, classify_cors_by_policy
from callsift.operators.headers import merge_headers
from callsift.operators.route_tables import match_route_table
from callsift.operators.router import process_requests
from callsift.operators.routes import Route, match_routes
from tests import builders as b

URL = "/v1/template/url"
TOKEN = ("Authorization", "Bearer h.e30.s")
ORIGIN = ("Origin", "https://app.example.com")
ALLOWED_HEADERS = "Origin, x-api-key"


def preflight_headers(method, header_names=None):
    return [
        ("Access-Control-Request-Method", method),
        ("Access-Control-Request-Headers", header_names),
    ]


ROUTER_CASES = [
    ("GET", "/health/readiness", [], "none", False, "health", 200),
    ("DELETE", "/health/liveness", [], "none", False, "health", 200),
    ("GET", "/health/readiness2", [], "none", False, "health", 200),
    ("GET", "/health/liveness\n", [], "none", False, "not_found", 404),
    ("GET", "/health/startup", [], "none", False, "not_found", 404),
    ("POST", URL, [TOKEN, ORIGIN], "actual", True, "handled", 200),
    ("GET", URL, [], "none", False, "unauthorized", 401),
    ("GET", URL, [TOKEN], "none", False, "method_not_allowed", 405),
    ("post", URL, [ORIGIN], "actual", True, "method_not_allowed", 405),
    ("POST", URL + "/", [TOKEN], "none", False, "not_found", 404),
    ("POST", URL + "\n", [], "none", False, "unauthorized", 401),
    ("POST", "/v1/template", [], "none", False, "unauthorized", 401),
    ("POST", "/v1/templates", [], "none", False, "not_found", 404),
    ("BREW", "/health/liveness", [], "none", False, "method_not_allowed", 405),
    (
        "OPTIONS",
        URL,
        [ORIGIN, *preflight_headers("POST", ALLOWED_HEADERS)],
        "preflight",
        True,
        "preflight",
        200,
    ),
    (
        "OPTIONS",
        "/missing",
        [ORIGIN, *preflight_headers("PATCH")],
        "preflight",
        False,
        "preflight",
        200,
    ),
    (
        "OPTIONS",
        URL,
        [ORIGIN, *preflight_headers("POST", "X-Other")],
        "preflight",
        False,
        "preflight",
        200,
    ),
    ("OPTIONS", URL, preflight_headers("POST"), "preflight", False, "preflight", 200),
    ("OPTIONS", URL, [ORIGIN], "actual", True, "unauthorized", 401),
    ("PATCH", "/health/liveness", [ORIGIN], "actual", False, "health", 200),
]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with shuffle joins for config tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)


def test_first_matching_check_determines_outcome(frame):
    rows = [
        b.request(n, method=method, path=path, headers=headers)
        for n, (method, path, headers, *_) in enumerate(ROUTER_CASES)
    ]
    for every_token in (False, True):
        df = process_requests(frame("requests", rows), every_token=every_token)
        actual = b.collect_sorted(
            df, "request_id", "cors_kind", "cors_allowed", "outcome", "status_code"
        )
        assert actual == [case[3:] for case in ROUTER_CASES]


def test_rejections_are_plain_text_and_only_protected_routes_have_claims(frame):
    rows = [
        b.request(0),
        b.request(1, path="/test", headers=[TOKEN]),
        b.request(2, headers=[TOKEN], body=b"{", body_read_error="cut"),
    ]
    df = process_requests(frame("requests", rows))
    assert b.collect_sorted(
        df, "request_id", "content_type", "response_body", "claims_json"
    ) == [
        ("text/plain; charset=utf-8", "Invalid Authorization header\n", None),
        ("text/plain; charset=utf-8", "404 page not found\n", None),
        (None, "", "{}"),
    ]


def test_supports_custom_routes_and_cors_policy(frame):
    rows = [
        b.request(0, path="/a/7", headers=[ORIGIN]),
        b.request(1, path="/b", headers=[ORIGIN]),
    ]
    requests_df = frame("requests", rows)
    matched_df = match_routes(
        requests_df, [Route("a", "/a/([0-9]+)", ()), Route("b", "/x|/b")]
    )
    assert b.collect_sorted(
        matched_df, "request_id", "route_id", "route_param", "method_allowed"
    ) == [
        ("a", "7", False),
        ("b", None, True),
    ]
    assert b.collect_sorted(
        match_routes(requests_df, []), "request_id", "route_id"
    ) == [None, None]
    for policy, denial in [
        (CorsPolicy(origins=("https://*.EXAMPLE.com",)), None),
        (CorsPolicy(origins=()), "origin"),
        (CorsPolicy(methods=()), "method"),
    ]:
        assert classify_cors(requests_df, policy).first().cors_denial == denial


def test_origin_wildcard_prefix_and_suffix_cannot_overlap(frame, either_join):
    origins = ["aba", "abba", "AB*BA", "x1y*", "x1y2", "İ", "i̇"]
    rows = [
        b.request(n, headers=[("origin", origin)]) for n, origin in enumerate(origins)
    ]
    rows.append(b.request(9, headers=[ORIGIN], function_name="without a policy"))
    policies = [
        {"function_name": "orders", "allowed_origins": ["ab*ba", "x*y*", "İ", None]}
    ]
    df = classify_cors_by_policy(
        frame("requests", rows), frame("cors_policies", policies)
    )
    expected = [False, True, True, True, False, True, False, True]
    assert b.collect_sorted(df, "request_id", "cors_allowed") == expected


def test_route_table_agrees_with_python_regex_matching(frame, either_join):
    regexes = [
        "",
        "/a",
        "/ab?",
        "/a*",
        "/a+b",
        "/a|b",
        "/(a|b)",
        "/(a|b)|/",
        "(/a)?b",
        "/a(b*)",
    ]
    regexes += [
        "/[(]a|b[)]?",
        "/[a|]b",
        "/((a)|b)/?",
        "/a.",
        "/[^/]+/(.*)",
        "/a)(b",
        "/a(",
        "*",
    ]
    paths = [
        "".join(p)
        for size in range(4)
        for p in itertools.product("/ab|\n", repeat=size)
    ]
    cases = list(itertools.product(regexes, paths))
    rules = [
        b.route_rule(n, regex, function_name=regex) for n, regex in enumerate(regexes)
    ]
    rows = [
        b.request(n, function_name=regex, path=path)
        for n, (regex, path) in enumerate(cases)
    ]

    def get_expected_match(regex, path):
        try:
            match = re.fullmatch(regex, path, re.DOTALL)
        except re.error:
            match = None
        return bool(match), (match[1] or None) if match and match.groups() else None

    df = match_route_table(frame("requests", rows), frame("route_rules", rules))
    actual = b.collect_sorted(
        df, "request_id", F.col("rule_id").isNotNull(), "route_param"
    )
    assert [
        case
        for case, result in zip(cases, actual)
        if result != get_expected_match(*case)
    ] == []


def test_selects_rule_by_lowest_priority_then_id_regardless_of_method(
    frame, either_join
):
    rules = [b.route_rule(1, "/.*", priority=2), b.route_rule(3, "/a", priority=1)]
    rules.append(b.route_rule(2, "/a+", priority=1, methods=["GET", None]))
    rows = [b.request(0, path="/a")] * 2 + [
        b.request(1, path="/b"),
        b.request(2, path="a"),
    ]
    df = match_route_table(frame("requests", rows), frame("route_rules", rules))
    assert b.collect_sorted(df, "request_id", "rule_id", "method_allowed") == [
        (2, False),
        (2, False),
        (1, True),
        (None, False),
    ]


def test_repeated_regex_group_handles_very_long_paths(frame, either_join):
    rules = [
        b.route_rule(1, "(/a|/b)+/end"),
        b.route_rule(2, "(?:/[a-z]+)*"),
        b.route_rule(3, "/(.).*"),
    ]
    paths = ["/a/b/end", "/a/b" * 50_000 + "/end", "/c" * 100_000, "/c" * 100_000 + "7"]
    rows = [b.request(n, path=path) for n, path in enumerate(paths)]
    rows.append(b.request(9, path=paths[1], function_name="without rules"))
    df = match_route_table(frame("requests", rows), frame("route_rules", rules))
    expected = [(1, "/b"), (1, "/b"), (2, None), (3, "c"), (None, None)]
    assert b.collect_sorted(df, "request_id", "rule_id", "route_param") == expected


def test_route_list_and_route_table_agree_across_path_lengths(frame):
    cases = {
        (r"/w(/\w+)+", "/w/", "a"): True,
        (r"/w(/\w+)+", "/w/", "é"): False,
        (r"/v/\w+", "/v/", "é"): False,
        (r"/p(/\p{Ll}+)+", "/p/", "é"): True,
        ("/c(/[[:lower:]]+)+", "/c/", "c"): True,
        ("/n(/[a-z&&[^x]]+)+", "/n/", "c"): False,
        ("/f(/[a-z]+|/[0-9]+)+", "/f", "/7"): True,
        ("/s/.{2,}", "/s/", "a📦"): True,
    }
    paths = {
        prefix
        + unit
        * ((size - len(prefix)) // len(unit.encode())): regex if matches else None
        for (regex, prefix, unit), matches in cases.items()
        for size in (10, 256, 257, 200_000)
    }
    requests_df = frame(
        "requests", [b.request(n, path=path) for n, path in enumerate(paths)]
    )
    regexes = sorted({regex for regex, _, _ in cases})
    rules = [b.route_rule(n, regex, route_id=regex) for n, regex in enumerate(regexes)]
    rules.append(b.route_rule(-1, r"\p{Lower}|.*"))
    list_matches, table_matches = (
        b.collect_sorted(matched_df, "request_id", "route_id", "route_param")
        for matched_df in (
            match_routes(requests_df, [Route(regex, regex) for regex in regexes]),
            match_route_table(requests_df, frame("route_rules", rules)),
        )
    )
    assert list_matches == table_matches
    assert [route_id for route_id, _ in list_matches] == list(paths.values())
    with pytest.raises(ValueError, match="invalid regex"):
        Route("java", r"\p{Lower}")


def test_non_ascii_characters_do_not_match_ascii_header_names(spark):
    def has_case(character):
        return character.lower() != character or character.upper() != character

    cased_chars = [(chr(code),) for code in range(128, 0x20000) if has_case(chr(code))]
    df = spark.createDataFrame(cased_chars, "name string").select(
        F.array(F.struct("name", F.lit("found").alias("value"))).alias("headers")
    )
    assert df.filter(
        F.concat(*map(header, "abcdefghijklmnopqrstuvwxyz")) != ""
    ).isEmpty()


def test_merge_headers_preserves_order_and_redacts_credentials(frame):
    headers = [("B", "2"), ("Cookie", "x"), None, ("b", "1, 1"), (None, "x")]
    headers += [("COOKIE", None), ("", "e")]
    rows = [b.request(0, headers=headers), b.request(1, headers=[None])]
    merged = b.collect_sorted(
        merge_headers(frame("requests", rows)), "request_id", "merged_headers"
    )
    assert [dict(entries) for entries in merged] == [
        {"": ["e"], "b": ["2", "1, 1"], "cookie": ["***", ""]},
        {},
    ]
