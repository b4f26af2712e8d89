"""Route matching takes linear time, even on adversarial paths. Rules and paths are synthetic."""

import itertools
import random
import re
import time
from collections import Counter

import pytest

from callsift.operators import lookup, path_patterns
from callsift.operators.path_patterns import is_plain
from callsift.operators.route_tables import match_route_table
from callsift.operators.routes import DEFAULT_ROUTES, Route, match_routes
from callsift.sources.tables import load
from tests import builders as b

FILES_REGEX = "/files/(.*)/(.*)/(.*)[.]json"


@pytest.mark.parametrize(
    "regex",
    [
        "",
        "(.*)[.]json",
        "/([^/]+)/([^/]+)/(.*)",
        r"/\d+[a-z]+\d*",
        "/v1(/.*)?",
        "[à-é]*ê[à-é]*",
    ]
    + [route.path_regex for route in DEFAULT_ROUTES],
)
def test_non_overlapping_quantifiers_are_jvm_safe(regex):
    assert is_plain(regex)


@pytest.mark.parametrize(
    "regex",
    [
        FILES_REGEX,
        "a*a*b",
        r"\w+\d+x",
        "[^/]*-[^/]*/",
        "[à-ê]*ê[é-ü]*x",
        "[^a]*[^b]*c",
        "(.*)(/x)?(.*)y",
    ]
    + [
        "(a|a)" * 40 + "b",
        "(|)" * 40,
        "a?" * 30 + "a" * 30,
        "(a+)+",
        "a{2}",
        "a(",
        "a" * 300,
    ],
)
def test_ambiguous_or_unsupported_patterns_are_not_jvm_safe(regex):
    assert not is_plain(regex)


def random_regex(rng, depth=0):
    """Generate (part, quantifier) pairs, where each part is an atom or a list of alternatives."""

    def generate_part():
        if depth < 1 and rng.random() < 0.25:
            return [random_regex(rng, 1) for _ in range(rng.randint(1, 2))], rng.choice(
                ["", "?"]
            )
        return rng.choice(["a", "b", "c", ".", "[ab]", "[^a]"]), rng.choice(
            ["", "", "*", "+", "?"]
        )

    return [generate_part() for _ in range(rng.randint(1, 3 - depth))]


def written(parts):
    def render_part(part):
        return part if isinstance(part, str) else f"({'|'.join(map(written, part))})"

    return "".join(render_part(part) + quantifier for part, quantifier in parts)


def backtrack(parts, path, start, attempts, group_key=()):
    """Yield the end offset of every possible match, counting attempts per atom and offset."""
    if not parts:
        yield start
        return
    (part, quantifier), ends = parts[0], [start] * (parts[0][1] in ("*", "?"))
    if isinstance(part, list):
        for index, alternative in enumerate(part):
            ends += backtrack(
                alternative, path, start, attempts, (*group_key, len(parts), index)
            )
    else:
        for end in itertools.count(start) if quantifier in ("*", "+") else [start]:
            attempts[*group_key, len(parts), end] += 1
            if not re.fullmatch(part, path[end : end + 1]):
                break
            ends.append(end + 1)
    for end in ends:
        yield from backtrack(parts[1:], path, end, attempts, group_key)


def test_is_plain_agrees_with_reference_backtracker():
    rng, result_counts = random.Random(5), Counter()
    paths = ["".join(letters) for letters in itertools.product("abc", repeat=6)]

    def has_repeated_attempt(parts, path):
        attempts = Counter()
        list(backtrack(parts, path, 0, attempts))
        return max(attempts.values()) > 1

    for _ in range(150):
        parts = [*random_regex(rng), ("x", "")]
        result_counts[is_safe := is_plain(written(parts))] += 1
        assert is_safe != any(
            has_repeated_attempt(parts, path) for path in paths
        ), written(parts)
    assert min(result_counts.values()) > 15


@pytest.mark.parametrize("rules_in", ["list", "small table", "large table"])
def test_route_matching_avoids_catastrophic_backtracking(frame, monkeypatch, rules_in):
    if rules_in == "large table":
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr(path_patterns, "MAX_EXAMINED_IN_PLAN", 1)
    regexes = [FILES_REGEX, "/" + "(a|a)" * 40 + "b", "/plain/([^/]+)"]
    long_path = "/files/" + "/" * 200_000
    paths = [
        long_path,
        f"{long_path}x.json",
        "/files/a/b/c/d.json",
        "/" + "a" * 41,
        "/plain/7",
    ]
    requests_df = frame(
        "requests", [b.request(n, path=path) for n, path in enumerate(paths)]
    )
    if rules_in == "list":
        matched_df = match_routes(
            requests_df, [Route("any", regex) for regex in regexes]
        )
    else:
        rules = [b.route_rule(n, regex) for n, regex in enumerate(regexes)]
        matched_df = match_route_table(requests_df, frame("route_rules", rules))

    start_time = time.monotonic()
    route_params = b.collect_sorted(matched_df, "request_id", "route_param")
    assert route_params == [None, "/" * 199_998, "a/b", None, "7"]
    # Backtracking would take most of a year; the limit allows for worker startup on a busy machine.
    assert time.monotonic() - start_time < 20


def test_recorded_rules_require_no_python_udf(spark, recorded, capsys):
    tables = (
        load(spark, recorded("sf0.001"), name) for name in ("requests", "route_rules")
    )
    match_route_table(*tables).explain()
    assert "Python" not in capsys.readouterr().out
