"""Small input datasets for the report queries, with manually calculated expected results.

Each example function is named after its query and returns the input tables and the expected rows.
All tokens, passwords and addresses are synthetic.
"""

import hashlib
from datetime import date

from tests import builders as b
from tests.builders import at

EXAMPLES = {}

DAY, HOUR = 86400, 3600
EIGHTH, NINTH = date(2025, 3, 8), date(2025, 3, 9)
MIDNIGHT_SECONDS = 1_741_478_400
ANN = b.bearer({"sub": "ann"})
INVALID_HEADER_ERROR = "Invalid Authorization header"


def example(build):
    EXAMPLES[build.__name__] = build
    return build


def with_duplicate(rows):
    """Return the rows with the first row repeated at the end to simulate duplicate delivery."""
    return [*rows, rows[0]]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def request_with_claims(
    number, ts=b.MIDNIGHT, peer_ip="a", path="/v1/template/url", **claims
):
    return b.request(
        number, ts, authorization=b.bearer(claims), peer_ip=peer_ip, path=path
    )


def deployment(number, offset_seconds):
    return {
        "deployment_id": number,
        "function_name": "orders",
        "deployed_at": at(offset_seconds),
    }


@example
def auth_failure_report():
    peers = ["b", "b", "B", "B", None]
    rows = [b.request(n, peer_ip=peer) for n, peer in enumerate(peers)]
    rows += [
        b.request(5, authorization="Bearer x", peer_ip=None),
        b.request(6, authorization=ANN),
    ]
    rows += [b.request(7, path="/unprotected"), b.request(8, at(0, -1), peer_ip="c")]
    return {"requests": with_duplicate(rows)}, [
        (NINTH, "orders", INVALID_HEADER_ERROR, 5, 2, "B", 5 / 8),
        (NINTH, "orders", "Invalid JWT format", 1, 0, None, 1 / 8),
        (EIGHTH, "orders", INVALID_HEADER_ERROR, 1, 1, "c", 1.0),
    ]


@example
def expired_token_use():
    rows = [
        request_with_claims(1, sub="ann", exp=MIDNIGHT_SECONDS),
        request_with_claims(2, sub="", exp=-(2**63)),
        request_with_claims(3, sub="bob", exp=2**63 - 1),
        request_with_claims(4, sub="bob", exp="soon"),
        request_with_claims(5, sub="bob", exp=1, path="/elsewhere"),
        request_with_claims(6, at(0, -1), sub="ann", exp=MIDNIGHT_SECONDS),
    ]
    return {"requests": with_duplicate(rows)}, [
        ("orders", NINTH, 4, 1, 2, 1, -(2**63)),
        ("orders", EIGHTH, 1, 0, 0, 0, None),
    ]


@example
def unsigned_token_use():
    jwt_headers = [
        b"null",
        {"alg": 1},
        b'{"alg":"HS256","alg":"NoNe"}',
        {"alg": "HS256"},
    ]
    rows = [
        b.request(
            n, authorization=b.bearer({"sub": "ann"}, "", jwt_header), peer_ip=None
        )
        for n, jwt_header in enumerate(jwt_headers)
    ]
    rows += [
        request_with_claims(4),
        b.request(5, authorization=b.bearer({}, ""), method="GET"),
    ]
    flaws = ["unreadable_header", "no_algorithm", "algorithm_none", "empty_signature"]
    return {"requests": with_duplicate(rows)}, [
        (n, "orders", None, "ann", flaw) for n, flaw in enumerate(flaws)
    ]


@example
def tampered_tokens():
    rows = [
        request_with_claims(3, sub="root"),
        request_with_claims(2, sub="ann"),
        request_with_claims(1, at(1), sub="ann"),
    ]
    rows.append(request_with_claims(4, at(1), path="/elsewhere", sub="admin"))
    rows += [b.request(n, authorization=b.bearer({"n": n}, "")) for n in (5, 6)]
    rows += [b.request(n, authorization=b.bearer({}, "one-payload")) for n in (7, 8)]
    return {"requests": with_duplicate(rows)}, [(sha256("c2ln"), 3, 4, 2, "ann", 1)]


@example
def shared_tokens():
    token_uses = [
        (at(0), "a"),
        (at(HOUR, 1), "b"),
        (at(2 * HOUR), None),
        (at(2 * HOUR, 1), "a"),
    ]
    rows = [
        request_with_claims(n, ts, peer, sub="ann")
        for n, (ts, peer) in enumerate(token_uses)
    ]
    rows += [
        request_with_claims(4, at(2 * HOUR, 1), "c", sub="ann"),
        request_with_claims(5, sub="settled"),
    ]
    token_hash = sha256(ANN.removeprefix("Bearer "))
    return {"requests": with_duplicate(rows)}, [(token_hash, 4, 3, 2, at(2 * HOUR, 1))]


@example
def claim_profile():
    payloads = [rb'{"a":1,"\u0061":"x","A":null}', *[{"a": "y", "o": {"in": 1}}] * 2]
    payloads += [{"a": [], "t": True, "n": 0.5}, b"null", b'{"a":']
    rows = [
        b.request(n, at(n), authorization=b.bearer(payload))
        for n, payload in enumerate(payloads)
    ]
    return {"requests": with_duplicate(rows)}, [
        ("a", "string", 3, 2, at(0), at(2)),
        ("A", "null", 1, 1, at(0), at(0)),
        ("o", "object", 2, 1, at(1), at(2)),
        ("a", "array", 1, 1, at(3), at(3)),
        ("t", "boolean", 1, 1, at(3), at(3)),
        ("n", "number", 1, 1, at(3), at(3)),
    ]


@example
def subject_activity():
    rows = [
        request_with_claims(9, at(0), "a", sub="ann", role="owner"),
        request_with_claims(1, at(5), None, "/elsewhere", sub="ann", role="editor"),
        request_with_claims(2, at(5), "b", sub="ann") | {"function_name": "other"},
        request_with_claims(3, at(1), None, sub="Ann", role="member"),
        request_with_claims(4, sub=""),
        request_with_claims(5, sub=7),
    ]
    return {"requests": with_duplicate(rows)}, [
        ("ann", 3, 2, 2, 2, at(0), at(5), None),
        ("Ann", 1, 1, 1, 0, at(1), at(1), "member"),
    ]


@example
def identity_clusters():
    edges = [
        ("ann", "p"),
        ("bob", "p"),
        ("bob", "q"),
        ("Zoe", "q"),
        ("p", "r"),
        ("", "r"),
    ]
    edges += [("", "p"), ("lost", None)]
    rows = [
        request_with_claims(n, peer_ip=peer, sub=sub)
        for n, (sub, peer) in enumerate(edges)
    ]
    expected = [(sub, "Zoe", 3, 2) for sub in ("ann", "bob", "Zoe")]
    return {"requests": with_duplicate(rows)}, [*expected, ("p", "p", 1, 1)]


@example
def cors_denial_report():
    allowed_origin = ("Origin", "https://good.test")
    preflight_header = ("Access-Control-Request-Method", "POST")
    rows = [
        b.request(1, at(1), headers=[("Origin", "https://BAD.test")]),
        b.request(
            2,
            at(2),
            method="OPTIONS",
            headers=[("origin", "https://bad.test"), preflight_header],
        ),
        b.request(3, at(3), method="OPTIONS", headers=[preflight_header], peer_ip=None),
        b.request(4, at(4), method="PATCH", headers=[allowed_origin], path="/unrouted"),
        b.request(5, at(5), headers=[allowed_origin]),
    ]
    tables = {
        "requests": with_duplicate(rows),
        "route_rules": [b.route_rule(1, "/v1/.*")],
        "cors_policies": [
            {"function_name": "orders", "allowed_origins": ["https://good.*"]}
        ],
    }
    return tables, [
        ("orders", "https://bad.test", "origin", 1, 1, 1, 1, at(2)),
        ("orders", "", "origin", 1, 0, 0, 0, at(3)),
        ("orders", "https://good.test", "method", 0, 1, 0, 1, at(4)),
    ]


@example
def traffic_rollup():
    rows = [b.request(1, authorization=ANN, body=b"12345"), b.request(2, body=b"12")]
    rows.append(b.request(3, at(0, -1), path="/nowhere", peer_ip=None))
    return {"requests": with_duplicate(rows)}, [
        (4, "orders", NINTH, "template_url", "handled", 1, 0, 1, 5),
        (4, "orders", NINTH, "template_url", "unauthorized", 1, 1, 1, 2),
        (4, "orders", EIGHTH, "none", "not_found", 1, 1, 0, 0),
        (3, "orders", NINTH, "template_url", None, 2, 1, 1, 7),
        (3, "orders", EIGHTH, "none", None, 1, 1, 0, 0),
        (2, "orders", NINTH, None, None, 2, 1, 1, 7),
        (2, "orders", EIGHTH, None, None, 1, 1, 0, 0),
        (1, "orders", None, None, None, 3, 2, 1, 7),
        (0, None, None, None, None, 3, 2, 1, 7),
    ]


@example
def recording_quality():
    rows = [
        b.request(1, stored_at=at(60, 1), body_read_error=""),
        b.request(2, stored_at=at(60)),
    ]
    invocations = [b.invocation(1, b"abc", at(0, -1), stored_at=at(-1, -1))]
    return {"requests": with_duplicate(rows), "invocations": invocations}, [
        ("requests", "orders", NINTH, 3, 2, 1, 60_000_001, 1, 0),
        ("invocations", "orders", EIGHTH, 1, 1, 0, -1_000_000, 0, 3),
    ]


@example
def replay_sample():
    # When IDs 1 to 22 are ordered by SHA-256 hash, 20 (f5ca...) and 5 (ef2d...) sort last.
    rows = [b.request(n, path="/x") for n in range(1, 23)] + [
        b.request(30, method="BREW")
    ]
    sampled_rows = [
        (n, "orders", "not_found", "POST", "/x", 1.1)
        for n in range(1, 23)
        if n not in (5, 20)
    ]
    method_not_allowed_row = (
        30,
        "orders",
        "method_not_allowed",
        "BREW",
        "/v1/template/url",
        1.0,
    )
    return {"requests": with_duplicate(rows)}, [*sampled_rows, method_not_allowed_row]


@example
def config_change_impact():
    rows = [
        request_with_claims(7, sub="ann"),
        request_with_claims(3, peer_ip=None, sub=""),
    ]
    rows += [
        request_with_claims(4, path="/new", sub="bob"),
        b.request(5, path="/never"),
    ]
    return {
        "requests": with_duplicate(rows),
        "route_rules": [b.route_rule(1, "/new")],
    }, [
        ("orders", "handled", "not_found", 2, 1, 1, 3),
        ("orders", "not_found", "handled", 1, 1, 1, 4),
        ("orders", "not_found", "not_found", 1, 1, 0, 5),
    ]


@example
def route_coverage():
    rules = [
        b.route_rule(1, "/.*", priority=20),
        b.route_rule(2, "/a", methods=[]),
        b.route_rule(3, "/a|/z"),
    ]
    rules.append(b.route_rule(4, "/a", function_name="idle"))
    rows = [
        b.request(n, at(n), path=path) for n, path in enumerate(["/a", "/b", "/a", "b"])
    ]
    return {"requests": with_duplicate(rows), "route_rules": rules}, [
        (1, "orders", "route1", 3, 1, at(1), "used"),
        (2, "orders", "route2", 2, 2, at(2), "used"),
        (3, "orders", "route3", 2, 0, None, "shadowed"),
        (4, "idle", "route4", 0, 0, None, "unused"),
    ]


@example
def top_not_found_paths():
    paths = [
        "/j",
        "/1/22/x",
        "/3/4/x",
        "/4a",
        "/٣",
        "/B",
        *(f"/{letter}" for letter in "abcdefgh"),
    ]
    rows = [
        b.request(n, path=path, peer_ip={1: "a"}.get(n)) for n, path in enumerate(paths)
    ]
    single_hit_paths = ["/4a", "/B", "/a", "/b", "/c", "/d", "/e", "/f", "/g"]
    return {"requests": with_duplicate(rows)}, [
        ("orders", 1, "/:id/:id/x", 2, 1),
        *[
            ("orders", rank, path, 1, 0)
            for rank, path in enumerate(single_hit_paths, 2)
        ],
    ]


@example
def peer_sessions():
    url = "/v1/template/url"
    next_session_ts = at(HOUR, 1)
    rows = [
        b.request(2, peer_ip="a"),
        b.request(1, peer_ip="a", path="/in"),
        request_with_claims(3, at(1800)),
    ]
    rows += [
        request_with_claims(4, next_session_ts),
        b.request(5, next_session_ts, peer_ip="a"),
        b.request(6, peer_ip=None),
    ]
    return {"requests": with_duplicate(rows)}, [
        ("a", at(0), at(1800), 3, "/in", 1, 1, "handled", True),
        ("a", next_session_ts, next_session_ts, 2, url, 1, 1, "unauthorized", False),
    ]


@example
def peak_request_rate():
    timestamps_by_peer = {
        "a": [at(0), at(60), at(120)],
        "b": [at(0), at(60, -1), at(500), at(500)],
    }
    events = [
        (peer, ts)
        for peer, timestamps in timestamps_by_peer.items()
        for ts in timestamps
    ] + [(None, at(0))]
    rows = [b.request(n, ts, peer_ip=peer) for n, (peer, ts) in enumerate(events)]
    return {"requests": with_duplicate(rows)}, [
        ("a", 3, 1, at(0)),
        ("b", 4, 2, at(60, -1)),
    ]


@example
def health_probe_gaps():
    timestamps = [at(-40), at(-10), at(20, 1), at(20 + HOUR, 1), at(20 + 2 * HOUR, 2)]
    paths = ["/health/liveness", "/health/readiness"]
    rows = [
        b.request(n, ts, path=paths[n % 2], peer_ip="a")
        for n, ts in enumerate(timestamps)
    ]
    rows += [
        b.request(8, at(0), peer_ip="a"),
        b.request(9, at(0), path=paths[0], peer_ip="b"),
    ]
    rows += [b.request(n, at(n), path=paths[0], peer_ip=None) for n in (10, 90)]
    return {"requests": with_duplicate(rows)}, [
        ("orders", "a", at(-10), at(20, 1), 30_000_001),
        ("orders", "a", at(20, 1), at(20 + HOUR, 1), 3_600_000_000),
    ]


@example
def traffic_anomalies():
    # Hour 0 (counts 1, 2, 3, 11) has median 2.5 and MAD 1; hour 1 has median 8 and MAD 0.
    counts_by_hour = {0: [1, 2, 3, 11], 1: [8, 0, 8, 8], 2: [0, 0, 7, 0]}
    timestamps = [
        at(day * DAY + hour * HOUR)
        for hour, daily_counts in counts_by_hour.items()
        for day, count in zip((0, 1, 2, 5), daily_counts)
        for _ in range(count)
    ]
    return {
        "requests": with_duplicate(
            [b.request(n, ts) for n, ts in enumerate(timestamps)]
        )
    }, [
        ("orders", at(5 * DAY), 11, 2.5, 8.5),
        ("orders", at(DAY + HOUR), 0, 8.0, -8.0),
    ]


@example
def trigger_activity():
    rows = [
        b.change_invocation(1, at(0), "CREATE", ["a", "a", 1], user_id="u"),
        b.change_invocation(2, at(1), "CREATE", ["a", "b"], user_id=7),
        b.change_invocation(3, at(0, -1), "create", None),
        *[b.invocation(n, body) for n, body in enumerate([b"null", b"{}", b"{"], 4)],
    ]
    return {"invocations": with_duplicate(rows)}, [
        (NINTH, "order", "AFTER", "CREATE", 2, 2, 1),
        (EIGHTH, "order", "AFTER", "create", 1, 0, 0),
        (NINTH, None, None, None, 2, 0, 0),
    ]


@example
def payload_schema_profile():
    bodies = [
        b'{"a/~":1,"a/~":[1,2,{"b":null}]}',
        b'{"a/~":[3],"A":true}',
        b"null",
        b"[1]",
    ]
    rows = [b.invocation(n, body, at(n)) for n, body in enumerate(bodies)]
    return {"invocations": with_duplicate(rows)}, [
        ("orders", "$", "object", 2, 2, at(0), at(1)),
        ("orders", "$", "null", 1, 1, at(2), at(2)),
        ("orders", "$/a~1~0", "array", 2, 2, at(0), at(1)),
        ("orders", "$/a~1~0/*", "number", 2, 3, at(0), at(1)),
        ("orders", "$/a~1~0/*", "object", 1, 1, at(0), at(0)),
        ("orders", "$/a~1~0/*/b", "null", 1, 1, at(0), at(0)),
        ("orders", "$/A", "boolean", 1, 1, at(1), at(1)),
    ]


@example
def retried_invocations():
    rows = [
        b.invocation(n, b"{", ts) for n, ts in [(5, at(0)), (4, at(0)), (1, at(120))]
    ]
    rows += [b.invocation(2, b"{", at(240, 1)), b.invocation(3, b"{ ", at(1))]
    rows += [b.invocation(6, b"{", at(200), body_read_error=""), b.invocation(7, b"")]
    rows += [b.invocation(8, b"{", function_name="other"), b.invocation(9, b"")]
    return {"invocations": with_duplicate(rows)}, [(4, 1, "orders", 3, at(0), at(120))]


@example
def unfinished_changes():
    before_event = {"table_slug": "order", "phase": "BEFORE", "action": "UPDATE"}
    object_ids = ["now", "just", "late", "late", "early", "other"]
    rows = [
        b.invocation(5, {"data": before_event | {"object_ids": object_ids}}, at(-2)),
        b.change_invocation(1, at(-2), "UPDATE", ["now"]),
        b.change_invocation(2, at(3), "UPDATE", ["just"]) | {"function_name": "other"},
        b.change_invocation(3, at(3, 1), "UPDATE", ["late"]),
        b.change_invocation(4, at(-2, -1), "UPDATE", ["early"]),
        b.change_invocation(6, at(0), "DELETE", ["other"]),
    ]
    return {"invocations": with_duplicate(rows)}, [
        (5, object_id, at(-2), "order", "UPDATE")
        for object_id in ("late", "early", "other")
    ]


@example
def object_state_history():
    changes = [
        (0, "CREATE", {"state": "new"}),
        (60, "UPDATE", {"state": "new", "amount": 1}),
        (120, "UPDATE", {"state": "paid"}),
        (120, "UPDATE", {"state": 7}),
        (180, "DELETE", {}),
        (240, "UPDATE", {"amount": 2}),
        (300, "UPDATE", {"amount": 3}),
    ]
    rows = [
        b.change_invocation(n, at(offset_seconds), action, ["a"], fields=fields)
        for n, (offset_seconds, action, fields) in enumerate(changes)
    ]
    return {"invocations": with_duplicate(rows[::-1])}, [
        ("order", "a", 1, "new", at(0), at(120)),
        ("order", "a", 2, "paid", at(120), at(120)),
        ("order", "a", 3, None, at(120), at(180)),
        ("order", "a", 4, None, at(240), None),
    ]


@example
def many_to_many_links():
    append = "APPEND_MANY2MANY"
    remove = "DELETE_MANY2MANY"
    rows = [
        b.change_invocation(
            1, at(1), append, ["a", "b"], related_ids=["x", "y", "z", 7]
        ),
        b.change_invocation(2, at(2), remove, ["a"], related_ids=["y"]),
        b.change_invocation(3, at(2), append, ["a"], related_ids=["x", "y", "z"]),
        b.change_invocation(4, at(2), remove, ["a"], related_ids=["z"]),
        b.change_invocation(5, at(3), "DELETE", ["b", "x"]),
        b.change_invocation(6, at(4), remove, ["a"]),
    ]
    return {"invocations": with_duplicate(rows)}, [
        ("order", "a", "x", at(1)),
        ("order", "a", "y", at(2)),
    ]


@example
def invocation_cascades():
    parents = {2: 1, 1: None, 3: 2, 4: 99, 5: 5, 6: 7, 7: 6, 8: 7}
    rows = [b.invocation(n, parent_id=parent) for n, parent in parents.items()]
    return {"invocations": with_duplicate(rows)}, [
        *[(1, 1, 0, 3), (2, 1, 1, 3), (3, 1, 2, 3), (4, 4, 0, 1)],
        *[(n, None, None, None) for n in (5, 6, 7, 8)],
    ]


@example
def function_reach():
    calls = [
        (2, "b", 1),
        (1, "a", 99),
        (3, "b", 1),
        (4, "b", None),
        (5, "c", 4),
        (6, "b", 5),
    ]
    rows = [
        b.invocation(n, function_name=name, parent_id=parent)
        for n, name, parent in calls
    ]
    return {"invocations": with_duplicate(rows)}, [
        *[("a", "b", 1, 2), ("a", "c", 2, 0), ("b", "c", 1, 1)],
        *[("c", "b", 1, 1), ("b", "b", 2, 0), ("c", "c", 2, 0)],
    ]


@example
def log_completeness():
    rows = [b.log_line(2, None, 1, at(-1)), b.log_line(5, "", 1, at(1))]
    rows += [b.log_line(1, "", 2), b.log_line(2, "", 2), b.log_line(2, "", 3)]
    return {"log_lines": with_duplicate(rows)}, [
        ("orders", EIGHTH, 1, 1, 2, 1, 3),
        ("orders", NINTH, 2, 1, 3, 0, 1),
    ]


def config_line(password, enabled="true"):
    return (
        f"Config:  &{{{{orders}} {{cache.test 6379 app {password} {enabled}}} orders}}"
    )


@example
def secret_leak_report():
    lines = [
        "eyJa.b and eyJc",
        config_line("eyJpassword"),
        config_line(""),
        "EYJ",
        None,
    ]
    rows = [b.log_line(n, line, 1, at(n)) for n, line in enumerate(lines)]
    rows.append(b.log_line(1, "cut at eyJ", 2, at(9)))
    return {"log_lines": with_duplicate(rows)}, [
        ("orders", "token", 3, 2, at(0), at(9)),
        ("orders", "password", 1, 1, at(1), at(1)),
    ]


@example
def cache_settings_in_use():
    error_line = b.record_line("error", "Error creating cache client: refused")
    rows = [
        b.log_line(1, config_line("one"), 1, at(1)),
        b.log_line(2, config_line("", "false"), 1, at(2)),
        b.log_line(1, config_line("two"), 2, at(3)),
        b.log_line(2, error_line, 2, at(4)),
        b.log_line(1, config_line("", "false"), 3, at(5)),
        b.log_line(2, error_line, 4, at(6)),
    ]
    return {"log_lines": with_duplicate(rows)}, [
        ("orders", "cache.test:6379", "app", True, True, 2, 1, at(1), at(3)),
        ("orders", "cache.test:6379", "app", False, False, 1, 0, at(5), at(5)),
    ]


@example
def crash_groups():
    stack_frame = "\t/app/handlers/a.go:12 +0x1"
    rows = [
        b.log_line(1, b.crash_header("index 3 of 20"), 1, at(10)),
        b.log_line(2, stack_frame, 1),
        b.log_line(3, b.crash_header("index 44 of 5"), 1, at(30)),
        b.log_line(4, stack_frame, 1),
        b.log_line(1, b.crash_header("index 3 of 20"), 2, at(10, -1)),
        b.log_line(3, stack_frame, 2),
    ]
    deployments = [deployment(7, 10), deployment(8, 10), deployment(1, 20)]
    return {"log_lines": with_duplicate(rows), "deployments": deployments}, [
        ("orders", "/app/handlers/a.go:12", "index # of #", 2, 1, at(10), at(30), 8),
        ("orders", "unknown", "index # of #", 1, 1, at(10, -1), at(10, -1), None),
    ]


def access_lines(*entries):
    rows = [
        b.log_line(n, b.access_line(*args), ts=ts)
        for n, (ts, *args) in enumerate(entries, 1)
    ]
    return with_duplicate(rows)


@example
def daily_service_levels():
    rows = access_lines(
        *[(at(0), f"{n}ns", 500 if n <= 5 else 499) for n in range(1, 21)],
        (at(0), "1s", 500, "http://h/health/liveness"),
        (at(6 * DAY), "1.5µs", 200),
        (at(7 * DAY), "1m0.5s", 503),
    )
    return {"log_lines": rows}, [
        ("orders", NINTH, 20, 5, 10, 19, 20, 0.75),
        ("orders", date(2025, 3, 15), 1, 0, 1500, 1500, 1500, 16 / 21),
        ("orders", date(2025, 3, 16), 1, 1, *[60_500_000_000] * 3, 0.5),
    ]


@example
def deployment_comparison():
    rows = access_lines(
        (at(10), "1ns", 500),
        (at(20, -1), "9ns", 200),
        (at(30), "4ns", 200),
        (at(9), "1s", 500),
    )
    deployments = [
        deployment(5, 10),
        deployment(6, 10),
        deployment(2, 20),
        deployment(1, 30),
    ]
    return {"log_lines": rows, "deployments": deployments}, [
        (6, "orders", 2, 0.5, 9, None, None, None),
        (1, "orders", 1, 0.0, 4, 6, 0.5, 9),
    ]


@example
def peak_concurrency():
    rows = access_lines(
        (at(1), "2s"), (at(2), "1s"), (at(10), "3s"), (at(9), "1001ns"), (at(10), "0s")
    )
    return {"log_lines": rows}, [("orders", 5, 2, at(9, -2), 6_000_000)]


@example
def cold_starts():
    access_line = b.access_line()
    lines_by_instance = {
        1: [(1, "", 0), (2, access_line, 4), (3, access_line, 3), (4, None, 10)],
        2: [(1, "", 0), (5, access_line, 7)],
        3: [(1, "", 0), (2, "", 1)],
        4: [(2, access_line, 0)],
        5: [(1, "", -1)],
    }
    rows = [
        b.log_line(line_no, line, instance, at(0, micros))
        for instance, lines in lines_by_instance.items()
        for line_no, line, micros in lines
    ]
    return {"log_lines": with_duplicate(rows)}, [
        ("orders", NINTH, 3, 2, 4, 7, 18),
        ("orders", EIGHTH, 1, 0, None, None, 0),
    ]
