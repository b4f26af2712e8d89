"""A small edge-case dataset with ties, boundary values, nulls, duplicates and one skewed key.

All values, including the tokens, passwords and malformed text, are synthetic test data.
"""

import base64
import random
from datetime import datetime, timedelta

from tests import builders as b

FUNCTIONS = ["orders", "orders", "orders", "billing", "größe"]
PEERS = ["10.0.0.1"] * 4 + ["10.0.0.2", "2001:db8::1", "ann", "", None]
PATHS = ["/v1/template/url"] * 9 + [
    "/health/readiness",
    "/health/x\nliveness",
    "/health/liveness/",
    "/v1/template/url\n",
    "/v1/template",
    "/items/12",
    "/items/12/34/x5",
    "7/٣",
    "",
]
# Gaps between consecutive rows: the reports' thresholds, used exactly or plus one microsecond.
_BOUNDARY_SECONDS = [5, 10, 30, 60, 120, 1800, 3600]


def _generate_timestamps(rng, count):
    ts = b.at(-7200)
    for _ in range(count):
        if rng.random() < 0.25:
            ts += timedelta(
                seconds=rng.choice(_BOUNDARY_SECONDS),
                microseconds=rng.choice([0, 0, 1]),
            )
        elif rng.random() < 0.006:
            ts += timedelta(days=rng.choice([1, 3]))
        else:
            ts += timedelta(seconds=rng.choice([0, 0, 0, 0, 1, 5]))
        yield ts


def _random_stored_at(rng, ts):
    lag = rng.choice([0, 0, 0, 1, -90, 60, 3600, 2 * 86400])
    return ts + timedelta(seconds=lag, microseconds=rng.choice([0, 1]))


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * 40
    rng.shuffle(rows)
    return rows


def _random_authorization(rng, ts):
    epoch_seconds = (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)
    claims = {
        "sub": rng.choice(
            ["ann", "ann", "ann", "Ann", "bob ", "📦", "～", "", 7, None]
        ),
        "role": rng.choice(["member", "owner", "Owner", ["owner"], None]),
        "exp": rng.choice(
            [
                1,
                1,
                epoch_seconds,
                epoch_seconds + 1,
                2**63 - 1,
                -(2**63),
                2**63,
                1.5,
                "1",
            ]
        ),
        "scopes": rng.choice([["a", 1, None, "a", ["b"]], [], "a"]),
        "profile": rng.choice([{"locale": "uk"}, {"locale": 1}, "uk"]),
        "a/b~": True,
    }
    sampled_claims = {
        name: value for name, value in claims.items() if rng.random() < 0.8
    }
    jwt_header = rng.choice(
        [None, None, {"alg": "NoNe"}, {"alg": 1}, b"null", b"{", {"typ": "JWT"}]
    )
    return rng.choice(
        [b.bearer({"sub": "ann", "role": "editor"})] * 4
        + [b.bearer(sampled_claims, rng.choice(["c2ln", "b3RoZXI", ""]), jwt_header)]
        * 5
        + [
            b.bearer(b'{"sub":"ann","sub":"a\xffb"}'),
            b.bearer(b" null "),
            b.bearer(b"{}x"),
        ]
        + ["Bearer a.b", "Bearer h.e30=.s", "bearer h.e30.s", "", None, None]
    )


def _generate_requests(rng):
    rows = []
    for request_id, ts in zip(
        rng.sample(range(-50, 5000), 1200), _generate_timestamps(rng, 1200)
    ):
        optional_headers = [
            (
                "ORIGIN",
                rng.choice(
                    ["https://a.test"] * 5 + ["https://A.test", "https://İ.x", ""]
                ),
            ),
            (
                "Access-Control-Request-Method",
                rng.choice(["POST", "post", "PATCH", None]),
            ),
            (
                "access-control-request-headers",
                rng.choice(["Origin, ,x-api-KEY", "x-other"]),
            ),
            rng.choice(
                [None, (None, "x"), ("CooKie", "a"), ("cookie", "b"), ("origin", None)]
            ),
        ]
        row = b.request(
            request_id,
            ts,
            authorization=_random_authorization(rng, ts),
            headers=[header for header in optional_headers if rng.random() < 0.8],
            stored_at=_random_stored_at(rng, ts),
            function_name=rng.choice(FUNCTIONS),
            peer_ip=rng.choice(PEERS),
            method=rng.choice(
                ["POST"] * 6 + ["OPTIONS", "OPTIONS", "GET", "post", "BREW"]
            ),
            path=rng.choice(PATHS),
            body=rng.choice(
                [
                    None,
                    b"",
                    b"null",
                    b"[]",
                    b'{"data":{"url":""}}',
                    b'{"data":{"url":5}}',
                ]
                + [
                    '{"data":{"url":"📦\\ud83d\\udce6é"}}'.encode(),
                    b'{"data":{"url":"\xe2\x82x"}}',
                ]
            ),
            body_read_error=rng.choice([None] * 8 + ["", "cut"]),
        )
        rows.append(row | {"headers": None} if rng.random() < 0.03 else row)
    return _add_duplicates(rng, rows)


def _random_change_payload(rng):
    fields = {
        "state": rng.choice(["open", "open", "held", "", None, 3]),
        "amount": rng.choice([1, -2, 2**63, 1.0, "3", None]),
        "a/b~": [[{"*": None}], [], "x: 1", -1e-7],
    }
    ids = ["depot", "depot", "depot", "a", "A", "", 5, None]
    data = {
        "table_slug": rng.choice(["order"] * 6 + ["Order", None]),
        "phase": rng.choice(["AFTER"] * 4 + ["BEFORE", "BEFORE", "after"]),
        "action": rng.choice(
            ["UPDATE", "UPDATE", "MULTIPLE_UPDATE", "CREATE", "DELETE", "MOVE"]
            + ["APPEND_MANY2MANY", "APPEND_MANY2MANY", "DELETE_MANY2MANY"]
        ),
        "object_ids": rng.choices(ids, k=rng.randrange(3)) + [f"o{rng.randrange(40)}"],
        "related_ids": rng.choices(ids, k=rng.randrange(4)),
        "user_id": rng.choice(["u1", "u2", 3]),
        "fields": {name: value for name, value in fields.items() if rng.random() < 0.5},
    }
    return {
        "data": {name: value for name, value in data.items() if rng.random() < 0.95}
    }


def _generate_invocations(rng):
    ids, rows = rng.sample(range(5000), 900), []
    malformed_bodies = [
        None,
        b"",
        b"null",
        b"7",
        b"{}{}",
        b'{"data":[]}',
        b'{"data":{"a":1},"data":{}}',
    ]

    def random_parent_id(index):
        return rng.choice(
            [None, -1, ids[index], ids[69], rng.choice(ids[12:]), ids[index - 1]]
        )

    for index, ts in enumerate(_generate_timestamps(rng, 900)):
        retry_body = rows[-1]["body"] if rows else None
        rows.append(
            b.invocation(
                ids[index],
                rng.choice(
                    [_random_change_payload(rng)] * 7
                    + [retry_body, retry_body, rng.choice(malformed_bodies)]
                ),
                ts,
                stored_at=_random_stored_at(rng, ts),
                function_name=f"chain{index}" if index < 12 else rng.choice(FUNCTIONS),
                parent_id=ids[index - 1] if 0 < index < 70 else random_parent_id(index),
                body_read_error=rng.choice([None] * 20 + ["", 'a "quote"\\\n<é>']),
            )
        )
    rows[0]["parent_id"] = None
    return _add_duplicates(rng, rows)


def _random_log_entry(rng):
    duration = rng.choice(
        ["0ns", "1ns", "1000ns", "1.0019µs", "1s", "5s", "1m0s", "25m0.5s"]
    )
    url = rng.choice(
        ["http://h/p?x=1", "https://h/", "http://h/health/liveness", "http://h/eyJa"]
    )
    crash_header = b.crash_header(f"index {rng.randrange(99)}")
    stack = [
        "run()",
        "\t/lib/a.go:1 +0x1",
        "\t/app/handlers/a.go:7 +0x2",
        "\t/app/handlers/b.go",
    ]
    return rng.choice(
        [[b.access_line(duration, rng.choice([200, 404, 500]), url, "[::1]")]] * 8
        + [[crash_header, *rng.choices(stack, k=rng.randrange(4)), ""]] * 2
        + [
            [b.crash_header("nested"), stack[2]],
            [b.crash_header("")],
            [None],
            [""],
            ["an ERROR"],
        ]
        + [
            [b.access_line("9223372036854775808ns")],
            [b.access_line("5m")],
            ['{"level":"error"}'],
        ]
        + [
            [
                b.record_line(
                    "error", "Error: a, b, ErrorMessage: c, ErrorMessage: eyJd.e"
                )
            ]
        ]
        + [
            [" " + b.record_line("Error", "Request: eyJa.b-c_ eyJ")],
            ["Config: { 0   false}"],
        ]
        + [
            [b.record_line("error", "Error creating cache client: no route")],
            ["Config: none"],
        ]
        + [
            [
                "Config:  &{{f} {host 1 user eyJpassword true} {host 2 user second true} eyJx}"
            ]
        ]
    )


def _generate_log_lines(rng):
    rows = []
    for instance_id in range(30):
        function_name = rng.choice(FUNCTIONS)
        texts = [
            text
            for _ in range(9 if instance_id else 300)
            for text in _random_log_entry(rng)
        ]
        for line_no, (text, ts) in enumerate(
            zip(texts, _generate_timestamps(rng, len(texts))), start=1
        ):
            ts += timedelta(
                days=instance_id % 10, seconds=rng.choice([0] * 9 + [-4000])
            )
            padded = text + " \r" if text is not None and rng.random() < 0.1 else text
            if rng.random() < 0.95:
                rows.append(b.log_line(line_no, padded, instance_id, ts, function_name))
    return _add_duplicates(rng, rows)


def _generate_capture_lines(rng, requests):
    variations = [
        {},
        {"path": "/v1/template/url", "method": "POST", "headers": [{}, {"name": None}]},
        {
            "path": "/v1/template",
            "headers": [{"name": "AUTHORIZATION", "value": b.bearer({})}],
        },
        {
            "path": "/nowhere\n",
            "body": base64.b64encode(b"\xff\x00").decode(),
            "other": [1],
        },
        {"ts": "2025-04-01T00:00:00.000000", "body": "", "peer_ip": None},
        {"ts": "2025-02-30T00:00:00.000000"},
        {"method": None},
        {"body": "YQ"},
        {"headers": [None]},
    ]
    ids = [row["request_id"] for row in requests[:20]] + list(range(9000, 9020))
    texts = [
        b.capture_text(rng.choice(ids), **rng.choice(variations)) for _ in range(150)
    ]
    return b.capture_lines(
        *texts, None, "", "null", texts[0][:-1], b.capture_text(9100) + " \r"
    )


def generate_tables():
    rng = random.Random(7)
    requests = _generate_requests(rng)
    deployments = [(5, 0, True), (9, 0, None), (2, 9000, True), (1, 4 * 86400, False)]
    return {
        "requests": requests,
        "invocations": _generate_invocations(rng),
        "log_lines": _generate_log_lines(rng),
        "capture_lines": _generate_capture_lines(rng, requests),
        "peer_labels": [{"peer_ip": "10.0.0.1", "abusive": None}],
        "route_rules": [
            b.route_rule(1, "/health/(.*)", route_id="health", requires_token=True),
            b.route_rule(
                2, "/v1/template/url", methods=["GET", None], requires_token=True
            ),
            b.route_rule(3, "/v1(/.*)?", has_handler=False),
            b.route_rule(4, "/items/([0-9]+)|7/.", priority=5, methods=[]),
            b.route_rule(5, "/items/12"),
            b.route_rule(6, "(unclosed", priority=-1),
            b.route_rule(7, "(x?).*", function_name="billing", requires_token=True),
            b.route_rule(8, "/gone", function_name="retired"),
        ],
        "cors_policies": [
            {
                "function_name": "orders",
                "allowed_origins": ["HTTPS://a*.test", None, "https://i*"],
                "allowed_methods": ["post", None],
            },
            {
                "function_name": "billing",
                "allowed_methods": [],
                "allowed_headers": ["*"],
            },
        ],
        "deployments": [
            {
                "deployment_id": deployment_id,
                "function_name": "orders",
                "deployed_at": b.at(offset_seconds),
                "debug_build": debug_build,
            }
            for deployment_id, offset_seconds, debug_build in deployments
        ],
    }
