"""Tests for bearer token validation and claim extraction. All tokens are synthetic."""

import base64
import itertools
import re

import pytest
from pyspark.sql import functions as F

from callsift.functions.json_values import JsonField
from callsift.operators import bearer
from callsift.operators.bearer import BAD_ENCODING, BAD_FORMAT, BAD_HEADER, BAD_PAYLOAD
from callsift.operators.columns import with_steps
from callsift.operators.parsing import segment_text_steps
from callsift.operators.token_flaws import with_token_flaw
from tests import builders as b

TOKEN_CASES = [
    (None, BAD_HEADER, None),
    ("Basic dXNlcg", BAD_HEADER, None),
    ("bearer h.e30.s", BAD_HEADER, None),
    (" Bearer h.e30.s", BAD_HEADER, None),
    ("Bearer", BAD_HEADER, None),
    ("Bearer ", BAD_FORMAT, None),
    ("Bearer h.e30", BAD_FORMAT, None),
    ("Bearer h.e30.s.", BAD_FORMAT, None),
    ("Bearer h.e30=.s", BAD_ENCODING, None),
    ("Bearer h.Pz8+.s", BAD_ENCODING, None),
    ("Bearer h.e30AA.s", BAD_ENCODING, None),
    ("Bearer h.e3 0.s", BAD_ENCODING, None),
    ("Bearer h.e30\n.s", BAD_ENCODING, None),
    ("Bearer ..", BAD_PAYLOAD, None),
    ("Bearer h.Pz8-.s", BAD_PAYLOAD, None),
    ("Bearer h.WzFd.s", BAD_PAYLOAD, None),
    ("Bearer h.e314.s", BAD_PAYLOAD, None),
    ("Bearer h.eydhJzoxfQ.s", BAD_PAYLOAD, None),
    ("Bearer h.e30.s", None, "{}"),
    ("Bearer .e30.", None, "{}"),
    ("Bearer  h.e31.s ", None, "{}"),
    ("Bearer h.bnVsbA.s", None, None),
    ("Bearer h.eyJhIjoxLCJhIjoyfQ.s", None, '{"a":2}'),
    ("Bearer h.eyJleHAiOjF9.s", None, '{"exp":1}'),
]


@pytest.fixture
def validated(frame):
    def validate(*auth_headers):
        rows = [
            b.request(n, authorization=value) for n, value in enumerate(auth_headers)
        ]
        return bearer.validate_bearer(frame("requests", rows))

    return validate


def test_auth_error_reports_first_failed_check(validated):
    df = validated(*[case[0] for case in TOKEN_CASES])
    actual = b.collect_sorted(
        df, "request_id", "token_accepted", "auth_error", F.to_json("claims")
    )
    assert actual == [
        (error is None, error, claims) for _, error, claims in TOKEN_CASES
    ]


def test_uses_only_first_authorization_header(frame):
    rows = [
        b.request(
            0, headers=[("AUTHORIZATION", None), ("authorization", "Bearer h.e30.s")]
        ),
        b.request(1, headers=[None, (None, "x"), ("aUtHoRiZaTiOn", "Bearer h.e30.s")]),
        b.request(
            2,
            headers=[
                ("authorİzation", "Bearer h.e30.s"),
                ("authorization ", "Bearer "),
            ],
        ),
    ]
    df = bearer.validate_bearer(frame("requests", rows))
    assert b.collect_sorted(df, "request_id", "auth_error") == [
        BAD_HEADER,
        None,
        BAD_HEADER,
    ]


def test_segment_decoding_matches_reference_on_short_strings(spark):
    texts = [
        "".join(t)
        for size in range(6)
        for t in itertools.product("Y-_+/= \né", repeat=size)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "segment string")
    decoded_df = with_steps(df, segment_text_steps(F.col("segment"), "text")).dropna()
    assert dict(decoded_df.collect()) == {
        text: base64.urlsafe_b64decode(text + "==").decode(errors="replace")
        for text in texts
        if re.fullmatch("[A-Za-z0-9_-]*", text) and len(text) % 4 != 1
    }


def test_claim_types_are_not_coerced(validated):
    values = [
        b'"7"',
        b"7",
        b"7.0",
        b"7e0",
        b"9223372036854775808",
        b"true",
        b'["a",1,null,"a"]',
    ]
    types = ["string", "bigint", "double", "boolean", "array<string>"]
    fields = {f"as{n}": JsonField("v", data_type) for n, data_type in enumerate(types)}
    df = bearer.extract_claims(
        validated(*[b.bearer(b'{"v":%s}' % v) for v in values]), fields
    )
    assert b.collect_sorted(df, "request_id", *fields) == [
        ("7", None, None, None, None),
        (None, 7, 7.0, None, None),
        (None, None, 7.0, None, None),
        (None, None, 7.0, None, None),
        (None, None, 2.0**63, None, None),
        (None, None, None, True, None),
        (None, None, None, None, ["a", "a"]),
    ]


def test_claim_names_can_contain_dots_and_quotes(validated):
    token = b.bearer({"a.b/plan": {'say "hi"': [1]}, "a": {"b/plan": "nested"}, "A": 1})
    fields = {
        "odd": JsonField(("a.b/plan", 'say "hi"'), "json"),
        "dotted": JsonField("a.b/plan"),
    }
    df = bearer.extract_claims(validated(token), fields)
    assert b.collect_sorted(df, "request_id", *fields, bearer.claim_count()) == [
        ("[1]", "nested", 3)
    ]


def test_rejects_unknown_field_type():
    with pytest.raises(ValueError, match="unknown field type"):
        JsonField("sub", "text")


def test_token_flaws_follow_precedence_order(validated):
    jwt_headers = [
        b"null",
        b"{}x",
        {"alg": 1},
        b'{"alg":"HS256","alg":"nOnE"}',
        {"alg": "HS256"},
    ]
    df = validated(
        *[b.bearer({}, "", header) for header in jwt_headers], b.bearer({}), None
    )
    assert b.collect_sorted(with_token_flaw(df), "request_id", "flaw") == [
        "unreadable_header",
        "unreadable_header",
        "no_algorithm",
        "algorithm_none",
        "empty_signature",
        None,
        None,
    ]
