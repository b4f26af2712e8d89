"""Test that keys and strings exceeding Spark's parser limits are preserved. Data is synthetic."""

import base64
import hashlib
import json

from pyspark.sql import functions as F

from callsift.functions import json_limits, json_values
from callsift.functions.json_values import JsonField
from callsift.operators.bearer import claim_count, extract_claims, validate_bearer
from callsift.operators.bodies import decode_bodies
from callsift.operators.json_shapes import extract_json_fields
from callsift.operators.parsing import with_json
from callsift.sources.captures import parse_capture_lines
from tests import builders as b
from tests.test_json import create_texts_df

LONG_KEY = "k" * 50_001
LONG_STRING = '"é\n📦\\' + "u" * 19_999_996


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_preserves_long_string_as_field_array_element_and_json(frame):
    data = {"object_ids": ["a", 7, LONG_STRING[:2_000_000]], "user_id": LONG_STRING}
    fields = {
        "user": JsonField("data.user_id"),
        "ids": JsonField("data.object_ids", "array<string>"),
        "data": JsonField("data", "json"),
        "number": JsonField("data.user_id", "bigint"),
    }
    invocations_df = frame(
        "invocations", [b.invocation(1, json.dumps({"data": data}).encode())]
    )
    (row,) = (
        decode_bodies(invocations_df, fields).select("error_detail", *fields).collect()
    )
    assert row.error_detail is None and row.number is None
    matches = (
        row.user == LONG_STRING,
        row.ids == data["object_ids"][::2],
        json.loads(row.data) == data,
    )
    assert matches == (True, True, True)


def test_matches_long_claim_name_regardless_of_escaping(frame):
    claims_json = (
        f'{{"{LONG_KEY}":"first","{LONG_KEY}2":2,"\\u006b{LONG_KEY[1:]}" :"last"}}'
    )
    token = (
        "Bearer h."
        + base64.urlsafe_b64encode(claims_json.encode()).decode().rstrip("=")
        + ".s"
    )
    validated_df = validate_bearer(
        frame("requests", [b.request(1, authorization=token)])
    )
    fields = {"chosen": JsonField(LONG_KEY), "absent": JsonField(f"{LONG_KEY}3")}
    members = json_values.member_types(F.col("claims"), F.col("claims_json"))
    row = (
        extract_claims(validated_df, fields)
        .select(*fields, claim_count(), members)
        .first()
    )
    assert row[:3] == ("last", None, 2)
    assert b.to_multiset(row[3]) == b.to_multiset(
        [(LONG_KEY, "string"), (f"{LONG_KEY}2", "number")]
    )


def test_preserves_long_keys_in_json_and_field_paths(spark):
    value = {"a": {LONG_KEY: {"📦" * 25_001: True}}}
    df = with_json(create_texts_df(spark, [json.dumps(value)]), "text", "value")
    json_cols = F.col("value"), F.col("text")
    nested_field = JsonField(("a", LONG_KEY, "📦" * 25_001), "boolean")
    fields_col = extract_json_fields(json_values.normalize_json_values(F.col("text")))
    row = df.select(
        JsonField("a", "json").read(*json_cols),
        nested_field.read(*json_cols),
        fields_col,
    ).first()
    assert json.loads(row[0]) == value["a"] and row[1] is True
    assert (f"$/a/{LONG_KEY}", "object", 1) in b.to_multiset(row[2])


def test_placeholders_cannot_be_forged(spark):
    forged_key, forged_string = (
        json_limits.parsed_key(LONG_KEY),
        "000000001" + "#" * 25_000,
    )
    payload = {
        "pad": "p" * 30_000,
        LONG_KEY: "true",
        forged_key: "forged",
        "s": forged_string,
    }
    texts = [json.dumps(payload), json.dumps(payload).replace("#", "\\u0023")]
    df = with_json(create_texts_df(spark, texts), "text", "value")
    fields = [JsonField(key).read(F.col("value"), F.col("text")) for key in payload]
    assert b.collect_sorted(df, "n", *fields) == [tuple(payload.values())] * 2


def test_parses_captured_body_exceeding_string_length_limit(spark):
    body = "b" * 15_000_003
    request = {
        "request_id": 1,
        "ts": "2025-03-04T05:06:07.000008",
        "function_name": "orders",
    }
    request |= {
        "method": "POST",
        "path": "/",
        "body": base64.b64encode(body.encode()).decode(),
    }
    request["headers"] = [{"name": "X-Long", "value": body[:2_000_000]}]
    parsed_df = parse_capture_lines(
        create_texts_df(spark, [json.dumps(request)]).toDF("n", "line")
    )
    digests = F.sha2("body", 256), F.sha2(F.col("headers")[0]["value"], 256)
    row = parsed_df.select("fault", *digests).first()
    assert row == (None, sha256(body), sha256(body[:2_000_000]))
