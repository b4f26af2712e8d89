"""Test strict JSON parsing against Python's parser. Malformed inputs are synthetic."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.functions import json_values
from callsift.functions.json_values import JsonField
from callsift.operators.json_shapes import extract_json_fields
from callsift.operators.parsing import with_json
from tests.builders import to_multiset, collect_sorted

_TEXT = st.text(st.sampled_from('a "\\:,{}[]1-\né📦'))
_NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | _NUMBERS | _TEXT,
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(_TEXT, inner, max_size=4),
    max_leaves=12,
)


def create_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "n int, text string")


def is_single_json_value(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_json_validation_matches_strict_parser(spark):
    rng = random.Random(1)
    base_json = '{"a":[1,-0.5e+3,true,null],"b\\u00e9":{"c":"x\\n"}}'
    texts = ["", " ", "NaN", "-Infinity", "01", "1.", "+1", "nul", "nulll", "\ufeff{}"]
    texts += [
        "{}\0",
        "/**/1",
        "{}}",
        "{}}]",
        '{},"a":1',
        "[1]]",
        "null]",
        '{"}":1}',
        '{"a":{}',
    ]
    texts += [
        '{},"x"]',
        "{}]",
        "1,2",
        '"',
        "[",
        "1e999",
        '"\\ud800"',
        "\u00a01",
        "\f1",
        "1 \r\n\t",
    ]
    digits = "9" * 1500
    texts += [
        digits,
        f'["\\"",-{digits}.{digits}e{digits}]',
        f"0{digits}",
        f"{digits}x",
    ]
    for _ in range(4000):
        position = rng.randrange(len(base_json) + 1)
        inserted = rng.choice(["", *"{}[],:\"'\\0e.-+ \t\nx"])
        texts.append(
            base_json[:position] + inserted + base_json[position + rng.randrange(3) :]
        )
    parsed_df = with_json(create_texts_df(spark, texts), "text", "value")
    accepted = collect_sorted(parsed_df, "n", F.col("value").isNotNull())
    assert [
        text for text, ok in zip(texts, accepted) if ok != is_single_json_value(text)
    ] == []


def test_preserves_strings_except_lone_surrogates(spark):
    cases = {
        "9" * 1500: "9" * 1500,
        r"\ud83d\udce6\uDCE6\ud83d?": "📦\ufffd\ufffd?",
        r"\\ud83d\u00e9": "\\ud83dé",
    }
    df = with_json(
        create_texts_df(spark, [f'"{escaped}"' for escaped in cases]), "text", "value"
    )
    assert collect_sorted(df, "n", json_values.as_string(F.col("value"))) == list(
        cases.values()
    )


def test_preserves_numbers_regardless_of_literal_or_document_length(spark):
    zeros, halfway = "0" * 1500, "9007199254740993"
    numbers = [
        f"1{'0' * 400}e-400",
        f"-1{zeros}e-1500",
        f"0.{zeros}25E+1501",
        f"3e{zeros}2",
    ]
    numbers += [
        f"0.{zeros}",
        f"1e-{'9' * 1500}",
        f"{halfway}.{zeros}",
        f"{halfway}.{zeros}1",
    ]
    numbers += [f"1{zeros}", f"7e-{zeros}"]
    texts = [
        f'{{"pad":"{pad}","n":{number}}}' for pad in ("", zeros) for number in numbers
    ]
    df = with_json(create_texts_df(spark, texts), "text", "value")
    number_col = json_values.as_double(F.col("value"), "n")
    assert collect_sorted(df, "n", number_col) == [*map(float, numbers)] * 2


def test_accepts_keys_and_strings_of_any_length(spark):
    key, max_length_key = "k" * 50_001, "é" * 50_000
    valid = [
        f'{{"{k}" :1,"{k}2":2,"a":"x"}}' for k in (key, "📦" * 25_001, r"\n" * 50_001)
    ]
    valid += [f'{{"{max_length_key}":1,"s":"{"s" * 20_000_001}","a":"x"}}']
    malformed = [
        f'{{"{key}\t":1}}',
        f'{{"{key}\\x":1}}',
        f'{{"{key}"\f:1}}',
        f'{{"{key}:1}}',
    ]
    df = with_json(create_texts_df(spark, valid + malformed), "text", "value")
    value = F.col("value")
    actual = collect_sorted(
        df, "n", json_values.as_string(value, "a"), json_values.member_types(value)
    )
    assert [(a, len(members or ())) for a, members in actual] == [("x", 3)] * 4 + [
        (None, 0)
    ] * 4
    assert (max_length_key, "number") in actual[3][1]


def blank_scalars(value):
    if isinstance(value, dict):
        return {key: blank_scalars(member) for key, member in value.items()}
    if isinstance(value, list):
        return [blank_scalars(element) for element in value]
    return {str: "", int: 0, float: 0}.get(type(value), value)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(JSON_VALUES, min_size=40, max_size=40))
def test_compact_and_normalize_respect_string_boundaries(spark, values):
    texts = [json.dumps(value, indent=1, separators=(" ,", " : ")) for value in values]
    text = F.col("text")
    output_cols = json_values.compact(text), json_values.normalize_json_values(text)
    actual = collect_sorted(create_texts_df(spark, texts), "n", *output_cols)
    for value, (compact, normalized) in zip(values, actual):
        assert compact == json.dumps(value, separators=(",", ":"))
        assert json.dumps(json.loads(normalized)) == json.dumps(blank_scalars(value))


def test_large_and_deeply_nested_documents_are_not_truncated(spark):
    large_json = json.dumps({"s": '\\" ' * 100_000, "n": list(range(50_000))})
    nested_json = '{"a":' * 900 + "1" + "}" * 900
    df = with_json(create_texts_df(spark, [large_json, nested_json]), "text", "value")
    assert collect_sorted(df, "n", json_values.type_name(F.col("value"))) == [
        "object",
        "object",
    ]
    for data_type in ("string", "bigint", "double", "boolean", "array<string>"):
        assert collect_sorted(
            df, "n", JsonField("a", data_type).read(F.col("value"))
        ) == [None, None]

    large_fields, nested_fields = collect_sorted(
        df, "n", extract_json_fields(json_values.normalize_json_values(F.col("text")))
    )
    assert to_multiset(large_fields) == to_multiset(
        [
            ("$", "object", 1),
            ("$/s", "string", 1),
            ("$/n", "array", 1),
            ("$/n/*", "number", 50_000),
        ]
    )
    assert ("$" + "/a" * 900, "number", 1) in to_multiset(nested_fields)
    assert json.loads(
        collect_sorted(df, "n", json_values.compact(F.col("text")))[0]
    ) == json.loads(large_json)
