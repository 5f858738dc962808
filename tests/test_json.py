"""Tests for strict JSON parsing. All malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kerbside.functions.json import (
    decode_payload,
    deduplicate_members,
    object_members,
    parse_object,
    parse_objects,
)
from kerbside.schema import BOOLEAN, DOUBLE, STRING, LONG, build_schema

SCHEMA = build_schema({"whole": LONG, "real": DOUBLE, "flag": BOOLEAN, "text": STRING})

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"x"',
    "[]",
    '[{"whole": 1}]',
    '{"whole": 1',
    '{"whole": 1, "text": "cut',
    '{"whole": 1} and more',
    '{"whole": 1}{"whole": 2}',
    '{"whole": 1},{"whole": 2}',
    '{"whole": 1},null',
    '{"whole": 1}]',
    '{"whole": 1},null]} garbage',
    '{"whole": 1}}} garbage',
    '{"whole": 1},"other":null}} garbage',
    '{"whole": 1},"other":null',
    '{"whole": 1},"item":{"whole": 2}',
    '{"whole": 1}},"other":{"item":null',
    '{"whole": 1,}',
    "{'whole': 1}",
    '{"whole": 01}',
    '{"real": NaN}',
    '{"text": "a\tb"}',
    '{"text": "a\\q, "whole": 1}',
    '﻿{"whole": 1}',
]


def evaluate_column(spark, texts, column):
    df = spark.createDataFrame(list(enumerate(texts)), "place INT, json STRING")
    return [row[1] for row in sorted(df.select("place", column).collect())]


def test_returns_null_unless_input_is_single_valid_object(spark):
    assert evaluate_column(
        spark, INVALID_JSON_OBJECTS, parse_object("json", SCHEMA)
    ) == [None] * len(INVALID_JSON_OBJECTS)
    assert evaluate_column(spark, INVALID_JSON_OBJECTS, object_members("json")) == [
        None
    ] * len(INVALID_JSON_OBJECTS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        ' {"whole": 1, "real": 2, "flag": true, "text": "x", "other": {}}\n': (
            1,
            2.0,
            True,
            "x",
        ),
        '{"whole": 1.0, "real": "2", "flag": 1, "text": 7}': (None, None, None, "7"),
        '{"whole": 1e2, "real": "NaN", "flag": "true", "text": [1, {"a": null}]}': (
            None,
            None,
            None,
            '[1,{"a":null}]',
        ),
        '{"whole": 9223372036854775808, "real": 1e2}': (None, 100.0, None, None),
        '{"whole": {"whole": 3}, "Real": 1, "text": ""}': (None, None, None, ""),
        '{"whole": 1, "whole": "1", "real": "x", "real": 2}': (None, 2.0, None, None),
    }
    assert [
        tuple(row)
        for row in evaluate_column(spark, cases, parse_object("json", SCHEMA))
    ] == list(cases.values())


_JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('"\\:{[, 1.é😀\n'),
    st.sampled_from([[], ["a"], {"k": "v"}]),
)
_FIELD_NAMES = st.sampled_from([*SCHEMA.names, 'odd":', ""])
_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(_FIELD_NAMES, _JSON_VALUES), max_size=8),
        min_size=20,
        max_size=40,
    )
)
def test_field_values_and_types_match_python_json_parser(spark, objects):
    texts = [
        "{" + ", ".join(f"{json.dumps(k)} : {json.dumps(v)}" for k, v in members) + "}"
        for members in objects
    ]
    df = spark.createDataFrame([(text,) for text in texts], "json STRING")
    df = df.withColumn("members", object_members("json"))
    for text, parsed, members in df.select(
        "json", parse_object("json", SCHEMA), deduplicate_members("members")
    ).collect():
        expected = json.loads(text)
        json_types = {
            name: _JSON_TYPE_NAMES.get(type(value))
            or ("integer" if -(2**63) <= value < 2**63 else "number")
            for name, value in expected.items()
        }
        assert sorted(map(tuple, members)) == sorted(json_types.items())
        assert parsed.whole == (
            expected["whole"] if json_types.get("whole") == "integer" else None
        )
        assert parsed.real == (
            float(expected["real"])
            if json_types.get("real") in ("integer", "number")
            else None
        )
        assert parsed.flag == (
            expected["flag"] if json_types.get("flag") == "boolean" else None
        )
        text_value = (
            parsed.text
            if json_types.get("text", "null") in ("string", "null")
            else json.loads(parsed.text)
        )
        assert text_value == expected.get("text")


def test_parse_objects_accepts_only_object_array_or_single_object(spark):
    cases = {
        '[{"whole": 1},\n {"whole": "x"}, {}]': [1, None, None],
        '\n{"whole": 2}': [2],
        " [ ] ": [],
        '[{"whole": 1}, 5]': None,
        '[{"whole": 1}, null]': None,
        '["{}"]': None,
        '[[{"whole": 1}]]': None,
        '[{"whole": 1}, {"who': None,
        '[{"whole": 1}] []': None,
        '[{"whole": 1}],null]} junk': None,
        '[{"whole": 1}]}} junk': None,
        '{"whole": 1}\n{"whole": 2}': None,
        "null": None,
        "": None,
    }
    assert evaluate_column(
        spark, cases, parse_objects("json", SCHEMA)["whole"]
    ) == list(cases.values())


def test_field_names_support_special_characters(spark):
    fields = {
        "it's": LONG,
        'a "b"': STRING,
        "back\\slash": LONG,
        "${spark.master}": LONG,
        "(ü.*": DOUBLE,
    }
    text = json.dumps(dict(zip(fields, [1, "x", 2, 3, "wrong"])))
    assert tuple(
        evaluate_column(spark, [text], parse_object("json", build_schema(fields)))[0]
    ) == (1, "x", 2, 3, None)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    payload = b'{"text": "a\xff\xe2\x82b\xed\xa0\x80"}'
    df = spark.createDataFrame([(payload,)], "payload BINARY")
    decoded, parsed = df.select(
        decode_payload(col("payload")), parse_object("payload", SCHEMA)
    ).first()
    assert decoded == payload.decode(errors="replace")
    assert parsed.text == json.loads(decoded)["text"]
