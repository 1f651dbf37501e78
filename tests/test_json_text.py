"""Check the JSON column expressions against Python's parser, including on malformed input."""

import json
import random

from pyspark.sql import functions as F

from stowline.functions import json_records, json_text
from tests import serial
from tests.support import create_df, records

# Synthetic inputs; many are intentionally malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "{}",
    " { } ",
    "[]",
    "{} x",
    "[] x",
    "[]]",
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1}{"a":2}',
    '{"a":1},"b":2}',
    '{"a":1}\f',
    '{"a":1,}',
    "[1,]",
    "1,2",
    "1],[2",
    "{'a':1}",
    "{\"a\":['b']}",
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":01}',
    '{"a":+1}',
    '{"a":1.}',
    '{"a":"tab\there"}',
    '{"a":["tab\there"]}',
    '{"a":"\\x"}',
    '{"a":[1}}',
    '{"a":1,"b":2,"a":null}',
    '{"\\u0061":1,"a":{"b":1,"b":2}}',
    '{"a":1.50,"b":2e3,"c":12345678.5,"d":-0,"e":1E400}',
    '{"a":123456789012345678901234567890123456789012}',
    '\n{ "a" : [ 1,\n2 ] , "b":"},]\\"\\\\" , "":"é😀"}\r\n',
    '[{"a":"]"} , null,"x",[[]]]',
]


def generate_json_value(rng, depth):
    if depth and rng.random() < 0.7:
        items = [generate_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
        return (
            items
            if rng.random() < 0.4
            else {rng.choice('ab"é,'): item for item in items}
        )
    text = "".join(rng.choices("a \"\\{}[],:\n'é", k=rng.randrange(5)))
    return rng.choice([None, True, -7, 0.25, 1e30, text, text])


def generate_json_texts(count):
    rng = random.Random(1)
    for _ in range(count):
        text = json.dumps(
            generate_json_value(rng, 4),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        pos = rng.randrange(len(text) + 1)
        yield text
        yield text[:pos] + rng.choice(["", *"{}[],:\"'\\ 1"]) + text[
            pos + rng.randrange(2) :
        ]


def test_members_and_elements_parse_strictly_and_preserve_raw_text(spark):
    df = create_df(
        spark,
        "text string",
        [(text,) for text in [*EDGE_CASE_TEXTS, *generate_json_texts(3000)]],
    )
    parsed_df = df.select(
        "text",
        json_text.members("text").alias("members"),
        json_text.elements("text").alias("elements"),
        json_records.texts("text", ["a", "b"]).alias("texts"),
        json_text.is_json("text").alias("valid"),
    )
    for row in parsed_df.collect():
        assert row.members == serial.members(row.text), row.text
        assert row.elements == serial.elements(row.text), row.text
        expected = serial.texts(row.text)
        assert row.texts == (
            None if expected is None else (expected.get("a"), expected.get("b"))
        ), row.text
        assert row.valid == (serial.load(row.text) is not serial.MALFORMED), row.text


def test_parses_deeply_nested_and_large_documents(spark):
    nested_json = '{"a": ' + "[ " * 200 + "1" + " ]" * 200 + ', "b": null}'
    large_json = json.dumps({"a": 'say "hi" ' * 200_000, "b": list(range(100_000))})
    df = create_df(
        spark, "text string", [(nested_json,), (large_json,), (nested_json + "]",)]
    )
    actual = [row[0] for row in df.select(json_text.members("text")).collect()]
    for text, members in zip((nested_json, large_json), actual):
        assert {key: json.loads(value) for key, value in members.items()} == json.loads(
            text
        )
        assert members == serial.members(text)
    assert actual[2] is None


def test_reads_json_values_as_typed_columns(spark):
    expected = [
        ("5", "number", None, 5, 5.0, None),
        ("5.00", "number", None, 5, 5.0, None),
        ("-0.0", "number", None, 0, 0.0, None),
        ("1.5e3", "number", None, 1500, 1500.0, None),
        ("5.5", "number", None, None, 5.5, None),
        ("1e-30", "number", None, None, 1e-30, None),
        ("1.000000000000000000000001", "number", None, None, 1.0, None),
        ("9223372036854775807", "number", None, 2**63 - 1, 2.0**63, None),
        ("9223372036854775808", "number", None, None, 2.0**63, None),
        ("1e400", "number", None, None, None, None),
        ("1e-999999999", "number", None, None, 0.0, None),
        ('"5"', "string", "5", None, None, None),
        ('""', "string", "", None, None, None),
        ('"\\"\\u00e9\\n"', "string", '"é\n', None, None, None),
        ("false", "boolean", None, None, None, False),
        ("null", "null", None, None, None, None),
        ("[5]", "array", None, None, None, None),
        ("{}", "object", None, None, None, None),
        (None, None, None, None, None, None),
    ]
    typed_cols = [
        json_records.read("value", data_type)
        for data_type in ("string", "bigint", "double", "boolean")
    ]
    df = create_df(spark, "value string", [row[:1] for row in expected])
    result_df = df.select("value", json_text.kind("value"), *typed_cols)
    assert [tuple(row) for row in result_df.collect()] == expected


def test_serializes_columns_to_json(spark):
    texts = ['["x"]', 'a"b\\\n', "é😀", "", None]
    serialized_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        json_text.quote("text").alias("quoted"),
        json_text.document("text").alias("document"),
        json_text.build_json_object({"inner": json_text.document("text")}).alias(
            "nested"
        ),
    )
    for text, row in zip(texts, records(serialized_df)):
        assert row["quoted"] == json.dumps(text, ensure_ascii=False)
        assert json.loads(row["document"]) == {"text": text}
        assert json.loads(row["nested"]) == {"inner": {"text": text}}


def test_standalone_flat_and_nested_values_parse_identically(spark):
    rng = random.Random(6)
    numbers = [
        f"{rng.uniform(-9, 9) * 10 ** rng.randint(-4, 8):.{rng.randint(0, 9)}f}"
        for _ in range(3000)
    ]
    edge_cases = [
        "true",
        "null",
        '""',
        '"5"',
        '"NaN"',
        '"a\\"{"',
        "{}",
        '{ "a": 1 }',
        "5e3",
        "1" * 19,
        "-0.0",
    ]
    data_types = (
        "text string boolean double number int bigint timestamp_ntz json".split()
    )
    df = create_df(spark, "value string", [(value,) for value in numbers + edge_cases])
    flat_json = F.format_string('{"a": %s}', "value")
    nested_json = F.format_string('{"b":{"a":%s}}', "value")
    for data_type in data_types:
        parsed_df = df.select(
            json_records.read("value", data_type).alias("alone"),
            json_records.record(flat_json, {"a": data_type})["a"].alias("flat"),
            json_records.record(nested_json, {"b": {"a": data_type}})["b"]["a"].alias(
                "nested"
            ),
        )
        for row in records(parsed_df):
            results = [
                json.loads(result) if data_type == "json" else result
                for result in row.values()
            ]
            assert results == results[:1] * 3, data_type
