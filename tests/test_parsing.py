"""Fuzz the line parsers with malformed input and compare with Python's json and csv modules."""

import csv
import json
import random

import pytest
from pyspark.sql import functions as F

from threadlens.cluster import create_local_df
from threadlens.functions.fields import json_field_types
from threadlens.sources import dumps

JSON_FIELD_NAMES = ["id", "id", "body", "x", "Id", "", 'a\\"b']
JSON_VALUES = [
    *"1 -0 007 1.50 1e3 true null NaN [] {} [1,2]".split(),
    *'12345678.5 12345678901234567890.5 -1E+400 [0.10,"2.50"] "1.50"'.split(),
    *['""', '"12"', '"a\\nb"', '"\\u00e9"', '"\\"q\\""', '{"a": {"b":"é\\/"}}'],
]


class RawJsonNumber(float):
    """A float that preserves its original JSON text."""

    def __init__(self, raw_text: str):
        self.spelling = raw_text


JSON_TYPES = {
    str: "string",
    int: "number",
    RawJsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def create_lines_df(spark, lines):
    return create_local_df(
        spark, [[line] for line in lines], "raw_line string"
    ).repartition(4)


@pytest.fixture(scope="module")
def json_lines(spark):
    rng = random.Random(1)

    def generate_line() -> str:
        names = rng.choices(JSON_FIELD_NAMES, k=rng.randrange(5))
        text = (
            "{"
            + ",".join(f'"{name}": {rng.choice(JSON_VALUES)}' for name in names)
            + "}"
        )
        offset, extra_char = rng.randrange(len(text) + 1), rng.choice(
            '{}[]",: \t\r\\/#'
        )
        head, tail = text[:offset], text[offset:]
        return rng.choice([text, head, head + extra_char + tail, head + tail[1:]])

    return create_lines_df(spark, [generate_line() for _ in range(20_000)])


def parse_strict_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int, parse_float=RawJsonNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_value_to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else compact(value)


def compact(value) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{" + ",".join(":".join(map(compact, item)) for item in value.items()) + "}"
        )
    return (
        value.spelling
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def test_accepts_only_valid_json_objects_with_id(json_lines):
    for row in dumps.parse_comments(json_lines).collect():
        fields = parse_strict_json_object(row.raw_line)
        if fields is None:
            assert row.reason == "unreadable", row.raw_line
        elif fields.get("id") is None:
            assert row.reason == "no_id", row.raw_line
        else:
            expected = (
                None,
                json_value_to_text(fields["id"]),
                json_value_to_text(fields.get("body")),
            )
            assert (
                row.reason,
                row.record.id,
                row.record.body,
            ) == expected, row.raw_line


def test_field_types_match_source_json(json_lines):
    for line, types in json_lines.select(
        "*", json_field_types(F.col("raw_line"))
    ).collect():
        fields = parse_strict_json_object(line)
        if fields is None:
            assert types is None, line
        else:
            expected = [
                (name, JSON_TYPES[type(value)]) for name, value in fields.items()
            ]
            assert sorted(types) == sorted(expected), line


def test_label_parsing_matches_csv_reader(spark):
    rng = random.Random(1)

    def generate_field() -> str:
        text = "".join(rng.choices("a1 ,\"\\\t#é'", k=rng.randrange(4)))
        return rng.choice(
            ['"' + text.replace('"', '""') + '"', text.replace(",", "").lstrip('"')]
        )

    complete_lines = [
        ",".join(generate_field() for _ in range(rng.randint(1, 6)))
        for _ in range(5_000)
    ]
    truncated_lines = [
        line[: rng.randrange(len(line) + 1)] + "\r" for line in complete_lines
    ]
    for row in dumps.parse_labels(
        create_lines_df(spark, complete_lines + truncated_lines)
    ).collect():
        (fields,) = csv.reader([row.raw_line.removesuffix("\r")])
        assert list(row.record) == [
            text or None for text in (fields + [""] * 4)[:4]
        ], row.raw_line
