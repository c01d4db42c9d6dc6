"""Tests for field-level cleaning and validation. All SQL fragments and markup are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, parse_json

from tillbook.functions import cells
from tillbook.functions.dates import utc_date
from tillbook.functions.text import WHITE_SPACE, strip
from tillbook.operators.staging import LINE_FIELDS, clean_handles_only, clean_lines


def apply_to_json(spark, rule, texts) -> dict:
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        text: tuple(outputs)
        for text, *outputs in input_df.select("text", *rule("text")).collect()
    }


def as_cell_rule(rule):
    return lambda text: rule(cells.variant_to_cell(parse_json(text)))


def test_strip_matches_python_whitespace(spark):
    assert WHITE_SPACE == "".join(c for c in map(chr, range(0x10000)) if c.isspace())
    padded = lit(f"{WHITE_SPACE}\u200ba b{WHITE_SPACE}")
    assert spark.range(1).select(strip(padded)).first()[0] == "\u200ba b"


EMPTY_HANDLE_ERROR = "insta_handle: must not be empty"
INVALID_HANDLE_ERROR = "insta_handle: invalid characters in '%s'"


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (
            clean_lines,
            {
                " @@A.b_1 ": "a.b_1",
                "\tJOSÉ\n": "josé",
                "  ": EMPTY_HANDLE_ERROR,
                "@": INVALID_HANDLE_ERROR % "",
            }
            | {
                "a@b": INVALID_HANDLE_ERROR % "a@b",
                "@ a": INVALID_HANDLE_ERROR % " a",
                "e\u0301": INVALID_HANDLE_ERROR % "e\u0301",
            },
        ),
        (
            clean_handles_only,
            {
                " @@A.b_1 ": "a.b_1",
                "JOSÉ": INVALID_HANDLE_ERROR % "josé",
                "@": EMPTY_HANDLE_ERROR,
                "a\n": INVALID_HANDLE_ERROR % "a\n",
            },
        ),
    ],
)
def test_normalizes_and_validates_handles(spark, clean, expected):
    lines_df = spark.createDataFrame(
        [(raw_handle,) for raw_handle in expected], "id string"
    )
    cleaned_df = clean(lines_df.withColumns(dict.fromkeys(LINE_FIELDS, col("id"))))
    assert {
        row.id: row.error or row.insta_handle for row in cleaned_df.collect()
    } == expected


def test_screen_text_rejects_unsafe_input(spark):
    safe = [
        "reunion",
        "Selected",
        "drop_off",
        "édrop",
        "a <3",
        "<\n>",
        "> <",
        "a-b",
        "O’Hara",
    ]
    unsafe = ["O'Hara", 'a"b', "a;b", "a--b", "drop-off", "x UnIoN y", "<b>'"]
    expected = {
        **{json.dumps(f" {text} "): (text, None) for text in safe},
        **{json.dumps(text): (None, "unsafe") for text in unsafe},
        **{
            json.dumps(text): (None, "markup")
            for text in ["<b>x</b>", "<>", "a < b < c\r>"]
        },
        **{text: (None, "not_text") for text in ["7", "true", '["a"]', "{}"]},
        **{text: (None, None) for text in ["null", None]},
    }
    assert apply_to_json(spark, as_cell_rule(cells.screen_text), expected) == expected


def test_parse_quantity(spark):
    not_integers = [
        None,
        "null",
        "true",
        '"3.7"',
        '"1_000"',
        '"٣"',
        '""',
        "2147483648",
        "1e400",
    ]
    expected = {
        **{text: (3, None) for text in ["3", "3.7", "0.39e1", '"3"', '"\\t+003 "']},
        "2147483647.9": (2147483647, None),
        **{
            text: (None, "not_positive")
            for text in ["0", "0.5", "-0.5", "1e-9", '"-2"']
        },
        **{text: (None, "not_integer") for text in not_integers},
    }
    assert (
        apply_to_json(spark, as_cell_rule(cells.parse_quantity), expected) == expected
    )


def test_parse_price(spark):
    valid = {
        "2.675": "2.68",
        '"1e2"': "100",
        '" .5 "': "0.5",
        '"5."': "5",
        "1005e-3": "1.01",
    }
    valid |= {"-0.004": "0", '"1e-999999999"': "0", "99999999.994": "99999999.99"}
    not_numbers = [
        None,
        "null",
        "true",
        "[1]",
        '"NaN"',
        '"4,50"',
        '"1d"',
        "99999999.995",
        "1e400",
    ]
    expected = {
        **{text: (Decimal(price), None) for text, price in valid.items()},
        **{text: (None, "negative") for text in ["-1", '"-0.005"']},
        **{text: (None, "not_number") for text in not_numbers},
    }
    assert apply_to_json(spark, as_cell_rule(cells.parse_price), expected) == expected


def test_parse_date_does_not_convert_time_zones(scattered):
    day = date(2025, 4, 3)
    timestamps = [
        "2025-04-03T00:00:00+02:00",
        "2025-04-03 23:59",
        "2025-04-03T23:59:59.999999999Z",
    ]
    invalid = [
        "2025",
        "2025-02-29",
        "2025-04-03 soon",
        " 2025-04-03",
        "2025-04-03\n",
        "20251301",
    ]
    invalid += [
        "2025-04-03T24:00",
        "2025-4-3T10:00",
        "2025-04-03T10:00+0200",
        "03.04.2025",
    ]
    expected = {
        '"2025-4-3"': (day, "date"),
        '"20250403"': (day, "compact"),
        **{json.dumps(text): (day, "datetime") for text in timestamps},
        **{
            json.dumps(value): (None, "invalid") for value in [*invalid, 20250403, None]
        },
    }
    assert (
        apply_to_json(scattered, as_cell_rule(cells.parse_date), expected) == expected
    )


def test_unwrap_link(spark):
    invalid = [None, "null", "3", "[]", '[3,"x"]', '[["x"]]', '{"display_value":"x"}']
    expected = {
        '" x "': ("x", "text"),
        '["x","y"]': ("x", "text_list"),
        '[{"display_value":" x "},3]': ("x", "record_list"),
        '[{"row_id":"1"}]': ("", "record_list"),
        **{text: (None, "invalid") for text in [*invalid, '[{"display_value":null}]']},
    }
    actual = apply_to_json(
        spark, lambda text: cells.unwrap_link(parse_json(text)), expected
    )
    assert actual == expected


@pytest.mark.parametrize(
    "instant", ["2025-12-31T23:59:59.999999Z", "1969-12-31T23:59:59Z"]
)
def test_utc_date_ignores_session_time_zone(scattered, instant):
    timestamp = datetime.fromisoformat(instant)
    assert (
        scattered.range(1).select(utc_date(lit(timestamp))).first()[0]
        == timestamp.date()
    )
