"""Tests for strict JSON Lines parsing. The corrupted lines are synthetic test data."""

from __future__ import annotations

import gzip
import json
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.shops import column
from tillbook.operators.json_lines import (
    is_json_object,
    with_parsed_fields,
    set_json_fields,
)
from tillbook.sources.exports import read_export_files

VALID_BODY = (
    '{"a": [1, -2.5e3, {"x": "\\u00e9\\n"}], "b": "text", "other": [true, {"y": null}]}'
)
EDGE_CASE_BODIES = [
    *(None, "", " ", "null", "1", '"a"', "[]", "[{}]", "{}", " {} "),
    *("{}{}", "{},{}", "{} x", "{}]"),
    *(
        '{"a":1,}',
        '{"a":[1,NaN],"b":2}',
        '{"a":"\\q","b":2}',
        '{"other":"\\q"}',
        '{"a":01}',
    ),
    *(
        '{"a":1},"b":2',
        '{},{"_seal":1}]}',
        '{"_seal":1,"broken":"x"}',
        '{"a":"\t"}',
        "{a:1}",
    ),
]


def is_one_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body, parse_constant=int), dict)
    except (TypeError, ValueError):
        return False


def generate_corrupted_bodies(n_bodies: int) -> list[str]:
    rng = Random(3)
    positions = [rng.randrange(len(VALID_BODY)) for _ in range(n_bodies)]
    replacements = ["", *'{}[],:"\\ 0.e-']
    return [
        VALID_BODY[:pos]
        + rng.choice(replacements)
        + VALID_BODY[pos + rng.randrange(3) :]
        for pos in positions
    ]


@pytest.mark.parametrize("names", [None, ["a", "b"]])
def test_line_is_valid_iff_it_is_a_single_json_object(spark, names):
    bodies = [
        *EDGE_CASE_BODIES,
        *(VALID_BODY[:end] for end in range(len(VALID_BODY) + 1)),
        *generate_corrupted_bodies(1500),
    ]
    lines_df = with_parsed_fields(
        spark.createDataFrame([(b,) for b in bodies], "body string"), names
    )
    actual = dict(lines_df.select("body", is_json_object()).collect())
    assert actual == {body: is_one_object(body) for body in bodies}


def test_set_json_fields_preserves_other_fields(spark):
    nested_body = '{"a":' + "[1," * 300 + '{"b":"],"}' + "]" * 300 + ', "\\u0062" : 1}'
    long_body = json.dumps({"a": '\\"' * 50_000, "c": list(range(50_000))})
    bodies = list(
        filter(
            is_one_object,
            [
                *EDGE_CASE_BODIES,
                "{ }",
                nested_body,
                long_body,
                *generate_corrupted_bodies(500),
            ],
        )
    )
    lines_df = spark.createDataFrame([(body,) for body in bodies], "body string")

    def parse_fields(body: str) -> list[tuple]:
        return json.loads(body, parse_float=str, object_pairs_hook=list)

    for body, edited in lines_df.select(
        "body", set_json_fields({"b": lit("new")})
    ).collect():
        assert parse_fields(edited) == [
            *(pair for pair in parse_fields(body) if pair[0] != "b"),
            ("b", "new"),
        ]


def test_line_ids_are_sequential_across_files_and_partitions(spark, tmp_path):
    first_file_lines = [json.dumps({"id": i}) for i in range(3000)]
    (tmp_path / "customers.1.jsonl").write_text("\n".join(first_file_lines))
    (tmp_path / "customers.2.jsonl.gz").write_bytes(gzip.compress(b"cut off\n{}\n"))
    (tmp_path / "products.jsonl").write_text("\n[]\n")
    (tmp_path / "readme.txt").write_text("not part of the export")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")

    lines_df = read_export_files(session, str(tmp_path))

    assert column(lines_df, "line_id", "line_id") == list(range(1, 3005))
    assert column(lines_df, "body", "line_id") == [
        *first_file_lines,
        "cut off",
        "{}",
        "",
        "[]",
    ]
    assert (
        column(lines_df, "sheet", "line_id") == ["customers"] * 3002 + ["products"] * 2
    )
