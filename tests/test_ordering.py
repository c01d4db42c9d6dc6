"""Tests for row numbers and running totals across partitions, checked against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.shops import column
from tillbook.operators import ordering

RNG = Random(5)
ROWS = [
    (
        row_id,
        RNG.choice(["hot"] * 8 + ["a", "z", None]),
        RNG.choice([None, -3, 1, 2, 7]),
    )
    for row_id in range(-50, 450)
]


@pytest.fixture(params=[None, 1, 7, 40], ids=lambda n: f"{n or 'merged'} partitions")
def rows(request, spark):
    session = spark.newSession()
    if request.param:
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", request.param)
    return session.createDataFrame(
        Random(1).sample(ROWS, len(ROWS)), "id long, key string, x int"
    )


def test_row_numbers_have_no_gaps(rows):
    numbered_df = ordering.with_row_number(rows, "n", [desc("id")])
    assert column(numbered_df, "n") == list(range(len(ROWS), 0, -1))


def test_ties_share_a_rank_and_nulls_sort_last(rows):
    sort_keys = [(key is None, key or "", x is None, x or 0) for _, key, x in ROWS]
    expected = [sorted(sort_keys).index(key) + 1 for key in sort_keys]
    assert column(ordering.with_rank(rows, "rank", ["key", "x"]), "rank") == expected


def test_running_totals_and_previous_values_span_partitions(rows):
    totals = defaultdict(int)
    last_non_null = {}
    expected = []
    for _, key, x in ROWS:
        expected.append((totals[key], last_non_null.get(key)))
        totals[key] += x or 0
        last_non_null[key] = x or last_non_null.get(key)

    totals_df = ordering.with_preceding_sums(rows, {"total": col("x")}, ["id"], ["key"])
    previous_df = ordering.with_previous_non_null(
        rows, {"previous": col("x")}, ["id"], ["key"]
    )

    assert (
        list(zip(column(totals_df, "total"), column(previous_df, "previous")))
        == expected
    )


def test_decimal_totals_preserve_precision(rows):
    cents = 10**32 + 1
    amount = lit(f"{cents}e-2").cast("decimal(38,2)")
    totals_df = ordering.with_preceding_sums(rows, {"total": amount}, ["id"])
    assert column(totals_df, "total") == [
        Decimal(f"{n * cents}e-2") for n in range(len(ROWS))
    ]


def test_lower_median(rows):
    expected = {
        group_key: median_low(x for _, key, x in ROWS if key == group_key and x)
        for group_key in ("hot", "a", "z")
    }
    assert (
        dict(ordering.lower_median(rows.dropna(), "x", "key", "median").collect())
        == expected
    )


def test_running_total_shuffles_once_and_splits_skewed_key(scattered, monkeypatch):
    skewed_df = scattered.range(0, 20_000, 1, 4).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    original_checkpoint = type(skewed_df).checkpoint
    checkpointed_dfs = []

    def spy_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(skewed_df), "checkpoint", spy_checkpoint)
    totals_df = ordering.with_preceding_sums(skewed_df, {"n": lit(1)}, ["id"], ["key"])

    (partial_totals_df,) = checkpointed_dfs
    for step_df, n_shuffles in ((partial_totals_df, 1), (totals_df, 0)):
        plan = step_df.select("*")._jdf.queryExecution().executedPlan().toString()
        assert (
            len(re.findall(r"Exchange (?:hash|range)partitioning", plan)) == n_shuffles
        )
    assert (
        partial_totals_df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 4000
    )
