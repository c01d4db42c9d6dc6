"""Tests for the query plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import re

import pytest

from tillbook.operators.joins import lookup_join
from tillbook.plans.products import top_products
from tillbook.plans.revenue import monthly_revenue


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_revenue_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(monthly_revenue(spark, sample_dir))
    assert "EqualTo(status,picked_up)" in plan
    column_counts = [
        schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)
    ]
    assert sorted(column_counts) == [2, 2, 3, 4]


@pytest.mark.parametrize(
    ("limit", "is_hinted"), [("10MB", True), ("2k", False), ("-1", False)]
)
def test_prices_are_broadcast_only_within_threshold(
    spark, sample_dir, capsys, limit, is_hinted
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    monthly_revenue(session, sample_dir).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_hinted


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 3, Partial" in plan_of(top_products(spark, sample_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    counts_df = skewed_df.filter("id % 20 != 10").groupBy("key").count()

    joined_df = lookup_join(skewed_df, counts_df, "key", how)
    aggregated_df = joined_df.groupBy("key").sum(*joined_df.columns)
    aggregated_df.collect()

    assert "skew=true" in plan_of(aggregated_df)
