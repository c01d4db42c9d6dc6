"""Tests that approximate results match exact ones within each job's documented error bound."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.shops import collect_records, read_stored_rows
from tillbook.operators.bloom import build_bloom_filter, with_membership
from tillbook.plans import estimates


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_active_buyer_counts_are_within_error_bound(spark, data_dir):
    buyers_by_day = defaultdict(list)
    for order in read_stored_rows(data_dir, "shop_orders"):
        if order["status"] != "pending":
            buyers_by_day[order["order_date"]].append(order["customer_id"])
    days = [
        min(buyers_by_day) + timedelta(n)
        for n in range((max(buyers_by_day) - min(buyers_by_day)).days + 1)
    ]
    rows = sorted(estimates.approx_active_buyers(spark, data_dir).collect())

    assert [row.day for row in rows] == days
    cumulative_buyers = set()
    for day, n_orders, *approx_counts in rows:
        cumulative_buyers.update(buyers_by_day[day])
        trailing_buyers = {
            buyer
            for days_ago in range(30)
            for buyer in buyers_by_day[day - timedelta(days_ago)]
        }
        assert n_orders == len(buyers_by_day[day])
        for estimate, exact in zip(
            approx_counts,
            map(len, (set(buyers_by_day[day]), trailing_buyers, cumulative_buyers)),
        ):
            assert abs(estimate - exact) <= 0.05 * exact


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    order_totals = Counter()
    totals_by_month = defaultdict(list)
    for item in read_stored_rows(data_dir, "order_items"):
        order_totals[item["order_id"]] += item["quantity"] * item["unit_price"]
    for order in read_stored_rows(data_dir, "shop_orders"):
        if order["status"] == "picked_up" and order["id"] in order_totals:
            totals_by_month[order["order_date"].replace(day=1)].append(
                order_totals[order["id"]]
            )
    rows = estimates.approx_order_values(spark, data_dir).collect()

    assert {row.month: row.n_orders for row in rows} == {
        m: len(v) for m, v in totals_by_month.items()
    }
    for month, n_orders, *approx_quantiles in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), approx_quantiles):
            assert value in totals_by_month[month]
            assert (
                sum(total < value for total in totals_by_month[month])
                <= (quantile + 0.005) * n_orders
            )
            assert (
                sum(total <= value for total in totals_by_month[month])
                >= (quantile - 0.005) * n_orders
            )


def test_best_sellers_match_exact_top_k(spark, data_dir):
    units = Counter()
    for row in read_stored_rows(data_dir, "order_entry"):
        units[row["variant_id"].strip()] += row["quantity"]
    expected = sorted(units.items(), key=lambda entry: (-entry[1], entry[0]))[:50]
    assert (
        list(map(tuple, estimates.approx_best_sellers(spark, data_dir).collect()))
        == expected
    )


def test_known_payments_have_no_false_negatives(spark, data_dir):
    known_refs = {
        order["paypal_reference"] for order in read_stored_rows(data_dir, "shop_orders")
    } - {None}
    refs_by_request = {
        row["request_id"]: row["paypal_reference"] and row["paypal_reference"].strip()
        for row in read_stored_rows(data_dir, "intake_requests")
    }
    rows = collect_records(estimates.approx_known_payments(spark, data_dir))

    assert sorted(row["request_id"] for row in rows) == sorted(refs_by_request)
    positives = {
        refs_by_request[row["request_id"]] for row in rows if row["maybe_known"]
    }
    negatives = {
        refs_by_request[row["request_id"]] for row in rows if not row["maybe_known"]
    }
    assert not negatives & (known_refs | positives)
    assert None not in positives and len(positives - known_refs) <= 0.01 * len(
        negatives
    )


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark, target):
    n_keys, key = 300_000, col("id").cast("string")
    build_bloom_filter(spark.range(n_keys), key).write.parquet(target)
    membership_df = with_membership(
        spark.range(2 * n_keys), "maybe", key, spark.read.parquet(target)
    )

    assert sum(part.stat().st_size for part in Path(target).glob("part-*")) < 4 * n_keys
    assert membership_df.filter(f"id < {n_keys} AND NOT maybe").isEmpty()
    assert membership_df.filter(f"id >= {n_keys} AND maybe").count() < n_keys / 1000
