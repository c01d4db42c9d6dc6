"""Tests for status updates, deliveries and customer merges against a store."""

from __future__ import annotations

from datetime import date

import pytest

from tests.shops import NOON, bag, column, make_line, make_variants
from tillbook.plans import upkeep
from tillbook.plans.customers import merge_duplicate_customers
from tillbook.plans.inventory import reconcile_stock
from tillbook.sources.files import Folder
from tillbook.sources.store import open_tables


def test_order_status_only_moves_forward(spark, shop, target):
    statuses = ["pending", "paid", "picked_up", "pending", "paid"]
    changes = [
        (0, " Picked_Up"),
        (0, "paid"),
        (1, "pending"),
        (2, "paid"),
        (3, "lost"),
        (9, "paid"),
    ]
    data_dir = shop(
        shop_orders=[
            {"order_id": n, "status": status} for n, status in enumerate(statuses)
        ],
        status_changes=[{"order_id": n, "status": status} for n, status in changes],
    )
    for first_outcome in ("advanced", "unchanged"):
        results = upkeep.advance_orders(spark, data_dir, store_dir=target)
        other_outcomes = ["unchanged", "unchanged", "unknown_status", "unknown_order"]
        assert column(results, "outcome", "order_id") == [
            first_outcome,
            *other_outcomes,
        ]
        orders = open_tables(spark, target)["shop_orders"]
        assert column(orders, "status") == ["picked_up", *statuses[1:]]


def test_pending_order_advances_only_if_fully_allocated(spark, shop, target):
    items = [(1, 1, 2), (1, 2, 1), (2, 1, 2), (2, 1, 2), (3, 1, 1), (4, 1, 9)]
    changes = [
        (1, "pending"),
        (2, "paid"),
        (1, "paid"),
        (3, "picked_up"),
        (4, "picked_up"),
    ]
    data_dir = shop(
        products=[{}],
        product_variants=make_variants(mug=5, tee=1),
        shop_orders=[
            *({"order_id": n} for n in (1, 2, 3)),
            {"order_id": 4, "status": "paid"},
        ],
        order_items=[
            dict(zip(("order_id", "variant_id", "quantity"), item)) for item in items
        ],
        status_changes=[{"order_id": n, "status": status} for n, status in changes],
    )
    differences = bag(
        reconcile_stock(spark, data_dir).select("variant_id", "difference")
    )
    for outcome in ("advanced", "unchanged"):
        results = upkeep.advance_orders(spark, data_dir, store_dir=target)
        assert column(results, "outcome", "order_id") == [
            "short_stock",
            outcome,
            outcome,
            outcome,
        ]
        store = open_tables(spark, target)
        assert column(store["shop_orders"], "status") == [
            "pending",
            "paid",
            *["picked_up"] * 2,
        ]
        assert column(store["product_variants"], "current_stock") == [0, 1]
        assert (
            bag(reconcile_stock(spark, target).select("variant_id", "difference"))
            == differences
        )


def test_stock_overflow_does_not_block_other_deliveries(spark, shop):
    deliveries = [
        {"variant_id": "mug", "quantity_added": units} for units in (4, 2**31 - 2, 6)
    ]
    data_dir = shop(product_variants=make_variants(mug=1), deliveries=deliveries)
    outcomes = column(
        upkeep.receive_deliveries(spark, data_dir), "outcome", "delivery_id"
    )
    assert outcomes == ["booked", "stock_overflow", "booked"]


def test_close_day_is_idempotent_across_crashes(spark, shop, target, monkeypatch):
    data_dir = shop(
        stakeholders=[{}],
        profit_splits=[{}],
        products=[{"procurement_price": 4}],
        product_variants=make_variants(mug=1, tee=2, idle=3),
        deliveries=[
            {"variant_id": "mug", "quantity_added": units} for units in (3, -1)
        ],
        order_entry=[
            make_line("A", "mugg", 3, status="Paid"),
            make_line("B", "tee", 3),
        ],
        shop_orders=[{"order_id": 1}, {"order_id": 2}],
        order_items=[{"quantity": 2}, {"order_id": 2, "variant_id": 2}],
        status_changes=[{"order_id": n, "status": "picked_up"} for n in (1, 2, 3)],
    )
    original_publish = Folder.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("power cut")

    for _ in range(6):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            upkeep.close_day(spark, data_dir, store_dir=target)

    assert sorted(upkeep.close_day(spark, data_dir, store_dir=target).collect()) == [
        ("idle", 3, 0, 0, 0, 3, 0, 0),
        ("mug", 1, 3, 3, 0, 1, 30, 18),
        ("tee", 2, 0, 0, 1, 1, 10, 6),
    ]
    store = open_tables(spark, target)
    assert column(store["delivery_outcomes"], "outcome", "outcome") == [
        "bad_quantity",
        "booked",
    ]
    assert column(store["repair_outcomes"], "repaired", "column_name") == [
        "paid",
        "mug",
    ]
    assert column(store["promotion_outcomes"], "outcome") == ["accepted", "short_stock"]
    assert column(store["status_outcomes"], "outcome", "order_id")[0] == "short_stock"
    assert bag(store["closing_revenue"]) == {(date(2025, 10, 1), 40, 16, 24): 1}
    assert bag(store["closing_profit_shares"]) == {(date(2025, 10, 1), "x", 24): 1}
    assert store["closing_stock"].count() == 3


def test_delivery_is_logged_and_stocked_exactly_once(spark, shop, target):
    variant_quantities = [("mug ", 4), ("hat", 1), ("mug", 0), ("mug", 2), (None, None)]
    deliveries = [
        {"delivery_id": delivery_id, "variant_id": code, "quantity_added": units}
        for delivery_id, (code, units) in enumerate(variant_quantities)
    ]
    deliveries[0]["restocked_at"] = NOON.date()
    data_dir = shop(
        product_variants=make_variants(tee=5, mug=1),
        restock_log=[{"id": 10}],
        deliveries=deliveries * 2,
    )
    results = upkeep.receive_deliveries(spark, data_dir, store_dir=target)
    rerun_results = upkeep.receive_deliveries(spark, data_dir, store_dir=target)

    rejected = [
        (1, "unknown_variant", None),
        (2, "bad_quantity", None),
        (4, "bad_quantity", None),
    ]
    assert bag(results) == bag([(0, "booked", 11), (3, "booked", 12), *rejected])
    assert bag(rerun_results) == bag(rejected)
    store = open_tables(spark, target)
    assert column(store["product_variants"], "current_stock") == [5, 7]
    assert bag(store["restock_log"].filter("id > 10")) == bag(
        [(11, 2, NOON.date(), 4, None), (12, 2, date(2026, 1, 1), 2, None)]
    )


def test_customer_merge_reassigns_orders_to_surviving_record(spark, shop, target):
    data_dir = shop(
        customers=[
            {"insta_handle": handle} for handle in ("@Ana", "bo", "ana ", "anä")
        ],
        shop_orders=[{"customer_id": customer_id} for customer_id in (3, 2, 1, 4)],
    )
    merge_duplicate_customers(spark, data_dir, store_dir=target)

    store = open_tables(spark, target)
    assert bag(store["customers"]) == bag(
        [(1, None, "ana"), (2, None, "bo"), (4, None, "anä")]
    )
    assert column(store["shop_orders"], "customer_id") == [1, 2, 1, 4]
