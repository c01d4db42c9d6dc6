"""Tests for loading, resetting and publishing all ten tables. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.shops import NOON, bag, column, read_stored_rows, make_variants
from tillbook.plans import loading
from tillbook.schema import TABLE_NAMES
from tillbook.sources.store import Changes, open_store, open_tables


def test_load_applies_schema_defaults_and_auto_increment_ids(scattered, shop, target):
    bodies = [
        ("products", '{"name":" Tee ","category_id":2,"base_price":2.675,"stray":1}'),
        ("products", '{"id":7,"name":5,"base_price":"3","procurement_price":null}'),
        ("products", '{"id":'),
        ("restock_log", '{"variant_id":3,"quantity_added":4}'),
        ("order_entry", '{"variant_id":"tee","created_at":"2025-10-15T14:00+02:00"}'),
    ]
    data_dir = shop(
        export_lines=[{"sheet": sheet, "body": body} for sheet, body in bodies]
    )
    now = datetime.fromisoformat("2030-01-01T00:30+01:00")

    loading.load_tables(scattered, data_dir, now=now, output_dir=target)

    store = open_tables(scattered, target)
    source_tables = open_tables(scattered, data_dir)
    assert all(store[name].schema == source_tables[name].schema for name in TABLE_NAMES)
    assert bag(store["products"]) == bag(
        [(8, " Tee ", 2, None, Decimal("2.68"), 0), (7, None, None, None, None, None)]
    )
    assert bag(store["restock_log"]) == bag([(1, 3, date(2029, 12, 31), 4, None)])
    assert bag(store["order_entry"]) == bag(
        [(1, None, None, None, None, "tee", None, None, "paid", False, None, NOON)]
    )
    assert bag(store["quarantine"]) == bag([(3, "products", '{"id":', "unreadable")])


def test_upsert_preserves_omitted_columns_and_validates_merged_row(spark, shop, target):
    upserts = [
        ("updated", "products", '{"id":1,"name":"Tee","description":null}'),
        ("duplicate", "products", '{"id":1,"name":"Other"}'),
        ("required", "products", '{"id":2,"base_price":1}'),
        ("updated", "product_variants", '{"id":1,"size":"L"}'),
        ("inserted", "product_variants", '{"id":2,"variant_id":"cap","product_id":1}'),
        ("updated", "shop_orders", '{"id":1,"paypal_reference":"new"}'),
        ("updated", "order_entry", '{"id":1,"quantity":2}'),
        ("updated", "order_items", '{"id":1,"quantity":2}'),
        ("check", "profit_splits", '{"id":1,"effective_from":"2030-01-01"}'),
        ("required", "customers", '{"id":1,"insta_handle":null}'),
    ]
    data_dir = shop(
        **dict.fromkeys(
            ["product_categories", "customers", "stakeholders", "order_items"], [{}]
        ),
        products=[{"procurement_price": 4, "description": "soft"}],
        product_variants=make_variants(tee=7),
        shop_orders=[{"status": "picked_up"}],
        order_entry=[{"processed": True, "error_note": "once"}],
        profit_splits=[{"effective_to": date(2026, 1, 1)}],
        export_lines=[{"sheet": sheet, "body": body} for _, sheet, body in upserts],
    )
    expected = {name: read_stored_rows(data_dir, name) for name in TABLE_NAMES}
    expected["products"][0].update(name="Tee", description=None)
    expected["product_variants"] = [(1, "tee", 1, "L", 7), (2, "cap", 1, None, 0)]
    expected["shop_orders"][0]["paypal_reference"] = "new"
    expected["order_entry"][0]["quantity"] = expected["order_items"][0]["quantity"] = 2

    for new_row_outcome in ("inserted", "updated"):
        merged_df = loading.merge_dump(spark, data_dir, store_dir=target)
        outcomes = column(merged_df, "outcome", "line_id")
        assert outcomes == [
            outcome.replace("inserted", new_row_outcome) for outcome, *_ in upserts
        ]
        store = open_tables(spark, target)
        assert [bag(store[name]) for name in expected] == list(
            map(bag, expected.values())
        )


def test_reset_discards_all_previous_state(spark, sample_dir, awkward_dir, target):
    open_store(spark, target, sample_dir).commit(Changes({"stray": spark.range(1)}))
    for _ in range(2):
        loading.reset_tables(spark, awkward_dir, store_dir=target)
        assert {name: bag(df) for name, df in open_tables(spark, target).items()} == {
            name: bag(read_stored_rows(awkward_dir, name)) for name in TABLE_NAMES
        }


def test_publish_gives_role_full_table_or_schema_only(spark, awkward_dir, target):
    loading.publish_for_roles(spark, awkward_dir, output_dir=target)

    assert bag(read_stored_rows(f"{target}/anon", "products")) == bag(
        read_stored_rows(awkward_dir, "products")
    )
    restricted_df = spark.read.parquet(f"{target}/anon/customers.parquet")
    assert (restricted_df.count(), restricted_df.columns) == (
        0,
        ["id", "customer_name", "insta_handle"],
    )
