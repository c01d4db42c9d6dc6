"""Tests for what order promotion writes to the store, on a queue small enough to verify by hand."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest

from tests.shops import (
    bag,
    column,
    make_line,
    read_json_document,
    collect_records,
    make_variants,
)
from tillbook.operators.allocation import orders_short_of_stock
from tillbook.operators.promotion import PromotionRun
from tillbook.operators.staging import limit_orders
from tillbook.plans import promotion, promotion_previews
from tillbook.runtime import JobError
from tillbook.sources.store import Snapshot, open_tables

PROMOTED_TABLES = (
    "customers",
    "shop_orders",
    "order_items",
    "product_variants",
    "order_entry",
)
EARLIER_DATE = date(2025, 3, 1)


@pytest.fixture
def queue_dir(shop):
    return shop(
        product_categories=[{}],
        products=[{}],
        product_variants=make_variants(mug=5, tee=3),
        customers=[{"id": 7, "customer_name": "Ana", "insta_handle": "ana"}],
        shop_orders=[
            {"id": 40, "order_id": 1010, "customer_id": 7, "paypal_reference": "G"}
        ],
        order_items=[{"id": 90, "order_id": 40}],
        order_entry=[
            make_line(
                "A",
                "mug",
                4,
                insta_handle="@ANA",
                customer_name="Other",
                error_note="old",
            ),
            make_line("B", "tee", 2, insta_handle="bo", customer_name="Rejected"),
            make_line("B", "tee", 2),
            make_line("B", "hat"),
            make_line("C", "mug", insta_handle="no good"),
            make_line(
                "C ",
                " mug",
                insta_handle="Bo",
                customer_name=" Bo ",
                order_date=EARLIER_DATE,
            ),
            make_line("C", "tee", 3, unit_price="7.25"),
            make_line("D", "hat"),
            make_line("G", "hat"),
            make_line("H", "tee", status="Paid"),
            make_line("I", "tee", processed=True),
        ],
    )


def snapshot_tables(spark, store_dir: str, table_names=PROMOTED_TABLES) -> dict:
    tables = open_tables(spark, store_dir)
    return {name: bag(tables[name]) for name in table_names}


def test_promotion_is_atomic_on_write_failure(spark, queue_dir, tmp_path, monkeypatch):
    failed_dir = str(tmp_path / "broken")
    control_dir = str(tmp_path / "unbroken")
    promotion.promote_orders_bounded(spark, queue_dir, limit=0, store_dir=failed_dir)
    original_stage = Snapshot.stage

    def stage_two_tables_then_fail(store, tables):
        original_stage(store, dict(list(tables.items())[:2]))
        raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Snapshot, "stage", stage_two_tables_then_fail)
        promotion.promote_orders(spark, queue_dir, store_dir=failed_dir)
    assert snapshot_tables(spark, failed_dir) == snapshot_tables(spark, queue_dir)

    for store_dir in (failed_dir, control_dir):
        promotion.promote_orders(spark, queue_dir, store_dir=store_dir)
    assert snapshot_tables(spark, failed_dir) == snapshot_tables(spark, control_dir)


def test_limited_run_skips_later_orders_and_may_exceed_order_cap(
    spark, queue_dir, target
):
    promotion.promote_orders_bounded(
        spark, queue_dir, limit=3, order_cap=2, store_dir=target
    )

    entries_df = open_tables(spark, target)["order_entry"]
    assert column(entries_df.filter("processed"), "id") == [1, 11]
    assert column(entries_df.filter("error_note LIKE '%(have 1, need 2)'"), "id") == [
        2,
        3,
        4,
    ]
    assert column(entries_df.filter("error_note LIKE 'insta_handle%'"), "id") == [5, 7]
    assert column(entries_df.filter("error_note IS NULL"), "id") == [6, 8, 9, 10, 11]
    with pytest.raises(promotion.OrderCapError, match=r"\(2 orders\)"):
        promotion.promote_orders_bounded(
            spark, queue_dir, order_cap=2, store_dir=target
        )
    assert open_tables(spark, target).version == 1


def test_unlimited_run_processes_all_orders(spark, queue_dir):
    result_df = promotion.promote_orders_bounded(spark, queue_dir, limit=None)
    assert column(result_df, "paypal_reference", "paypal_reference") == [
        "A",
        "B",
        "C",
        "C ",
        "D",
        "G",
    ]


@pytest.mark.parametrize("top_k_rows", [0, 10])
def test_limit_never_splits_an_order(spark, queue_dir, top_k_rows):
    entries_df = open_tables(spark, queue_dir)["order_entry"]
    assert column(limit_orders(entries_df, 2, top_k_rows), "id") == [1, 2, 3, 4]


INSUFFICIENT_STOCK_ERROR_B = {
    "ref": "B",
    "error": "variant 'tee': insufficient stock (have 1, need 2)",
}


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"limit": 2}, (1, 1, [INSUFFICIENT_STOCK_ERROR_B], None)),
        ({"limit": 0}, (0, 0, [], promotion.EMPTY_QUEUE_MESSAGE)),
        ({"order_cap": 1}, (0, 0, [], promotion.ORDER_CAP_MESSAGE % 1)),
    ],
)
def test_written_summary_matches_returned_summary(
    spark, queue_dir, target, options, expected
):
    summary_df = promotion.promotion_run_summary(
        spark, queue_dir, output_dir=target, **options
    )
    expected_document = dict(
        zip(("processed", "failed", "errors", "message"), expected)
    )
    assert (
        [read_json_document(target)]
        == collect_records(summary_df)
        == [expected_document]
    )


def test_preview_output_matches_full_run(spark, queue_dir, tmp_path, target):
    promotion.promote_orders(spark, queue_dir, store_dir=target)
    previews = {
        "customers": promotion_previews.upsert_customers,
        "shop_orders": promotion_previews.insert_orders,
        "order_items": promotion_previews.insert_order_items,
        "product_variants": promotion_previews.decrement_stock,
    }
    for name, preview in previews.items():
        preview(spark, queue_dir, output_dir=str(tmp_path / name))
        assert snapshot_tables(spark, str(tmp_path / name), [name]) == snapshot_tables(
            spark, target, [name]
        )

    second_upsert_df = promotion_previews.upsert_customers(
        spark, str(tmp_path / "customers")
    )
    assert column(second_upsert_df, "is_new") == [False, False]
    with pytest.raises(JobError, match="already holds tables"):
        promotion_previews.decrement_stock(spark, queue_dir, output_dir=target)


def test_explain_rejections_sets_error_notes_without_processing_lines(
    spark, queue_dir, target
):
    promotion_previews.explain_rejections(spark, queue_dir, output_dir=target)
    entries_df = open_tables(spark, target)["order_entry"]
    assert column(entries_df.filter("error_note != 'old'"), "id") == [2, 3, 4, 8, 9]
    assert column(entries_df, "processed") == [False] * 10 + [True]


def test_results_are_independent_of_slice_size(spark, sample_dir):
    default_run = promotion.queue_promotion(open_tables(spark, sample_dir))
    sliced_run = PromotionRun(default_run.tables, default_run.cleaned, slice_claims=150)
    assert bag(sliced_run.line_results) == bag(default_run.line_results)


def test_header_columns_are_kept_on_orders_and_pruned_from_lines(spark, queue_dir):
    run = promotion.queue_promotion(open_tables(spark, queue_dir))
    header_columns = {"customer_name", "insta_handle", "order_date"}
    assert not header_columns & {*run.lines.columns, *run.numbered_lines.columns}
    assert column(run.numbered_orders, "customer_name", "place") == ["Other", "Bo"]


@pytest.mark.parametrize(
    "start",
    [promotion.queue_promotion, partial(promotion.first_line_promotion, limit=30)],
)
def test_queue_update_uses_single_join_and_matches_line_results(
    scattered, awkward_dir, capsys, start
):
    run = start(open_tables(scattered, awkward_dir))
    updated_entries_df = promotion.build_promotion_changes(run).append["order_entry"]
    updated_entries_df.explain()
    assert len(re.findall("Exchange hashpartitioning", capsys.readouterr().out)) == 2

    per_line_changes = promotion.build_staging_changes(
        run.tables["order_entry"], run.line_results
    )
    assert bag(updated_entries_df) == bag(per_line_changes.append["order_entry"])


def test_orders_for_sold_out_variants_are_rejected_without_allocation(
    spark, shop, monkeypatch
):
    data_dir = shop(
        product_variants=make_variants(mug=3, tee=0, cap=1),
        order_entry=[
            *(make_line("A", "mug", 3), make_line("A", "tee")),
            make_line("B", "mug", 2),
            *(make_line("C", "mug", 2), make_line("C", "tee")),
            *(
                make_line("D", "cap", 3),
                make_line("D", "mug", 2),
                make_line("D", "cap", 2),
            ),
            make_line("E", "mug", 2),
        ],
    )
    allocator_input_orders = []

    def spy_allocation(claims, slice_claims):
        allocator_input_orders.extend(column(claims, "order", "order"))
        return orders_short_of_stock(claims, slice_claims)

    monkeypatch.setattr(
        "tillbook.operators.promotion.orders_short_of_stock", spy_allocation
    )
    run = promotion.queue_promotion(open_tables(spark, data_dir))
    assert column(run.rejections, "error", "paypal_reference") == [
        "variant 'tee': insufficient stock (current: 0, requested: 1)",
        "variant 'mug': insufficient stock (current: 1, requested: 2)",
        "variant 'cap': insufficient stock (current: 1, requested: 3)",
        "variant 'mug': insufficient stock (current: 1, requested: 2)",
    ]
    assert column(run.short_orders, "paypal_reference", "paypal_reference") == [
        "A",
        "C",
        "D",
        "E",
    ]
    assert allocator_input_orders == ["B", "E"]
