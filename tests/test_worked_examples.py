"""Tests on small datasets with hand-computed expected results. The invalid rows are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tests.shops import NOON, bag, make_line, make_variants
from tillbook.plans import customers, profit_shares, promotion_previews, queue
from tillbook.plans.inventory import match_restock_lots, stock_ageing
from tillbook.plans.queue_checks import double_entries, duplicate_payments
from tillbook.plans.revenue import profit_bridge

TODAY = NOON.date()


def make_dump_rows(*lines: tuple[str, str]) -> list[dict]:
    return [{"sheet": sheet, "body": body} for sheet, body in lines]


def make_rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def month(number: int, year: int = 2025) -> date:
    return date(year, number, 1)


def test_split_ratios_per_period(spark, shop):
    day = {number: date(2025, 1, number) for number in range(1, 21)}
    splits = make_rows(
        "ratio effective_from effective_to",
        ("0.9999", day[1], day[5]),
        ("1", day[5], day[9]),
        ("0.5", day[20], None),
        ("0.5", day[20], None),
    )
    assert sorted(
        profit_shares.audit_split_ratios(spark, shop(profit_splits=splits)).collect()
    ) == [
        (day[1], day[4], 1, Decimal("0.9999"), "under"),
        (day[5], day[5], 2, Decimal("1.9999"), "over"),
        (day[6], day[9], 1, 1, "ok"),
        (day[10], day[19], 0, 0, "gap"),
        (day[20], None, 2, 1, "ok"),
    ]


def test_order_grouping_and_pagination(spark, shop):
    entries = [
        make_line("A\t", "x", 2, id=9, insta_handle=" @Ana"),
        make_line("A", "x", id=3, order_date=month(1)),
        make_line("A", "x", id=2**40),
        make_line("a", "x", id=4, insta_handle="b c"),
        make_line("a", "x", id=5),
        make_line(" ", "x", id=6),
        make_line("A", "x", id=7, processed=True),
        make_line("A", "x", id=8, status="Paid"),
    ]
    data_dir = shop(order_entry=entries)
    assert sorted(queue.order_groups(spark, data_dir).collect()) == [
        ("", [6], 10, "ana", TODAY, False, False),
        ("A", [3, 9, 2**40], 40, "ana", month(1), False, True),
        ("a", [4, 5], 20, "b c", TODAY, True, False),
    ]
    pages = sorted(queue.order_group_pages(spark, data_dir, page_size=2).collect())
    assert [page[:4] for page in pages[1:3]] == [
        ("A", 0, [3, 9], 40),
        ("A", 1, [2**40], 40),
    ]


def test_link_records_lists_every_parent_and_each_child_once(spark, shop):
    data_dir = shop(
        customers=[{}, {}],
        product_variants=make_variants(mug=0, tee=0),
        shop_orders=[{"id": 8}, {"id": 7}],
        order_items=make_rows("id order_id variant_id", (2**40, 7, 2), (-1, 7, 2)),
    )
    assert sorted(customers.link_records(spark, data_dir).collect()) == [
        ("customer_orders", 1, [7, 8], 2),
        ("customer_orders", 2, [], 0),
        ("order_items", 7, [-1, 2**40], 2),
        ("order_items", 8, [], 0),
        ("variant_items", 1, [], 0),
        ("variant_items", 2, [-1, 2**40], 2),
    ]


def test_duplicate_payments_distinguishes_already_promoted_from_different_lines(
    spark, shop
):
    data_dir = shop(
        product_variants=make_variants(mug=0),
        shop_orders=make_rows(
            "order_id paypal_reference", (11, "A"), (12, "B"), (13, "C"), (14, None)
        ),
        order_items=[{"order_id": order_id} for order_id in (1, 1, 2)],
        order_entry=[
            make_line(ref, " mug") for ref in ("A ", "A", "B", "B", "C", "c", "")
        ],
    )
    assert sorted(duplicate_payments(spark, data_dir).collect()) == [
        ("A", 11, 2, 2, "already_promoted"),
        ("B", 12, 2, 1, "different_lines"),
        ("C", 13, 1, 0, "different_lines"),
    ]


def test_retry_after_restock_repeats_latest_delivery(spark, shop):
    data_dir = shop(
        product_variants=make_variants(mug=1),
        restock_log=make_rows(
            "restocked_at quantity_added", (TODAY, 9), (TODAY, 2), (month(1), 9)
        ),
        order_entry=[
            make_line("A", "mug", 3),
            make_line("B", "mug", 2),
            make_line("C", "mug"),
            make_line("D", "hat"),
        ],
    )
    assert sorted(
        promotion_previews.retry_after_restock(spark, data_dir).collect()
    ) == [
        ("A", None, None),
        ("B", 2, 1002),
        ("C", 1, 1001),
        ("D", None, None),
    ]


def test_skipped_line_does_not_affect_order_timestamp(spark, shop):
    first_ts = NOON - timedelta(hours=2)
    second_ts = NOON - timedelta(hours=1)
    skipped_line = make_line("A", "mug", insta_handle="no good", created_at=first_ts)
    entries = [
        skipped_line,
        make_line("A", "mug"),
        make_line("B", "mug", created_at=second_ts),
    ]
    data_dir = shop(product_variants=make_variants(mug=1), order_entry=entries)
    assert sorted(
        promotion_previews.compare_serving_orders(spark, data_dir).collect()
    ) == [
        ("A", NOON.astimezone().replace(tzinfo=None), "would_be_rejected"),
        ("B", second_ts.astimezone().replace(tzinfo=None), "would_be_accepted"),
    ]


def test_lot_matching_and_stock_ageing_use_fifo(spark, shop):
    data_dir = shop(
        products=[{}],
        product_variants=make_variants(mug=7, tee=0),
        restock_log=make_rows(
            "restocked_at quantity_added", (date(2025, 1, 9), 2), (month(1), 3)
        ),
        shop_orders=make_rows(
            "order_date status",
            (date(2025, 1, 5), "paid"),
            (date(2025, 1, 3), "picked_up"),
            (month(1), "pending"),
        ),
        order_items=make_rows(
            "order_id quantity variant_id", (1, 4), (2, 2), (3, 9), (1, 1, 2)
        ),
    )
    assert set(bag(match_restock_lots(spark, data_dir))) == {
        (2, 2, 2, 2),
        (1, 2, 1, 4),
        (1, 1, 2, -4),
        (1, None, 1, None),
        (4, None, 1, None),
    }
    lots = stock_ageing(spark, data_dir).select("restock_id", "units")
    assert dict(lots.collect()) == {1: 2, 2: 3, None: 2}


def test_payouts_carry_rounding_remainder_forward(spark, shop):
    data_dir = shop(
        stakeholders=[{"name": "Kim"}],
        profit_splits=[
            {"ratio": "0.5", "effective_from": month(1), "effective_to": month(3)}
        ],
        products=[{"procurement_price": 1}],
        product_variants=make_variants(mug=0),
        shop_orders=[
            {"order_date": month(n), "status": "picked_up"} for n in (1, 2, 3, 4)
        ],
        order_items=make_rows(
            "order_id unit_price", (1, "1.01"), (2, "1.01"), (3, "0.95"), (4, "9")
        ),
    )
    expected = [
        ("0.005", "0.005", "0.01"),
        ("0.005", "0.01", "0"),
        ("-0.025", "-0.015", "-0.03"),
    ]
    assert sorted(profit_shares.stakeholder_statements(spark, data_dir).collect()) == [
        (1, month(n), "Kim", *map(Decimal, amounts))
        for n, amounts in enumerate(expected, start=1)
    ]


def test_profit_bridge_compares_only_months_with_prior_year_data(spark, shop):
    months = [month(3, 2024), month(2), month(3)]
    data_dir = shop(
        products=[{}] * 3,
        product_variants=make_rows(
            "variant_id product_id", ("kept", 1), ("dropped", 2), ("new", 3)
        ),
        shop_orders=[{"order_date": day, "status": "picked_up"} for day in months],
        order_items=make_rows(
            "order_id variant_id quantity unit_price",
            *[(1, 1, 2, 10), (1, 2, 1, 5), (2, 1, 1, 10), (3, 1, 3, 11), (3, 3, 1, 7)],
        ),
    )
    assert sorted(profit_bridge(spark, data_dir).collect()) == [
        (months[0], 1, *[None] * 5, 25),
        (months[1], 1, *[None] * 5, 10),
        (months[2], 1, 25, 7, -5, 10, 3, 40),
    ]


def test_detects_duplicate_line_within_one_minute(spark, shop):
    entries = [
        make_line("A", "mug", created_at=NOON + timedelta(seconds=s))
        for s in (60, 0, 121)
    ]
    duplicates = double_entries(
        spark, shop(order_entry=[*entries, make_line("A", "mug", 2)])
    )
    assert duplicates.collect() == [(1, 2, "A", 60_000_000)]
