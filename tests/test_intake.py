"""Tests for the tables written by intake and the other order queue jobs."""

from __future__ import annotations

import pytest

from tests.shops import (
    bag,
    column,
    make_line,
    collect_records,
    read_stored_rows,
    make_variants,
)
from tillbook.plans import queue
from tillbook.plans.queue_checks import REPAIR_LOG_TABLE, repair_queue
from tillbook.sources.store import open_tables


@pytest.fixture
def requests_dir(shop):
    requests = [
        make_line(" A ", "mug", 2, request_id=5, insta_handle="@Ana "),
        make_line("B", " mug", request_id=6),
        make_line("C", "mug", request_id=7),
        make_line("D", "mug", 0, request_id=8),
    ]
    return shop(
        products=[{"procurement_price": 4}],
        product_variants=make_variants(mug=2),
        order_entry=[make_line("Z", "mug", id=20, processed=True)],
        intake_requests=requests * 2,
    )


def test_clean_entries_writes_valid_and_rejected_tables(spark, awkward_dir, target):
    cleaned_df = queue.clean_entries(spark, awkward_dir, output_dir=target)
    assert bag(read_stored_rows(target, "valid_lines")) == bag(
        cleaned_df.filter("error IS NULL")
    )
    assert bag(read_stored_rows(target, "rejected_lines")) == bag(
        cleaned_df.filter("error IS NOT NULL")
    )


def test_repair_queue_applies_only_unambiguous_repairs(spark, shop, target):
    data_dir = shop(
        product_variants=make_variants(beaker=1, tee_s=1, tee_m=1),
        order_entry=[
            make_line("A", " BEAKER ", status="Paid "),
            make_line("B", "beakr"),
            make_line("C", "tee_x", status="payed"),
            make_line("D", "bekr"),
            make_line("E", "beakr", status="Paid", processed=True),
            make_line("F", " tee_s"),
        ],
    )
    repairs_df = repair_queue(spark, data_dir, store_dir=target)
    assert repair_queue(spark, data_dir, store_dir=target).isEmpty()

    store = open_tables(spark, target)
    expected = read_stored_rows(data_dir, "order_entry")
    expected[0].update(variant_id="beaker", status="paid")
    expected[1].update(variant_id="beaker")
    assert bag(store["order_entry"]) == bag(expected)
    assert bag(store[REPAIR_LOG_TABLE]) == bag(repairs_df)
    assert sorted(row["typed"] for row in collect_records(repairs_df)) == [
        " BEAKER ",
        "Paid ",
        "beakr",
    ]
