"""Tests for JSON documents and partitioned reports, reading the output back without Spark."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shops import (
    read_json_document,
    read_status,
    collect_records,
    read_stored_rows,
)
from tillbook.plans import profit_shares, revenue
from tillbook.plans.queue import QUEUE_COLUMNS, status_document


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_status_document_lists_full_queue_in_order(scattered, data_dir, target):
    (counts,) = collect_records(status_document(scattered, data_dir, output_dir=target))
    expected_queue = [
        {name: row[name] for name in QUEUE_COLUMNS}
        for row in read_stored_rows(data_dir, "order_entry")
        if row["status"] == "paid" and not row["processed"]
    ]
    expected_queue.sort(key=lambda row: (row["paypal_reference"], row["id"]))
    assert read_status(target) == {"counts": counts, "queue": expected_queue}
    assert len(list(Path(target).glob("queue/part-*"))) == (4 if expected_queue else 0)


def test_paid_revenue_is_single_json_array_sorted_by_month_label(
    scattered, data_dir, target
):
    rows = collect_records(
        revenue.monthly_revenue_paid(scattered, data_dir, output_dir=target)
    )
    rows.sort(key=lambda row: row.pop("list_position"))
    assert (
        read_json_document(target) == rows == sorted(rows, key=lambda row: row["month"])
    )


def test_line_economics_is_partitioned_by_status_and_month(spark, awkward_dir, target):
    lines_df = revenue.line_economics(spark, awkward_dir, output_dir=target)
    expected_df = lines_df.filter(
        "status = 'paid' AND trunc(order_date, 'month') = '2025-12-01'"
    )
    assert (
        pq.read_table(f"{target}/status=paid/month=2025-12-01").num_rows
        == expected_df.count()
    )


@pytest.mark.parametrize(
    "job", [revenue.monthly_revenue, profit_shares.monthly_stakeholder_split]
)
def test_monthly_reports_are_sorted(scattered, awkward_dir, job):
    rows = job(scattered, awkward_dir).collect()
    assert rows == sorted(rows)
