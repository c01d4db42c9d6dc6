"""Tests that streams match a single-batch run after incremental input, restarts and replays."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.shops import (
    NOON,
    TABLES,
    to_arrow_table,
    bag,
    column,
    make_line,
    make_variants,
)
from tillbook.plans.loading import reset_tables
from tillbook.sources.files import Folder
from tillbook.sources.store import Snapshot
from tillbook.streaming import monitors, totals

N_CHUNKS = 3


def deliver(
    source_dir: Path, table_name: str, file_index: int, rows: list[dict]
) -> None:
    """Add a file to a table with an mtime a month before the previous one, simulating a backfill."""
    path = source_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(TABLES[table_name], rows), path)
    mtime = 10**9 - file_index * 30 * 86_400
    os.utime(path, (mtime, mtime))


@pytest.fixture
def run_and_die(monkeypatch):
    """Return a runner that crashes a stream at a store commit, by default the first.

    The crash happens before Spark records the batch in its checkpoint.
    """
    original_publish = Folder.publish_text

    def run(stream, after_commit: bool, version: int | None = None) -> None:
        def failing_publish(folder, name, text):
            should_fail = name.endswith(
                ".json" if version is None else f"0{version}.json"
            )
            if after_commit or not should_fail:
                original_publish(folder, name, text)
            if should_fail:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="cut"
        ):
            patch.setattr(Folder, "publish_text", failing_publish)
            stream()

    return run


def test_late_arriving_line_updates_and_retracts_alerts(spark, tmp_path, target):
    source_dir = tmp_path / "inbox"
    deliver(source_dir, "product_variants", 0, make_variants(mug=6, tee=1))

    def ingest_and_get_alerts(
        line_id: int, variant_code: str, quantity: int, hours_early: int
    ):
        created_at = NOON - timedelta(hours=hours_early)
        line = make_line("A", variant_code, quantity, id=line_id, created_at=created_at)
        deliver(source_dir, "order_entry", line_id, [line])
        return set(
            bag(monitors.stream_stock_alerts(spark, str(source_dir), store_dir=target))
        )

    tee_alert = ("tee", "out", 1, 0)
    assert ingest_and_get_alerts(1, "tee", 1, hours_early=0) == {tee_alert}
    assert ingest_and_get_alerts(2, "mug", 2, hours_early=0) == {tee_alert}
    assert ingest_and_get_alerts(3, "mug", 1, hours_early=1) == {
        tee_alert,
        ("mug", "low", 2, 3),
    }
    assert ingest_and_get_alerts(4, "mug", 7, hours_early=2) == {
        tee_alert,
        ("mug", "oversold", 4, -1),
    }


def test_item_batch_pushes_down_order_id_range_filter(spark, shop, monkeypatch, capsys):
    original_stage = Snapshot.stage

    def explain_and_stage(store, tables):
        tables["monthly_revenue"].explain("formatted")
        return original_stage(store, tables)

    monkeypatch.setattr(Snapshot, "stage", explain_and_stage)
    totals.stream_monthly_revenue(
        spark, shop(order_items=[{"order_id": 70}, {"order_id": 72}])
    )
    assert (
        "GreaterThanOrEqual(id,70), LessThanOrEqual(id,72)" in capsys.readouterr().out
    )
