"""Tests for store commits and the shared directory for intermediate results."""

from __future__ import annotations

import subprocess
import sys
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.shops import bag, column, make_line
from tillbook.operators.staging import get_promotable_lines
from tillbook.plans.loading import compact_store
from tillbook.plans.promotion import build_unprocessed_replacement
from tillbook.runtime import (
    JobError,
    map_concurrently,
    get_shared_dir,
    locked_cached_property,
    spool,
)
from tillbook.sources.store import Changes, StaleSnapshotError, open_store, open_tables


def test_each_version_stays_readable(spark, target):
    steps = [
        (Changes(append={"t": spark.range(4)}), [0, 1, 2, 3]),
        (Changes(append={"t": spark.range(1)}), [0, 0, 1, 2, 3]),
        (
            Changes(keep={"t": "id = 1 OR id > 2"}, append={"t": spark.range(1)}),
            [0, 1, 3],
        ),
        (Changes(keep={"t": "id != 1"}), [0, 3]),
        (Changes(replace={"t": spark.range(8, 9)}), [8]),
    ]
    snapshots = [open_store(spark, target).commit(changes) for changes, _ in steps]
    assert [store.version for store in snapshots] == [1, 2, 3, 4, 5]
    assert [column(store["t"], "id") for store in snapshots] == [
        ids for _, ids in steps
    ]


def test_commit_is_atomic_across_tables(spark, target):
    store = open_store(spark, target).commit(Changes({"good": spark.range(1)}))
    failing_df = spark.range(1).selectExpr("raise_error('no room') IS NULL AS id")
    with pytest.raises(Exception, match="no room"):
        store.commit(Changes({"good": spark.range(5), "bad": failing_df}))
    assert {name: df.count() for name, df in open_tables(spark, target).items()} == {
        "good": 1
    }


def test_commit_from_stale_snapshot_is_rejected(spark, target):
    first_writer = open_store(spark, target)
    second_writer = open_store(spark, target)
    first_writer.commit(Changes({"t": spark.range(1)}))
    with pytest.raises(StaleSnapshotError):
        second_writer.commit(Changes({"t": spark.range(2)}))
    assert open_tables(spark, target)["t"].count() == 1


def test_queue_scan_skips_processed_history_files(spark, shop, target):
    history = [make_line("A", "x", processed=flag) for flag in (True, False, None)]
    store = open_store(spark, target, shop(order_entry=history))
    entries_df = store.commit(
        build_unprocessed_replacement(store["order_entry"].limit(0))
    )["order_entry"]
    assert column(entries_df, "id") == [1, 3]
    assert all(target in path for path in get_promotable_lines(entries_df).inputFiles())


def test_compaction_preserves_rows_and_stream_batch_ids(spark, shop, target):
    store = open_store(spark, target, shop(customers=[{"insta_handle": "ana"}]))
    store = store.commit(
        Changes(append={"customers": store["customers"]}), batches={"intake": 3}
    )

    row_counts = dict(compact_store(spark, store_dir=target).collect())

    compacted = open_tables(spark, target)
    assert (row_counts["customers"], compacted.batches) == (2, {"intake": 3})
    assert bag(compacted["customers"]) == bag(store["customers"])
    assert all(
        "/v2-" in path for table in compacted.files.values() for path in table.parts
    )


def test_spool_writes_to_configured_checkpoint_dir(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", target)
    assert all(target in path for path in spool(session.range(3)).inputFiles())


def test_application_exit_deletes_only_its_own_spool_files(tmp_path):
    (tmp_path / "other.parquet").touch()
    script = (
        "import sys; from tillbook.runtime import build_session, new_run_dir, spool;"
        "spark = build_session({'spark.master': 'local', 'spark.checkpoint.dir': sys.argv[1]});"
        "spool(spark.range(3)).write.json(new_run_dir(spark, 'output'))"
    )
    # Capturing output also waits for the JVM, since the pipes stay open until it exits.
    command = [sys.executable, "-c", script, tmp_path]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, check=True
    )
    assert list(tmp_path.rglob("*.parquet")) == [tmp_path / "other.parquet"]
    assert list(tmp_path.rglob("*.json"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_locked_cached_property_computes_once_under_concurrent_access(spark):
    class SlowComputation:
        @locked_cached_property
        def result(self):
            time.sleep(0.2)
            return object()

    assert (
        len(
            set(
                map_concurrently(
                    spark,
                    lambda computation: computation.result,
                    [SlowComputation()] * 4,
                )
            )
        )
        == 1
    )
