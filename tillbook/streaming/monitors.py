"""Streaming monitors for staging lines: order sessions, stock alerts and resubmissions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillbook.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from tillbook.functions.numbers import floor_div, line_amount, coalesce_zero
from tillbook.functions.statuses import stock_level
from tillbook.operators.intake import distinct_requests
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_preceding_sums
from tillbook.operators.staging import (
    REFERENCE_COLUMN,
    strip_keys,
    get_promotable_lines,
)
from tillbook.operators.timelines import extend_sessions, join_events_within_window
from tillbook.runtime import materialize, spool
from tillbook.schema import INTAKE_REQUESTS, ORDER_ENTRY
from tillbook.sources.store import Changes, Snapshot, open_store, open_tables
from tillbook.streaming.micro_batches import Stream

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE
RESUBMISSION_WINDOW_MICROS = MICROS_PER_DAY

_SESSION_VERSION_KEYS = [REFERENCE_COLUMN, "first_micros", "last_micros", "n_lines"]
_RESUBMISSION_JOIN_KEYS = [REFERENCE_COLUMN, "variant_id", "quantity"]


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Sessionize each payment's lines, ending a session after more than 30 minutes of inactivity.

    Multiple sessions for a payment indicate lines created too late to be part of its order.
    Sessions use event time, not arrival time: a late line can extend or merge stored sessions.
    """
    stream = Stream("sessions", open_store(spark, store_dir), max_files)
    lines = strip_keys(stream.read(data_dir, ORDER_ENTRY)).select(
        REFERENCE_COLUMN,
        unix_micros("created_at").alias("micros"),
        line_amount().alias("amount"),
    )
    return _get_current_sessions(stream.drain(lines, _update_sessions)).select(
        REFERENCE_COLUMN,
        timestamp_micros("first_micros").alias("first_at"),
        timestamp_micros("last_micros").alias("last_at"),
        "n_lines",
        "amount",
    )


def _get_current_sessions(store: Snapshot) -> DataFrame:
    return lookup_join(
        store["sessions"],
        store["superseded_sessions"],
        _SESSION_VERSION_KEYS,
        "left_anti",
    )


def _update_sessions(store: Snapshot, lines: DataFrame, _: int) -> Changes:
    """Append changed sessions and tombstones for those they supersede, without rewriting rows."""
    candidate_sessions = None
    if "sessions" in store:
        start, end = _get_event_time_bounds(lines, margin=SESSION_GAP_MICROS)
        candidate_sessions = _get_current_sessions(store).filter(
            f"last_micros >= {start} AND first_micros <= {end}"
        )
    changed, superseded = extend_sessions(
        candidate_sessions, lines, REFERENCE_COLUMN, SESSION_GAP_MICROS
    )
    return Changes(
        append={
            "sessions": changed,
            "superseded_sessions": superseded.select(_SESSION_VERSION_KEYS),
        }
    )


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Alert once when promotable lines would make a variant ``low``, ``out`` or ``oversold``.

    Every promotable line counts as demand, whether or not its order would be accepted, against the
    stock recorded when its variant was first requested. Lines are applied by creation time and then
    id, regardless of arrival order, so a late line can replace or retract rows in ``stock_alerts``.
    """
    stock = open_tables(spark, data_dir)["product_variants"].select(
        "variant_id", "current_stock"
    )
    stream = Stream("stock_alerts", open_store(spark, store_dir), max_files)
    lines = get_promotable_lines(stream.read(data_dir, ORDER_ENTRY))
    demand = strip_keys(lines).select("id", "created_at", "variant_id", "quantity")
    return stream.drain(demand, partial(_recompute_alerts, stock))["stock_alerts"]


def _recompute_alerts(
    stock: DataFrame, store: Snapshot, lines: DataFrame, _: int
) -> Changes:
    """Recompute alerts for the variants in this batch whose stock level is no longer ``ok``.

    A line that sorts after its variant is oversold can never raise an alert and is not stored.
    """
    batch_demand = lines.groupBy("variant_id").agg(F.sum("quantity").alias("demand"))
    batch_demand = batch_demand.join(stock, "variant_id")
    has_state = "demand_totals" in store
    previous_totals = store["demand_totals"] if has_state else batch_demand.limit(0)
    totals = spool(
        previous_totals.join(
            batch_demand.toDF("variant_id", "added", "stock_now"), "variant_id", "full"
        ).select(
            "variant_id",
            (coalesce_zero("demand") + coalesce_zero("added")).alias("demand"),
            coalesce("current_stock", "stock_now").alias("current_stock"),
            isnotnull("added").alias("is_touched"),
        )
    )
    is_ok = stock_level(col("current_stock") - col("demand")) == "ok"
    ok_variants, at_risk_variants = (
        totals.filter("is_touched").filter(predicate) for predicate in (is_ok, ~is_ok)
    )

    all_lines = lines.withColumn("is_new", lit(True))
    if has_state:
        all_lines = union_all([all_lines, store["demand_lines"]], fill_missing=True)
    running_demand = with_preceding_sums(
        lookup_join(all_lines, at_risk_variants, "variant_id"),
        {"ahead": col("quantity")},
        order_by=["created_at", "id"],
        partition_by=["variant_id"],
    )
    stock_before = col("current_stock") - col("ahead")
    stock_after = stock_before - col("quantity")
    alerts = running_demand.filter(
        stock_level(stock_before) != stock_level(stock_after)
    ).select(
        "variant_id",
        stock_level(stock_after).alias("stock_level"),
        col("id").alias("entry_id"),
        stock_after.alias("stock_left"),
    )
    if has_state:
        alerts = alerts.unionByName(
            store["stock_alerts"].join(at_risk_variants, "variant_id", "left_anti")
        )
    alert_candidates = running_demand.filter(
        col("is_new") & (stock_before >= 0)
    ).select(lines.columns)
    retained_lines = alert_candidates.unionByName(
        lookup_join(lines, ok_variants, "variant_id", "left_semi")
    )
    return Changes(
        replace={"demand_totals": totals.drop("is_touched"), "stock_alerts": alerts},
        append={"demand_lines": retained_lines},
    )


def stream_resubmissions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Join the intake request and staging line streams to detect lines resubmitted within a day.

    The join keys are payment reference, variant code and quantity. Each match is appended exactly
    once, by the micro-batch that contains whichever side arrives last.
    """
    stream = Stream("resubmissions", open_store(spark, store_dir), max_files)
    requests = stream.read(data_dir, INTAKE_REQUESTS).selectExpr(
        "request_id", *_RESUBMISSION_JOIN_KEYS, "unix_micros(submitted_at) AS micros"
    )
    lines = stream.read(data_dir, ORDER_ENTRY).selectExpr(
        "id AS entry_id", *_RESUBMISSION_JOIN_KEYS, "unix_micros(created_at) AS micros"
    )
    events = strip_keys(union_all([requests, lines], fill_missing=True))
    joinable_events = events.dropna(subset=_RESUBMISSION_JOIN_KEYS).filter(
        col(REFERENCE_COLUMN) != ""
    )
    return stream.drain(joinable_events, _match_resubmissions)["resubmissions"]


def _match_resubmissions(store: Snapshot, batch: DataFrame, _: int) -> Changes:
    batch = materialize(batch)
    requests = distinct_requests(
        batch.filter("request_id IS NOT NULL").drop("entry_id")
    )
    lines = batch.filter("entry_id IS NOT NULL").drop("request_id")
    join_inputs = [(lines, requests)]
    if "resubmissions" in store:
        in_time_range = col("micros").between(
            *_get_event_time_bounds(batch, margin=RESUBMISSION_WINDOW_MICROS)
        )
        seen_lines = store["seen_lines"].filter(in_time_range)
        seen_requests = store["seen_requests"].filter(in_time_range)
        requests = requests.join(seen_requests, "request_id", "left_anti")
        join_inputs = [
            (lines.unionByName(seen_lines), requests),
            (lines, seen_requests),
        ]
    matches = union_all(
        join_events_within_window(
            earlier, later, _RESUBMISSION_JOIN_KEYS, RESUBMISSION_WINDOW_MICROS
        )
        for earlier, later in join_inputs
    ).select(
        "request_id",
        "entry_id",
        floor_div(col("delay"), MICROS_PER_SECOND).alias("delay_seconds"),
    )
    return Changes(
        append={
            "resubmissions": matches,
            "seen_requests": requests,
            "seen_lines": lines,
        }
    )


def _get_event_time_bounds(events: DataFrame, margin: int) -> tuple[int, int]:
    """Return the event-time range padded by ``margin``, for data skipping via Parquet statistics."""
    start, end = events.agg(
        coalesce_zero(F.min("micros")), coalesce_zero(F.max("micros"))
    ).first()
    return start - margin, end + margin
