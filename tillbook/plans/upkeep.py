"""Daily operations: record payments, pickups and deliveries, and run the end-of-day close.

Every job is idempotent, so rerunning it with the same input never applies a change twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    isnull,
    lit,
    when,
)

from tillbook.functions.dates import AS_OF
from tillbook.functions.numbers import coalesce_zero, total_amount
from tillbook.functions.statuses import normalize_status
from tillbook.functions.text import strip
from tillbook.operators.allocation import orders_short_of_stock
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import get_max_value, with_row_number
from tillbook.operators.promotion import SHORT_STOCK
from tillbook.operators.sales import get_order_items, aggregate_sales, get_variants
from tillbook.operators.updates import deduct_stock
from tillbook.plans.catalog import current_stock_overview
from tillbook.plans.profit_shares import monthly_stakeholder_split
from tillbook.plans.promotion import queue_promotion, build_promotion_changes
from tillbook.plans.queue_checks import REPAIR_LOG_TABLE, build_repair_changes
from tillbook.plans.revenue import monthly_revenue
from tillbook.runtime import materialize, spool
from tillbook.schema import (
    ORDER_STATUSES,
    PENDING,
    PICKED_UP,
    PRODUCT_VARIANTS,
    RESTOCK_LOG,
    SHOP_ORDERS,
    Tables,
)
from tillbook.sources.store import Changes, open_store, open_tables

DELIVERY_LOG_TABLE = "booked_deliveries"

_IS_COLLECTED = f"status <=> '{PICKED_UP}'"
_MAX_STOCK = 2**31 - 1


def advance_orders(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply ``status_changes`` to move orders from ``pending`` to ``paid`` to ``picked_up``.

    Each order advances to the highest requested status and never moves back. An order leaves
    ``pending`` only if all its stock can be allocated, and stock is allocated in the order the
    changes arrived. Returns one row per order number, with its status before and after. ``outcome``
    is ``advanced``, ``unchanged``, ``short_stock``, ``unknown_order`` or ``unknown_status``.
    """
    store = open_store(spark, store_dir, data_dir)
    changes, results = apply_status_changes(
        store, open_tables(spark, data_dir)["status_changes"]
    )
    store.commit(changes)
    return results


def receive_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Log ``deliveries`` and add them to stock, unblocking orders with insufficient stock.

    A missing delivery date defaults to ``as_of``. Returns one row per ``delivery_id`` not already
    booked. ``outcome`` is ``booked`` (with a ``restock_id``), ``bad_quantity``,
    ``unknown_variant``, or ``stock_overflow`` if the quantity would overflow the stock column after
    earlier deliveries are added.
    """
    store = open_store(spark, store_dir, data_dir)
    changes, results = book_deliveries(
        store, open_tables(spark, data_dir)["deliveries"], as_of
    )
    store.commit(changes)
    return results


def close_day(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Book deliveries, repair and promote the queue, record payments and pickups, then report.

    Each stage is a single commit that also appends its outcomes to ``<stage>_outcomes`` and marks
    the stage complete for ``as_of``. An interrupted run therefore resumes at the first incomplete
    stage, and each day is closed only once. The reports overwrite ``closing_revenue``,
    ``closing_profit_shares`` and ``closing_stock``.

    Returns the day's stock movements per variant, with the variant's revenue and profit across all
    picked-up orders.
    """
    inputs = open_tables(spark, data_dir)
    stages = {
        "opening": lambda _: (Changes(), None),
        "delivery": lambda tables: book_deliveries(tables, inputs["deliveries"], as_of),
        "repair": lambda tables: (
            repairs := build_repair_changes(tables),
            repairs.append[REPAIR_LOG_TABLE],
        ),
        "promotion": lambda tables: (
            build_promotion_changes(run := queue_promotion(tables)),
            run.line_results,
        ),
        "status": lambda tables: apply_status_changes(tables, inputs["status_changes"]),
        "reports": lambda tables: (
            _build_closing_report_changes(spark, tables.folder.uri),
            None,
        ),
    }
    store = open_store(spark, store_dir, data_dir)
    snapshots = {}
    for stage, run_stage in stages.items():
        if (batch_id := f"close {as_of} {stage}") not in store.batches:
            changes, outcomes = run_stage(store)
            if outcomes is not None:
                dated_outcomes = outcomes.withColumn("day", lit(as_of))
                changes |= Changes(append={f"{stage}_outcomes": dated_outcomes})
            store = store.commit(changes, batches={batch_id: store.version + 1})
        snapshots[stage] = store.at(store.batches[batch_id])

    def get_stock(tables: Tables, name: str, sign: int = 1) -> DataFrame:
        return get_variants(tables).selectExpr(
            "variant_key", f"{sign} * current_stock AS {name}"
        )

    stock_movements = {
        "units_received": (snapshots["delivery"], 1),
        "units_promoted": (snapshots["promotion"], -1),
        "units_advanced": (snapshots["status"], -1),
    }
    metric_dfs = [
        get_stock(snapshots["opening"], "opening_stock"),
        aggregate_sales(
            snapshots["reports"], [PICKED_UP], by_order=[], by_product=["variant_key"]
        ),
    ]
    for name, (tables, sign) in stock_movements.items():
        metric_dfs += [
            get_stock(tables, name, sign),
            get_stock(store.at(tables.version - 1), name, -sign),
        ]
    closing_stock = get_variants(snapshots["reports"]).select(
        "variant_key", "code", "current_stock"
    )
    return (
        union_all([closing_stock, *metric_dfs], fill_missing=True)
        .groupBy("variant_key")
        .agg(
            F.max("code").alias("variant_id"),
            coalesce_zero(F.max("opening_stock")).alias("opening_stock"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in stock_movements),
            F.max("current_stock").alias("current_stock"),
            *(total_amount(name).alias(name) for name in ("revenue", "profit")),
        )
        .drop("variant_key")
    )


def apply_status_changes(
    tables: Tables, status_changes: DataFrame
) -> tuple[Changes, DataFrame]:
    """Return the uncommitted changes and per-order results for :func:`advance_orders`."""
    orders = tables["shop_orders"]
    status_rank = _get_status_rank(normalize_status("status"))
    requests = status_changes.groupBy("order_id").agg(
        F.max(status_rank).alias("step"),
        F.min(when(status_rank > 1, col("change_id"))).alias("turn"),
    )
    requests = materialize(
        requests.join(orders.withColumnRenamed("id", "order_key"), "order_id", "left")
    )
    is_advancing = col("step") > _get_status_rank(col("status"))
    orders_to_allocate = requests.filter(
        is_advancing & (col("status") == PENDING)
    ).select("order_key", "turn")
    items = spool(
        lookup_join(get_order_items(tables), spool(orders_to_allocate), "order_key")
    )
    shortages = spool(
        orders_short_of_stock(
            _build_contended_stock_claims(items, get_variants(tables))
        ).toDF("turn")
    )

    outcome = (
        when(isnull("status"), "unknown_order")
        .when(isnull("step"), "unknown_status")
        .when(col("is_short"), SHORT_STOCK)
        .when(is_advancing, "advanced")
        .otherwise("unchanged")
    )
    target_status = element_at(lit(list(ORDER_STATUSES)), col("step"))
    results = materialize(
        lookup_join(
            requests, shortages.withColumn("is_short", lit(True)), "turn", "left"
        ).select(
            "order_id",
            col("status").alias("status_before"),
            when(outcome == "advanced", target_status)
            .otherwise(col("status"))
            .alias("status_after"),
            outcome.alias("outcome"),
        )
    )
    # Picked-up orders are in a terminal state, so they are not rewritten.
    open_orders = (
        orders.filter(f"NOT {_IS_COLLECTED}")
        .join(results, "order_id", "left")
        .withColumn("status", coalesce("status_after", "status"))
        .select(SHOP_ORDERS.columns)
    )
    updated_variants = deduct_stock(
        tables["product_variants"], lookup_join(items, shortages, "turn", "left_anti")
    )
    stock_updates = {
        "product_variants": updated_variants.select(PRODUCT_VARIANTS.columns)
    }
    order_changes = Changes(
        keep={"shop_orders": _IS_COLLECTED}, append={"shop_orders": open_orders}
    )
    return order_changes | Changes(replace=stock_updates), results


def book_deliveries(
    tables: Tables, deliveries: DataFrame, as_of: date
) -> tuple[Changes, DataFrame]:
    """Return the uncommitted changes and per-delivery results for :func:`receive_deliveries`."""
    new_deliveries = deliveries.dropDuplicates(["delivery_id"])
    if DELIVERY_LOG_TABLE in tables:
        new_deliveries = new_deliveries.join(
            tables[DELIVERY_LOG_TABLE], "delivery_id", "left_anti"
        )
    with_outcome = _add_delivery_outcome(new_deliveries, get_variants(tables))
    booked = with_row_number(
        with_outcome.filter("outcome = 'booked'"), "place", ["delivery_id"]
    )
    booked = booked.withColumns(
        {
            "id": col("place") + get_max_value(tables["restock_log"], "id"),
            "variant_id": col("variant_key"),
            "restocked_at": coalesce("restocked_at", lit(as_of)),
        }
    )
    log_entries = {
        "restock_log": booked.select(RESTOCK_LOG.columns),
        DELIVERY_LOG_TABLE: booked.selectExpr("delivery_id", "id AS restock_id"),
    }
    updated_variants = _add_deliveries_to_stock(tables["product_variants"], booked)
    results = union_all(
        [booked, with_outcome.filter("outcome != 'booked'")], fill_missing=True
    )
    return (
        Changes(replace={"product_variants": updated_variants}, append=log_entries),
        results.selectExpr("delivery_id", "outcome", "id AS restock_id"),
    )


def _build_closing_report_changes(spark: SparkSession, store_dir: str) -> Changes:
    reports = {
        "closing_revenue": monthly_revenue,
        "closing_profit_shares": monthly_stakeholder_split,
        "closing_stock": current_stock_overview,
    }
    return Changes(
        replace={name: report(spark, store_dir) for name, report in reports.items()}
    )


def _get_status_rank(status: Column) -> Column:
    return array_position(lit(list(ORDER_STATUSES)), status).cast("int")


def _build_contended_stock_claims(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Sum units per ``turn`` and variant, for variants whose demand exceeds ``current_stock``."""
    demand = lines.groupBy("variant_key").agg(F.sum("quantity").alias("wanted"))
    contended = variants.join(demand, "variant_key").filter("wanted > current_stock")
    return (
        lookup_join(
            lines, contended.select("variant_key", "current_stock"), "variant_key"
        )
        .groupBy("turn", "variant_key", "current_stock")
        .agg(F.sum("quantity"))
        .toDF("order", "variant", "stock", "units")
    )


def _add_delivery_outcome(deliveries: DataFrame, variants: DataFrame) -> DataFrame:
    with_code = deliveries.withColumn("code", strip("variant_id"))
    rejection_reason = when(coalesce_zero("quantity_added") <= 0, "bad_quantity").when(
        isnull("variant_key"), "unknown_variant"
    )
    with_variant_key = lookup_join(
        with_code, variants.select("code", "variant_key"), "code", "left"
    )
    validated = materialize(with_variant_key.withColumn("refusal", rejection_reason))
    # Reuse stock allocation to detect overflow, treating the column's remaining capacity as stock.
    capacity = variants.withColumn("current_stock", _MAX_STOCK - col("current_stock"))
    valid_lines = validated.filter("refusal IS NULL").selectExpr(
        "delivery_id AS turn", "variant_key", "quantity_added AS quantity"
    )
    overflows = spool(
        orders_short_of_stock(_build_contended_stock_claims(valid_lines, capacity))
    ).selectExpr("order AS delivery_id", "'stock_overflow' AS overflow")
    outcome = coalesce("refusal", "overflow", lit("booked"))
    return validated.join(overflows, "delivery_id", "left").withColumn(
        "outcome", outcome
    )


def _add_deliveries_to_stock(variants: DataFrame, deliveries: DataFrame) -> DataFrame:
    units_added = (
        deliveries.groupBy("variant_key")
        .agg(F.sum("quantity_added"))
        .toDF("id", "units")
    )
    new_stock = (col("current_stock") + coalesce_zero("units")).cast("int")
    updated_variants = variants.join(units_added, "id", "left").withColumn(
        "current_stock", new_stock
    )
    return updated_variants.select(PRODUCT_VARIANTS.columns)
