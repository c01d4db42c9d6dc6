"""Promote queued staging lines to customers, orders and order items.

A run updates five tables in a single commit. ``data_dir`` seeds the store; once the store has a
committed version, later runs read from it, so a rerun never promotes the same line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from tillbook.functions.statuses import IS_HISTORY
from tillbook.operators import updates
from tillbook.operators.joins import union_all
from tillbook.operators.promotion import ACCEPTED, FIRST_LINE_RULES, PromotionRun
from tillbook.operators.staging import (
    REFERENCE_COLUMN,
    clean_handles_only,
    clean_lines,
    limit_orders,
    get_unprocessed_lines,
    get_promotable_lines,
)
from tillbook.operators.status import compute_table_totals
from tillbook.runtime import JobError, materialize, new_run_dir, run_concurrently
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    PRODUCT_VARIANTS,
    SHOP_ORDERS,
    Tables,
)
from tillbook.sources.documents import write_document
from tillbook.sources.store import Changes, create_store, open_store, open_tables

# Messages for a run that promotes nothing.
EMPTY_QUEUE_MESSAGE = "No unprocessed entries found."
ORDER_CAP_MESSAGE = "Storage cap reached (%d orders). Reset to seed state first."


class OrderCapError(JobError):
    """Raised when the number of stored orders has reached the order cap."""


def promote_orders(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Promote all queued lines, allocating stock to each order on an all-or-nothing basis.

    Returns one row per queued line. ``outcome`` is ``bad_handle`` if the line failed handle
    validation, otherwise the outcome of its order: ``accepted``, ``duplicate_payment``,
    ``unknown_variant`` or ``short_stock``. Failed lines stay in the queue with an error note and
    are retried by the next run.
    """
    store = open_store(spark, store_dir, data_dir)
    promotion = queue_promotion(store)
    store.commit(build_promotion_changes(promotion))
    return promotion.line_results.select(
        "id", REFERENCE_COLUMN, "outcome", "order_id", "insta_handle"
    )


def promote_orders_bounded(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int | None = 2000,
    order_cap: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Promote the first ``limit`` queued orders, validating only each order's first line.

    A ``limit`` of None selects all orders and 0 selects none; other lines are left unchanged.
    Raises :class:`OrderCapError` if the stored order count has already reached ``order_cap``, but
    a run that starts below the cap may exceed it. Returns one row per selected order.
    """
    store = open_store(spark, store_dir, data_dir)
    if _is_order_cap_reached(store, order_cap):
        raise OrderCapError(ORDER_CAP_MESSAGE % order_cap)
    promotion = first_line_promotion(store, limit)
    store.commit(build_promotion_changes(promotion))
    return promotion.order_results.select(
        REFERENCE_COLUMN, "insta_handle", "n_lines", "outcome", "order_id"
    )


def promotion_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 200,
    order_cap: int | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the counts and errors of a bounded run as one row, and write them as JSON.

    Uses the same rules as :func:`promote_orders_bounded`. The run is committed if ``store_dir`` is
    given and is otherwise a dry run. ``limit`` also bounds the size of the error list.
    """
    tables = open_store(spark, store_dir, data_dir)
    is_cap_reached = _is_order_cap_reached(tables, order_cap)
    promotion = first_line_promotion(tables, 0 if is_cap_reached else limit)
    if store_dir and not is_cap_reached:
        tables.commit(build_promotion_changes(promotion))

    orders = promotion.accepted_orders.select(
        lit(ACCEPTED).alias("outcome")
    ).unionByName(promotion.rejections, allowMissingColumns=True)
    is_failed = col("outcome") != ACCEPTED
    error_struct = when(is_failed, struct(col(REFERENCE_COLUMN).alias("ref"), "error"))
    no_op_message = (
        ORDER_CAP_MESSAGE % order_cap if is_cap_reached else EMPTY_QUEUE_MESSAGE
    )
    summary = materialize(
        orders.agg(
            count_if(~is_failed).alias("processed"),
            count_if(is_failed).alias("failed"),
            sort_array(collect_list(error_struct)).alias("errors"),
            when(count("*") == 0, no_op_message).alias("message"),
        )
    )
    write_document(
        summary, struct("*"), output_dir or new_run_dir(spark, "run-summary")
    )
    return summary


def promote_orders_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery on a new store: interrupt a promotion mid-write, restart, then rerun.

    Returns the table totals at the stages ``before``, ``restarted`` and ``rerun``. ``before`` is
    read while the interrupted run's uncommitted files are in the store. The last two stages are
    equal if no data was lost or duplicated.
    """
    store = create_store(spark, output_dir, data_dir).commit(Changes())
    store_dir = store.folder.uri

    # Simulate the interrupted run by staging its customers and orders without committing.
    store.stage(_build_order_changes(queue_promotion(store)).append)
    snapshots = {"before": open_tables(spark, store_dir)}
    for stage in ("restarted", "rerun"):
        promote_orders(spark, store_dir, store_dir=store_dir)
        snapshots[stage] = open_tables(spark, store_dir)

    metrics = {
        "n_customers": ("customers", lit(1)),
        "n_orders": ("shop_orders", lit(1)),
        "n_items": ("order_items", lit(1)),
        "stock_units": ("product_variants", col("current_stock")),
        "processed_lines": ("order_entry", col("processed")),
    }
    return union_all(
        compute_table_totals(tables, metrics).select(lit(stage).alias("stage"), "*")
        for stage, tables in snapshots.items()
    )


def queue_promotion(tables: Tables) -> PromotionRun:
    """Build a promotion run over the whole queue that cleans and validates every line."""
    return PromotionRun(
        tables, clean_lines(get_promotable_lines(tables["order_entry"]))
    )


def first_line_promotion(tables: Tables, limit: int | None) -> PromotionRun:
    """Build a run over the first ``limit`` orders that validates only each first line's handle."""
    lines = limit_orders(get_promotable_lines(tables["order_entry"]), limit)
    return PromotionRun(tables, clean_handles_only(lines), FIRST_LINE_RULES)


def build_promotion_changes(promotion: PromotionRun) -> Changes:
    """Build all table changes for a run whose lines come from its own ``order_entry`` table."""
    unprocessed_lines = get_unprocessed_lines(promotion.tables["order_entry"])
    sale_changes, verdicts = run_concurrently(
        unprocessed_lines.sparkSession,
        lambda: build_sale_changes(promotion),
        lambda: promotion.verdicts,
    )
    return sale_changes | build_unprocessed_replacement(
        updates.apply_order_results(unprocessed_lines, verdicts, promotion.rules)
    )


def build_sale_changes(promotion: PromotionRun) -> Changes:
    """Build the changes that append a run's customers, orders and items and update stock."""
    order_changes, item_changes = run_concurrently(
        promotion.cleaned.sparkSession,
        lambda: _build_order_changes(promotion),
        lambda: _build_item_changes(promotion),
    )
    return order_changes | item_changes


def build_staging_changes(entries: DataFrame, line_results: DataFrame) -> Changes:
    """Build the changes that update the flags and error notes of unprocessed staging lines."""
    return build_unprocessed_replacement(
        updates.apply_line_results(get_unprocessed_lines(entries), line_results)
    )


def build_unprocessed_replacement(lines: DataFrame) -> Changes:
    """Build the changes that replace unprocessed staging lines without rewriting processed ones."""
    return Changes(keep={"order_entry": IS_HISTORY}, append={"order_entry": lines})


def _build_order_changes(promotion: PromotionRun) -> Changes:
    buyers = updates.resolve_buyers(
        promotion.tables["customers"], promotion.numbered_orders
    )
    orders = updates.build_new_orders(promotion.numbered_orders, buyers)
    return Changes(
        append={
            "customers": buyers.filter("is_new").select(CUSTOMERS.columns),
            "shop_orders": orders.select(SHOP_ORDERS.columns),
        }
    )


def _build_item_changes(promotion: PromotionRun) -> Changes:
    items = updates.build_new_items(
        promotion.tables["order_items"], promotion.numbered_lines
    )
    variants = updates.deduct_stock(
        promotion.tables["product_variants"], promotion.numbered_lines
    )
    return Changes(
        append={"order_items": items.select(ORDER_ITEMS.columns)},
        replace={"product_variants": variants.select(PRODUCT_VARIANTS.columns)},
    )


def _is_order_cap_reached(tables: Tables, order_cap: int | None) -> bool:
    return order_cap is not None and tables["shop_orders"].count() >= order_cap
