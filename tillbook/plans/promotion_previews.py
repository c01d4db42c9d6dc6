"""Promotion previews: single-table updates and what-if analyses.

Previews apply the same rules as :func:`~tillbook.plans.promotion.promote_orders`. Updating one
table without the others would leave the data inconsistent, so any writes go to a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from tillbook.functions.numbers import line_amount, coalesce_zero, total_amount
from tillbook.operators import updates
from tillbook.operators.allocation import orders_short_of_stock
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_row_number
from tillbook.operators.promotion import PromotionRun, assign_order_numbers
from tillbook.operators.sales import get_catalog
from tillbook.operators.staging import REFERENCE_COLUMN, get_promotable_lines
from tillbook.plans.promotion import queue_promotion, build_staging_changes
from tillbook.runtime import map_concurrently, materialize
from tillbook.schema import (
    AMOUNT_TYPE,
    CUSTOMERS,
    ORDER_ITEMS,
    PRODUCT_VARIANTS,
    SHOP_ORDERS,
)
from tillbook.sources.store import Changes, create_store, open_tables


def upsert_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the buyers of accepted orders into ``customers`` without overwriting existing names.

    Returns all customers after the merge; ``is_new`` marks the inserted rows.
    """
    store = create_store(spark, output_dir, data_dir)
    buyers = updates.resolve_buyers(
        store["customers"], queue_promotion(store).numbered_orders
    )
    new_customers = buyers.filter("is_new").select(CUSTOMERS.columns)
    store.commit(Changes(append={"customers": new_customers}))
    return union_all(
        customers.select(
            "insta_handle", "id", "customer_name", lit(is_new).alias("is_new")
        )
        for customers, is_new in ((store["customers"], False), (new_customers, True))
    )


def insert_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the accepted orders, with gapless order numbers, and their new customers.

    Returns the new orders with their buyers' handles.
    """
    store = create_store(spark, output_dir, data_dir)
    accepted_orders = queue_promotion(store).numbered_orders
    buyers = updates.resolve_buyers(store["customers"], accepted_orders)
    new_customers = buyers.filter("is_new").select(CUSTOMERS.columns)
    new_orders = materialize(updates.build_new_orders(accepted_orders, buyers))
    store.commit(
        Changes(
            append={
                "customers": new_customers,
                "shop_orders": new_orders.select(SHOP_ORDERS.columns),
            }
        )
    )
    return new_orders


def insert_order_items(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append one order item per accepted line, recording the unit price as entered.

    The items reference the order ids that :func:`insert_orders` assigns. Returns the new items
    with the id of their source staging line (``entry_id``).
    """
    store = create_store(spark, output_dir, data_dir)
    items = updates.build_new_items(
        store["order_items"], queue_promotion(store).numbered_lines
    )
    store.commit(Changes(append={"order_items": items.select(ORDER_ITEMS.columns)}))
    return items.drop("order_id")


def decrement_stock(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Allocate stock to the queued orders and write the remaining stock of every variant.

    Returns each variant's code with its stock before and after. Rejected orders consume no stock.
    """
    store = create_store(spark, output_dir, data_dir)
    accepted_lines = queue_promotion(store).accepted_lines
    variants = materialize(
        updates.deduct_stock(store["product_variants"], accepted_lines)
    )
    store.commit(
        Changes(replace={"product_variants": variants.select(PRODUCT_VARIANTS.columns)})
    )
    return variants.select(
        "variant_id", "opening_stock", "units_taken", "current_stock"
    )


def explain_rejections(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the error for each rejected order and write it to all the order's staging lines.

    A duplicate payment takes precedence. Otherwise the error describes the first line with an
    unknown variant or insufficient stock.
    """
    store = create_store(spark, output_dir, data_dir)
    promotion = queue_promotion(store)
    store.commit(build_staging_changes(store["order_entry"], promotion.rejected_lines))
    return promotion.rejections.select(REFERENCE_COLUMN, "error")


def blocked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the paid revenue blocked by each out-of-stock or unknown code, to prioritize fixes.

    A rejected order's full amount is attributed to the code on its first failing line. Read-only.
    """
    promotion = queue_promotion(open_tables(spark, data_dir))
    order_amounts = promotion.order_lines.groupBy(REFERENCE_COLUMN).agg(
        F.sum(line_amount()).alias("amount")
    )
    return (
        promotion.rejections.filter("failed_code IS NOT NULL")
        .join(order_amounts, REFERENCE_COLUMN)
        .groupBy(col("failed_code").alias("code"), "outcome")
        .agg(count("*").alias("n_orders"), total_amount("amount").alias("amount"))
    )


def retry_after_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retrying rejected orders after repeating each variant's latest restock.

    ``accepted_in`` is 1 for orders accepted with current stock, 2 for those accepted on a second
    run after the restock, and null otherwise. Read-only.
    """
    tables = open_tables(spark, data_dir)
    first_run = queue_promotion(tables)
    still_short_orders = orders_short_of_stock(
        _build_claims_after_restock(first_run)
    ).toDF(REFERENCE_COLUMN)
    accepted_on_retry = first_run.short_orders.join(
        still_short_orders, REFERENCE_COLUMN, "left_anti"
    )
    accepted_orders = union_all(
        orders.select(REFERENCE_COLUMN, lit(run_number).alias("accepted_in"))
        for run_number, orders in enumerate(
            (first_run.accepted_orders, accepted_on_retry), start=1
        )
    )
    numbered_orders = assign_order_numbers(
        accepted_orders, ["accepted_in", REFERENCE_COLUMN], tables["shop_orders"]
    )
    all_orders = first_run.orders.select(REFERENCE_COLUMN)
    return all_orders.join(numbered_orders, REFERENCE_COLUMN, "left").select(
        REFERENCE_COLUMN, "accepted_in", "order_id"
    )


def compare_serving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose outcome would change under first-in, first-out stock allocation.

    Promotion allocates by payment reference, which is unrelated to entry time. ``change`` is
    ``would_be_accepted`` or ``would_be_rejected``. Read-only.
    """
    tables = open_tables(spark, data_dir)
    promotion = queue_promotion(tables)
    claims = materialize(promotion.claims)
    entry_times = get_promotable_lines(tables["order_entry"]).select("id", "created_at")
    lines = promotion.order_lines.join(entry_times, "id").withColumnRenamed(
        REFERENCE_COLUMN, "order"
    )
    candidate_orders = (
        lines.groupBy("order")
        .agg(F.min("created_at").alias("first_typed_at"))
        .join(claims.select("order").distinct(), "order")
    )
    ranked_orders = with_row_number(
        candidate_orders, "turn", ["first_typed_at", "order"]
    )
    fifo_claims = lookup_join(claims, ranked_orders, "order").selectExpr(
        "turn AS order", *claims.columns[1:]
    )
    baseline_short_orders, fifo_short_orders = map_concurrently(
        spark, orders_short_of_stock, (claims, fifo_claims)
    )
    return (
        ranked_orders.join(
            baseline_short_orders.selectExpr("order", "true AS short_now"),
            "order",
            "left",
        )
        .join(
            fifo_short_orders.selectExpr("order AS turn", "true AS short_then"),
            "turn",
            "left",
        )
        .filter("short_now IS DISTINCT FROM short_then")
        .selectExpr(
            f"order AS {REFERENCE_COLUMN}",
            "first_typed_at",
            "if(short_now, 'would_be_accepted', 'would_be_rejected') AS change",
        )
    )


def restock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum restock, and its cost, needed to accept every otherwise valid order.

    Returns the variants for which demand from those orders exceeds current stock. ``shortfall`` is
    costed at the procurement price. Read-only.
    """
    tables = open_tables(spark, data_dir)
    demand = (
        queue_promotion(tables)
        .claims.groupBy(col("variant").alias("variant_key"))
        .agg(F.sum("units").alias("units_wanted"), count("*").alias("n_orders"))
    )
    shortfall = col("units_wanted") - col("current_stock")
    return (
        demand.join(get_catalog(tables), "variant_key")
        .filter(shortfall > 0)
        .select(
            col("code").alias("variant_id"),
            "current_stock",
            "units_wanted",
            "n_orders",
            shortfall.alias("shortfall"),
            (shortfall * col("procurement_price"))
            .cast(AMOUNT_TYPE)
            .alias("restock_cost"),
        )
    )


def _build_claims_after_restock(first_run: PromotionRun) -> DataFrame:
    """Build the stock claims for retrying the orders rejected for insufficient stock.

    Available stock is what remains after ``first_run`` plus each variant's latest restock quantity.
    No other order can change outcome in a second run, and no other variant can run out of stock.
    """
    latest_restocks = (
        first_run.tables["restock_log"]
        .groupBy("variant_id")
        .agg(max_by("quantity_added", struct("restocked_at", "id")))
        .toDF("variant", "delivered")
    )
    short_orders = first_run.short_orders.selectExpr(
        f"{REFERENCE_COLUMN} AS order", "true AS is_short"
    )
    claims = lookup_join(first_run.claims, short_orders, "order", "left")
    stock_after_restock = (
        claims.groupBy("variant")
        .agg(expr("max(stock) - sum(if(is_short, 0, units)) AS remaining"))
        .join(latest_restocks, "variant", "left")
        .select(
            "variant", (col("remaining") + coalesce_zero("delivered")).alias("stock")
        )
    )
    return lookup_join(
        claims.filter("is_short").drop("stock", "is_short"),
        stock_after_restock,
        "variant",
    )
