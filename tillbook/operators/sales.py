"""Sales and catalog joins with unambiguous column names, used by all financial reports.

``order_key`` and ``variant_key`` are surrogate keys; ``order_number`` and ``code`` are business
keys. Revenue uses the price recorded on the item, whereas cost uses the product's current
procurement price, so updating a procurement price also changes historical profit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.numbers import line_amount, total_amount
from tillbook.operators.joins import fits_broadcast_threshold
from tillbook.schema import ORDER_STATUSES, SOLD_STATUSES, Tables

_PRICE_COLUMNS = (
    "variant_key",
    "product_id",
    "category_id",
    "base_price",
    "procurement_price",
)


def get_orders_by_status(
    tables: Tables, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """Return the orders in the given statuses, with a ``month`` column."""
    if unknown_statuses := set(statuses) - set(ORDER_STATUSES):
        raise ValueError(
            f"{min(unknown_statuses)!r} is not one of the order statuses {ORDER_STATUSES}."
        )
    return (
        tables["shop_orders"]
        .filter(col("status").isin(*statuses))
        .withColumnsRenamed({"id": "order_key", "order_id": "order_number"})
        .withColumn("month", truncate_to_month("order_date"))
    )


def get_order_items(tables: Tables) -> DataFrame:
    """Return all order items with their key columns renamed."""
    return tables["order_items"].withColumnsRenamed(
        {"id": "item_id", "order_id": "order_key", "variant_id": "variant_key"}
    )


def get_variants(tables: Tables) -> DataFrame:
    """Return all variants with their key columns renamed."""
    return tables["product_variants"].withColumnsRenamed(
        {"id": "variant_key", "variant_id": "code"}
    )


def get_catalog(tables: Tables) -> DataFrame:
    """Return all variants joined to their products."""
    products = tables["products"].withColumnsRenamed(
        {"id": "product_id", "name": "product_name"}
    )
    return get_variants(tables).join(products, "product_id")


def get_sold_items(
    tables: Tables, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """Return order items joined to their orders, for orders in the given statuses."""
    return get_order_items(tables).join(
        get_orders_by_status(tables, statuses), "order_key"
    )


def with_product_id(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``product_id`` by joining on ``variant_key``."""
    return df.join(
        get_variants(tables).select("variant_key", "product_id"), "variant_key"
    )


def with_prices(
    df: DataFrame, tables: Tables, summed: DataFrame | None = None
) -> DataFrame:
    """Add the product, category, list price and cost by joining on ``variant_key``.

    The catalog is broadcast if it is small enough. Otherwise the join needs a shuffle, and
    ``summed``, if given, is joined instead of ``df``. It holds the rows pre-aggregated per variant
    and group, which avoids skew from best sellers.
    """
    prices = get_catalog(tables).select(*_PRICE_COLUMNS)
    if fits_broadcast_threshold(tables["product_variants"], len(_PRICE_COLUMNS)):
        return df.join(broadcast(prices), "variant_key")
    return (df if summed is None else summed).join(prices, "variant_key")


def get_sales_lines(
    tables: Tables, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """Return sold items with their order columns, prices, revenue, cost and profit."""
    cost = col("quantity") * col("procurement_price")
    return with_prices(get_sold_items(tables, statuses), tables).withColumns(
        {"revenue": line_amount(), "cost": cost, "profit": line_amount() - cost}
    )


def aggregate_sales(
    tables: Tables,
    statuses: Sequence[str],
    by_order: Sequence[str],
    by_product: Sequence[str] = (),
) -> DataFrame:
    """Aggregate sales by the given order and product columns.

    The measures are ``n_items``, ``units``, ``revenue``, ``cost`` and ``profit``.
    """
    measures = {"n_items": lit(1), "units": col("quantity"), "revenue": line_amount()}
    items = get_sold_items(tables, statuses).withColumns(measures)
    variant_totals = items.groupBy(*by_order, "variant_key").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return (
        with_prices(items, tables, summed=variant_totals)
        .groupBy(*by_order, *by_product)
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("units").alias("units"),
            total_amount("revenue").alias("revenue"),
            total_amount(col("units") * col("procurement_price")).alias("cost"),
        )
        .withColumn("profit", col("revenue") - col("cost"))
    )


def compute_order_totals(tables: Tables) -> DataFrame:
    """Return ``n_items``, ``units`` and ``amount`` per ``order_key``, for orders with items."""
    return (
        get_order_items(tables)
        .groupBy("order_key")
        .agg(
            count("*").alias("n_items"),
            F.sum("quantity").alias("units"),
            total_amount(line_amount()).alias("amount"),
        )
    )
