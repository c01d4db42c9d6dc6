"""Revenue, cost and profit reports. Only picked-up orders are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    expr,
    isnull,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tillbook.functions.numbers import line_amount, total_amount
from tillbook.operators.ordering import get_date_range
from tillbook.operators.sales import (
    get_order_items,
    get_orders_by_status,
    get_sales_lines,
    aggregate_sales,
    with_prices,
)
from tillbook.runtime import materialize, new_run_dir
from tillbook.schema import AMOUNT_TYPE, ORDER_STATUSES, PAID, PICKED_UP
from tillbook.sources.documents import write_document
from tillbook.sources.store import open_tables

MONEY_COLUMNS = ("revenue", "cost", "profit")


def monthly_revenue(
    spark: SparkSession, data_dir: str, *, status: str = PICKED_UP
) -> DataFrame:
    """Report revenue, cost and profit by calendar month. Months without sales are omitted.

    Revenue uses the unit price stored on each order item. Cost uses the current procurement price,
    so updating that price also changes historical profit.
    """
    totals = aggregate_sales(open_tables(spark, data_dir), [status], by_order=["month"])
    return totals.select("month", *MONEY_COLUMNS).orderBy("month")


def monthly_revenue_paid(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly totals for paid orders awaiting pickup as a single JSON array.

    Months are formatted like ``Feb 2025``, and the array is sorted by that string, not by date.
    Returns one row per array element, with its 1-based ``list_position``.
    """
    totals = aggregate_sales(open_tables(spark, data_dir), [PAID], by_order=["month"])
    month_struct = struct(
        date_format("month", "MMM yyyy").alias("month"), *MONEY_COLUMNS
    )
    report = materialize(
        totals.agg(sort_array(collect_list(month_struct)).alias("months"))
    )
    write_document(
        report, col("months"), output_dir or new_run_dir(spark, "paid-revenue")
    )
    return report.select(posexplode("months")).selectExpr(
        "col.*", "pos + 1 AS list_position"
    )


def line_economics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every order item, regardless of status, with its revenue, cost and profit.

    The output is partitioned by ``status`` and ``month`` to allow pruning on either. The rebalance
    hint writes one file per small partition and splits large ones across multiple tasks.
    """
    columns = [
        "item_id",
        "order_number",
        "order_date",
        "status",
        "customer_id",
        "product_id",
    ]
    lines = get_sales_lines(open_tables(spark, data_dir), ORDER_STATUSES).select(
        *columns, *(col(name).cast(AMOUNT_TYPE) for name in MONEY_COLUMNS), "month"
    )
    path = output_dir or new_run_dir(spark, "line-economics")
    lines.hint("rebalance", "status", "month").write.partitionBy(
        "status", "month"
    ).parquet(path)
    return (
        spark.read.schema(lines.schema).parquet(path).select(*columns, *MONEY_COLUMNS)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, units, revenue, discount and profit by month and category, with subtotals.

    A null ``month`` or ``category`` marks a subtotal over that dimension. An order that spans
    categories is counted once in such a subtotal. ``discount`` is the revenue lost on items sold
    below the current list price.
    """
    tables = open_tables(spark, data_dir)
    order_totals = (
        with_prices(get_order_items(tables), tables)
        .groupBy("order_key", "category_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
            expr("sum(quantity * greatest(base_price - unit_price, 0)) AS discount"),
            expr("sum(quantity * (unit_price - procurement_price)) AS profit"),
        )
    )
    # Flag one category per order so the distinct order count is additive at every cube level.
    is_first = (
        row_number().over(Window.partitionBy("order_key").orderBy("category_id")) == 1
    )
    amounts = [
        total_amount(name).alias(name) for name in ("revenue", "discount", "profit")
    ]
    units = F.sum("units").alias("units")
    monthly_totals = (
        order_totals.withColumn("is_first", is_first)
        .join(get_orders_by_status(tables, [PICKED_UP]), "order_key")
        .groupBy("month", "category_id")
        .agg(
            count("*").alias("n_orders"),
            count_if("is_first").alias("n_first"),
            units,
            *amounts,
        )
    )
    categories = tables["product_categories"].selectExpr(
        "id AS category_id", "name AS category"
    )
    n_orders = expr(
        "if(grouping(category) = 1, sum(n_first), sum(n_orders)) AS n_orders"
    )
    with_category = monthly_totals.join(categories, "category_id")
    return with_category.cube("month", "category").agg(n_orders, units, *amounts)


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year change in monthly profit for each category.

    Four effects sum exactly to the change. ``new_products`` covers products sold only in the
    current period and ``dropped_products`` those sold only in the prior-year period. For all other
    products, ``volume`` is the change in units times the prior-year unit profit (truncated to whole
    cents), and ``price`` is the remainder. The first twelve months of sales have no prior-year
    data, so every metric except ``profit`` is null.
    """
    tables = open_tables(spark, data_dir)
    keys = ["month", "category_id", "product_id"]
    monthly = aggregate_sales(
        tables, [PICKED_UP], by_order=keys[:1], by_product=keys[1:]
    )
    monthly = materialize(monthly.select(*keys, "units", "profit"))
    first_month, last_month = get_date_range(monthly, "month")
    prior_year = (
        monthly.withColumn("month", add_months("month", 12))
        .filter(col("month") <= last_month)
        .toDF(*keys, "old_units", "old_profit")
    )
    volume_effect = expr(
        "div(old_profit * 100, old_units) * 0.01 * (units - old_units)"
    )
    metrics = {
        "profit_year_before": col("old_profit"),
        "new_products": when(isnull("old_units"), col("profit")),
        "dropped_products": when(isnull("units"), -col("old_profit")),
        "volume": volume_effect,
        "price": col("profit") - col("old_profit") - volume_effect,
    }
    is_comparable = col("month") >= add_months(first_month, 12)
    yoy_aggs = [
        when(is_comparable, total_amount(metrics[name])).alias(name) for name in metrics
    ]
    return (
        monthly.join(prior_year, keys, "full")
        .groupBy("month", "category_id")
        .agg(*yoy_aggs, total_amount("profit").alias("profit"))
    )
