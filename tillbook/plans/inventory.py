"""Inventory history and reports. Paid and picked-up orders reduce stock; pending orders do not.

Deliveries are logged manually and never update ``current_stock``, so the two can be inconsistent.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    max_by,
    unix_date,
    when,
)

from tillbook.functions.dates import AS_OF
from tillbook.functions.numbers import floor_div, coalesce_zero
from tillbook.operators.inventory import (
    compute_daily_balances,
    match_fifo,
    aggregate_movements,
    get_stock_movements,
)
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_preceding_sums
from tillbook.operators.sales import get_catalog, get_sold_items, get_variants
from tillbook.schema import AMOUNT_TYPE
from tillbook.sources.store import open_tables


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each variant's daily stock history from deliveries and sales, starting from 0.

    Returns one row per variant id and day with a movement. The ``balance`` can be negative because
    deliveries may be missing from the log.
    """
    ledger = compute_daily_balances(get_stock_movements(open_tables(spark, data_dir)))
    return ledger.withColumnRenamed("variant_key", "variant_id")


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a variant's ledger balance was 0 or less.

    ``last_day`` is null for an ongoing stockout.
    """
    variant_window = Window.partitionBy("variant_id").orderBy("day")
    return (
        stock_ledger(spark, data_dir)
        .withColumns(
            {
                "spell": count_if(col("balance") > 0).over(variant_window),
                "holds_until": date_sub(lead("day").over(variant_window), 1),
            }
        )
        .filter("balance <= 0")
        .groupBy("variant_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            max_by("holds_until", "day").alias("last_day"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("spell")
    )


def match_restock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sold units to deliveries in FIFO order.

    Units sold in excess of all deliveries have a null ``restock_id``. ``shelf_days`` is negative if
    the delivery is dated after the sale.
    """
    return match_fifo(get_stock_movements(open_tables(spark, data_dir))).selectExpr(
        "sale.move_id AS item_id",
        "lot.move_id AS restock_id",
        "units",
        "datediff(sale.day, lot.day) AS shelf_days",
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate deliveries and the amount by which they overstate the stock value.

    Duplicates have the same variant, date and quantity. Returns every entry in a duplicate group
    except the one with the lowest id (``first_id``).
    """
    tables = open_tables(spark, data_dir)
    restocks = tables["restock_log"].withColumnRenamed("variant_id", "variant_key")
    dedup_keys = ["variant_key", "restocked_at", "quantity_added"]
    groups = restocks.groupBy(dedup_keys).agg(
        F.min("id").alias("first_id"), count("*").alias("n")
    )
    duplicates = lookup_join(restocks, groups.filter("n > 1"), dedup_keys).filter(
        "id > first_id"
    )
    return lookup_join(duplicates, get_catalog(tables), "variant_key").select(
        "id",
        "first_id",
        col("code").alias("variant_id"),
        "restocked_at",
        "quantity_added",
        (col("quantity_added") * col("procurement_price"))
        .cast(AMOUNT_TYPE)
        .alias("value"),
    )


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded stock with deliveries minus sales. A negative difference means shrinkage.

    Every variant is listed, and its ``difference`` is valued at the procurement price.
    """
    tables = open_tables(spark, data_dir)
    difference = expr("current_stock - (units_received - units_sold)")
    return (
        get_catalog(tables)
        .join(
            aggregate_movements(get_stock_movements(tables), "variant_key"),
            "variant_key",
            "left",
        )
        .fillna(0, ["units_received", "units_sold"])
        .select(
            col("code").alias("variant_id"),
            "current_stock",
            "units_received",
            "units_sold",
            difference.alias("difference"),
            (difference * col("procurement_price"))
            .cast(AMOUNT_TYPE)
            .alias("difference_value"),
        )
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down current stock by delivery and age to identify dead stock.

    Assumes FIFO, so current stock is allocated to the latest deliveries first. Stock in excess of
    all deliveries has a null ``restock_id``. ``value`` is based on the procurement price.
    """
    tables = open_tables(spark, data_dir)
    restocks = tables["restock_log"].withColumnRenamed("variant_id", "variant_key")
    fallback_lots = get_variants(tables).selectExpr(
        "variant_key", "current_stock AS quantity_added"
    )
    lots = with_preceding_sums(
        union_all([restocks.drop("notes"), fallback_lots], fill_missing=True),
        {"newer_units": col("quantity_added")},
        order_by=[
            isnull("restocked_at"),
            -unix_date("restocked_at"),
            bitwise_not("id"),
        ],
        partition_by=["variant_key"],
    )
    return (
        lookup_join(lots, get_catalog(tables), "variant_key")
        .withColumn("units", expr("least(quantity_added, current_stock - newer_units)"))
        .filter("units > 0")
        .select(
            col("code").alias("variant_id"),
            col("id").alias("restock_id"),
            "units",
            datediff(lit(as_of), "restocked_at").alias("age_days"),
            (col("units") * col("procurement_price")).cast(AMOUNT_TYPE).alias("value"),
        )
    )


def stock_cover(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = 28
) -> DataFrame:
    """Compute days of cover and reorder quantities from the sales rate over the last ``days`` days.

    ``reorder_units`` is the additional stock needed to cover another period of the same length.
    """
    tables = open_tables(spark, data_dir)
    is_recent = col("order_date") >= as_of - timedelta(days)
    sales = (
        get_sold_items(tables)
        .filter(col("order_date") < as_of)
        .groupBy("variant_key")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("recent_units"),
            F.max("order_date").alias("last_sold"),
        )
    )
    stock = col("current_stock").cast("long")
    recent_units = col("recent_units")
    return (
        get_variants(tables)
        .join(sales, "variant_key", "left")
        .select(
            col("code").alias("variant_id"),
            "current_stock",
            coalesce_zero(recent_units).alias("recent_units"),
            floor_div(stock * days, recent_units).alias("days_of_cover"),
            greatest(recent_units - stock, lit(0)).alias("reorder_units"),
            "last_sold",
        )
    )
