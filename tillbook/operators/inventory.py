"""Reconstruct stock history from deliveries and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from tillbook.operators.joins import union_all
from tillbook.operators.ordering import with_previous_non_null, with_preceding_sums
from tillbook.operators.sales import get_sold_items
from tillbook.schema import Tables

_UNBOUNDED_UNITS = 2**62


def get_stock_movements(tables: Tables) -> DataFrame:
    """Return one row per delivery and sold item, with ``variant_key``, ``day`` and ``units``."""
    deliveries_df = tables["restock_log"].selectExpr(
        "variant_id AS variant_key",
        "restocked_at AS day",
        "id AS move_id",
        "false AS is_sale",
        "quantity_added AS units",
    )
    sales_df = get_sold_items(tables).selectExpr(
        "variant_key",
        "order_date AS day",
        "item_id AS move_id",
        "true AS is_sale",
        "quantity AS units",
    )
    return deliveries_df.unionByName(sales_df)


def aggregate_movements(movements_df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute ``units_received`` and ``units_sold`` per group."""
    return movements_df.groupBy(*group_keys).agg(
        expr("sum(if(is_sale, 0, units)) AS units_received"),
        expr("sum(if(is_sale, units, 0)) AS units_sold"),
    )


def compute_daily_balances(movements_df: DataFrame) -> DataFrame:
    """Compute each variant's closing ``balance``, starting from 0, for each day with movements.

    Movements are pre-aggregated by day, so even a best seller's window has at most one row per day.
    """
    running_window = Window.partitionBy("variant_key").orderBy("day")
    return aggregate_movements(movements_df, "variant_key", "day").withColumn(
        "balance", F.sum(col("units_received") - col("units_sold")).over(running_window)
    )


def match_fifo(movements_df: DataFrame) -> DataFrame:
    """Match each variant's nth sold unit with its nth delivered unit.

    Ordered by date, each delivery and sale covers a range of cumulative units. Two ranges overlap
    only if one starts inside the other, so after sorting by start, each range only needs to be
    compared with the latest range of the opposite type. A final, unbounded sentinel delivery with
    no id or date matches the units sold in excess of deliveries.

    Returns the ``sale`` and ``lot`` structs and their matched ``units``. The sales of a variant
    with no deliveries have a null ``lot``.
    """
    sentinel_lots_df = (
        movements_df.filter("NOT is_sale")
        .select("variant_key")
        .distinct()
        .selectExpr(
            "variant_key",
            "NULL AS day",
            "NULL AS move_id",
            "false AS is_sale",
            f"{_UNBOUNDED_UNITS} AS units",
        )
    )
    ranges_df = with_preceding_sums(
        union_all([movements_df, sentinel_lots_df]),
        {"start": col("units")},
        order_by=[isnull("day"), "day", "move_id"],
        partition_by=["variant_key", "is_sale"],
    ).selectExpr(
        "variant_key",
        "start",
        "is_sale",
        "struct(move_id, day, start + units AS end) AS own",
    )
    candidates_df = with_previous_non_null(
        ranges_df,
        {"sale": expr("if(is_sale, own, NULL)"), "lot": expr("if(is_sale, NULL, own)")},
        order_by=["start", "is_sale"],
        partition_by=["variant_key"],
    )
    return (
        candidates_df.selectExpr(
            "start", "if(is_sale, own, sale) AS sale", "if(is_sale, lot, own) AS lot"
        )
        .filter("sale.end > start AND (lot IS NULL OR lot.end > start)")
        .selectExpr("sale", "lot", "least(sale.end, lot.end) - start AS units")
    )
