"""Aggregate tables updated incrementally by each micro-batch, including late-arriving rows."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tillbook.functions.dates import utc_date
from tillbook.functions.numbers import line_amount, total_amount
from tillbook.functions.statuses import normalize_status
from tillbook.functions.text import strip
from tillbook.operators.joins import merge_totals
from tillbook.operators.sales import get_catalog, aggregate_sales
from tillbook.schema import ORDER_ENTRY, ORDER_ITEMS, ORDER_STATUSES, PAID
from tillbook.sources.store import Changes, Snapshot, open_store, open_tables
from tillbook.streaming.micro_batches import Stream


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain ``monthly_revenue``, aggregated by month and order status, as order items arrive.

    An item is attributed to its order's month, however late it arrives, and to the order's status
    at processing time. Its order and variant must already be stored.
    """
    stream = Stream("monthly_revenue", open_store(spark, store_dir), max_files)
    items_stream = stream.read(data_dir, ORDER_ITEMS)
    tables = open_tables(spark, data_dir)
    group_keys = ["month", "status"]

    def aggregate_revenue(items: DataFrame) -> DataFrame:
        # New items belong to recent orders, so Parquet statistics let the scan skip older ones.
        order_id_range = items.agg(F.min("order_id"), F.max("order_id")).first()
        orders = tables["shop_orders"].filter(col("id").between(*order_id_range))
        batch_tables = ChainMap({"order_items": items, "shop_orders": orders}, tables)
        return aggregate_sales(batch_tables, ORDER_STATUSES, group_keys).drop("units")

    return _maintain_running_totals(stream, items_stream, aggregate_revenue, group_keys)


def stream_rolling_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain ``rolling_demand``: paid lines per category in 24-hour windows sliding by 6 hours.

    Windows are aligned to midnight UTC, and unknown variant codes are grouped under a null category.
    """
    categories = get_catalog(open_tables(spark, data_dir)).select("code", "category_id")

    def aggregate_demand(lines: DataFrame) -> DataFrame:
        # Pre-aggregate by slide interval and code before the join and the fan-out to four windows.
        step_totals = lines.groupBy(
            window("created_at", "6 hours")["start"].alias("step"), "code"
        ).agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("amount"),
        )
        return (
            step_totals.join(categories, "code", "left")
            .groupBy(
                window("step", "24 hours", "6 hours")["start"].alias("window_start"),
                "category_id",
            )
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("units").alias("units"),
                total_amount("amount").alias("amount"),
            )
        )

    stream = Stream("rolling_demand", open_store(spark, store_dir), max_files)
    paid_lines = (
        stream.read(data_dir, ORDER_ENTRY)
        .filter(col("status") == PAID)
        .select(
            "created_at", strip("variant_id").alias("code"), "quantity", "unit_price"
        )
    )
    return _maintain_running_totals(
        stream, paid_lines, aggregate_demand, ["window_start", "category_id"]
    )


def stream_daily_takings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain ``daily_takings``: line count, units and amount per UTC day and normalized status.

    Unrecognized statuses are grouped under null. That leaves at most four groups per day, few
    enough for Spark's state store to retain indefinitely.
    """
    table_name = "daily_takings"
    stream = Stream(table_name, open_store(spark, store_dir), max_files)
    daily_totals = (
        stream.read(data_dir, ORDER_ENTRY)
        .groupBy(
            utc_date("created_at").alias("day"),
            normalize_status("status").alias("status"),
        )
        .agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            total_amount(line_amount()).alias("amount"),
        )
    )
    store = stream.drain(
        daily_totals,
        lambda _store, totals, _batch_id: Changes(replace={table_name: totals}),
        output_mode="complete",
    )
    return store[table_name]


def _maintain_running_totals(
    stream: Stream,
    source_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
) -> DataFrame:
    table_name = stream.name

    def merge_batch(store: Snapshot, batch: DataFrame, _: int) -> Changes:
        return Changes(
            replace={
                table_name: merge_totals(
                    store.get(table_name), aggregate_batch(batch), group_keys
                )
            }
        )

    return stream.drain(source_df, merge_batch)[table_name]
