"""Summary metrics for the shop's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tillbook.functions.numbers import coalesce_zero
from tillbook.functions.statuses import is_awaiting_promotion
from tillbook.operators.joins import union_all
from tillbook.schema import Tables


def compute_table_totals(
    tables: Tables, metrics: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return a single row of totals across several tables, scanning each table once.

    ``metrics`` maps each output column to a table name and either a numeric expression to sum or
    a condition to count.
    """
    exprs_by_table: dict[str, list[Column]] = {}
    for metric, (table, expr) in metrics.items():
        exprs_by_table.setdefault(table, []).append(expr.cast("long").alias(metric))
    metric_values = union_all(
        (tables[name].select(exprs_by_table[name]) for name in exprs_by_table),
        fill_missing=True,
    )
    return metric_values.agg(
        *(coalesce_zero(F.sum(metric)).alias(metric) for metric in metrics)
    )


def compute_table_sizes(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Return each table's ``row_count``, ``min_id`` and the ``next_id`` an insert would use."""
    ids = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "id") for name in table_names
    )
    placeholder_rows = ids.sparkSession.range(1).select(
        explode(lit(list(table_names))), lit(None)
    )
    return (
        ids.union(placeholder_rows)
        .groupBy("table_name")
        .agg(
            count("id").alias("row_count"),
            F.min("id").alias("min_id"),
            (coalesce_zero(F.max("id")) + 1).alias("next_id"),
        )
    )


def compute_status_counts(tables: Tables) -> DataFrame:
    """Return row counts for the staging queue and the promotion target tables.

    A line is pending if it is awaiting promotion and has no error note. It has failed if it is
    unprocessed and has an error note, regardless of status.
    """
    has_error_note = col("error_note").isNotNull()
    return compute_table_totals(
        tables,
        {
            "order_entry_pending": (
                "order_entry",
                is_awaiting_promotion() & ~has_error_note,
            ),
            "order_entry_failed": ("order_entry", ~col("processed") & has_error_note),
            "customers": ("customers", lit(1)),
            "orders": ("shop_orders", lit(1)),
            "order_items": ("order_items", lit(1)),
            "queue_length": ("order_entry", is_awaiting_promotion()),
        },
    )
