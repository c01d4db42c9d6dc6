"""Build the inserts and updates that accepted orders make to the shop's tables.

New rows are assigned ids above their table's current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct, when

from tillbook.functions.numbers import coalesce_zero
from tillbook.functions.statuses import is_awaiting_promotion
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import get_max_value
from tillbook.operators.promotion import ACCEPTED, PromotionRules
from tillbook.operators.staging import REFERENCE_COLUMN
from tillbook.runtime import materialize
from tillbook.schema import PAID


def resolve_buyers(customers: DataFrame, numbered_orders: DataFrame) -> DataFrame:
    """Resolve each handle on the orders to a customer ``id``, with an ``is_new`` flag.

    A new customer takes the name on their first order. Their id is derived from that order's row
    number (``place``), which avoids a sort but leaves gaps, as a database sequence would.
    """
    buyers = numbered_orders.groupBy("insta_handle").agg(
        min_by("customer_name", "place").alias("customer_name"),
        (F.min("place") + get_max_value(customers, "id")).alias("unused_id"),
    )
    return materialize(
        buyers.join(
            customers.select("insta_handle", "id"), "insta_handle", "left"
        ).select(
            coalesce("id", "unused_id").alias("id"),
            "customer_name",
            "insta_handle",
            isnull("id").alias("is_new"),
        )
    )


def build_new_orders(numbered_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Build one paid order row per accepted order, with ``insta_handle`` as an extra column."""
    customer_ids = buyers.selectExpr("insta_handle", "id AS customer_id")
    return lookup_join(numbered_orders, customer_ids, "insta_handle").select(
        REFERENCE_COLUMN,
        col("order_key").alias("id"),
        "order_id",
        "customer_id",
        "insta_handle",
        "order_date",
        lit(PAID).alias("status"),
    )


def build_new_items(existing_items: DataFrame, numbered_lines: DataFrame) -> DataFrame:
    """Build one item per accepted line (``entry_id``) at the entered price, not the list price."""
    return numbered_lines.select(
        col("id").alias("entry_id"),
        (col("place") + get_max_value(existing_items, "id")).alias("id"),
        col("order_key").alias("order_id"),
        REFERENCE_COLUMN,
        col("variant_key").alias("variant_id"),
        "quantity",
        "unit_price",
    )


def deduct_stock(variants: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Deduct sold units from each variant's stock, adding ``opening_stock`` and ``units_taken``."""
    units_sold = accepted_lines.groupBy(col("variant_key").alias("id")).agg(
        F.sum("quantity").alias("units_taken")
    )
    return variants.join(units_sold, "id", "left").withColumns(
        {
            "opening_stock": col("current_stock"),
            "units_taken": coalesce_zero("units_taken"),
            "current_stock": (col("current_stock") - coalesce_zero("units_taken")).cast(
                "int"
            ),
        }
    )


def apply_line_results(entries: DataFrame, line_results: DataFrame) -> DataFrame:
    """Mark accepted lines as processed and set the error note on failed lines.

    Accepted lines keep any existing error note.
    """
    entries_with_outcome = entries.join(
        line_results.select("id", "outcome", "error"), "id", "left"
    )
    return _update_entry_status(entries_with_outcome).select(entries.columns)


def apply_order_results(
    entries: DataFrame, order_outcomes: DataFrame, rules: PromotionRules
) -> DataFrame:
    """Like :func:`apply_line_results`, but using per-order outcomes of a run over these entries.

    The lines are cleaned again to recover their order reference or the reason they were skipped.
    This is cheaper than shuffling a result per line, and it keeps each order's lines colocated,
    which improves compression.
    """
    cleaned_lines = rules.clean(entries.withColumn("typed", struct("*")), "typed")
    line_error = when(rules.is_skipped, col("error")).alias("own_error")
    lines = cleaned_lines.select(
        "typed.*", col(REFERENCE_COLUMN).alias("order"), line_error
    )
    outcome_lookup = order_outcomes.select(
        col(REFERENCE_COLUMN).alias("order"), "outcome", "error"
    )
    entries_with_outcome = lookup_join(
        lines, outcome_lookup, "order", "left"
    ).withColumns(
        {
            "outcome": when(
                is_awaiting_promotion() & isnull("own_error"), col("outcome")
            ),
            "error": when(is_awaiting_promotion(), coalesce("own_error", "error")),
        }
    )
    return _update_entry_status(entries_with_outcome).select(entries.columns)


def _update_entry_status(entries_with_outcome: DataFrame) -> DataFrame:
    return entries_with_outcome.withColumns(
        {
            "processed": col("processed") | col("outcome").eqNullSafe(ACCEPTED),
            "error_note": coalesce("error", "error_note"),
        }
    )
