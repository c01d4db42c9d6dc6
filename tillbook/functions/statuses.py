"""Expressions for staging line statuses and stock levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lower, when

from tillbook.functions.text import strip
from tillbook.schema import ORDER_STATUSES, PAID

LOW_STOCK_THRESHOLD = 3

# Every staging line matches exactly one of these predicates, even if the flag is null. This form
# lets the optimizer see they are mutually exclusive and skip the history scan for unprocessed lines.
IS_UNPROCESSED = "processed <=> false"
IS_HISTORY = "false IS DISTINCT FROM processed"


def is_awaiting_promotion() -> Column:
    """Check whether a staging line is eligible for promotion. Previously failed lines are retried."""
    return (col("status") == PAID) & expr(IS_UNPROCESSED)


def normalize_status(raw_status: Column | str) -> Column:
    """Trim and lowercase an order status, returning null if it is not recognized."""
    status = lower(strip(raw_status))
    return when(status.isin(*ORDER_STATUSES), status)


def queue_state(error_note: Column) -> Column:
    """Return ``Failed`` if a previous run left an error note, even an empty one, else ``Pending``."""
    return when(error_note.isNull(), "Pending").otherwise("Failed")


def stock_level(stock: Column, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    """Classify stock as ``ok`` (above ``threshold``), ``low``, ``out`` (0) or ``oversold`` (< 0)."""
    return (
        when(stock > threshold, "ok")
        .when(stock > 0, "low")
        .when(stock == 0, "out")
        .otherwise("oversold")
    )
