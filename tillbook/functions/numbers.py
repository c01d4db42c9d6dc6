"""Exact arithmetic on monetary amounts and counts. Amounts always use a decimal type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod

from tillbook.schema import AMOUNT_TYPE


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, for example after an outer join or a sum over no rows."""
    return coalesce(value, lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity. Exact for 64-bit integers."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def line_amount() -> Column:
    """Return the line total: ``quantity`` times ``unit_price``."""
    return col("quantity") * col("unit_price")


def total_amount(amount: Column | str) -> Column:
    """Sum amounts and cast to the reporting type, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(AMOUNT_TYPE)
