"""A seasonal, top-down forecast of monthly units.

Most products have too few sales to estimate seasonality, so it is estimated per category. The
category forecast is the same month of last year times the year-over-year growth. It is allocated to
each product by its share of the category's order lines since its first sale; counting lines rather
than units keeps a single bulk order from distorting the share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    try_divide,
    when,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join

# Demand is right-skewed. Its median, which minimises absolute error, is about this
# many units below its mean.
_MEDIAN_OFFSET = 0.5


def sum_units_between(start_offset: int, end_offset: int) -> Column:
    """Sum ``units`` over an inclusive range of month offsets."""
    return coalesce_zero(
        F.sum(when(col("offset").between(start_offset, end_offset), col("units")))
    )


def seasonal_forecast(history_df: DataFrame, n_months: int) -> DataFrame:
    """Return each product's ``forecast_units`` for ``n_months`` months, starting at ``offset`` 0.

    ``history_df`` has ``n_lines`` and ``units`` per ``category_id``, ``product_id`` and ``offset``,
    which is -1 for the last observed month.
    """
    if not 1 <= n_months <= 12:
        raise ValueError(f"n_months must be from 1 to 12, got {n_months}")
    category_history_df = history_df.groupBy("category_id", "offset").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units")
    )
    latest_first_window = Window.partitionBy("category_id").orderBy(desc("offset"))
    cumulative_lines_df = category_history_df.select(
        "category_id",
        "offset",
        F.sum("n_lines").over(latest_first_window).alias("category_lines"),
    )
    product_totals_df = history_df.groupBy("category_id", "product_id").agg(
        F.min("offset").alias("offset"), F.sum("n_lines").alias("n_lines")
    )
    shares_df = lookup_join(
        product_totals_df, cumulative_lines_df, ["category_id", "offset"]
    ).selectExpr("category_id", "product_id", "n_lines / category_lines AS share")
    category_forecast_df = (
        category_history_df.groupBy("category_id")
        .agg(array(*map(_forecast_category_units, range(n_months))).alias("months"))
        .selectExpr("category_id", "posexplode(months) AS (offset, category_units)")
    )
    median = greatest(col("share") * col("category_units") - _MEDIAN_OFFSET, lit(0.0))
    return lookup_join(shares_df, category_forecast_df, "category_id").select(
        "product_id", "offset", median.alias("forecast_units")
    )


def _forecast_category_units(offset: int) -> Column:
    """Forecast a category's units, applying seasonality and growth if it has enough history."""
    history_months = -F.min("offset")
    last_year_units = sum_units_between(-12, -1)
    growth = when(
        history_months >= 24, try_divide(last_year_units, sum_units_between(-24, -13))
    )
    seasonal_units = sum_units_between(offset - 12, offset - 12) * coalesce(
        growth, lit(1.0)
    )
    return when(history_months >= 12, seasonal_units).otherwise(
        last_year_units / history_months
    )
