"""Forecasting, scoring, segmentation and recommendation jobs trained on paid and picked-up orders.

A job with a ``cutoff`` trains only on orders dated before it. Actual outcomes from the holdout
period are returned alongside the predictions so that the model can be evaluated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    months_between,
    weekday,
    when,
)

from tillbook.functions.numbers import coalesce_zero, total_amount
from tillbook.operators.forecasting import seasonal_forecast, sum_units_between
from tillbook.operators.joins import lookup_join
from tillbook.operators.learning import with_probability, with_segment
from tillbook.operators.recommending import suggest_products
from tillbook.operators.sales import (
    compute_order_totals,
    get_orders_by_status,
    get_sales_lines,
    aggregate_sales,
)
from tillbook.runtime import materialize
from tillbook.schema import PAID, SOLD_STATUSES
from tillbook.sources.store import open_tables

HOLDOUT_START = date(2025, 10, 1)

# Smooth each customer's no-show rate with a prior of this many orders at the shop-wide rate.
_PRIOR_ORDERS = 5
_WEEKEND_DAYS = (5, 6)


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_START,
    n_months: int = 3,
) -> DataFrame:
    """Forecast each product's monthly unit sales from ``cutoff`` onward for restock planning.

    ``baseline_units`` is a naive benchmark: the mean of the three months before the cutoff.
    """
    if cutoff.day != 1:
        raise ValueError(f"cutoff must be the first of a month, got {cutoff}")
    product_keys = ["category_id", "product_id"]
    month_offset = months_between("month", lit(cutoff)).cast("int")
    monthly_sales_df = materialize(
        aggregate_sales(
            open_tables(spark, data_dir), SOLD_STATUSES, ["month"], product_keys
        ).select(
            *product_keys,
            month_offset.alias("offset"),
            col("n_items").alias("n_lines"),
            "units",
        )
    )
    history_df = monthly_sales_df.filter("offset < 0")
    recent_mean = sum_units_between(-3, -1) / 3
    baseline_df = history_df.groupBy("product_id").agg(
        recent_mean.alias("baseline_units")
    )
    return (
        seasonal_forecast(history_df, n_months)
        .join(baseline_df, "product_id")
        .join(monthly_sales_df.filter("offset >= 0"), ["product_id", "offset"], "left")
        .select(
            "product_id",
            add_months(lit(cutoff), col("offset")).alias("month"),
            "forecast_units",
            "baseline_units",
            coalesce_zero("units").alias("actual_units"),
        )
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_START,
    horizon_days: int = 92,
) -> DataFrame:
    """Predict each customer's probability of buying again within ``horizon_days`` of ``cutoff``.

    The model is trained on the same features one horizon earlier, where the labels are known.
    """
    orders = get_orders_by_status(open_tables(spark, data_dir))
    horizon = timedelta(horizon_days)
    features = [
        log("n_orders_before"),
        col("days_since_last") / 365,
        *map(
            log1p,
            ("days_since_last", "days_since_first", "recent_orders", "year_orders"),
        ),
    ]
    scored_df = with_probability(
        _build_purchase_history_features(orders, cutoff, horizon),
        _build_purchase_history_features(orders, cutoff - horizon, horizon),
        features,
        "bought_again",
    )
    return scored_df.select(
        "customer_id", "n_orders_before", "probability", "bought_again"
    )


def _build_purchase_history_features(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    order_date = col("order_date")
    age_days = when(order_date < cutoff, datediff(lit(cutoff), order_date))
    return (
        orders.filter(order_date < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            count(age_days).alias("n_orders_before"),
            F.min(age_days).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            F.sum(exp(-age_days / 60)).alias("recent_orders"),
            F.sum(exp(-age_days / 365)).alias("year_orders"),
            bool_or(order_date >= cutoff).alias("bought_again"),
        )
        .filter("n_orders_before > 0")
    )


def predict_no_show(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 7, 1),
    last_day: date = date(2025, 10, 31),
) -> DataFrame:
    """Predict the probability that each paid order from ``cutoff`` to ``last_day`` is not picked up.

    Features are the customer's no-show rate before the cutoff, the order amount, and whether the
    order was placed on a weekend. New customers default to the shop-wide rate.
    """
    tables = open_tables(spark, data_dir)
    orders = get_orders_by_status(tables).filter(col("order_date") <= last_day)
    orders = orders.withColumns(
        {"no_show": col("status") == PAID, "is_past": col("order_date") < cutoff}
    )
    history_df = orders.filter("is_past")
    prior_rate = history_df.agg((count_if("no_show") + 1) / (count("*") + 2)).first()[0]
    customer_stats_df = history_df.groupBy("customer_id").agg(
        count("*").alias("n_past"), count_if("no_show").alias("n_missed")
    )
    enriched_df = materialize(
        lookup_join(orders, customer_stats_df, "customer_id", "left").join(
            compute_order_totals(tables).select("order_key", "amount"),
            "order_key",
            "left",
        )
    )
    # Leave each training order out of its own customer's history to avoid target leakage.
    n_other_orders = coalesce_zero("n_past") - col("is_past").cast("int")
    n_no_shows = coalesce_zero("n_missed") - (col("is_past") & col("no_show")).cast(
        "int"
    )
    no_show_rate = (n_no_shows + _PRIOR_ORDERS * prior_rate) / (
        n_other_orders + _PRIOR_ORDERS
    )
    features = [
        log(no_show_rate / (1 - no_show_rate)),
        weekday("order_date").isin(*_WEEKEND_DAYS),
        log1p(coalesce_zero("amount")),
    ]
    scored_df = with_probability(
        enriched_df.filter("NOT is_past"),
        enriched_df.filter("is_past"),
        features,
        "no_show",
    )
    return scored_df.selectExpr("order_number AS order_id", "probability", "no_show")


def segment_customers(
    spark: SparkSession, data_dir: str, *, n_segments: int = 5
) -> DataFrame:
    """Segment customers by log-scaled recency, frequency and monetary value (RFM).

    Only orders with items are included, and recency is relative to the latest such order overall.
    """
    tables = open_tables(spark, data_dir)
    customer_stats_df = materialize(
        get_orders_by_status(tables)
        .join(compute_order_totals(tables), "order_key")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("latest"),
            count("*").alias("n_orders"),
            total_amount("amount").alias("revenue"),
        )
    )
    recency = datediff(customer_stats_df.agg(F.max("latest")).scalar(), "latest")
    rfm_df = customer_stats_df.select(
        "customer_id", recency.alias("recency_days"), "n_orders", "revenue"
    )
    features = [log1p(name) for name in ("recency_days", "n_orders", "revenue")]
    return with_segment(rfm_df, "customer_id", features, n_segments)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_START,
    n_suggestions: int = 5,
) -> DataFrame:
    """Recommend the top products that each customer had not bought before ``cutoff``.

    Products are ranked by popularity, weighted by the customer's category affinity.
    """
    purchases_df = get_sales_lines(open_tables(spark, data_dir)).filter(
        col("order_date") < cutoff
    )
    return suggest_products(purchases_df, n_suggestions)
