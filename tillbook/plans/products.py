"""Product sales analytics: rankings, size mix, pricing and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    lead,
    lit,
    month,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    when,
    year,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.baskets import find_frequent_itemsets
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_preceding_sums
from tillbook.operators.sales import (
    get_order_items,
    get_orders_by_status,
    get_sales_lines,
    aggregate_sales,
    get_sold_items,
    get_variants,
    with_product_id,
)
from tillbook.schema import AMOUNT_TYPE, PICKED_UP
from tillbook.sources.store import open_tables

SIZES = ("XS", "S", "M", "L", "XL", "XXL")


def top_products(spark: SparkSession, data_dir: str, *, places: int = 3) -> DataFrame:
    """Rank the most profitable products per month and category, with a year-over-year comparison.

    Only picked-up orders are included, and ties are broken by the lowest product id.
    """
    profits_df = aggregate_sales(
        open_tables(spark, data_dir),
        [PICKED_UP],
        ["month"],
        ["category_id", "product_id"],
    )
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy("product_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    # Spark keeps only each task's top rows per group before it shuffles for this window.
    rank_window = Window.partitionBy("month", "category_id").orderBy(
        desc("profit"), "product_id"
    )
    return (
        profits_df.withColumn(
            "profit_year_before", F.max("profit").over(prior_year_window)
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "month",
            "category_id",
            "place",
            "product_id",
            "profit",
            "profit_year_before",
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by their share of picked-up revenue and report their stock value at cost.

    In descending revenue order, products are class ``A`` until cumulative revenue reaches 80%,
    ``B`` until it reaches 95%, and ``C`` after that.
    """
    tables = open_tables(spark, data_dir)
    sales_df = aggregate_sales(
        tables, [PICKED_UP], by_order=[], by_product=["product_id"]
    )
    stock_df = (
        get_variants(tables)
        .groupBy("product_id")
        .agg(F.sum("current_stock").alias("stock"))
    )
    products_df = (
        tables["products"]
        .withColumnRenamed("id", "product_id")
        .join(sales_df, "product_id", "left")
        .join(stock_df, "product_id", "left")
        .select(
            "product_id",
            coalesce_zero("revenue").alias("revenue"),
            (coalesce_zero("stock") * col("procurement_price"))
            .cast(AMOUNT_TYPE)
            .alias("stock_value"),
        )
    )
    ranked_df = with_preceding_sums(
        products_df,
        {"n_before": lit(1), "revenue_before": col("revenue")},
        order_by=[-col("revenue"), "product_id"],
    )
    total_revenue = lit(ranked_df.agg(F.sum("revenue")).first()[0])
    scaled_revenue_before = col("revenue_before") * 100
    abc_class = when(scaled_revenue_before < total_revenue * 80, "A").when(
        scaled_revenue_before < total_revenue * 95, "B"
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        (col("n_before") + 1).alias("place"),
        "revenue_before",
        abc_class.otherwise("C").alias("abc_class"),
        "stock_value",
    )


def size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units sold by size into one row per product for production planning.

    Variants with a null or empty size count as ``units_unsized``, and sizes that do not exactly
    match one of XS to XXL count as ``units_other``.
    """
    tables = open_tables(spark, data_dir)
    variant_units_df = (
        get_sold_items(tables)
        .groupBy("variant_key")
        .agg(F.sum("quantity").alias("units"))
    )
    size = coalesce("size", lit(""))
    size_conditions = {
        **{name.lower(): size == name for name in SIZES},
        "unsized": size == "",
        "other": ~size.isin("", *SIZES),
        "total": lit(True),
    }
    return (
        variant_units_df.join(get_variants(tables), "variant_key")
        .groupBy("product_id")
        .agg(
            *(
                coalesce_zero(F.sum(when(condition, col("units")))).alias(
                    f"units_{name}"
                )
                for name, condition in size_conditions.items()
            )
        )
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's effective-dated price history from the unit prices on its sales.

    The daily price is the most frequent one across that day's lines, with ties going to the higher
    price. A period ends the day before the next price change, and the last period is open-ended.
    """
    tables = open_tables(spark, data_dir)
    daily_prices_df = (
        with_product_id(get_sold_items(tables), tables)
        .groupBy("product_id", "order_date", "unit_price")
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("units"))
        .groupBy("product_id", "order_date")
        .agg(
            F.max(struct("n_lines", "unit_price"))["unit_price"].alias("unit_price"),
            F.sum("units").alias("units"),
        )
    )
    date_window = Window.partitionBy("product_id").orderBy("order_date")
    period_window = Window.partitionBy("product_id").orderBy("period")
    return (
        daily_prices_df.withColumn(
            "changed", lag("unit_price").over(date_window) != col("unit_price")
        )
        .withColumn("period", count_if("changed").over(date_window))
        .groupBy("product_id", "period", "unit_price")
        .agg(F.min("order_date").alias("valid_from"), F.sum("units").alias("units"))
        .withColumn("valid_to", date_sub(lead("valid_from").over(period_window), 1))
        .select("product_id", "valid_from", "valid_to", "unit_price", "units")
    )


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category by log-log regression of quantity on relative price.

    Only lines priced from half to twice the list price are included, which excludes gifts and
    decimal-point errors. Slope and intercept are null if a category's relative price never varies.
    """
    # Integer cents are exactly representable as doubles, so equal ratios give equal values.
    relative_price = "double(unit_price * 100) / double(base_price * 100)"
    observations_df = (
        get_sales_lines(open_tables(spark, data_dir))
        .filter(
            "base_price > 0 AND unit_price * 2 >= base_price AND unit_price <= base_price * 2"
        )
        .selectExpr("category_id", f"ln({relative_price}) AS x", "ln(quantity) AS y")
    )
    has_price_variance = F.min("x") < F.max("x")
    return observations_df.groupBy("category_id").agg(
        count("*").alias("n_lines"),
        when(has_price_variance, regr_slope("y", "x")).alias("slope"),
        when(has_price_variance, regr_intercept("y", "x")).alias("intercept"),
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find product itemsets that appear in at least ``min_orders`` orders, as bundle candidates.

    ``lift`` is the ratio of an itemset's observed support to that expected under independence.
    """
    tables = open_tables(spark, data_dir)
    items_df = lookup_join(
        get_order_items(tables), get_orders_by_status(tables), "order_key", "left_semi"
    )
    basket_items_df = with_product_id(items_df, tables).selectExpr(
        "order_key AS basket", "product_id AS product"
    )
    return find_frequent_itemsets(basket_items_df, min_orders, max_size).toDF(
        "product_ids", "n_orders", "lift"
    )
