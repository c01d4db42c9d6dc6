"""Product, variant and stock listings.

Strings sort in binary order with nulls last, so sizes are ordered L, M, S, null. ``sort_rank`` is
each row's rank in that order; tied rows have the same rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, nullif

from tillbook.functions.statuses import LOW_STOCK_THRESHOLD, stock_level
from tillbook.operators.joins import embed_parent
from tillbook.operators.ordering import with_rank
from tillbook.operators.sales import get_catalog
from tillbook.runtime import new_run_dir
from tillbook.schema import Tables
from tillbook.sources.documents import write_json_lines
from tillbook.sources.store import open_tables


def current_stock_overview(
    spark: SparkSession, data_dir: str, *, low_stock: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """List every variant's stock by product and size, flagging it as ``out``, ``low`` or ``ok``."""
    return _rank_variants(open_tables(spark, data_dir)).select(
        "variant_id",
        "product_name",
        "size",
        "current_stock",
        stock_level(col("current_stock"), low_stock).alias("stock_level"),
        "sort_rank",
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products by name with their category, price and cost."""
    tables = open_tables(spark, data_dir)
    ranked_products = with_rank(tables["products"], "sort_rank", ["name"])
    return _with_category(ranked_products, tables).selectExpr(
        "id",
        "name",
        "category.name AS category",
        "base_price",
        "procurement_price",
        "sort_rank",
    )


def variant_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price list for staff to select a variant, labelled ``Name — Size (code)``."""
    name_and_size = concat_ws(" — ", "product_name", nullif("size", lit("")))
    return _rank_variants(open_tables(spark, data_dir)).select(
        "variant_id",
        concat(name_and_size, lit(" ("), "variant_id", lit(")")).alias("label"),
        "current_stock",
        "base_price",
        "sort_rank",
    )


def nested_catalog_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the public catalog as JSON Lines, nesting the product and category in each variant.

    Returns a DataFrame read back from the exported files.
    """
    tables = open_tables(spark, data_dir)
    variants = embed_parent(
        tables["product_variants"],
        "product_id",
        _with_category(tables["products"], tables),
        name="product",
        columns=["name", "description", "base_price", "category"],
    )
    return write_json_lines(
        variants.select("variant_id", "size", "current_stock", "product"),
        output_dir or new_run_dir(spark, "catalog"),
    )


def _rank_variants(tables: Tables) -> DataFrame:
    variants = get_catalog(tables).withColumnRenamed("code", "variant_id")
    return with_rank(variants, "sort_rank", ["product_name", "size"])


def _with_category(products: DataFrame, tables: Tables) -> DataFrame:
    return embed_parent(
        products,
        "category_id",
        tables["product_categories"],
        name="category",
        columns=["name"],
    )
