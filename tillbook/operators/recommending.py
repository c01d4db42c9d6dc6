"""Product recommendations based on popularity and each customer's category affinity.

A product's score is its number of buyers, weighted by how much more of its category the customer
buys than customers overall. Within a category this ranks products by popularity, so if a customer
has bought ``n`` of them, the top ``k`` unpurchased products are among its first ``n + k``. The same
holds for the full catalog, which is the fallback for categories the customer has not bought from.
Limiting each candidate pool (the ``shelf`` column) to that depth gives the exact top ``k`` without
scoring every customer-product pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, when

from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_preceding_sums
from tillbook.runtime import materialize

# Smoothing prior for affinity: this many pseudo-purchases with the global category distribution.
_PRIOR_PURCHASES = 5.0
_CATALOG_CANDIDATE_POOL = "all"
_POSITIONS_PER_TASK = 100_000


def suggest_products(purchases: DataFrame, n_suggestions: int) -> DataFrame:
    """Return each customer's top unpurchased products, ranked by ``place``.

    Only products with at least one buyer are considered. ``purchases`` has ``customer_id``,
    ``product_id`` and ``category_id``; duplicate rows are ignored.
    """
    distinct_purchases = materialize(
        purchases.select("customer_id", "product_id", "category_id").distinct()
    )
    n_purchases = distinct_purchases.count()
    pool_purchases = distinct_purchases.selectExpr(
        "*",
        f"explode(array(string(category_id), '{_CATALOG_CANDIDATE_POOL}')) AS shelf",
    )
    ranked_products = with_preceding_sums(
        pool_purchases.groupBy("shelf", "product_id").agg(count("*").alias("buyers")),
        {"position": lit(1)},
        order_by=[-col("buyers"), "product_id"],
        partition_by=["shelf"],
    )
    global_shares = ranked_products.groupBy("shelf").agg(
        (F.sum("buyers") / n_purchases).alias("usual_share")
    )
    affinity = when(col("shelf") == _CATALOG_CANDIDATE_POOL, 0).otherwise(
        expr("count / usual_share")
    )
    customer_pools = lookup_join(
        pool_purchases.groupBy("customer_id", "shelf").count(), global_shares, "shelf"
    ).select(
        "customer_id",
        "shelf",
        (affinity + _PRIOR_PURCHASES).alias("weight"),
        (col("count") + n_suggestions).alias("depth"),
    )
    candidates = (
        lookup_join(
            _explode_positions(_with_score_threshold(customer_pools, ranked_products)),
            ranked_products,
            ["shelf", "position"],
        )
        .filter("buyers * weight >= floor")
        .groupBy("customer_id", "product_id")
        .agg(expr("max(buyers * weight) AS score"))
        .join(distinct_purchases, ["customer_id", "product_id"], "left_anti")
    )
    # Spark keeps only each task's top rows per customer before it shuffles for this window.
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return candidates.select(
        "customer_id", row_number().over(rank_window).alias("place"), "product_id"
    ).filter(col("place") <= n_suggestions)


def _with_score_threshold(
    customer_pools: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Add a lower bound (``floor``) on each customer's top-k scores, to prune before the shuffle.

    The bound is safe because any single pool has enough unpurchased products that score at least
    as high as its last candidate.
    """
    last_candidates = customer_pools.withColumn("position", col("depth") - 1)
    score_threshold = F.max(col("buyers") * col("weight")).over(
        Window.partitionBy("customer_id")
    )
    return lookup_join(
        last_candidates, ranked_products, ["shelf", "position"], "left"
    ).select(*customer_pools.columns, coalesce_zero(score_threshold).alias("floor"))


def _explode_positions(customer_pools: DataFrame) -> DataFrame:
    """Explode to one row per ``position`` below ``depth``.

    Positions are repartitioned in chunks to avoid skew when a customer has bought most products.
    """
    step = _POSITIONS_PER_TASK
    return (
        customer_pools.selectExpr(
            "*", f"explode(sequence(0, depth - 1, {step})) AS start"
        )
        .repartition("customer_id", "shelf", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {step}, depth) - 1)) AS position",
        )
    )
