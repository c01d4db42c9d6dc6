"""Exact, level-wise (Apriori) mining of frequent itemsets of bounded size.

An itemset can only be frequent if both itemsets it is generated from are (Agrawal and Srikant,
"Fast algorithms for mining association rules", 1994). Each basket is therefore pruned to its
frequent products, and at each level to the products that still extend one of its frequent itemsets.

The largest baskets would dominate the candidate count, so they are excluded from candidate
generation. An itemset in ``n`` baskets must occur outside any ``n - 1`` of them, so the remaining
baskets still generate every frequent itemset. Each product has a bitmask with one bit per excluded
basket, and the bits shared by an itemset's products count the excluded baskets that contain it.
Any other large basket is split into chunks, so that no task holds more than two of its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)

from tillbook.functions.choices import lookup_by_key
from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join, union_all
from tillbook.runtime import materialize, run_concurrently, spool

PRODUCTS_PER_CHUNK = 500

_MASK_BITS = 63


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    products_per_chunk: int = PRODUCTS_PER_CHUNK,
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` products found in at least ``min_baskets`` baskets.

    ``basket_items`` has the columns ``basket`` and ``product``; duplicates are ignored. Returns
    ``products`` (sorted ascending), ``n_baskets`` and ``lift``. The chunk size does not affect
    the result.
    """
    if min_baskets < 1 or max_size < 2:
        raise ValueError("min_baskets must be at least 1 and max_size at least 2")
    basket_items = materialize(basket_items.select("basket", "product").distinct())
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    n_chunks = ceil(col("count") / products_per_chunk).alias("n_chunks")
    n_total_baskets, largest_baskets, chunk_counts = run_concurrently(
        basket_items.sparkSession,
        basket_sizes.count,
        lambda: basket_sizes.orderBy(desc("count"), "basket").take(
            min(min_baskets - 1, _MASK_BITS)
        ),
        lambda: spool(basket_sizes.select("basket", n_chunks).filter("n_chunks > 1")),
    )
    bit_by_basket = {
        row["basket"]: 1 << position for position, row in enumerate(largest_baskets)
    }
    bit = (
        coalesce_zero(lookup_by_key(col("basket"), bit_by_basket))
        if bit_by_basket
        else lit(0)
    )
    basket_items = basket_items.withColumn("bit", bit.cast("long"))
    unmasked_items = lookup_join(
        basket_items.filter("bit = 0"), chunk_counts, "basket", "left"
    ).fillna(1, "n_chunks")
    occurrences = lookup_join(
        unmasked_items, _find_frequent_products(basket_items, min_baskets), "product"
    )
    # An itemset is keyed by scalar id columns: its prefix and its last item. Each row also has the
    # last item's support, the itemset's mask, and the prefix's expected support under independence.
    occurrences = occurrences.withColumns(
        {"last": col("product"), "expected": lit(float(n_total_baskets))}
    )

    levels = []
    prefix_cols: list[str] = []
    for size in range(2, max_size + 1):
        candidates = _generate_candidates(
            occurrences, prefix_cols, f"member_{size - 1}", n_total_baskets
        )
        prefix_cols.append(f"member_{size - 1}")
        frequent = spool(
            _filter_by_support(
                [*prefix_cols, "last"], candidates, min_baskets, n_total_baskets
            )
        )
        products = sort_array(array(*prefix_cols, "last")).alias("products")
        levels.append(frequent.select(products, "n_baskets", "lift"))
        occurrences = lookup_join(
            candidates, frequent, [*prefix_cols, "last"], "left_semi"
        )
    return union_all(levels)


def _find_frequent_products(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    return spool(
        basket_items.groupBy("product")
        .agg(count("*").alias("support"), bit_or("bit").alias("mask"))
        .filter(col("support") >= min_baskets)
    )


def _generate_candidates(
    occurrences: DataFrame, prefix_cols: list[str], new_item_col: str, n_total: int
) -> DataFrame:
    """Join the frequent itemsets within a basket that differ only in their ``last`` item.

    Items are sorted by ascending support, which keeps the lists short at later levels. Each pair
    of chunks forms one ``tile``. Most baskets have a single chunk and therefore a single tile.
    """
    chunk_sql = "pmod(hash(last), n_chunks)"
    suffixes = materialize(
        occurrences.selectExpr("*", "explode(sequence(0, n_chunks - 1)) AS other_chunk")
        .groupBy(
            "basket",
            "n_chunks",
            *prefix_cols,
            expr(f"{_chunk_pair_id_sql(chunk_sql, 'other_chunk')} AS tile"),
        )
        .agg(
            sort_array(collect_list(struct("support", "last", "mask"))).alias(
                "endings"
            ),
            F.max("expected").alias("expected"),
        )
        .filter("size(endings) > 1")
    )
    return (
        suffixes.selectExpr("*", "posexplode(endings) AS (place, added)")
        .selectExpr("*", "inline(slice(endings, place + 2, size(endings)))")
        .filter(
            f"tile = {_chunk_pair_id_sql(chunk_sql, 'pmod(hash(added.last), n_chunks)')}"
        )
        .selectExpr(
            "basket",
            "n_chunks",
            *prefix_cols,
            f"added.last AS {new_item_col}",
            "last",
            "support",
            "mask & added.mask AS mask",
            f"expected * added.support / {n_total} AS expected",
        )
    )


def _chunk_pair_id_sql(chunk: str, other_chunk: str) -> str:
    return (
        f"least({chunk}, {other_chunk}) * n_chunks + greatest({chunk}, {other_chunk})"
    )


def _filter_by_support(
    item_cols: list[str], candidates: DataFrame, min_baskets: int, n_total: int
) -> DataFrame:
    n_baskets = count("*") + bit_count(F.max("mask"))
    lift = n_baskets / F.max(col("expected") * col("support") / n_total)
    itemset_stats = candidates.groupBy(*item_cols).agg(
        n_baskets.alias("n_baskets"), lift.alias("lift")
    )
    return itemset_stats.filter(col("n_baskets") >= min_baskets)
