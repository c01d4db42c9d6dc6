"""Reverse foreign key lookups: lists of the child rows that reference each parent."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    shiftright,
    sort_array,
)

from tillbook.functions.numbers import floor_div
from tillbook.operators.joins import union_all
from tillbook.operators.ordering import with_preceding_sums
from tillbook.schema import Tables

PAGE_SIZE = 1000
_BLOCK_BITS = 20


class ForeignKeyLink(NamedTuple):
    """A foreign key from ``child.column`` to ``parent.id``."""

    name: str
    parent: str
    child: str
    column: str


LINKS = (
    ForeignKeyLink("customer_orders", "customers", "shop_orders", "customer_id"),
    ForeignKeyLink("order_items", "shop_orders", "order_items", "order_id"),
    ForeignKeyLink("variant_items", "product_variants", "order_items", "variant_id"),
)


def get_link_parents(tables: Tables) -> DataFrame:
    """Return ``link`` and ``parent_id`` for every row of each parent table."""
    return union_all(
        tables[link.parent].selectExpr(f"'{link.name}' AS link", "id AS parent_id")
        for link in LINKS
    )


def get_link_children(tables: Tables) -> DataFrame:
    """Return ``link``, ``parent_id`` and ``child_id`` for every order and item in ``tables``."""
    return union_all(
        tables[link.child].selectExpr(
            f"'{link.name}' AS link", f"{link.column} AS parent_id", "id AS child_id"
        )
        for link in LINKS
    )


def collect_id_pages(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    output_column: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Collect each key's unique ids, sorted, into one row per 0-based ``page`` to cap row size."""
    ids_df = df.select(*keys, id_column)
    indexed_df = with_preceding_sums(ids_df, {"n_earlier": lit(1)}, [id_column], keys)
    return indexed_df.groupBy(
        *keys, floor_div(col("n_earlier"), page_size).alias("page")
    ).agg(sort_array(collect_list(id_column)).alias(output_column))


def collect_id_blocks(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Collect each key's unique ids, sorted, into one row per ``block``, a range of 2^20 ids."""
    return df.groupBy(*keys, shiftright(id_column, _BLOCK_BITS).alias("block")).agg(
        sort_array(collect_list(id_column)).alias(output_column)
    )


def collect_id_lists(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Collect each key's unique ids into one sorted array, for outputs that require a single list.

    Ids are collected and sorted by :func:`collect_id_blocks`, which spreads a hot key across many
    tasks; the final task only concatenates packed arrays. A Spark row cannot exceed 2 GB, or about
    250 million ids. Beyond that, use :func:`collect_id_pages`.
    """
    blocks_df = collect_id_blocks(df, keys, id_column, "ids")
    return blocks_df.groupBy(*keys).agg(
        flatten(sort_array(collect_list("ids"))).alias(output_column)
    )
