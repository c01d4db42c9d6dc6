"""Join and union helpers shared by the other operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

_KEY_HASH_COLUMN = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if its runtime size allows, and
    otherwise splits skewed partitions across tasks. It cannot split a join that shares a shuffle
    with an aggregation on the same key. Adding one bit of the key's hash to the join keys gives the
    join its own shuffles without changing the result; the full hash would add four incompressible
    bytes to every shuffled row. If there is no such aggregation upstream or downstream, a plain
    join handles skew just as well and is slightly faster.

    The key columns must have the same names and types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys).bitwiseAND(1)
    return (
        df.withColumn(_KEY_HASH_COLUMN, key_hash)
        .join(
            lookup_df.withColumn(_KEY_HASH_COLUMN, key_hash),
            [*join_keys, _KEY_HASH_COLUMN],
            how,
        )
        .drop(_KEY_HASH_COLUMN)
    )


def fits_broadcast_threshold(df: DataFrame, n_values: int) -> bool:
    """Return whether ``df``, at ``n_values`` 64-bit values per row, fits the broadcast threshold.

    The optimizer estimates a join's size as the product of its inputs, so it only broadcasts a join
    result after both sides have been shuffled. Counting the rows first can avoid that shuffle.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return threshold_bytes > 0 and df.count() * 8 * (n_values + 1) <= threshold_bytes


def embed_parent(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    name: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the given ``columns`` of each row's parent as a struct, or null if it has no parent."""
    lookup_df = parent_df.select(
        col("id").alias(foreign_key), struct(*columns).alias(name)
    )
    return lookup_join(child_df, lookup_df, foreign_key, "left")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name; ``fill_missing`` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def merge_totals(
    stored_df: DataFrame | None, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two tables of totals by ``keys``, summing all other columns."""
    if stored_df is None:
        return delta_df
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in delta_df.dtypes
        if name not in keys
    ]
    return stored_df.unionByName(delta_df).groupBy(*keys).agg(*sums)
