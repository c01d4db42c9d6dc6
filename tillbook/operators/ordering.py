"""Scalable row numbers, running totals and previous-value lookups.

Spark processes each window partition in a single task, which does not scale to a whole table or a
hot key. These operators instead split the ordered rows into *slices*, contiguous ranges of similar
size, so that a large partition spans many tasks, and then carry one value from each slice to the
next. Only those values, a few per shuffle partition, are collected to the driver. The rows are
shuffled once.

Each operator evaluates its input eagerly. For deterministic results, ``order_by`` must have no ties
within a partition. Running totals and previous-value lookups always sort ascending, with nulls
first, so their ``order_by`` takes plain values, not sort orders; negate one to sort descending.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from decimal import localcontext
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    get,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.runtime import materialize

Ordering = Sequence[Column | str]

_DECIMAL_DIGITS = 38
# Slices are hash-partitioned, so using several per partition balances the load.
_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 8
# If AQE partition coalescing is enabled, inputs up to this many rows use a single slice.
_SMALL_INPUT_ROWS = 50_000
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"
_EXCHANGE_PATTERN = re.compile(r"\bExchange\b")


class _Fold(NamedTuple):
    """An associative operation, defined over a window, on two columns and on two Python values."""

    over_rows: Callable[[Column], Column]
    on_columns: Callable[[Column, Column], Column]
    on_values: Callable[[Any, Any], Any]


_SUM = _Fold(
    over_rows=F.sum,
    on_columns=lambda acc, x: coalesce_zero(acc) + coalesce_zero(x),
    on_values=lambda acc, x: acc + x,
)
_LAST = _Fold(
    over_rows=lambda value: last(value, ignorenulls=True),
    on_columns=lambda acc, x: coalesce(x, acc),
    on_values=lambda acc, x: acc if x is None else x,
)


def get_max_value(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no values."""
    return df.agg(coalesce_zero(F.max(column))).first()[0]


def get_date_range(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum dates as literals, or nulls if it has no values."""
    bounds = df.agg(unix_date(F.min(column)), unix_date(F.max(column))).first()
    min_date, max_date = (date_from_unix_date(lit(days).cast("int")) for days in bounds)
    return min_date, max_date


def with_row_number(df: DataFrame, output_column: str, order_by: Ordering) -> DataFrame:
    """Add a global, consecutive row number starting at 1."""
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    slice_stats = sorted(
        indexed_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1]["_slice"] + 1 if slice_stats else 1)
    next_row_number = 1
    for slice_id, min_id, n_rows in slice_stats:
        offsets[slice_id] = next_row_number - min_id
        next_row_number += n_rows
    slice_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return indexed_df.withColumn(output_column, col("_place") + slice_offset).drop(
        "_slice", "_place"
    )


def with_rank(df: DataFrame, output_column: str, order_by: Sequence[str]) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier, with nulls last."""
    keyed_df = df.withColumn("_sort_key", struct(*order_by))
    sort_columns = [col(f"_sort_key.{column}") for column in order_by]
    nulls_last_order = [
        expr for column in sort_columns for expr in (column.isNull(), column)
    ]
    counts_df = with_preceding_sums(
        keyed_df.groupBy("_sort_key").count(),
        {output_column: col("count")},
        nulls_last_order,
    )
    ranks_df = counts_df.select(
        "_sort_key", (col(output_column) + 1).alias(output_column)
    )
    return lookup_join(keyed_df, ranks_df, "_sort_key").drop("_sort_key")


def lower_median(
    df: DataFrame, value_column: str, key: str, output_column: str
) -> DataFrame:
    """Compute the exact lower median per key: the value at position ceil(n/2) in sorted order."""
    counts_df = with_preceding_sums(
        df.groupBy(key, value_column).count(),
        {"n_below": col("count")},
        [value_column],
        [key],
    )
    group_sizes_df = counts_df.groupBy(key).agg(F.sum("count").alias("n"))
    is_median = "2 * n_below < n AND n <= 2 * (n_below + count)"
    return (
        lookup_join(counts_df, group_sizes_df, key)
        .filter(is_median)
        .select(key, col(value_column).alias(output_column))
    )


def with_preceding_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Ordering,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add each named value's sum over the partition's preceding rows, or 0 for the first row."""
    return _fold_preceding_rows(df, values, _SUM, order_by, partition_by)


def with_previous_non_null(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Ordering,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add, for each named expression, its last non-null value in the partition's preceding rows."""
    return _fold_preceding_rows(df, values, _LAST, order_by, partition_by)


def _fold_preceding_rows(
    df: DataFrame,
    values: Mapping[str, Column],
    fold: _Fold,
    order_by: Ordering,
    partition_keys: Sequence[str],
) -> DataFrame:
    slice_window = Window.partitionBy("_slice", *partition_keys).orderBy(*order_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs = [
        fold.over_rows(value).over(preceding_window).alias(name)
        for name, value in values.items()
    ]
    if _EXCHANGE_PATTERN.search(df._jdf.queryExecution().executedPlan().toString()):
        df = materialize(df)
    n_rows, conf = df.count(), df.sparkSession.conf
    if n_rows <= _SMALL_INPUT_ROWS and conf.get(_COALESCE_PARTITIONS_CONF) == "true":
        single_slice_df = (
            df.coalesce(1)
            .withColumn("_slice", spark_partition_id())
            .select("*", *local_aggs)
        )
        final_columns = {name: fold.on_columns(lit(None), col(name)) for name in values}
        return materialize(single_slice_df.withColumns(final_columns).drop("_slice"))

    n_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    is_last_in_window = lead("_slice").over(slice_window).isNull().alias("_ends_piece")
    sliced_df = _with_slice_id(df, [*partition_keys, *order_by], n_rows, n_slices)
    folded_df = materialize(sliced_df.select("*", *local_aggs, is_last_in_window))
    # Only the last window partition of a slice can continue into the next slice.
    partition_key = struct(*partition_keys) if partition_keys else lit(0)
    inclusive_aggs = [
        fold.on_columns(col(name), value).alias(name) for name, value in values.items()
    ]
    slice_ends_df = (
        folded_df.filter("_ends_piece")
        .groupBy("_slice")
        .agg(
            F.max(
                struct(
                    partition_key.alias("_key"), struct(*inclusive_aggs).alias("_carry")
                )
            ).alias("last")
        )
        .select(col("_slice").alias("_into"), "last.*")
    )
    carries_df = df.sparkSession.createDataFrame(
        _compute_slice_carries(slice_ends_df.toArrow(), fold)
    )
    join_condition = (col("_slice") == col("_into")) & (partition_key == col("_key"))
    return folded_df.join(broadcast(carries_df), join_condition, "left").select(
        *df.columns,
        *(
            fold.on_columns(col(f"_carry.{name}"), col(name)).alias(name)
            for name in values
        ),
    )


def _with_slice_id(
    df: DataFrame, order_by: Ordering, n_rows: int, n_slices: int
) -> DataFrame:
    """Add a ``_slice`` id that increases with the sort order, by binary search over sampled bounds.

    Range partitioning would do the same, but a window would then shuffle the rows a second time.
    """
    sample_fraction = min(1.0, n_slices * _SAMPLED_ROWS_PER_SLICE / max(n_rows, 1))
    sort_columns = (
        col(column) if isinstance(column, str) else column for column in order_by
    )
    sort_key = struct(
        *(column.alias(f"by_{i}") for i, column in enumerate(sort_columns))
    )
    sorted_sample = sort_array(collect_list(sort_key))
    bounds = F.filter(
        sorted_sample, lambda _, index: index % _SAMPLED_ROWS_PER_SLICE == 0
    )
    bounds = df.sample(sample_fraction, seed=0).agg(bounds).scalar()
    sliced_df = df.withColumns({"_slice_key": sort_key, "_slice": lit(0)})
    for power in reversed(range(n_slices.bit_length())):
        candidate_slice = col("_slice") + 2**power
        reaches_bound = col("_slice_key") >= get(bounds, candidate_slice)
        sliced_df = sliced_df.withColumn(
            "_slice", when(reaches_bound, candidate_slice).otherwise(col("_slice"))
        )
    return sliced_df.drop("_slice_key")


def _compute_slice_carries(slice_ends: pa.Table, fold: _Fold) -> pa.Table:
    """Return the partition key and running aggregate carried into each slice after the first."""
    carries: list[dict[str, Any]] = []
    with localcontext(prec=_DECIMAL_DIGITS):
        for current_end, next_end in pairwise(slice_ends.sort_by("_into").to_pylist()):
            carry = current_end["_carry"]
            if carries and carries[-1]["_key"] == current_end["_key"]:
                previous_carry = carries[-1]["_carry"]
                carry = {
                    name: fold.on_values(previous_carry[name], carry[name])
                    for name in carry
                }
            carries.append(
                {
                    "_into": next_end["_into"],
                    "_key": current_end["_key"],
                    "_carry": carry,
                }
            )
    return pa.Table.from_pylist(carries, schema=slice_ends.schema)
