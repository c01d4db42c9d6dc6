"""Approximate queries that use mergeable sketches to trade a known error for a smaller shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
    transform,
    trunc,
    year,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.functions.text import strip
from tillbook.operators.bloom import build_bloom_filter, with_membership
from tillbook.operators.intake import distinct_requests
from tillbook.operators.ordering import get_date_range
from tillbook.operators.sales import compute_order_totals, get_orders_by_status
from tillbook.operators.staging import REFERENCE_COLUMN
from tillbook.runtime import materialize, new_run_dir
from tillbook.schema import PICKED_UP
from tillbook.sources.store import open_tables

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct buyers.

    Orders are scanned once to build one HyperLogLog sketch per day; the longer windows are computed
    by merging those sketches. Days without orders are included.
    """
    daily_sketches = materialize(
        get_orders_by_status(open_tables(spark, data_dir))
        .groupBy("order_date")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"),
        )
    )
    start_date, end_date = get_date_range(daily_sketches, "order_date")

    def merge_sketches_by_day(target_days: Column, output_col: str) -> DataFrame:
        exploded = daily_sketches.select(explode(target_days).alias("day"), "buyers")
        return exploded.groupBy("day").agg(hll_union_agg("buyers").alias(output_col))

    trailing_sketches = merge_sketches_by_day(
        sequence("order_date", date_add("order_date", 29)), "trailing"
    )
    # Copy each sketch to every later January 1 so the cumulative window can be partitioned by year.
    year_starts = sequence(
        trunc("order_date", "year"), end_date, expr("INTERVAL 1 YEAR")
    )
    increments = merge_sketches_by_day(
        transform(year_starts, lambda day: greatest(day, "order_date")), "gained"
    )
    year_to_date = Window.partitionBy(year("day")).orderBy("day")
    sketches = {
        "buyers_day": col("buyers"),
        "buyers_30_days": col("trailing"),
        "buyers_ever": hll_union_agg("gained").over(year_to_date),
    }
    return (
        spark.range(1)
        .select(explode(sequence(start_date, end_date)).alias("day"))
        .join(daily_sketches.withColumnRenamed("order_date", "day"), "day", "left")
        .join(trailing_sketches, "day", "left")
        .join(increments, "day", "left")
        .select(
            "day",
            coalesce_zero("n").alias("n_orders"),
            *(
                coalesce_zero(hll_sketch_estimate(s)).alias(name)
                for name, s in sketches.items()
            ),
        )
    )


def approx_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value percentiles for picked-up orders.

    ``p50``, ``p90`` and ``p99`` are actual order values, not interpolated. Orders without items are
    excluded.
    """
    tables = open_tables(spark, data_dir)
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_orders_by_status(tables, [PICKED_UP])
        .join(compute_order_totals(tables), "order_key")
        .groupBy("month")
        .agg(
            count("*").alias("n_orders"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, top: int = 50
) -> DataFrame:
    """Return the ``top`` variant codes by units over all staging lines, including unknown codes.

    Partial aggregation already reduces each task's output to one row per code. Summing those rows
    costs no more than merging sketches would, so the totals are exact.
    """
    return (
        open_tables(spark, data_dir)["order_entry"]
        .groupBy(strip("variant_id").alias("code"))
        .agg(F.sum("quantity").alias("units"))
        .orderBy(desc("units"), "code")
        .limit(top)
    )


def approx_known_payments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flag intake requests whose payment reference probably belongs to an existing order.

    Writes a Bloom filter of the stored references, not the references themselves, to ``output_dir``
    and checks requests against that filter alone. There are no false negatives.
    """
    tables = open_tables(spark, data_dir)
    bloom = build_bloom_filter(tables["shop_orders"], col(REFERENCE_COLUMN))
    output_path = output_dir or new_run_dir(spark, "known-payments")
    bloom.write.parquet(output_path)

    requests = distinct_requests(
        tables["intake_requests"].select("request_id", REFERENCE_COLUMN)
    )
    stored_bloom = spark.read.schema(bloom.schema).parquet(output_path)
    return with_membership(
        requests, "maybe_known", strip(REFERENCE_COLUMN), stored_bloom
    ).drop(REFERENCE_COLUMN)
