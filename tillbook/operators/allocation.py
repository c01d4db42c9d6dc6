"""First come, first served stock allocation, all or nothing per order.

Whether an order can be filled depends on which earlier orders were accepted, which in turn depends
on their other variants. With 5 in stock and orders for 4, 3 and 1, the first and third are
accepted, so neither a running sum nor a per-variant scan is enough. The algorithm is iterative:

1. Range-partition the claims, in priority order, into slices of bounded size. A hot variant or a
   very large order simply spans many slices.
2. Evaluate all slices in parallel. A slice's opening stock is unknown but bounded: earlier slices
   consume nothing at best and everything they claim at worst. An order is accepted if it fits the
   lower bound, rejected if it exceeds the upper bound, and otherwise stays open.
3. Deduct accepted claims from the stock, and drop claims on variants whose stock now covers all
   demand. What remains is a smaller instance of the same problem for the next pass.

A pass usually resolves a large share of the remaining claims, as in Blelloch, Fineman and Shun,
"Greedy sequential maximal independent set and matching are parallel on average", 2012. On a long
chain of dependent orders, it resolves little more than the first slice, whose opening stock is
known exactly. When convergence is that slow, a sequential fallback processes the remaining slices
in order and carries the stock forward. It reads each claim once, so its cost is linear in the
number of claims.
"""

from __future__ import annotations

import math
import sys
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, spark_partition_id

from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_preceding_sums
from tillbook.runtime import materialize, new_scratch_path, spool
from tillbook.sources.files import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLAIMS_PER_SLICE = 200_000

# Ordered so that the verdict for an order spanning slices is the minimum of its partial verdicts.
_REJECTED, _OPEN, _ACCEPTED = range(3)
# Fixed overhead of a parallel pass: even a small one costs about this many sequential steps.
_STEPS_PER_PASS = 3


def orders_short_of_stock(
    claims: DataFrame, slice_claims: int = CLAIMS_PER_SLICE
) -> DataFrame:
    """Return the ``order`` values rejected for insufficient stock, allocating in ascending order.

    ``claims`` has one row per ``order`` and ``variant``, with the requested ``units`` (above 0) and
    the variant's opening ``stock``. Each task holds about ``slice_claims`` claims at a time; this
    setting does not affect the result.
    """
    n_cores = claims.sparkSession.sparkContext.defaultParallelism
    verdict_dfs, n_prev_claims = [], math.inf
    claims = materialize(claims)
    while (n_claims := claims.count()) > slice_claims:
        if (
            n_prev_claims - n_claims
            < _STEPS_PER_PASS * slice_claims + n_claims / n_cores
        ):
            verdict_dfs.append(_allocate_sequentially(claims, slice_claims))
            break
        verdicts = spool(
            _allocate_in_slices(claims, math.ceil(n_claims / slice_claims))
        )
        verdict_dfs.append(verdicts)
        claims = spool(_get_unresolved_claims(lookup_join(claims, verdicts, "order")))
        n_prev_claims = n_claims
    else:
        verdict_dfs.append(_judge(claims.withColumn("slice", lit(0))))
    return union_all(verdict_dfs).filter(col("verdict") == _REJECTED).select("order")


def _allocate_sequentially(claims: DataFrame, slice_claims: int) -> DataFrame:
    """Compute all verdicts sequentially, in *steps* that each contain whole orders.

    An order larger than a slice gets its own step. Each step reads only its own claims partition
    and writes each variant's remaining stock to the partition of the next step that requests it.
    """
    spark = claims.sparkSession
    scratch_dir = new_scratch_path(claims.sparkSession, "sweep")
    order_sizes = with_preceding_sums(
        claims.groupBy("order").count(), {"n": col("count")}, ["order"]
    )
    step = f"2 * (n DIV {slice_claims}) + int(count > {slice_claims}) AS step"
    claims_with_step = spool(
        lookup_join(claims, order_sizes.selectExpr("order", step), "order")
    )
    next_step = lead("step").over(Window.partitionBy("variant").orderBy("step"))
    variant_steps = (
        claims_with_step.select("variant", "step")
        .distinct()
        .withColumn("next_step", next_step)
    )
    scheduled = lookup_join(claims_with_step, variant_steps, ["variant", "step"])
    scheduled.hint("rebalance", "step").write.partitionBy("step").parquet(
        f"{scratch_dir}/claims"
    )

    for (step,) in sorted(claims_with_step.select("step").distinct().collect()):
        batch = spark.read.schema(scheduled.drop("step").schema).parquet(
            f"{scratch_dir}/claims/step={step}"
        )
        if Folder(spark, scratch_dir).has(stock_partition := f"stock/next_step={step}"):
            schema = batch.selectExpr("variant", "bigint(stock) AS left").schema
            remaining_stock = spark.read.schema(schema).parquet(
                f"{scratch_dir}/{stock_partition}"
            )
            batch = batch.join(remaining_stock, "variant", "left").withColumn(
                "stock", coalesce("left", "stock")
            )
        if step % 2:
            verdict = expr(
                f"if(every(units <= stock), {_ACCEPTED}, {_REJECTED}) AS verdict"
            )
            verdicts = batch.groupBy("order").agg(verdict)
        else:
            verdicts = _judge(batch.withColumn("slice", lit(0)))
        verdicts.write.parquet(f"{scratch_dir}/verdicts/{step}")
        saved_verdicts = spark.read.schema(verdicts.schema).parquet(
            f"{scratch_dir}/verdicts/{step}"
        )
        (
            lookup_join(batch.filter("next_step IS NOT NULL"), saved_verdicts, "order")
            .groupBy("variant", "next_step")
            .agg(expr(f"max(stock) - sum(if(verdict = {_ACCEPTED}, units, 0)) AS left"))
            .write.partitionBy("next_step")
            .parquet(f"{scratch_dir}/stock", mode="append")
        )
    return spark.read.schema(verdicts.schema).parquet(f"{scratch_dir}/verdicts/*")


def _allocate_in_slices(claims: DataFrame, n_slices: int) -> DataFrame:
    sliced = materialize(
        claims.repartitionByRange(n_slices, "order", "variant").withColumn(
            "slice", spark_partition_id()
        )
    )
    # A claim exceeding the total stock is always rejected, so it never reduces later slices' stock.
    claimed = expr("sum(if(units <= stock, units, 0)) AS claimed")
    cumulative_window = Window.partitionBy("variant").orderBy("slice")
    prior_demand = (
        sliced.groupBy("variant", "stock", "slice")
        .agg(claimed)
        .withColumn("units", F.sum("claimed").over(cumulative_window) - col("claimed"))
        .filter("units > 0")
        .drop("claimed")
    )
    partial_verdicts = _judge(union_all([sliced, prior_demand], fill_missing=True))
    return partial_verdicts.groupBy("order").agg(F.min("verdict").alias("verdict"))


def _get_unresolved_claims(claims_with_verdicts: DataFrame) -> DataFrame:
    """Return the claims of open orders on variants that are still overbooked, with updated stock.

    Deducting an accepted claim out of order cannot affect earlier claims: it was only accepted
    because the variant has enough stock for all of them.
    """
    overbooked = (
        claims_with_verdicts.groupBy("variant")
        .agg(
            expr(f"max(stock) - sum(if(verdict = {_ACCEPTED}, units, 0)) AS stock"),
            expr(f"sum(if(verdict = {_OPEN}, units, 0)) AS wanted"),
        )
        .select(
            "variant", "stock", (col("wanted") > col("stock")).alias("is_overbooked")
        )
        .filter("is_overbooked")
    )
    open_claims = claims_with_verdicts.filter(col("verdict") == _OPEN).drop("stock")
    return lookup_join(open_claims, overbooked, "variant").select(
        "order", "variant", "units", "stock"
    )


def _judge(sliced: DataFrame) -> DataFrame:
    schema = sliced.select("order", lit(_OPEN).alias("verdict")).schema.toNullable()
    return sliced.groupBy("slice").applyInArrow(_allocate_slice, schema)


def _allocate_slice(rows: pa.Table) -> pa.Table:
    """Allocate one slice's orders, tracking upper and lower bounds on the remaining stock.

    Rows with a null ``order`` hold the units of a variant claimed by earlier slices.
    """
    max_stock = dict(_zip_columns(rows, "variant", "stock"))
    min_stock = dict(max_stock)
    for variant, units in _zip_columns(
        rows.filter(rows["order"].is_null()), "variant", "units"
    ):
        min_stock[variant] -= units

    claims = rows.filter(rows["order"].is_valid()).sort_by("order")
    orders = pc.run_end_encode(claims["order"].combine_chunks())
    all_claims = _zip_columns(claims, "variant", "units")
    is_first_slice = rows["slice"][0].as_py() == 0
    verdicts = []
    for start, end in pairwise([0, *orders.run_ends.to_numpy().tolist()]):
        order_claims = all_claims[start:end]
        if any(units > max_stock[variant] for variant, units in order_claims):
            verdicts.append(_REJECTED)
            continue
        fits_worst_case = all(
            units <= min_stock[variant] for variant, units in order_claims
        )
        verdicts.append(_ACCEPTED if fits_worst_case else _OPEN)
        # A slice's first order may still be rejected because of its claims in the previous slice.
        is_guaranteed = fits_worst_case and (is_first_slice or start > 0)
        for variant, units in order_claims:
            min_stock[variant] -= units
            if is_guaranteed:
                max_stock[variant] -= units
    return pa.table({"order": orders.values, "verdict": pa.array(verdicts, pa.int32())})


def _zip_columns(rows: pa.Table, first_col: str, second_col: str) -> list[tuple]:
    return list(
        zip(rows[first_col].to_numpy().tolist(), rows[second_col].to_numpy().tolist())
    )
