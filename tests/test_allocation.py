"""Tests for parallel stock allocation against a sequential reference implementation."""

from __future__ import annotations

from random import Random

import pytest

from tillbook.operators import allocation
from tillbook.operators.allocation import orders_short_of_stock


def allocate_sequentially(
    orders: dict[str, dict[int, int]], stock: dict[int, int]
) -> list[str]:
    remaining_stock, rejected_orders = dict(stock), []
    for order_id, requested in sorted(orders.items()):
        updated_stock = {
            variant: remaining_stock[variant] - units
            for variant, units in requested.items()
        }
        if min(updated_stock.values()) < 0:
            rejected_orders.append(order_id)
        else:
            remaining_stock.update(updated_stock)
    return rejected_orders


def run_allocation(spark, orders, stock, slice_claims: int) -> list[str]:
    rows = [
        (o, v, units, stock[v])
        for o, requested in orders.items()
        for v, units in requested.items()
    ]
    claims_df = spark.createDataFrame(
        rows, "order string, variant long, units long, stock int"
    )
    return sorted(
        row.order for row in orders_short_of_stock(claims_df, slice_claims).collect()
    )


@pytest.mark.parametrize("slice_claims", [1, 100])
def test_rejected_order_does_not_consume_stock(spark, slice_claims):
    orders = {"": {1: 4}, "b": {1: 3, 2: 1}, "c": {1: 1}, "d": {2: 1}, "e": {1: 1}}
    assert run_allocation(spark, orders, {1: 5, 2: 1}, slice_claims) == ["b", "e"]


@pytest.mark.parametrize(
    ("seed", "slice_claims"), [(1, 40), (2, 75), (3, 150), (4, 10_000)]
)
def test_random_orders_with_skewed_variant_match_sequential_allocation(
    spark, seed, slice_claims
):
    rng = Random(seed)
    stock = {0: 90} | {
        variant: rng.choice([0, 2, 9, 30, 999]) for variant in range(1, 25)
    }
    orders = {
        f"{rng.choice('aZé😀')}{number}": {
            rng.choice([0, rng.randrange(25), rng.randrange(25)]): rng.choice(
                [1, 1, 2, 8]
            )
            for _ in range(rng.randint(1, 4))
        }
        for number in range(250)
    }
    assert run_allocation(spark, orders, stock, slice_claims) == allocate_sequentially(
        orders, stock
    )


def test_resolves_order_dependency_chain(spark):
    orders = {f"{number:03}": {number: 1, number + 1: 1} for number in range(45)}
    stock = dict.fromkeys(range(46), 1)
    assert run_allocation(spark, orders, stock, 25) == sorted(orders)[1::2]


def test_evaluated_claims_scale_linearly_with_chain_length(spark, monkeypatch):
    original_judge = allocation._judge
    claim_counts = []

    def judge_spy(claims):
        claim_counts[-1] += claims.count()
        return original_judge(claims)

    monkeypatch.setattr(allocation, "_judge", judge_spy)
    for n_orders in (40, 80):
        claim_counts.append(0)
        orders = {
            f"{number:03}": {number: 1, number + 1: 1} for number in range(n_orders)
        }
        stock = dict.fromkeys(range(n_orders + 1), 1)
        assert run_allocation(spark, orders, stock, 20) == sorted(orders)[1::2]
    assert claim_counts[1] < 2.3 * claim_counts[0]


@pytest.mark.parametrize("n_links", [30, 31])
def test_large_order_at_end_of_dependency_chain(spark, n_links):
    orders = {f"{number:03}": {number: 1, number + 1: 1} for number in range(n_links)}
    orders |= {"huge": dict.fromkeys(range(n_links, 90), 1)}
    orders |= {f"later{variant}": {variant: 1} for variant in range(40, 90)}
    stock = dict.fromkeys(range(90), 1)
    assert run_allocation(spark, orders, stock, 40) == allocate_sequentially(
        orders, stock
    )


@pytest.mark.parametrize("sold_out", [0, 59, None])
def test_order_spanning_slices_is_allocated_atomically(spark, sold_out):
    stock = {variant: int(variant != sold_out) for variant in range(60)}
    orders = {"huge": dict.fromkeys(stock, 1)} | {
        f"later{v}": {v: 1} for v in range(50, 60)
    }
    assert run_allocation(spark, orders, stock, 18) == allocate_sequentially(
        orders, stock
    )


def test_many_independent_shops_match_sequential_allocation(spark):
    """Independent shops share one queue, so one run covers hundreds of stock contention cases."""
    rng = Random(9)
    stock = {variant: rng.randrange(7) for variant in range(1500)}
    orders = {
        f"{rng.random():.9f}": {
            first_variant + rng.randrange(3): rng.randint(1, 3)
            for _ in range(rng.randint(1, 3))
        }
        for first_variant in list(range(0, 1500, 3)) * 8
    }
    assert run_allocation(spark, orders, stock, 200) == allocate_sequentially(
        orders, stock
    )
