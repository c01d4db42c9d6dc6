"""Tests for fuzzy matching, connected components and frequent itemsets against brute force."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.shops import bag, read_stored_rows
from tillbook.operators.baskets import find_frequent_itemsets
from tillbook.operators.components import connected_components
from tillbook.operators.spelling import find_nearest_spellings
from tillbook.plans.queue_checks import unknown_variant_suggestions


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def find_closest_match(query: str, candidates) -> tuple | None:
    distances = sorted(
        (edit_distance(query.lower(), text.lower()), text) for text in candidates
    )
    (min_distance, best_match), (second_distance, _) = distances[:2]
    return (
        (best_match, min_distance, second_distance == min_distance)
        if min_distance <= 2
        else None
    )


@pytest.mark.parametrize(
    ("prefix", "crowd"), [("", 1000), ("", 2), ("one-long-shared-prefix-", 8)]
)
def test_nearest_spellings_match_brute_force(spark, prefix, crowd):
    rng = Random(len(prefix) + crowd)
    candidates = {
        prefix + "".join(rng.choices("abB😀", k=rng.randrange(14))) for _ in range(120)
    }
    queries = set()
    for text in sorted(candidates) * 2:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "A", "é"])
                + text[pos + rng.randrange(2) :]
            )
        queries.add(text)

    dfs = (
        spark.createDataFrame(sorted(texts), "string")
        for texts in (queries, candidates)
    )
    expected = [
        (text, *match)
        for text in queries
        if (match := find_closest_match(text, candidates))
    ]
    assert bag(find_nearest_spellings(*dfs, crowd)) == bag(expected)


def test_suggests_nearest_known_code_for_unknown_variants(spark, awkward_dir):
    known_codes = {
        row["variant_id"] for row in read_stored_rows(awkward_dir, "product_variants")
    }
    line_counts_by_code = Counter(
        row["variant_id"].strip()
        for row in read_stored_rows(awkward_dir, "order_entry")
        if row["status"] == "paid" and not row["processed"]
    )
    expected = [
        (code, n_lines, *(find_closest_match(code, known_codes) or (None, None))[:2])
        for code, n_lines in line_counts_by_code.items()
        if code not in known_codes
    ]
    assert bag(unknown_variant_suggestions(spark, awkward_dir)) == bag(expected)


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_handle_long_chains(spark, edges_per_task):
    chain = range(300)
    star = range(300, 450)
    triangle = range(450, 453)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 300) for node in star),
        *combinations(triangle, 2),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[::7], (999, 999)], "a long, b long"
    )

    nodes_by_component: dict[int, list[int]] = {}
    for node, component in sorted(
        connected_components(edges_df, edges_per_task).collect()
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(chain),
        list(star),
        list(triangle),
    ]


@pytest.mark.parametrize("chunk_products", [4, 500])
@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (4, 3), (8, 4)])
def test_frequent_itemsets_do_not_truncate_large_baskets(
    spark, min_baskets, max_size, chunk_products
):
    rng = Random(min_baskets)
    baskets = [rng.choices(range(9), k=rng.randint(1, 5)) for _ in range(150)]
    baskets += [rng.sample(range(24), 20) for _ in range(6)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, max_size + 1)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (
            itemset,
            n,
            n / len(baskets) / math.prod(counts[(p,)] / len(baskets) for p in itemset),
        )
        for itemset, n in counts.items()
        if n >= min_baskets and len(itemset) > 1
    ]
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket long, product long")
    assert bag(
        find_frequent_itemsets(basket_items_df, min_baskets, max_size, chunk_products)
    ) == bag(expected)
