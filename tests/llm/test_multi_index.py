"""Test the inverted multi-index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from tillbook.llm.multi_index import build_multi_index, pairs_by_sum
from tillbook.llm.queries import nearest_embeddings


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def inner_product(a, b) -> float:
    total = 0.0
    for x, y in zip(a, b):
        total += x * y
    return total


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = (item for item in vectors.items() if item[0] != query_id)
        nearest = sorted(
            (-inner_product(vectors[query_id], v), vec_id) for vec_id, v in candidates
        )
        for rank, (negated_score, vec_id) in enumerate(nearest[:k], start=1):
            results.append((query_id, rank, vec_id, -negated_score))
    return results


def recall(actual, expected) -> float:
    actual, expected = (
        {(query, *rest) for query, _, *rest in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_pairs_by_sum_yields_all_pairs_in_ascending_order():
    first = np.array([3.0, -1, 3, 0])
    second = np.array([2.0, 2, -5])
    cells = list(pairs_by_sum(first, second))
    sums = np.add.outer(first, second).ravel()
    assert sorted(cells) == list(range(12)) and sums[cells].tolist() == sorted(sums)


def test_exhaustive_sharded_search_is_exact_with_ties_and_edge_cases(scattered):
    rng = np.random.default_rng(0)
    vectors = {
        n: (rng.normal(size=7) * rng.uniform(0.2, 3)).tolist() for n in range(200)
    }
    vectors |= {n: vectors[0] for n in range(200, 300)} | {-20: [1.0, -2.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 7,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*vectors.items(), *zip(range(400, 600, 20), invalid_vectors)]
    rows += [(None, [9.0] * 7), (5, vectors[5])]
    embeddings_df = table(scattered, rows)
    index = build_multi_index(embeddings_df, entries_per_shard=40, queries_per_task=5)
    neighbours = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), k=20, depth=len(rows)
    )
    assert sorted(neighbours.collect()) == brute_force_top_k(
        vectors, range(-20, 300, 20), 20
    )


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    vectors = dict(enumerate((points + 0.2 * rng.normal(size=points.shape)).tolist()))
    embeddings_df = table(spark, list(vectors.items()))
    index = build_multi_index(embeddings_df, sample_size=3000, entries_per_shard=500)
    depth = index.depth_for_recall(embeddings_df.filter("vec_id % 60 = 1"), k=10)
    neighbours = index.search(
        embeddings_df.filter("vec_id % 60 = 0"), k=10, depth=depth
    ).collect()
    assert depth < len(vectors) / 4
    assert recall(neighbours, brute_force_top_k(vectors, range(0, 6000, 60), 10)) >= 0.9


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_with_fewer_than_k_vectors(spark, n_rows):
    vectors = {n: [n - 0.5] for n in range(n_rows)}
    embeddings_df = table(spark, list(vectors.items()))
    neighbours = build_multi_index(embeddings_df).search(embeddings_df, k=20)
    assert sorted(neighbours.collect()) == brute_force_top_k(vectors, vectors, 20)


def test_job_achieves_90_percent_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    columns = pq.read_table(data_dir / "embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    expected = brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    neighbours = nearest_embeddings(spark, str(data_dir))
    assert [data_type for _, data_type in neighbours.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = neighbours.collect()
    assert len(neighbours) == len(expected) and recall(neighbours, expected) >= 0.9
