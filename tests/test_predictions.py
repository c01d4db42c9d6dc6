"""Tests for model quality on the holdout months and for data leakage from those months."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from tests.shops import bag, query_duckdb, read_stored_rows
from tillbook.plans import predictions
from tillbook.plans.common_sql import SALES

CUTOFF = predictions.HOLDOUT_START
SALES_TABLES = ("shop_orders", "order_items", "product_variants", "products")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def area_under_curve(scores, labels) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_forecast_beats_recent_average_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast_df = predictions.forecast_demand(spark, data_dir)
    expected_sql = f"""
        WITH {SALES}
        SELECT product_id, target,
               sum(if(month BETWEEN '2025-07-01' AND '2025-09-01', quantity, 0)) / 3 AS baseline,
               sum(if(month = target, quantity, 0)) AS actual
        FROM sold, (SELECT make_date(2025, range, 1) AS target FROM range(10, 13))
        GROUP BY ALL HAVING min(order_date) < '{CUTOFF}'
    """
    assert bag(forecast_df.drop("forecast_units")) == bag(
        query_duckdb(expected_sql, data_dir)
    )
    pdf = forecast_df.toPandas()
    errors = (
        pdf[["forecast_units", "baseline_units"]]
        .sub(pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert pdf.forecast_units.between(0, math.inf, inclusive="left").all()
    assert errors.forecast_units <= 0.95 * errors.baseline_units


@pytest.mark.parametrize(
    ("job", "outcome", "least_area"),
    [
        (predictions.predict_repeat_purchase, "bought_again", 0.78),
        (predictions.predict_no_show, "no_show", 0.65),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, data_dir, job, outcome, least_area
):
    pdf = job(spark, data_dir).toPandas()
    assert pdf.probability.between(0, 1).all() and pdf.iloc[:, 0].is_unique
    assert area_under_curve(pdf.probability, pdf[outcome]) >= least_area


EXPECTED_FACTS_SQL = {
    predictions.predict_repeat_purchase: f"""
        SELECT customer_id, count(*) FILTER (order_date < '{CUTOFF}') AS n_before,
               bool_or(order_date BETWEEN '{CUTOFF}' AND '2025-12-31')
        FROM shop_orders WHERE status <> 'pending' GROUP BY customer_id HAVING n_before > 0
    """,
    predictions.predict_no_show: """
        SELECT order_id, status = 'paid' FROM shop_orders
        WHERE status <> 'pending' AND order_date BETWEEN '2025-07-01' AND '2025-10-31'
    """,
    predictions.segment_customers: f"""
        WITH {SALES}
        SELECT customer_id, (SELECT max(order_date) FROM sold) - max(order_date),
               count(DISTINCT order_key), sum(revenue)
        FROM sold GROUP BY customer_id
    """,
}


@pytest.mark.parametrize("job", EXPECTED_FACTS_SQL, ids=lambda job: job.__name__)
def test_non_prediction_columns_match_reference_sql(spark, sample_dir, job):
    facts_df = job(spark, sample_dir).drop("probability", "segment")
    assert bag(facts_df) == bag(query_duckdb(EXPECTED_FACTS_SQL[job], sample_dir))


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    pdf = predictions.segment_customers(spark, data_dir).toPandas()
    features = np.log1p(pdf[["recency_days", "n_orders", "revenue"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert squared_distances[pdf.index, pdf.segment].sum() <= 0.35 * features.size


@pytest.mark.parametrize("quantities", [[1], [3, 3, 3], [1, 9, 9]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, shop, quantities
):
    data_dir = shop(
        shop_orders=[
            {"customer_id": n, "status": "paid"} for n in range(len(quantities))
        ],
        order_items=[
            {"order_id": n, "quantity": units} for n, units in enumerate(quantities, 1)
        ],
    )
    segments = [
        row.segment for row in predictions.segment_customers(spark, data_dir).collect()
    ]
    assert (len(segments), len(set(segments))) == (
        len(quantities),
        len(set(quantities)),
    )


def test_segments_are_independent_of_partitioning(spark, scattered, sample_dir):
    default_df, repartitioned_df = (
        predictions.segment_customers(s, sample_dir) for s in (spark, scattered)
    )
    assert bag(default_df) == bag(repartitioned_df)


def test_recommendations_are_limited_to_remaining_unpurchased_products(spark, shop):
    baskets = {1: range(1, 9), 2: range(1, 7), 3: [8]}
    data_dir = shop(
        products=[{"category_id": i % 2} for i in range(9)],
        product_variants=[{"product_id": product_id} for product_id in range(1, 10)],
        shop_orders=[
            {"customer_id": customer, "status": "paid"} for customer in baskets
        ],
        order_items=[
            {"order_id": c, "variant_id": v} for c in baskets for v in baskets[c]
        ],
    )
    rows = predictions.recommend_products(
        spark, data_dir, cutoff=date(2030, 1, 1)
    ).collect()

    assert Counter(row.customer_id for row in rows) == {2: 2, 3: 5}
    assert all(
        row.product_id in set(baskets[1]) - set(baskets[row.customer_id])
        for row in rows
    )


def test_recommendations_exclude_purchases_and_beat_popularity_baseline(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(dict)
    sales_sql = f"WITH {SALES} SELECT customer_id, product_id, order_date FROM sold"
    for customer, product, order_date in (
        row.values() for row in query_duckdb(sales_sql, data_dir)
    ):
        (train_purchases if order_date < CUTOFF else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, rank, product in predictions.recommend_products(
        spark, data_dir
    ).collect():
        recommendations[customer][rank] = product

    assert recommendations.keys() == train_purchases.keys()
    hits_over_baseline = 0
    for customer, products_by_rank in recommendations.items():
        products = set(products_by_rank.values())
        assert sorted(products_by_rank) == [1, 2, 3, 4, 5]
        assert len((products - train_purchases[customer]) & buyer_counts.keys()) == 5
        baseline = set(
            islice(
                (p for p in popular_products if p not in train_purchases[customer]), 5
            )
        )
        hits_over_baseline += bool(products & holdout_purchases[customer]) - bool(
            baseline & holdout_purchases[customer]
        )
    assert hits_over_baseline > 0


@pytest.mark.parametrize(
    ("job", "cutoff", "later_status", "hindsight"),
    [
        (predictions.forecast_demand, CUTOFF, "pending", "actual_units"),
        (predictions.predict_repeat_purchase, CUTOFF, "pending", "bought_again"),
        (predictions.predict_no_show, date(2025, 7, 1), "paid", "no_show"),
        (predictions.recommend_products, CUTOFF, "pending", ""),
    ],
)
def test_no_data_leakage_from_holdout_period(
    spark, sample_dir, shop, job, cutoff, later_status, hindsight
):
    tables = {name: read_stored_rows(sample_dir, name) for name in SALES_TABLES}
    for order in tables["shop_orders"]:
        if order["order_date"] >= cutoff and order["status"] != "pending":
            order["status"] = later_status
    original_df, altered_df = (
        job(spark, input_dir).drop(hindsight)
        for input_dir in (sample_dir, shop(**tables))
    )
    assert bag(original_df) == bag(altered_df)
