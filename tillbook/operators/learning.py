"""Fit and apply Spark ML models, with fallbacks for insufficient training data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.runtime import materialize

_SEED = 7
_POINTS_PER_TASK = 200_000


def _as_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def with_probability(
    df: DataFrame, training_df: DataFrame, features: Sequence[Column], label_column: str
) -> DataFrame:
    """Add the ``probability`` of a boolean label, using logistic regression on ``training_df``.

    Unless the training data has both classes, every row gets the Laplace-smoothed positive rate.
    """
    label = col(label_column).cast("double").alias("label")
    examples_df = materialize(
        training_df.select(_as_vector(features).alias("features"), label)
    )
    n_examples, n_positive = examples_df.agg(
        count("*"), coalesce_zero(F.sum("label"))
    ).first()
    if n_positive in (0, n_examples):
        return df.withColumn("probability", lit((n_positive + 1) / (n_examples + 2)))
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(examples_df)
    # Score with a column expression to use codegen and avoid sending the model summary to tasks.
    terms = (
        x.cast("double") * float(weight)
        for x, weight in zip(features, model.coefficients)
    )
    return df.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def with_segment(
    df: DataFrame, key: str, features: Sequence[Column], n_segments: int
) -> DataFrame:
    """Add each row's zero-based ``segment``, using k-means on the standardised features.

    K-means samples its initial centres per partition, so rows are repartitioned and sorted by their
    unique ``key``. This makes the segments independent of input order and Spark cluster size.
    """
    df = materialize(df)
    n_rows, *feature_stats = df.agg(
        count("*"), *(struct(avg(x), stddev_pop(x)) for x in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return df.withColumn("segment", lit(0))
    standardised = [
        coalesce_zero(try_divide(x - mean, lit(stddev)))
        for x, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = df.withColumn("features", _as_vector(standardised))
    kmeans = KMeans(
        k=n_segments, seed=_SEED, maxIter=40, tol=1e-2, predictionCol="segment"
    )
    n_partitions = math.ceil(n_rows / _POINTS_PER_TASK)
    partitioned_df = materialize(
        features_df.repartition(n_partitions, key).sortWithinPartitions(key)
    )
    return kmeans.fit(partitioned_df).transform(partitioned_df).drop("features")
