"""Connected components by randomized contraction.

In each pass, every node is merged into the lowest-hash node among itself and its neighbours. That
removes a constant fraction of nodes in expectation, even on a long chain (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Once the remaining edges fit in a single
task, they are resolved with union-find.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.runtime import materialize, spool

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` label of each non-isolated ``node``, given edges ``a``-``b``."""
    contractions: list[DataFrame] = []
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        if edges.count() <= edges_per_task:
            break
        contraction = spool(_label_by_min_neighbour(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = _relabel(_relabel(edges, "a", contraction), "b", contraction)

    schema = edges.toDF("node", "component").schema.toNullable()
    labels = (
        edges.withColumn("task", lit(0))
        .groupBy("task")
        .applyInArrow(_union_find, schema)
    )
    for contraction in reversed(contractions):
        labels = spool(_relabel(contraction, "component", labels))
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str):
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    joined = lookup_join(df, label_lookup, column, "left")
    return joined.withColumn(column, coalesce("label", column)).select(df.columns)


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        root_a, root_b = find_root(a), find_root(b)
        parent[root_b] = root_a
    nodes = list(parent)
    node_type = edges["a"].type
    return pa.table(
        {
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find_root, nodes), node_type),
        }
    )
