"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from editscreen.operators.skew import salted_join
from editscreen.sources.scratch import IterativeMaterializer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between numeric ids ``a`` and ``b``, return each ``node`` with its component's minimum id, ``root``.

    Root nodes are omitted. The edge count never grows, no adjacency list is collected in one place, and high-degree
    nodes are salted across several tasks. Each step is materialized, so losing an executor recomputes at most that
    step. A step's output is deleted once the next step of the same type has been written.
    """
    large_star_store = IterativeMaterializer(input_edges.sparkSession)
    small_star_store = IterativeMaterializer(input_edges.sparkSession)
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges = small_star_store.replace(oriented_edges.distinct())
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_neighbours = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("smallest"), count("*").alias("degree")
        )
        if min_neighbours.filter("smallest < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")
        edges = small_star_store.replace(
            _small_star(
                large_star_store.replace(
                    _large_star(symmetric_edges, min_neighbours.drop("degree"))
                )
            )
        )


def _large_star(symmetric_edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = salted_join(
        symmetric_edges.filter("other > node"), min_neighbours, "node", "other"
    )
    return joined_df.selectExpr("other AS node", "least(node, smallest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    joined_df = salted_join(edges, min_neighbours, "node", "other")
    return joined_df.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()
