"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.workspace import Materializer


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _aggregate_neighborhoods(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with the minimum of itself and its neighbours (`least`).

    `unsettled` flags nodes that are neither the root nor a leaf of a star, so have not converged.
    """
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return adjacency_df.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least"),
        F.expr("count_if(other < node) > 0 AND count(*) > 1").alias("unsettled"),
    )


def find_connected_components(
    edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in the graph of undirected (a, b) edges.

    `root` is the smallest node of the component. Neighbourhoods are aggregated and joined back
    rather than collected into lists, so a node may have any number of edges.
    """
    edges_df = materialize(_canonicalize_edges(edges_df))
    while not edges_df.isEmpty():
        nodes_df = materialize(_aggregate_neighborhoods(edges_df))
        if nodes_df.filter("unsettled").isEmpty():
            break
        edges_with_min_df = edges_df.join(nodes_df.withColumnRenamed("node", "b"), "b")
        large_star_df = materialize(
            edges_with_min_df.selectExpr("a", "least AS b").distinct()
        )
        small_star_df = large_star_df.join(
            materialize(large_star_df.groupBy("a").agg(F.min("b").alias("least"))), "a"
        )
        edges_df = materialize(
            _canonicalize_edges(
                small_star_df.selectExpr("if(b = least, a, b) AS a", "least AS b")
            )
        )
    return edges_df.selectExpr("a AS node", "b AS root")
