"""Link-chain resolution and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import SkewAwareLookup
from tallyhouse.storage.scratch import materialize_as_parquet

_MATERIALIZE_INTERVAL = 6


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve (node, next) links, one per node, to their terminal nodes as (node, end, hops).

    `end` and `hops` are null for a path that never terminates. Uses pointer jumping: each
    iteration self-joins the paths, doubling their reach. Once an iteration resolves no new path,
    all remaining paths lead into cycles.
    """
    paths = links.selectExpr("node", "next", "1L AS hops", "false AS done")
    resolved_count, iterations = None, 0
    while True:
        lookup = SkewAwareLookup(
            paths, ["node"], walks=F.count("*"), done=F.count_if("done")
        )
        if lookup.measured["done"] in (resolved_count, lookup.measured["walks"]):
            return lookup.table.selectExpr(
                "node", "if(done, next, null) AS end", "if(done, hops, null) AS hops"
            )
        resolved_count = lookup.measured["done"]
        iterations = iterations + 1
        frontier = lookup.table.selectExpr(
            "node AS start", "next AS node", "hops AS so_far"
        )
        paths = lookup.join(frontier, "left").selectExpr(
            "start AS node",
            "coalesce(next, node) AS next",
            "so_far + coalesce(hops, 0) AS hops",
            "coalesce(done, true) AS done",
        )
        if iterations == _MATERIALIZE_INTERVAL:
            paths = materialize_as_parquet(paths)
            iterations = 0


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize_as_parquet(normalized.distinct())


def _replace_with_root(
    df: DataFrame, node_col: str, roots: SkewAwareLookup
) -> DataFrame:
    joined = roots.join(df.withColumnRenamed(node_col, "node"), "left")
    return joined.withColumn(node_col, F.coalesce("end", "node")).select(*df.columns)


def with_connected_component(
    nodes: DataFrame, key: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest `key` in its connected component, given undirected (a, b) edges.

    In each iteration, every node with a smaller neighbour takes the smallest as its parent, and
    the resulting trees are contracted to their roots. Every two iterations at least halve the
    number of nodes that still have an edge.
    """
    labelled = nodes.withColumn(output_col, F.col(key))
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        roots = SkewAwareLookup(resolve_link_chains(parents).drop("hops"), ["node"])
        labelled = _replace_with_root(labelled, output_col, roots)
        edges = _deduplicate_edges(
            _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)
        )
    return labelled
