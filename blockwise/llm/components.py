"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.rows import written


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the smallest of u and its neighbours.  The minimum is taken by a
    partial aggregate and written before the join, so that Spark can split the edges of a node that has
    very many."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("x"), F.least("u", "m").alias("m"))
    return edges.join(written(least, "least-neighbours"), F.col("u") == F.col("x")).drop("x")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (u, v); root is the component's smallest node.

    Alternates the large-star and small-star steps: each links nodes to the smallest known
    neighbour until every component is a star around its smallest node.  The number of steps
    grows with the logarithm of the longest path.  Each step's edges are written to shared
    storage.  Self-loops are ignored; a node without other edges does not appear.
    """
    edges = written(edges.select("u", "v").where("u <> v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(large.where("u <> v").distinct(), "large-star")
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _with_least(down)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = written(small.where("u <> v").distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
