"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the nodes of one component share a root among them.

    Each round draws a new random order and merges every node into the first of itself and its
    neighbours. What is left is a smaller graph, at most three quarters of the nodes on average
    whatever its shape, so long paths and wide stars alike end after a logarithmic number of rounds.
    Neighbours are combined before the shuffle, so a node with very many edges is no hot group.
    The driver only learns whether edges are left.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = stored(edges.select(ends.alias("e")).select("e.*").distinct(), "component-links")
    merges: list[DataFrame] = []
    while not merges or not links.isEmpty():
        def draw(node: str):
            return F.struct(F.xxhash64(node, F.lit(len(merges))).alias("draw"), F.col(node).alias("node"))

        merged = stored(
            links.groupBy("a").agg(F.min(draw("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", draw("a"))["node"].alias("root")), "component-merges")
        links = stored(
            links.join(merged.toDF("a", "x"), "a").join(merged.toDF("b", "y"), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "component-links")
        merges.append(merged)
    roots = merges.pop()
    while merges:
        roots = merges.pop().join(roots.toDF("root", "above"), "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"))
    return roots
