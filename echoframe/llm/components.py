"""Connected components of a graph of any size, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoframe.llm.tables import written


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """One round: each node's neighbours (the larger, or the smaller ones and itself) move to its least neighbour."""
    if larger:
        around = edges.union(edges.select("b", "a"))
    else:
        around = edges.select(F.greatest("a", "b"), F.least("a", "b"))
    around = around.toDF("node", "other")
    least = written(around.groupBy("node").agg(F.min("other").alias("least"))
                    .withColumn("least", F.least("node", "least")), "component-least")
    moved = around.join(least, "node").where("other > node" if larger else "other <> least").select("other", "least")
    if not larger:
        moved = moved.union(least.select("node", "least"))
    return written(moved.toDF("a", "b").where("a <> b").distinct(), "component-edges")


def _finished(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none of its own."""
    ends = edges.select("a", F.lit(1).alias("own")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.sum("own").alias("own"), F.min("own").alias("least"))
    return nodes.where("own > 1 or own > 0 and least = 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node it is linked with.

    Alternates two kinds of rounds until all edges lead to the least node of
    their component, which takes about the logarithm of the longest chain. Loops
    and repeated edges do no harm; nodes that are the least of their component,
    or without an edge to another node, are left out.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    while not _finished(edges):
        edges = _hooked(_hooked(edges, larger=True), larger=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
