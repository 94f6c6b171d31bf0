"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import cut_lineage

# Each pass at least halves the depth of every tree, so this bounds chains of 2**40 links.
MAX_PASSES = 40


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (src, dst); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then itself and its smaller
    neighbours.  Both keep the components as they are and end in stars around their
    smallest nodes.  Neighbour lists are never gathered: a minimum is aggregated and
    joined back, so a node with very many links is no single task's work.
    """
    edges = cut_lineage(
        links.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    )
    if edges.isEmpty():
        return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    before = None
    for _ in range(MAX_PASSES):
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
        before = now
    raise RuntimeError(f"components still changed after {MAX_PASSES} passes")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    larger = edges.select(F.col("low").alias("node"), "high")
    return larger.join(least, "node").select("high", F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
