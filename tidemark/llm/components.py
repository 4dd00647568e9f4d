"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    Each pass hangs every node's neighbours on its smallest neighbour, first
    those above the node and then those below, until all links lead straight
    to a component's smallest node.  The number of passes grows with the
    logarithm of the longest path; each one is written to shared storage.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(
            below.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        # Stars are stable: their links and the sum of their ends no longer change.
        state = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
