"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for undirected ``edges`` of ``a, b``: the smallest node that each can reach.

    Alternating stars: every round hangs larger, then smaller neighbours below the
    smallest node in reach, until nothing moves. Only minima are gathered by node,
    never lists of neighbours, and each round starts from a written table. Nodes
    that are their own root are left out.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if not state.n or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(small.union(lowest).distinct())
