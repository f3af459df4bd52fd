"""Following rename edges to their end, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.session import cut_lineage

# Rounds between lineage cuts of the frontier.
CHECKPOINT_EVERY = 4


def follow_edges(nodes: DataFrame, edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Where each node ends when edges (src -> dst) are followed to a node with
    no outgoing edge: (nome, final, passos).

    The frontier of (start, current, steps) rows advances one edge per round
    with a join on the edge list; branches that reach the same node are merged
    (shortest steps kept), so the frontier never exceeds starts x nodes. A
    start whose branches end in different nodes, or that is still moving after
    ``max_steps`` rounds (a cycle: a path longer than the node count repeats a
    node), gets a null final and null steps. A node without outgoing edges
    ends at itself in 0 steps.
    """
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    edges = cut_lineage(edges)
    nodes = nodes.select(F.col("nome")).where(F.col("nome").isNotNull()).distinct()
    if max_steps is None:
        max_steps = nodes.count() + 1
    links = edges.select(F.col("src").alias("__src"), F.col("dst").alias("__dst"))
    has_out = edges.select(F.col("src").alias("__src")).distinct()

    frontier = nodes.select(F.col("nome"), F.col("nome").alias("atual"), F.lit(0).alias("passos"))
    ended = None
    for step in range(max_steps + 1):
        tagged = frontier.join(has_out, F.col("atual") == F.col("__src"), "left").select(
            "nome", "atual", "passos", F.col("__src").isNotNull().alias("__moves")
        )
        tagged = cut_lineage(tagged) if step % CHECKPOINT_EVERY == 0 else tagged
        done = tagged.where(~F.col("__moves")).select("nome", "atual", "passos")
        ended = done if ended is None else ended.unionByName(done)
        moving = tagged.where(F.col("__moves"))
        if moving.limit(1).count() == 0:
            stuck = None
            break
        frontier = (
            moving.join(links, F.col("atual") == F.col("__src"))
            .select("nome", F.col("__dst").alias("atual"), (F.col("passos") + 1).alias("passos"))
            .groupBy("nome", "atual")
            .agg(F.min("passos").alias("passos"))
        )
        stuck = frontier
    cyclic = (
        stuck.select("nome").distinct().withColumn("__cycle", F.lit(True))
        if stuck is not None
        else nodes.limit(0).withColumn("__cycle", F.lit(True))
    )
    per_start = ended.groupBy("nome").agg(
        F.count_distinct("atual").alias("__finals"),
        F.min("atual").alias("__final"),
        F.min("passos").alias("__passos"),
    )
    out = nodes.join(per_start, "nome", "left").join(cyclic, "nome", "left")
    ok = (F.col("__finals") == 1) & F.col("__cycle").isNull()
    return out.select(
        "nome",
        F.when(ok, F.col("__final")).alias("final"),
        F.when(ok, F.col("__passos")).cast("int").alias("passos"),
    )
