"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every end of the links (a, b), where
    component_id is the smallest id that links reach.

    Each round, every node joins its neighbour of highest rank, or itself, and
    links between joined nodes carry over. Nodes with more links rank higher
    and a pseudo-random number decides between equals, so stars collapse at
    once and chains shrink by a constant factor. Neighbours are only ever
    aggregated, so a node with very many links is no problem; links of equal
    ends or with a null end count for nothing.
    """
    links = links.where("a <> b").select("a", "b")
    steps = []
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranks = both.groupBy(F.col("a").alias("b")).agg(F.expr(
            f"least(count(*), {1 << 20}) * {1 << 40}L"
            f" + (xxhash64(first(a), {len(steps)}) & {(1 << 40) - 1}L)").alias("rank"))
        own = ranks.select(F.col("b").alias("a"), F.col("rank").alias("own"))
        best = both.join(ranks, "b").groupBy("a").agg(
            F.expr("max_by(b, rank)").alias("best"), F.max("rank").alias("rank"))
        joined = keep(best.join(own, "a").select(
            F.col("a").alias("id"), F.expr(
                "if(own > rank or own = rank and a < best, a, best)").alias("joined")), "joined")
        if joined.isEmpty():
            break
        steps.append(joined)
        links = keep(
            links.join(joined.select(F.col("id").alias("a"), F.col("joined").alias("x")), "a")
            .join(joined.select(F.col("id").alias("b"), F.col("joined").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links")
    if not steps:
        return joined.select("id", F.col("joined").alias("component_id"))
    roots = steps[-1]
    for step in reversed(steps[:-1]):
        above = roots.select(F.col("id").alias("joined"), F.col("joined").alias("root"))
        roots = (step.join(above, "joined", "left")
                 .select("id", F.coalesce("root", "joined").alias("joined")))
    roots = keep(roots, "roots")
    smallest = roots.groupBy("joined").agg(F.min("id").alias("component_id"))
    return roots.join(smallest, "joined").select("id", "component_id")
