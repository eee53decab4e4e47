"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """``(node, near, low)``: every edge in both directions with the lowest id around ``node``."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    low = both.groupBy("node").agg(F.min("near").alias("low"))
    return both.join(low.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a long, b long)``; root is the component's lowest id.

    Large-star and small-star steps alternate: the first hangs a node's higher
    neighbours below the lowest id around it, the second its lower ones.  The
    number of edges never grows, and the rounds grow with the logarithm of the
    longest chain.  Each round is stored, so no lineage builds up.  Loops and
    repeated edges are allowed; an empty graph gives no rows.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = state(edges)
    while before[0]:
        large = (_lowest_neighbours(edges).where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
                 .distinct())
        # After the large step every edge leads down; the small step joins a
        # node's lower neighbours, and the node itself, to the lowest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        edges = stored(small, "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select("b", "b").distinct())
