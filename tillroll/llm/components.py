"""Connected components of a large graph, as Spark joins.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows (large star), and every node links
its smaller neighbours to the smallest of them (small star).  The number of
rounds grows with the logarithm of the graph, and edges never multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def _to_smallest(edges: DataFrame, keep_centre: bool) -> DataFrame:
    """For edges (a, b): link each b, and a itself if asked, to the smallest node seen from a."""
    centre = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("from"))
    moved = moved.where("a > from").select("a", "b") if not keep_centre else moved.select("a", "b").union(centre)
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node, root for every node of edges (a, b); root is the smallest node of its component.

    Repeated edges, loops and either direction are fine.  Nodes must not be null.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_smallest(_to_smallest(both, keep_centre=False), keep_centre=True), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
