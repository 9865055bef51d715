"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenwerk.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``: long) is connected with.

    Returns ``id`` and ``component`` for every node but the smallest of its
    component. In turns, every node passes the smallest of its neighbours to its
    larger and to its smaller neighbours, until the graph consists of stars. This
    takes few rounds, and a node with very many links is only ever aggregated.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "component-links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a <> b").distinct()
        falling = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = falling.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            falling.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = stored(edges, "component-links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
