"""Connected components of a large graph, with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelpulse.llm.storage import saved, sent


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node but the components' smallest. Each step hangs
    a node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until every component is a star; the number of steps grows with
    the logarithm of the longest path. Steps are written to shared storage.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, rows = None, 2 * edges.count()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        least = saved(least.select("node", F.least("m", "node").alias("m")), "least-neighbours", rows)
        hung = both.join(sent(least), both["a"] == least["node"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = saved(hung.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")), "least-neighbours", rows)
        hung = hung.join(sent(least), hung["a"] == least["node"])
        edges = saved(
            hung.select("a", F.col("m").alias("b")).union(hung.where("b <> m").select("b", "m")).distinct(), "links", rows)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
