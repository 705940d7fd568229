"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachkit.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them and the node itself.

    ``larger`` takes the neighbours above the node, else those below it. Both keep the components.
    """
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    joined = both.join(least, "node")
    if larger:
        out = joined.where("next > node").select("next", "least")
    else:
        out = joined.select("next", "least").union(least.select("node", "least"))
    return out.toDF("a", "b").where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (``a``, ``b``) can reach, as ``node`` and ``component``.

    Alternates stars over larger and smaller neighbours until every node hangs on its smallest one; the number
    of passes grows with the logarithm of the longest chain. Only the passes' row counts reach the driver.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        # The links and their hash sums stay the same once every node points at its component's smallest.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
