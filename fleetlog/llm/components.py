"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for links ``a``, ``b`` of longs.

    Alternating large and small stars: a node's larger neighbours, then its smaller ones, are
    linked with the smallest neighbour, until every component is a star.  The number of links
    never grows and minima combine before each shuffle, so a node with very many links is no
    bottleneck.  Each step is checkpointed in the shared folder.  Nodes without a link to
    another node are left out.
    """
    edges = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        large = both.join(low, "a").where("b > a").selectExpr("b AS a", "low AS b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        edges = (
            joined.selectExpr("b AS a", "low AS b").union(joined.select("a", "low")).where("a <> b").distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.selectExpr("a AS node", "b AS root")
        before = now
