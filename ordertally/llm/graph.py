"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a``, ``b``).

    ``component`` is the smallest node that can be reached. In turn, every node
    links its larger neighbours, then its smaller ones, to the smallest node it
    knows, until all links lead straight to that node. Each step takes a few
    aggregations, whatever the number of links at one node.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = materialise(large.distinct(), "component-links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        links = materialise(
            small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least).distinct(), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
