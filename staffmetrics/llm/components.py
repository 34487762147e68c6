"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmetrics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes with the smallest node of their component: node, component.

    ``links`` has two long columns, a and b.  Alternates the large-star and
    small-star steps: each node's neighbours are linked to the smallest of them,
    until every component is a star around its smallest node.  Each round writes
    its links, and none collects them.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        small = large.join(least.where("n > 1").drop("n"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a > b").union(least.select("a", "least")).distinct())
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
