"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); a component is named by its least node.

    Each round links every neighbour of a node, and the node, to the least of them, which halves
    the distances; nothing but links is shuffled and the rounds are written to the shared folder.
    """
    links = links.select("a", "b")
    before = None
    while True:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        around = both.join(least, "a")
        links = materialize(
            around.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.groupBy("a").agg(F.min("b").alias("component"))
    return roots.select(F.col("a").alias("node"), "component").unionAll(
        roots.select(F.col("component").alias("node"), "component").distinct())
