"""Connected components of a table of links, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import discard, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is the smallest node reached.

    Links are rewired until each node hangs on the smallest node of its component: in turn, the larger
    neighbours of a node are tied to its smallest neighbour, then the smaller ones. Each round about halves
    the distances. Loops and repeated links do no harm.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()
        older, links = links, stored(small, "links")
        discard(older)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
