"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabfit.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as columns node and component.

    ``links`` has the columns a and b. Every round ties each node's larger neighbours, then its smaller
    ones, to its smallest neighbour. The links become stars around the smallest nodes within a number of
    rounds that grows with the logarithm of the graph. Sums per node are built before rows are exchanged.
    """

    def digest(found: DataFrame) -> tuple:
        return tuple(found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a is the larger end of each link
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while before != (before := digest(now)):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        now = stored(small.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
