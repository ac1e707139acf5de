"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.tables import keep


def components(edges: DataFrame) -> DataFrame:
    """The component of every node: ``node`` and ``root``, the smallest node that it reaches.

    ``edges`` has columns a and b.  Every round hangs each node's larger
    neighbours, then its smaller ones, on the smallest of them; the edges turn into
    stars in a number of rounds that grows with the logarithm of the longest chain.  Each round's
    edges are kept as a table, and only a count and a checksum reach the driver.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = keep(pairs, "components")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        least = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least")))
        pairs = (pairs.join(least, "b").select("a", F.least("b", "least").alias("b")).distinct())
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        pairs = (pairs.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        pairs = keep(pairs, "components")
