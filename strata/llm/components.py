"""Connected components of links that are too many for one machine.

Links are turned into stars step by step: each step points the neighbours of a
node at the smallest node it knows, first over all neighbours and then over
the smaller ones, until nothing changes. The number of steps grows with the
logarithm of the longest chain. Minimums are aggregated before they are
shuffled and stored before they are joined, so Spark can split the rows of a
node that has very many links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.llm.columns import stored


def _lowest(links: DataFrame) -> DataFrame:
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), "component-lows")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked with, over any
    number of links) for links ``a``, ``b`` of whole numbers. Links in either
    direction, repeated, or of a node with itself change nothing; links with
    NULL are left out. Nodes without links to others, and roots, aren't listed."""
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        seen = Observation()
        now = stored(now.observe(seen, F.count(F.lit(1)).alias("n"),
                                 F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "component-links")
        state = (seen.get["n"], seen.get["sum"])
        if not state[0] or state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        large = stored(large, "component-links")
        lows = _lowest(large)
        now = (large.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
               .unionByName(lows.select("a", F.col("low").alias("b"))).distinct())
