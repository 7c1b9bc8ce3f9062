"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.common import spread, stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the far ends of each node ``a``'s links at the smallest node among them and ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = links.join(spread(smallest, "a"), "a")
    ends = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        ends = met.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.withColumnRenamed("m", "b"))
    return ends.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node it is connected with.
    Each round turns chains into stars around smaller nodes, so their number
    follows the logarithm of the longest chain. Links to oneself and repeated
    links change nothing; a node that only links to itself isn't returned.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_towards_smallest(_towards_smallest(both_ways, True), False), "links")
