"""Connected components of a link table, by joins and combining aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach.

    Returns ``node, component``. Each round hangs nodes on the smallest
    neighbour they know, first larger neighbours, then smaller ones, until
    every component is a star. A node with very many links stays a skewed
    join key, which Spark splits; no group is ever gathered. Links with a
    null end count as none. Every round is checkpointed, so a lost executor
    costs one round.
    """
    links = _turned(links).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _turned(large).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _turned(small.union(least)).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(links.select("b", "b").distinct())
        before = now
