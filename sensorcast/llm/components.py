"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.stored import store
from sensorcast.operators.joins import hot_key_join

#: Tasks that the links of one node are spread over.
SALTS = 16


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each node of ``links`` (a long, b long): node, root.

    Each round points every node at the least of its neighbours and then at that
    node's own target (large star, small star), so the rounds grow with the
    logarithm of the longest chain. A node with many links is never gathered:
    its minimum is combined within tasks before the shuffle, and the join that
    tells the links of a node their minimum spreads them over several tasks.
    """
    now = store(_stars(links.where("a <> b")), "links")
    before = None
    while (sums := now.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()) != before:
        before = sums
        now = store(_stars(now), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _stars(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    large = hot_key_join(both.where("b > a"), least, ["a"], "b", salts=SALTS).select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
    target = large.groupBy("a").agg(F.min("b").alias("m"))
    small_star = hot_key_join(large, target, ["a"], "b", salts=SALTS).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small_star.unionByName(target.select("a", F.col("m").alias("b"))).distinct()
