"""Connected components of links between documents, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_least(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours, and then each node itself, to the least one it sees."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return small.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; the component is its smallest id.

    Each round links nodes to smaller ones until every node points straight at the smallest
    id of its component; the number of rounds grows with the logarithm of a component's size.
    Links to null and of an id to itself are ignored. Without links the result is empty.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        links = _point_to_least(links).checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
