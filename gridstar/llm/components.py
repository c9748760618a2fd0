"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each node of ``links(a, b)``: rows ``(node, component)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows.  Each step keeps
    the components and shortens paths, so the rounds grow with the logarithm of the
    longest path.  No node's neighbours are ever gathered in one place.
    """
    pairs = materialize(_ordered(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))))
    state = None
    while True:
        pairs = materialize(_small_star(_large_star(pairs)))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        pairs.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end as ``a``."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    # Seen from the larger end: its smaller neighbours, and itself, go to the smallest of them.
    least = pairs.groupBy("b").agg(F.min("a").alias("m"))
    moved = pairs.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return _ordered(moved.unionByName(least.select(F.col("m").alias("a"), "b")))
