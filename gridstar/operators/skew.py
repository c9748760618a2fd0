"""Joins of a fact table with a lookup, safe for keys that hold a large share of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small

# A key is heavy from this share of all rows on, so there are never more than a thousand.
HEAVY_SHARE = 0.001


def heavy_keys(facts: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """Keys that hold at least ``share`` of the rows: at most ``1 / share`` of them."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") >= max(1, facts.count() * share)).select(key).collect()]


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS,
                share: float = HEAVY_SHARE) -> DataFrame:
    """Left join of stored ``facts`` with ``lookup``, which holds each key once.

    A small lookup is broadcast.  With a larger one, rows of heavy keys stay where they are and
    meet a broadcast of those keys' few lookup rows, and rows without a key stay as well; only the
    others are shuffled, so no task gets more than its share.
    """
    rows = lookup.count()
    if rows <= max_rows:
        return facts.join(broadcast_if_small(lookup, max_rows, rows), key, "left")
    heavy = heavy_keys(facts, key, share)
    apart = F.col(key).isNull() | F.col(key).isin(heavy)
    stay = facts.where(apart).join(F.broadcast(lookup.where(F.col(key).isin(heavy))), key, "left")
    return stay.unionByName(facts.where(~apart).join(lookup, key, "left"))
