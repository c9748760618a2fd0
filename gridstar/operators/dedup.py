"""Duplicate handling: exact repeats, latest versions and conflicting records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column, nulls equal to nulls.

    Runs as a hash aggregate with map-side combine, so a row repeated very
    often collapses before the shuffle.
    """
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, nulls lowest.

    Each column crosses the shuffle once and each key's rows are sorted once.
    Meant for ids that few rows share; an id's rows meet in one task.
    """
    latest_first = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]
    turn = F.row_number().over(Window.partitionBy(key).orderBy(*latest_first))
    return df.withColumn("_turn", turn).where("_turn = 1").drop("_turn")


def differing_columns(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more distinct rows and the columns that differ.

    Exact repeats are removed first.  A column differs when its values among
    the key's rows are not all equal, a null differing from any value.
    """
    distinct = df.dropDuplicates()
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versoes")]
    for c in others:
        v = F.col(c)
        mixed_nulls = (F.count(v) > 0) & (F.count(v) < F.count(F.lit(1)))
        aggs.append(((F.min(v) != F.max(v)) | mixed_nulls).alias(f"_d_{c}"))
    grouped = distinct.groupBy(key).agg(*aggs).where(F.col("versoes") >= 2)
    flags = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others])
    return grouped.select(key, "versoes", F.filter(flags, lambda x: x.isNotNull()).alias("colunas_diferentes"))
