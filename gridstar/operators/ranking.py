"""Top-k per group that stays exact when one group holds most rows.

Rows are first ranked within (group, salt) buckets, keeping k per bucket, and
then ranked again within the group over those candidates.  With a total order
the global top k is always among the bucket top k, so the result is exact
while no task ever sorts a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_col: str, rank_name: str = "posicao", buckets: int = SALT_BUCKETS) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (a total order).

    ``salt_col`` spreads a group over ``buckets`` partial rankings.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
