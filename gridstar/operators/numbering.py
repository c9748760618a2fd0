"""Gap-free surrogate numbering that scales past one task.

``monotonically_increasing_id`` has gaps and an unpartitioned window runs on a
single task.  Rows are range-partitioned on the order
columns and checkpointed (range bounds are sampled, so partition ids must be
fixed before counting); each partition is numbered locally and shifted by the
row count of all earlier partitions, a table with one row per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstar.session import materialize

ROWS_PER_RANGE = 1_000_000


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_cols, name: str = "n", start: int = 1,
                rows_per_range: int = ROWS_PER_RANGE, rows: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` start, start+1, ... in the given total order.

    The order columns must identify rows uniquely for a deterministic result.
    ``rows`` gives the row count of an input that is already materialised, so
    it is neither checkpointed nor counted again.  Returns the numbered
    DataFrame and its row count.
    """
    order = _order(order_cols)
    if rows is None:
        base = materialize(df)
        total = base.count()
    else:
        base, total = df, rows
    parts = max(1, math.ceil(total / rows_per_range))
    ranged = materialize(base.repartitionByRange(parts, *order)).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    numbered = (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + (start - 1)).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
    return numbered, total


def next_key(df: DataFrame, col: str) -> int:
    """Highest key plus one, or 1 when the table is empty or all null."""
    top = df.agg(F.max(col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1
