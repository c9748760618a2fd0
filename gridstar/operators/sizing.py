"""Size checks that guard broadcasts and single-task steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.  Dimension rows are narrow
# (two short texts and three longs), so this stays well under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000

# Rows that one task of a shuffle should take at most, so that its memory doesn't grow with the table.
TASK_ROWS = 1_000_000


def tasks_for(rows: int) -> int:
    """Number of tasks that ``rows`` are dealt to."""
    return max(1, -(-rows // TASK_ROWS))


@contextmanager
def enough_tasks(df: DataFrame) -> Iterator[None]:
    """Raise the session's number of shuffle partitions to what the rows of ``df`` need, for the jobs run within."""
    conf, key = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(key)
    conf.set(key, str(max(int(before), tasks_for(df.count()))))
    try:
        yield
    finally:
        conf.set(key, before)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side is proven small; else leave the join to Spark.

    Above the limit the planner falls back to a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
