"""Real CSV folders read as landed lines: ``(arquivo, linha, conteudo)``.

Files are read by Spark's text source split on ``\\n`` only, so a trailing
carriage return and bytes that are not UTF-8 survive; the raw bytes come
back by casting the line to binary.  Line numbers are exact without a
per-file window: each split's rows are consecutive in its task, so a row's
line is its file's offset for that split plus its position in the split,
and the offsets come from a small table with one row per (file, split).
Hadoop's line reader drops a leading UTF-8 byte-order mark, so files read
this way report no mark; their decoding is unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize


def read_landed_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``folder`` with its file path and 1-based line number."""
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    rows = materialize(reader.text(folder).select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("_bloco"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").cast("binary").alias("conteudo"),
    ))
    blocks = rows.groupBy("arquivo", "_bloco").agg(F.min("_seq").alias("_primeiro"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("arquivo").orderBy("_bloco").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = rows.join(broadcast_if_small(blocks), ["arquivo", "_bloco"])
    return numbered.select(
        "arquivo", (F.col("_offset") + F.col("_seq") - F.col("_primeiro") + 1).alias("linha"), "conteudo"
    )


def relative_paths(lines: DataFrame, folder: str) -> DataFrame:
    """Paths relative to ``folder``, as a landing table records them."""
    marker = "/" + folder.strip("/").split("/")[-1] + "/"
    return lines.withColumn("arquivo", F.substring_index("arquivo", marker, -1))
