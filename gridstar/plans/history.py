"""How the location dimension changed from one stored snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.operators.sizing import broadcast_if_small
from gridstar.sources import tables

KEYS = ("id_cidade", "id_estado", "id_cidade_estado")


def dimension_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places that each snapshot added, lost or renumbered against the one before it.

    Every snapshot is joined with its predecessor's rows under its own number, so
    all of them are compared in one pass.
    """
    later = tables.read_table(spark, source_dir, "versoes_dim_localidade")
    following = later.select("versao").distinct().withColumn(
        "seguinte", F.lead("versao").over(Window.orderBy("versao"))).where("seguinte is not null")
    earlier = later.join(broadcast_if_small(following), "versao").select(
        F.col("seguinte").alias("versao"), "cidade", "estado", *(F.col(k).alias(f"{k}_antes") for k in KEYS))
    known_states = earlier.select("versao", "estado").distinct().withColumn("_conhecido", F.lit(True))
    # Null-safe, as a place without a name is still the same place.
    place = ("cidade", "estado")
    named = [df.withColumns({f"_{c}": F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in place}) for df in (later, earlier)]
    both = (named[0].join(named[1].withColumnsRenamed({c: f"{c}_antes" for c in place}),
                          ["versao", "_cidade", "_estado"], "full")
            .withColumns({c: F.coalesce(c, f"{c}_antes") for c in place})
            .join(known_states, ["versao", "estado"], "left"))
    same = F.lit(True)
    for k in KEYS:
        same = same & (F.col(k) == F.col(f"{k}_antes"))
    change = (F.when(F.col("id_cidade_antes").isNull(), "nova").when(F.col("id_cidade").isNull(), "removida")
              .when(~same, "chave"))
    return both.withColumn("mudanca", change).where("mudanca is not null").select(
        "versao", "cidade", "estado", "mudanca",
        ((F.col("mudanca") == "nova") & F.col("_conhecido").isNull()).alias("estado_novo"),
        "lote", *KEYS, *(f"{k}_antes" for k in KEYS))
