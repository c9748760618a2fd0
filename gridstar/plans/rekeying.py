"""Moving a stored location dimension, and the incidents stamped with it, to other keys.

``merge_duplicate_places`` joins places whose names differ only in spacing or
punctuation; ``migrate_legacy_location_keys`` replaces composite keys that several
places can share.  Both find an incident's new key by its place, never by its old key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions import sql_text as S
from gridstar.functions.keys import composite_key
from gridstar.operators.dimension import DIM_COLUMNS, PLACE
from gridstar.operators.sizing import broadcast_if_small
from gridstar.plans.conform import KEYS, clean_incidents, extended_dimension, incident_arrivals, key_incidents
from gridstar.session import job_dir, materialize
from gridstar.sources import tables
from gridstar.sources.sinks import write_parquet
from gridstar.sources.snapshots import publish_together, write_snapshot


def bare_name(city: Column) -> Column:
    """A name's letters and digits, in any script."""
    return F.regexp_replace(city, r"[^\p{L}\p{Nd}]", "")


def redirects(dim: DataFrame) -> DataFrame:
    """Places to be dropped, ``DIM_COLUMNS``, each with the place kept for it as ``mantido``.

    Places of one state with the same bare name are one place.  The one with the smallest city
    key stays, then the first name in code-point order.  A name without letters or digits stays.
    """
    kept = F.struct("id_cidade", "cidade", "id_estado", "id_cidade_estado")
    groups = (dim.withColumn("_nome", bare_name(F.col("cidade"))).where("_nome <> ''").groupBy("estado", "_nome")
              .agg(F.min(kept).alias("mantido"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    named = dim.withColumn("_nome", bare_name(F.col("cidade")))
    return named.join(broadcast_if_small(groups), ["estado", "_nome"]).where(
        F.col("cidade") != F.col("mantido.cidade")).select(*DIM_COLUMNS, "mantido")


def redirected(dim: DataFrame, moves: DataFrame) -> DataFrame:
    """Every place of ``dim``, dropped ones with the keys of the place kept for them."""
    moved = moves.select(*PLACE, "mantido")
    return dim.join(broadcast_if_small(moved), list(PLACE), "left").select(
        *PLACE, *(F.coalesce(F.col(f"mantido.{k}"), F.col(k)).alias(k) for k in KEYS))


def incidents_by_place(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("ocorrencias"))


def merge_duplicate_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge places that the extended dimension holds more than once, and move their incidents.

    Writes the merged dimension and the incidents with the kept places' keys; returns one row
    per dropped place.
    """
    out = job_dir(spark, "merge_duplicate_places")
    raw = tables.ocorrencias(spark, source_dir)
    dim = materialize(extended_dimension(tables.dim_localidade(spark, source_dir), incident_arrivals(raw),
                                         f"{out}/dim_localidade"))
    moves = materialize(redirects(dim))
    write_snapshot(dim.join(broadcast_if_small(moves.select(*PLACE)), list(PLACE), "left_anti").select(*DIM_COLUMNS),
                   f"{out}/dim_localidade")
    incidents = write_parquet(key_incidents(clean_incidents(raw), redirected(dim, moves)), f"{out}/ocorrencias_tecnicas")
    return moves.join(incidents_by_place(incidents), list(PLACE), "left").select(
        *PLACE, "id_cidade_estado", F.col("mantido.cidade").alias("cidade_mantida"),
        F.col("mantido.id_cidade_estado").alias("id_mantido"), F.coalesce("ocorrencias", F.lit(0)).alias("ocorrencias"))


def new_keys(dim: DataFrame) -> DataFrame:
    """Each place's old and new composite key, and whether another place has the same."""
    keyed = dim.withColumns({"chave_antiga": F.col("id_cidade_estado"), "chave_nova": composite_key("id_cidade", "id_estado")})
    for key, shared in (("chave_antiga", "ambigua"), ("chave_nova", "conflito")):
        counts = keyed.groupBy(key).agg((F.count(F.lit(1)) > 1).alias(shared))
        keyed = keyed.join(broadcast_if_small(counts), key)
    return keyed


def migrate_keys(dim: DataFrame, incidents: DataFrame, root: str) -> DataFrame:
    """Publish ``dim`` and ``incidents`` with unambiguous keys, both at once, unless new keys conflict.

    Returns each place's keys whether or not anything was written.
    """
    keyed = materialize(new_keys(dim))
    if keyed.where("conflito").isEmpty():
        migrated = keyed.withColumn("id_cidade_estado", F.col("chave_nova")).select(*DIM_COLUMNS)
        publish_together({"dim_localidade": migrated, "ocorrencias_tecnicas": key_incidents(incidents, migrated)}, root)
    return keyed


def migrate_legacy_location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored dimension's composite keys and stamp the incidents again."""
    incidents = clean_incidents(tables.ocorrencias(spark, source_dir))
    keyed = migrate_keys(tables.dim_localidade(spark, source_dir), incidents, job_dir(spark, "migrate_legacy_location_keys"))
    return keyed.join(incidents_by_place(incidents), list(PLACE), "left").select(
        *PLACE, "chave_antiga", "chave_nova", "ambigua", "conflito", F.coalesce("ocorrencias", F.lit(0)).alias("ocorrencias"))


# Reference SQL (DuckDB over the raw tables as views).
MIGRATE_LEGACY_LOCATION_KEYS_SQL = (
    f"WITH i AS (SELECT {S.city('cidade')} AS cidade, {S.state('estado')} AS estado, count(*) AS n "
    f"FROM (SELECT DISTINCT * FROM ocorrencias_tecnicas) GROUP BY 1, 2) "
    f"SELECT d.cidade, d.estado, id_cidade_estado AS chave_antiga, id_cidade * 100 + id_estado AS chave_nova, "
    f"count(*) OVER (PARTITION BY id_cidade_estado) > 1 AS ambigua, "
    f"count(*) OVER (PARTITION BY id_cidade * 100 + id_estado) > 1 AS conflito, coalesce(i.n, 0) AS ocorrencias "
    f"FROM dim_localidade d LEFT JOIN i ON i.cidade = d.cidade AND i.estado = d.estado"
)
