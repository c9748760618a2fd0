"""Place and location dimension jobs.

Builds, extends and inspects the location dimension: normalised spellings,
first sightings, unseen places and states, key lookups, the warehouse serial
key and the legacy key texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions import sql_text as S
from gridstar.functions.dates import utc_date, year_month
from gridstar.functions.keys import CITY_KEY_WIDTH, STATE_KEY_WIDTH, zero_pad_key
from gridstar.functions.text import normalize_city, normalize_kind, normalize_state
from gridstar.operators.dimension import (
    DIM_COLUMNS,
    attach_location_keys,
    build_location_dim as build_dim,
    extend_location_dim as extend_dim,
    new_places,
    normalize_places,
    place_rows,
)
from gridstar.operators.numbering import number_rows
from gridstar.operators.sizing import broadcast_if_small
from gridstar.plans.conform import (
    clean_customers,
    customer_arrivals,
    extended_dimension,
    incident_arrivals,
    key_customers,
)
from gridstar.plans.incidents import placed_incidents
from gridstar.session import job_dir, materialize
from gridstar.sources import tables
from gridstar.sources.sinks import write_parquet
from gridstar.sources.snapshots import write_snapshot, write_snapshots


def normalize_place_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw (cidade, estado) spelling of customers and incidents with its normalised place."""
    raw = tables.clientes(spark, source_dir).select("cidade", "estado").union(
        tables.ocorrencias(spark, source_dir).select("cidade", "estado")
    )
    pairs = raw.groupBy("cidade", "estado").agg(F.count(F.lit(1)).alias("linhas"))
    return pairs.select(
        "cidade", "estado", normalize_city("cidade").alias("cidade_norm"),
        normalize_state("estado").alias("estado_norm"), "linhas",
    )


def distinct_places_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised incident places with when and by which incident each was first seen."""
    rows = place_rows(tables.ocorrencias(spark, source_dir))
    first = rows.groupBy("cidade", "estado").agg(
        F.min(F.struct("recebido_em", "id_ocorrencia")).alias("_f"), F.count(F.lit(1)).alias("ocorrencias")
    ).select("cidade", "estado", F.col("_f.recebido_em").alias("primeiro_recebido"),
             F.col("_f.id_ocorrencia").alias("primeira_ocorrencia"), "ocorrencias")
    numbered, _ = number_rows(first, ["primeiro_recebido", "primeira_ocorrencia", "cidade", "estado"], name="ordem")
    return numbered


def find_new_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident places the stored dimension does not hold yet."""
    counts = place_rows(tables.ocorrencias(spark, source_dir)).groupBy("cidade", "estado").agg(
        F.count(F.lit(1)).alias("ocorrencias")
    )
    return new_places(counts, tables.dim_localidade(spark, source_dir)).select(
        "cidade", "estado", "estado_novo", "ocorrencias"
    )


def find_new_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """States reported by incidents or customers that the stored dimension lacks."""
    states = tables.ocorrencias(spark, source_dir).select(normalize_state("estado").alias("estado")).union(
        tables.clientes(spark, source_dir).select(normalize_state("estado").alias("estado"))
    ).where(F.col("estado").isNotNull())
    counts = states.groupBy("estado").agg(F.count(F.lit(1)).alias("linhas"))
    known = tables.dim_localidade(spark, source_dir).select(normalize_state("estado").alias("estado")).distinct()
    return counts.join(known, "estado", "left_anti")


def lookup_location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incident row with the stored dimension's keys for its place, nulls when unknown."""
    rows = normalize_places(tables.ocorrencias(spark, source_dir).select("id_ocorrencia", "cidade", "estado"))
    keyed = attach_location_keys(rows, tables.dim_localidade(spark, source_dir))
    return keyed.select("id_ocorrencia", "cidade", "estado", "id_cidade", "id_estado", "id_cidade_estado")


def assign_serial_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse serial key for dimension rows, in (estado, cidade) order, nulls last."""
    dim = tables.dim_localidade(spark, source_dir)
    order = [F.asc_nulls_last("estado"), F.asc_nulls_last("cidade"), "id_cidade", "id_estado", "id_cidade_estado"]
    numbered, _ = number_rows(dim, order, name="id_localidade")
    return numbered.select("id_localidade", *DIM_COLUMNS)


def legacy_composite_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored composite keys shared by several places."""
    dim = tables.dim_localidade(spark, source_dir)
    grouped = dim.groupBy("id_cidade_estado").agg(
        F.count(F.lit(1)).alias("lugares"),
        F.array_sort(F.collect_list(F.concat_ws("/", "cidade", "estado"))).alias("cidades"),
    )
    return grouped.where(F.col("lugares") >= 2)


def export_dimension_legacy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys rendered as the legacy zero-padded texts."""
    dim = tables.dim_localidade(spark, source_dir)
    city = zero_pad_key("id_cidade", CITY_KEY_WIDTH)
    state = zero_pad_key("id_estado", STATE_KEY_WIDTH)
    return dim.select("cidade", "estado", city.alias("cidade_txt"), state.alias("estado_txt"),
                      F.concat(city, state).alias("composta_txt"))


def build_location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dimension from scratch out of customer places and write it as a snapshot."""
    places = place_rows(tables.clientes(spark, source_dir).select("cidade", "estado"))
    return write_snapshot(build_dim(places), f"{job_dir(spark, 'build_location_dim')}/dim_localidade")


def extend_location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge unseen incident places into the stored dimension; a snapshot only when something is new."""
    root = f"{job_dir(spark, 'extend_location_dim')}/dim_localidade"
    arrivals = incident_arrivals(tables.ocorrencias(spark, source_dir))
    return extended_dimension(tables.dim_localidade(spark, source_dir), arrivals, root)


def extend_location_dim_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend the stored dimension batch by batch: customers, then each month of incidents.

    Within and across batches new members are numbered in (batch, first
    appearance) order, which is what applying the batches one after another
    gives, since every batch numbers after the maxima the previous one left.
    So all batches are merged in one job, and one more writes a snapshot for each:
    version b holds the dimension as batch b left it.
    """
    incidents = tables.ocorrencias(spark, source_dir)
    months = incidents.select(year_month(utc_date("recebido_em")).alias("_m")).distinct()
    month_batch, n_months = number_rows(months, ["_m"], name="_lote", start=2)
    tagged = incidents.withColumn("_m", year_month(utc_date("recebido_em"))).join(
        broadcast_if_small(month_batch, rows=n_months), "_m")
    arrivals = customer_arrivals(tables.clientes(spark, source_dir)).unionByName(
        incident_arrivals(tagged, F.col("_lote").cast("int"))
    ).groupBy("cidade", "estado").agg(F.min("ordem").alias("ordem"))
    merged, _ = extend_dim(tables.dim_localidade(spark, source_dir), arrivals, batch_col="lote")
    out = job_dir(spark, "extend_location_dim_batches")
    merged = write_parquet(merged.select(*DIM_COLUMNS, F.col("lote").cast("int")), f"{out}/lotes")
    write_snapshots(merged, f"{out}/dim_localidade", n_months + 1, first="lote")
    return merged


def csv_record(columns: tuple[str, ...]) -> Column:
    """A row as CSV text; only fields that hold a comma, a quote or a line break are quoted."""
    def written(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
                      ).otherwise(text)

    return F.concat_ws(",", *(written(c) for c in columns))


def publish_location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the extended dimension as CSV text sorted as a whole, with one header; returns its records.

    Each part file holds a range of the order, so the files read by name give the whole text.
    """
    out = job_dir(spark, "publish_location_dimension")
    dim = extended_dimension(tables.dim_localidade(spark, source_dir),
                             incident_arrivals(tables.ocorrencias(spark, source_dir)), f"{out}/dim_localidade")
    rows, _ = number_rows(dim, ["estado", "cidade"], name="linha", start=2)
    header = spark.createDataFrame([(1, ",".join(DIM_COLUMNS))], "linha long, texto string")
    text = materialize(header.unionByName(rows.select("linha", csv_record(DIM_COLUMNS).alias("texto"))))
    text.repartitionByRange("linha").sortWithinPartitions("linha").select("texto").write.text(f"{out}/texto")
    return text


def incidents_at_new_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: incidents, incidents at places the stored dimension lacks, and those places."""
    rows = placed_incidents(spark, source_dir)
    per_place = rows.groupBy("cidade", "estado").agg(F.count(F.lit(1)).alias("_n"))
    dim = tables.dim_localidade(spark, source_dir)
    unseen = new_places(per_place, dim).select("cidade", "estado", F.lit(True).alias("_novo"))
    flagged = per_place.join(unseen, ["cidade", "estado"], "left")
    known_states = normalize_places(dim.select("cidade", "estado")).select("estado").distinct().withColumn("_k", F.lit(True))
    out = flagged.groupBy("estado").agg(
        F.sum("_n").alias("ocorrencias"),
        F.coalesce(F.sum(F.when(F.col("_novo"), F.col("_n"))), F.lit(0)).alias("em_lugar_novo"),
        F.count(F.when(F.col("_novo"), 1)).alias("lugares_novos"),
    )
    return out.join(broadcast_if_small(known_states), "estado", "left").select(
        "estado", F.col("ocorrencias").cast("long"), F.col("em_lugar_novo").cast("long"), "lugares_novos",
        F.col("_k").isNull().alias("estado_novo"),
    )


def customers_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per place key and class, keyed by the dimension built from the register."""
    cleaned = clean_customers(tables.clientes(spark, source_dir))
    dim = build_dim(cleaned.where(F.col("estado").isNotNull()))
    keyed = key_customers(cleaned, dim)
    return keyed.groupBy("id_cidade_estado", normalize_kind("tipo_cliente").alias("classe")).agg(
        F.countDistinct("id_cliente").alias("clientes")
    )


# Reference SQL (DuckDB over the raw tables as views).
_INCIDENT_PLACES = (
    f"SELECT {S.city('cidade')} AS cidade, {S.state('estado')} AS estado, recebido_em, id_ocorrencia "
    f"FROM ocorrencias_tecnicas WHERE {S.state('estado')} IS NOT NULL"
)
_STORED = f"SELECT {S.city('cidade')} AS cidade, {S.state('estado')} AS estado FROM dim_localidade"

NORMALIZE_PLACE_SPELLINGS_SQL = (
    f"SELECT cidade, estado, {S.city('cidade')} AS cidade_norm, {S.state('estado')} AS estado_norm, count(*) AS linhas "
    f"FROM (SELECT cidade, estado FROM clientes UNION ALL SELECT cidade, estado FROM ocorrencias_tecnicas) GROUP BY 1, 2"
)

FIND_NEW_LOCATIONS_SQL = (
    f"SELECT i.cidade, i.estado, NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.estado = i.estado) AS estado_novo, "
    f"count(*) AS ocorrencias FROM ({_INCIDENT_PLACES}) i "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.cidade = i.cidade AND s.estado = i.estado) GROUP BY 1, 2, 3"
)

FIND_NEW_STATES_SQL = (
    f"SELECT estado, count(*) AS linhas FROM (SELECT {S.state('estado')} AS estado FROM ocorrencias_tecnicas "
    f"UNION ALL SELECT {S.state('estado')} FROM clientes) r WHERE estado IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.estado = r.estado) GROUP BY 1"
)

LOOKUP_LOCATION_KEYS_SQL = (
    f"SELECT o.id_ocorrencia, o.cidade, o.estado, d.id_cidade, d.id_estado, d.id_cidade_estado FROM "
    f"(SELECT id_ocorrencia, {S.city('cidade')} AS cidade, {S.state('estado')} AS estado FROM ocorrencias_tecnicas) o "
    f"LEFT JOIN dim_localidade d ON o.cidade = d.cidade AND o.estado = d.estado"
)

ASSIGN_SERIAL_LOCATION_IDS_SQL = (
    "SELECT row_number() OVER (ORDER BY estado NULLS LAST, cidade NULLS LAST, id_cidade, id_estado, id_cidade_estado) "
    "AS id_localidade, cidade, estado, id_cidade, id_estado, id_cidade_estado FROM dim_localidade"
)

LEGACY_COMPOSITE_KEY_COLLISIONS_SQL = (
    "SELECT id_cidade_estado, count(*) AS lugares, list_sort(list(cidade || '/' || estado)) AS cidades "
    "FROM dim_localidade GROUP BY 1 HAVING count(*) >= 2"
)

EXPORT_DIMENSION_LEGACY_KEYS_SQL = (
    "SELECT cidade, estado, printf('%03d', id_cidade) AS cidade_txt, printf('%02d', id_estado) AS estado_txt, "
    "printf('%03d', id_cidade) || printf('%02d', id_estado) AS composta_txt FROM dim_localidade"
)

BUILD_LOCATION_DIM_SQL = (
    f"WITH p AS (SELECT DISTINCT {S.city('cidade')} AS cidade, {S.state('estado')} AS estado FROM clientes "
    f"WHERE {S.state('estado')} IS NOT NULL), "
    f"c AS (SELECT cidade, row_number() OVER (ORDER BY cidade) AS id_cidade FROM (SELECT DISTINCT cidade FROM p)), "
    f"s AS (SELECT estado, row_number() OVER (ORDER BY estado) AS id_estado FROM (SELECT DISTINCT estado FROM p)) "
    f"SELECT p.cidade, p.estado, c.id_cidade, s.id_estado, c.id_cidade * 100 + s.id_estado AS id_cidade_estado "
    f"FROM p JOIN c USING (cidade) JOIN s USING (estado)"
)

EXTEND_LOCATION_DIM_SQL = (
    f"WITH f AS (SELECT * FROM ({_INCIDENT_PLACES}) QUALIFY row_number() OVER "
    f"(PARTITION BY cidade, estado ORDER BY recebido_em, id_ocorrencia) = 1), "
    f"n AS (SELECT *, row_number() OVER (ORDER BY recebido_em, id_ocorrencia, cidade, estado) AS k FROM f "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.cidade = f.cidade AND s.estado = f.estado)), "
    f"ns AS (SELECT estado, row_number() OVER (ORDER BY min(k)) + (SELECT coalesce(max(id_estado), 0) FROM dim_localidade) "
    f"AS id_estado FROM n WHERE NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.estado = n.estado) GROUP BY 1), "
    f"st AS (SELECT {S.state('estado')} AS estado, min(id_estado) AS id_estado FROM dim_localidade GROUP BY 1 "
    f"UNION ALL SELECT estado, id_estado FROM ns) "
    f"SELECT cidade, estado, id_cidade, id_estado, id_cidade_estado FROM dim_localidade UNION ALL "
    f"SELECT n.cidade, n.estado, (SELECT coalesce(max(id_cidade), 0) FROM dim_localidade) + n.k AS id_cidade, st.id_estado, "
    f"((SELECT coalesce(max(id_cidade), 0) FROM dim_localidade) + n.k) * 100 + st.id_estado FROM n JOIN st USING (estado)"
)

INCIDENTS_AT_NEW_PLACES_SQL = (
    f"WITH r AS (SELECT {S.city('cidade')} AS cidade, {S.state('estado')} AS estado FROM "
    f"(SELECT DISTINCT * FROM ocorrencias_tecnicas) WHERE {S.state('estado')} IS NOT NULL), "
    f"f AS (SELECT r.*, NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.cidade = r.cidade AND s.estado = r.estado) AS novo FROM r) "
    f"SELECT estado, count(*) AS ocorrencias, count(*) FILTER (WHERE novo) AS em_lugar_novo, "
    f"count(DISTINCT cidade) FILTER (WHERE novo) AS lugares_novos, "
    f"NOT EXISTS (SELECT 1 FROM ({_STORED}) s WHERE s.estado = f.estado) AS estado_novo FROM f GROUP BY estado"
)

PUBLISH_LOCATION_DIMENSION_SQL = (
    f"WITH d AS ({EXTEND_LOCATION_DIM_SQL}), f AS (SELECT estado, cidade, concat_ws(',', "
    + ", ".join(f"CASE WHEN regexp_matches({c}, '[,\"\\r\\n]') THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"
                for c in ("cidade", "estado"))
    + ", id_cidade, id_estado, id_cidade_estado) AS texto FROM d) "
    "SELECT 1 AS linha, 'cidade,estado,id_cidade,id_estado,id_cidade_estado' AS texto UNION ALL "
    "SELECT 1 + row_number() OVER (ORDER BY estado, cidade), texto FROM f"
)
