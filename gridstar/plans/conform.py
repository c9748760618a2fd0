"""Conform jobs: clean each raw dataset and stamp location keys on it.

The cleaning functions are pure DataFrame transforms; the ``conform_*`` jobs
read a source folder, write the cleaned table (and dimension snapshot) under
the session's output root and return what they wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.functions import sql_text as S
from gridstar.functions.dates import format_dmy, parse_date_text
from gridstar.functions.text import clean_person_name, normalize_city, normalize_state
from gridstar.operators.dedup import drop_exact_duplicates
from gridstar.operators.dimension import (
    DIM_COLUMNS,
    attach_location_keys,
    attach_state_key,
    build_location_dim,
    extend_location_dim,
    first_appearance,
)
from gridstar.session import job_dir
from gridstar.sources import tables
from gridstar.sources.sinks import write_parquet
from gridstar.sources.snapshots import write_snapshot

KEYS = ("id_cidade", "id_estado", "id_cidade_estado")
CUSTOMER_COLUMNS = ("id_cliente", "nome_cliente", "cidade", "estado", "tipo_cliente", "data_adesao") + KEYS
INCIDENT_COLUMNS = (
    "id_ocorrencia", "data_ocorrencia", "cidade", "estado", "tipo_ocorrencia",
    "tempo_reparo_h", "observacao", "recebido_em",
) + KEYS
LOSS_COLUMNS = ("id_perda", "data_perda", "estado", "perda_tecnica_kwh", "perda_nao_tecnica_kwh", "id_estado")
READING_COLUMNS = ("id_medicao", "id_cliente", "data_medicao", "consumo_kwh", "tipo_medicao", "recebido_em")

# Order of first appearance: batch number, arrival time, then row id.
CUSTOMER_BATCH = 1
INCIDENT_BATCH = 2


def customer_columns(rows: DataFrame) -> DataFrame:
    """Names, places and join dates of customer rows cleaned."""
    return rows.withColumns({
        "nome_cliente": clean_person_name("nome_cliente"),
        "cidade": normalize_city("cidade"),
        "estado": normalize_state("estado"),
        "data_adesao": parse_date_text("data_adesao"),
    })


def incident_columns(rows: DataFrame) -> DataFrame:
    """Places and dates of incident rows cleaned; other columns pass through."""
    return rows.withColumns({
        "cidade": normalize_city("cidade"),
        "estado": normalize_state("estado"),
        "data_ocorrencia": parse_date_text("data_ocorrencia"),
    })


def loss_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"estado": normalize_state("estado"), "data_perda": parse_date_text("data_perda")})


def reading_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumn("data_medicao", parse_date_text("data_medicao"))


# A column holds dates when its name contains one of these words, in any case.
DATE_NAME_WORDS = ("data", "date")
DATE_CAPABLE_TYPES = (T.StringType, T.DateType, T.TimestampType)


def date_columns(df: DataFrame, names: tuple[str, ...] | None = None) -> list[str]:
    """Columns to read as dates: the given ``names``, else text, date and timestamp
    columns whose name contains one of ``DATE_NAME_WORDS``."""
    if names is not None:
        return [c for c in df.columns if c in names]
    pattern = re.compile("|".join(DATE_NAME_WORDS), re.IGNORECASE)
    return [f.name for f in df.schema.fields
            if pattern.search(f.name) and isinstance(f.dataType, DATE_CAPABLE_TYPES)]


def conform_table(raw: DataFrame, role: str | None = None, keep: tuple[str, ...] = (),
                  dates: tuple[str, ...] | None = None) -> DataFrame:
    """The cleaning every dataset shares, whatever its columns.

    Exact repeats are dropped first, over every column but ``keep`` (columns
    such as a line number that tell repeats apart).  Each place or name rule
    runs only when its column is present: ``cidade`` and ``estado`` are
    normalised for every dataset, ``nome_cliente`` is cleaned for customer
    rows.  Date columns (see ``date_columns``) are parsed leniently and
    rendered as dd/MM/yyyy text; an unreadable date becomes null.  A kept
    column carries the smallest value among a row's repeats.
    """
    data = [c for c in raw.columns if c not in keep]
    rows = raw.groupBy(*data).agg(*[F.min(c).alias(c) for c in keep]) if keep else drop_exact_duplicates(raw)
    rules = {}
    if "cidade" in data:
        rules["cidade"] = normalize_city("cidade")
    if "estado" in data:
        rules["estado"] = normalize_state("estado")
    if role == "clientes" and "nome_cliente" in data:
        rules["nome_cliente"] = clean_person_name("nome_cliente")
    for c in date_columns(rows.select(*data), dates):
        rules[c] = format_dmy(parse_date_text(c))
    return rows.withColumns(rules).select(*raw.columns)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Exact repeats removed, then names, places and join dates cleaned."""
    return customer_columns(drop_exact_duplicates(raw))


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Exact repeats removed before cleaning, then places and dates cleaned."""
    return incident_columns(drop_exact_duplicates(raw))


def clean_losses(raw: DataFrame) -> DataFrame:
    return loss_columns(drop_exact_duplicates(raw))


def clean_readings(raw: DataFrame) -> DataFrame:
    """The common path only: exact repeats removed, reading date parsed."""
    return reading_columns(drop_exact_duplicates(raw)).select(*READING_COLUMNS)


def customer_arrivals(raw: DataFrame, batch: int = CUSTOMER_BATCH) -> DataFrame:
    """Customer places with first appearance by smallest id_cliente."""
    rows = raw.select(
        normalize_city("cidade").alias("cidade"), normalize_state("estado").alias("estado"), "id_cliente"
    ).where(F.col("estado").isNotNull())
    order = F.struct(
        F.lit(batch).alias("lote"), F.lit(None).cast("timestamp").alias("ts"), F.col("id_cliente").alias("id")
    )
    return first_appearance(rows, order)


def incident_arrivals(raw: DataFrame, batch: F.Column | int = INCIDENT_BATCH) -> DataFrame:
    """Incident places with first appearance by earliest recebido_em, then id."""
    lote = batch if isinstance(batch, F.Column) else F.lit(batch)
    rows = raw.select(
        normalize_city("cidade").alias("cidade"), normalize_state("estado").alias("estado"),
        "recebido_em", "id_ocorrencia", lote.alias("_lote"),
    ).where(F.col("estado").isNotNull())
    order = F.struct(F.col("_lote").alias("lote"), F.col("recebido_em").alias("ts"), F.col("id_ocorrencia").alias("id"))
    return first_appearance(rows, order)


def key_customers(cleaned: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    return attach_location_keys(cleaned, dim, dim_rows).select(*CUSTOMER_COLUMNS)


def key_incidents(cleaned: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    return attach_location_keys(cleaned, dim, dim_rows).select(*INCIDENT_COLUMNS)


def key_losses(cleaned: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    return attach_state_key(cleaned, dim, dim_rows).select(*LOSS_COLUMNS)


def extended_dimension(stored: DataFrame, arrivals: DataFrame, root: str) -> DataFrame:
    """Extend ``stored`` and write a new snapshot; skip the write when nothing is new."""
    return extended_dimension_sized(stored, arrivals, root)[0]


def extended_dimension_sized(stored: DataFrame, arrivals: DataFrame, root: str) -> tuple[DataFrame, int | None]:
    """As ``extended_dimension``, with the snapshot's row count observed on its write.

    The count is None when nothing was new and no snapshot was written.
    """
    merged, added = extend_location_dim(stored, arrivals)
    if added == 0:
        return stored.select(*DIM_COLUMNS), None
    rows = Observation("dim_localidade_linhas")
    dim = write_snapshot(merged.observe(rows, F.count(F.lit(1)).alias("n")), root)
    return dim, rows.get["n"]


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the customer register, build the location dimension from its places and key it.

    Writes the dimension as a new snapshot and the cleaned customers table.
    """
    out = job_dir(spark, "conform_customers")
    cleaned = clean_customers(tables.clientes(spark, source_dir))
    dim = write_snapshot(build_location_dim(cleaned.where(F.col("estado").isNotNull())), f"{out}/dim_localidade")
    return write_parquet(key_customers(cleaned, dim), f"{out}/clientes")


def conform_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean incidents, extend the stored dimension with unseen places and key them."""
    out = job_dir(spark, "conform_incidents")
    raw = tables.ocorrencias(spark, source_dir)
    dim, dim_rows = extended_dimension_sized(
        tables.dim_localidade(spark, source_dir), incident_arrivals(raw), f"{out}/dim_localidade"
    )
    return write_parquet(key_incidents(clean_incidents(raw), dim, dim_rows), f"{out}/ocorrencias_tecnicas")


def conform_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean monthly state losses and attach the stored dimension's state key."""
    out = job_dir(spark, "conform_losses")
    cleaned = clean_losses(tables.perdas(spark, source_dir))
    return write_parquet(key_losses(cleaned, tables.dim_localidade(spark, source_dir)), f"{out}/perdas_energia")


def conform_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean meter readings with the common path and write them."""
    out = job_dir(spark, "conform_readings")
    return write_parquet(clean_readings(tables.medicoes(spark, source_dir)), f"{out}/medicoes_energia")


# Reference SQL (DuckDB over the raw tables as views).
CONFORM_LOSSES_SQL = (
    f"SELECT p.id_perda, p.data_perda, p.estado, p.perda_tecnica_kwh, p.perda_nao_tecnica_kwh, s.id_estado FROM "
    f"(SELECT id_perda, {S.parse_date('data_perda')} AS data_perda, {S.state('estado')} AS estado, perda_tecnica_kwh, "
    f"perda_nao_tecnica_kwh FROM (SELECT DISTINCT * FROM perdas_energia)) p LEFT JOIN "
    f"(SELECT estado, min(id_estado) AS id_estado FROM dim_localidade GROUP BY 1) s ON p.estado = s.estado"
)
