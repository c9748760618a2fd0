"""Data quality jobs run before a load: profiles, keys, references and types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.functions import sql_text as S
from gridstar.functions.dates import format_dmy, parse_date_text
from gridstar.functions.text import is_blank, trim_unicode
from gridstar.operators.checks import check_column_types_of, duplicate_keys, orphan_references
from gridstar.operators.dedup import drop_exact_duplicates
from gridstar.operators.dimension import attach_location_keys, attach_state_key, normalize_places
from gridstar.plans.conform import customer_columns, incident_columns, loss_columns, reading_columns
from gridstar.sources import tables

DATE_COLUMNS = {
    "clientes": "data_adesao",
    "ocorrencias_tecnicas": "data_ocorrencia",
    "perdas_energia": "data_perda",
    "medicoes_energia": "data_medicao",
}


def parse_date_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw date text of the four raw tables, parsed and rendered."""
    texts = reduce(DataFrame.union, [
        tables.read_table(spark, source_dir, t).select(F.col(c).alias("bruto")) for t, c in DATE_COLUMNS.items()
    ]).where(F.col("bruto").isNotNull()).distinct()
    return texts.withColumn("data", parse_date_text("bruto")).withColumn("texto", format_dmy("data"))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated key values of each raw table after exact repeats are removed."""
    parts = [
        duplicate_keys(drop_exact_duplicates(tables.read_table(spark, source_dir, t)), key).select(
            F.lit(t).alias("tabela"), F.col(key).alias("chave"), "linhas"
        )
        for t, key in tables.PRIMARY_KEYS.items()
    ]
    return reduce(DataFrame.union, parts)


def check_reading_customer_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading customer ids that name no customer, with reading counts."""
    return orphan_references(
        tables.medicoes(spark, source_dir), "id_cliente", tables.clientes(spark, source_dir), "id_cliente"
    ).select("id_cliente", "leituras", "primeira_leitura")


def cleaned_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Raw tables after the conform jobs' cleaning, the raw row kept beside as ``_bruto``."""
    cleaners = {
        "clientes": customer_columns, "ocorrencias_tecnicas": incident_columns,
        "perdas_energia": loss_columns, "medicoes_energia": reading_columns,
    }
    out = {}
    for t in tables.DATASETS:
        distinct = drop_exact_duplicates(tables.read_table(spark, source_dir, t))
        out[t] = cleaners[t](distinct.withColumn("_bruto", F.struct(*distinct.columns)))
    return out


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that would not fit their warehouse column types after cleaning."""
    parts = [check_column_types_of(t, df, tables.PRIMARY_KEYS[t], DATE_COLUMNS[t]) for t, df in
             cleaned_tables(spark, source_dir).items()]
    return reduce(DataFrame.union, parts)


PROFILED = ("clientes", "medicoes_energia", "ocorrencias_tecnicas", "perdas_energia", "dim_localidade")


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and blank texts of every raw column.

    Counts of rows, nulls and blanks come from one pass per table.  Distinct
    values are counted per column on a one-column projection, so each column
    shuffles only its own distinct values; several distinct counts in one
    aggregate would copy every row once per column.
    """
    parts = []
    for t in PROFILED:
        df = tables.read_table(spark, source_dir, t)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
            blank = F.count(F.when(is_blank(c), 1)) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
            aggs.append(blank.alias(f"v_{f.name}"))
        n = len(df.schema.fields)
        pieces = ", ".join(f"'{f.name}', `n_{f.name}`, `v_{f.name}`" for f in df.schema.fields)
        stats = df.agg(*aggs).selectExpr(f"stack({n}, {pieces}) AS (coluna, nulos, vazios)", "_rows AS linhas")
        distinct = reduce(DataFrame.union, [
            df.select(f.name).where(F.col(f.name).isNotNull()).distinct().groupBy(F.lit(f.name).alias("coluna")).agg(
                F.count(F.lit(1)).alias("distintos"))
            for f in df.schema.fields
        ])
        parts.append(stats.join(distinct, "coluna", "left").select(
            F.lit(t).alias("tabela"), "coluna", "linhas", "nulos",
            F.coalesce("distintos", F.lit(0)).alias("distintos"), "vazios",
        ))
    return reduce(DataFrame.union, parts)


def state_code_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw state values that are not two letters once trimmed and upper-cased."""
    parts = []
    for t in ("clientes", "ocorrencias_tecnicas", "perdas_energia"):
        df = tables.read_table(spark, source_dir, t)
        bad = F.col("estado").isNull() | ~F.upper(trim_unicode("estado")).rlike("^[A-Z]{2}$")
        parts.append(df.where(bad).groupBy("estado").agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(t).alias("tabela"), "estado", "linhas"
        ))
    return reduce(DataFrame.union, parts)


def reconcile_raw_vs_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts from raw to cleaned per dataset, with rows left without keys or dates."""
    dim = tables.dim_localidade(spark, source_dir)
    cleaned = cleaned_tables(spark, source_dir)
    parts = []
    for t in tables.DATASETS:
        raw_rows = tables.read_table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("brutas")).select(
            F.lit(t).alias("dataset"), "brutas")
        df = cleaned[t]
        if t in ("clientes", "ocorrencias_tecnicas"):
            keyed = attach_location_keys(df, dim)
            no_key = F.col("id_cidade_estado").isNull()
        elif t == "perdas_energia":
            keyed = attach_state_key(df, dim)
            no_key = F.col("id_estado").isNull()
        else:
            keyed, no_key = df, F.lit(False)
        stats = keyed.agg(
            F.count(F.lit(1)).alias("limpas"),
            F.count(F.when(no_key, 1)).alias("sem_chave"),
            F.count(F.when(F.col(DATE_COLUMNS[t]).isNull(), 1)).alias("sem_data"),
        ).withColumn("dataset", F.lit(t))
        parts.append(raw_rows.join(stats, "dataset").select(
            "dataset", "brutas", (F.col("brutas") - F.col("limpas")).alias("repetidas"),
            "limpas", "sem_chave", "sem_data",
        ))
    return reduce(DataFrame.union, parts)


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings per normalised place over customers and incidents."""
    raw = tables.clientes(spark, source_dir).select("cidade", "estado").union(
        tables.ocorrencias(spark, source_dir).select("cidade", "estado")
    ).withColumn("bruta", F.col("cidade"))
    rows = normalize_places(raw).where(F.col("estado").isNotNull())
    per_spelling = rows.groupBy("cidade", "estado", "bruta").agg(F.count(F.lit(1)).alias("_n"))
    most = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("bruta").isNotNull().alias("_set"), F.col("bruta")))
    return per_spelling.groupBy("cidade", "estado").agg(
        F.count(F.lit(1)).alias("grafias"), F.sum("_n").alias("linhas"), most.alias("_m")
    ).select("cidade", "estado", "grafias", "linhas", F.col("_m.bruta").alias("mais_comum"))


# Reference SQL (DuckDB over the raw tables as views).
PARSE_DATE_TEXTS_SQL = (
    f"SELECT bruto, {S.parse_date('bruto')} AS data, strftime({S.parse_date('bruto')}, '%d/%m/%Y') AS texto FROM "
    f"(SELECT DISTINCT bruto FROM (SELECT data_adesao AS bruto FROM clientes UNION ALL SELECT data_ocorrencia FROM "
    f"ocorrencias_tecnicas UNION ALL SELECT data_perda FROM perdas_energia UNION ALL SELECT data_medicao FROM "
    f"medicoes_energia) WHERE bruto IS NOT NULL)"
)

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, {k} AS chave, count(*) AS linhas FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1"
    for t, k in tables.PRIMARY_KEYS.items()
)

STATE_CODE_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, estado, count(*) AS linhas FROM {t} WHERE estado IS NULL OR NOT "
    f"regexp_full_match(upper({S.trim('estado')}), '[A-Z]{{2}}') GROUP BY estado"
    for t in ("clientes", "ocorrencias_tecnicas", "perdas_energia")
)

CITY_SPELLING_VARIANTS_SQL = (
    f"WITH r AS (SELECT cidade AS bruta, {S.city('cidade')} AS cidade, {S.state('estado')} AS estado FROM "
    f"(SELECT cidade, estado FROM clientes UNION ALL SELECT cidade, estado FROM ocorrencias_tecnicas)), "
    f"s AS (SELECT cidade, estado, bruta, count(*) AS n FROM r WHERE estado IS NOT NULL GROUP BY 1, 2, 3) "
    f"SELECT cidade, estado, count(*) OVER p AS grafias, sum(n) OVER p AS linhas, bruta AS mais_comum FROM s "
    f"WINDOW p AS (PARTITION BY cidade, estado) "
    f"QUALIFY row_number() OVER (PARTITION BY cidade, estado ORDER BY n DESC, bruta NULLS FIRST) = 1"
)

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, '{f.name}' AS coluna, count(*) AS linhas, count(*) - count({f.name}) AS nulos, "
    f"count(DISTINCT {f.name}) AS distintos, "
    + (f"count(*) FILTER (WHERE {S.trim(f.name)} = '')" if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)")
    + f" AS vazios FROM {t}"
    for t in PROFILED for f in tables.SCHEMAS[t].fields
)
