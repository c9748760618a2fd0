"""Customer register reports: cleaned names, join months and conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions import sql_text as S
from gridstar.functions.dates import parse_date_text, year_month
from gridstar.functions.text import clean_person_name, normalize_state
from gridstar.operators.dedup import differing_columns, drop_exact_duplicates
from gridstar.sources import tables


def clean_person_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw customer name with its cleaned form and row count."""
    names = tables.clientes(spark, source_dir).groupBy("nome_cliente").agg(F.count(F.lit(1)).alias("linhas"))
    return names.select("nome_cliente", clean_person_name("nome_cliente").alias("limpo"), "linhas")


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers joining per month and state, each id once at its earliest join date."""
    rows = drop_exact_duplicates(tables.clientes(spark, source_dir)).select(
        "id_cliente", normalize_state("estado").alias("estado"), parse_date_text("data_adesao").alias("data")
    ).where(F.col("data").isNotNull())
    first = rows.groupBy("id_cliente").agg(
        F.min(F.struct("data", F.col("estado").isNull().alias("_n"), "estado")).alias("_f")
    )
    return first.groupBy(year_month("_f.data").alias("mes"), F.col("_f.estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("novos")
    )


def conflicting_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids sent with differing contents, and which columns differ."""
    return differing_columns(tables.clientes(spark, source_dir), "id_cliente")


# Reference SQL (DuckDB over the raw tables as views).
NEW_CUSTOMERS_BY_MONTH_SQL = (
    f"WITH r AS (SELECT id_cliente, {S.state('estado')} AS estado, {S.parse_date('data_adesao')} AS data "
    f"FROM (SELECT DISTINCT * FROM clientes)), f AS (SELECT * FROM r WHERE data IS NOT NULL QUALIFY row_number() OVER "
    f"(PARTITION BY id_cliente ORDER BY data, estado NULLS LAST) = 1) "
    f"SELECT {S.year_month('data')} AS mes, estado, count(*) AS novos FROM f GROUP BY 1, 2"
)

_CUSTOMER_COLUMNS = ("nome_cliente", "cidade", "estado", "tipo_cliente", "data_adesao")
CONFLICTING_CUSTOMER_RECORDS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM clientes), g AS (SELECT id_cliente, count(*) AS versoes, "
    + ", ".join(
        f"(min({c}) IS DISTINCT FROM max({c}) OR (count({c}) > 0 AND count({c}) < count(*))) AS d_{c}"
        for c in _CUSTOMER_COLUMNS
    )
    + " FROM d GROUP BY 1 HAVING count(*) >= 2) SELECT id_cliente, versoes, list_filter(["
    + ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in _CUSTOMER_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS colunas_diferentes FROM g"
)
