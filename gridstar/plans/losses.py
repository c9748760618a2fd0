"""Energy loss reports per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.functions import sql_text as S
from gridstar.functions.dates import parse_date_text, year_month
from gridstar.operators.dedup import drop_exact_duplicates
from gridstar.operators.dimension import normalize_places
from gridstar.operators.sizing import broadcast_if_small
from gridstar.plans.conform import clean_losses
from gridstar.plans.readings import placed_monthly
from gridstar.sources import tables


def dated_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loss rows with clean state and month; null state or date left out."""
    rows = clean_losses(tables.perdas(spark, source_dir))
    return rows.where(F.col("estado").isNotNull() & F.col("data_perda").isNotNull()).withColumn(
        "mes", year_month("data_perda")
    )


def monthly_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    return dated_losses(spark, source_dir).groupBy("estado", "mes").agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum("perda_tecnica_kwh").alias("tecnica"),
        F.sum("perda_nao_tecnica_kwh").alias("nao_tecnica"),
    )


def monthly_losses_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technical and non-technical losses per state and month, with the non-technical share."""
    states = tables.dim_localidade(spark, source_dir).groupBy("estado").agg(F.min("id_estado").alias("id_estado"))
    total = F.col("tecnica") + F.col("nao_tecnica")
    return monthly_losses(spark, source_dir).join(broadcast_if_small(states), "estado", "left").select(
        "estado", "mes", "id_estado", "registros", "tecnica", "nao_tecnica",
        F.when(total != 0, F.col("nao_tecnica") / total).alias("parcela_nao_tecnica"),
    )


def loss_totals_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly loss totals per state ranked within the year."""
    yearly = dated_losses(spark, source_dir).groupBy("estado", F.year("data_perda").alias("ano")).agg(
        F.coalesce(F.sum("perda_tecnica_kwh"), F.lit(0.0)).alias("tecnica"),
        F.coalesce(F.sum("perda_nao_tecnica_kwh"), F.lit(0.0)).alias("nao_tecnica"),
    ).withColumn("total", F.col("tecnica") + F.col("nao_tecnica"))
    return yearly.withColumn("posicao", F.rank().over(Window.partitionBy("ano").orderBy(F.desc("total"))).cast("int"))


def losses_by_place_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Losses per city and month, summed over the feeders there, with the non-technical share."""
    rows = normalize_places(drop_exact_duplicates(tables.read_table(spark, source_dir, "perdas_localidade")))
    dated = rows.withColumn("mes", year_month(parse_date_text("data_perda"))).where(
        F.col("estado").isNotNull() & F.col("mes").isNotNull())
    # Feeders are first merged to one row each, so a hot city is counted from few rows.
    feeders = dated.groupBy("estado", "cidade", "mes", "id_alimentador").agg(
        F.sum("perda_tecnica_kwh").alias("tecnica"), F.sum("perda_nao_tecnica_kwh").alias("nao_tecnica"))
    total = F.col("tecnica") + F.col("nao_tecnica")
    return feeders.groupBy("estado", "cidade", "mes").agg(
        F.count("id_alimentador").alias("alimentadores"),
        F.sum("tecnica").alias("tecnica"), F.sum("nao_tecnica").alias("nao_tecnica"),
    ).withColumn("parcela_nao_tecnica", F.when(total != 0, F.col("nao_tecnica") / total))


def losses_vs_consumption_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly losses against billed consumption per state: loss share of energy delivered."""
    losses = dated_losses(spark, source_dir).groupBy("estado", "mes").agg(
        F.sum(F.coalesce("perda_tecnica_kwh", F.lit(0.0)) + F.coalesce("perda_nao_tecnica_kwh", F.lit(0.0))).alias("perdas")
    )
    consumption = placed_monthly(spark, source_dir).groupBy("estado", "mes").agg(F.sum("consumo").alias("consumo"))
    joined = losses.join(consumption, ["estado", "mes"], "full")
    denom = F.col("perdas") + F.col("consumo")
    return joined.select("estado", "mes", "perdas", "consumo", F.when(denom != 0, F.col("perdas") / denom).alias("indice"))


# Reference SQL (DuckDB over the raw tables as views).
_LOSSES = (
    f"SELECT {S.state('estado')} AS estado, {S.parse_date('data_perda')} AS data, perda_tecnica_kwh, "
    f"perda_nao_tecnica_kwh FROM (SELECT DISTINCT * FROM perdas_energia)"
)
_DATED_LOSSES = f"SELECT *, {S.year_month('data')} AS mes FROM ({_LOSSES}) WHERE estado IS NOT NULL AND data IS NOT NULL"

MONTHLY_LOSSES_BY_STATE_SQL = (
    f"WITH m AS (SELECT estado, mes, count(*) AS registros, sum(perda_tecnica_kwh) AS tecnica, "
    f"sum(perda_nao_tecnica_kwh) AS nao_tecnica FROM ({_DATED_LOSSES}) GROUP BY 1, 2), "
    f"s AS (SELECT estado, min(id_estado) AS id_estado FROM dim_localidade GROUP BY 1) "
    f"SELECT m.estado, m.mes, s.id_estado, m.registros, m.tecnica, m.nao_tecnica, "
    f"CASE WHEN m.tecnica + m.nao_tecnica <> 0 THEN m.nao_tecnica / (m.tecnica + m.nao_tecnica) END AS parcela_nao_tecnica "
    f"FROM m LEFT JOIN s ON m.estado = s.estado"
)

LOSS_TOTALS_BY_STATE_YEAR_SQL = (
    f"WITH y AS (SELECT estado, CAST(year(data) AS INTEGER) AS ano, coalesce(sum(perda_tecnica_kwh), 0) AS tecnica, "
    f"coalesce(sum(perda_nao_tecnica_kwh), 0) AS nao_tecnica FROM ({_DATED_LOSSES}) GROUP BY 1, 2) "
    f"SELECT estado, ano, tecnica, nao_tecnica, tecnica + nao_tecnica AS total, "
    f"CAST(rank() OVER (PARTITION BY ano ORDER BY tecnica + nao_tecnica DESC) AS INTEGER) AS posicao FROM y"
)

LOSSES_VS_CONSUMPTION_BY_STATE_MONTH_SQL = (
    f"WITH l AS (SELECT estado, mes, sum(coalesce(perda_tecnica_kwh, 0) + coalesce(perda_nao_tecnica_kwh, 0)) AS perdas "
    f"FROM ({_DATED_LOSSES}) GROUP BY 1, 2), "
    f"c AS (SELECT estado, {S.year_month('data')} AS mes, sum(consumo_kwh) AS consumo FROM ({S.PLACED_READINGS}) GROUP BY 1, 2) "
    f"SELECT coalesce(l.estado, c.estado) AS estado, coalesce(l.mes, c.mes) AS mes, l.perdas, c.consumo, "
    f"CASE WHEN l.perdas + c.consumo <> 0 THEN l.perdas / (l.perdas + c.consumo) END AS indice "
    f"FROM l FULL OUTER JOIN c ON l.estado = c.estado AND l.mes = c.mes"
)
