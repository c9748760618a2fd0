"""Meter reading jobs: current versions, consumption reports and loads.

Readings are the largest table and one industrial customer holds about a
tenth of them, so every report aggregates per (customer, period) first, with
map-side combine, and only then joins the customer register.  The register
side is one row per customer and the readings side one row per customer and
period, so no join ever sees raw readings of a hot customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.functions import sql_text as S
from gridstar.functions.dates import months_between_labels, parse_date_text, utc_date, year_month
from gridstar.functions.text import normalize_city, normalize_kind, normalize_state
from gridstar.operators.dedup import drop_exact_duplicates, latest_per_key
from gridstar.operators.ranking import top_k_per_group
from gridstar.operators.skew import join_lookup
from gridstar.plans.conform import READING_COLUMNS, clean_readings
from gridstar.session import job_dir, materialize
from gridstar.sources import tables
from gridstar.sources.sinks import write_parquet

# Tie-break order for versions of one reading id: latest receipt wins, then
# greatest consumption, date text, kind text and customer id (nulls lowest).
VERSION_ORDER = ("recebido_em", "consumo_kwh", "data_medicao", "tipo_medicao", "id_cliente")

# Rank accuracy of the quantile sketches (KLL k parameter).
SKETCH_K = 4000


def current_readings(raw: DataFrame) -> DataFrame:
    """One row per id_medicao: the most recently received version."""
    return latest_per_key(raw, "id_medicao", list(VERSION_ORDER))


def usable_readings(raw: DataFrame) -> DataFrame:
    """Current readings with parsed date; null customer, date or amount left out."""
    cur = current_readings(raw).withColumn("data", parse_date_text("data_medicao"))
    return cur.where(F.col("id_cliente").isNotNull() & F.col("data").isNotNull() & F.col("consumo_kwh").isNotNull())


def monthly_by_customer(raw: DataFrame) -> DataFrame:
    """Monthly reading count and consumption per customer."""
    return (
        usable_readings(raw)
        .groupBy("id_cliente", year_month("data").alias("mes"))
        .agg(F.count(F.lit(1)).alias("leituras"), F.sum("consumo_kwh").alias("consumo"))
    )


def customer_places(raw_customers: DataFrame) -> DataFrame:
    """One place per customer id: the row with the smallest (estado, cidade), nulls last."""
    rows = drop_exact_duplicates(raw_customers).select(
        "id_cliente", normalize_state("estado").alias("estado"), normalize_city("cidade").alias("cidade")
    )
    pick = F.min(F.struct(F.col("estado").isNull().alias("_n"), "estado", "cidade")).alias("_p")
    return rows.groupBy("id_cliente").agg(pick).select("id_cliente", "_p.estado", "_p.cidade")


def customer_classes(raw_customers: DataFrame) -> DataFrame:
    """One class per customer id: the smallest normalised tipo_cliente, nulls last."""
    return raw_customers.groupBy("id_cliente").agg(F.min(normalize_kind("tipo_cliente")).alias("classe"))


def placed_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly consumption per customer joined to the customer's known place."""
    monthly = monthly_by_customer(tables.medicoes(spark, source_dir))
    places = customer_places(tables.clientes(spark, source_dir)).where(F.col("estado").isNotNull())
    return monthly.join(places, "id_cliente")


def dedup_exact_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter readings without exact repeated rows; corrections all stay."""
    return drop_exact_duplicates(tables.medicoes(spark, source_dir))


def latest_reading_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every reading, as an upsert of corrections leaves it."""
    return current_readings(tables.medicoes(spark, source_dir)).select(*READING_COLUMNS)


def consumption_by_customer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly consumption per customer from current readings."""
    return monthly_by_customer(tables.medicoes(spark, source_dir)).select("id_cliente", "mes", "leituras", "consumo")


def consumption_by_place_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly consumption and customers read per customer place."""
    return placed_monthly(spark, source_dir).groupBy("estado", "cidade", "mes").agg(
        F.count(F.lit(1)).alias("clientes"), F.sum("consumo").alias("consumo")
    )


def consumption_by_customer_type_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly consumption, readings and customers per customer class."""
    monthly = monthly_by_customer(tables.medicoes(spark, source_dir))
    yearly = monthly.groupBy("id_cliente", F.substring("mes", 1, 4).cast("int").alias("ano")).agg(
        F.sum("leituras").alias("leituras"), F.sum("consumo").alias("consumo")
    )
    classes = customer_classes(tables.clientes(spark, source_dir))
    return yearly.join(classes, "id_cliente", "left").groupBy("classe", "ano").agg(
        F.count(F.lit(1)).alias("clientes"), F.sum("leituras").cast("long").alias("leituras"),
        F.sum("consumo").alias("consumo"),
    )


def top_consumers_per_state(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The customers with the highest yearly consumption in each state and year."""
    yearly = placed_monthly(spark, source_dir).groupBy(
        "estado", F.substring("mes", 1, 4).cast("int").alias("ano"), "id_cliente"
    ).agg(F.sum("consumo").alias("consumo"))
    top = top_k_per_group(yearly, ["estado", "ano"], [F.desc("consumo"), F.asc("id_cliente")], k, "id_cliente")
    return top.select("estado", "ano", F.col("posicao").cast("int"), "id_cliente", "consumo")


def consumption_moving_average_3m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average of each customer's monthly consumption over the month and the two before."""
    monthly = monthly_by_customer(tables.medicoes(spark, source_dir)).withColumn(
        "_idx", F.substring("mes", 1, 4).cast("int") * 12 + F.substring("mes", 6, 2).cast("int")
    )
    w = Window.partitionBy("id_cliente").orderBy("_idx").rangeBetween(-2, 0)
    return monthly.select(
        "id_cliente", "mes", "consumo",
        F.avg("consumo").over(w).alias("media_3m"), F.count(F.lit(1)).over(w).cast("int").alias("meses"),
    )


def consumption_yoy_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly consumption per customer state against the year before."""
    yearly = placed_monthly(spark, source_dir).groupBy(
        "estado", F.substring("mes", 1, 4).cast("int").alias("ano")
    ).agg(F.sum("consumo").alias("consumo"))
    prior = yearly.select("estado", (F.col("ano") + 1).alias("ano"), F.col("consumo").alias("anterior"))
    joined = yearly.join(prior, ["estado", "ano"], "left")
    return joined.select(
        "estado", "ano", "consumo", "anterior",
        F.when(F.col("anterior") != 0, (F.col("consumo") - F.col("anterior")) / F.col("anterior")).alias("variacao"),
    )


def reading_gaps_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with calendar months missing between their first and last reading."""
    monthly = monthly_by_customer(tables.medicoes(spark, source_dir))
    per = monthly.groupBy("id_cliente").agg(
        F.min("mes").alias("primeiro"), F.max("mes").alias("ultimo"), F.count(F.lit(1)).cast("int").alias("meses_com")
    )
    span = months_between_labels(F.col("ultimo"), F.col("primeiro"))
    return per.withColumn("meses_sem", (span + 1 - F.col("meses_com")).cast("int")).where(F.col("meses_sem") > 0)


def estimated_reading_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each reading kind per month, kind spellings merged."""
    rows = drop_exact_duplicates(tables.medicoes(spark, source_dir)).select(
        year_month(parse_date_text("data_medicao")).alias("mes"), normalize_kind("tipo_medicao").alias("tipo")
    ).where(F.col("mes").isNotNull())
    counts = rows.groupBy("mes", "tipo").agg(F.count(F.lit(1)).alias("leituras"))
    return counts.withColumn("parcela", F.col("leituras") / F.sum("leituras").over(Window.partitionBy("mes")))


def late_readings_report(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Readings received more than ``days`` after their date, per reading month."""
    rows = drop_exact_duplicates(tables.medicoes(spark, source_dir)).select(
        parse_date_text("data_medicao").alias("data"), "recebido_em"
    ).where(F.col("data").isNotNull())
    atraso = F.datediff(utc_date("recebido_em"), F.col("data"))
    return rows.groupBy(year_month("data").alias("mes")).agg(
        F.count(F.lit(1)).alias("leituras"),
        F.count(F.when(atraso > days, 1)).alias("atrasadas"),
        F.max(atraso).cast("int").alias("max_atraso_dias"),
    )


def approx_distinct_customers_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers read per place and year.

    Readings are first cut to distinct (customer, year) pairs with map-side
    combine, then joined to customer places and counted with HyperLogLog++.
    """
    monthly = monthly_by_customer(tables.medicoes(spark, source_dir))
    pairs = monthly.select("id_cliente", F.substring("mes", 1, 4).cast("int").alias("ano")).distinct()
    places = customer_places(tables.clientes(spark, source_dir)).where(F.col("estado").isNotNull())
    return pairs.join(places, "id_cliente").groupBy("estado", "cidade", "ano").agg(
        F.approx_count_distinct("id_cliente", 0.01).alias("clientes")
    )


def approx_consumption_quantiles_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of single readings per class and year.

    Each (customer, year) builds a mergeable KLL sketch next to its data; the
    sketches, one per customer and year, are joined to the customer class and
    merged per (class, year), so raw readings never cross the join.
    """
    rows = usable_readings(tables.medicoes(spark, source_dir)).select(
        "id_cliente", F.year("data").alias("ano"), "consumo_kwh"
    )
    sketches = rows.groupBy("id_cliente", "ano").agg(
        F.kll_sketch_agg_double("consumo_kwh", SKETCH_K).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    classes = customer_classes(tables.clientes(spark, source_dir))
    merged = sketches.join(classes, "id_cliente", "left").groupBy("classe", "ano").agg(
        F.kll_merge_agg_double("_s", SKETCH_K).alias("_s"), F.sum("_n").alias("n")
    )
    return merged.select(
        "classe", F.col("ano").cast("int"), "n",
        F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_s", F.lit(0.95)).alias("p95"),
    )


def write_readings_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write conformed readings partitioned by reading month; report rows per partition.

    Dynamic partition overwrite replaces only the months present in the input.
    Rows are range-partitioned on (month, id): a month's rows sit in few
    tasks, so each month gets few files, and a heavy month spans several
    tasks instead of one.
    """
    out = job_dir(spark, "write_readings_partitioned")
    rows = clean_readings(tables.medicoes(spark, source_dir)).withColumn("ano_mes", year_month("data_medicao"))
    (rows.repartitionByRange("ano_mes", "id_medicao").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ano_mes").parquet(f"{out}/medicoes_energia"))
    written = spark.read.parquet(f"{out}/medicoes_energia")
    return written.groupBy(F.col("ano_mes").cast("string").alias("ano_mes")).agg(F.count(F.lit(1)).alias("linhas"))


def bad_reading_reasons(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Tag each reading with the distinct reasons it cannot be loaded.

    'cliente': customer id not in the register; 'data': unreadable date;
    'consumo': null, negative or too large for decimal(15,2); 'chave': reading
    id held by another row.  Reason lookups are computed on distinct ids, and
    ``rows`` are stored ones, so that a hot customer's readings stay in place.
    """
    ids = rows.where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    orphan = ids.join(customers.select("id_cliente").distinct(), "id_cliente", "left_anti").withColumn("_orfao", F.lit(True))
    repeated = (rows.groupBy("id_medicao").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
                .select("id_medicao", F.lit(True).alias("_repetido")))
    tagged = join_lookup(rows, materialize(orphan), "id_cliente").join(repeated, "id_medicao", "left")
    consumo_bad = (F.col("consumo_kwh").isNull() | (F.col("consumo_kwh") < 0)
                   | F.col("consumo_kwh").try_cast("decimal(15,2)").isNull())
    reasons = F.array(
        F.when(F.col("_orfao"), F.lit("cliente")),
        F.when(parse_date_text("data_medicao").isNull(), F.lit("data")),
        F.when(consumo_bad, F.lit("consumo")),
        F.when(F.col("_repetido"), F.lit("chave")),
    )
    return tagged.withColumn("motivos", F.filter(reasons, lambda x: x.isNotNull())).drop("_orfao", "_repetido")


def quarantine_bad_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split readings into a loadable table and a quarantine with reasons; return the quarantine."""
    out = job_dir(spark, "quarantine_bad_readings")
    rows = materialize(drop_exact_duplicates(tables.medicoes(spark, source_dir)))
    tagged = materialize(bad_reading_reasons(rows, tables.clientes(spark, source_dir)))
    good = tagged.where(F.size("motivos") == 0).withColumn("data_medicao", parse_date_text("data_medicao"))
    write_parquet(good.select(*READING_COLUMNS), f"{out}/medicoes_energia")
    bad = tagged.where(F.size("motivos") > 0).select(
        "id_medicao", "id_cliente", "data_medicao", "consumo_kwh", "recebido_em", "motivos"
    )
    return write_parquet(bad, f"{out}/medicoes_quarentena")


# A reading is an outlier above this multiple of its customer's median.
OUTLIER_RATIO = 10.0


def consumption_outlier_readings(spark: SparkSession, source_dir: str, ratio: float = OUTLIER_RATIO) -> DataFrame:
    """Current readings far above their customer's typical consumption, or too large to load.

    The customer's median is an approximate percentile merged from partial
    aggregates, so a hot customer costs one small state per task.  A reading
    is flagged when the median is positive and the reading exceeds ``ratio``
    times it by at least 1 kWh ('acima_da_mediana'), or when it does not fit
    decimal(15,2) ('fora_do_tipo').
    """
    cur = materialize(usable_readings(tables.medicoes(spark, source_dir)).select(
        "id_medicao", "id_cliente", "data", "consumo_kwh"))
    medians = materialize(cur.groupBy("id_cliente").agg(F.percentile_approx("consumo_kwh", 0.5, 10000).alias("mediana")))
    joined = join_lookup(cur, medians, "id_cliente")
    c, m = F.col("consumo_kwh"), F.col("mediana")
    above = (m > 0) & (c > m * ratio) & (c - m >= 1)
    too_big = c.try_cast("decimal(15,2)").isNull()
    return joined.where(above | too_big).select(
        "id_medicao", "id_cliente", "data", "consumo_kwh", "mediana",
        F.when(m > 0, c / m).alias("razao"),
        F.when(too_big, F.lit("fora_do_tipo")).otherwise(F.lit("acima_da_mediana")).alias("motivo"),
    )

# Reference SQL (DuckDB over the raw tables as views) stating what the reports return.
_MONTHLY = (
    f"SELECT id_cliente, {S.year_month('data')} AS mes, count(*) AS leituras, sum(consumo_kwh) AS consumo "
    f"FROM ({S.USABLE_READINGS}) GROUP BY 1, 2"
)

CONSUMPTION_BY_CUSTOMER_MONTH_SQL = _MONTHLY

CONSUMPTION_BY_PLACE_MONTH_SQL = (
    f"SELECT estado, cidade, {S.year_month('data')} AS mes, count(DISTINCT id_cliente) AS clientes, "
    f"sum(consumo_kwh) AS consumo FROM ({S.PLACED_READINGS}) GROUP BY 1, 2, 3"
)

CONSUMPTION_BY_CUSTOMER_TYPE_YEAR_SQL = (
    f"WITH c AS (SELECT id_cliente, min({S.kind('tipo_cliente')}) AS classe FROM clientes GROUP BY 1) "
    f"SELECT c.classe, CAST(year(u.data) AS INTEGER) AS ano, count(DISTINCT u.id_cliente) AS clientes, "
    f"count(*) AS leituras, sum(u.consumo_kwh) AS consumo "
    f"FROM ({S.USABLE_READINGS}) u LEFT JOIN c ON u.id_cliente = c.id_cliente GROUP BY 1, 2"
)

TOP_CONSUMERS_PER_STATE_SQL = (
    f"WITH y AS (SELECT estado, CAST(year(data) AS INTEGER) AS ano, id_cliente, sum(consumo_kwh) AS consumo "
    f"FROM ({S.PLACED_READINGS}) GROUP BY 1, 2, 3) "
    f"SELECT estado, ano, CAST(row_number() OVER (PARTITION BY estado, ano ORDER BY consumo DESC, id_cliente) AS INTEGER) "
    f"AS posicao, id_cliente, consumo FROM y QUALIFY posicao <= 5"
)

CONSUMPTION_MOVING_AVERAGE_3M_SQL = (
    f"WITH m AS (SELECT *, CAST(substr(mes, 1, 4) AS INTEGER) * 12 + CAST(substr(mes, 6, 2) AS INTEGER) AS k "
    f"FROM ({_MONTHLY})) "
    f"SELECT a.id_cliente, a.mes, a.consumo, avg(b.consumo) AS media_3m, CAST(count(*) AS INTEGER) AS meses "
    f"FROM m a JOIN m b ON a.id_cliente = b.id_cliente AND b.k BETWEEN a.k - 2 AND a.k GROUP BY 1, 2, 3"
)

CONSUMPTION_YOY_BY_STATE_SQL = (
    f"WITH y AS (SELECT estado, CAST(year(data) AS INTEGER) AS ano, sum(consumo_kwh) AS consumo "
    f"FROM ({S.PLACED_READINGS}) GROUP BY 1, 2) "
    f"SELECT a.estado, a.ano, a.consumo, b.consumo AS anterior, "
    f"CASE WHEN b.consumo <> 0 THEN (a.consumo - b.consumo) / b.consumo END AS variacao "
    f"FROM y a LEFT JOIN y b ON a.estado = b.estado AND b.ano = a.ano - 1"
)

READING_GAPS_PER_CUSTOMER_SQL = (
    f"WITH g AS (SELECT id_cliente, min(mes) AS primeiro, max(mes) AS ultimo, CAST(count(*) AS INTEGER) AS meses_com "
    f"FROM ({_MONTHLY}) GROUP BY 1) "
    f"SELECT id_cliente, primeiro, ultimo, meses_com, CAST((CAST(substr(ultimo, 1, 4) AS INTEGER) * 12 + "
    f"CAST(substr(ultimo, 6, 2) AS INTEGER)) - (CAST(substr(primeiro, 1, 4) AS INTEGER) * 12 + "
    f"CAST(substr(primeiro, 6, 2) AS INTEGER)) + 1 - meses_com AS INTEGER) AS meses_sem FROM g WHERE meses_sem > 0"
)

ESTIMATED_READING_SHARE_SQL = (
    f"WITH r AS (SELECT {S.year_month(S.parse_date('data_medicao'))} AS mes, {S.kind('tipo_medicao')} AS tipo "
    f"FROM (SELECT DISTINCT * FROM medicoes_energia)), c AS (SELECT mes, tipo, count(*) AS leituras FROM r "
    f"WHERE mes IS NOT NULL GROUP BY 1, 2) "
    f"SELECT mes, tipo, leituras, leituras / sum(leituras) OVER (PARTITION BY mes) AS parcela FROM c"
)

LATE_READINGS_REPORT_SQL = (
    f"WITH r AS (SELECT {S.parse_date('data_medicao')} AS data, recebido_em FROM (SELECT DISTINCT * FROM medicoes_energia)) "
    f"SELECT {S.year_month('data')} AS mes, count(*) AS leituras, "
    f"count(*) FILTER (WHERE {S.utc_date('recebido_em')} - data > 30) AS atrasadas, "
    f"CAST(max({S.utc_date('recebido_em')} - data) AS INTEGER) AS max_atraso_dias FROM r WHERE data IS NOT NULL GROUP BY 1"
)

CHECK_READING_CUSTOMER_FK_SQL = (
    "SELECT id_cliente, count(*) AS leituras, min(id_medicao) AS primeira_leitura FROM medicoes_energia m "
    "WHERE id_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = m.id_cliente) "
    "GROUP BY 1"
)
