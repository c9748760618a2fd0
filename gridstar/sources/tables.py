"""Raw tables of the load, read with declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
the declared schema keeps the plans stable and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLIENTES = T.StructType([
    T.StructField("id_cliente", T.LongType()),
    T.StructField("nome_cliente", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("tipo_cliente", T.StringType()),
    T.StructField("data_adesao", T.StringType()),
])

MEDICOES = T.StructType([
    T.StructField("id_medicao", T.LongType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("data_medicao", T.StringType()),
    T.StructField("consumo_kwh", T.DoubleType()),
    T.StructField("tipo_medicao", T.StringType()),
    T.StructField("recebido_em", T.TimestampType()),
])

OCORRENCIAS = T.StructType([
    T.StructField("id_ocorrencia", T.LongType()),
    T.StructField("data_ocorrencia", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("tipo_ocorrencia", T.StringType()),
    T.StructField("tempo_reparo_h", T.DoubleType()),
    T.StructField("observacao", T.StringType()),
    T.StructField("recebido_em", T.TimestampType()),
])

PERDAS = T.StructType([
    T.StructField("id_perda", T.LongType()),
    T.StructField("data_perda", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("perda_tecnica_kwh", T.DoubleType()),
    T.StructField("perda_nao_tecnica_kwh", T.DoubleType()),
])

DIM_LOCALIDADE = T.StructType([
    T.StructField("cidade", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("id_cidade", T.LongType()),
    T.StructField("id_estado", T.LongType()),
    T.StructField("id_cidade_estado", T.LongType()),
])

ARQUIVOS_CSV = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.LongType()),
    T.StructField("conteudo", T.BinaryType()),
])

PERDAS_LOCALIDADE = T.StructType([
    T.StructField("id_perda_local", T.LongType()),
    T.StructField("id_alimentador", T.LongType()),
    T.StructField("data_perda", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("perda_tecnica_kwh", T.DoubleType()),
    T.StructField("perda_nao_tecnica_kwh", T.DoubleType()),
])

VERSOES_DIM_LOCALIDADE = T.StructType([
    T.StructField("versao", T.LongType()),
    T.StructField("lote", T.StringType()),
    *DIM_LOCALIDADE.fields,
])

SCHEMAS = {
    "clientes": CLIENTES,
    "medicoes_energia": MEDICOES,
    "ocorrencias_tecnicas": OCORRENCIAS,
    "perdas_energia": PERDAS,
    "dim_localidade": DIM_LOCALIDADE,
    "arquivos_csv": ARQUIVOS_CSV,
    "perdas_localidade": PERDAS_LOCALIDADE,
    "versoes_dim_localidade": VERSOES_DIM_LOCALIDADE,
}

# The four raw datasets of a load, in the order the load processes them.
DATASETS = ("clientes", "ocorrencias_tecnicas", "perdas_energia", "medicoes_energia")

# Primary key column of each raw dataset.
PRIMARY_KEYS = {
    "clientes": "id_cliente",
    "medicoes_energia": "id_medicao",
    "ocorrencias_tecnicas": "id_ocorrencia",
    "perdas_energia": "id_perda",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def clientes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clientes")


def medicoes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "medicoes_energia")


def ocorrencias(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ocorrencias_tecnicas")


def perdas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "perdas_energia")


def dim_localidade(spark: SparkSession, folder: str) -> DataFrame:
    """The stored dimension; empty before the first load has stored one."""
    if not path_exists(spark, table_path(folder, "dim_localidade")):
        return spark.createDataFrame([], DIM_LOCALIDADE)
    return read_table(spark, folder, "dim_localidade")


def arquivos_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arquivos_csv")
