"""Sinks: Parquet tables, partitioned tables and cleaned CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.functions.dates import format_dmy


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> DataFrame:
    """Write a table and return it read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# CSV writer options for exports the bulk loader reads back exactly: values
# are never trimmed, empty strings are written as "" and nulls as nothing.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Quoted fields may hold line breaks, so a file is read back by one task: none gets more lines than this.
CSV_FILE_LINES = 1_000_000


def dates_as_text(df: DataFrame) -> DataFrame:
    """Render every date column as dd/MM/yyyy text for export."""
    return df.withColumns({
        f.name: format_dmy(f.name) for f in df.schema.fields if isinstance(f.dataType, T.DateType)
    })


def write_cleaned_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with comma-separated UTF-8 parts with a header line."""
    (dates_as_text(df).write.mode("overwrite").options(**CSV_EXPORT_OPTIONS)
     .option("maxRecordsPerFile", CSV_FILE_LINES).csv(path))


def read_cleaned_csv(df_schema: T.StructType, spark, path: str) -> DataFrame:
    """Read an export written by ``write_cleaned_csv`` back into typed columns."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in df_schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .options(header="true", sep=",", encoding="UTF-8", quote='"', escape='"', multiLine="true",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", emptyValue="", nullValue=None)
        .csv(path)
    )
    cols = []
    for f in df_schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(c, "dd/MM/yyyy").alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


# Field texts a raw CSV export may use for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "nan", "NaN")


def read_csv_table(spark, path: str, sep: str = ",", encoding: str = "UTF-8", schema: T.StructType | None = None,
                   null_tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Read CSV files with a header; the null tokens become null, then columns are cast to ``schema``.

    Fields are read as text first, since the reader accepts one null token only.
    """
    raw = (spark.read.options(header="true", sep=sep, encoding=encoding, quote='"', escape='"', multiLine="true",
                              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
           .csv(path))
    cleaned = raw.select(*[F.when(~F.col(f"`{c}`").isin(*null_tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is None:
        return cleaned
    return cleaned.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_bulk_load(spark, path: str, table: str, date_format: str = "dd/MM/yyyy") -> int:
    """Append an exported CSV to a typed catalog table by position, refusing the whole file on a bad row.

    The file is parsed against the table's own schema in FAILFAST mode, so
    one unreadable value fails the load before anything is written.
    """
    target = spark.table(table)
    df = (spark.read.schema(target.schema)
          .options(header="true", sep=",", encoding="UTF-8", quote='"', escape='"', multiLine="true",
                   mode="FAILFAST", dateFormat=date_format, ignoreLeadingWhiteSpace="false",
                   ignoreTrailingWhiteSpace="false")
          .csv(path))
    df = df.cache()
    rows = df.count()
    df.write.insertInto(table)
    df.unpersist()
    return rows
