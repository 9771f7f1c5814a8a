"""Typed scans of the lending tables.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reads use the declared schema, so Parquet pushes filters and prunes
columns, and a file whose types drift fails loudly instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema and column order."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(schema.fieldNames())


def load_many(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: load(spark, folder, n) for n in names}


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan as the application reads rows: a null book summary or author
    biography reads as empty text."""
    df = load(spark, folder, name)
    if name == "books":
        df = df.withColumn("summary", F.coalesce("summary", F.lit("")))
    elif name == "authors":
        df = df.withColumn("biography", F.coalesce("biography", F.lit("")))
    return df
