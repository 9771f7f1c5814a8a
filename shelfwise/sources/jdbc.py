"""Parallel extract of an operational table over JDBC into the lake.

The table is split into ``partitions`` id ranges between the smallest and
largest id (read first with one aggregate query pushed to the database);
Spark reads the ranges in parallel. Spark's range predicates cover every id
exactly once, the first range open below and the last open above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, props: dict) -> tuple[int, int] | None:
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=props).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def jdbc_extract(spark: SparkSession, url: str, table: str, out: str, partitions: int = 64,
                 props: dict | None = None, schema: str | None = None) -> DataFrame:
    """Read ``table`` by id ranges and write it to Parquet at ``out``; returns
    the written table. ``schema`` (a DDL string) fixes the column types."""
    props = dict(props or {})
    if schema:
        props["customSchema"] = schema
    bounds = id_bounds(spark, url, table, props)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                             numPartitions=max(1, partitions), properties=props)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
