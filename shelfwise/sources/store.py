"""Writing next versions of lending tables.

Tables are immutable Parquet folders: a job never overwrites the folder it
reads. It writes ``<out>/<name>.parquet`` for each next table; the caller
points readers at the new folder. Reading back what was written cuts the
lineage for jobs that chain several steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLES


# Physical layout of written tables: (partition columns, sort columns within files).
# Loans are read mostly by status (active, late) and by due date: status
# partitions are pruned and due-date statistics let Parquet skip row groups.
LAYOUT: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "loans": (("status",), ("due_date",)),
}


def write_table(df: DataFrame, out: str, name: str, mode: str = "overwrite") -> str:
    path = f"{out.rstrip('/')}/{name}.parquet"
    cols = TABLES[name].fieldNames() if name in TABLES else df.columns
    parts, order = LAYOUT.get(name, ((), ()))
    d = df.select(cols)
    if order:
        d = d.sortWithinPartitions(*parts, *order)
    w = d.write.mode(mode)
    if parts:
        w = w.partitionBy(*parts)
    w.parquet(path)
    return path


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write every table and return DataFrames reading the written files."""
    from shelfwise.sources.tables import load
    result = {}
    for name, df in tables.items():
        write_table(df, out, name)
        result[name] = load(spark, out, name) if name in TABLES else spark.read.parquet(
            f"{out.rstrip('/')}/{name}.parquet")
    return result
