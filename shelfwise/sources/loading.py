"""Bulk loads and schema changes of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import with_defaults
from shelfwise.operators.reports import reconciled_books
from shelfwise.sources.store import write_table
from shelfwise.sources.tables import load

LOAD_ORDER = ("members", "categories", "authors", "books", "loans")


def bulk_load(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Replace the five core tables in ``store`` with the given rows (ids
    kept), insert defaults applied and each book's available copies reconciled
    against its active loans (no floor). Returns (id, copies_total,
    copies_available, stock_ok) per loaded book."""
    for name in LOAD_ORDER:
        rows = with_defaults(name, tables[name])
        if name == "books":
            rows = reconciled_books(rows, tables["loans"])
        write_table(rows, store, name, mode="overwrite")
    return load(spark, store, "books").select("id", "copies_total", "copies_available",
                        F.col("copies_available").between(0, F.col("copies_total")).alias("stock_ok"))


def add_column(df: DataFrame, name: str, default, after: str, dtype: str = "int") -> DataFrame:
    """Add ``name`` right after ``after`` filled with ``default``; a table
    that already has the column is returned unchanged (idempotent)."""
    if name in df.columns:
        return df
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*cols)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """The reverse change: remove the column, restoring the column list."""
    return df.drop(name) if name in df.columns else df
