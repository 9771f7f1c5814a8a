"""Snapshots of the lending store: a compressed, timestamped copy of every
table, and its restore."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import STORE_TABLES
from shelfwise.sources.files import exists
from shelfwise.sources.tables import load, table_path


def snapshot_folder(root: str, now: dt.datetime) -> str:
    return f"{root.rstrip('/')}/snapshot-{now.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}"


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    now: dt.datetime, compression: str = "zstd") -> tuple[str, DataFrame]:
    """Write every table unchanged into ``<root>/snapshot-<now>``; an existing
    snapshot is never overwritten (the write fails instead). Returns the
    folder and (table_name, rows) counted from the written files."""
    folder = snapshot_folder(root, now)
    for name in STORE_TABLES:
        tables[name].write.mode("errorifexists").option("compression", compression).parquet(
            table_path(folder, name))
    counts = [load(spark, folder, n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in STORE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return folder, out


def restore_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every table of a snapshot with its declared schema. Fails, reading
    nothing, when the folder or any table is missing."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"snapshot folder not found: {folder}")
    missing = [n for n in STORE_TABLES if not exists(spark, table_path(folder, n))]
    if missing:
        raise FileNotFoundError(f"snapshot {folder} lacks tables: {', '.join(missing)}")
    return {n: load(spark, folder, n) for n in STORE_TABLES}


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One boolean row: do the two tables hold the same multiset of rows?"""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("same"))

