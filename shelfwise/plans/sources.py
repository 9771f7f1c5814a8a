"""Source and sink jobs: typed scans, snapshots, bulk loads, public export,
schema change, and the request-log streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.plans import NOW
from shelfwise.schemas import STORE_TABLES
from shelfwise.sources import exports as Ex
from shelfwise.sources import loading as Lo
from shelfwise.sources import snapshots as Sn
from shelfwise.sources.store import write_table
from shelfwise.sources.tables import load, load_many, scan_table as _scan, table_path
from shelfwise.streaming import request_log as St


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Books read with their declared schema; a null summary reads as ''."""
    return _scan(spark, folder, "books").select("id", "uuid", "title", "isbn", "summary", "deleted_at")


SCAN_TABLE_SQL = "SELECT id, uuid, title, isbn, COALESCE(summary, '') AS summary, deleted_at FROM books"


def export_snapshot(spark: SparkSession, folder: str, now: dt.datetime = NOW,
                    root: str | None = None) -> DataFrame:
    """Compressed copy of the nine store tables under a folder stamped with
    ``now``; returns row counts per table."""
    tables = load_many(spark, folder, *STORE_TABLES)
    _, counts = Sn.export_snapshot(spark, tables, root or scratch_path(spark, "snapshots"), now)
    return counts


EXPORT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}" for t in STORE_TABLES)


def restore_snapshot(spark: SparkSession, folder: str, now: dt.datetime = NOW,
                     store: str | None = None) -> DataFrame:
    """Snapshot the given tables, restore the snapshot into a store folder and
    report per table the rows read back and whether they equal the source."""
    root = scratch_path(spark, "snapshots")
    source = load_many(spark, folder, *STORE_TABLES)
    snap, _ = Sn.export_snapshot(spark, source, root, now)
    restored = Sn.restore_snapshot(spark, snap)
    target = store or scratch_path(spark, "restored")
    for name, df in restored.items():
        write_table(df, target, name)
    parts = []
    for name in STORE_TABLES:
        back = load(spark, target, name)
        cnt = back.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(None).cast("boolean").alias("same"))
        same = Sn.same_rows(back, source[name]).select(F.lit(None).cast("bigint").alias("rows"), "same")
        # two single-row results folded into one row (no join needed)
        parts.append(cnt.unionByName(same).agg(F.max("rows").alias("rows"), F.bool_or("same").alias("same"))
                     .select(F.lit(name).alias("table_name"), "rows", "same"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RESTORE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, true AS same FROM {t}" for t in STORE_TABLES)


def add_column(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add ``edition`` (default 1) after ``year`` to books, idempotently;
    writes the changed table and returns (id, year, edition)."""
    target = out or scratch_path(spark, "add-column")
    changed = Lo.add_column(load(spark, folder, "books"), "edition", 1, "year")
    path = table_path(target, "books")
    changed.write.mode("overwrite").parquet(path)
    again = Lo.add_column(spark.read.parquet(path), "edition", 1, "year")
    return again.select("id", "year", "edition")


ADD_COLUMN_SQL = "SELECT id, year, 1 AS edition FROM books"


def bulk_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the five core tables into a store with defaults, then reconcile stock."""
    tables = load_many(spark, folder, *Lo.LOAD_ORDER)
    return Lo.bulk_load(spark, tables, store or scratch_path(spark, "store"))


BULK_LOAD_SQL = """
SELECT b.id, b.copies_total, b.copies_total - COUNT(l.id) AS copies_available,
       b.copies_total - COUNT(l.id) BETWEEN 0 AND b.copies_total AS stock_ok
FROM books b LEFT JOIN loans l ON l.book_id = b.id AND l.status IN ('open','overdue')
GROUP BY b.id, b.copies_total
"""


def export_public(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Loans as public JSON lines; returns what was written."""
    t = load_many(spark, folder, "loans", "members", "books")
    return Ex.export_public(spark, t["loans"], t["members"], t["books"],
                            path or scratch_path(spark, "public-loans"))


EXPORT_PUBLIC_SQL = """
SELECT l.uuid AS id, strftime(l.loan_date, '%Y-%m-%d') AS loan_date,
       strftime(l.due_date, '%Y-%m-%d') AS due_date, strftime(l.return_date, '%Y-%m-%d') AS return_date,
       l.status, l.fee, m.uuid AS member_id, concat_ws(' ', m.first_name, m.last_name) AS member_name,
       b.uuid AS book_id, b.title AS book_title, l.created_at, l.updated_at
FROM loans l JOIN members m ON m.id = l.member_id JOIN books b ON b.id = l.book_id
"""


def _stream_once(spark, folder, start, name):
    work = scratch_path(spark, name)
    stream = St.read_log_stream(spark, table_path(folder, "request_log"))
    q = start(stream, f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    # a restart from the same checkpoint finds nothing new and changes nothing
    stream = St.read_log_stream(spark, table_path(folder, "request_log"))
    start(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return f"{work}/table"


def dedupe_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the shipped request log into a table holding every request once."""
    table = _stream_once(spark, folder, St.start_dedupe, "dedupe-log")
    return spark.read.schema(St.REQUEST_LOG).parquet(table)


DEDUPE_REQUEST_LOG_SQL = "SELECT DISTINCT ON (request_id) * FROM request_log"


def request_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running request counts by method, route and status from the log stream."""
    table = _stream_once(spark, folder, lambda s, t, c: St.start_snapshots(St.metrics(s), t, c), "metrics")
    return St.latest_snapshot(spark, table).select("method", "route", F.col("status").cast("int"), "requests")


def error_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 15-minute error and throttle rates per route from the log stream."""
    table = _stream_once(spark, folder, lambda s, t, c: St.start_snapshots(St.error_rates(s), t, c), "errors")
    return St.latest_snapshot(spark, table)


def _route_sql() -> str:
    from shelfwise.plans.traffic import ROUTE_SQL
    return ROUTE_SQL


REQUEST_METRICS_STREAM_SQL = f"""
SELECT method, {_route_sql()} AS route, CAST(CASE WHEN status = 0 THEN 200 ELSE status END AS INTEGER) AS status,
       CAST(COUNT(*) AS BIGINT) AS requests
FROM (SELECT DISTINCT ON (request_id) * FROM request_log) WHERE status <> 429 GROUP BY ALL
"""

ERROR_RATE_WINDOWS_SQL = f"""
WITH d AS (SELECT *, CASE WHEN status = 0 THEN 200 ELSE status END AS st, {_route_sql()} AS route
           FROM (SELECT DISTINCT ON (request_id) * FROM request_log)),
w AS (SELECT d.*, time_bucket(INTERVAL 5 MINUTE, ts) - k * INTERVAL 5 MINUTE AS window_start
      FROM d, (SELECT unnest([0, 1, 2]) AS k))
SELECT window_start, route, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE st >= 500) AS BIGINT) AS errors,
       CAST(COUNT(*) FILTER (WHERE st = 429) AS BIGINT) AS throttled,
       COUNT(*) FILTER (WHERE st >= 500) / COUNT(*) AS error_rate
FROM w GROUP BY ALL
"""
