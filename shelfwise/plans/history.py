"""Jobs over the whole past of the library: stock, loans, and what readers care for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.operators import interest as I
from shelfwise.operators import loan_history as H
from shelfwise.plans import AS_OF
from shelfwise.sources.tables import load_many

_ALL_LOANS = """every AS (
    SELECT id, member_id, book_id, loan_date, due_date, return_date, status FROM loan_archive
    UNION ALL SELECT id, member_id, book_id, loan_date, due_date, return_date, status FROM loans
    WHERE id NOT IN (SELECT id FROM loan_archive))"""


def also_borrowed(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every book the books most often borrowed by the same members."""
    t = load_many(spark, folder, "books", "loans", "loan_archive")
    return I.also_borrowed(t["books"], t["loans"], t["loan_archive"], k)


ALSO_BORROWED_SQL = """
WITH had AS (
    SELECT member_id, book_id FROM loans UNION SELECT member_id, book_id FROM loan_archive),
live AS (SELECT had.* FROM had JOIN books ON books.id = book_id WHERE deleted_at IS NULL),
pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared
    FROM live a JOIN live b ON a.member_id = b.member_id AND a.book_id <> b.book_id GROUP BY ALL)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY shared DESC, other_book_id) AS INT) AS rank,
       other_book_id, shared
FROM pairs QUALIFY rank <= 5
"""


def book_interest(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 6, 1), end: dt.date = AS_OF) -> DataFrame:
    """Page views of every book against its loans."""
    t = load_many(spark, folder, "request_log", "books", "loans")
    return I.book_interest(t["request_log"], t["books"], t["loans"], start, end)


BOOK_INTEREST_SQL = """
WITH seen AS (
    SELECT DISTINCT request_id, client, lower(path[16:]) AS uuid FROM request_log
    WHERE ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'
      AND method = 'GET' AND status IN (0, 200) AND path LIKE '/api/v1/livres/%'),
views AS (SELECT uuid, count(*) AS views, count(DISTINCT client) AS viewers FROM seen GROUP BY uuid),
lent AS (
    SELECT book_id, count(*) AS loans FROM loans
    WHERE loan_date >= DATE '2025-06-01' AND loan_date < DATE '2025-07-01' GROUP BY book_id)
SELECT b.id, b.title, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
       coalesce(loans, 0) AS loans, b.copies_available > 0 AS available
FROM books b LEFT JOIN views ON views.uuid = lower(b.uuid) LEFT JOIN lent ON lent.book_id = b.id
WHERE b.deleted_at IS NULL
"""


def stock_outs(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Books that had no copy left on some days of the past year."""
    t = load_many(spark, folder, "books", "loans", "loan_archive")
    return H.stock_outs(t["books"], t["loans"], t["loan_archive"], as_of)


STOCK_OUTS_SQL = f"""
WITH {_ALL_LOANS},
days AS (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
lent AS (
    SELECT book_id, day, count(*) AS lent FROM every JOIN days
    ON loan_date <= day AND (status IN ('open', 'overdue') OR return_date > day) GROUP BY ALL)
SELECT b.id, b.title, b.copies_total, CAST(count(*) FILTER (lent >= copies_total) AS INT) AS days_out,
       max(lent) AS peak_lent, max(lent) - copies_total AS copies_short
FROM books b JOIN lent ON book_id = b.id WHERE deleted_at IS NULL
GROUP BY b.id, b.title, b.copies_total HAVING days_out > 0
"""


def loan_kpi_history(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active and overdue loans of every day so far, rebuilt from the loans."""
    t = load_many(spark, folder, "loans", "loan_archive", "daily_kpis")
    return H.loan_kpi_history(t["loans"], t["loan_archive"], t["daily_kpis"], as_of)


LOAN_KPI_HISTORY_SQL = f"""
WITH {_ALL_LOANS},
days AS (SELECT CAST(unnest(generate_series((SELECT min(loan_date) FROM every), DATE '2025-07-01', INTERVAL 1 DAY)) AS DATE) AS day),
out AS (
    SELECT day, count(*) AS active, count(*) FILTER (due_date < day) AS late FROM days JOIN every
    ON loan_date < day AND (status IN ('open', 'overdue') OR return_date >= day) GROUP BY day)
SELECT day, coalesce(active, 0) AS active_loans, coalesce(late, 0) AS overdue_loans,
       day NOT IN (SELECT day FROM daily_kpis) AS missing
FROM days LEFT JOIN out USING (day)
"""


def rewind_loans(spark: SparkSession, folder: str,
                 at: dt.datetime = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """All loans as they stood at a past moment."""
    t = load_many(spark, folder, "loans", "loan_archive", "audit_log")
    return H.rewind_loans(t["loans"], t["loan_archive"], t["audit_log"], at)


REWIND_LOANS_SQL = """
WITH stood AS (
    SELECT id, member_id, book_id, loan_date, due_date, return_date, status, fee FROM loans
    WHERE created_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    UNION ALL
    SELECT id, member_id, book_id, loan_date, due_date, return_date, status, fee FROM loan_archive
    WHERE created_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND archived_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND id NOT IN (SELECT id FROM loans)),
undo AS (
    SELECT row_id, old_values AS old FROM audit_log
    WHERE table_name = 'loans' AND operation = 'UPDATE' AND created_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND json_type(old_values) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY id) = 1)
SELECT id, member_id, book_id, loan_date, due_date,
       CASE WHEN old IS NULL THEN return_date ELSE CAST(old ->> '$.return_date' AS DATE) END AS return_date,
       CASE WHEN old IS NULL THEN status ELSE old ->> '$.status' END AS status,
       CASE WHEN old IS NULL THEN fee ELSE CAST(old ->> '$.fee' AS DECIMAL(8,2)) END AS fee,
       old IS NOT NULL AS rewound
FROM stood LEFT JOIN undo ON row_id = id
"""


def build_loan_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the history of all loans by month, and beside it the loans that break a rule."""
    t = load_many(spark, folder, "loans", "loan_archive", "members", "books")
    kept, broken = H.build_loan_history(t["loans"], t["loan_archive"], t["members"], t["books"])
    target = out or scratch_path(spark, "loan-history")
    # Rows of a month go to a few tasks, not to one and not to all.
    month = F.date_format("loan_date", "yyyy-MM").alias("month")
    kept.select("*", month).repartition("month", F.pmod(F.hash("id"), F.lit(8))).write.partitionBy("month").parquet(f"{target}/loans")
    broken.write.parquet(f"{target}/quarantine")
    return spark.read.schema(kept.schema).parquet(f"{target}/loans").select(kept.columns)


BUILD_LOAN_HISTORY_SQL = """
WITH every AS (
    SELECT id, true AS archived, member_id, book_id, loan_date, due_date, return_date, status, fee FROM loan_archive
    UNION ALL
    SELECT id, false, member_id, book_id, loan_date, due_date, return_date, status, fee FROM loans
    WHERE id NOT IN (SELECT id FROM loan_archive))
SELECT l.id, archived, member_id, role AS member_role, book_id, category_id, author_id, loan_date, status, fee,
       CAST(return_date - loan_date AS INT) AS days_kept,
       CAST(CASE WHEN return_date IS NOT NULL AND due_date IS NOT NULL THEN greatest(return_date - due_date, 0) END AS INT) AS days_late
FROM every l LEFT JOIN members m ON m.id = member_id LEFT JOIN books b ON b.id = book_id
WHERE archived OR (m.id IS NOT NULL AND b.id IS NOT NULL AND coalesce(due_date >= loan_date, true) AND fee >= 0)
"""
