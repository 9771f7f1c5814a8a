"""Scheduled upkeep jobs and audit-log activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.operators import audit as A
from shelfwise.operators import maintenance as M
from shelfwise.operators.reports import compute_daily_kpis as _kpis
from shelfwise.plans import AS_OF, NOW
from shelfwise.sources.store import write_tables
from shelfwise.sources.tables import load, load_many


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def mark_overdue(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                 now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Daily: flag open loans past due as overdue; writes and returns the next loans."""
    now = now or _midnight(as_of)
    nxt = M.mark_overdue(load(spark, folder, "loans"), as_of, now)
    return write_tables(spark, {"loans": nxt}, out or scratch_path(spark, "mark-overdue"))["loans"]


MARK_OVERDUE_SQL = """
SELECT id, uuid, member_id, book_id, loan_date, due_date, return_date,
       CASE WHEN status = 'open' AND due_date < DATE '2025-07-01' THEN 'overdue' ELSE status END AS status,
       fee, created_at,
       CASE WHEN status = 'open' AND due_date < DATE '2025-07-01'
            THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM loans
"""


def purge_tokens(spark: SparkSession, folder: str, now: dt.datetime = NOW,
                 out: str | None = None) -> DataFrame:
    """Hourly: drop revoked and expired tokens; writes and returns the next tokens."""
    nxt = M.purge_tokens(load(spark, folder, "tokens"), now)
    return write_tables(spark, {"tokens": nxt}, out or scratch_path(spark, "purge-tokens"))["tokens"]


PURGE_TOKENS_SQL = """
SELECT * FROM tokens WHERE NOT revoked AND expires_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def archive_loans(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                  now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Daily: move loans returned over a year ago to the archive. The archive
    is written first, then the loans without the moved rows, so a rerun after
    a failure between the writes adds nothing twice. Returns the next archive."""
    now = now or _midnight(as_of)
    t = load_many(spark, folder, "loans", "loan_archive")
    target = out or scratch_path(spark, "archive-loans")
    _, nxt_archive = M.archive_split(t["loans"], t["loan_archive"], as_of, now)
    archive = write_tables(spark, {"loan_archive": nxt_archive}, target)["loan_archive"]
    nxt_loans, _ = M.archive_split(t["loans"], archive, as_of, now)
    write_tables(spark, {"loans": nxt_loans}, target)
    return archive


ARCHIVE_LOANS_SQL = """
SELECT * FROM loan_archive
UNION ALL
SELECT id, uuid, member_id, book_id, loan_date, due_date, return_date, status, fee, created_at,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS archived_at
FROM loans
WHERE status = 'returned' AND return_date < DATE '2024-07-01'
  AND id NOT IN (SELECT id FROM loan_archive)
"""


def upsert_daily_kpis(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                      now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Daily: insert or replace the day's KPI row; writes and returns the history."""
    now = now or _midnight(as_of)
    t = load_many(spark, folder, "daily_kpis", "loans", "books", "members")
    kpis = _kpis(t["loans"], t["books"], t["members"], as_of)
    nxt = M.upsert_kpis(t["daily_kpis"], kpis, as_of, now)
    return write_tables(spark, {"daily_kpis": nxt}, out or scratch_path(spark, "daily-kpis"))["daily_kpis"]


_KPI_ROW = """
  (SELECT CAST(COUNT(*) AS BIGINT) FROM {loans} WHERE status IN ('open','overdue')) AS active_loans,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM {loans} WHERE status = 'overdue') AS overdue_loans,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM books WHERE deleted_at IS NULL) AS books,
  (SELECT CAST(COALESCE(SUM(copies_available), 0) AS BIGINT) FROM books WHERE deleted_at IS NULL) AS copies_available,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM members WHERE deleted_at IS NULL AND active) AS active_members"""

UPSERT_DAILY_KPIS_SQL = """
WITH e AS (SELECT min(id) AS id, min(created_at) AS created_at FROM daily_kpis WHERE day = DATE '2025-07-01')
SELECT * FROM daily_kpis WHERE day <> DATE '2025-07-01'
UNION ALL
SELECT COALESCE((SELECT id FROM e), (SELECT COALESCE(max(id), 0) + 1 FROM daily_kpis)) AS id,
       DATE '2025-07-01' AS day,""" + _KPI_ROW.format(loans="loans") + """,
       COALESCE((SELECT created_at FROM e), TIMESTAMPTZ '2025-07-01 00:00:00+00') AS created_at
"""


def prune_audit(spark: SparkSession, folder: str, now: dt.datetime = NOW, days: int = 90,
                out: str | None = None) -> DataFrame:
    """Weekly: drop audit entries older than ``days``; writes and returns the next log."""
    nxt = M.prune_audit(load(spark, folder, "audit_log"), now, days)
    return write_tables(spark, {"audit_log": nxt}, out or scratch_path(spark, "prune-audit"))["audit_log"]


PRUNE_AUDIT_SQL = """
SELECT * FROM audit_log WHERE created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 90 DAY
"""


def nightly_maintenance(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                        now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """The daily upkeep in order (mark overdue with audit rows, archive, KPIs).
    Writes the next loans, loan_archive, audit_log and daily_kpis; returns the
    KPI history."""
    now = now or _midnight(as_of)
    t = load_many(spark, folder, "loans", "loan_archive", "books", "members", "daily_kpis", "audit_log")
    target = out or scratch_path(spark, "nightly")
    nxt = M.nightly(t, as_of, now)
    # archive first, then loans, audit and KPIs: a rerun after a partial write is safe
    written = write_tables(spark, {"loan_archive": nxt["loan_archive"]}, target)
    again = M.nightly({**t, "loan_archive": written["loan_archive"]}, as_of, now)
    rest = write_tables(spark, {"loans": again["loans"], "audit_log": again["audit_log"],
                                "daily_kpis": again["daily_kpis"]}, target)
    return rest["daily_kpis"]


NIGHTLY_MAINTENANCE_SQL = """
WITH l AS (
  SELECT id, CASE WHEN status = 'open' AND due_date < DATE '2025-07-01' THEN 'overdue' ELSE status END AS status,
         return_date
  FROM loans),
nl AS (SELECT * FROM l WHERE NOT (status = 'returned' AND return_date < DATE '2024-07-01')
                          OR return_date IS NULL),
e AS (SELECT min(id) AS id, min(created_at) AS created_at FROM daily_kpis WHERE day = DATE '2025-07-01')
SELECT * FROM daily_kpis WHERE day <> DATE '2025-07-01'
UNION ALL
SELECT COALESCE((SELECT id FROM e), (SELECT COALESCE(max(id), 0) + 1 FROM daily_kpis)) AS id,
       DATE '2025-07-01' AS day,""" + _KPI_ROW.format(loans="nl") + """,
       COALESCE((SELECT created_at FROM e), TIMESTAMPTZ '2025-07-01 00:00:00+00') AS created_at
"""


def audit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily audited changes per table and operation, no-op updates apart."""
    return A.audit_activity(load(spark, folder, "audit_log"))


def audit_members(spark: SparkSession, folder: str, now: dt.datetime = NOW, actor: str = "",
                  out: str | None = None) -> DataFrame:
    """Change records of the member clean-up (emails normalised, tombstoned
    accounts deactivated) as a diff of the before and after snapshots: audit
    rows numbered after the existing log, never carrying the password hash.
    Writes the next members and audit log; returns the new audit rows."""
    from shelfwise.operators.quality import member_cleanup
    t = load_many(spark, folder, "members", "audit_log")
    after = member_cleanup(t["members"])
    return _append_audit(spark, t["audit_log"], A.audit_members(t["members"], after, actor, now),
                         {"members": after}, out or scratch_path(spark, "audit-members"))


def audit_loans(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, now: dt.datetime | None = None,
                actor: str = "", out: str | None = None) -> DataFrame:
    """Change records of the daily overdue marking as a diff of the loans
    before and after it (inserts would appear with uuid, member, book and
    status; updates carry old and new status, return date and fee). Writes
    the next loans and audit log; returns the new audit rows."""
    now = now or _midnight(as_of)
    t = load_many(spark, folder, "loans", "audit_log")
    after = M.mark_overdue(t["loans"], as_of, now)
    return _append_audit(spark, t["audit_log"], A.audit_loans(t["loans"], after, actor, now),
                         {"loans": after}, out or scratch_path(spark, "audit-loans"))


def _append_audit(spark, log, rows, tables, target):
    numbered = A.with_audit_ids(rows, log).select(log.columns)
    written = write_tables(spark, {**tables, "audit_log": log.unionByName(numbered)}, target)
    top = log.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return written["audit_log"].filter(F.col("id") > top)
