"""Bodies of the scheduled upkeep jobs. Each maps the current tables to the
next ones and is idempotent for a fixed ``as_of`` and ``now``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import audit as A
from shelfwise.operators.reports import compute_daily_kpis
from shelfwise.schemas import DAILY_KPIS, LOAN_ARCHIVE


def overdue_mask(as_of: dt.date):
    return (F.col("status") == "open") & (F.col("due_date") < F.lit(as_of))


def mark_overdue(loans: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Open loans past due become overdue (updated_at = now); fees untouched;
    due today or without due date stays open."""
    hit = F.coalesce(overdue_mask(as_of), F.lit(False))
    return loans.withColumns({
        "status": F.when(hit, F.lit("overdue")).otherwise(F.col("status")),
        "updated_at": F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")),
    })


def overdue_audit(loans: DataFrame, as_of: dt.date, actor: str, now: dt.datetime) -> DataFrame:
    """One loans UPDATE audit row per loan that ``mark_overdue`` changes."""
    hit = loans.filter(overdue_mask(as_of))
    old = F.to_json(F.struct(F.col("status"), F.col("return_date"), F.col("fee")), A.JSON_OPTS)
    new = F.to_json(F.struct(F.lit("overdue").alias("status"), F.col("return_date"), F.col("fee")),
                    A.JSON_OPTS)
    return hit.select(*A.audit_rows("loans", "UPDATE", F.col("id"), old, new, actor, now))


def purge_tokens(tokens: DataFrame, now: dt.datetime) -> DataFrame:
    """Keep tokens that are not revoked and not yet expired (expiring exactly
    now is kept)."""
    return tokens.filter(~F.col("revoked") & (F.col("expires_at") >= F.lit(now)))


def archive_cutoff(as_of: dt.date):
    """Same month and day, one year earlier."""
    return F.add_months(F.lit(as_of), -12)


def archive_split(loans: DataFrame, archive: DataFrame, as_of: dt.date,
                  now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(next loans, next archive): loans returned before the cut-off move to
    the archive with archived_at = now. A loan already in the archive (a rerun
    after a failed second write) is not added again, and leaves loans."""
    move = F.coalesce((F.col("status") == "returned") & (F.col("return_date") < archive_cutoff(as_of)),
                      F.lit(False))
    moved = loans.filter(move).drop("updated_at").withColumn("archived_at", F.lit(now).cast("timestamp"))
    fresh = moved.join(archive.select("id"), "id", "left_anti")
    next_archive = archive.unionByName(fresh.select(LOAN_ARCHIVE.fieldNames()))
    next_loans = loans.filter(~move).join(archive.select("id"), "id", "left_anti")
    return next_loans, next_archive


def upsert_kpis(history: DataFrame, kpis: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Insert the day's KPI row, or replace that day's five measures keeping
    its id and created_at; a new row gets an id above every existing id."""
    day = F.lit(as_of)
    top = history.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    existing = history.filter(F.col("day") == day).groupBy("day").agg(
        F.min("id").alias("_id"), F.min("created_at").alias("_created"))
    row = kpis.join(existing, "day", "left").select(
        F.coalesce("_id", top + F.lit(1)).alias("id"), "day", "active_loans", "overdue_loans",
        "books", "copies_available", "active_members",
        F.coalesce("_created", F.lit(now).cast("timestamp")).alias("created_at"))
    return history.filter(F.col("day") != day).unionByName(row.select(DAILY_KPIS.fieldNames()))


def prune_audit(audit: DataFrame, now: dt.datetime, days: int = 90) -> DataFrame:
    """Keep entries created at or after ``now`` minus ``days`` x 24 hours."""
    cutoff = F.timestamp_micros(F.unix_micros(F.lit(now).cast("timestamp")) - F.lit(days * 86_400_000_000))
    return audit.filter(F.col("created_at") >= cutoff)


def nightly(tables: dict[str, DataFrame], as_of: dt.date, now: dt.datetime,
            actor: str = "") -> dict[str, DataFrame]:
    """One day of upkeep in order: mark overdue (and audit it), archive old
    returned loans, then upsert the day's KPIs. Returns the next tables."""
    loans = tables["loans"]
    marked = mark_overdue(loans, as_of, now)
    audit_new = A.with_audit_ids(overdue_audit(loans, as_of, actor, now), tables["audit_log"])
    next_loans, next_archive = archive_split(marked, tables["loan_archive"], as_of, now)
    kpis = compute_daily_kpis(next_loans, tables["books"], tables["members"], as_of)
    return {
        "loans": next_loans,
        "loan_archive": next_archive,
        "audit_log": tables["audit_log"].unionByName(audit_new.select(tables["audit_log"].columns)),
        "daily_kpis": upsert_kpis(tables["daily_kpis"], kpis, as_of, now),
    }
