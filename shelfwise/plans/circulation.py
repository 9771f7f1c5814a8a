"""Batch checkout and return jobs over the loan request table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.operators import audit as A
from shelfwise.operators import circulation as Ci
from shelfwise.plans import AS_OF
from shelfwise.sources.store import write_tables
from shelfwise.sources.tables import load_many


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _write(spark, result, audit_log, target) -> None:
    audit = audit_log.unionByName(A.with_audit_ids(result["audit"], audit_log).select(audit_log.columns))
    write_tables(spark, {"loans": result["loans"], "books": result["books"], "audit_log": audit}, target)


def checkout_batch(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                   now: dt.datetime | None = None, quota: int = 5, out: str | None = None) -> DataFrame:
    """Admit the checkout requests in arrival order against stock and the
    quota; writes next loans, books and audit log; returns (seq, outcome, code)."""
    now = now or _midnight(as_of)
    t = load_many(spark, folder, "loan_requests", "loans", "loan_archive", "members", "books", "audit_log")
    req = t["loan_requests"].filter(F.col("kind") == "checkout")
    res = Ci.checkout_batch(req, t["loans"], t["loan_archive"], t["members"], t["books"], as_of, now, quota)
    target = out or scratch_path(spark, "checkout")
    outcomes = res["outcomes"]
    outcomes.write.mode("overwrite").parquet(f"{target}/outcomes")
    _write(spark, res, t["audit_log"], target)
    return spark.read.parquet(f"{target}/outcomes")


def return_batch(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                 now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Close the loans named by return requests, store fees, restock; writes
    next loans, books and audit log; returns (seq, outcome, fee)."""
    now = now or _midnight(as_of)
    t = load_many(spark, folder, "loan_requests", "loans", "books", "audit_log")
    req = t["loan_requests"].filter(F.col("kind") == "return").select("seq", "loan_uuid")
    res = Ci.return_batch(req, t["loans"], t["books"], as_of, now)
    target = out or scratch_path(spark, "return")
    res["outcomes"].write.mode("overwrite").parquet(f"{target}/outcomes")
    _write(spark, res, t["audit_log"], target)
    return spark.read.parquet(f"{target}/outcomes")
