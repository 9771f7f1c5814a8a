"""Change capture: audit-log rows from before/after images of a table.

Images are compared row by row on ``id`` (one join); a row counts as changed
when any column differs, null-safely, even if the audited fields are equal,
as row triggers log every update. JSON images keep null fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import utc_day
from shelfwise.operators.ordering import global_rank

JSON_OPTS = {"ignoreNullFields": "false"}

# Audited fields per table and operation.
MEMBER_INSERT = ("uuid", "email", "role", "active")
MEMBER_UPDATE = ("email", "role", "active", "deleted_at")
MEMBER_DELETE = ("uuid", "email", "role")
BOOK_UPDATE = ("title", "copies_available", "price")
LOAN_INSERT = ("uuid", "member_id", "book_id", "status")
LOAN_UPDATE = ("status", "return_date", "fee")


def image(prefix: str, fields: tuple[str, ...]) -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in fields]), JSON_OPTS)


def _changed(columns: list[str]) -> Column:
    cond = None
    for c in columns:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        cond = d if cond is None else (cond | d)
    return cond


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def audit_rows(table: str, operation: str, row_id: Column, old: Column | None, new: Column | None,
               actor: str, now: dt.datetime) -> list[Column]:
    n = F.lit(None).cast("string")
    return [F.lit(table).alias("table_name"), F.lit(operation).alias("operation"),
            row_id.cast("bigint").alias("row_id"),
            (old if old is not None else n).alias("old_values"),
            (new if new is not None else n).alias("new_values"),
            F.lit(actor).alias("actor"), F.lit(now).cast("timestamp").alias("created_at")]


def diff_updates(before: DataFrame, after: DataFrame, table: str, fields: tuple[str, ...],
                 actor: str, now: dt.datetime) -> DataFrame:
    """UPDATE rows for ids present in both images whose rows differ."""
    cols = [c for c in before.columns if c in after.columns]
    b = _prefixed(before.select(cols), "o_")
    a = _prefixed(after.select(cols), "n_")
    j = b.join(a, F.col("o_id") == F.col("n_id")).filter(_changed([c for c in cols if c != "id"]))
    return j.select(*audit_rows(table, "UPDATE", F.col("n_id"), image("o_", fields),
                                image("n_", fields), actor, now))


def diff_inserts(before: DataFrame, after: DataFrame, table: str, fields: tuple[str, ...],
                 actor: str, now: dt.datetime) -> DataFrame:
    new = after.join(before.select("id"), "id", "left_anti")
    return new.select(*audit_rows(table, "INSERT", F.col("id"), None, image("", fields), actor, now))


def diff_deletes(before: DataFrame, after: DataFrame, table: str, fields: tuple[str, ...],
                 actor: str, now: dt.datetime) -> DataFrame:
    gone = before.join(after.select("id"), "id", "left_anti")
    return gone.select(*audit_rows(table, "DELETE", F.col("id"), image("", fields), None, actor, now))


def audit_members(before: DataFrame, after: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """Inserts, updates and deletes of members; the password hash never appears."""
    return (diff_inserts(before, after, "members", MEMBER_INSERT, actor, now)
            .unionByName(diff_updates(before, after, "members", MEMBER_UPDATE, actor, now))
            .unionByName(diff_deletes(before, after, "members", MEMBER_DELETE, actor, now)))


def audit_books(before: DataFrame, after: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """Updates of books: old and new title, available copies and price."""
    return diff_updates(before, after, "books", BOOK_UPDATE, actor, now)


def audit_loans(before: DataFrame, after: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """Inserts and updates of loans (loans are never deleted through the audit)."""
    return (diff_inserts(before, after, "loans", LOAN_INSERT, actor, now)
            .unionByName(diff_updates(before, after, "loans", LOAN_UPDATE, actor, now)))


def with_audit_ids(rows: DataFrame, existing: DataFrame, bucket_width: int = 1 << 20,
                   order: str = "row_id") -> DataFrame:
    """Number new audit rows after the existing log's largest id, ordered by
    ``order``, then table, operation and images (repeatable on rerun)."""
    top = existing.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    keyed = rows.withColumn("_o", F.coalesce(order, F.lit(-1)))
    ranked = global_rank(keyed, "_o", "_r", bucket_width,
                         tiebreak=["table_name", "operation", "old_values", "new_values"])
    return ranked.withColumn("id", top + F.col("_r")).drop("_o", "_r")


def audit_activity(audit: DataFrame) -> DataFrame:
    """Daily counts of audited changes per table and operation; updates whose
    images parse to equal JSON are counted apart as no-ops."""
    same = (F.col("operation") == "UPDATE") & F.coalesce(
        F.try_parse_json("old_values").cast("string") == F.try_parse_json("new_values").cast("string"),
        F.lit(False))
    return audit.groupBy(utc_day("created_at").alias("day"), "table_name", "operation").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(same).alias("no_op"))
