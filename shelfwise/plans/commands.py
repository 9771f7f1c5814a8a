"""Jobs applying raw write commands: body ingestion, inserts, reference
resolution, soft and restricted deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.operators import catalog as C
from shelfwise.operators.audit import with_audit_ids
from shelfwise.operators.lookups import screen_commands
from shelfwise.operators.writes import apply_writes
from shelfwise.plans import NOW
from shelfwise.sources import commands as Cm
from shelfwise.sources.store import write_table
from shelfwise.sources.tables import load, load_many


def _parsed(spark: SparkSession, folder: str, entity: str | None = None,
            methods: tuple[str, ...] | None = None) -> DataFrame:
    w = load(spark, folder, "write_requests")
    if entity:
        w = w.filter(F.col("entity") == entity)
    if methods:
        w = w.filter(F.col("method").isin(*methods))
    return Cm.parse_bodies(w)


def ingest_write_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Judge every raw write command body. Accepted commands are written as
    typed tables per entity, rejected ones with their reason to a quarantine
    table; returns (seq, entity, method, accepted, reason)."""
    parsed = _parsed(spark, folder).checkpoint()
    target = out or scratch_path(spark, "ingest")
    result = parsed.select("seq", "entity", "method", "accepted", "reason")
    for entity in ("books", "authors", "categories", "members"):
        Cm.typed(parsed, entity).write.mode("overwrite").parquet(f"{target}/{entity}_commands")
    parsed.filter(~F.col("accepted")).select("seq", "received_at", "actor_uuid", "method", "entity",
                                             "target_uuid", "body", "reason") \
        .write.mode("overwrite").parquet(f"{target}/quarantine")
    return result


def _insert(spark, folder, entity, fn, tables, out, name):
    parsed = _parsed(spark, folder, entity, ("POST",))
    t = load_many(spark, folder, *tables)
    outcomes, new = fn(t, Cm.typed(parsed, entity).checkpoint())
    bad = parsed.filter(~F.col("accepted")).select("seq", F.lit("bad_request").alias("outcome"))
    target = out or scratch_path(spark, name)
    write_table(t[entity].unionByName(new), target, entity)
    return bad.unionByName(outcomes)


def insert_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New-book commands: validate, resolve author and category, refuse
    duplicate ISBNs; writes the next books table, returns outcomes."""
    return _insert(spark, folder, "books",
                   lambda t, c: C.insert_books(t["books"], t["authors"], t["categories"], c),
                   ("books", "authors", "categories"), out, "insert-books")


def insert_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New-member commands; writes the next members table, returns outcomes."""
    return _insert(spark, folder, "members", lambda t, c: C.insert_members(t["members"], c),
                   ("members",), out, "insert-members")


def insert_authors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New-author commands; writes the next authors table, returns outcomes."""
    return _insert(spark, folder, "authors", lambda t, c: C.insert_authors(t["authors"], c),
                   ("authors",), out, "insert-authors")


def insert_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New-category commands; writes the next categories table, returns outcomes."""
    return _insert(spark, folder, "categories", lambda t, c: C.insert_categories(t["categories"], c),
                   ("categories",), out, "insert-categories")


def resolve_references(spark: SparkSession, folder: str) -> DataFrame:
    """Author and category ids for new or replaced books named by uuid."""
    w = load(spark, folder, "write_requests").filter(
        (F.col("entity") == "books") & F.col("method").isin("POST", "PUT"))
    parsed = Cm.parse_bodies(w)
    cmds = parsed.filter("one_object").select("seq", Cm.field("author_uuid").alias("author_uuid"),
                             Cm.field("category_uuid").alias("category_uuid"))
    t = load_many(spark, folder, "authors", "categories")
    r = C.resolve_references(cmds, t["authors"], t["categories"])
    return r.select("seq", "author_id", "category_id", "error")


def soft_delete(spark: SparkSession, folder: str, now: dt.datetime = NOW,
                out: str | None = None) -> DataFrame:
    """Tombstone books and members named by DELETE commands; writes the next
    books and members, returns outcomes."""
    w = load(spark, folder, "write_requests").filter(F.col("method") == "DELETE")
    t = load_many(spark, folder, "books", "members")
    target = out or scratch_path(spark, "soft-delete")
    results = []
    for entity, deactivate in (("books", False), ("members", True)):
        cmds = w.filter(F.col("entity") == entity).select("seq", "target_uuid")
        outcomes, nxt = C.soft_delete(t[entity], cmds, now, deactivate)
        write_table(nxt, target, entity)
        results.append(outcomes)
    return results[0].unionByName(results[1])


def audit_soft_deletes(spark: SparkSession, folder: str, now: dt.datetime = NOW, out: str | None = None) -> DataFrame:
    """Journal every accepted soft delete of a book or member with the row before and after it;
    writes the next audit log, returns (seq, table_name, operation, row_id, old_values, new_values)."""
    t = load_many(spark, folder, *UPDATABLE, "audit_log")
    deletes = load(spark, folder, "write_requests").filter(
        (F.col("method") == "DELETE") & F.col("entity").isin("books", "members"))
    rows = apply_writes(t, Cm.parse_bodies(deletes).checkpoint(), "", now)["audit"]
    log = t["audit_log"]
    write_table(log.unionByName(with_audit_ids(rows, log, order="seq").select(log.columns)),
                out or scratch_path(spark, "soft-delete-audit"), "audit_log")
    return rows.select("seq", "table_name", "operation", "row_id", "old_values", "new_values")


def delete_restrict(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hard-delete authors and categories no book references; writes the
    next authors and categories, returns outcomes."""
    w = load(spark, folder, "write_requests").filter(F.col("method") == "DELETE")
    t = load_many(spark, folder, "authors", "categories", "books")
    target = out or scratch_path(spark, "delete-restrict")
    results = []
    for entity, fk in (("authors", "author_id"), ("categories", "category_id")):
        cmds = w.filter(F.col("entity") == entity).select("seq", "target_uuid")
        outcomes, nxt = C.delete_restrict(t[entity], t["books"], fk, cmds)
        write_table(nxt, target, entity)
        results.append(outcomes)
    return results[0].unionByName(results[1])


UPDATABLE = ("books", "authors", "categories", "members")


def _apply(spark: SparkSession, folder: str, requests: DataFrame, now: dt.datetime, target: str) -> DataFrame:
    """Apply write requests, write the next tables, journal and outcomes, and return
    (seq, entity, method, outcome)."""
    t = load_many(spark, folder, *UPDATABLE, "audit_log")
    parsed = Cm.parse_bodies(requests.filter(F.col("entity").isin(*UPDATABLE))).checkpoint()
    result = apply_writes(t, parsed, "", now)
    for entity, table in result["tables"].items():
        write_table(table, target, entity)
    log = t["audit_log"]
    write_table(log.unionByName(with_audit_ids(result["audit"], log, order="seq").select(log.columns)), target, "audit_log")
    result["outcomes"].write.parquet(f"{target}/outcomes")
    outcomes = spark.read.schema("seq long, outcome string").parquet(f"{target}/outcomes")
    return outcomes.join(requests.select("seq", "entity", "method"), "seq").select("seq", "entity", "method", "outcome")


def _updates(spark: SparkSession, folder: str, method: str, now: dt.datetime, target: str) -> DataFrame:
    requests = load(spark, folder, "write_requests").filter(F.col("method") == method)
    return _apply(spark, folder, requests, now, target).select("seq", "entity", "outcome")


def replace_rows(spark: SparkSession, folder: str, now: dt.datetime = NOW, out: str | None = None) -> DataFrame:
    """Apply PUT commands to books, authors, categories and members; writes
    the next tables and audit log; returns (seq, entity, outcome)."""
    return _updates(spark, folder, "PUT", now, out or scratch_path(spark, "replace"))


def patch_rows(spark: SparkSession, folder: str, now: dt.datetime = NOW, out: str | None = None) -> DataFrame:
    """Apply PATCH commands (only supplied fields change); writes the next
    tables and audit log; returns (seq, entity, outcome)."""
    return _updates(spark, folder, "PATCH", now, out or scratch_path(spark, "patch"))


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Field errors of every parsed write command: one row per failing field
    of a rejected command with that field's first error."""
    from shelfwise.operators.validation import rules_for, validate
    parsed = _parsed(spark, folder).checkpoint()
    parts = []
    for entity in UPDATABLE:
        typed = Cm.typed(parsed, entity).checkpoint()
        for method, partial in (("POST", False), ("PUT", False), ("PATCH", True)):
            rules = rules_for(entity, partial)
            if entity == "members" and method != "POST":
                keep = ("last_name", "first_name") if method == "PUT" else ("last_name", "first_name", "role")
                rules = {k: v for k, v in rules.items() if k in keep}
            _, rejects = validate(typed.filter(F.col("method") == method), rules)
            parts.append(rejects.select("seq", F.lit(entity).alias("entity"), F.lit(method).alias("method"),
                                        "field", "error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_catalog_writes(spark: SparkSession, folder: str, now: dt.datetime = NOW,
                         out: str | None = None, screen: bool = False) -> DataFrame:
    """Apply a day's raw catalogue and member write commands in the order they arrived, each
    seeing what the earlier ones did: a deleted author can't be given to a new book, and a freed
    ISBN can be taken again. With ``screen`` the sender's role is checked first (unauthenticated,
    forbidden; see ``screen_commands``), and denied commands have no effect. Writes the next
    books, authors, categories, members and audit log, with one journal row for every update and
    soft delete of a book or member; returns (seq, entity, method, outcome)."""
    requests = load(spark, folder, "write_requests")
    target = out or scratch_path(spark, "catalog-writes")
    if not screen:
        return _apply(spark, folder, requests, now, target)
    t = load_many(spark, folder, "loan_requests", "members")
    denied = screen_commands(requests, t["loan_requests"].limit(0), t["members"]).filter(~F.col("allowed")) \
        .select("seq", F.col("reason").alias("outcome")).checkpoint()
    done = _apply(spark, folder, requests.join(denied, "seq", "left_anti").select(requests.columns), now, target)
    return done.union(requests.join(denied, "seq").select("seq", "entity", "method", "outcome"))
