"""A batch of catalogue and member write commands, applied as if one after another.

Every command gets one outcome that takes all earlier ones into account (see ``settlement``).
The next tables and the journal then follow from the accepted commands alone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.checks import clean_isbn
from shelfwise.functions.text import collated
from shelfwise.operators import catalog as C
from shelfwise.operators.audit import BOOK_UPDATE, MEMBER_INSERT, MEMBER_UPDATE, audit_rows, image
from shelfwise.operators.lookups import match_uuids
from shelfwise.operators.settlement import CASE, contested, row_key, settle, with_holders
from shelfwise.operators.updates import TOMBSTONED, judged_updates, updated
from shelfwise.sources import commands as Cm

ENTITIES = ("books", "authors", "categories", "members")
_STAMP = "yyyy-MM-dd HH:mm:ss"
_JOURNALLED = {"books": BOOK_UPDATE, "members": MEMBER_UPDATE}


def _judged_inserts(entity: str, tables: dict[str, DataFrame], cmds: DataFrame) -> DataFrame:
    if entity == "books":
        return C.judged_books(tables["authors"], tables["categories"], cmds)
    return {"members": C.judged_members, "authors": C.judged_authors, "categories": C.judged_categories}[entity](cmds)


def _new_rows(entity: str, ok: DataFrame, table: DataFrame) -> DataFrame:
    make = {"books": C.book_rows, "members": C.member_rows, "authors": C.author_rows, "categories": C.category_rows}
    return make[entity](ok, table)


def _judged_deletes(entity: str, table: DataFrame, cmds: DataFrame) -> DataFrame:
    """DELETE commands with the row they name, null if there is no live one."""
    live = table.filter("deleted_at is null") if entity in TOMBSTONED else table
    ids = match_uuids(live, cmds, "target_uuid").groupBy("_u").agg(F.min("id").alias("target_id"))
    return cmds.join(ids, F.lower("target_uuid") == F.col("_u"), "left").drop("_u")


def _cases(entity: str, table: DataFrame, inserts: DataFrame, updates: DataFrame, deletes: DataFrame) -> DataFrame:
    """What settlement needs to know of the commands of one entity."""
    unique: dict[str, Column] = {"books": clean_isbn("isbn"), "members": F.col("email"), "categories": F.col("name")}
    none = F.lit(None).cast("string")

    def case(cmds: DataFrame, kind: str) -> DataFrame:
        wanted = {"books": "isbn_clean" if kind == "insert" else "isbn", "members": "email", "categories": "name"}.get(entity)
        refs = entity == "books" and kind in ("insert", "update")
        return cmds.select(
            "seq", F.lit(kind).alias("kind"), (F.col("outcome") if "outcome" in cmds.columns else none).alias("rule"),
            (F.col("target_id") if kind != "insert" else F.lit(None).cast("long")).alias("target_id"),
            (F.col(wanted) if wanted in cmds.columns and (entity, kind) != ("members", "update") else none).alias("value"),
            (row_key("authors", "author_id") if refs else none).alias("author"),
            (row_key("categories", "category_id") if refs else none).alias("category"))

    delete = "soft delete" if entity in TOMBSTONED else "delete"
    cases = case(inserts, "insert").union(case(updates, "update")).union(case(deletes, delete))
    books = entity == "books"
    held = table.select(F.col("id").alias("target_id"), unique.get(entity, none).alias("had"),
                        (row_key("authors", "author_id") if books else none).alias("had_author"),
                        (row_key("categories", "category_id") if books else none).alias("had_category"))
    cases = cases.join(held, "target_id", "left").withColumn("target", row_key(entity, "target_id"))
    if entity in unique:
        alike = F.col if books else (lambda name: collated(F.col(name)))
        cases = with_holders(cases, table.select(unique[entity].alias("held")), "held", entity, alike)
    else:
        cases = cases.withColumn("holders", F.lit(0))
    return cases.withColumn("children", F.lit(0))


def _journal(entity: str, table: DataFrame, changes: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """One row for every accepted update and soft delete, with the row's audited fields before
    and after it. ``changes`` has seq, target_id, deleted, and the supplied fields."""
    start = table.withColumn("deleted_at", F.date_format("deleted_at", _STAMP))
    if entity == "books":
        start = start.withColumn("lent", F.col("copies_total") - F.col("copies_available"))
    start = start.select(F.col("id").alias("target_id"), F.struct(*[c for c in start.columns if c != "id"]).alias("start"))
    so_far = Window.partitionBy("target_id").orderBy("seq")
    deleted = F.when(F.col("deleted"), F.date_format(F.lit(now).cast("timestamp"), _STAMP))
    given = {"title": F.col("title"), "copies_available": F.col("copies_total") - F.col("start.lent"),
             "price": F.col("price").cast("decimal(8,2)")} if entity == "books" else \
        {"email": F.lit(None).cast("string"), "role": F.col("role"), "deleted_at": deleted,
         "active": F.when(F.col("deleted"), F.lit(False)).otherwise(F.col("active"))}
    d = changes.join(start, "target_id")
    for prefix, end in (("o_", -1), ("n_", 0)):
        frame = so_far.rowsBetween(Window.unboundedPreceding, end)
        d = d.withColumns({prefix + f: F.coalesce(F.last(value, ignorenulls=True).over(frame), F.col(f"start.{f}"))
                           for f, value in given.items()})
    fields = _JOURNALLED[entity]
    return d.select("seq", *audit_rows(entity, "UPDATE", F.col("target_id"), image("o_", fields), image("n_", fields), actor, now))


def apply_writes(tables: dict[str, DataFrame], parsed: DataFrame, actor: str, now: dt.datetime) -> dict:
    """Apply parsed write commands (see ``parse_bodies``) in order of seq to books, authors,
    categories and members.

    Returns ``outcomes`` (seq, outcome: ok, bad_request, invalid, not_found or conflict), the
    next ``tables``, and ``audit``: rows for new members and for every accepted update or soft
    delete of a book or member, with the command's seq, in the journal's columns.
    """
    parts, cases = {}, []
    for entity in ENTITIES:
        table = tables[entity]
        typed = Cm.typed(parsed, entity).checkpoint()
        posts, changes = typed.filter("method = 'POST'"), typed.filter("method in ('PUT', 'PATCH')")
        parts[entity] = (_judged_inserts(entity, tables, posts).checkpoint(),
                         judged_updates(entity, table, changes, tables).checkpoint(),
                         _judged_deletes(entity, table, parsed.filter((F.col("entity") == entity) & (F.col("method") == "DELETE"))
                                         .select("seq", "target_uuid")).checkpoint())
        names = [field.split()[0] for field in CASE.split(", ")]
        cases.append(_cases(entity, table, *parts[entity]).select(names))
    settled = settle(contested(reduce(DataFrame.union, cases).checkpoint(), tables["books"]).checkpoint()).checkpoint()
    ok = settled.filter("outcome = 'ok'").select("seq")

    following, audits = {}, []
    for entity in ENTITIES:
        table = tables[entity]
        inserts, updates, deletes = (part.join(ok, "seq", "left_semi") for part in parts[entity])
        new = _new_rows(entity, inserts, table).checkpoint()
        current = updated(entity, table, updates)
        gone = deletes.select(F.col("target_id").alias("id"))
        if entity in TOMBSTONED:
            stamp, hit = F.lit(now).cast("timestamp"), F.col("_gone").isNotNull()
            changed = {"deleted_at": stamp, "updated_at": stamp} | ({"active": F.lit(False)} if entity == "members" else {})
            current = current.join(gone.withColumn("_gone", F.lit(1)), "id", "left").withColumns(
                {c: F.when(hit, value).otherwise(F.col(c)) for c, value in changed.items()}).select(table.columns)
            both = updates.withColumn("deleted", F.lit(False)).unionByName(
                deletes.withColumn("deleted", F.lit(True)), allowMissingColumns=True)
            audits.append(_journal(entity, table, both, actor, now))
        else:
            current = current.join(gone, "id", "left_anti").select(table.columns)
        if entity == "members":
            first = inserts.select("seq", F.lower(F.col("email")).alias("_email"))
            made = new.join(first, F.lower(new["email"]) == F.col("_email"))
            audits.append(made.select("seq", *audit_rows(entity, "INSERT", F.col("id"), None, image("", MEMBER_INSERT), actor, now)))
        following[entity] = current.unionByName(new)
    bad = parsed.filter(~F.col("accepted")).select("seq", F.lit("bad_request").alias("outcome"))
    return {"outcomes": bad.union(settled), "tables": following, "audit": reduce(DataFrame.unionByName, audits).checkpoint()}
