"""Catalogue and member write commands applied as batches.

Each operator takes the current tables and a table of commands with a unique
``seq`` and returns one outcome per command (ok, bad_request, invalid,
not_found or conflict) plus the next tables. Order between commands matters
only where two commands compete for one unique value or one row; there the
earliest ``seq`` wins, found with a per-key ``min(seq)`` aggregate (partial,
so a value repeated by many commands never lands in one task) joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.checks import clean_email, clean_isbn, is_email, is_isbn13, is_iso_date, is_uuid
from shelfwise.functions.text import collated, is_blank, trim_space
from shelfwise.operators.lookups import match_uuids
from shelfwise.operators.quality import DEFAULT_LANGUAGE, assign_keys
from shelfwise.schemas import AUTHORS, BOOKS, CATEGORIES, MEMBERS, ROLES


def first_outcome(*rules: tuple[Column, str]) -> Column:
    """The outcome of the first rule that holds, else null."""
    out = None
    for cond, name in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(name)) if out is None else out.when(c, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def first_per_key(cands: DataFrame, key: Column, taken: DataFrame | None) -> DataFrame:
    """Among candidate commands (``seq``), mark ``_wins`` for the earliest per
    key value whose value is not already ``taken`` (a one-column ``_k`` table)."""
    d = cands.withColumn("_k", key)
    first = d.groupBy("_k").agg(F.min("seq").alias("_first"))
    d = d.join(first, "_k", "left")
    if taken is not None:
        # only values the commands ask for: a semi join with the (small) command keys first
        held = taken.join(d.select("_k"), "_k", "left_semi").distinct().withColumn("_taken", F.lit(True))
        d = d.join(held, "_k", "left")
    else:
        d = d.withColumn("_taken", F.lit(None))
    return d.withColumn("_wins", (F.col("seq") == F.col("_first")) & F.col("_taken").isNull()) \
        .drop("_first", "_taken")


# The largest price that the books table can hold.
MAX_PRICE = 999_999.99


def _resolve(cmds: DataFrame, table: DataFrame, col: str, out: str) -> DataFrame:
    idx = match_uuids(table, cmds, col).groupBy("_u").agg(F.min("id").alias(out))
    return cmds.join(idx, F.lower(F.col(col)) == idx["_u"], "left").drop("_u")


def resolve_references(books_cmds: DataFrame, authors: DataFrame, categories: DataFrame) -> DataFrame:
    """Swap author and category uuids for ids, telling malformed from unknown
    references; an author error hides a category error."""
    d = _resolve(books_cmds, authors, "author_uuid", "author_id")
    d = _resolve(d, categories, "category_uuid", "category_id")
    err = first_outcome((~is_uuid("author_uuid"), "author_malformed"),
                        (F.col("author_id").isNull(), "author_unknown"),
                        (~is_uuid("category_uuid"), "category_malformed"),
                        (F.col("category_id").isNull(), "category_unknown"))
    return d.withColumn("error", err)


def judged_books(authors: DataFrame, categories: DataFrame, cmds: DataFrame) -> DataFrame:
    """New-book commands with clean ISBN, references and the outcome that their own fields
    lead to, null if none."""
    d = cmds.withColumn("isbn_clean", clean_isbn("isbn"))
    d = resolve_references(d, authors, categories)
    invalid = (is_blank("title") | (F.char_length("title") > 255)
               | ~F.coalesce(is_isbn13("isbn_clean"), F.lit(False))
               | ~F.coalesce(F.col("year"), F.lit(0)).between(1400, 2200)
               | ~F.coalesce(F.col("copies_total"), F.lit(0)).between(1, 100000)
               | ~F.coalesce(F.col("price"), F.lit(0)).between(0, MAX_PRICE)
               | (F.char_length(F.coalesce("language", F.lit(""))) > 50))
    return d.withColumn("outcome", first_outcome((invalid, "invalid"), (F.col("error").isNotNull(), "not_found")))


def book_rows(ok: DataFrame, books: DataFrame) -> DataFrame:
    """New rows of the books table for accepted, judged commands."""
    keys = assign_keys(ok.select("seq"), books, "books")
    new = ok.join(keys, "seq").select(
        "id", "uuid", "title", F.col("isbn_clean").alias("isbn"), "author_id",
        "category_id", F.col("year").cast("int").alias("year"), F.col("copies_total").alias("copies_total"),
        F.col("copies_total").alias("copies_available"), "summary",
        F.coalesce("price", F.lit(0)).cast("decimal(8,2)").alias("price"),
        F.when(is_blank("language"), F.lit(DEFAULT_LANGUAGE)).otherwise(F.col("language")).alias("language"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"))
    return new.select(BOOKS.fieldNames())


def insert_books(books: DataFrame, authors: DataFrame, categories: DataFrame,
                 cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new book rows) for parsed new-book commands."""
    d = judged_books(authors, categories, cmds).checkpoint()
    cands = d.filter(F.col("outcome").isNull())
    taken = books.select(clean_isbn("isbn").alias("_k"))
    won = first_per_key(cands, F.col("isbn_clean"), taken)
    settled = won.withColumn("outcome", F.when(F.col("_wins"), F.lit("ok")).otherwise(F.lit("conflict"))).checkpoint()
    outcomes = d.filter(F.col("outcome").isNotNull()).select("seq", "outcome").unionByName(
        settled.select("seq", "outcome"))
    return outcomes, book_rows(settled.filter(F.col("outcome") == "ok"), books)


def judged_members(cmds: DataFrame, self_signup: bool = False) -> DataFrame:
    """New-member commands with clean email and role and the outcome that their own fields
    lead to, null if none."""
    role = F.when(is_blank("role"), F.lit("member")).otherwise(F.col("role"))
    if self_signup:
        role = F.lit("member")
    d = cmds.withColumn("email", clean_email("email")).withColumn("role", role)
    invalid = (~is_email("email") | is_blank("last_name") | (F.char_length("last_name") > 100)
               | is_blank("first_name") | (F.char_length("first_name") > 100)
               | ~F.col("role").isin(*ROLES))
    return d.withColumn("outcome", first_outcome((invalid, "invalid")))


def member_rows(ok: DataFrame, members: DataFrame) -> DataFrame:
    """New rows of the members table for accepted, judged commands."""
    keys = assign_keys(ok.select("seq"), members, "members")
    new = ok.join(keys, "seq").select(
        "id", "uuid", "email", F.coalesce("password_hash", F.lit("")).alias("password_hash"),
        "last_name", "first_name", "role",
        F.lit(True).alias("active"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    return new.select(MEMBERS.fieldNames())


def insert_members(members: DataFrame, cmds: DataFrame,
                   self_signup: bool = False) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new member rows): valid unique email, names required, a
    known role (blank means member); accounts start active. A self sign-up
    always creates a plain member, whatever role the body names."""
    d = judged_members(cmds, self_signup).checkpoint()
    cands = d.filter(F.col("outcome").isNull())
    won = first_per_key(cands, collated(F.col("email")), members.select(collated("email").alias("_k")))
    settled = won.withColumn("outcome", F.when(F.col("_wins"), F.lit("ok")).otherwise(F.lit("conflict"))).checkpoint()
    outcomes = d.filter(F.col("outcome").isNotNull()).select("seq", "outcome").unionByName(
        settled.select("seq", "outcome"))
    return outcomes, member_rows(settled.filter(F.col("outcome") == "ok"), members)


def judged_authors(cmds: DataFrame) -> DataFrame:
    """New-author commands with the outcome that their own fields lead to, null if none."""
    bd = F.col("birth_date")
    invalid = (is_blank("last_name") | (F.char_length("last_name") > 100)
               | (F.char_length(F.coalesce("first_name", F.lit(""))) > 100)
               | (F.char_length(F.coalesce("nationality", F.lit(""))) > 100)
               | (bd.isNotNull() & (bd != F.lit("")) & ~is_iso_date(bd)))
    return cmds.withColumn("outcome", first_outcome((invalid, "invalid")))


def author_rows(ok: DataFrame, authors: DataFrame) -> DataFrame:
    """New rows of the authors table for accepted, judged commands."""
    bd = F.col("birth_date")
    keys = assign_keys(ok.select("seq"), authors, "authors")
    new = ok.join(keys, "seq").select(
        "id", "uuid", "last_name", F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("nationality", F.lit("")).alias("nationality"),
        F.when(bd == "", F.lit(None).cast("date")).otherwise(F.try_to_date(bd, "yyyy-MM-dd")).alias("birth_date"),
        "biography", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return new.select(AUTHORS.fieldNames())


def insert_authors(authors: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new author rows); duplicate names are allowed."""
    d = judged_authors(cmds).withColumn("outcome", F.coalesce("outcome", F.lit("ok"))).checkpoint()
    return d.select("seq", "outcome"), author_rows(d.filter(F.col("outcome") == "ok"), authors)


def judged_categories(cmds: DataFrame) -> DataFrame:
    """New-category commands, trimmed, with the outcome that their own fields lead to, null
    if none."""
    d = cmds.withColumn("name", trim_space("name")).withColumn(
        "description", F.coalesce(trim_space("description"), F.lit("")))
    invalid = is_blank("name") | (F.char_length("name") > 100) | (F.char_length("description") > 500)
    return d.withColumn("outcome", first_outcome((invalid, "invalid")))


def category_rows(ok: DataFrame, categories: DataFrame) -> DataFrame:
    """New rows of the categories table for accepted, judged commands."""
    keys = assign_keys(ok.select("seq"), categories, "categories")
    return ok.join(keys, "seq").select("id", "uuid", "name", "description", F.col("received_at").alias("created_at"),
                                       F.col("received_at").alias("updated_at")).select(CATEGORIES.fieldNames())


def insert_categories(categories: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new category rows): unique trimmed name (store collation)."""
    d = judged_categories(cmds).checkpoint()
    cands = d.filter(F.col("outcome").isNull())
    won = first_per_key(cands, collated(F.col("name")), categories.select(collated("name").alias("_k")))
    settled = won.withColumn("outcome", F.when(F.col("_wins"), F.lit("ok")).otherwise(F.lit("conflict"))).checkpoint()
    outcomes = d.filter(F.col("outcome").isNotNull()).select("seq", "outcome").unionByName(
        settled.select("seq", "outcome"))
    return outcomes, category_rows(settled.filter(F.col("outcome") == "ok"), categories)


def _target_index(table: DataFrame, live_only: bool, cmds: DataFrame) -> DataFrame:
    t = table.filter(F.col("deleted_at").isNull()) if live_only else table
    return match_uuids(t, cmds, "target_uuid").groupBy("_u").agg(F.min("id").alias("_id"))


def soft_delete(table: DataFrame, cmds: DataFrame, now: dt.datetime,
                deactivate: bool) -> tuple[DataFrame, DataFrame]:
    """(outcomes, next table): tombstone live rows named by delete commands
    (``seq``, ``target_uuid``); members also become inactive. A missing or
    already tombstoned row, also by an earlier command, is not_found."""
    idx = _target_index(table, True, cmds)
    d = cmds.join(idx, F.lower(cmds["target_uuid"]) == idx["_u"], "left")
    first = d.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.min("seq").alias("_first"))
    d = d.join(first, "_id", "left")
    d = d.withColumn("outcome", F.when(F.col("seq") == F.col("_first"), F.lit("ok")).otherwise(F.lit("not_found")))
    hit = first.select(F.col("_id").alias("_hit"))
    ts = F.lit(now).cast("timestamp")
    nxt = table.join(hit, table["id"] == hit["_hit"], "left")
    changes = {"deleted_at": F.when(F.col("_hit").isNotNull(), ts).otherwise(F.col("deleted_at")),
               "updated_at": F.when(F.col("_hit").isNotNull(), ts).otherwise(F.col("updated_at"))}
    if deactivate:
        changes["active"] = F.when(F.col("_hit").isNotNull(), F.lit(False)).otherwise(F.col("active"))
    nxt = nxt.withColumns(changes).select(table.columns)
    return d.select("seq", "outcome"), nxt


def delete_restrict(table: DataFrame, children: DataFrame, fk: str,
                    cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, next table): hard-delete rows unless a row of ``children``
    (tombstoned or finished ones too) references them through ``fk``: books
    for authors and categories, loans for books."""
    books = children
    idx = _target_index(table, False, cmds)
    d = cmds.join(idx, F.lower(cmds["target_uuid"]) == idx["_u"], "left")
    refs = (books.select(F.col(fk).alias("_id")).join(d.select("_id"), "_id", "left_semi")
            .distinct().withColumn("_ref", F.lit(True)))
    d = d.join(refs, "_id", "left")
    first = d.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.min("seq").alias("_first"))
    d = d.join(first, "_id", "left")
    outcome = (F.when(F.col("_id").isNull(), F.lit("not_found"))
               .when(F.col("_ref").isNotNull(), F.lit("conflict"))
               .when(F.col("seq") == F.col("_first"), F.lit("ok"))
               .otherwise(F.lit("not_found")))
    d = d.withColumn("outcome", outcome)
    gone = d.filter(F.col("outcome") == "ok").select(F.col("_id").alias("id"))
    return d.select("seq", "outcome"), table.join(gone, "id", "left_anti")
