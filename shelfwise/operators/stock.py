"""Stock changes and hard deletes that cascade or re-key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import running_sums

SEQ_BUCKET = 1 << 20
# Declared keys: the referencing table and column, and the table whose ids it holds. The loan
# archive and the audit log declare none.
REFERENCES = (("books", "author_id", "authors"), ("books", "category_id", "categories"),
              ("loans", "member_id", "members"), ("loans", "book_id", "books"), ("tokens", "member_id", "members"))


def resize_stock(books: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change total copies (``totals``: id, new_total) keeping the number lent
    out; refuse a total below it. Returns (report, next books)."""
    lent = F.col("copies_total") - F.col("copies_available")
    j = books.join(totals, "id", "left")
    conflict = F.col("new_total").isNotNull() & (F.col("new_total") < lent)
    change = F.col("new_total").isNotNull() & ~conflict
    nxt = j.withColumns({
        "copies_available": F.when(change, F.col("new_total") - lent).otherwise(F.col("copies_available")),
        "copies_total": F.when(change, F.col("new_total")).otherwise(F.col("copies_total"))})
    rep = j.filter(F.col("new_total").isNotNull()).select(
        "id", F.when(conflict, "conflict").otherwise("ok").alias("outcome"),
        F.when(change, F.col("new_total")).otherwise(F.col("copies_total")).alias("copies_total"),
        F.when(change, F.col("new_total") - lent).otherwise(F.col("copies_available")).alias("copies_available"))
    return rep, nxt.select(books.columns)


def adjust_stock(books: DataFrame, movements: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Per book, a running balance over movements (seq, book_id, delta) from
    copies_available, floored at zero after every step:
    b_k = s_k - min(0, min_{j<=k} s_j) with s_k = start + sum of deltas.
    Sums and minima are computed per (book, seq bucket) plus carried bucket
    values, so a busy book is spread over many tasks."""
    start = books.groupBy(F.col("id").alias("book_id")).agg(F.min("copies_available").alias("_start"))
    d = movements.join(start, "book_id")
    d = running_sums(d, ["book_id"], "seq", {"_pre": "delta"}, bucket_width)
    d = d.withColumn("_s", F.col("_start") + F.col("_pre")).withColumn(
        "_bk", F.floor(F.col("seq") / F.lit(bucket_width)))
    bmin = d.groupBy("book_id", "_bk").agg(F.min("_s").alias("_bmin"))
    wb = Window.partitionBy("book_id").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = bmin.select("book_id", "_bk", F.min("_bmin").over(wb).alias("_carry"))
    d = d.join(carried, ["book_id", "_bk"])
    w = Window.partitionBy("book_id", "_bk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    run_min = F.least(F.min("_s").over(w), F.coalesce("_carry", F.min("_s").over(w)))
    d = d.withColumn("_m", run_min)
    return d.select("seq", "book_id", (F.col("_s") - F.least(F.lit(0), F.col("_m"))).cast("bigint").alias("balance"))


def delete_cascade(members: DataFrame, loans: DataFrame, tokens: DataFrame,
                   keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Hard-delete members (``keys``: id) with all their loans and tokens,
    active loans included and without restocking; the archive keeps its rows.
    Returns (removed rows as (table_name, id), next tables)."""
    k = keys.select(F.col("id").alias("_mid")).distinct()
    gone_m = members.join(k, members["id"] == k["_mid"], "left_semi")
    gone_l = loans.join(k, loans["member_id"] == k["_mid"], "left_semi")
    gone_t = tokens.join(k, tokens["member_id"] == k["_mid"], "left_semi")
    removed = (gone_m.select(F.lit("members").alias("table_name"), "id")
               .unionByName(gone_l.select(F.lit("loans").alias("table_name"), "id"))
               .unionByName(gone_t.select(F.lit("tokens").alias("table_name"), "id")))
    nxt = {"members": members.join(k, members["id"] == k["_mid"], "left_anti"),
           "loans": loans.join(k, loans["member_id"] == k["_mid"], "left_anti"),
           "tokens": tokens.join(k, tokens["member_id"] == k["_mid"], "left_anti")}
    return removed, nxt


def delete_loans(loans: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete returned loans named by ``keys`` (id); active ones are refused
    (conflict) and unknown ids are not_found. Returns (outcomes, next loans)."""
    k = keys.select("id").distinct()
    st = (loans.join(k, "id", "left_semi").groupBy("id")
          .agg(F.max(F.col("status") == "returned").alias("_ret")))
    k = k.join(st, "id", "left")
    outcome = F.when(F.col("_ret").isNull(), "not_found").when(F.col("_ret"), "ok").otherwise("conflict")
    out = k.select("id", outcome.alias("outcome"))
    gone = out.filter(F.col("outcome") == "ok").select("id")
    return out, loans.join(gone, "id", "left_anti")


def rekey_cascade(books: DataFrame, loans: DataFrame, id_map: DataFrame) -> dict[str, DataFrame]:
    """Carry changed book ids (``id_map``: old_id, new_id) into books and into
    loans.book_id. The archive has no declared key and is left alone."""
    m = id_map.select(F.col("old_id"), F.col("new_id"))
    nb = books.join(m, books["id"] == m["old_id"], "left").withColumn(
        "id", F.coalesce("new_id", "id")).select(books.columns)
    nl = loans.join(m, loans["book_id"] == m["old_id"], "left").withColumn(
        "book_id", F.coalesce("new_id", "book_id")).select(loans.columns)
    return {"books": nb, "loans": nl}


def _with_new(rows: DataFrame, column: str, id_map: DataFrame, out: str) -> DataFrame:
    """``rows`` and in ``out`` what ``column`` holds once ``id_map`` is applied."""
    m = id_map.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    return rows.join(m, F.col(column) == F.col("_old"), "left") \
        .withColumn(out, F.coalesce("_new", column)).drop("_old", "_new")


def rekey_parents(tables: dict[str, DataFrame], id_maps: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Carry changed ids into the tables they belong to and into every declared key that
    refers to them. ``id_maps`` holds old_id (unique) and new_id for each changed table;
    ids without an entry, and references to them, stay. ``tables`` needs the changed tables
    and those that refer to them.

    Returns (report: child as table.column, id of the referencing row before the change,
    old_parent_id, parent_id; next tables). The report has one row for each referencing row
    and key."""
    after, reports = {}, []
    for name, rows in tables.items():
        keys = [(column, parent) for table, column, parent in REFERENCES if table == name and parent in id_maps]
        wide = rows
        for column, parent in keys:
            wide = _with_new(wide, column, id_maps[parent], f"_next_{column}")
        if keys:
            moves = F.array(*(F.struct(F.lit(f"{name}.{column}").alias("child"), F.col("id"),
                                       F.col(column).alias("old_parent_id"), F.col(f"_next_{column}").alias("parent_id"))
                              for column, _ in keys))
            reports.append(wide.select(F.inline(moves)))
        if name in id_maps:
            wide = _with_new(wide, "id", id_maps[name], "_next_id")
        after[name] = wide.select(*(F.col(f"_next_{c}" if f"_next_{c}" in wide.columns else c).alias(c)
                                    for c in rows.columns))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report, after
