"""What all loans ever made say about the past: stock, daily counts and earlier states.

Loans that changed over time are treated as events, one where a loan starts to count and one
where it ends. Events are added up by day before anything is put in order, so the ordered part
has at most one row for each day and never one for each loan and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_loans(loans: DataFrame, archive: DataFrame, archive_first: bool = True) -> DataFrame:
    """Current and archived loans together, with ``archived``. A loan that is in both counts
    once, as archived unless told otherwise."""
    columns = [c for c in loans.columns if c in archive.columns]
    current = loans.select(*columns, F.lit(False).alias("archived"))
    past = archive.select(*columns, F.lit(True).alias("archived"))
    if archive_first:
        current = current.join(archive.select("id"), "id", "left_anti").select(current.columns)
    else:
        past = past.join(loans.select("id"), "id", "left_anti").select(past.columns)
    return current.unionByName(past)


def _events(spans: DataFrame, keys: list[str], start: Column, end: Column, name: str) -> DataFrame:
    """+1 on the day a span starts and -1 on the day it has ended, added up by keys and day.
    Spans that end before they start are left out; a null end is open."""
    spans = spans.withColumns({"_start": start, "_end": end}).filter("_start is not null and (_end is null or _start < _end)")
    both = F.array(F.struct(F.col("_start").alias("day"), F.lit(1).alias("n")),
                   F.struct(F.col("_end").alias("day"), F.lit(-1).alias("n")))
    return spans.select(*keys, F.inline(both)).filter("day is not null").groupBy(*keys, "day").agg(F.sum("n").alias(name))


def stock_outs(books: DataFrame, loans: DataFrame, archive: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Live books that had no copy left on some of the ``days`` before ``as_of``: for how many
    days, how many copies were out at most, and how many more were lent than exist.

    A copy is out from the loan's day to the one before its return, without end while the loan
    is active. A book's days are summed over the stretches between its events, at most one for
    each day of the period.
    """
    first = F.lit(as_of - dt.timedelta(days=days))
    lent = all_loans(loans, archive).filter("status in ('open', 'overdue') or return_date is not null")
    end = F.when(F.col("status").isin("open", "overdue"), F.lit(as_of)).otherwise(F.least("return_date", F.lit(as_of)))
    events = _events(lent, ["book_id"], F.greatest("loan_date", first), end, "change")
    order = Window.partitionBy("book_id").orderBy("day")
    levels = events.select("book_id", F.datediff(F.lead("day").over(order), "day").alias("length"),
                           F.sum("change").over(order).alias("lent"))
    held = books.filter("deleted_at is null").select("id", "title", "copies_total")
    out = (F.col("lent") >= 1) & (F.col("lent") >= F.col("copies_total"))
    return held.join(levels, held["id"] == levels["book_id"]).groupBy("id", "title", "copies_total").agg(
        F.sum(F.when(out, F.col("length"))).cast("int").alias("days_out"), F.max("lent").alias("peak_lent")) \
        .filter("days_out > 0").withColumn("copies_short", F.col("peak_lent") - F.col("copies_total"))


def loan_kpi_history(loans: DataFrame, archive: DataFrame, kpis: DataFrame, as_of: dt.date) -> DataFrame:
    """Active and overdue loans as each day began, from the first loan to ``as_of``, and
    whether the recorded history lacks the day.

    A loan is active on the days after it started up to its return, and overdue on those of
    them after its due date. The running sums cover one row for each calendar day.
    """
    every = all_loans(loans, archive).filter("status in ('open', 'overdue') or return_date is not null")
    end = F.when(~F.col("status").isin("open", "overdue"), F.date_add("return_date", 1))
    active = _events(every, [], F.date_add("loan_date", 1), end, "active")
    late = every.filter("due_date is not null")
    overdue = _events(late, [], F.date_add(F.greatest("loan_date", "due_date"), 1), end, "overdue")
    days = all_loans(loans, archive).agg(F.min("loan_date").alias("first")).filter(F.col("first") <= F.lit(as_of)) \
        .select(F.explode(F.sequence("first", F.lit(as_of))).alias("day"))
    so_far = Window.orderBy("day")
    known = kpis.select("day", F.lit(False).alias("missing")).distinct()
    return days.join(active, "day", "left").join(overdue, "day", "left").join(known, "day", "left").select(
        "day", F.coalesce(F.sum("active").over(so_far), F.lit(0)).alias("active_loans"),
        F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).alias("overdue_loans"),
        F.coalesce("missing", F.lit(True)).alias("missing"))


def rewind_loans(loans: DataFrame, archive: DataFrame, audit: DataFrame, at: dt.datetime) -> DataFrame:
    """All loans as they stood at a moment: the first change journalled after it, in the order
    of commits and not of clocks, still knows the values before it. Only that change is kept of
    each loan, before anything is shuffled."""
    moment = F.lit(at).cast("timestamp")
    then = all_loans(loans.filter(F.col("created_at") <= moment),
                     archive.filter((F.col("created_at") <= moment) & (F.col("archived_at") > moment)), archive_first=False)
    old = F.try_parse_json("old_values")
    changes = audit.filter((F.col("table_name") == "loans") & (F.col("operation") == "UPDATE") & (F.col("created_at") > moment)
                           & F.schema_of_variant(old).startswith("OBJECT"))
    first = changes.groupBy(F.col("row_id").alias("id")).agg(F.min_by("old_values", "id").alias("old_values"))
    undone = then.join(first, "id", "left").withColumns({"rewound": F.col("old_values").isNotNull(), "old": old})

    def before(name: str, kind: str) -> Column:
        return F.when(F.col("rewound"), F.try_variant_get("old", f"$.{name}", kind)).otherwise(F.col(name)).alias(name)

    return undone.select("id", "member_id", "book_id", "loan_date", "due_date", before("return_date", "date"),
                         before("status", "string"), before("fee", "decimal(8,2)"), "rewound")


# Rules that a current loan must keep to be published; archived loans have none.
LOAN_RULES = {
    "no member": "known_member is null",
    "no book": "known_book is null",
    "due before loan": "due_date < loan_date",
    "negative fee": "fee < 0",
}


def build_loan_history(loans: DataFrame, archive: DataFrame, members: DataFrame, books: DataFrame,
                       ) -> tuple[DataFrame, DataFrame]:
    """The history of all loans with their books' and borrowers' attributes, and the current
    loans that break a rule, each with every ``reasons`` that holds. Every loan is in exactly one
    of the two."""
    who = members.select(F.col("id").alias("member_id"), F.col("role").alias("member_role"), F.lit(True).alias("known_member"))
    what = books.select(F.col("id").alias("book_id"), "category_id", "author_id", F.lit(True).alias("known_book"))
    every = all_loans(loans, archive).join(who, "member_id", "left").join(what, "book_id", "left")
    reasons = F.filter(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in LOAN_RULES.items())), F.isnotnull)
    judged = every.withColumn("reasons", F.when(F.col("archived"), F.array().cast("array<string>")).otherwise(reasons))
    kept = judged.filter(F.size("reasons") == 0).select(
        "id", "archived", "member_id", "member_role", "book_id", "category_id", "author_id", "loan_date", "status", "fee",
        F.datediff("return_date", "loan_date").alias("days_kept"),
        F.greatest(F.datediff("return_date", "due_date"), F.when(F.col("return_date").isNotNull() & F.col("due_date").isNotNull(), 0))
        .alias("days_late"))
    broken = judged.filter(F.size("reasons") > 0).select(
        "id", "member_id", "book_id", "loan_date", "due_date", "return_date", "status", "fee", "reasons")
    return kept, broken
