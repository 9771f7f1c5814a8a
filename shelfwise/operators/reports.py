"""Loan, book and member reports: enrichment joins and per-key aggregates.

Loans are the fact table; members, books, authors and categories are
dimensions. Every aggregate over loans is taken before joining (partial
aggregation runs map-side, so a heavy borrower or a popular book never sends
its raw rows through one task), and joins are plain equi-joins left to AQE,
which broadcasts a dimension only when its measured size is under the
broadcast threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import DAILY_RATE, days_late, fee_for
from shelfwise.functions.text import full_name
from shelfwise.schemas import ACTIVE_STATUSES


def _is_active(status="status"):
    return F.col(status).isin(*ACTIVE_STATUSES)


def _members_dim(members: DataFrame, with_email: bool = False) -> DataFrame:
    cols = [F.col("id").alias("m_id"), F.col("uuid").alias("member_uuid"),
            full_name("first_name", "last_name").alias("member_name")]
    if with_email:
        cols.append(F.col("email").alias("member_email"))
    return members.select(*cols)


def _books_dim(books: DataFrame) -> DataFrame:
    return books.select(F.col("id").alias("b_id"), F.col("uuid").alias("book_uuid"),
                        F.col("title").alias("book_title"))


def late_loans(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans that are late at ``as_of``: marked overdue, or open and past due
    (due today is not late; a null due date never makes an open loan late)."""
    d = F.lit(as_of)
    return loans.filter((F.col("status") == "overdue")
                        | ((F.col("status") == "open") & (F.col("due_date") < d)))


def overdue_report(loans: DataFrame, members: DataFrame, books: DataFrame,
                   as_of: dt.date, rate: Decimal = DAILY_RATE) -> DataFrame:
    """Every late loan with borrower, title, days late (no floor) and the fee
    run up by ``as_of`` (floored at zero). Tombstoned members and books are
    included; orphan loans are dropped by the inner joins."""
    d = F.lit(as_of)
    late = late_loans(loans, as_of).select("id", "uuid", "member_id", "book_id", "loan_date", "due_date")
    dl = F.datediff(d, F.col("due_date"))
    out = (late
           .join(_members_dim(members, with_email=True), F.col("member_id") == F.col("m_id"))
           .join(_books_dim(books), F.col("book_id") == F.col("b_id"))
           .withColumn("days_late", dl)
           .withColumn("current_fee",
                       F.when(F.col("due_date").isNull(), F.lit(None).cast("decimal(8,2)"))
                       .otherwise(fee_for(F.greatest(F.col("days_late"), F.lit(0)), rate))))
    return out.select("id", "uuid", "loan_date", "due_date", "days_late", "current_fee",
                      "member_uuid", "member_name", "member_email", "book_uuid", "book_title")


def late_fees(loans: DataFrame, as_of: dt.date, rate: Decimal = DAILY_RATE) -> DataFrame:
    """Every loan priced: days past due to its return date (or ``as_of`` when
    not returned), floored at zero, times the daily rate."""
    end = F.coalesce(F.col("return_date"), F.lit(as_of))
    days = days_late(F.col("due_date"), end)
    return loans.select("id", days.alias("days_late"), fee_for(days, rate).alias("fee"))


def book_details(books: DataFrame, authors: DataFrame, categories: DataFrame) -> DataFrame:
    """Live books with author and category names and uuids and an availability
    flag. """
    a = authors.select(F.col("id").alias("a_id"), F.col("uuid").alias("author_uuid"),
                       full_name("first_name", "last_name").alias("author_name"))
    c = categories.select(F.col("id").alias("c_id"), F.col("uuid").alias("category_uuid"),
                          F.col("name").alias("category_name"))
    live = books.filter(F.col("deleted_at").isNull())
    out = (live.join(a, F.col("author_id") == F.col("a_id"))
           .join(c, F.col("category_id") == F.col("c_id"))
           .withColumn("available", F.col("copies_available") > 0))
    return out.select("id", "uuid", "title", "isbn", "year", "copies_total", "copies_available",
                      "available", "price", "language", "summary", "author_uuid", "author_name",
                      "category_uuid", "category_name", "created_at", "updated_at")


def loan_details(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Every loan whose member and book rows exist, with borrower name, title
    and both uuids (tombstoned parents included)."""
    out = (loans.join(_members_dim(members), F.col("member_id") == F.col("m_id"))
           .join(_books_dim(books), F.col("book_id") == F.col("b_id")))
    return out.select("id", "uuid", "loan_date", "due_date", "return_date", "status", "fee",
                      "created_at", "updated_at", "member_uuid", "member_name", "book_uuid",
                      "book_title")


def active_loans(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Open and overdue loans with borrower name and email and the title."""
    out = (loans.filter(_is_active())
           .join(_members_dim(members, with_email=True), F.col("member_id") == F.col("m_id"))
           .join(_books_dim(books), F.col("book_id") == F.col("b_id")))
    return out.select("id", "uuid", "loan_date", "due_date", "status", "member_uuid",
                      "member_name", "member_email", "book_uuid", "book_title")


def loan_counts_by_book(loans: DataFrame) -> DataFrame:
    """Per book id: all loans and active loans (map-side partial aggregation)."""
    return loans.groupBy(F.col("book_id")).agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(_is_active()).alias("active_loans"))


def active_counts_by_book(loans: DataFrame) -> DataFrame:
    return (loans.filter(_is_active()).groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("active_loans")))


def book_popularity(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Total and active loans per live book; zeros when never borrowed."""
    counts = loan_counts_by_book(loans)
    live = books.filter(F.col("deleted_at").isNull()).select("id", "uuid", "title")
    out = live.join(counts, live["id"] == counts["book_id"], "left")
    return out.select("id", "uuid", "title",
                      F.coalesce("total_loans", F.lit(0)).alias("total_loans"),
                      F.coalesce("active_loans", F.lit(0)).alias("active_loans"))


def loan_stats_by_member(loans: DataFrame) -> DataFrame:
    return loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(F.col("status") == "open").alias("open_loans"),
        F.count_if(F.col("status") == "overdue").alias("overdue_loans"),
        F.sum("fee").alias("total_fees"))


def member_stats(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Per member (deleted ones too): loan counts by stored status and the sum
    of stored fees; zeros when none."""
    stats = loan_stats_by_member(loans)
    m = members.select("id", F.col("uuid").alias("member_uuid"))
    out = m.join(stats, m["id"] == stats["member_id"], "left")
    return out.select("member_uuid",
                      F.coalesce("total_loans", F.lit(0)).alias("total_loans"),
                      F.coalesce("open_loans", F.lit(0)).alias("open_loans"),
                      F.coalesce("overdue_loans", F.lit(0)).alias("overdue_loans"),
                      F.coalesce("total_fees", F.lit(Decimal("0.00")).cast("decimal(18,2)"))
                      .cast("decimal(18,2)").alias("total_fees"))


def active_loan_counts(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Active loans per member, zero when none: the input to the quota."""
    counts = (loans.filter(_is_active()).groupBy("member_id")
              .agg(F.count(F.lit(1)).alias("n")))
    m = members.select("id")
    out = m.join(counts, m["id"] == counts["member_id"], "left")
    return out.select("id", F.coalesce("n", F.lit(0)).alias("active_loans"))


def reconcile_stock(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Every book with copies_available recomputed as total minus active loans
    (no floor); negative results are flagged as violations."""
    counts = active_counts_by_book(loans)
    out = books.select("id", "copies_total", "copies_available").join(
        counts, F.col("id") == F.col("book_id"), "left")
    recomputed = F.col("copies_total") - F.coalesce("active_loans", F.lit(0))
    return out.select("id", "copies_total", F.col("copies_available").alias("stored_available"),
                      recomputed.alias("copies_available"), (recomputed < 0).alias("violation"))


def reconciled_books(books: DataFrame, loans: DataFrame) -> DataFrame:
    """The books table with copies_available reconciled against active loans."""
    counts = active_counts_by_book(loans)
    out = books.join(counts, books["id"] == counts["book_id"], "left")
    return out.withColumn(
        "copies_available", F.col("copies_total") - F.coalesce("active_loans", F.lit(0))
    ).select(books.columns)


def stock_drift(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books whose stored available copies disagree with their active loans or
    exceed their total, with the gap."""
    r = reconcile_stock(books, loans)
    out = r.select("id", "copies_total", F.col("stored_available").alias("copies_available"),
                   F.col("copies_available").alias("expected"))
    out = out.withColumn("gap", F.col("copies_available") - F.col("expected"))
    return out.filter((F.col("copies_available") != F.col("expected"))
                      | (F.col("copies_available") > F.col("copies_total")))


def compute_daily_kpis(loans: DataFrame, books: DataFrame, members: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """One row of library-wide measures. Each table contributes one partial
    aggregate; the three single rows are summed instead of cross-joined."""
    z = F.lit(0).cast("bigint")
    l = loans.agg(F.count_if(_is_active()).alias("active_loans"),
                  F.count_if(F.col("status") == "overdue").alias("overdue_loans")) \
        .select("active_loans", "overdue_loans", z.alias("books"), z.alias("copies_available"),
                z.alias("active_members"))
    live_books = books.filter(F.col("deleted_at").isNull())
    b = live_books.agg(F.count(F.lit(1)).alias("books"),
                       F.coalesce(F.sum("copies_available"), z).alias("copies_available")) \
        .select(z.alias("active_loans"), z.alias("overdue_loans"), "books", "copies_available",
                z.alias("active_members"))
    m = members.filter(F.col("deleted_at").isNull() & F.col("active")) \
        .agg(F.count(F.lit(1)).alias("active_members")) \
        .select(z.alias("active_loans"), z.alias("overdue_loans"), z.alias("books"),
                z.alias("copies_available"), "active_members")
    parts = l.unionByName(b).unionByName(m)
    cols = ["active_loans", "overdue_loans", "books", "copies_available", "active_members"]
    return parts.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]) \
        .select(F.lit(as_of).alias("day"), *cols)


def member_account_summary(members: DataFrame, loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Self-service view per live member: profile, loan counts, stored fees
    and how many of their loans are late at ``as_of``."""
    d = F.lit(as_of)
    late = (F.col("status") == "overdue") | ((F.col("status") == "open") & (F.col("due_date") < d))
    stats = loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(F.col("status") == "open").alias("open_loans"),
        F.count_if(F.col("status") == "overdue").alias("overdue_loans"),
        F.sum("fee").alias("total_fees"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_now"))
    m = members.filter(F.col("deleted_at").isNull()).select("id", "uuid", "email", "role", "active")
    out = m.join(stats, m["id"] == stats["member_id"], "left")
    return out.select("uuid", "email", "role", "active",
                      F.coalesce("total_loans", F.lit(0)).alias("total_loans"),
                      F.coalesce("open_loans", F.lit(0)).alias("open_loans"),
                      F.coalesce("overdue_loans", F.lit(0)).alias("overdue_loans"),
                      F.coalesce("total_fees", F.lit(Decimal("0.00")))
                      .cast("decimal(18,2)").alias("total_fees"),
                      F.coalesce("late_now", F.lit(0)).alias("late_now"))


# Age buckets of late loans: (label, lowest days late, highest days late or None).
AGING_BUCKETS = (("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def overdue_aging(loans: DataFrame, as_of: dt.date, rate: Decimal = DAILY_RATE) -> DataFrame:
    """Late loans at ``as_of`` (past due) by age bucket: how many and the fees
    they have run up. One partial aggregate over the late loans."""
    late = late_loans(loans, as_of).filter(F.col("due_date") < F.lit(as_of))
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = None
    for label, lo, hi in AGING_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return late.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(fee_for(days, rate)).cast("decimal(18,2)").alias("fees"))


def monthly_circulation(loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Loans started per calendar month over live and archived loans, with how
    many of them were returned after their due date."""
    cols = ["loan_date", "due_date", "return_date"]
    both = loans.select(*cols).unionByName(archive.select(*cols))
    late = F.col("return_date") > F.col("due_date")
    return both.groupBy(F.trunc("loan_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.coalesce(late, F.lit(False))).alias("returned_late"))


def category_popularity(loans: DataFrame, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Loans and active loans per category: loans are counted per book first,
    then rolled up through the books to their category."""
    per_book = loan_counts_by_book(loans)
    b = books.select(F.col("id").alias("book_id"), "category_id")
    per_cat = per_book.join(b, "book_id").groupBy("category_id").agg(
        F.sum("total_loans").alias("total_loans"), F.sum("active_loans").alias("active_loans"))
    c = categories.select(F.col("id").alias("category_id"), "uuid", "name")
    out = c.join(per_cat, "category_id", "left")
    return out.select(F.col("category_id").alias("id"), "uuid", "name",
                      F.coalesce("total_loans", F.lit(0)).cast("bigint").alias("total_loans"),
                      F.coalesce("active_loans", F.lit(0)).cast("bigint").alias("active_loans"))
