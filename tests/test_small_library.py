"""Reports and upkeep on a library small enough to check by hand. All of it is made up:
six books with two copies each, five members and seven loans."""

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import circulation, maintenance, quality, reports
from shelfwise.operators.requests import requests_in_flight
from shelfwise.schemas import AUTHORS, BOOKS, CATEGORIES, LOANS, MEMBERS
from shelfwise.sources.loading import bulk_load

TODAY = dt.date(2025, 7, 1)
T0 = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)


def key(kind, i):
    return str(uuid.uuid5(uuid.NAMESPACE_OID, f"{kind} {i}"))


def ago(days):
    return None if days is None else TODAY - dt.timedelta(days=days)


def library(spark):
    """member, book, days since the loan, the due day and the return, status, fee"""
    loans = {1: (2, 1, 90, 60, 55, "returned", "2.50"), 2: (2, 2, 12, -18, None, "open", "0"),
             3: (3, 1, 45, 3, None, "overdue", "1.00"), 4: (3, 4, 44, 41, None, "overdue", "0"),
             5: (4, 4, 8, None, None, "open", "0"), 6: (4, 6, 70, 50, 52, "returned", "0"),
             7: (2, 4, 33, 0, None, "open", "0")}
    return {
        "categories": spark.createDataFrame([(1, key("shelf", 1), "Shelf", "", T0, T0)], CATEGORIES),
        "authors": spark.createDataFrame([(1, key("author", 1), "Okoye", "", "", None, None, T0, T0)], AUTHORS),
        "books": spark.createDataFrame([(i, key("book", i), f"Volume {i}", f"{i:013d}", 1, 1, 1990 + i, 2, 2, None,
                                         D("7.20"), "", T0, T0, None) for i in range(1, 7)], BOOKS),
        "members": spark.createDataFrame([(i, key("member", i), f"m{i}@post.example", "x", "L", "F",
                                           "librarian" if i == 1 else "member", i < 5, T0, T0, None)
                                          for i in range(1, 6)], MEMBERS),
        "loans": spark.createDataFrame([(i, key("loan", i), m, b, ago(lent), ago(due), ago(back), status, D(fee), T0, T0)
                                        for i, (m, b, lent, due, back, status, fee) in loans.items()], LOANS)}


@pytest.fixture(scope="module")
def tables(spark):
    return library(spark)


def test_which_loans_are_active_and_late(tables):
    rest = tables["loans"], tables["members"], tables["books"]
    assert {r.id for r in reports.active_loans(*rest).collect()} == {2, 3, 4, 5, 7}
    late = reports.overdue_report(*rest, TODAY).collect()
    assert {(r.id, r.days_late, r.current_fee) for r in late} == {(3, 3, D("1.50")), (4, 41, D("20.50"))}


def test_counts_per_book_and_member(tables):
    books = {r.id: (r.total_loans, r.active_loans)
             for r in reports.book_popularity(tables["books"], tables["loans"]).collect()}
    assert books == {1: (2, 1), 2: (1, 1), 3: (0, 0), 4: (3, 3), 5: (0, 0), 6: (1, 0)}
    stats = {r.member_uuid: (r.total_loans, r.open_loans, r.overdue_loans, r.total_fees)
             for r in reports.member_stats(tables["members"], tables["loans"]).collect()}
    assert stats == {key("member", i): row for i, row in {
        1: (0, 0, 0, 0), 2: (3, 2, 0, D("2.50")), 3: (2, 0, 2, 1), 4: (2, 1, 0, 0), 5: (0, 0, 0, 0)}.items()}


def test_stored_stock_is_reconciled_by_a_bulk_load(spark, tables, tmp_path):
    bulk_load(spark, tables, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "books.parquet"))
    assert {r.id: r.copies_available for r in stored.collect()} == {1: 1, 2: 1, 3: 2, 4: -1, 5: 2, 6: 2}
    day = reports.compute_daily_kpis(tables["loans"], stored, tables["members"], TODAY).first()
    assert (day.active_loans, day.overdue_loans, day.books, day.copies_available, day.active_members) == (5, 2, 6, 7, 4)


@pytest.mark.parametrize("later, marked", [(0, set()), (1, {7}), (18, {7}), (19, {2, 7})])
def test_a_loan_is_overdue_from_the_day_after_its_due_day(tables, later, marked):
    now = dt.datetime.combine(ago(-later), dt.time(), dt.timezone.utc)
    after = maintenance.mark_overdue(tables["loans"], ago(-later), now)
    assert {r.id for r in after.filter("status = 'overdue'").collect()} == marked | {3, 4}


def test_late_return_and_default_due_day(spark, tables):
    back = ago(-2)
    asked = spark.createDataFrame([(1, key("loan", 3))], "seq long, loan_uuid string")
    books = reports.reconciled_books(tables["books"], tables["loans"])
    done = circulation.return_batch(asked, tables["loans"], books, back,
                                    dt.datetime.combine(back, dt.time(), dt.timezone.utc))
    assert [(r.outcome, r.fee) for r in done["outcomes"].collect()] == [("ok", D("2.50"))]
    filled = quality.apply_defaults(tables["members"], tables["books"], tables["loans"])
    assert filled.filter((F.col("entity") == "loans") & (F.col("id") == 5)).first().due_date == ago(-6)


def test_checkouts_settle_over_many_rounds(spark):
    """Each request waits for the one before: member i wants books i and i + 1, with one
    copy of each and room for one more loan. Member 0 gets book 0, so not book 1, ..."""
    pairs = [(2 * i + k, i, i + k) for i in range(12) for k in (0, 1)]
    wanted = spark.createDataFrame(pairs, "seq long, member_id long, book_id long")
    books = spark.createDataFrame([(i, 1) for i in range(13)], "id long, copies_available int")
    loans = spark.createDataFrame([], LOANS)
    settled = {r.seq: r.accepted for r in circulation.settle_checkouts(wanted, loans, books, quota=1).collect()}
    assert settled == {seq: seq % 2 == 0 for seq, _, _ in pairs}


def test_requests_that_end_together_are_gone_together(spark):
    at = dt.datetime(2025, 6, 1, 12, 0, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(str(i), at, 500_000_000, 200) for i in range(3)],
                                "request_id string, ts timestamp, duration_ns long, status int")
    assert [(r.peak, r.at_end) for r in requests_in_flight(log).orderBy("second").collect()] == [(3, 3), (0, 0)]
