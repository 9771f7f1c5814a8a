import datetime as dt

import pytest

from shelfwise.operators import interest, loan_history
from shelfwise.plans import history as P
from tests.conftest import sf
from tests.helpers import assert_matches_sql, duck

CASES = [
    (P.also_borrowed, P.ALSO_BORROWED_SQL),
    (P.book_interest, P.BOOK_INTEREST_SQL),
    (P.stock_outs, P.STOCK_OUTS_SQL),
    (P.loan_kpi_history, P.LOAN_KPI_HISTORY_SQL),
    (P.rewind_loans, P.REWIND_LOANS_SQL),
    (P.build_loan_history, P.BUILD_LOAN_HISTORY_SQL),
]
LOAN = ("id long, member_id long, book_id long, loan_date date, due_date date, return_date date, status string, "
        "fee decimal(8,2), created_at timestamp")


def day(n):
    return None if n is None else dt.date(2025, 1, 1) + dt.timedelta(days=n)


def loans_of(spark, rows, archived=False):
    """Loans from (id, member, book, start, due, return, status), days counted from 2025."""
    made = [(i, m, b, day(s), day(d), day(r), status, None, dt.datetime(2025, 1, 1)) for i, m, b, s, d, r, status in rows]
    df = spark.createDataFrame(made, LOAN)
    return df.withColumn("archived_at", df["created_at"]) if archived else df


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, sf(scale)), sf(scale), sql)


def test_one_member_with_very_many_books(spark, monkeypatch):
    monkeypatch.setattr(interest, "PAIRED_AT_ONCE", 7)
    rows = [(b, 1, b, 0, 9, None, "open") for b in range(60)] + [(100 + b, 2, b, 0, 9, None, "open") for b in (3, 5, 5)]
    books = spark.createDataFrame([(b, None) for b in range(60)], "id long, deleted_at timestamp")
    got = interest.also_borrowed(books, loans_of(spark, rows), loans_of(spark, [], True), k=2).collect()
    assert len(got) == 120
    found = {(r.book_id, r.rank): (r.other_book_id, r.shared) for r in got}
    assert found[3, 1] == (5, 2) and found[5, 1] == (3, 2) and found[0, 1] == (1, 1) and found[0, 2] == (2, 1)


def test_stock_out_days(spark):
    books = spark.createDataFrame([(1, "One", 1, None), (2, "None", 0, None), (3, "Spare", 9, None)],
                                  "id long, title string, copies_total long, deleted_at timestamp")
    rows = [(1, 1, 1, 0, 5, 5, "returned"), (2, 1, 1, 5, 9, 7, "returned"), (3, 1, 1, 6, 9, 8, "returned"),
            (4, 1, 1, 9, 9, 9, "returned"), (5, 1, 1, 10, 9, None, "returned"), (6, 1, 2, 18, 9, None, "open"),
            (7, 1, 3, 0, 9, None, "overdue"), (8, 1, 1, 19, 9, 12, "returned")]
    got = loan_history.stock_outs(books, loans_of(spark, rows), loans_of(spark, rows[:1], True), day(20), days=20).collect()
    assert sorted(map(tuple, got)) == [(1, "One", 1, 8, 2, 1), (2, "None", 0, 2, 1, 1)]


def test_nothing_lent_yet(spark):
    none, past = loans_of(spark, []), loans_of(spark, [], True)
    kpis = spark.createDataFrame([], "day date")
    assert loan_history.loan_kpi_history(none, past, kpis, day(3)).count() == 0
    late = loans_of(spark, [(1, 1, 1, 5, 9, None, "open")])
    assert loan_history.loan_kpi_history(late, past, kpis, day(3)).count() == 0


def test_rewinding_follows_commits_not_clocks(spark):
    audit = spark.createDataFrame(
        [(11, "loans", "UPDATE", 1, '{"status": "open", "fee": 0.5}', dt.datetime(2025, 3, 2)),
         (12, "loans", "UPDATE", 1, '{"status": "overdue", "fee": 2}', dt.datetime(2025, 3, 1)),
         (10, "loans", "UPDATE", 1, '[1]', dt.datetime(2025, 3, 3)), (9, "books", "UPDATE", 1, "{}", dt.datetime(2025, 3, 3))],
        "id long, table_name string, operation string, row_id long, old_values string, created_at timestamp")
    got = loan_history.rewind_loans(loans_of(spark, [(1, 1, 1, 0, 9, 8, "returned")]), loans_of(spark, [], True), audit,
                                    dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)).first()
    assert (got.status, float(got.fee), got.return_date, got.rewound) == ("open", 0.5, None, True)


def test_published_and_quarantined_loans_are_all_loans(spark, tmp_path):
    kept = P.build_loan_history(spark, sf("odd"), str(tmp_path / "out"))
    broken = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    _, every = duck(sf("odd"), "SELECT id FROM loans UNION SELECT id FROM loan_archive")
    ids = [r.id for r in kept.select("id").union(broken.select("id")).collect()]
    assert sorted(ids) == sorted(i for i, in every)
    assert broken.filter("size(reasons) = 0").count() == 0 and broken.filter("size(reasons) > 0").count() > 0
    months = {p.name for p in (tmp_path / "out" / "loans").iterdir() if p.is_dir()}
    assert "month=2025-06" in months
