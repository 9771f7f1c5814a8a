import datetime as dt

import pytest


def test_overdue_report_due_today_and_null_due(spark):
    from pyspark.sql import Row
    from shelfwise.operators.reports import overdue_report
    day = dt.date(2025, 7, 1)
    m = spark.createDataFrame([Row(id=1, uuid="m1", first_name="", last_name="Doe", email="d@x.org")])
    b = spark.createDataFrame([Row(id=1, uuid="b1", title="T")])
    loans = spark.createDataFrame([
        Row(id=1, uuid="a", member_id=1, book_id=1, loan_date=dt.date(2025, 6, 1), due_date=day, status="open"),
        Row(id=2, uuid="b", member_id=1, book_id=1, loan_date=dt.date(2025, 6, 1), due_date=None, status="open"),
        Row(id=3, uuid="c", member_id=1, book_id=1, loan_date=dt.date(2025, 6, 1), due_date=None, status="overdue"),
        Row(id=4, uuid="d", member_id=1, book_id=1, loan_date=dt.date(2025, 6, 1), due_date=dt.date(2025, 7, 5), status="overdue"),
        Row(id=5, uuid="e", member_id=1, book_id=1, loan_date=dt.date(2025, 6, 1), due_date=dt.date(2025, 6, 21), status="open"),
        Row(id=6, uuid="f", member_id=9, book_id=1, loan_date=dt.date(2025, 6, 1), due_date=dt.date(2025, 6, 21), status="open"),
    ], "id long, uuid string, member_id long, book_id long, loan_date date, due_date date, status string")
    got = {r.id: (r.days_late, r.current_fee, r.member_name) for r in overdue_report(loans, m, b, day).collect()}
    import decimal
    assert got == {3: (None, None, " Doe"), 4: (-4, decimal.Decimal("0.00"), " Doe"),
                   5: (10, decimal.Decimal("5.00"), " Doe")}
