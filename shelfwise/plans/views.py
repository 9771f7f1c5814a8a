"""SQL access: the lending tables, the four standing views and the late-fee
rule, registered on a session for ``spark.sql`` users.

Views: ``book_details_view`` (live books with author, category, availability),
``active_loans_view`` (open and overdue loans with borrower and title),
``overdue_loans_view`` (late loans with days late and accrued fee at the
registration day) and ``book_stats_view`` (total and active loans per live
book). Functions: ``late_fee(due_date, end_date)``, the fee for a loan due on
``due_date`` and returned (or priced) on ``end_date``; and the table function
``member_loan_stats(member_uuid)``: one row of loan counts by stored status
and stored fees for that member (zeros for an unknown uuid).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shelfwise.operators import reports as R
from shelfwise.plans import AS_OF
from shelfwise.schemas import TABLES
from shelfwise.sources.files import exists
from shelfwise.sources.tables import load, table_path

LATE_FEE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION late_fee(due_date DATE, end_date DATE)
RETURNS DECIMAL(8,2)
RETURN CASE WHEN due_date IS NULL THEN CAST(0 AS DECIMAL(8,2))
            ELSE CAST(greatest(datediff(end_date, due_date), 0) * 0.50 AS DECIMAL(8,2)) END
"""


MEMBER_STATS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION member_loan_stats(member_uuid STRING)
RETURNS TABLE (total_loans BIGINT, open_loans BIGINT, overdue_loans BIGINT, total_fees DECIMAL(18,2))
RETURN SELECT count(l.id), count_if(l.status = 'open'), count_if(l.status = 'overdue'),
              CAST(coalesce(sum(l.fee), 0) AS DECIMAL(18,2))
       FROM loans l JOIN members m ON m.id = l.member_id
       WHERE lower(m.uuid) = lower(member_loan_stats.member_uuid)
"""


def register(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> list[str]:
    """Register every table present in ``folder``, the four views and the
    fee function; returns the names of the registered views."""
    names = []
    for name in TABLES:
        if exists(spark, table_path(folder, name)):
            load(spark, folder, name).createOrReplaceTempView(name)
            names.append(name)
    t = {n: spark.table(n) for n in ("books", "authors", "categories", "loans", "members")}
    R.book_details(t["books"], t["authors"], t["categories"]).createOrReplaceTempView("book_details_view")
    R.active_loans(t["loans"], t["members"], t["books"]).createOrReplaceTempView("active_loans_view")
    R.overdue_report(t["loans"], t["members"], t["books"], as_of).createOrReplaceTempView("overdue_loans_view")
    R.book_popularity(t["books"], t["loans"]).createOrReplaceTempView("book_stats_view")
    spark.sql(LATE_FEE_FUNCTION)
    spark.sql(MEMBER_STATS_FUNCTION)
    return names + ["book_details_view", "active_loans_view", "overdue_loans_view", "book_stats_view"]
