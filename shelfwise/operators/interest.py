"""What readers care for: books borrowed by the same members, and views against loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Books of one member that one task pairs with all others of that member.
PAIRED_AT_ONCE = 500
_BOOK_PAGE = "/api/v1/livres/"


def also_borrowed(books: DataFrame, loans: DataFrame, archive: DataFrame, k: int = 5) -> DataFrame:
    """For every live book the ``k`` others that most of its borrowers also had:
    book_id, rank, other_book_id, shared.

    A member's books are dealt into portions, and each portion meets all the member's books
    in a task of its own, so a member with very many books doesn't hold up one task. Pairs are
    counted before they are shuffled, and of a book's partners each task keeps only its best
    ``k`` before the final ranking.
    """
    live = books.filter("deleted_at is null").select(F.col("id").alias("book_id"))
    had = loans.select("member_id", "book_id").union(archive.select("member_id", "book_id")).distinct() \
        .filter("member_id is not null").join(live, "book_id", "left_semi")
    portions = had.groupBy("member_id").agg(F.ceil(F.count("*") / PAIRED_AT_ONCE).cast("int").alias("portions"),
                                            F.count("*").alias("n")).filter("n > 1").drop("n")
    had = had.join(portions, "member_id")
    one = had.select("member_id", F.col("book_id").alias("a"), F.expr("pmod(hash(book_id), portions)").alias("portion"))
    other = had.select("member_id", F.col("book_id").alias("b"), F.explode(F.expr("sequence(0, portions - 1)")).alias("portion"))
    shared = one.join(other, ["member_id", "portion"]).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("book_id"), F.col("b").alias("other_book_id")),
                                           F.struct(F.col("b").alias("book_id"), F.col("a").alias("other_book_id")))).alias("pair"), "shared")
    best = Window.partitionBy("book_id").orderBy(F.desc("shared"), "other_book_id")
    return both.select("pair.*", "shared").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("book_id", "rank", "other_book_id", "shared")


def book_interest(requests: DataFrame, books: DataFrame, loans: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each live book's page views and viewers against its loans from ``start`` to the day before
    ``end``: id, title, views, viewers, loans, available.

    A view is a successful request for exactly the book's page; log lines with the same request
    id count once. Views are first counted by book and client, so a crawler that sends a large
    share of all requests is spread over the books it reads.
    """
    seen = requests.filter((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))) \
        .filter((F.col("method") == "GET") & F.col("status").isin(200, 0) & F.col("path").startswith(_BOOK_PAGE)) \
        .select("request_id", "client", F.lower(F.substring("path", len(_BOOK_PAGE) + 1, 1 << 30)).alias("uuid")) \
        .dropDuplicates(["request_id"])
    views = seen.groupBy("uuid", "client").agg(F.count("*").alias("n")).groupBy("uuid").agg(
        F.sum("n").alias("views"), F.count("*").alias("viewers"))
    lent = loans.filter(F.col("loan_date").between(F.lit(start), F.lit(end - dt.timedelta(days=1)))) \
        .groupBy(F.col("book_id").alias("id")).agg(F.count("*").alias("loans"))
    live = books.filter("deleted_at is null").select("id", "title", "copies_available", F.lower("uuid").alias("uuid"))
    return live.join(views, "uuid", "left").join(lent, "id", "left").select(
        "id", "title", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "viewers", "loans")),
        (F.col("copies_available") > 0).alias("available"))
