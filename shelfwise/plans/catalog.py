"""Lookup, search, listing and referential jobs over the catalogue and members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import listing as Li
from shelfwise.operators import lookups as Lk
from shelfwise.operators.reports import book_details as _book_details
from shelfwise.operators.reports import loan_details as _loan_details
from shelfwise.plans import NOW
from shelfwise.sources.tables import load, load_many


def live_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Members and books that are not tombstoned."""
    t = load_many(spark, folder, "members", "books")
    return Lk.live_rows(t["members"], t["books"])


LIVE_ROWS_SQL = """
SELECT 'members' AS entity, id, uuid FROM members WHERE deleted_at IS NULL
UNION ALL SELECT 'books', id, uuid FROM books WHERE deleted_at IS NULL
"""


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the book, loan and member uuids named in loan requests."""
    t = load_many(spark, folder, "loan_requests", "books", "loans", "members")
    r = t["loan_requests"]
    parts = [Lk.lookup(r.select(F.col(col).alias("key")), t[table], table)
             for col, table in (("book_uuid", "books"), ("loan_uuid", "loans"),
                                ("member_uuid", "members"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LOOKUP_SQL = """
WITH k AS (
  SELECT DISTINCT 'books' AS entity, book_uuid AS key FROM loan_requests WHERE book_uuid IS NOT NULL
  UNION SELECT DISTINCT 'loans', loan_uuid FROM loan_requests WHERE loan_uuid IS NOT NULL
  UNION SELECT DISTINCT 'members', member_uuid FROM loan_requests WHERE member_uuid IS NOT NULL),
t AS (
  SELECT 'books' AS entity, lower(uuid) AS u, min(id) AS id FROM books GROUP BY 2
  UNION ALL SELECT 'loans', lower(uuid), min(id) FROM loans GROUP BY 2
  UNION ALL SELECT 'members', lower(uuid), min(id) FROM members GROUP BY 2)
SELECT k.entity, k.key, t.id IS NOT NULL AS found, t.id
FROM k LEFT JOIN t ON t.entity = k.entity AND t.u = lower(k.key)
"""


def filter_by(spark: SparkSession, folder: str, filters: dict | None = None) -> DataFrame:
    """Members matching optional equality filters (only ``role`` is allowed)."""
    filters = {"role": " librarian "} if filters is None else filters
    return Li.filter_by(load(spark, folder, "members"), filters, {"role": "role"}).select("id")


FILTER_BY_SQL = """
SELECT id FROM members WHERE lower(strip_accents(rtrim(role))) = 'librarian'
"""


def search_like(spark: SparkSession, folder: str, term: str = "ete") -> DataFrame:
    """Books whose title, and authors whose last or first name, contain the term."""
    t = load_many(spark, folder, "books", "authors")
    b = Li.search(t["books"], ["title"], term).select(F.lit("books").alias("entity"), "id")
    a = Li.search(t["authors"], ["last_name", "first_name"], term).select(
        F.lit("authors").alias("entity"), "id")
    return b.unionByName(a)


SEARCH_LIKE_SQL = """
SELECT 'books' AS entity, id FROM books WHERE strip_accents(lower(title)) LIKE '%ete%'
UNION ALL
SELECT 'authors', id FROM authors
WHERE strip_accents(lower(last_name)) LIKE '%ete%' OR strip_accents(lower(first_name)) LIKE '%ete%'
"""


def search_fulltext(spark: SparkSession, folder: str, query: str = "mémoire de la forêt",
                    k: int = 20) -> DataFrame:
    """The k live books most relevant to a free-text query (title and summary)."""
    books = load(spark, folder, "books").filter(F.col("deleted_at").isNull())
    docs = books.select("id", F.concat_ws(" ", "title", F.coalesce("summary", F.lit(""))).alias("text"))
    return Li.search_fulltext(docs, query, k)


def book_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Availability of every book named in loan requests."""
    t = load_many(spark, folder, "loan_requests", "books")
    return Lk.book_availability(t["loan_requests"], t["books"])


BOOK_AVAILABILITY_SQL = """
SELECT k.book_uuid, COALESCE(bool_or(b.copies_available > 0), false) AS available
FROM (SELECT DISTINCT book_uuid FROM loan_requests WHERE book_uuid IS NOT NULL) k
LEFT JOIN books b ON lower(b.uuid) = lower(k.book_uuid) AND b.deleted_at IS NULL
GROUP BY k.book_uuid
"""


def valid_tokens(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    """Usable refresh tokens and whether their owner is live and active."""
    t = load_many(spark, folder, "tokens", "members")
    return Lk.valid_tokens(t["tokens"], t["members"], now)


VALID_TOKENS_SQL = """
SELECT t.token_hash, t.member_id,
       EXISTS (SELECT 1 FROM members m WHERE m.id = t.member_id AND m.deleted_at IS NULL AND m.active) AS owner_live
FROM tokens t WHERE NOT t.revoked AND t.expires_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def screen_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Write and loan commands split into allowed and denied by sender role."""
    t = load_many(spark, folder, "write_requests", "loan_requests", "members")
    return Lk.screen_commands(t["write_requests"], t["loan_requests"], t["members"])


SCREEN_COMMANDS_SQL = """
WITH a AS (SELECT lower(uuid) AS u, max(role) AS role FROM members
           WHERE deleted_at IS NULL AND active GROUP BY 1),
c AS (
  SELECT 'write_requests' AS source, seq, actor_uuid,
         CASE WHEN entity IN ('books','authors','categories') THEN 'staff'
              WHEN entity = 'members' THEN 'admin' ELSE 'any' END AS needs
  FROM write_requests
  UNION ALL
  SELECT 'loan_requests', seq, actor_uuid,
         CASE WHEN kind = 'checkout' AND member_uuid IS NOT NULL
                   AND lower(member_uuid) <> lower(actor_uuid) THEN 'staff' ELSE 'any' END
  FROM loan_requests),
r AS (
  SELECT c.source, c.seq,
         CASE WHEN a.u IS NULL THEN 'unauthenticated'
              WHEN c.needs = 'staff' AND a.role NOT IN ('admin','librarian') THEN 'forbidden'
              WHEN c.needs = 'admin' AND a.role <> 'admin' THEN 'forbidden' END AS reason
  FROM c LEFT JOIN a ON a.u = lower(c.actor_uuid))
SELECT source, seq, reason IS NULL AS allowed, reason FROM r
"""


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking any of the five foreign keys."""
    t = load_many(spark, folder, "books", "authors", "categories", "loans", "members", "tokens")
    return Lk.orphan_rows(t)


ORPHAN_ROWS_SQL = """
SELECT 'books' AS child_table, 'author' AS "constraint", id AS child_id, author_id AS missing_id
FROM books WHERE author_id NOT IN (SELECT id FROM authors)
UNION ALL SELECT 'books', 'category', id, category_id FROM books WHERE category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT 'loans', 'member', id, member_id FROM loans WHERE member_id NOT IN (SELECT id FROM members)
UNION ALL SELECT 'loans', 'book', id, book_id FROM loans WHERE book_id NOT IN (SELECT id FROM books)
UNION ALL SELECT 'tokens', 'token_member', id, member_id FROM tokens WHERE member_id NOT IN (SELECT id FROM members)
"""


def page_meta(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Count and page count of the live-book listing."""
    books = load(spark, folder, "books").filter(F.col("deleted_at").isNull())
    return Li.page_meta(books, size)


PAGE_META_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(ceil(COUNT(*) / 20.0) AS BIGINT) AS pages
FROM books WHERE deleted_at IS NULL
"""

AUTHOR_SORTS = {"last_name": ("last_name", "text"), "birth_date": ("birth_date", "plain"),
                "created_at": ("created_at", "plain")}


def paginate(spark: SparkSession, folder: str, page: int = 3, size: int = 50,
             sort: str = "birth_date", order: str = "desc") -> DataFrame:
    """One page of the authors table under one allow-listed sort key."""
    return Li.paginate(load(spark, folder, "authors"), AUTHOR_SORTS, "last_name",
                       sort, order, page, size)


PAGINATE_SQL = """
SELECT pos, id FROM (
  SELECT row_number() OVER (ORDER BY birth_date DESC NULLS LAST, id) AS pos, id FROM authors)
WHERE pos BETWEEN 101 AND 150
"""

BOOK_SORTS = {"title": ("title", "text"), "year": ("year", "plain"), "price": ("price", "plain"),
              "created": ("created_at", "plain"), "created_at": ("created_at", "plain")}


def list_books(spark: SparkSession, folder: str, search: str | None = "nuit",
               filters: dict | None = None, sort: str = "title", order: str = "asc",
               page: int = 1, size: int = 20) -> DataFrame:
    """The catalogue listing: title search, category/author/availability
    filters, sort and page."""
    t = load_many(spark, folder, "books", "authors", "categories")
    rows = _book_details(t["books"], t["authors"], t["categories"])
    rows = Li.search(rows, ["title"], search)
    f = dict(filters or {})
    avail = f.pop("available", None)
    rows = Li.filter_by(rows, f, {"category": "category_uuid", "author": "author_uuid"})
    if avail == "true":
        rows = rows.filter(F.col("available"))
    return Li.paginate(rows, BOOK_SORTS, "title", sort, order, page, size)


LIST_BOOKS_SQL = """
SELECT pos, id FROM (
  SELECT row_number() OVER (ORDER BY lower(strip_accents(rtrim(b.title))), b.id) AS pos, b.id
  FROM books b JOIN authors a ON a.id = b.author_id JOIN categories c ON c.id = b.category_id
  WHERE b.deleted_at IS NULL AND strip_accents(lower(b.title)) LIKE '%nuit%')
WHERE pos BETWEEN 1 AND 20
"""


def list_authors(spark: SparkSession, folder: str, search: str | None = "ma",
                 filters: dict | None = None, sort: str = "last_name", order: str = "asc",
                 page: int = 1, size: int = 20) -> DataFrame:
    """The author listing: name search, nationality filter, sort and page."""
    rows = Li.search(load(spark, folder, "authors"), ["last_name", "first_name"], search)
    rows = Li.filter_by(rows, filters, {"nationality": "nationality"})
    return Li.paginate(rows, AUTHOR_SORTS, "last_name", sort, order, page, size)


LIST_AUTHORS_SQL = """
SELECT pos, id FROM (
  SELECT row_number() OVER (ORDER BY lower(strip_accents(rtrim(last_name))), id) AS pos, id
  FROM authors
  WHERE strip_accents(lower(last_name)) LIKE '%ma%' OR strip_accents(lower(first_name)) LIKE '%ma%')
WHERE pos BETWEEN 1 AND 20
"""

CATEGORY_SORTS = {"name": ("name", "text"), "created_at": ("created_at", "plain")}


def list_categories(spark: SparkSession, folder: str, search: str | None = "ique",
                    sort: str = "name", order: str = "asc", page: int = 1,
                    size: int = 20) -> DataFrame:
    """The category listing: name search, sort and page."""
    rows = Li.search(load(spark, folder, "categories"), ["name"], search)
    return Li.paginate(rows, CATEGORY_SORTS, "name", sort, order, page, size)


LIST_CATEGORIES_SQL = """
SELECT pos, id FROM (
  SELECT row_number() OVER (ORDER BY lower(strip_accents(rtrim(name))), id) AS pos, id
  FROM categories WHERE strip_accents(lower(name)) LIKE '%ique%')
WHERE pos BETWEEN 1 AND 20
"""

MEMBER_SORTS = {"last_name": ("last_name", "text"), "email": ("email", "text"),
                "role": ("role", "role"), "created_at": ("created_at", "plain")}


def list_members(spark: SparkSession, folder: str, search: str | None = "lo",
                 filters: dict | None = None, sort: str = "created_at", order: str = "desc",
                 page: int = 2, size: int = 100) -> DataFrame:
    """The admin member listing: live members (inactive included), name or
    email search, role filter, sort and page."""
    rows = load(spark, folder, "members").filter(F.col("deleted_at").isNull())
    rows = Li.search(rows, ["last_name", "first_name", "email"], search)
    rows = Li.filter_by(rows, filters, {"role": "role"})
    return Li.paginate(rows, MEMBER_SORTS, "created_at", sort, order, page, size)


LIST_MEMBERS_SQL = """
SELECT pos, id FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS pos, id
  FROM members WHERE deleted_at IS NULL AND (strip_accents(lower(last_name)) LIKE '%lo%'
     OR strip_accents(lower(first_name)) LIKE '%lo%' OR strip_accents(lower(email)) LIKE '%lo%'))
WHERE pos BETWEEN 101 AND 200
"""

LOAN_SORTS = {"loan_date": ("loan_date", "plain"), "due_date": ("due_date", "plain"),
              "status": ("status", "status")}


def list_loans(spark: SparkSession, folder: str, member: str | None = None,
               status: str | None = "overdue", sort: str = "loan_date", order: str = "asc",
               page: int = 1, size: int = 20) -> DataFrame:
    """The loan listing for staff, or one member's own loans when ``member``
    (a uuid) is given: status filter, sort and page. A search term does not
    apply to loans."""
    t = load_many(spark, folder, "loans", "members", "books")
    rows = _loan_details(t["loans"], t["members"], t["books"])
    if member is not None:
        rows = rows.filter(F.lower("member_uuid") == F.lit(member.lower()))
    if status is not None and status.strip():
        rows = rows.filter(F.col("status") == F.lit(status.strip()))
    return Li.paginate(rows, LOAN_SORTS, "loan_date", sort, order, page, size)


LIST_LOANS_SQL = """
SELECT pos, id FROM (
  SELECT row_number() OVER (ORDER BY l.loan_date, l.id) AS pos, l.id
  FROM loans l JOIN members m ON m.id = l.member_id JOIN books b ON b.id = l.book_id
  WHERE l.status = 'overdue')
WHERE pos BETWEEN 1 AND 20
"""


SEARCH_FULLTEXT_SQL = r"""
WITH d AS (SELECT id, lower(title || ' ' || coalesce(summary, '')) AS text
           FROM books WHERE deleted_at IS NULL),
n AS (SELECT count(*) AS n FROM d),
t AS (SELECT id, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS term FROM d),
tf AS (SELECT id, term, count(*) AS tf FROM t
       WHERE term IN ('mémoire', 'de', 'la', 'forêt') GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
s AS (SELECT tf.id, round(sum(tf.tf * pow(log10(n.n / df.df), 2)), 6) AS score
      FROM tf JOIN df USING (term) CROSS JOIN n GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM s WHERE score > 0 ORDER BY score DESC, id LIMIT 20
"""


def visible_loans_for(spark: SparkSession, folder: str, viewer: str | None = None) -> DataFrame:
    """The loans one viewer, named by uuid, may see; by default the member who
    borrowed most."""
    t = load_many(spark, folder, "loans", "members")
    viewer = viewer or Lk.busiest_member(t["loans"], t["members"]) or ""
    return Lk.visible_loans(t["loans"], t["members"], viewer).select(
        "id", "uuid", "member_id", "book_id", "loan_date", "due_date", "return_date", "status", "fee")


VISIBLE_LOANS_FOR_SQL = """
WITH viewer AS (
  SELECT m.id FROM members m JOIN loans l ON l.member_id = m.id
  WHERE m.deleted_at IS NULL AND m.active AND m.role = 'member'
  GROUP BY m.id ORDER BY COUNT(*) DESC, m.id LIMIT 1)
SELECT id, uuid, member_id, book_id, loan_date, due_date, return_date, status, fee
FROM loans WHERE member_id IN (SELECT id FROM viewer)
"""


def find_members(spark: SparkSession, folder: str) -> DataFrame:
    """The live account behind each login email and each token owner."""
    t = load_many(spark, folder, "members", "tokens")
    return Lk.find_members(t["members"], t["tokens"])
