"""Data-quality jobs over the catalogue, members and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.operators import lookups as Lk
from shelfwise.operators import quality as Q
from shelfwise.sources.tables import load, load_many


def clean_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical ISBNs of the catalogue and their ISBN-13 validity."""
    return Q.clean_isbns(load(spark, folder, "books"))


CLEAN_ISBNS_SQL = """
WITH c AS (SELECT id, regexp_replace(isbn, '[- ]', '', 'g') AS isbn_clean FROM books)
SELECT id, isbn_clean,
  COALESCE(regexp_full_match(isbn_clean, '[0-9]{13}') AND
    (10 - list_sum(list_transform(range(1, 13),
        lambda i: TRY_CAST(substr(isbn_clean, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10) % 10
    = TRY_CAST(substr(isbn_clean, 13, 1) AS INTEGER), false) AS valid
FROM c
"""


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised member emails and whether each is a plain address."""
    return Q.clean_emails(load(spark, folder, "members"))


CLEAN_EMAILS_SQL = r"""
WITH c AS (SELECT id, lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS email_clean
           FROM members)
SELECT id, email_clean,
       octet_length(encode(email_clean)) <= 254
       AND regexp_full_match(email_clean, '[^@\s<>]+@[^@]+\.[^@]{2,}') AS valid
FROM c
"""


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-time defaults of members, books and loans."""
    t = load_many(spark, folder, "members", "books", "loans")
    return Q.apply_defaults(t["members"], t["books"], t["loans"])


APPLY_DEFAULTS_SQL = r"""
SELECT 'members' AS entity, id,
       lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS email,
       NULL::VARCHAR AS isbn, NULL::VARCHAR AS language, NULL::DATE AS due_date FROM members
UNION ALL
SELECT 'books', id, NULL, regexp_replace(isbn, '[- ]', '', 'g'),
       CASE WHEN regexp_replace(language, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = ''
            THEN 'français' ELSE language END, NULL FROM books
UNION ALL
SELECT 'loans', id, NULL, NULL, NULL, COALESCE(due_date, loan_date + 14) FROM loans
"""


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every row breaking a table check."""
    return Q.check_constraints(load_many(spark, folder, "members", "books", "loans"))


CHECK_CONSTRAINTS_SQL = """
SELECT 'members' AS table_name, id, 'email_shape' AS "check" FROM members WHERE NOT (email LIKE '_%@_%.__%')
UNION ALL SELECT 'members', id, 'role_enum' FROM members WHERE role NOT IN ('admin','librarian','member')
UNION ALL SELECT 'books', id, 'stock' FROM books WHERE copies_available > copies_total
UNION ALL SELECT 'books', id, 'year' FROM books WHERE year NOT BETWEEN 1400 AND 2200
UNION ALL SELECT 'books', id, 'price' FROM books WHERE price < 0
UNION ALL SELECT 'books', id, 'copies_nonneg' FROM books WHERE NOT (copies_available >= 0 AND copies_total >= 0)
UNION ALL SELECT 'books', id, 'isbn_length' FROM books WHERE length(isbn) <> 13
UNION ALL SELECT 'loans', id, 'dates' FROM loans WHERE due_date < loan_date
UNION ALL SELECT 'loans', id, 'fee' FROM loans WHERE fee < 0
UNION ALL SELECT 'loans', id, 'status_enum' FROM loans WHERE status NOT IN ('open','returned','overdue')
"""


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows clashing on a unique key, with the row that keeps the value."""
    return Q.unique_violations(load_many(spark, folder, "members", "books", "categories", "tokens"))


def _unique_sql() -> str:
    parts = []
    for table, key, col in Q.UNIQUE_KEYS:
        k = f"lower(strip_accents(rtrim({col})))"
        parts.append(f"""SELECT '{table}' AS table_name, '{key}' AS key_name, id,
  min(id) OVER (PARTITION BY {k}) AS winner_id FROM {table} WHERE {col} IS NOT NULL""")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE id <> winner_id\n"


UNIQUE_VIOLATIONS_SQL = _unique_sql()


def quality_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All quality findings in one table: check failures, key clashes, orphan
    rows and malformed ISBNs and emails. Writes the findings and the counts
    per (kind, table, rule) to ``out`` (default: a fresh folder under the
    checkpoint root) and returns the findings."""
    t = load_many(spark, folder, "members", "books", "authors", "categories", "loans", "tokens")
    checks = Q.check_constraints(t).select(F.lit("check").alias("kind"), "table_name",
                                           F.col("check").alias("rule"), "id")
    uniq = Q.unique_violations(t).select(F.lit("unique").alias("kind"), "table_name",
                                         F.col("key_name").alias("rule"), "id")
    orphans = Lk.orphan_rows(t).select(F.lit("orphan").alias("kind"),
                                       F.col("child_table").alias("table_name"),
                                       F.col("constraint").alias("rule"), F.col("child_id").alias("id"))
    isbn = Q.clean_isbns(t["books"]).filter(~F.col("valid")).select(
        F.lit("format").alias("kind"), F.lit("books").alias("table_name"), F.lit("isbn").alias("rule"), "id")
    email = Q.clean_emails(t["members"]).filter(~F.col("valid")).select(
        F.lit("format").alias("kind"), F.lit("members").alias("table_name"), F.lit("email").alias("rule"), "id")
    findings = checks.unionByName(uniq).unionByName(orphans).unionByName(isbn).unionByName(email).distinct()
    target = out or scratch_path(spark, "quality-report")
    findings.write.mode("overwrite").parquet(f"{target}/violations")
    written = spark.read.parquet(f"{target}/violations")
    written.groupBy("kind", "table_name", "rule").agg(F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(f"{target}/counts")
    return written


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and repeatable uuids for new-book commands, above existing ids."""
    t = load_many(spark, folder, "write_requests", "books")
    new = t["write_requests"].filter((F.col("entity") == "books") & (F.col("method") == "POST"))
    return Q.assign_keys(new, t["books"], "books")
