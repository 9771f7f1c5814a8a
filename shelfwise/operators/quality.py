"""Data-quality jobs: canonical forms, table checks, unique-key clashes,
defaults and key assignment. Each is one pass over its table (plus one
aggregate for clashes); no bad value fails a job."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.checks import clean_email, clean_isbn, is_email, is_isbn13
from shelfwise.functions.keys import derived_uuid
from shelfwise.functions.money import DEFAULT_LOAN_DAYS
from shelfwise.functions.text import collated, is_blank
from shelfwise.operators.ordering import global_rank
from shelfwise.schemas import ROLES, STATUSES

DEFAULT_LANGUAGE = "français"


def clean_isbns(books: DataFrame) -> DataFrame:
    """Canonical ISBN (hyphens and spaces removed) and ISBN-13 validity."""
    c = clean_isbn("isbn")
    return books.select("id", c.alias("isbn_clean"), is_isbn13(c).alias("valid"))


def clean_emails(members: DataFrame) -> DataFrame:
    """Trimmed, lower-cased email and whether it is a plain address."""
    c = clean_email("email")
    return members.select("id", c.alias("email_clean"), is_email(c).alias("valid"))


def apply_defaults(members: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Insert-time defaults of the three tables, one row per input row."""
    n = F.lit(None)
    m = members.select(F.lit("members").alias("entity"), "id", clean_email("email").alias("email"),
                       n.cast("string").alias("isbn"), n.cast("string").alias("language"),
                       n.cast("date").alias("due_date"))
    b = books.select(F.lit("books").alias("entity"), "id", n.cast("string").alias("email"),
                     clean_isbn("isbn").alias("isbn"),
                     F.when(is_blank("language"), F.lit(DEFAULT_LANGUAGE)).otherwise(F.col("language"))
                     .alias("language"), n.cast("date").alias("due_date"))
    l = loans.select(F.lit("loans").alias("entity"), "id", n.cast("string").alias("email"),
                     n.cast("string").alias("isbn"), n.cast("string").alias("language"),
                     F.coalesce("due_date", F.date_add("loan_date", DEFAULT_LOAN_DAYS)).alias("due_date"))
    return m.unionByName(b).unionByName(l)


def with_defaults(table: str, df: DataFrame) -> DataFrame:
    """The table with insert-time defaults applied in place."""
    if table == "members":
        return df.withColumn("email", clean_email("email"))
    if table == "books":
        return (df.withColumn("isbn", clean_isbn("isbn"))
                .withColumn("language", F.when(is_blank("language"), F.lit(DEFAULT_LANGUAGE))
                            .otherwise(F.col("language"))))
    if table == "loans":
        return df.withColumn("due_date", F.coalesce("due_date", F.date_add("loan_date", DEFAULT_LOAN_DAYS)))
    return df


# Table checks: (table, check name, rule). A rule that evaluates to null passes.
def _table_checks() -> dict[str, list[tuple[str, Column]]]:
    c = F.col
    return {
        "members": [("email_shape", F.like(c("email"), F.lit("_%@_%.__%"))),
                    ("role_enum", c("role").isin(*ROLES))],
        "books": [("stock", c("copies_available") <= c("copies_total")),
                  ("year", c("year").between(1400, 2200)),
                  ("price", c("price") >= 0),
                  ("copies_nonneg", (c("copies_available") >= 0) & (c("copies_total") >= 0)),
                  ("isbn_length", F.char_length("isbn") == 13)],
        "loans": [("dates", c("due_date") >= c("loan_date")),
                  ("fee", c("fee") >= 0),
                  ("status_enum", c("status").isin(*STATUSES))],
    }


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, failing check), one scan per table."""
    parts = []
    for table, rules in _table_checks().items():
        failing = F.array_compact(F.array(*[
            F.when(F.coalesce(~rule, F.lit(False)), F.lit(name)) for name, rule in rules]))
        parts.append(tables[table].select(F.lit(table).alias("table_name"), "id",
                                          F.explode(failing).alias("check")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Unique keys besides ids: (table, key name, column).
UNIQUE_KEYS = (("members", "uuid", "uuid"), ("members", "email", "email"),
               ("books", "uuid", "uuid"), ("books", "isbn", "isbn"),
               ("categories", "name", "name"), ("tokens", "token_hash", "token_hash"))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows clashing on a unique key under the store's collation (case, accents
    and trailing blanks ignored); the smallest id keeps the value. The winner
    per value is one partial aggregate, joined back on the collated value."""
    parts = []
    for table, key_name, col in UNIQUE_KEYS:
        d = tables[table].filter(F.col(col).isNotNull()).select("id", collated(col).alias("_k"))
        win = d.groupBy("_k").agg(F.min("id").alias("winner_id"), F.count(F.lit(1)).alias("_n")) \
            .filter(F.col("_n") > 1)
        v = d.join(win, "_k").filter(F.col("id") != F.col("winner_id"))
        parts.append(v.select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                              "id", "winner_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_keys(new_rows: DataFrame, existing: DataFrame, table: str,
                bucket_width: int = 1 << 20) -> DataFrame:
    """Ids above the existing maximum in ``seq`` order, and a repeatable uuid
    derived from table and id. ``new_rows`` needs ``seq``. The maximum is a
    scalar subquery, computed once."""
    top = existing.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    ranked = global_rank(new_rows.select("seq"), "seq", "_rank", bucket_width)
    out = ranked.withColumn("id", top + F.col("_rank"))
    return out.select("seq", "id", derived_uuid(table, F.col("id")).alias("uuid"))


def member_cleanup(members: DataFrame) -> DataFrame:
    """Members with emails normalised (trimmed, lower-cased) and tombstoned
    accounts made inactive."""
    return members.withColumns({
        "email": clean_email("email"),
        "active": F.col("active") & F.col("deleted_at").isNull(),
    })
