"""Declared schemas of the lending tables and of the request and command logs.

Every scan uses these schemas explicitly: nothing is inferred. Column order
is the declared order.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(8, 2)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


MEMBERS = _s(("id", LongType(), False), ("uuid", StringType(), False),
             ("email", StringType(), False), ("password_hash", StringType(), False),
             ("last_name", StringType(), False), ("first_name", StringType(), False),
             ("role", StringType(), False), ("active", BooleanType(), False),
             ("created_at", TimestampType(), False), ("updated_at", TimestampType(), False),
             ("deleted_at", TimestampType(), True))

CATEGORIES = _s(("id", LongType(), False), ("uuid", StringType(), False),
                ("name", StringType(), False), ("description", StringType(), False),
                ("created_at", TimestampType(), False), ("updated_at", TimestampType(), False))

AUTHORS = _s(("id", LongType(), False), ("uuid", StringType(), False),
             ("last_name", StringType(), False), ("first_name", StringType(), False),
             ("nationality", StringType(), False), ("birth_date", DateType(), True),
             ("biography", StringType(), True),
             ("created_at", TimestampType(), False), ("updated_at", TimestampType(), False))

BOOKS = _s(("id", LongType(), False), ("uuid", StringType(), False),
           ("title", StringType(), False), ("isbn", StringType(), False),
           ("author_id", LongType(), False), ("category_id", LongType(), False),
           ("year", IntegerType(), False), ("copies_total", LongType(), False),
           ("copies_available", LongType(), False), ("summary", StringType(), True),
           ("price", MONEY, False), ("language", StringType(), False),
           ("created_at", TimestampType(), False), ("updated_at", TimestampType(), False),
           ("deleted_at", TimestampType(), True))

LOANS = _s(("id", LongType(), False), ("uuid", StringType(), False),
           ("member_id", LongType(), False), ("book_id", LongType(), False),
           ("loan_date", DateType(), False), ("due_date", DateType(), True),
           ("return_date", DateType(), True), ("status", StringType(), False),
           ("fee", MONEY, False),
           ("created_at", TimestampType(), False), ("updated_at", TimestampType(), False))

LOAN_ARCHIVE = _s(("id", LongType(), False), ("uuid", StringType(), False),
                  ("member_id", LongType(), False), ("book_id", LongType(), False),
                  ("loan_date", DateType(), False), ("due_date", DateType(), False),
                  ("return_date", DateType(), True), ("status", StringType(), False),
                  ("fee", MONEY, False),
                  ("created_at", TimestampType(), False), ("archived_at", TimestampType(), False))

TOKENS = _s(("id", LongType(), False), ("member_id", LongType(), False),
            ("token_hash", StringType(), False), ("expires_at", TimestampType(), False),
            ("revoked", BooleanType(), False), ("created_at", TimestampType(), False))

AUDIT_LOG = _s(("id", LongType(), False), ("table_name", StringType(), False),
               ("operation", StringType(), False), ("row_id", LongType(), True),
               ("old_values", StringType(), True), ("new_values", StringType(), True),
               ("actor", StringType(), False), ("created_at", TimestampType(), False))

DAILY_KPIS = _s(("id", LongType(), False), ("day", DateType(), False),
                ("active_loans", LongType(), False), ("overdue_loans", LongType(), False),
                ("books", LongType(), False), ("copies_available", LongType(), False),
                ("active_members", LongType(), False), ("created_at", TimestampType(), False))

REQUEST_LOG = _s(("ts", TimestampType(), False), ("request_id", StringType(), False),
                 ("method", StringType(), False), ("path", StringType(), False),
                 ("status", IntegerType(), False), ("bytes", LongType(), False),
                 ("duration_ns", LongType(), False), ("client", StringType(), False))

LOAN_REQUESTS = _s(("seq", LongType(), False), ("requested_at", TimestampType(), False),
                   ("kind", StringType(), False), ("actor_uuid", StringType(), False),
                   ("member_uuid", StringType(), True), ("book_uuid", StringType(), True),
                   ("days", IntegerType(), True), ("loan_uuid", StringType(), True))

WRITE_REQUESTS = _s(("seq", LongType(), False), ("received_at", TimestampType(), False),
                    ("actor_uuid", StringType(), False), ("method", StringType(), False),
                    ("entity", StringType(), False), ("target_uuid", StringType(), True),
                    ("body", StringType(), True))

TABLES: dict[str, StructType] = {
    "members": MEMBERS, "categories": CATEGORIES, "authors": AUTHORS, "books": BOOKS,
    "loans": LOANS, "loan_archive": LOAN_ARCHIVE, "tokens": TOKENS,
    "audit_log": AUDIT_LOG, "daily_kpis": DAILY_KPIS, "request_log": REQUEST_LOG,
    "loan_requests": LOAN_REQUESTS, "write_requests": WRITE_REQUESTS,
}

# The nine tables of the lending store (the logs and command tables are inputs).
STORE_TABLES = ("members", "categories", "authors", "books", "loans", "tokens",
                "audit_log", "loan_archive", "daily_kpis")

# Enumerations in declaration order; enum columns sort by position.
ROLES = ("admin", "librarian", "member")
STATUSES = ("open", "returned", "overdue")
OPERATIONS = ("INSERT", "UPDATE", "DELETE")
ACTIVE_STATUSES = ("open", "overdue")
STAFF_ROLES = ("admin", "librarian")
