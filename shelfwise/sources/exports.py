"""Public JSON export of loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampType

from shelfwise.operators.reports import loan_details

# Microsecond timestamps keep the export lossless.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

PUBLIC_LOAN = StructType([
    StructField("id", StringType()), StructField("loan_date", StringType()),
    StructField("due_date", StringType()), StructField("return_date", StringType()),
    StructField("status", StringType()), StructField("fee", DecimalType(8, 2)),
    StructField("member_id", StringType()), StructField("member_name", StringType()),
    StructField("book_id", StringType()), StructField("book_title", StringType()),
    StructField("created_at", TimestampType()), StructField("updated_at", TimestampType()),
])


def public_loans(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Loans in their public shape: uuids as ids, dates as ISO text; internal
    numeric ids and member secrets never appear."""
    d = loan_details(loans, members, books)

    def iso(c: str):
        return F.date_format(c, "yyyy-MM-dd")

    return d.select(F.col("uuid").alias("id"), iso("loan_date").alias("loan_date"),
                    iso("due_date").alias("due_date"), iso("return_date").alias("return_date"),
                    "status", "fee", F.col("member_uuid").alias("member_id"), "member_name",
                    F.col("book_uuid").alias("book_id"), "book_title", "created_at", "updated_at")


def export_public(spark: SparkSession, loans: DataFrame, members: DataFrame, books: DataFrame,
                  path: str) -> DataFrame:
    """Write the public loans as JSON lines (null fields omitted) and return
    what was written, read back with the public schema."""
    public_loans(loans, members, books).write.mode("errorifexists") \
        .option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", "true").json(path)
    return spark.read.schema(PUBLIC_LOAN).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
