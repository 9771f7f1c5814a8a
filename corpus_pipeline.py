"""Prepares a corpus of documents for training a language model.

The stages follow each other over the whole corpus: junk goes, one document of each group
of near copies stays, documents that hold benchmark items go, secrets are blotted out, and
the rest is encoded. Each stage's result is written to the shared folder and read back, so
a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import contamination, outliers, pieces, secrets, shingle_join
from shelfwise.llm.tables import if_small, saved
from shelfwise.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Rows without a doc_id go."""
    kept = outliers.judged(docs).filter("kept").select("doc_id").distinct()
    return docs.join(if_small(saved(kept, "kept")), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id."""
    found = saved(shingle_join.similar_documents(docs).filter("doc_id = component_id")
                  .groupBy("doc_id").agg(F.count("*").alias("rows")), "first-copies")
    once = docs.join(if_small(saved(found.filter("rows = 1").select("doc_id"), "single")), "doc_id", "left_semi")
    again = docs.join(if_small(saved(found.filter("rows > 1").select("doc_id"), "repeated")), "doc_id", "left_semi")
    return once.union(again.dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = saved(contamination.contained_items(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(if_small(found), "doc_id", "left_anti").select(docs.columns)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and n_chars brought up to date."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as ids of vocabulary pieces."""
    return pieces.encoded(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", blot_out_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
