"""The text operators over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (contamination, language_model, main_text, outliers, phrases, pieces, resampling, secrets,
                           shingle_join, token_counts, toxicity, vector_links)
from shelfwise.llm import token_files as tokens
from shelfwise.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by text rules and robust outlier distance."""
    return outliers.judged(_read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return shingle_join.similar_documents(_read(spark, folder, "documents"), size=4, percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contamination.contained_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as Arrow files and read back."""
    return tokens.read_documents(tokens.write_token_files(_read(spark, folder, "documents")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they give back its text."""
    return pieces.encoded(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones; the
    others are marked as held out."""
    docs, held_out = _read(spark, folder, "documents"), F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    lexicon = toxicity.learn(docs, _read(spark, folder, "labels").filter(~held_out))
    return toxicity.scored(docs, lexicon).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy word pieces every document has."""
    return token_counts.token_counts(_read(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    return language_model.text_probabilities(_read(spark, folder, "documents"),
                                             F.expr("crc32(cast(doc_id as string)) % 7 = 2"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    return secrets.digest(secrets.find_secrets(_read(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return main_text.main_texts(_read(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors whose cosine is 0.98 or more."""
    return vector_links.near_duplicates(_read(spark, folder, "embeddings"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_read(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts."""
    return resampling.resampled(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
