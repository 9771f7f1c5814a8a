"""Documents that contain test items of a benchmark.

A size-partitioned MinHash containment search, written with DataFrame functions
only. An item counts as contained if at least ``threshold`` of its distinct
word shingles occur in a document, however long the document is. Ordinary
MinHash compares whole sets and misses a short item in a long text, so here each
item is represented by its smallest shingle hashes, as many as its size class
needs: if the item is contained, only so many shingles can be missing, and enough
of the smallest ones must be found. Items found that way are verified on all
their shingles, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import if_small, saved


def shingles(text: Column | str, size: int) -> Column:
    """Hashes of all runs of ``size`` words; words are runs of letters, marks and
    digits, compared in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"),
                     lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # the outer transform names the array once, so that it is not computed per element
    runs = F.transform(F.array(hashes), lambda h: F.transform(
        F.when(F.size(h) >= size, F.sequence(F.lit(0), F.size(h) - size)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size)))))
    return F.get(runs, 0)


def _index(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest shingle hashes of every item, and how many of them a document
    that contains the item must hold."""
    share = F.lit(1 - threshold + 1e-9)
    # all items of a size class, a power of two, keep equally many hashes
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    return items.withColumn("kept", F.least(F.col("n"), 2 * F.floor(share * largest) + 1)).select(
        "item_id", (F.col("kept") - F.floor(share * F.col("n"))).alias("needed"),
        F.explode(F.expr("slice(array_sort(shingles), 1, int(kept))")).alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """Every (doc_id, item_id) whose document holds at least ``threshold`` of the
    item's distinct shingles, with n_shingles (of the item), n_found and containment.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Null texts count as empty. Items of fewer than ``size`` words have no
    shingles and match nothing, as do rows without an id. Repeated rows give one
    result row per pair of ids; rows that repeat an id with other text are judged by
    the text that holds most of the item. Empty tables give an empty result.
    """
    items = items.filter("item_id is not null").select(
        "item_id", F.array_distinct(shingles("text", size)).alias("shingles")) \
        .withColumn("n", F.size("shingles")).filter("n > 0").distinct()
    items = saved(items, "items")
    index = if_small(saved(_index(items, threshold), "item-index"))
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    found = texts.select("doc_id", F.explode(shingles("text", size)).alias("shingle")) \
        .join(index, "shingle") \
        .groupBy("doc_id", "item_id", "needed").agg(F.count_distinct("shingle").alias("hits")) \
        .filter("hits >= needed").select("doc_id", "item_id").distinct()
    found = saved(found, "item-candidates")
    wanted = if_small(saved(found.select("doc_id").distinct(), "candidate-documents"))
    sets = texts.join(wanted, "doc_id", "left_semi") \
        .select("doc_id", F.array_distinct(shingles("text", size)).alias("held"))
    shared = sets.join(if_small(found), "doc_id").join(if_small(items, numbers="shingles"), "item_id").select(
        "doc_id", "item_id", F.col("n").cast("long").alias("n_shingles"),
        F.size(F.array_intersect("held", "shingles")).cast("long").alias("n_found"))
    return shared.withColumn("containment", F.col("n_found") / F.col("n_shingles")) \
        .filter(F.col("containment") >= threshold) \
        .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_shingles", "n_found", "containment"),
                                                   "containment").alias("best")) \
        .select("doc_id", "item_id", "best.*")
