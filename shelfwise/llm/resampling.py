"""Drawing documents that resemble a target text collection (importance resampling).

Words and runs of words fall into a fixed number of buckets by checksum. Buckets that are
more common in the target than in the corpus add to a document's weight, others take from
it, and Gumbel noise turns the ranking by weight into a random draw without replacement.

Corpora repeat many lines: licences, menus, quotes, copied passages. No run of words within
a line depends on what surrounds it, so texts are cut at line ends, every distinct line of a
batch is counted and weighed once, and the result is multiplied by how often the line
occurs. Runs that reach across line ends are added separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved
from shelfwise.llm.words import Words, slices, split_words

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class _Lines:
    """The distinct lines of a batch of texts, where each text has them, and the buckets of
    their runs of up to ``longest`` words."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int):
        split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
        lines = pc.list_flatten(split).dictionary_encode()
        self.texts, self.buckets = len(texts), buckets
        self.text = pc.list_parent_indices(split).to_numpy()
        self.line = lines.indices.to_numpy()
        self.words = split_words(lines.dictionary, lower=True, between=_BETWEEN)
        _, some, self._kind = np.unique(self.words.hashes(), return_index=True, return_inverse=True)
        names = [self.words.data[a:b].tobytes() for a, b in zip(self.words.start[some], self.words.end[some])]
        self._after = [b" " + name for name in names]
        self._sums = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
        place = np.arange(len(self._kind))
        row = self.words.row
        # For each feature within a distinct line: its line and bucket.
        self.owner, self.bucket = self._runs(place, row, row, longest, False)
        # For each feature across lines: its text and bucket.
        self.across = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if longest > 1:
            size = np.diff(self.words.first)[self.line]
            place = np.arange(size.sum()) + np.repeat(self.words.first[self.line] - np.cumsum(size) + size, size)
            self.across = self._runs(place, np.repeat(self.text, size), np.repeat(np.arange(len(size)), size), longest, True)

    def _runs(self, place: np.ndarray, text: np.ndarray, line: np.ndarray, longest: int, crossing: bool,
              ) -> tuple[np.ndarray, np.ndarray]:
        """Texts and buckets of the runs over the words at ``place`` that stay within a text
        and, if ``crossing``, don't stay within a line."""
        kind, owners, buckets = self._kind[place], [], []
        for size in range(1 + crossing, longest + 1):
            last = size - 1
            fit = text[:len(text) - last] == text[last:]
            if crossing:
                fit &= line[:len(text) - last] != line[last:]
            start = np.flatnonzero(fit)
            sums = self._sums[kind[start]]
            for step in range(1, size):
                after = map(self._after.__getitem__, kind[start + step].tolist())
                sums = np.fromiter(map(zlib.crc32, after, sums.tolist()), np.int64, len(start))
            owners.append(text[start])
            buckets.append(sums % self.buckets)
        return np.concatenate(owners), np.concatenate(buckets)

    def counts(self) -> np.ndarray:
        """How many features of all texts fall into each bucket."""
        times = np.bincount(self.line, minlength=len(self.words.first) - 1)
        inside = np.bincount(self.bucket, times[self.owner], self.buckets)
        return (inside + np.bincount(self.across[1], minlength=self.buckets)).astype(np.int64)

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """For each text the sum of its features' values by bucket; without values, their number."""
        lines = np.bincount(self.owner, None if values is None else values[self.bucket], len(self.words.first) - 1)
        across = np.bincount(self.across[0], None if values is None else values[self.across[1]], self.texts)
        return (np.bincount(self.text, lines[self.line], self.texts) + across).astype(np.int64)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.text, np.diff(self.words.first)[self.line], self.texts).astype(np.int64)


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += _Lines(batch.column("text"), longest, buckets).counts()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: a thousand times the
    logarithm of its share in the target over that in the corpus, rounded down; every
    bucket counts once more than it occurs."""
    size = len(corpus)
    over, under = float(corpus.sum()) + size, float(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1.0) * over / ((s + 1.0) * under)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _in_order(df: DataFrame, name: str, *order) -> DataFrame:
    """``df`` with each row's position in this order, from 1. The rows are sorted in ranges;
    only the ranges' sizes are added up in one task."""
    placed = saved(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("_part", part).join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part") \
        .withColumn("rank", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1) \
        .drop("_place", "_part", "_before")


def resampled(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of 100 documents by likeness to ``target``: doc_id, n_features,
    weight, score, rank.

    Both tables need text, ``docs`` also doc_id; other columns are ignored. Words are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z as a-z; features are all runs
    of 1 to ``longest`` words. weight is the sum of the features' gains, score adds noise that
    depends on ``seed`` and doc_id alone. Of the documents with at least ``least_words`` words
    the given share with the highest scores is drawn, of equal ones the smaller doc_id; rank
    is their order from 1, null for all others.

    Every row gives one result row, repeated rows too. Null and empty texts have no features
    and weight 0. Rows without a doc_id have no score and are never drawn. An empty target
    makes the gains nearly follow how rare a bucket is; an empty ``docs`` gives an empty result.
    """
    gains = bucket_gains(_bucket_counts(docs, longest, buckets), _bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains.astype(float))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _Lines(batch.column("text"), longest, buckets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": lines.word_counts(),
                "n_features": lines.per_text(), "weight": lines.per_text(shared.value)})

    noise = F.expr(f"conv(substring(sha2(concat('{seed}:', doc_id), 256), 1, 8), 16, 10)").cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    weighed = saved(docs.select("doc_id", "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + noise), "weights")
    able = f"n_words >= {least_words} and doc_id is not null"
    drawn = weighed.filter(able).count() * percent // 100
    ranked = _in_order(weighed.filter(able), "ranked-documents", F.desc("score"), "doc_id") \
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.union(weighed.filter(f"not ({able})").withColumn("rank", F.lit(None).cast("long"))) \
        .select("doc_id", "n_features", "weight", "score", "rank")
