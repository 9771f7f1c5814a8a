"""Fixed phrases of a corpus, found by mining shards first (the SON scheme).

A phrase that occurs often enough in the whole corpus occurs often enough, for its size,
in at least one of any shards. So the documents are dealt into a fixed number of shards,
and each shard is mined completely at a support lowered in proportion to its share of the
text: first words and pairs, then longer phrases whose pairs are all
frequent in some shard. The union of what the shards found is kept as a table of bits of
fixed size. The next pass counts everything that the table admits over the whole corpus, so
a bit set by chance costs a count but never a result. Until then phrases are hashes; each one
that remains is read from one of its documents.

A shard is no task: its counts are added up by as many tasks as they need. Nearly every pair of
words is rare, so a corpus has about as many counts as words. They are exchanged as sorted
arrays, one row for each part of the keys, and added up as arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import if_small, saved
from shelfwise.llm.words import Words, mix, shingle_hashes, slices, split_words

# A power of two. More shards mean a lower support in each and more candidates.
SHARDS = 2
# The table of frequent phrases has 2**_BITS bits; each phrase sets those that two parts of
# its key name, from these positions on.
_BITS = 27
_PARTS = 64 - _BITS, 63 - 2 * _BITS
# Different phrases that a task holds before it hands its counts on.
_HELD = 1 << 20
# Counts are exchanged in 2**_SPLIT parts, by the first bits of their keys.
_SPLIT = 10

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True


def _runs(batch: pa.RecordBatch, longest: int) -> tuple[Words, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The words of a batch, each one's row, and for every length the starts and keys of the
    runs of so many words without a break. Keys depend on the row's language and leave the
    lowest bits free for a shard."""
    words = split_words(batch.column("text"), lower=True, between=_BETWEEN)
    row = words.row
    piece = np.concatenate([[0], np.cumsum(_BREAK[words.data])])[words.start] + row
    hashes = words.hashes()
    salt = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)[row]
    found = {}
    for size in range(1, longest + 1):
        n = max(len(row) - size + 1, 0)
        start = np.flatnonzero(piece[:n] == piece[size - 1:]) if n else np.zeros(0, np.int64)
        keys = mix(shingle_hashes(hashes, size)[start] + salt[start])
        found[size] = start, keys // np.uint64(SHARDS) * np.uint64(SHARDS)
    return words, row, found


def _admitted(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bits are set."""
    left = np.arange(len(keys))
    for part in _PARTS:
        place = keys[left] >> np.uint64(part) & np.uint64((1 << _BITS) - 1)
        left = left[(bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]
    found = np.zeros(len(keys), bool)
    found[left] = True
    return found


def _added(keys: np.ndarray, counts: np.ndarray, *homes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, with the sums of their counts and their smallest homes."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    if not len(keys):
        return keys, counts, *homes
    return keys[first], np.add.reduceat(counts[order], first), *(np.minimum.reduceat(h[order], first) for h in homes)


def _packed(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts, sorted by ``key``, as one row of arrays for each part of the keys."""
    part, first = np.unique(columns["key"] >> np.uint64(64 - _SPLIT), return_index=True)
    spans = [*zip(first, [*first[1:], len(columns["key"])])]
    yield from pa.table({"part": pa.array(part.astype(np.int32))} | {
        name: pa.array([column[i:j].tobytes() for i, j in spans], pa.binary()) for name, column in columns.items()},
    ).to_batches(max_chunksize=1 << _SPLIT - 2)


def _totals(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
            names: list[str], enough: Callable[..., np.ndarray]) -> DataFrame:
    """The packed counts that ``count`` makes of each partition, added up by key, as far as
    they are ``enough``. ``names`` are their columns: key, n and perhaps home."""
    def add(part: pa.Table) -> pa.Table:
        keys, *rest = _added(*(np.frombuffer(b"".join(part.column(name).to_pylist()), np.uint64 if name == "key" else np.int64)
                               for name in names))
        good = enough(keys, *rest)
        return pa.table([column[good].view(np.int64) for column in (keys, *rest)], names=names)

    packed = docs.mapInArrow(count, ", ".join(["part int", *(f"{name} binary" for name in names)]))
    return packed.groupBy("part").applyInArrow(add, ", ".join(f"{name} long" for name in names))


def _frequent(docs: DataFrame, needed: list[int], sizes: tuple[int, ...], pairs: np.ndarray | None) -> np.ndarray:
    """The table of bits of all runs of these sizes that occur in some shard as often as
    ``needed`` there. With ``pairs``, only runs all of whose pairs are in that table are looked at."""
    known = docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

        def added() -> Iterator[pa.RecordBatch]:
            keys, n = _added(*map(np.concatenate, zip(*held)))
            yield from _packed(key=keys, n=n)
            del held[1:]

        for batch in slices(batches, most_bytes=1 << 20):
            _, row, found = _runs(batch, max(sizes))
            shard = batch.column("shard").to_numpy(zero_copy_only=False).astype(np.uint64)[row]
            if known.value is not None:
                start, keys = found[2]
                good = np.zeros(len(row) + max(sizes), bool)
                good[start] = _admitted(known.value, keys)
            for size in sizes:
                start, keys = found[size]
                if known.value is not None:
                    fit = np.logical_and.reduce([good[start + i] for i in range(size - 1)])
                    start, keys = start[fit], keys[fit]
                held.append((keys + shard[start], np.ones(len(start), np.int64)))
            if sum(len(keys) for keys, _ in held) > _HELD:
                yield from added()
        yield from added()

    places = F.array(*(F.shiftrightunsigned("key", part).bitwiseAND((1 << _BITS) - 1) for part in _PARTS))
    least = np.array(needed)
    found = _totals(docs, count, ["key", "n"], lambda keys, n: n >= least[(keys % np.uint64(SHARDS)).astype(np.int64)]) \
        .select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    table = found.toArrow()
    bits = np.zeros(1 << _BITS - 6, np.uint64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


def _counted(docs: DataFrame, bits: np.ndarray, longest: int, support: int) -> DataFrame:
    """key, n and home of every admitted run of up to ``longest`` words that occurs at least
    ``support`` times; home is one of the texts that hold it. Under the home -1 and the
    language's salt as key, how many words a language has."""
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def added() -> Iterator[pa.RecordBatch]:
            keys, n, home = _added(*map(np.concatenate, zip(*held)))
            yield from _packed(key=keys, n=n, home=home)
            del held[1:]

        for batch in slices(batches, most_bytes=1 << 20):
            words, row, found = _runs(batch, longest)
            salt = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
            home = batch.column("home").to_numpy(zero_copy_only=False)[row]
            held.append(_added(salt, np.diff(words.first), np.full(len(salt), -1)))
            for start, keys in found.values():
                fit = _admitted(known.value, keys)
                held.append(_added(keys[fit], np.ones(fit.sum(), np.int64), home[start[fit]]))
            if sum(len(part[0]) for part in held) > 2 * _HELD:
                held[1:] = [_added(*map(np.concatenate, zip(*held)))]
                if len(held[1][0]) > _HELD:
                    yield from added()
        yield from added()

    return _totals(docs.select("text", "salt", "home"), count, ["key", "n", "home"],
                   lambda keys, n, home: (n >= support) | (home == -1))


def _named(docs: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """lang, phrase and n of all counted runs, each read from its home."""
    wanted = saved(counts.filter("home >= 0").groupBy("home").agg(F.collect_list("key").alias("keys")), "phrase-homes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            words, row, found = _runs(batch, longest)
            keys_here = np.unique(pc.list_flatten(batch.column("keys")).to_numpy(zero_copy_only=False)).view(np.uint64)
            langs = batch.column("lang").to_pylist()
            for size, (start, keys) in found.items():
                fit = np.isin(keys, keys_here)
                keys, first = np.unique(keys[fit], return_index=True)
                start = start[fit][first].tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.array([langs[row[i]] for i in start], pa.string()),
                    pa.array([" ".join(map(words.text, range(i, i + size))) for i in start], pa.string())],
                    names=["key", "lang", "phrase"])

    homes = docs.join(if_small(wanted, 200_000), "home").select("text", "lang", "salt", "keys")
    names = homes.mapInArrow(read, "key long, lang string, phrase string").groupBy("key").agg(
        F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    return counts.join(names, "key").select("lang", "phrase", "n")


def _scored(counts: DataFrame, percent: int) -> DataFrame:
    """Every phrase of two or more words that isn't mostly part of one longer phrase, with
    the cut that makes its words look least bound to each other."""
    words = counts.withColumn("words", F.split("phrase", " "))
    several = words.filter("size(words) > 1")
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")) \
        .withColumn("head", F.expr("array_join(slice(words, 1, k), ' ')")) \
        .withColumn("tail", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
    part = words.select("lang", "phrase", "n")
    cuts = cuts.join(part.toDF("lang", "head", "l"), ["lang", "head"]).join(part.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr("cast(cast(a as decimal(20)) * cast(2000000 as decimal(7)) div (cast(l as decimal(20)) + cast(r as decimal(20))) as long)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = several.filter("size(words) > 2").select("lang", "n", F.explode(F.expr("""
        flatten(transform(sequence(2, size(words) - 1), size -> transform(sequence(1, size(words) - size + 1),
            i -> array_join(slice(words, i, size), ' '))))""")).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return weakest.join(longer, ["lang", "phrase"], "left").filter(
        f"longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {percent}") \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, top: int = 2000,
                 percent: int = 80) -> DataFrame:
    """The phrases of each language whose words belong together most: lang, rank, phrase,
    a, l, r, n, score.

    ``docs`` needs doc_id, text and lang; other columns are ignored. A-Z become a-z. Texts
    are cut into pieces at . , ; : ! ? and line ends, and pieces into words at spaces and
    tabs; phrases are runs of 2 to ``longest`` words in a piece that occur at least
    ``support`` times (a). Cutting a phrase in two gives the counts l and r of its parts and
    the score 2,000,000 * a / (l + r), rounded down; its lowest score counts, of equal ones
    the first cut. Phrases are left out if a longer one holds them in at least ``percent`` of
    100 of their uses. n counts all words of the language. Of each language the ``top``
    phrases by score, count and text are returned.

    Rows without a language count as ``und``; null and empty texts have no words; repeated
    rows count each time. An empty table gives an empty result. Phrases are told apart by
    hashes of 63 bits.
    """
    docs = docs.filter("text <> ''").select(
        "text", F.coalesce("lang", F.lit("und")).alias("lang"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard")).withColumns(
            {"salt": F.xxhash64("lang"), "home": F.shiftrightunsigned(F.xxhash64("text", "lang"), 1)})
    sizes = dict(docs.groupBy("shard").agg(F.sum(F.octet_length("text"))).collect())
    needed = [-(-support * sizes.get(i, 0) // max(sum(sizes.values()), 1)) for i in range(SHARDS)]
    sharded = docs.select("text", "salt", "shard")
    short = _frequent(sharded, needed, (1, 2), None)
    long = _frequent(sharded, needed, tuple(range(3, longest + 1)), short) if longest > 2 else short
    counts = saved(_counted(docs, short | long, longest, support), "phrase-counts")
    scored = saved(_scored(saved(_named(docs, counts, longest), "phrases"), percent), "phrase-scores")
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of parts of each language first, so that no task sorts a whole one.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    few = scored.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    words = docs.select("lang", "salt").distinct().join(
        counts.filter("home = -1").select(F.col("key").alias("salt"), "n"), "salt").select("lang", "n")
    return ranked.filter(F.col("rank") <= top).join(F.broadcast(words), "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
