"""Groups of similar documents by an exact Jaccard join of word shingles.

Two documents link when their sets of word shingles overlap by at least
``percent`` of their union. The join is a grouped prefix join: in one order of
all shingles, rarest first, linked documents share a shingle among their first
few. Documents with the same such prefix and set size form one group, only
groups meet in the join, and members of matching groups are verified on their
whole sets.

Large families of copies would still make a pair of every two members. So the
groups that share a prefix shingle are first compared with one leader each, and
documents that this leaves in another component than the rest with a second leader
for each of their shingles. Documents that are still in different components then
meet under the shingles they share. Where many do, they are copies of one text with
different changes: each is described by its differences from one member, and only
those with a difference in common meet again, as long as this takes no more leaders
than before. After that, the least changed copy leads under each difference. Few
enough, and those still in different components then, are compared with one another,
if a small parity map of both sets allows the similarity. For large sets, whose small
maps say little, an outline in proportion to the set decides whether the whole sets
are read. No step skips a pair that could join two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected
from shelfwise.llm.tables import if_small, saved, summed_vectors, vector_rows
from shelfwise.llm.words import mix, shingle_hashes, slices, split_words

# Counters of the shingle frequencies that order the prefixes.
_SLOTS = 1 << 20
# 64-bit words of a set's parity map.
_MAP_WORDS = 8
# At most this many documents under one shingle are compared with one another at once.
_FEW = 64


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _parity_map(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles, a power of two, whether the set
    holds an odd number of them."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _document_shingles(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of every row, sorted."""
    words = split_words(batch.column("text"), lower=True)
    hashes = words.hashes()
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(shingle_hashes(hashes[a:b], min(size, b - a))) if b > a else hashes[:0]


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each of a fixed number of slots occur in the corpus."""
    def count(batches):
        total = np.zeros(_SLOTS, np.float32)
        for batch in slices(batches, most_bytes=1 << 20):
            words = split_words(batch.column("text"), lower=True)
            total += np.bincount(_slot(shingle_hashes(words.hashes(), size)), minlength=_SLOTS)
        yield from vector_rows(total)

    return summed_vectors(docs.select("text"), count)


def _features(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: the size of its shingle set, the set's hash, its prefix, the hash
    of its group, its parity map and, for large sets, a longer map as outline."""
    counts = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))
    schema = ("doc_id long, n_shingles long, set_id long, group_id long, prefix array<long>, outline array<long>, "
              + ", ".join(f"map{i} long" for i in range(_MAP_WORDS)))

    def describe(batches):
        for batch in slices(batches, most_bytes=1 << 20):
            sets, groups, prefixes, outlines, maps, sizes = [], [], [], [], [], []
            for shingles in _document_shingles(batch, size):
                n = len(shingles)
                length = n + percent * -n // 100 + 1 if n else 0
                order = np.lexsort((shingles, counts.value[_slot(shingles)]))[:length]
                prefix = shingles[order]
                salt = np.uint64(n)
                sizes.append(n)
                sets.append(mix(mix(shingles + salt).sum(dtype=np.uint64, keepdims=True))[0])
                groups.append(mix(mix(prefix ^ salt).sum(dtype=np.uint64, keepdims=True) + salt)[0])
                prefixes.append(prefix.view(np.int64))
                maps.append(_parity_map(shingles, 64 * _MAP_WORDS))
                outlines.append(_parity_map(shingles, 1 << n.bit_length()) if n > 64 * _MAP_WORDS else None)
            edges = np.cumsum([0, *map(len, prefixes)])
            maps = np.array(maps).reshape(-1, _MAP_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sets, np.uint64).view(np.int64)),
                 pa.array(np.array(groups, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), np.concatenate(prefixes)),
                 pa.array(outlines, pa.list_(pa.int64())),
                 *(pa.array(np.ascontiguousarray(maps[:, i])) for i in range(_MAP_WORDS))],
                names=["doc_id", "n_shingles", "set_id", "group_id", "prefix", "outline",
                       *(f"map{i}" for i in range(_MAP_WORDS))])

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _may_link(percent: int) -> str:
    """SQL that is false only where sets a and b cannot reach the similarity: their
    sizes differ too much, or more bits of their parity maps differ than the
    number of shingles that only one of them may hold."""
    differ = " + ".join(f"bit_count(a.map{i} ^ b.map{i})" for i in range(_MAP_WORDS))
    return f"""100 * least(a.n_shingles, b.n_shingles) >= {percent} * greatest(a.n_shingles, b.n_shingles)
        and ({differ}) * {100 + percent} <= (a.n_shingles + b.n_shingles) * {100 - percent}"""


def _fitting(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose outlines allow the similarity. Those without
    two outlines of one length stay."""
    a, b = (outlines.toDF(end, f"n_{end}", f"outline_{end}") for end in "ab")
    differ = "aggregate(zip_with(outline_a, outline_b, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    fits = f"""size(outline_a) <> size(outline_b)
        or {differ} * {100 + percent} <= (n_a + n_b) * {100 - percent}"""
    return pairs.select("a", "b").distinct().join(a, "a", "left").join(b, "b", "left") \
        .filter(f"outline_a is null or outline_b is null or {fits}").select("a", "b")


def _verified(docs: DataFrame, members: DataFrame, outlines: DataFrame, pairs: DataFrame, size: int,
              percent: int) -> DataFrame:
    """The pairs (a, b) of set hashes whose whole sets are similar enough."""
    pairs = saved(_fitting(pairs, outlines, percent), "pairs")
    sets = _whole_sets(docs, members, pairs.select("a").union(pairs.select("b")), size)
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.filter(100 * shared >= percent * (F.size("left") + F.size("right") - shared)) \
        .select("a", "b")


def _whole_sets(docs: DataFrame, members: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The sets (id, shingles) with the hashes in the only column of ``ids``."""
    wanted = saved(ids.toDF("set_id").distinct().join(members.select("set_id", "doc_id"), "set_id")
                   .select("doc_id").distinct(), "wanted")

    def read(batches):
        for batch in slices(batches, most_bytes=1 << 20):
            sets = list(_document_shingles(batch, size))
            ids = [mix(mix(s + np.uint64(len(s))).sum(dtype=np.uint64, keepdims=True))[0] for s in sets]
            edges = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(ids, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), np.concatenate(sets).view(np.int64))],
                names=["id", "shingles"])

    return saved(docs.select("doc_id", "text").join(if_small(wanted), "doc_id", "left_semi")
                 .mapInArrow(read, "id long, shingles array<long>").dropDuplicates(["id"]), "sets")


def _apart(shared: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents (token, set_id, component) under every prefix shingle that
    occurs in several components."""
    apart = shared.join(labelled.select("group_id", "set_id", "component"), "group_id")
    mixed = apart.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low <> high").select("token")
    return apart.join(mixed, "token", "left_semi").select("token", "set_id", "component")


def _labels(members: DataFrame, links: DataFrame) -> DataFrame:
    """members with the component each belongs to under the links."""
    found = connected(links)
    return members.join(found.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))


def _met(rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different components that share a token and may be similar.

    ``rows`` has token, set_id, component, n_shingles, and the token's position
    (``place``) among the ``n_parts`` parts that describe the set. The first part that
    two similar sets share leaves enough parts behind it in both."""
    rows = rows.join(members.select("set_id", *(f"map{i}" for i in range(_MAP_WORDS))), "set_id")
    most = f"(a.n_shingles + b.n_shingles) * {100 - percent}"
    return rows.alias("a").join(rows.alias("b"), F.expr(
        f"""a.token = b.token and a.set_id < b.set_id and a.component <> b.component and {_may_link(percent)}
        and (2 * a.place - a.n_parts + b.n_parts) * {100 + percent} <= {most}
        and (2 * b.place - b.n_parts + a.n_parts) * {100 + percent} <= {most}""")) \
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))


def _led(rows: DataFrame, first: bool, percent: int) -> DataFrame:
    """One leader for the sets under every token: the pairs (leader, set_id) with both
    components and set sizes. ``first`` tells that the tokens are shingles, not differences."""
    # Similar sets are at most one class of sizes apart, so each goes to its own and the next.
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.001))
    placed = rows.withColumn("step", F.explode(F.array(step, step + 1)))
    # The set with the fewest changes leads: it shares the most shingles, or has the fewest differences.
    order = -F.count("*") if first else F.min("n_parts")
    led = placed.join(rows.groupBy("set_id").agg(order.alias("order")), "set_id").groupBy("token", "step").agg(
        F.min(F.struct("order", "set_id", "component", "n_shingles")).alias("first"))
    return saved(placed.join(led, ["token", "step"]).filter("set_id <> first.set_id").groupBy(
        F.col("first.set_id").alias("leader"), "set_id").agg(
        F.min("component").alias("component"), F.min("n_shingles").alias("n_shingles"),
        F.min("first.component").alias("first_component"), F.min("first.n_shingles").alias("n_first")), "near")


def _differences(docs: DataFrame, members: DataFrame, near: DataFrame, size: int, percent: int,
                 ) -> tuple[DataFrame, DataFrame]:
    """Describes sets by their differences from their leaders, as ``_led`` gives them.

    Returns the links (a, b) with these leaders, and rows for ``_met`` whose tokens are
    differences. If two sets are similar, but not both similar to their leader, they
    differ from it in a common shingle: otherwise their differences would add up to more
    than similar sets may have. As in the first join, the rarest few are enough."""
    sets = _whole_sets(docs, members, near.select("leader").union(near.select("set_id")), size)
    leaders = saved(sets.toDF("leader", "first").join(near.select("leader").distinct(), "leader"), "leaders")
    apart = near.join(sets.toDF("set_id", "shingles"), "set_id").join(if_small(leaders, numbers="first"), "leader") \
        .withColumn("parts", F.concat(F.array_except("shingles", "first"), F.array_except("first", "shingles"))) \
        .withColumn("n_parts", F.size("parts")) \
        .withColumn("linked", F.expr(f"n_parts * {100 + percent} <= (n_shingles + n_first) * {100 - percent}"))
    apart = saved(apart.withColumn("component", F.expr("if(linked, first_component, component)"))
                  .select("leader", "n_first", "set_id", "component", "n_shingles", "n_parts", "linked", "parts"),
                  "differences")

    parts = apart.select("leader", "set_id", F.explode("parts").alias("part"))
    common = parts.groupBy("leader", "part").agg(F.count("*").alias("n")).filter("n > 1")
    order = parts.join(common, ["leader", "part"]).groupBy("leader", "set_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "part"))).alias("common"))
    # Sets linked with the leader only look for those that are not, which differ more from it.
    found = apart.drop("parts").join(order, ["leader", "set_id"]) \
        .select("*", F.posexplode("common").alias("at", "part")) \
        .withColumn("place", F.expr("n_parts - size(common) + at")) \
        .filter(f"""place * {percent} <= n_shingles * {100 - percent} and (not linked
            or (2 * place - n_parts) * {100 + percent} < (n_shingles - n_first) * {100 - percent})""") \
        .select(F.xxhash64("leader", "part.part").alias("token"), "set_id", "component", "n_shingles", "place",
                "n_parts")
    return apart.filter("linked").select("leader", "set_id").toDF("a", "b"), found


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of similar documents: doc_id, n_shingles, component_id.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A-Z as a-z; a set holds the
    distinct runs of ``size`` words, or all words as one run where there are
    fewer. component_id is the smallest doc_id reachable over links. Every input
    row gives one result row. Documents with null or wordless text have an empty
    set and stand alone. Repeated rows belong together; rows without a doc_id
    link only with documents that have the same set. An empty table gives an
    empty result.
    """
    maps = [f"map{i}" for i in range(_MAP_WORDS)]
    rows = saved(_features(docs, size, percent), "shingle-features")
    filled = rows.filter("n_shingles > 0")
    members = saved(filled.groupBy("set_id", "group_id", "n_shingles", *maps)
                    .agg(F.min("doc_id").alias("doc_id")), "members")
    outlines = saved(filled.filter("outline is not null").select("set_id", "n_shingles", "outline")
                     .dropDuplicates(["set_id"]), "outlines")
    heads = saved(members.groupBy("group_id").agg(F.min("set_id").alias("head"), F.count("*").alias("n")), "groups")
    groups = saved(filled.select("group_id", "prefix").dropDuplicates(["group_id"]), "group-prefixes")

    # Prefix shingles of more than one document; most others have no partner anywhere.
    tokens = groups.select("group_id", F.explode("prefix").alias("token"))
    common = tokens.select("token").union(
        groups.join(heads.filter("n > 1"), "group_id", "left_semi").select(F.explode("prefix")))
    common = saved(common.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1").select("token"), "common")
    shared = saved(tokens.join(if_small(common), "token", "left_semi"), "shared-prefixes")

    # Every group against one leader for each of its shared shingles, and the members of
    # a group against its first one.
    led = shared.groupBy("token").agg(F.min("group_id").alias("leader"))
    star = shared.join(led, "token").filter("leader <> group_id").select("leader", "group_id").distinct()
    star = star.join(heads.select("group_id", F.col("head").alias("b")), "group_id").join(
        heads.select(F.col("group_id").alias("leader"), F.col("head").alias("a")), "leader").select("a", "b")
    inner = members.join(heads.filter("n > 1"), "group_id").filter("set_id <> head").select("head", "set_id")
    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("one", "other").join(members.alias("a"), F.col("one") == F.col("a.set_id")) \
            .join(members.alias("b"), F.expr(f"other = b.set_id and {_may_link(percent)}")) \
            .select(F.col("one").alias("a"), F.col("other").alias("b"))
        return saved(_verified(docs, members, outlines, pairs, size, percent), "links")

    links = linked(star.union(inner))

    # Under each shingle that still occurs in several components, those outside the
    # first component against one of its members, another one for each shingle.
    apart = saved(_apart(shared, _labels(members, links)), "apart")
    led = apart.groupBy("token").agg(
        F.min(F.struct("component", F.xxhash64("set_id", "token").alias("order"), "set_id")).alias("leader"))
    again = apart.join(led, "token").filter("component <> leader.component").select("leader.set_id", "set_id")
    links = links.union(linked(again.distinct()))

    # Whoever still shares a prefix shingle with another component: few at once member by
    # member, the others by their differences, as long as that parts them.
    labelled = saved(_labels(members, links), "labelled")
    apart = saved(_apart(shared, labelled).join(members.select("set_id", "n_shingles"), "set_id").select(
        "token", "set_id", "component", "n_shingles", F.lit(0).alias("place"), F.col("n_shingles").alias("n_parts")),
        "apart")
    pairs, crowd_before, led_before = [], math.inf, math.inf
    while True:
        many = saved(apart.groupBy("token").agg(
            F.count("*").alias("n"), F.expr("min(component) <> max(component)").alias("mixed"))
            .filter(f"n > {_FEW}"), "many")
        pairs.append(_met(apart.join(if_small(many), "token", "left_anti"), members, percent))
        crowd = many.filter("mixed").agg(F.sum(F.col("n") * F.col("n"))).first()[0]
        if not crowd:
            break
        crowded = apart.join(if_small(many.filter("mixed")), "token", "left_semi")
        near = _led(crowded, len(pairs) == 1, percent)
        led = near.count()
        if 2 * crowd > crowd_before or led > led_before:
            # Sets with several leaders each would only get longer descriptions. Links with the
            # leaders save most of the pairs that would join the same components again.
            links = links.union(linked(near.filter("component <> first_component").select("leader", "set_id")))
            crowded = crowded.drop("component").join(_labels(members, links).select("set_id", "component"), "set_id")
            pairs.append(_met(crowded, members, percent))
            break
        found, apart = _differences(docs, members, near, size, percent)
        links, apart, crowd_before, led_before = links.union(found), saved(apart, "apart"), crowd, led
    links = links.union(_verified(docs, members, outlines, reduce(DataFrame.union, pairs), size, percent))
    ends = _labels(members, links)
    least = saved(ends.join(ends.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
                  .select("set_id", "component_id"), "component-ids")
    return rows.select("doc_id", "n_shingles", "set_id").join(least, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
