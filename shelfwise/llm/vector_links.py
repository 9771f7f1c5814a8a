"""Near-duplicate vectors, found exactly with cover trees.

Vectors of one label link when their cosine reaches a threshold. Equal vectors are
first merged into one that counts for all of them. Labels with many vectors are dealt
into blocks around anchors, vectors picked by hash, and two blocks meet only if their
balls come close enough for a link. A task that compares two blocks builds a cover tree
of one: nested levels of centres whose radii halve from level to level. The vectors of the
other block go down this tree together, and each ball passes on to its children only those
that come near enough to it. What remains is decided by the cosine itself. A task returns a
count for each vector and a spanning forest of the links, never the links one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected
from shelfwise.llm.tables import if_small, saved

# Vectors in a block; two blocks fit into one task.
BLOCK = 16_384
# Numbers in one piece of a distance matrix.
_PIECE = 1 << 21
# Rounding allowance where balls are compared.
_SLACK = 1e-7


@dataclass
class _Node:
    """A ball of a cover tree: the centres and radii of its children, and its points in the
    order of the children, with the place where each child's points end. Children of one
    point have radius 0 and no node of their own."""

    points: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: dict[int, _Node] = field(default_factory=dict)


def _distances(cosines: np.ndarray) -> np.ndarray:
    """Straight-line distances of unit vectors with these cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _cover(vectors: np.ndarray, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres among ``points``, more than ``radius`` apart, that cover them all; and for
    every point the position of a centre within the radius and its distance. The first
    point is always a centre."""
    centres: list[int] = []
    owner, distance = np.full(len(points), -1), np.zeros(len(points))
    left = np.arange(len(points))
    while len(left):
        some = left[:256]
        close = _distances(vectors[points[some]] @ vectors[points[some]].T) <= radius
        taken, chosen = np.zeros(len(some), bool), []
        for i in range(len(some)):
            if not taken[i]:
                chosen.append(i)
                taken |= close[i]
        for part in np.array_split(left, len(left) * len(chosen) // _PIECE + 1):
            cosines = vectors[points[part]] @ vectors[points[some[chosen]]].T
            best = cosines.argmax(1)
            least = _distances(cosines[np.arange(len(part)), best])
            inside = least <= radius
            owner[part[inside]] = best[inside] + len(centres)
            distance[part[inside]] = least[inside]
        # A centre belongs to itself, whatever rounding says of its distance.
        owner[some[chosen]] = np.arange(len(chosen)) + len(centres)
        distance[some[chosen]] = 0
        centres += points[some[chosen]].tolist()
        left = left[owner[left] < 0]
    return np.array(centres), owner, distance


def _tree(vectors: np.ndarray, points: np.ndarray, radius: float, fine: float) -> _Node:
    """The cover tree of ``points``, which lie within ``radius`` of the first one. Balls no
    wider than ``fine`` aren't split further."""
    if len(points) <= 16 or radius <= fine:
        return _Node(points, np.arange(1, len(points) + 1), points, np.zeros(len(points)))
    centres, owner, distance = _cover(vectors, points, radius / 2)
    order = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[order], np.arange(len(centres) + 1))
    node = _Node(points[order], edges[1:], centres, np.maximum.reduceat(distance[order], edges[:-1]))
    for i in np.flatnonzero(np.diff(edges) > 1):
        inside = node.points[edges[i]:edges[i + 1]]
        inside = np.concatenate([centres[i:i + 1], inside[inside != centres[i]]])
        node.radii[i] = max(node.radii[i], _SLACK)
        node.children[int(i)] = _tree(vectors, inside, radius / 2, fine)
    return node


class _Links:
    """Counts and components of the links between numbered points."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.count = np.zeros(len(copies), np.int64)
        self.root = np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link each point of ``a`` with the one of ``b`` at its place."""
        np.add.at(self.count, a, self.copies[b])
        np.add.at(self.count, b, self.copies[a])
        self._join(a, b)

    def add_all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link every point of ``a`` with every point of ``b``; within one set, with all others."""
        if a is b:
            self.count[a] += self.copies[a].sum() - self.copies[a]
        else:
            self.count[a] += self.copies[b].sum()
            self.count[b] += self.copies[a].sum()
        self._join(np.full(len(a), b[0]), a)
        self._join(np.full(len(b), a[0]), b)

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            if (low == high).all():
                return
            np.minimum.at(self.root, high, low)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _walk(vectors: np.ndarray, node: _Node, others: np.ndarray | None, least: float, links: _Links) -> None:
    """Find all links between the points of a node and ``others``, or among its own points
    if that is None."""
    reach = _distances(np.float64(least))
    rows = max(_PIECE // len(node.points if others is None else others), 1)
    for start in range(0, len(node.centres), rows):
        centres, radii, ends = (x[start:start + rows] for x in (node.centres, node.radii, node.ends))
        # Among its own points, each child meets those of later children.
        met = node.points[ends[0]:] if others is None else others
        cosines = vectors[centres] @ vectors[met].T
        i, j = np.nonzero(cosines >= 1 - (radii[:, None] + reach + _SLACK) ** 2 / 2)
        if others is None:
            later = j + ends[0] >= ends[i]
            i, j = i[later], j[later]
        cosines = cosines[i, j]
        linked = (radii[i] == 0) & (cosines >= least)
        links.add(centres[i[linked]], met[j[linked]])
        for k in np.flatnonzero(radii):
            child = node.children[int(k) + start]
            of = slice(*np.searchsorted(i, [k, k + 1]))
            near, inside = met[j[of]], _distances(cosines[of]) + radii[k] <= reach - _SLACK
            if inside.any():
                links.add_all(child.points, near[inside])
            if not inside.all():
                _walk(vectors, child, near[~inside], least, links)
            if others is None and 2 * radii[k] <= reach - _SLACK:
                links.add_all(child.points, child.points)
            elif others is None:
                _walk(vectors, child, None, least, links)


def block_links(vectors: np.ndarray, copies: np.ndarray, first: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links with a cosine of ``least`` or more between the vectors marked ``first`` and
    all others, or among all if every one is marked. Returns how many linked vectors each
    has, copies counted, and the smallest position in each one's component."""
    vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = _Links(copies)
    fine = float(_distances(np.float64(least)))
    others = None if first.all() else np.flatnonzero(~first)
    _walk(vectors, _tree(vectors, np.flatnonzero(first), 2.0, fine), others, least, links)
    return links.count, links.root


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)


# Rows that can link at all.
_USABLE = """coalesce(vec_id is not null and label is not null and exists(embedding, x -> x <> 0)
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')), false)"""


def _usable(vectors: DataFrame, kind: str) -> DataFrame:
    """vec_id, label and dims of every vector that can link, its numbers as bytes and
    a digest that equal vectors of a label share."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, kind).tobytes() for v in batch.column("embedding").to_pylist()]
            names = [str(v).encode() for v in batch.column("label").to_pylist()]
            digests = [hashlib.blake2b(a + b"/" + b, digest_size=16).digest() for a, b in zip(names, rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pc.list_value_length(batch.column("embedding")),
                 pa.array(rows, pa.binary()), pa.array(digests, pa.binary())],
                names=["vec_id", "label", "dims", "vector", "digest"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").filter(F.expr(_USABLE)).mapInArrow(
        read, f"vec_id long, label {label}, dims int, vector binary, digest binary")


def _in_cells(distinct: DataFrame, kind: str, block: int) -> tuple[DataFrame, DataFrame]:
    """The vectors with the nearest anchor of their label as cell, and the anchors. One
    vector in ``block`` is an anchor, so their number stays small; labels with fewer than
    two anchors form one cell."""
    anchors: dict[tuple, list] = {}
    for row in distinct.filter(F.pmod(F.xxhash64("digest"), F.lit(block)) == 0).collect():
        anchors.setdefault((row.label, row.dims), []).append(row.vector)
    groups = {key: _matrix(pa.array(rows, pa.binary()), kind) for key, rows in anchors.items() if len(rows) > 1}
    groups = {key: rows / np.linalg.norm(rows, axis=1)[:, None] for key, rows in groups.items()}
    shared = distinct.sparkSession.sparkContext.broadcast(groups)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, apart = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, 2.0)
            keys: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch.column("label").to_pylist(), batch.column("dims").to_pylist())):
                if key in shared.value:
                    keys.setdefault(key, []).append(i)
            for key, places in keys.items():
                rows = _matrix(batch.column("vector").take(pa.array(places)), kind)
                rows /= np.linalg.norm(rows, axis=1)[:, None]
                for part in np.array_split(np.arange(len(places)), len(places) * len(shared.value[key]) // _PIECE + 1):
                    distance = _distances(rows[part] @ shared.value[key].T)
                    cells[np.array(places)[part]] = distance.argmin(1)
                    apart[np.array(places)[part]] = distance.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(apart)],
                                             names=[*batch.schema.names, "cell", "distance"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    label = distinct.schema["label"].dataType.simpleString()
    centres = distinct.sparkSession.createDataFrame(
        [(*key, i, row.tolist()) for key, rows in groups.items() for i, row in enumerate(rows)],
        f"label {label}, dims int, cell int, centre array<double>")
    return distinct.mapInArrow(assign, f"{fields}, cell int, distance double"), centres


def _block_pairs(cells: DataFrame, least: float) -> DataFrame:
    """Every two blocks of a label between which a link is possible: label, dims, one, other."""
    blocks = cells.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))) \
        .withColumn("block", F.struct("cell", "part"))
    reach = float(_distances(np.float64(least))) + _SLACK
    apart = "sqrt(aggregate(zip_with(a.centre, b.centre, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x))"
    return blocks.alias("a").join(blocks.alias("b"), F.expr(f"""
        a.label = b.label and a.dims = b.dims and a.block <= b.block and (a.cell = b.cell
        or {apart} <= a.radius + b.radius + {reach})""")).select(
        "a.label", "a.dims", F.col("a.block").alias("one"), F.col("b.block").alias("other"))


def near_duplicates(vectors: DataFrame, least: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Links and components of similar vectors: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id, label and embedding (an array of numbers); other columns are
    ignored. Two vectors link if their labels are equal, their lengths too, and their cosine
    is at least ``least``. n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable over links, and kept marks the rows that have it. Every input
    row gives one result row. Rows without a label, and vectors that are null, empty, all
    zero or hold a null, infinite or undefined number, link with nothing; so do rows without
    a vec_id, whose component is null and which aren't kept. Rows that repeat a vec_id
    belong to one component. An empty table gives an empty result.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"
    rows = saved(_usable(vectors, kind), "usable-vectors")
    distinct = saved(rows.groupBy("digest", "label", "dims", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    placed, centres = _in_cells(distinct, kind, block)
    placed = saved(placed, "placed-vectors")
    cells = placed.groupBy("label", "dims", "cell").agg(
        F.ceil(F.count("*") / block).cast("int").alias("parts"), F.max("distance").alias("radius"))
    cells = saved(cells.join(centres, ["label", "dims", "cell"], "left"), "cells")
    pairs = saved(_block_pairs(cells, least), "block-pairs")
    ends = pairs.withColumn("block", F.explode(F.expr("array_distinct(array(one, other))")))
    dealt = placed.join(if_small(cells.select("label", "dims", "cell", "parts")), ["label", "dims", "cell"]) \
        .withColumn("block", F.struct("cell", F.expr("cast(pmod(hash(digest), parts) as int)").alias("part"))) \
        .join(if_small(ends), ["label", "dims", "block"]) \
        .select("label", "dims", "one", "other", "node", "copies", "vector", (F.col("block") == F.col("one")).alias("first"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        first = table["first"].to_numpy()
        alone = table["one"][0].as_py() == table["other"][0].as_py()
        if alone or first.any() and not first.all():
            count, root = block_links(_matrix(table["vector"].combine_chunks(), kind), table["copies"].to_numpy(), first, least)
        else:
            count, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        found = count > 0
        return pa.table({"node": nodes[found], "links": count[found], "root": nodes[root][found]})

    found = saved(dealt.groupBy("label", "dims", "one", "other").applyInArrow(
        compare, "node long, links long, root long"), "vector-links")
    components = connected(found.select("node", "root"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = saved(distinct.select("digest", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
                    .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("component_id")), "vector-components")
    linked = rows.select("vec_id", "digest").join(if_small(results), "digest")
    alone = vectors.filter(~F.expr(_USABLE)).select("vec_id", F.lit(0), "vec_id")
    return linked.select("vec_id", "n_links", "component_id").union(alone) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
