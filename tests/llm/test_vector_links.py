"""Near-duplicate vectors against all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from shelfwise.llm import vector_links
from shelfwise.llm.vector_links import near_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int, component long, digest string, n_links int"


@pytest.fixture(scope="module")
def rows():
    """Lone vectors, families of near copies, exact and scaled copies, a chain, and odd rows."""
    random = np.random.default_rng(3)
    made = random.normal(size=(250, 12))
    for i in range(100, 200):
        made[i] = made[i % 3] + random.normal(size=12) * random.choice([0.02, 0.12, 0.2])
    made[200:220] = made[5]
    made[220:230] = made[6] * np.arange(1, 11)[:, None]
    for i in range(230, 250):  # neighbours link, the ends don't
        made[i] = [math.cos(i * 0.15), math.sin(i * 0.15), *[0] * 10]
    found = [(i, row.tolist(), i % 2 if i < 200 else 0) for i, row in enumerate(made)]
    odd = [None, [], [0.0] * 12, [1.0, None], [math.nan] * 12, [math.inf] * 12, [1.0], [2.0], [1.0, 0.0]]
    found += [(300 + i, v, 0) for i, v in enumerate(odd)]
    return found + [(320, [1.0], None), (321, [1.0], None)]


def all_pairs(rows, least=0.98):
    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    partners = {i: [] for i, _, _ in rows}
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if usable(v, label)]
    for i, a, one in good:
        partners[i] = [j for j, b, other in good if i != j and one == other and len(a) == len(b) and a @ b >= least]
    component = {i: i for i in partners}
    while True:
        new = {i: min([component[i], *(component[j] for j in found)]) for i, found in partners.items()}
        if new == component:
            return {i: (len(found), component[i], component[i] == i) for i, found in partners.items()}
        component = new


@pytest.mark.parametrize("block", [16_384, 20])
def test_links_equal_all_pairs(spark, rows, block):
    df = spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], SCHEMA).repartition(3)
    got = near_duplicates(df, block=block).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: tuple(r)[1:] for r in got} == all_pairs(rows)


@pytest.mark.parametrize("share", [1, 0.4])
@pytest.mark.parametrize("piece", [1 << 21, 1000])
def test_vectors_go_down_the_tree_together(monkeypatch, share, piece):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(600, 24))
    vectors[300:] = vectors[random.integers(0, 20, 300)] + random.normal(size=(300, 24)) * 0.1
    copies, first = random.integers(1, 4, 600), random.random(600) < share
    steps = []
    monkeypatch.setattr(vector_links, "_PIECE", piece)
    monkeypatch.setattr(vector_links._Links, "add", lambda self, a, b, add=vector_links._Links.add: steps.append(add(self, a, b)))
    count, root = vector_links.block_links(vectors, copies, first, 0.98)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98) & ~np.eye(600, dtype=bool)
    if share < 1:
        links &= first[:, None] != first
    assert links.sum() > 1000 and (count == links @ copies).all()
    assert all(root[i] == root[j] for i, j in np.argwhere(links)) and (root <= np.arange(600)).all()
    if piece > 600 * 600:  # a step for each ball, not for each pair of balls
        assert len(steps) < len(vectors)


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    again = [(7, [1.0, 2.0], 1), (7, [1.0, 2.0], 1), (7, [2.0, -1.0], 1), (None, [1.0, 2.0], 1)]
    got = near_duplicates(spark.createDataFrame(again, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (7, 1, 7, True), (7, 1, 7, True), (7, 0, 7, True), (None, 0, None, False)]))
