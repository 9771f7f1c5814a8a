"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step: every node hands its smallest neighbour to its larger
    neighbours (``large``), or to itself and its smaller ones."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    near = both if large else both.filter("v < u")
    least = near.groupBy("u").agg(F.min("v").alias("least")) \
        .select("u", F.least("u", "least").alias("least"))
    if large:
        moved = both.filter("v > u").join(least, "u").select("v", "least")
    else:
        moved = near.join(least, "u").select("v", "least").union(least)
    return moved.toDF("a", "b").filter("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (two columns of numbers): node and
    component, its smallest node.

    Alternates large-star and small-star contractions until every component is a
    star around its smallest node. The edge table never grows and each round is
    written to the shared folder. Loops and repeated or null edges are ignored.
    """
    edges = saved(edges.toDF("a", "b").filter("a <> b").distinct(), "edges")
    state = None
    while True:
        edges = saved(_stars(_stars(edges, True), False), "edges")
        new = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
