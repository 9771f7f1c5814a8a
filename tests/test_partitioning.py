"""Order-dependent operators give the same result however the input is
partitioned, and with hot keys split across many buckets."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import requests as Rq
from shelfwise.operators.ordering import previous_value, running_sums
from shelfwise.sources.tables import load
from tests.conftest import sf
from tests.helpers import norm_rows


@pytest.mark.parametrize("parts", [1, 13])
def test_traffic_operators_ignore_partitioning(spark, parts):
    log = load(spark, sf("sf0.01"), "request_log")
    shuffled = log.repartition(parts, F.rand(7))
    for op in (Rq.client_sessions, Rq.flag_bursts, Rq.requests_in_flight):
        assert norm_rows(op(log).collect()) == norm_rows(op(shuffled).collect()), op.__name__


def test_bucket_width_does_not_change_running_values(spark):
    # one hot key with most rows, spread over many small buckets, and a cold key
    rows = [("hot", i, i % 3) for i in range(500)] + [("cold", i * 7, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, s long, v long")
    wide = running_sums(df, ["k"], "s", {"r": "v"}, 1 << 30)
    narrow = running_sums(df, ["k"], "s", {"r": "v"}, 16)
    assert norm_rows(wide.collect()) == norm_rows(narrow.collect())
    p1 = previous_value(df, ["k"], "s", "s", "p", 1 << 30)
    p2 = previous_value(df, ["k"], "s", "s", "p", 16)
    assert norm_rows(p1.collect()) == norm_rows(p2.collect())
    exp = {}
    for k in ("hot", "cold"):
        tot = 0
        for key, s, v in sorted(r for r in rows if r[0] == k):
            tot += v
            exp[(key, s)] = tot
    assert {(r.k, r.s): r.r for r in narrow.collect()} == exp


def test_previous_order_value_needs_no_tiebreak(spark):
    # equal order values, a bucket with one row, a later bucket after a gap, and rows without key or order
    rows = [("a", 3, "x"), ("a", 3, "y"), ("a", 9, "x"), ("a", 40, "x"), ("b", 5, "x"), (None, 1, "x"), ("b", None, "x")]
    df = previous_value(spark.createDataFrame(rows, "k string, s long, name string"), ["k"], "s", "s", "p", 8, ["name"])
    assert sorted((r.k, r.s, r.name, r.p) for r in df.collect()) == [
        ("a", 3, "x", None), ("a", 3, "y", 3), ("a", 9, "x", 3), ("a", 40, "x", 9), ("b", 5, "x", None)]
    assert "max_by" not in df._jdf.queryExecution().executedPlan().toString()
