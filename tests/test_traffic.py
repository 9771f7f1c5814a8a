import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import traffic as P
from tests.conftest import sf
from tests.helpers import assert_matches_sql

CASES = [(P.classify_requests, P.CLASSIFY_REQUESTS_SQL), (P.request_counts, P.REQUEST_COUNTS_SQL),
         (P.latency_histogram, P.LATENCY_HISTOGRAM_SQL), (P.hot_clients, P.HOT_CLIENTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_job_matches_sql(spark, job, sql, scale):
    folder = sf(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def _distinct(folder, keep_throttled=True):
    rows = pq.read_table(f"{folder}/request_log.parquet").to_pylist()
    seen = {}
    for r in rows:
        if not keep_throttled and r["status"] == 429:
            continue
        seen.setdefault(r["request_id"], r)
    return list(seen.values())


def _us(ts):
    import datetime as dt
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_client_sessions_match_sequential(spark, scale):
    folder = sf(scale)
    gap = 180_000_000
    by = defaultdict(list)
    for r in _distinct(folder):
        by[r["client"]].append(_us(r["ts"]))
    exp = set()
    for c, ts in by.items():
        ts.sort()
        s, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                exp.add((c, s, last + gap, n))
                s, last, n = t, t, 1
        exp.add((c, s, last + gap, n))
    got = {(r.client, _us(r.session_start), _us(r.session_end), r.requests)
           for r in P.client_sessions(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_in_flight_match_sweep(spark, scale):
    folder = sf(scale)
    events = []
    for r in _distinct(folder, keep_throttled=False):
        end = _us(r["ts"])
        events.append((end - r["duration_ns"] // 1000, 1))
        events.append((end, -1))
    events.sort()
    exp = {}
    run = 0
    i = 0
    while i < len(events):
        sec = events[i][0] // 1_000_000
        peak = run if events[i][0] > sec * 1_000_000 else None
        while i < len(events) and events[i][0] // 1_000_000 == sec:
            t = events[i][0]
            while i < len(events) and events[i][0] == t:
                run += events[i][1]
                i += 1
            peak = run if peak is None else max(peak, run)
        exp[sec] = (peak, run)
    got = {_us(r.second) // 1_000_000: (r.peak, r.at_end) for r in P.requests_in_flight(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flag_bursts_match_sequential(spark, scale):
    folder = sf(scale)
    by = defaultdict(list)
    for r in _distinct(folder):
        by[r["client"]].append((_us(r["ts"]), r["request_id"]))
    exp = {}
    for c, evs in by.items():
        evs.sort()
        tokens, prev = 20.0, None
        for t, rid in evs:
            if prev is not None:
                tokens = min(20.0, tokens + 10 * (t - prev) / 1e6)
            prev = t
            if tokens >= 1 - 1e-9:
                tokens -= 1
                exp[rid] = False
            else:
                exp[rid] = True
    got = {r.request_id: r.refused for r in P.flag_bursts(spark, folder).collect()}
    assert got == exp


def test_flag_bursts_refuse_a_burst(spark):
    import datetime as dt
    from pyspark.sql import Row
    from shelfwise.operators.requests import flag_bursts
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    # made-up log: 25 requests in one second, a pause of 0.25 s, then 3 more
    for i in range(25):
        rows.append(Row(request_id=f"a{i:02d}", client="c1", ts=base + dt.timedelta(milliseconds=10 * i)))
    for i in range(3):
        rows.append(Row(request_id=f"b{i}", client="c1", ts=base + dt.timedelta(milliseconds=490 + i)))
    rows.append(Row(request_id="a00", client="c1", ts=base))  # an exact repeat
    df = spark.createDataFrame(rows, "request_id string, client string, ts timestamp")
    got = {r.request_id: r.refused for r in flag_bursts(df, 10, 20, bucket_us=100_000).collect()}
    # 22 pass (each 10 ms refills 0.1 token), the last 3 are refused; 0.25 s later
    # 2.9 tokens let two more through
    assert [got[f"a{i:02d}"] for i in range(25)].count(True) == 3
    assert [got[f"b{i}"] for i in range(3)] == [False, False, True]


def test_flag_bursts_follow_requests_once(spark):
    import datetime as dt
    from shelfwise.operators.requests import flag_bursts
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    schema = "request_id string, client string, ts timestamp"
    # made-up log: a burst across the hour, a repeated line, and lines without a client or time
    rows = [(f"a{i:02d}", "c1", base + dt.timedelta(minutes=59, seconds=59, milliseconds=900 + 10 * i)) for i in range(25)]
    rows += [rows[3], ("n1", None, base), ("n2", "c1", None), ("b", "c2", base)]
    found = flag_bursts(spark.createDataFrame(rows, schema))
    got = sorted(map(tuple, found.collect()))
    assert [r[:2] for r in got] == [*((f"a{i:02d}", "c1") for i in range(25)), ("b", "c2")]
    assert [r[2] for r in got].count(True) == 3 and not got[-1][2]
    # The search for each client's previous request isn't repeated for the sums.
    assert "lag(t" not in found._jdf.queryExecution().executedPlan().toString()
    assert flag_bursts(spark.createDataFrame([], schema)).count() == 0


def test_quantiles_within_rank_tolerance(spark):
    folder = sf("sf0.01")
    groups = defaultdict(list)
    from tests.helpers import duck
    _, rows = duck(folder, f"SELECT CAST(ts AS DATE), {P.ROUTE_SQL}, duration_ns FROM "
                           "(SELECT DISTINCT ON (request_id) * FROM request_log WHERE status <> 429)")
    for day, route, ns in rows:
        groups[(day, route)].append(ns / 1e9)
    got = P.latency_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.day, r.route)])
        n = len(vals)
        assert r.requests == n
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (p, n)


def test_distinct_clients_exact_for_small_groups(spark):
    folder = sf("sf0.01")
    from tests.helpers import duck
    _, rows = duck(folder, f"SELECT CAST(ts AS DATE), {P.ROUTE_SQL}, COUNT(DISTINCT client) FROM request_log GROUP BY ALL")
    exp = {(d, r): n for d, r, n in rows}
    got = {(r.day, r.route): r.clients for r in P.distinct_clients(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, n in exp.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_day_and_hour_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F
    from tests.helpers import norm_rows
    from shelfwise.plans import maintenance
    folder = sf("sf0.01")

    def run():
        counts = P.request_counts(spark, folder).withColumn("window_start", F.unix_micros("window_start"))
        others = [P.latency_quantiles, P.distinct_clients, maintenance.audit_activity]
        return [norm_rows(counts.collect())] + [norm_rows(j(spark, folder).collect()) for j in others]

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
