"""Traffic metrics over the shipped request log.

The log has exact repeats (same request_id), late lines and one crawler client
sending a large share of all requests. Every job counts distinct requests:
rows are projected to the columns a job needs and de-duplicated on
request_id (hash-partitioned, so no client or route is hot there); per-client
order-dependent work splits each client's timeline into time buckets so the
crawler is spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.functions.keys import utc_day, utc_hour
from shelfwise.functions.routes import effective_status, route_of, severity
from shelfwise.operators.ordering import previous_value, running_sum

THROTTLED = 429
HOUR_US = 3_600_000_000
# Latency histogram bounds in seconds, as labels, and in nanoseconds.
LATENCY_BOUNDS = ("0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10")


def distinct_requests(log: DataFrame, *cols: str) -> DataFrame:
    """One row per request_id with the given columns (repeats are identical)."""
    keep = ["request_id", *[c for c in cols if c != "request_id"]]
    return log.select(*keep).dropDuplicates(["request_id"])


def classify_requests(log: DataFrame) -> DataFrame:
    """Severity and route pattern of every logged line (repeats kept)."""
    st = effective_status("status")
    return log.select("request_id", st.alias("status"), severity(st).alias("severity"),
                      route_of("method", "path").alias("route"))


def request_counts(log: DataFrame) -> DataFrame:
    """Distinct non-throttled requests per UTC hour, method, route and status."""
    d = distinct_requests(log.filter(F.col("status") != THROTTLED), "ts", "method", "path", "status")
    return d.groupBy(utc_hour("ts").alias("window_start"), "method",
                     route_of("method", "path").alias("route"),
                     effective_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("requests"))


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative latency buckets, sum and count of seconds per method and route."""
    d = distinct_requests(log.filter(F.col("status") != THROTTLED), "method", "path", "duration_ns")
    bounds_ns = [int(round(float(b) * 1e9)) for b in LATENCY_BOUNDS]
    aggs = [F.count_if(F.col("duration_ns") <= F.lit(ns)).alias(f"b{i}") for i, ns in enumerate(bounds_ns)]
    g = d.groupBy("method", route_of("method", "path").alias("route")).agg(
        *aggs, F.sum("duration_ns").alias("_ns"), F.count(F.lit(1)).alias("count"))
    buckets = F.array(*[F.struct(F.lit(lbl).alias("le"), F.col(f"b{i}").alias("bucket"))
                        for i, lbl in enumerate(LATENCY_BOUNDS)],
                      F.struct(F.lit("+Inf").alias("le"), F.col("count").alias("bucket")))
    return g.select("method", "route", F.inline(buckets),
                    (F.col("_ns") / F.lit(1e9)).alias("sum_seconds"), "count")


def latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per route and UTC day. Each group
    keeps a bounded quantile sketch (rank error n/accuracy), never its rows."""
    d = distinct_requests(log.filter(F.col("status") != THROTTLED), "ts", "method", "path", "duration_ns")
    q = F.percentile_approx(F.col("duration_ns") / F.lit(1e9), [0.5, 0.95, 0.99], accuracy)
    g = d.groupBy(utc_day("ts").alias("day"), route_of("method", "path").alias("route")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return g.select("day", "route", "requests", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def distinct_clients(log: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Distinct clients per route and UTC day, from a theta sketch per group. The
    count is exact up to the sketch's size and off by about 1 % beyond."""
    g = log.select(utc_day("ts").alias("day"), route_of("method", "path").alias("route"), "client")
    return g.groupBy("day", "route").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("client", log2_entries)).cast("bigint").alias("clients"))


def hot_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the most distinct requests, with their throttled count."""
    d = distinct_requests(log, "client", "status")
    per = d.groupBy("client").agg(F.count(F.lit(1)).alias("requests"),
                                   F.count_if(F.col("status") == THROTTLED).alias("throttled"))
    top = per.orderBy(F.col("requests").desc(), F.col("client").asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("client").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client", "requests", "throttled")


def _micros(c: Column | str) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def client_sessions(log: DataFrame, gap_seconds: int = 180, bucket_us: int = HOUR_US) -> DataFrame:
    """Activity spans per client closed by ``gap_seconds`` idle seconds.

    Sessions are first cut inside (client, hour) buckets, then the few local
    sessions per client are stitched across bucket edges, so a client with a
    large share of the log is still spread over many tasks."""
    gap = gap_seconds * 1_000_000
    d = distinct_requests(log, "client", "ts").select("client", "request_id", _micros("ts").alias("t"))
    d = d.withColumn("_bk", F.floor(F.col("t") / F.lit(bucket_us)))
    w = Window.partitionBy("client", "_bk").orderBy("t", "request_id")
    d = d.withColumn("_prev", F.lag("t").over(w))
    d = d.withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("t") - F.col("_prev") >= gap), 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = d.groupBy("client", "_bk", "_local").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n"))
    wc = Window.partitionBy("client").orderBy("s")
    local = local.withColumn("_pe", F.lag("e").over(wc))
    local = local.withColumn("_new", F.when(F.col("_pe").isNull() | (F.col("s") - F.col("_pe") >= gap), 1).otherwise(0))
    local = local.withColumn("_sid", F.sum("_new").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    s = local.groupBy("client", "_sid").agg(F.min("s").alias("s"), F.max("e").alias("e"),
                                            F.sum("n").alias("requests"))
    return s.select("client", F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros(F.col("e") + F.lit(gap)).alias("session_end"),
                    F.col("requests").cast("bigint").alias("requests"))


def requests_in_flight(log: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Peak and closing concurrency for every UTC second in which a request
    starts or ends. A request runs from ts - duration (microseconds,
    truncated) inclusive to ts exclusive.

    Each second is summarised alone (net change and the highest running value
    reached inside it); the running total carried into each second is a
    prefix sum over seconds computed per hour bucket plus hour offsets."""
    d = distinct_requests(log.filter(F.col("status") != THROTTLED), "ts", "duration_ns")
    end = _micros("ts")
    start = end - F.floor(F.col("duration_ns") / F.lit(1000)).cast("bigint")
    ev = d.select(F.explode(F.array(F.struct(start.alias("t"), F.lit(1).alias("delta")),
                                    F.struct(end.alias("t"), F.lit(-1).alias("delta")))).alias("e")) \
        .select("e.t", "e.delta")
    ev = ev.withColumn("sec", F.floor(F.col("t") / F.lit(1_000_000)).cast("bigint"))
    # all changes of one instant count at once: a request ending at t is not running at t
    ev = ev.groupBy("sec", "t").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("sec").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_run", F.sum("delta").over(w))
    per = ev.groupBy("sec").agg(F.sum("delta").alias("net"), F.max("_run").alias("local_max"),
                                F.min("t").alias("first_t"))
    per = running_sum(per, [], "sec", "net", "carried", bucket_us // 1_000_000, inclusive=False)
    idle_start = F.when(F.col("first_t") > F.col("sec") * 1_000_000, F.col("carried"))
    return per.select(F.timestamp_seconds("sec").alias("second"),
                      F.greatest(F.col("carried") + F.col("local_max"), idle_start).cast("bigint").alias("peak"),
                      (F.col("carried") + F.col("net")).cast("bigint").alias("at_end"))


def token_bucket_batches(batches, rate: int, burst: int):
    """Run token buckets over batches sorted by (client, segment, ts,
    request_id); every segment starts with a full bucket. Tokens are counted
    in millionths so refills are exact integers. State carries across batch
    boundaries of the partition."""
    cap = burst * 1_000_000
    one = 1_000_000
    key = None
    tokens = cap
    prev = 0
    for pdf in batches:
        clients = pdf["client"].tolist()
        segs = pdf["_seg"].tolist()
        ts = pdf["t"].tolist()
        refused = []
        for c, g, t in zip(clients, segs, ts):
            if (c, g) != key:
                key, tokens = (c, g), cap
            else:
                tokens = min(cap, tokens + rate * (t - prev))
            prev = t
            if tokens >= one:
                tokens -= one
                refused.append(False)
            else:
                refused.append(True)
        yield pd.DataFrame({"request_id": pdf["request_id"], "client": pdf["client"], "refused": refused})


def flag_bursts(log: DataFrame, rate: int = 10, burst: int = 20, bucket_us: int = HOUR_US) -> DataFrame:
    """Requests a per-client token bucket (``rate`` per second, ``burst``
    deep, starting full) would have refused.

    After an idle gap of at least burst/rate seconds the bucket is full again
    whatever came before, so each client's timeline splits exactly into
    independent segments there. Segments are hash-partitioned (a busy client's
    segments spread over many tasks), sorted inside each partition and run in
    one pass per partition."""
    d = distinct_requests(log, "client", "ts").select("client", "request_id", _micros("ts").alias("t"))
    refill_us = -(-burst * 1_000_000 // rate)
    d = previous_value(d, ["client"], "t", "t", "_prev", bucket_us, tiebreak=["request_id"])
    d = d.withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("t") - F.col("_prev") >= refill_us), 1)
                     .otherwise(0)).drop("_prev")
    # The sums read these rows twice; without a copy, all steps so far would run twice, exchanges included.
    path = scratch_path(d.sparkSession, "request-segments")
    d.write.parquet(path)
    d = d.sparkSession.read.schema(d.schema).parquet(path)
    d = running_sum(d, ["client"], "t", "_new", "_seg", bucket_us, tiebreak=["request_id"])
    ordered = (d.select("client", "_seg", "request_id", "t")
               .repartition("client", "_seg")
               .sortWithinPartitions("client", "_seg", "t", "request_id"))
    return ordered.mapInPandas(lambda it: token_bucket_batches(it, rate, burst),
                               "request_id string, client string, refused boolean")
