"""Traffic jobs over the request log (batch form)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.routes import ROUTES
from shelfwise.operators import requests as Rq
from shelfwise.sources.tables import load


def classify_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Severity and route pattern per logged line."""
    return Rq.classify_requests(load(spark, folder, "request_log"))


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-throttled requests per hour, method, route and status."""
    return Rq.request_counts(load(spark, folder, "request_log"))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative latency histogram per method and route."""
    return Rq.latency_histogram(load(spark, folder, "request_log"))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 latency per route and day."""
    return Rq.latency_quantiles(load(spark, folder, "request_log"))


def distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clients per route and day."""
    return Rq.distinct_clients(load(spark, folder, "request_log"))


def hot_clients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest clients and their throttled requests."""
    return Rq.hot_clients(load(spark, folder, "request_log"), k)


def client_sessions(spark: SparkSession, folder: str, gap_seconds: int = 180) -> DataFrame:
    """Per-client activity spans closed by an idle gap."""
    return Rq.client_sessions(load(spark, folder, "request_log"), gap_seconds)


def requests_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and closing concurrency per second."""
    return Rq.requests_in_flight(load(spark, folder, "request_log"))


def flag_bursts(spark: SparkSession, folder: str, rate: int = 10, burst: int = 20) -> DataFrame:
    """Requests a per-client token bucket would refuse."""
    return Rq.flag_bursts(load(spark, folder, "request_log"), rate, burst)


def _route_case(method: str = "method", path: str = "path") -> str:
    arms = []
    for methods, pattern in ROUTES:
        rx = "/".join("[^/]+" if p == "{id}" else re.escape(p) for p in pattern.split("/"))
        ms = ", ".join(f"'{m}'" for m in methods)
        arms.append(f"WHEN {method} IN ({ms}) AND regexp_full_match({path}, '{rx}') THEN '{pattern}'")
    return "CASE " + " ".join(arms) + " ELSE 'unknown' END"


ROUTE_SQL = _route_case()

CLASSIFY_REQUESTS_SQL = f"""
SELECT request_id, CASE WHEN status = 0 THEN 200 ELSE status END AS status,
       CASE WHEN status >= 500 THEN 'error' WHEN status >= 400 THEN 'warn' ELSE 'info' END AS severity,
       {ROUTE_SQL} AS route
FROM request_log
"""

_DISTINCT = "(SELECT DISTINCT ON (request_id) * FROM request_log WHERE status <> 429)"

REQUEST_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, method, {ROUTE_SQL} AS route,
       CASE WHEN status = 0 THEN 200 ELSE status END AS status, CAST(COUNT(*) AS BIGINT) AS requests
FROM {_DISTINCT} GROUP BY ALL
"""


def _histogram_sql() -> str:
    arms = []
    for b in Rq.LATENCY_BOUNDS:
        ns = int(round(float(b) * 1e9))
        arms.append(f"SELECT '{b}' AS le, {ns} AS ns")
    arms.append("SELECT '+Inf', 9223372036854775807")
    bounds = " UNION ALL ".join(arms)
    return f"""
WITH d AS (SELECT method, {ROUTE_SQL} AS route, duration_ns FROM {_DISTINCT}),
g AS (SELECT method, route, SUM(duration_ns) / 1e9 AS sum_seconds, CAST(COUNT(*) AS BIGINT) AS count
      FROM d GROUP BY ALL),
b AS ({bounds})
SELECT g.method, g.route, b.le,
       CAST((SELECT COUNT(*) FROM d WHERE d.method = g.method AND d.route = g.route
             AND d.duration_ns <= b.ns) AS BIGINT) AS bucket, g.sum_seconds, g.count
FROM g, b
"""


LATENCY_HISTOGRAM_SQL = _histogram_sql()

HOT_CLIENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM request_log),
c AS (SELECT client, CAST(COUNT(*) AS BIGINT) AS requests,
             CAST(COUNT(*) FILTER (WHERE status = 429) AS BIGINT) AS throttled FROM d GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INTEGER) AS rank, client, requests, throttled
FROM c ORDER BY requests DESC, client LIMIT 10
"""
