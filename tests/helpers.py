"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet
tables, or against rows computed in plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("members", "categories", "authors", "books", "loans", "loan_archive", "tokens",
          "audit_log", "daily_kpis", "request_log", "loan_requests", "write_requests")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def norm_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = norm_rows(df.collect())
    exp = norm_rows(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
