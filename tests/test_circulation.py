"""Batch checkout and return against a one-request-at-a-time model."""

import datetime as dt
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from shelfwise.plans import circulation as P
from tests.conftest import sf

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
AS_OF = dt.date(2025, 7, 1)


def rows(folder, t):
    return pq.read_table(f"{folder}/{t}.parquet").to_pylist()


def sequential_checkouts(folder, quota=5):
    members = rows(folder, "members")
    books = rows(folder, "books")
    live_m = {}
    for m in sorted(members, key=lambda m: m["id"]):
        if m["deleted_at"] is None and m["active"]:
            live_m.setdefault(m["uuid"].lower(), m)
    live_b = {}
    for b in sorted(books, key=lambda b: b["id"]):
        if b["deleted_at"] is None:
            live_b.setdefault(b["uuid"].lower(), b["id"])
    stock = {}
    for b in books:
        stock.setdefault(b["id"], b["copies_available"])
    active = {}
    for l in rows(folder, "loans"):
        if l["status"] in ("open", "overdue"):
            active[l["member_id"]] = active.get(l["member_id"], 0) + 1
    out = {}
    for r in sorted(rows(folder, "loan_requests"), key=lambda r: r["seq"]):
        if r["kind"] != "checkout":
            continue
        days = 14 if r["days"] in (None, 0) else r["days"]
        given = [u for u in (r["actor_uuid"], r["member_uuid"], r["book_uuid"]) if u is not None]
        if any(not UUID.fullmatch(u) for u in given) or not 1 <= days <= 90:
            out[r["seq"]] = ("invalid", None)
            continue
        borrower = (r["member_uuid"] or r["actor_uuid"]).lower()
        actor = live_m.get(r["actor_uuid"].lower())
        if r["member_uuid"] is not None and r["member_uuid"].lower() != r["actor_uuid"].lower() and \
                not (actor and actor["role"] in ("admin", "librarian")):
            out[r["seq"]] = ("forbidden", None)
            continue
        m = live_m.get(borrower)
        if m is None:
            out[r["seq"]] = ("not_found", 2)
            continue
        b = live_b.get((r["book_uuid"] or "").lower())
        if b is None:
            out[r["seq"]] = ("not_found", 1)
            continue
        if stock[b] < 1:
            out[r["seq"]] = ("conflict", 3)
        elif active.get(m["id"], 0) >= quota:
            out[r["seq"]] = ("conflict", 4)
        else:
            out[r["seq"]] = ("ok", 0)
            stock[b] -= 1
            active[m["id"]] = active.get(m["id"], 0) + 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checkout_matches_sequential(spark, scale):
    folder = sf(scale)
    exp = sequential_checkouts(folder)
    got = {r.seq: (r.outcome, r.code) for r in P.checkout_batch(spark, folder).collect()}
    assert got == exp


def test_checkout_stock_and_quota_interact(spark):
    from shelfwise.operators.circulation import settle_checkouts
    # books X (1 copy) and Y (2); member A holds 5 active loans, B none, C 4
    books = spark.createDataFrame([Row(id=1, copies_available=1), Row(id=2, copies_available=2)])
    loans = spark.createDataFrame([Row(member_id=m, status="open") for m, n in ((10, 5), (30, 4)) for _ in range(n)])
    reqs = spark.createDataFrame([Row(seq=1, member_id=10, book_id=1), Row(seq=2, member_id=20, book_id=1),
                                  Row(seq=3, member_id=30, book_id=1), Row(seq=4, member_id=10, book_id=1),
                                  Row(seq=5, member_id=30, book_id=2), Row(seq=6, member_id=30, book_id=2)])
    got = {r.seq: r.accepted for r in settle_checkouts(reqs, loans, books).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False}


def sequential_returns(folder):
    loans = rows(folder, "loans")
    by_uuid = {}
    for l in sorted(loans, key=lambda l: l["id"]):
        by_uuid.setdefault(l["uuid"].lower(), dict(l))
    books = {}
    for b in rows(folder, "books"):
        books.setdefault(b["id"], dict(b))
    out = {}
    for r in sorted(rows(folder, "loan_requests"), key=lambda r: r["seq"]):
        if r["kind"] != "return":
            continue
        u = r["loan_uuid"]
        if u is None or not UUID.fullmatch(u):
            out[r["seq"]] = ("invalid", None)
            continue
        l = by_uuid.get(u.lower())
        if l is None:
            out[r["seq"]] = ("not_found", None)
        elif l["status"] == "returned":
            out[r["seq"]] = ("conflict", None)
        elif l["book_id"] in books and books[l["book_id"]]["copies_available"] == books[l["book_id"]]["copies_total"]:
            out[r["seq"]] = ("conflict", None)
        else:
            late = 0 if l["due_date"] is None else max((AS_OF - l["due_date"]).days, 0)
            fee = (Decimal(late) * Decimal("0.50")).quantize(Decimal("0.01"))
            out[r["seq"]] = ("ok", fee)
            l["status"] = "returned"
            if l["book_id"] in books:
                books[l["book_id"]]["copies_available"] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_matches_sequential(spark, scale):
    folder = sf(scale)
    exp = sequential_returns(folder)
    got = {r.seq: (r.outcome, r.fee) for r in P.return_batch(spark, folder).collect()}
    assert got == exp


def test_checkout_writes_consistent_tables(spark, tmp_path):
    folder = sf("sf0.01")
    from shelfwise.sources.tables import load
    out = str(tmp_path)
    res = P.checkout_batch(spark, folder, out=out)
    ok = res.filter("outcome = 'ok'").count()
    before = load(spark, folder, "loans").count()
    assert load(spark, out, "loans").count() == before + ok
    s0 = load(spark, folder, "books").agg({"copies_available": "sum"}).first()[0]
    s1 = load(spark, out, "books").agg({"copies_available": "sum"}).first()[0]
    assert s0 - s1 == ok
    audit = load(spark, out, "audit_log")
    assert audit.count() == load(spark, folder, "audit_log").count() + 2 * ok
    assert audit.select("id").distinct().count() == audit.count()
