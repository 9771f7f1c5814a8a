"""Batch checkout and return.

Requests settle as if one by one in ``seq`` order. For returns the order only
matters within one loan and one book, so a per-loan minimum and a per-book
rank decide everything in one pass. Checkouts are harder: stock (per book)
and quota (per member) interact, and a request refused for quota must not use
up a copy. They are settled in rounds. For each undecided request, ``lo``
counts earlier accepted requests and ``hi`` earlier accepted-or-undecided
ones, for its book and for its member. A request is refused when a ``lo``
has reached capacity and accepted when both ``hi`` are below capacity; the
earliest undecided request always settles, so the loop ends, and in practice
after a few rounds. Each round's state is checkpointed to the shared
checkpoint folder, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpoint_root
from shelfwise.functions.checks import is_uuid
from shelfwise.functions.keys import derived_uuid
from shelfwise.functions.money import DAILY_RATE, DEFAULT_LOAN_DAYS, QUOTA, days_late, fee_for
from shelfwise.operators import audit as A
from shelfwise.operators.lookups import actors, match_uuids
from shelfwise.operators.ordering import global_rank, rank_in_order, running_sum, running_sums
from shelfwise.schemas import ACTIVE_STATUSES, LOANS, STAFF_ROLES

SEQ_BUCKET = 1 << 20
MAX_DAYS = 90


def _uuid_ok(c: str) -> Column:
    return F.col(c).isNull() | is_uuid(c)


def _index(table: DataFrame, live_cond: Column | None, cols: list[str], prefix: str,
           keys: DataFrame, key_col: str) -> DataFrame:
    t = table if live_cond is None else table.filter(live_cond)
    return match_uuids(t, keys, key_col).groupBy(F.col("_u").alias(f"{prefix}_u")).agg(
        *[F.min(c).alias(f"{prefix}_{c}") for c in cols])


def checkout_static(requests: DataFrame, members: DataFrame, books: DataFrame,
                    clamp: bool = False) -> DataFrame:
    """Outcomes that do not depend on other requests: invalid, forbidden,
    borrower not found (code 2), book not found (code 1). Adds member_id,
    book_id and days for the rest. A missing or zero duration means 14 days;
    other durations outside 1-90 are invalid, or with ``clamp`` become 14
    (below 1) or 90 (above 90)."""
    days = F.col("days")
    if clamp:
        eff_days = (F.when(days.isNull() | (days < 1), F.lit(DEFAULT_LOAN_DAYS))
                    .when(days > MAX_DAYS, F.lit(MAX_DAYS)).otherwise(days))
    else:
        eff_days = F.when(days.isNull() | (days == 0), F.lit(DEFAULT_LOAN_DAYS)).otherwise(days)
    d = requests.withColumn("days_eff", eff_days).withColumn(
        "borrower", F.coalesce(F.col("member_uuid"), F.col("actor_uuid")))
    a = actors(members, d)
    d = d.join(a, F.lower(d["actor_uuid"]) == a["_actor"], "left")
    live_m = _index(members, F.col("deleted_at").isNull() & F.col("active"), ["id"], "m", d, "borrower")
    live_b = _index(books, F.col("deleted_at").isNull(), ["id"], "b", d, "book_uuid")
    d = d.join(live_m, F.lower(d["borrower"]) == live_m["m_u"], "left")
    d = d.join(live_b, F.lower(d["book_uuid"]) == live_b["b_u"], "left")
    for_other = F.col("member_uuid").isNotNull() & (F.lower("member_uuid") != F.lower("actor_uuid"))
    invalid = ~(_uuid_ok("actor_uuid") & _uuid_ok("member_uuid") & _uuid_ok("book_uuid")) \
        | ~F.col("days_eff").between(1, MAX_DAYS)
    forbidden = for_other & ~F.coalesce(F.col("actor_role").isin(*STAFF_ROLES), F.lit(False))
    outcome = (F.when(invalid, F.struct(F.lit("invalid").alias("o"), F.lit(None).cast("int").alias("c")))
               .when(forbidden, F.struct(F.lit("forbidden").alias("o"), F.lit(None).cast("int").alias("c")))
               .when(F.col("m_id").isNull(), F.struct(F.lit("not_found").alias("o"), F.lit(2).alias("c")))
               .when(F.col("b_id").isNull(), F.struct(F.lit("not_found").alias("o"), F.lit(1).alias("c"))))
    return d.select("seq", "requested_at", F.col("m_id").alias("member_id"), F.col("b_id").alias("book_id"),
                    F.col("days_eff").alias("days"), outcome.alias("_static"))


def _settle_round(d: DataFrame) -> DataFrame:
    """One round: state 'A' accepted, 'U' undecided (rejected rows are gone)."""
    acc = F.when(F.col("state") == "A", 1).otherwise(0)
    d = d.withColumn("_acc", acc).withColumn("_any", F.lit(1))
    for key, tag in (("book_id", "b"), ("member_id", "m")):
        d = running_sums(d, [key], "seq", {f"lo_{tag}": "_acc", f"hi_{tag}": "_any"}, SEQ_BUCKET,
                         inclusive=False)
    refuse = (F.col("lo_b") >= F.col("stock")) | (F.col("lo_m") >= F.col("room"))
    accept = (F.col("hi_b") < F.col("stock")) & (F.col("hi_m") < F.col("room"))
    state = (F.when(F.col("state") == "A", F.lit("A")).when(refuse, F.lit("R"))
             .when(accept, F.lit("A")).otherwise(F.lit("U")))
    return d.withColumn("state", state).select("seq", "member_id", "book_id", "stock", "room", "state")


def settle_checkouts(cands: DataFrame, loans: DataFrame, books: DataFrame,
                     quota: int = QUOTA) -> DataFrame:
    """(seq, accepted) for candidate requests (seq, member_id, book_id)
    against current stock and the quota. Rounds go on until every request is
    settled; each settles at least the earliest one left."""
    spark = cands.sparkSession
    checkpoint_root(spark)
    # only the members and books the batch names (semi joins with the small request side)
    active = (loans.filter(F.col("status").isin(*ACTIVE_STATUSES))
              .join(cands.select("member_id"), "member_id", "left_semi")
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("_active")))
    stock = (books.select(F.col("id").alias("book_id"), "copies_available")
             .join(cands.select("book_id"), "book_id", "left_semi")
             .groupBy("book_id").agg(F.min("copies_available").alias("stock")))
    d = (cands.join(stock, "book_id", "left").join(active, "member_id", "left")
         .select("seq", "member_id", "book_id", F.coalesce("stock", F.lit(0)).alias("stock"),
                 (F.lit(quota) - F.coalesce("_active", F.lit(0))).alias("room"),
                 F.lit("U").alias("state")))
    decided, before = [], None
    while True:
        d = _settle_round(d).checkpoint()
        decided.append(d.filter(F.col("state") == "R").select("seq", F.lit(False).alias("accepted")))
        d = d.filter(F.col("state") != "R")
        left = d.filter(F.col("state") == "U").count()
        if not left:
            break
        if left == before:
            raise RuntimeError(f"{left} checkout requests cannot be settled")
        before = left
    out = d.select("seq", F.lit(True).alias("accepted"))
    for r in decided:
        out = out.unionByName(r)
    return out


def checkout_batch(requests: DataFrame, loans: DataFrame, archive: DataFrame, members: DataFrame,
                   books: DataFrame, as_of: dt.date, now: dt.datetime, quota: int = QUOTA,
                   actor: str = "", clamp: bool = False) -> dict[str, DataFrame]:
    """Admit checkout requests in order. Returns outcomes (seq, outcome,
    code), the next loans and books, and the new audit rows (ids unassigned)."""
    st = checkout_static(requests, members, books, clamp)
    cands = st.filter(F.col("_static").isNull()).select("seq", "member_id", "book_id", "days", "requested_at")
    settled = settle_checkouts(cands.select("seq", "member_id", "book_id"), loans, books, quota)
    c = cands.join(settled, "seq")
    # code 3 or 4 for refused requests from the final accepted counts
    c = running_sum(c, ["book_id"], "seq", F.when(F.col("accepted"), 1).otherwise(0), "acc_before",
                    SEQ_BUCKET, inclusive=False)
    stock = (books.select(F.col("id").alias("book_id"), "copies_available")
             .join(c.select("book_id"), "book_id", "left_semi")
             .groupBy("book_id").agg(F.min("copies_available").alias("stock")))
    c = c.join(stock, "book_id", "left")
    code = F.when(F.col("accepted"), 0).when(F.col("acc_before") >= F.coalesce("stock", F.lit(0)), 3).otherwise(4)
    c = c.withColumn("code", code).checkpoint()
    outcomes = st.filter(F.col("_static").isNotNull()).select(
        "seq", F.col("_static.o").alias("outcome"), F.col("_static.c").alias("code")).unionByName(
        c.select("seq", F.when(F.col("code") == 0, "ok").otherwise("conflict").alias("outcome"),
                 F.col("code").cast("int").alias("code")))
    ok = c.filter(F.col("accepted"))
    top = loans.select("id").unionByName(archive.select("id")).select(
        F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    ok = global_rank(ok, "seq", "_r", SEQ_BUCKET).withColumn("id", top + F.col("_r")).checkpoint()
    ts = F.lit(now).cast("timestamp")
    new_loans = ok.select("id", derived_uuid("loans", F.col("id")).alias("uuid"), "member_id", "book_id",
                          F.lit(as_of).alias("loan_date"), F.date_add(F.lit(as_of), F.col("days").cast("int")).alias("due_date"),
                          F.lit(None).cast("date").alias("return_date"), F.lit("open").alias("status"),
                          F.lit(Decimal("0.00")).cast("decimal(8,2)").alias("fee"),
                          ts.alias("created_at"), ts.alias("updated_at"))
    taken = ok.groupBy("book_id").agg(F.count(F.lit(1)).alias("_taken"))
    nb = books.join(taken, books["id"] == taken["book_id"], "left")
    changed = F.col("_taken").isNotNull()
    next_books = nb.withColumns({
        "copies_available": F.col("copies_available") - F.coalesce("_taken", F.lit(0)),
        "updated_at": F.when(changed, ts).otherwise(F.col("updated_at"))}).select(books.columns)
    # one books UPDATE per accepted checkout, with the stock before and after it
    k = rank_in_order(ok.select("seq", "book_id"), ["book_id"], "seq", "_k", SEQ_BUCKET)
    bk = k.join(books.select(F.col("id").alias("book_id"), "title", "copies_available", "price"), "book_id")
    old = F.struct("title", (F.col("copies_available") - F.col("_k") + 1).alias("copies_available"), "price")
    new = F.struct("title", (F.col("copies_available") - F.col("_k")).alias("copies_available"), "price")
    book_audit = bk.select(*A.audit_rows("books", "UPDATE", F.col("book_id"), F.to_json(old, A.JSON_OPTS),
                                         F.to_json(new, A.JSON_OPTS), actor, now))
    loan_audit = new_loans.select(*A.audit_rows("loans", "INSERT", F.col("id"), None,
                                                A.image("", A.LOAN_INSERT), actor, now))
    return {"outcomes": outcomes, "loans": loans.unionByName(new_loans.select(LOANS.fieldNames())),
            "books": next_books, "audit": loan_audit.unionByName(book_audit)}


def return_batch(requests: DataFrame, loans: DataFrame, books: DataFrame, as_of: dt.date,
                 now: dt.datetime, rate: Decimal = DAILY_RATE, actor: str = "") -> dict[str, DataFrame]:
    """Close the loans named by return requests (seq, loan_uuid). Returns
    outcomes (seq, outcome, fee), next loans and books and new audit rows."""
    idx = match_uuids(loans, requests, "loan_uuid").groupBy("_u").agg(
        F.min_by(F.struct("id", "book_id", "status", "due_date", "return_date", "fee"), F.col("id")).alias("_l"))
    d = requests.join(idx, F.lower(requests["loan_uuid"]) == idx["_u"], "left").select(
        "seq", "loan_uuid", "_l.*")
    valid = is_uuid("loan_uuid")
    active = F.col("status").isin(*ACTIVE_STATUSES)
    live = d.filter(valid & F.col("id").isNotNull() & active)
    first = live.groupBy("id").agg(F.min("seq").alias("_first"))
    live = live.join(first, "id").filter(F.col("seq") == F.col("_first")).drop("_first")
    live = rank_in_order(live, ["book_id"], "seq", "_k", SEQ_BUCKET)
    bstate = (books.select(F.col("id").alias("book_id"), "copies_total", "copies_available")
              .join(live.select("book_id"), "book_id", "left_semi")
              .groupBy("book_id").agg(F.min("copies_total").alias("_total"),
                                      F.min("copies_available").alias("_avail")))
    live = live.join(bstate, "book_id", "left")
    room = F.col("_total") - F.col("_avail")
    ok_cond = F.col("_total").isNull() | (room < 0) | (F.col("_k") <= room)
    fee = fee_for(days_late(F.col("due_date"), F.lit(as_of)), rate)
    live = live.withColumn("_ok", ok_cond).withColumn("_fee", fee)
    # the settled returns feed outcomes, next tables and audit rows: materialise once
    okd = live.filter("_ok").checkpoint()
    d = d.checkpoint()
    outcome = (F.when(~valid, F.lit("invalid")).when(F.col("id").isNull(), F.lit("not_found"))
               .when(F.col("_okseq").isNotNull(), F.lit("ok")).otherwise(F.lit("conflict")))
    res = d.join(okd.select(F.col("seq").alias("_okseq"), "_fee"), d["seq"] == F.col("_okseq"), "left")
    outcomes = res.select("seq", outcome.alias("outcome"),
                          F.when(F.col("_okseq").isNotNull(), F.col("_fee")).cast("decimal(8,2)").alias("fee"))
    ts = F.lit(now).cast("timestamp")
    closed = okd.select(F.col("id").alias("_cid"), "_fee")
    nl = loans.join(closed, loans["id"] == closed["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    next_loans = nl.withColumns({
        "status": F.when(hit, F.lit("returned")).otherwise(F.col("status")),
        "return_date": F.when(hit, F.lit(as_of)).otherwise(F.col("return_date")),
        "fee": F.when(hit, F.col("_fee")).otherwise(F.col("fee")),
        "updated_at": F.when(hit, ts).otherwise(F.col("updated_at"))}).select(loans.columns)
    back = okd.groupBy("book_id").agg(F.count(F.lit(1)).alias("_back"))
    nb = books.join(back, books["id"] == back["book_id"], "left")
    next_books = nb.withColumns({
        "copies_available": F.col("copies_available") + F.coalesce("_back", F.lit(0)),
        "updated_at": F.when(F.col("_back").isNotNull(), ts).otherwise(F.col("updated_at"))}).select(books.columns)
    old = F.struct("status", "return_date", "fee")
    new = F.struct(F.lit("returned").alias("status"), F.lit(as_of).alias("return_date"), F.col("_fee").alias("fee"))
    loan_audit = okd.select(*A.audit_rows("loans", "UPDATE", F.col("id"), F.to_json(old, A.JSON_OPTS),
                                          F.to_json(new, A.JSON_OPTS), actor, now))
    bk = okd.join(books.select(F.col("id").alias("book_id"), "title", "price"), "book_id")
    bold = F.struct("title", (F.col("_avail") + F.col("_k") - 1).alias("copies_available"), "price")
    bnew = F.struct("title", (F.col("_avail") + F.col("_k")).alias("copies_available"), "price")
    book_audit = bk.select(*A.audit_rows("books", "UPDATE", F.col("book_id"), F.to_json(bold, A.JSON_OPTS),
                                         F.to_json(bnew, A.JSON_OPTS), actor, now))
    return {"outcomes": outcomes, "loans": next_loans, "books": next_books,
            "audit": loan_audit.unionByName(book_audit)}
