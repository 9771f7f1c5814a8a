"""Small hand-made cases for validators, stock resizing, paging and one loan cycle."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from shelfwise.functions.checks import is_uuid
from shelfwise.operators import circulation as Ci
from shelfwise.operators.stock import resize_stock
from shelfwise.operators.validation import max_len, required


def test_uuid_shapes(spark):
    plain = "-".join(["ab12cd34", "ef56", "4789", "8abc", "d0e1f2a3b4c5"])  # made up
    vals = [plain, plain.upper(), "", "no key at all", plain.replace("-", ""), plain[1:]]
    df = spark.createDataFrame([Row(i=i, u=v) for i, v in enumerate(vals)])
    got = {r.i: r.ok for r in df.select("i", is_uuid("u").alias("ok")).collect()}
    assert [got[i] for i in range(len(vals))] == [True, True, False, False, False, False]


def test_required_and_code_point_lengths(spark):
    df = spark.createDataFrame([Row(i=0, v="éàç"), Row(i=1, v="   "), Row(i=2, v="abcdef")])
    req_name, req = required("v")
    len_name, too_long = max_len("v", 3)
    got = {r.i: (r.req, r.long) for r in df.select("i", req.alias("req"), too_long.alias("long")).collect()}
    assert got == {0: (False, False), 1: (True, False), 2: (False, True)}
    assert (req_name, len_name) == ("required", "max_length")


def test_resize_keeps_copies_lent(spark):
    books = spark.createDataFrame([Row(id=i, copies_total=9, copies_available=2) for i in range(1, 5)])
    totals = spark.createDataFrame([Row(id=1, new_total=20), Row(id=2, new_total=8), Row(id=3, new_total=7),
                                    Row(id=4, new_total=6)])
    report, nxt = resize_stock(books, totals)
    got = {r.id: (r.outcome, r.copies_total, r.copies_available) for r in report.collect()}
    assert got == {1: ("ok", 20, 13), 2: ("ok", 8, 1), 3: ("ok", 7, 0), 4: ("conflict", 9, 2)}


def test_borrow_then_return_twice(spark):
    day = dt.date(2025, 7, 1)
    now = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # made-up member and book
    members = spark.createDataFrame([Row(id=1, uuid="11111111-1111-1111-1111-111111111111", role="member",
                                         active=True, deleted_at=None)],
                                    "id long, uuid string, role string, active boolean, deleted_at timestamp")
    books = spark.createDataFrame([Row(id=7, uuid="77777777-7777-7777-7777-777777777777", title="T",
                                       copies_total=1, copies_available=1, price=Decimal("9.90"),
                                       updated_at=t0, deleted_at=None)],
                                  "id long, uuid string, title string, copies_total long, copies_available long, "
                                  "price decimal(8,2), updated_at timestamp, deleted_at timestamp")
    empty = spark.createDataFrame([], "id long, uuid string, member_id long, book_id long, loan_date date, "
                                      "due_date date, return_date date, status string, fee decimal(8,2), "
                                      "created_at timestamp, updated_at timestamp")
    archive = empty.drop("updated_at")
    req = spark.createDataFrame([Row(seq=1, requested_at=t0, kind="checkout",
                                     actor_uuid="11111111-1111-1111-1111-111111111111", member_uuid=None,
                                     book_uuid="77777777-7777-7777-7777-777777777777", days=14, loan_uuid=None)],
                                "seq long, requested_at timestamp, kind string, actor_uuid string, member_uuid string, "
                                "book_uuid string, days int, loan_uuid string")
    out = Ci.checkout_batch(req, empty, archive, members, books, day, now)
    assert [(r.outcome, r.code) for r in out["outcomes"].collect()] == [("ok", 0)]
    loans = out["loans"]
    loan = loans.first()
    assert (loan.status, loan.due_date) == ("open", day + dt.timedelta(days=14))
    assert out["books"].first().copies_available == 0
    rets = spark.createDataFrame([Row(seq=2, loan_uuid=loan.uuid), Row(seq=3, loan_uuid=loan.uuid.upper())])
    back = Ci.return_batch(rets, loans, out["books"], day, now)
    got = {r.seq: (r.outcome, r.fee) for r in back["outcomes"].collect()}
    assert got == {2: ("ok", Decimal("0.00")), 3: ("conflict", None)}
    assert back["books"].first().copies_available == 1
    assert back["loans"].filter(F.col("status") == "returned").count() == 1


def test_self_signup_forces_member_role(spark):
    from shelfwise.operators.catalog import insert_members
    import datetime as _dt
    t0 = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
    existing = spark.createDataFrame([], "id long, uuid string, email string, password_hash string, "
                                         "last_name string, first_name string, role string, active boolean, "
                                         "created_at timestamp, updated_at timestamp, deleted_at timestamp")
    # made-up sign-up asking for the admin role, with a mixed-case email
    cmds = spark.createDataFrame([Row(seq=1, received_at=t0, email=" Jean.Dupont@Exemple.FR ", password_hash="h",
                                      last_name="Dupont", first_name="Jean", role="admin")])
    _, new = insert_members(existing, cmds, self_signup=True)
    row = new.first()
    assert (row.role, row.email, row.active) == ("member", "jean.dupont@exemple.fr", True)


def test_books_with_loans_are_not_hard_deleted(spark):
    from shelfwise.operators.catalog import delete_restrict
    books = spark.createDataFrame([Row(id=1, uuid="00000000-0000-4000-8000-000000000001"),
                                   Row(id=2, uuid="00000000-0000-4000-8000-000000000002")])
    loans = spark.createDataFrame([Row(id=9, book_id=1, status="returned")])
    cmds = spark.createDataFrame([Row(seq=1, target_uuid="00000000-0000-4000-8000-000000000001"),
                                  Row(seq=2, target_uuid="00000000-0000-4000-8000-000000000002"),
                                  Row(seq=3, target_uuid="00000000-0000-4000-8000-000000000002")])
    out, nxt = delete_restrict(books, loans, "book_id", cmds)
    assert {r.seq: r.outcome for r in out.collect()} == {1: "conflict", 2: "ok", 3: "not_found"}
    assert [r.id for r in nxt.collect()] == [1]


def test_checkout_durations_refused_or_clamped(spark):
    from shelfwise.operators.circulation import checkout_static
    uid = "11111111-1111-1111-1111-111111111111"
    bid = "77777777-7777-7777-7777-777777777777"
    members = spark.createDataFrame([Row(id=1, uuid=uid, role="member", active=True, deleted_at=None)],
                                    "id long, uuid string, role string, active boolean, deleted_at timestamp")
    books = spark.createDataFrame([Row(id=7, uuid=bid, deleted_at=None)], "id long, uuid string, deleted_at timestamp")
    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame([Row(seq=i, requested_at=t0, actor_uuid=uid, member_uuid=None, book_uuid=bid,
                                      days=d) for i, d in enumerate([None, 0, -3, 1, 90, 91])],
                                 "seq long, requested_at timestamp, actor_uuid string, member_uuid string, "
                                 "book_uuid string, days int")
    strict = {r.seq: (r._static.o if r._static else None, r.days) for r in checkout_static(reqs, members, books).collect()}
    assert strict == {0: (None, 14), 1: (None, 14), 2: ("invalid", -3), 3: (None, 1), 4: (None, 90),
                      5: ("invalid", 91)}
    lax = {r.seq: (r._static.o if r._static else None, r.days)
           for r in checkout_static(reqs, members, books, clamp=True).collect()}
    assert lax == {0: (None, 14), 1: (None, 14), 2: (None, 14), 3: (None, 1), 4: (None, 90), 5: (None, 90)}
