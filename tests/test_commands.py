"""Command jobs against sequential Python models over the same tables."""

import json
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import commands as P
from shelfwise.sources.commands import FIELDS
from tests.conftest import sf

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
WS = " \t\n\r"


def rows(folder, t):
    return pq.read_table(f"{folder}/{t}.parquet").to_pylist()


def judge(entity, method, body):
    if method == "DELETE":
        return None, None
    if body is not None and len(body.encode()) > 1_048_576:
        return "too_large", None
    if body is None or body.strip() == "":
        return "empty", None
    text = body.lstrip(WS)
    try:
        obj, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    allowed = FIELDS[(entity, method)]
    if any(k.lower() not in allowed for k in obj):
        return "unknown_field", None
    for k, v in obj.items():
        t = allowed[k.lower()]
        ok = (v is None or (t == "string" and isinstance(v, str))
              or (t == "integer" and isinstance(v, int) and not isinstance(v, bool))
              or (t == "number" and isinstance(v, (int, float)) and not isinstance(v, bool))
              or (t == "boolean" and isinstance(v, bool)))
        if not ok:
            return "wrong_type", None
    if text[end:].strip(WS):
        return "trailing", None
    return None, {k.lower(): v for k, v in obj.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_reference_judge(spark, scale):
    folder = sf(scale)
    exp = {r["seq"]: judge(r["entity"], r["method"], r["body"])[0] for r in rows(folder, "write_requests")}
    got = {r.seq: r.reason for r in P.ingest_write_requests(spark, folder).collect()}
    assert got == exp


def test_ingest_vectors(spark):
    from pyspark.sql import Row
    from shelfwise.sources.commands import ingest
    # made-up command bodies covering each rejection
    bodies = ['{"title": "A", "year": 2001}', '  ', None, "{'title': 'x'}", '{"title": "x"',
              '[1]', '{"stock": 3}', '{"year": "2001"}', '{"year": 4.0}', '{"title": "x"}{"title": "y"}',
              '{"title": "x"} xyz', '{"Title": null, "PRICE": 3}', "x" * 1_048_577,
              '{"title": "x"}]', '{"title": "x"}] zz', '{"year": "a", "year": 4}', '{"title": "x"},{"title": "y"}']
    df = spark.createDataFrame([Row(seq=i, entity="books", method="POST", body=b) for i, b in enumerate(bodies)],
                               "seq long, entity string, method string, body string")
    got = [r.reason for r in sorted(ingest(df).collect())]
    assert got == [None, "empty", "empty", "malformed", "malformed", "malformed", "unknown_field",
                   "wrong_type", "wrong_type", "trailing", "trailing", None, "too_large", "trailing", "trailing",
                   None, "trailing"]


def fold(s):
    s = unicodedata.normalize("NFD", s.lower())
    return "".join(c for c in s if not unicodedata.combining(c)).rstrip(" ")


def isbn_ok(s):
    if not re.fullmatch(r"[0-9]{13}", s or ""):
        return False
    tot = sum(int(s[i]) * (1 if i % 2 == 0 else 3) for i in range(12))
    return (10 - tot % 10) % 10 == int(s[12])


def blank(v):
    return v is None or v.strip() == ""


def email_ok(e):
    return len(e.encode()) <= 254 and re.fullmatch(r"[^@\s<>]+@[^@]+\.[^@]{2,}", e) is not None


def _cmds(folder, entity):
    out = []
    for r in sorted(rows(folder, "write_requests"), key=lambda r: r["seq"]):
        if r["entity"] == entity and r["method"] == "POST":
            reason, obj = judge(entity, "POST", r["body"])
            out.append((r["seq"], reason, obj))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_insert_books_match_sequential_model(spark, scale):
    folder = sf(scale)
    authors = {a["uuid"].lower() for a in rows(folder, "authors")}
    cats = {c["uuid"].lower() for c in rows(folder, "categories")}
    held = {re.sub("[- ]", "", b["isbn"]) for b in rows(folder, "books")}
    exp = {}
    for seq, reason, o in _cmds(folder, "books"):
        if reason:
            exp[seq] = "bad_request"
            continue
        isbn = re.sub("[- ]", "", o.get("isbn") or "")
        title = o.get("title")
        if (blank(title) or len(title) > 255 or not isbn_ok(isbn) or not 1400 <= (o.get("year") or 0) <= 2200
                or not 1 <= (o.get("copies_total") or 0) <= 100000 or (o.get("price") or 0) < 0
                or len(o.get("language") or "") > 50):
            exp[seq] = "invalid"
        elif any(not UUID.fullmatch(o.get(k) or "") or (o.get(k) or "").lower() not in s
                 for k, s in (("author_uuid", authors), ("category_uuid", cats))):
            exp[seq] = "not_found"
        elif isbn in held:
            exp[seq] = "conflict"
        else:
            exp[seq] = "ok"
            held.add(isbn)
    got = {r.seq: r.outcome for r in P.insert_books(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_insert_members_and_categories_match_model(spark, scale):
    folder = sf(scale)
    held = {fold(m["email"]) for m in rows(folder, "members")}
    exp = {}
    for seq, reason, o in _cmds(folder, "members"):
        if reason:
            exp[seq] = "bad_request"
            continue
        email = (o.get("email") or "").strip().lower()
        role = o.get("role") if not blank(o.get("role")) else "member"
        if (not email_ok(email) or blank(o.get("last_name")) or len(o["last_name"]) > 100
                or blank(o.get("first_name")) or len(o["first_name"]) > 100
                or role not in ("admin", "librarian", "member")):
            exp[seq] = "invalid"
        elif fold(email) in held:
            exp[seq] = "conflict"
        else:
            exp[seq] = "ok"
            held.add(fold(email))
    got = {r.seq: r.outcome for r in P.insert_members(spark, folder).collect()}
    assert got == exp
    names = {fold(c["name"]) for c in rows(folder, "categories")}
    exp = {}
    for seq, reason, o in _cmds(folder, "categories"):
        if reason:
            exp[seq] = "bad_request"
            continue
        name = (o.get("name") or "").strip()
        if not name or len(name) > 100 or len((o.get("description") or "").strip()) > 500:
            exp[seq] = "invalid"
        elif fold(name) in names:
            exp[seq] = "conflict"
        else:
            exp[seq] = "ok"
            names.add(fold(name))
    got = {r.seq: r.outcome for r in P.insert_categories(spark, folder).collect()}
    assert got == exp


def test_deletes_match_model(spark):
    folder = sf("sf0.01")
    deletes = sorted((r for r in rows(folder, "write_requests") if r["method"] == "DELETE"),
                     key=lambda r: r["seq"])
    live = {("books", b["uuid"].lower()) for b in rows(folder, "books") if b["deleted_at"] is None}
    live |= {("members", m["uuid"].lower()) for m in rows(folder, "members") if m["deleted_at"] is None}
    exp = {}
    for r in deletes:
        if r["entity"] in ("books", "members"):
            k = (r["entity"], (r["target_uuid"] or "").lower())
            exp[r["seq"]] = "ok" if k in live else "not_found"
            live.discard(k)
    got = {r.seq: r.outcome for r in P.soft_delete(spark, folder).collect()}
    assert got == exp
    refs = {("authors", b["author_id"]) for b in rows(folder, "books")} | \
           {("categories", b["category_id"]) for b in rows(folder, "books")}
    ids = {("authors", a["uuid"].lower()): a["id"] for a in rows(folder, "authors")}
    ids.update({("categories", c["uuid"].lower()): c["id"] for c in rows(folder, "categories")})
    exp, gone = {}, set()
    for r in deletes:
        if r["entity"] in ("authors", "categories"):
            k = (r["entity"], (r["target_uuid"] or "").lower())
            if k not in ids or k in gone:
                exp[r["seq"]] = "not_found"
            elif (r["entity"], ids[k]) in refs:
                exp[r["seq"]] = "conflict"
            else:
                exp[r["seq"]] = "ok"
                gone.add(k)
    got = {r.seq: r.outcome for r in P.delete_restrict(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_insert_authors_match_model(spark, scale):
    import datetime as dt
    folder = sf(scale)

    def real_date(s):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return False
        try:
            dt.date.fromisoformat(s)
            return True
        except ValueError:
            return False

    exp = {}
    for seq, reason, o in _cmds(folder, "authors"):
        if reason:
            exp[seq] = "bad_request"
            continue
        bd = o.get("birth_date")
        if (blank(o.get("last_name")) or len(o["last_name"]) > 100 or len(o.get("first_name") or "") > 100
                or len(o.get("nationality") or "") > 100 or (bd not in (None, "") and not real_date(bd))):
            exp[seq] = "invalid"
        else:
            exp[seq] = "ok"
    got = {r.seq: r.outcome for r in P.insert_authors(spark, folder).collect()}
    assert got == exp


def test_date_vectors(spark):
    from pyspark.sql import Row
    from shelfwise.functions.checks import is_iso_date
    good = ["1987-11-30", "2000-02-29"]
    bad = ["1900-02-29", "1987-11-31", "1987-00-09", "1987-11-3", "30.11.1987", " 1987-11-30", "soon"]
    df = spark.createDataFrame([Row(i=i, d=v) for i, v in enumerate(good + bad)])
    got = {r.i: r.ok for r in df.select("i", is_iso_date("d").alias("ok")).collect()}
    assert [got[i] for i in range(len(good + bad))] == [True, True] + [False] * 7


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_writes_give_one_outcome_per_command(spark, scale, tmp_path):
    folder = sf(scale)
    out = str(tmp_path)
    res = P.apply_catalog_writes(spark, folder, out=out)
    seqs = [r["seq"] for r in rows(folder, "write_requests")]
    got = res.collect()
    assert sorted(r.seq for r in got) == sorted(seqs)
    assert {r.outcome for r in got} <= {"ok", "bad_request", "invalid", "not_found", "conflict"}
    from shelfwise.sources.tables import load
    ok_posts = sum(1 for r in got if r.method == "POST" and r.outcome == "ok" and r.entity == "books")
    assert load(spark, out, "books").count() == len(rows(folder, "books")) + ok_posts
    ids = load(spark, out, "audit_log").select("id")
    assert ids.distinct().count() == ids.count()
    # screening denies commands from senders who are not staff
    screened = P.apply_catalog_writes(spark, folder, out=str(tmp_path / "s"), screen=True).collect()
    assert sorted(r.seq for r in screened) == sorted(seqs)


def test_patch_applies_latest_supplied_field(spark):
    import datetime as dt
    from pyspark.sql import Row
    from shelfwise.operators.writes import apply_writes
    from shelfwise.sources.commands import parse_bodies
    from tests.test_writes import REQUEST, tables
    now = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    cats = spark.createDataFrame([Row(id=1, uuid="c1", name="Roman", description="", created_at=t0, updated_at=t0),
                                  Row(id=2, uuid="c2", name="Poésie", description="", created_at=t0, updated_at=t0)])
    # made-up patches of two categories
    patches = [("C1", '{"name": "Récit"}'), ("c1", '{"description": "long"}'), ("c2", '{"name": "poesie "}'),
               ("c1", '{"name": "POESIE"}'), ("nope", '{"name": "x"}'), ("c1", '{"name": "  "}')]
    cmds = spark.createDataFrame([(n, t0, None, "PATCH", "categories", target, body)
                                  for n, (target, body) in enumerate(patches, 1)], REQUEST)
    r = apply_writes(tables(spark) | {"categories": cats}, parse_bodies(cmds).checkpoint(), "", now)
    got = {x.seq: x.outcome for x in r["outcomes"].collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "conflict", 5: "not_found", 6: "invalid"}
    nxt = {x.id: (x.name, x.description) for x in r["tables"]["categories"].collect()}
    assert nxt == {1: ("Récit", "long"), 2: ("poesie", "")}


def test_validation_reports_first_error_per_field(spark):
    from pyspark.sql import Row
    from shelfwise.operators.validation import rules_for, validate
    # made-up sign-up with four failures on three fields
    df = spark.createDataFrame([Row(seq=1, email="", last_name=" ", first_name="x" * 101, role="chief"),
                                Row(seq=2, email="a@b.org", last_name="Doe", first_name="Jo", role="")])
    valid, rejects = validate(df, rules_for("members"))
    got = {(r.field, r.error) for r in rejects.collect()}
    assert got == {("email", "required"), ("last_name", "required"), ("first_name", "max_length"),
                   ("role", "one_of")}
    assert [r.seq for r in valid.collect()] == [2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_references_match_model(spark, scale):
    folder = sf(scale)
    authors, cats = {}, {}
    for a in sorted(rows(folder, "authors"), key=lambda a: a["id"]):
        authors.setdefault(a["uuid"].lower(), a["id"])
    for c in sorted(rows(folder, "categories"), key=lambda c: c["id"]):
        cats.setdefault(c["uuid"].lower(), c["id"])
    exp = {}
    for r in rows(folder, "write_requests"):
        if r["entity"] != "books" or r["method"] not in ("POST", "PUT"):
            continue
        try:
            obj = json.loads((r["body"] or "").strip(WS))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        fields = {k.lower(): v for k, v in obj.items()}

        def ref(name, table):
            v = fields.get(name)
            v = json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v
            if not isinstance(v, str) or not UUID.fullmatch(v):
                return None, "malformed"
            found = table.get(v.lower())
            return found, None if found is not None else "unknown"

        a_id, a_err = ref("author_uuid", authors)
        c_id, c_err = ref("category_uuid", cats)
        err = f"author_{a_err}" if a_err else f"category_{c_err}" if c_err else None
        exp[r["seq"]] = (a_id, c_id, err)
    got = {x.seq: (x.author_id, x.category_id, x.error) for x in P.resolve_references(spark, folder).collect()}
    assert got == exp


def test_no_price_stops_the_job(spark):
    from shelfwise.operators.catalog import insert_books
    from shelfwise.sources.commands import parse_bodies, typed
    from tests.test_small_library import T0, key, library
    t = library(spark)
    # made-up commands that differ in price only
    prices = ["12.5", "-0.001", "999999.99", "1234567.89", "1e12", "null"]
    isbns = ["9790000000001", "9790000000018", "9790000000025", "9790000000032", "9790000000049", "9790000000056"]
    isbns = [i[:12] + str(-sum(int(d) * (3 if k % 2 else 1) for k, d in enumerate(i[:12])) % 10) for i in isbns]
    rows = [(n, T0, key("member", 1), "POST", "books", None,
             f'{{"title":"t","isbn":"{isbns[n]}","author_uuid":"{key("author", 1)}","category_uuid":"{key("shelf", 1)}",'
             f'"year":1999,"copies_total":1,"price":{price}}}') for n, price in enumerate(prices)]
    raw = spark.createDataFrame(rows, "seq long, received_at timestamp, actor_uuid string, method string, entity string,"
                                      " target_uuid string, body string")
    outcomes, new = insert_books(t["books"], t["authors"], t["categories"], typed(parse_bodies(raw), "books"))
    assert [r.outcome for r in outcomes.orderBy("seq").collect()] == ["ok", "invalid", "ok", "invalid", "invalid", "ok"]
    assert sorted(str(r.price) for r in new.collect()) == ["0.00", "12.50", "999999.99"]
