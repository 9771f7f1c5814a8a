"""Write commands against a model that applies them one by one, on a made-up library."""

import json
import random
from decimal import Decimal as D

import pytest

from shelfwise.operators.writes import apply_writes
from shelfwise.plans import commands as P
from shelfwise.schemas import AUTHORS, BOOKS, CATEGORIES, MEMBERS
from shelfwise.sources.commands import parse_bodies
from shelfwise.sources.tables import load
from tests.conftest import sf
from tests.test_small_library import T0, key

REQUEST = "seq long, received_at timestamp, actor_uuid string, method string, entity string, target_uuid string, body string"


def isbn(n):
    head = f"979{n:09d}"
    return head + str(-sum(int(d) * (3 if k % 2 else 1) for k, d in enumerate(head)) % 10)


def tables(spark):
    """Ten books by authors 1 to 3 in categories 1 and 2; authors 4 to 8 have none. One copy
    of every book is lent out, and book 10 is deleted."""
    return {
        "authors": spark.createDataFrame([(i, key("author", i), f"A{i}", "", "", None, None, T0, T0) for i in range(1, 9)], AUTHORS),
        "categories": spark.createDataFrame([(i, key("shelf", i), f"Rayon {i}", "", T0, T0) for i in range(1, 6)], CATEGORIES),
        "books": spark.createDataFrame([(i, key("book", i), f"Volume {i}", isbn(i), i % 3 + 1, i % 2 + 1, 1990, 3, 2, None,
                                         D("7.20"), "", T0, T0, T0 if i == 10 else None) for i in range(1, 11)], BOOKS),
        "members": spark.createDataFrame([(i, key("member", i), f"m{i}@post.example", "x", "L", "F", "member", True, T0, T0, None)
                                          for i in range(1, 5)], MEMBERS)}


def commands(rng, n):
    """(method, entity, target, body) with few distinct values, so that they often clash."""
    def book():
        return {"title": "t", "isbn": isbn(rng.randint(1, 18)), "author_uuid": key("author", rng.randint(1, 9)),
                "category_uuid": key("shelf", rng.randint(1, 5)), "year": 1999, "copies_total": rng.choice([1, 2, 5, 0]), "price": 3}

    def one():
        entity = rng.choice(["books", "books", "books", "authors", "authors", "categories", "members"])
        method = rng.choice(["POST", "PUT", "PATCH", "PATCH", "DELETE"])
        kind, most = {"books": ("book", 11), "authors": ("author", 9), "categories": ("shelf", 6), "members": ("member", 5)}[entity]
        target = None if method == "POST" else key(kind, rng.randint(1, most))
        if method == "DELETE":
            return method, entity, target, None
        if entity == "books":
            body = book()
            if method == "PATCH":
                body = {k: body[k] for k in rng.sample(sorted(body), 2)}
        elif entity == "authors":
            body = {"last_name": rng.choice(["New", "Other", ""])}
        elif entity == "categories":
            body = {"name": rng.choice(["Rayon ", "RAYON ", "Série "]) + str(rng.randint(1, 7))}
        elif method == "POST":
            body = {"email": f"M{rng.randint(1, 7)}@post.example", "last_name": "L", "first_name": "F"}
        else:
            body = {"last_name": "New", "first_name": rng.choice(["N", ""])}
        return method, entity, target, json.dumps(body)

    return [one() for _ in range(n)]


def one_by_one(made):
    """Outcomes, the books that remain as {id: (isbn, author, category, total, deleted)}, the names of the
    categories, the authors, and how many journal rows there are."""
    ids = {key(kind, i): i for kind, n in (("author", 8), ("shelf", 5), ("book", 10), ("member", 4)) for i in range(1, n + 1)}
    authors, shelves = set(range(1, 9)), {i: f"rayon {i}" for i in range(1, 6)}
    books = {i: [isbn(i), i % 3 + 1, i % 2 + 1, 3, i == 10] for i in range(1, 11)}
    emails, live, journal, outcomes = {f"m{i}@post.example" for i in range(1, 5)}, set(range(1, 5)), 0, []

    def settle(method, entity, target, body):
        nonlocal journal
        i, new = ids.get(target), json.loads(body or "{}")
        there = {"books": i in books and not books[i][4], "authors": i in authors, "categories": i in shelves, "members": i in live}[entity]
        if method != "POST" and not there:
            return "not_found"
        if entity == "books":
            if method == "DELETE":
                books[i][4] = True
                journal += 1
                return "ok"
            if new.get("copies_total", 1) < 1:
                return "invalid"
            author, shelf = ids.get(new.get("author_uuid")), ids.get(new.get("category_uuid"))
            if "author_uuid" in new and author not in authors or "category_uuid" in new and shelf not in shelves:
                return "not_found"
            if any(b[0] == new.get("isbn") and k != i for k, b in books.items()):
                return "conflict"
            if method == "POST":
                books[max(books) + 1 if max(books) > 10 else 11] = [new["isbn"], author, shelf, new["copies_total"], False]
                return "ok"
            old = books[i]
            books[i] = [new.get("isbn", old[0]), author or old[1], shelf or old[2], new.get("copies_total", old[3]), False]
            journal += 1
        elif entity == "authors":
            if method == "DELETE":
                if any(b[1] == i for b in books.values()):
                    return "conflict"
                authors.discard(i)
            elif not new["last_name"]:
                return "invalid"
            elif method == "POST":
                authors.add(max(authors | {8}) + 1)
        elif entity == "categories":
            if method == "DELETE":
                if any(b[2] == i for b in books.values()):
                    return "conflict"
                del shelves[i]
                return "ok"
            name = new["name"].lower().replace("é", "e")
            if any(n == name and k != i for k, n in shelves.items()):
                return "conflict"
            shelves[i or 100 + len(outcomes)] = name
        elif method == "POST":
            if new["email"].lower() in emails:
                return "conflict"
            emails.add(new["email"].lower())
            journal += 1
        elif method == "DELETE":
            live.discard(i)
            journal += 1
        elif not new["first_name"]:
            return "invalid"
        else:
            journal += 1
        return "ok"

    for command in made:
        outcomes.append(settle(*command))
    return outcomes, sorted(map(tuple, books.values())), sorted(shelves.values()), len(authors), journal


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_equal_one_command_at_a_time(spark, seed):
    made = commands(random.Random(seed), 160)
    raw = spark.createDataFrame([(n, T0, None, method, entity, target and target.upper(), body)
                                 for n, (method, entity, target, body) in enumerate(made)], REQUEST)
    got = apply_writes(tables(spark), parse_bodies(raw).checkpoint(), "", T0)
    outcomes, books, shelves, authors, journal = one_by_one(made)
    found = {r.seq: r.outcome for r in got["outcomes"].collect()}
    assert [(n, c, found[n]) for n, c in enumerate(made)] == [(n, c, o) for n, (c, o) in enumerate(zip(made, outcomes))]
    rows = got["tables"]["books"].collect()
    assert sorted((r.isbn, r.author_id, r.category_id, r.copies_total, r.deleted_at is not None) for r in rows) == books
    assert all(r.copies_total - r.copies_available == (r.id <= 10) for r in rows)
    assert sorted(r.name.lower().replace("é", "e") for r in got["tables"]["categories"].collect()) == shelves
    known = {r.id for r in got["tables"]["authors"].collect()}
    assert len(known) == authors and {r.author_id for r in rows} <= known
    assert got["audit"].count() == journal


def test_journal_follows_each_command(spark):
    rows = [("PATCH", "books", key("book", 1), '{"title": "One"}'), ("PATCH", "books", key("book", 1), '{"copies_total": 9}'),
            ("DELETE", "books", key("book", 1), None), ("DELETE", "members", key("member", 2), None)]
    raw = spark.createDataFrame([(n, T0, None, *row[:3], row[3]) for n, row in enumerate(rows)], REQUEST)
    got = {r.seq: r for r in apply_writes(tables(spark), parse_bodies(raw).checkpoint(), "", T0)["audit"].collect()}
    images = [(json.loads(got[n].old_values), json.loads(got[n].new_values)) for n in range(4)]
    first, second, last = ({"title": t, "copies_available": a, "price": 7.2} for t, a in (("Volume 1", 2), ("One", 2), ("One", 8)))
    assert images[:3] == [(first, second), (second, last), (last, last)]
    before = {"email": "m2@post.example", "role": "member", "active": True, "deleted_at": None}
    assert images[3] == (before, before | {"active": False, "deleted_at": "2024-03-03 00:00:00"})


def test_soft_deletes_in_the_journal_are_the_accepted_ones(spark, tmp_path):
    folder = sf("odd")
    accepted = {r.seq for r in P.soft_delete(spark, folder).filter("outcome = 'ok'").collect()}
    rows = P.audit_soft_deletes(spark, folder, out=str(tmp_path)).collect()
    assert accepted and {r.seq for r in rows} == accepted and len(rows) == len(accepted)
    log = spark.read.parquet(str(tmp_path / "audit_log.parquet"))
    assert log.count() == load(spark, folder, "audit_log").count() + len(rows)
    assert all("password" not in r.old_values + r.new_values for r in rows)
