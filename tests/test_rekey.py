from shelfwise.operators.stock import REFERENCES, rekey_parents
from shelfwise.sources.tables import load_many


def test_new_ids_reach_every_reference(spark, small):
    tables = load_many(spark, small, "members", "authors", "categories", "books", "loans", "tokens")
    # every other id moves, also those of books, which refer to others themselves
    parents = {parent for _, _, parent in REFERENCES}
    maps = {name: tables[name].filter("id % 2 = 0").selectExpr("id as old_id", "id + 1000000 as new_id") for name in parents}
    report, after = rekey_parents(tables, maps)
    ids = {name: {r.id for r in tables[name].select("id").collect()} for name in parents}

    def moved(parent, i):
        return i + 1000000 if i in ids[parent] and i % 2 == 0 else i

    expected = []
    for name, table in tables.items():
        keys = {column: parent for child, column, parent in REFERENCES if child == name}
        rows = [r.asDict() for r in table.collect()]
        expected += [(f"{name}.{c}", r["id"], r[c], moved(p, r[c])) for r in rows for c, p in keys.items()]
        for r in rows:
            r.update({c: moved(p, r[c]) for c, p in keys.items()})
            if name in parents:
                r["id"] = moved(name, r["id"])
        assert sorted(map(repr, rows)) == sorted(repr(r.asDict()) for r in after[name].collect())
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(expected, key=repr)
