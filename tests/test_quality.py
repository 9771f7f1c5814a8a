import pytest
from pyspark.sql import Row

from shelfwise.operators import quality as Q
from shelfwise.plans import quality as P
from tests.conftest import sf
from tests.helpers import assert_matches_sql

CASES = [(P.clean_isbns, P.CLEAN_ISBNS_SQL), (P.clean_emails, P.CLEAN_EMAILS_SQL),
         (P.apply_defaults, P.APPLY_DEFAULTS_SQL), (P.check_constraints, P.CHECK_CONSTRAINTS_SQL),
         (P.unique_violations, P.UNIQUE_VIOLATIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_job_matches_sql(spark, job, sql, scale):
    folder = sf(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def isbn(body):
    """A made-up 12-digit body with its check digit."""
    return body + str(-sum(int(d) * (3 if i % 2 else 1) for i, d in enumerate(body)) % 10)


def test_isbn_check_digit_and_separators(spark):
    made = [isbn("979" + str(100_000_000 + 7_654_321 * i)) for i in range(12)]
    good = made + [made[0][:3] + "-" + made[0][3:], " ".join(made[1])]
    bad = [m[:-1] + str((int(m[-1]) + 1) % 10) for m in made] + [made[0][1:], made[0] + "0", made[0][:-1] + "x", ""]
    df = spark.createDataFrame([Row(id=i, isbn=v) for i, v in enumerate(good + bad)])
    got = {r.id: r.valid for r in Q.clean_isbns(df).collect()}
    assert [got[i] for i in range(len(good + bad))] == [True] * len(good) + [False] * len(bad)


def test_email_shapes(spark):
    # made-up addresses
    good = ["\u00a0Ines.Okoye@Post.Example ", "q@b.c.de", "nine9@library.test"]
    bad = ["", " ", "ines", "@post.example", "ines@", "<ines@post.example>", "i@n@post.example", "in es@post.example",
           "ines@post", "i" * 245 + "@post.example"]
    df = spark.createDataFrame([Row(id=i, email=v) for i, v in enumerate(good + bad)])
    rows = {r.id: r for r in Q.clean_emails(df).collect()}
    assert [rows[i].valid for i in range(len(good + bad))] == [True] * len(good) + [False] * len(bad)
    assert rows[0].email_clean == "ines.okoye@post.example"


def test_assign_keys_are_repeatable_and_increasing(spark):
    folder = sf("sf0.01")
    a = sorted(P.assign_keys(spark, folder).collect())
    b = sorted(P.assign_keys(spark, folder).collect())
    assert a == b
    from shelfwise.sources.tables import load
    top = load(spark, folder, "books").agg({"id": "max"}).first()[0]
    assert [r.id for r in a] == list(range(top + 1, top + 1 + len(a)))
    assert len({r.uuid for r in a}) == len(a)
    assert all(len(r.uuid) == 36 and r.uuid == r.uuid.lower() for r in a)


def test_quality_report_is_the_union_of_findings(spark):
    folder = sf("sf0.01")
    rep = P.quality_report(spark, folder)
    kinds = {r.kind for r in rep.select("kind").distinct().collect()}
    assert {"check", "unique", "orphan", "format"} <= kinds
    assert rep.count() == rep.distinct().count()


def test_quality_report_counts_match_findings(spark, tmp_path):
    folder = sf("sf0.01")
    out = str(tmp_path)
    rep = P.quality_report(spark, folder, out=out)
    exp = {(r.kind, r.table_name, r.rule): r["count"]
           for r in rep.groupBy("kind", "table_name", "rule").count().collect()}
    got = {(r.kind, r.table_name, r.rule): r.rows for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got == exp
