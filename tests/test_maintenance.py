import json
import tempfile
from collections import Counter

import pytest

from shelfwise.plans import maintenance as P
from tests.conftest import sf
from tests.helpers import assert_matches_sql, norm_rows

CASES = [(P.mark_overdue, P.MARK_OVERDUE_SQL), (P.purge_tokens, P.PURGE_TOKENS_SQL),
         (P.archive_loans, P.ARCHIVE_LOANS_SQL), (P.upsert_daily_kpis, P.UPSERT_DAILY_KPIS_SQL),
         (P.prune_audit, P.PRUNE_AUDIT_SQL), (P.nightly_maintenance, P.NIGHTLY_MAINTENANCE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_maintenance_job_matches_sql(spark, job, sql, scale):
    folder = sf(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def _copy_tables(spark, folder, out, names):
    from shelfwise.sources.store import write_table
    from shelfwise.sources.tables import load
    for n in names:
        write_table(load(spark, folder, n), out, n)


def test_nightly_rerun_changes_nothing(spark):
    src = sf("sf0.01")
    first = tempfile.mkdtemp(prefix="night1-", dir="/tmp")
    second = tempfile.mkdtemp(prefix="night2-", dir="/tmp")
    _copy_tables(spark, src, first, ["books", "members"])
    k1 = P.nightly_maintenance(spark, src, out=first)
    k2 = P.nightly_maintenance(spark, first, out=second)
    assert norm_rows(k1.collect()) == norm_rows(k2.collect())
    from shelfwise.sources.tables import load
    for name in ("loans", "loan_archive"):
        a = norm_rows(load(spark, first, name).collect())
        b = norm_rows(load(spark, second, name).collect())
        assert a == b, name
    # the second run marks nothing, so it appends no audit rows
    assert load(spark, first, "audit_log").count() == load(spark, second, "audit_log").count()


def test_archive_conserves_loans(spark):
    src = sf("sf0.01")
    out = tempfile.mkdtemp(prefix="arch-", dir="/tmp")
    from shelfwise.sources.tables import load
    arch = P.archive_loans(spark, src, out=out)
    loans = load(spark, out, "loans")
    before = load(spark, src, "loans").count() + load(spark, src, "loan_archive").count()
    assert loans.count() + arch.count() == before
    assert loans.join(arch, "id").count() == 0


def test_audit_activity_matches_python(spark):
    folder = sf("odd")
    import pyarrow.parquet as pq
    t = pq.read_table(f"{folder}/audit_log.parquet").to_pylist()
    exp = Counter()
    noop = Counter()
    for r in t:
        k = (r["created_at"].date(), r["table_name"], r["operation"])
        exp[k] += 1
        if r["operation"] == "UPDATE":
            try:
                same = json.loads(r["old_values"]) == json.loads(r["new_values"])
            except (TypeError, ValueError):
                same = False
            noop[k] += int(same)
    got = {(r.day, r.table_name, r.operation): (r.changes, r.no_op)
           for r in P.audit_activity(spark, folder).collect()}
    assert got == {k: (v, noop[k]) for k, v in exp.items()}


def test_member_and_loan_audits(spark):
    folder = sf("sf0.01")
    m = P.audit_members(spark, folder).collect()
    assert m and all(r.table_name == "members" and r.operation == "UPDATE" for r in m)
    assert all("password_hash" not in (r.old_values + r.new_values) for r in m)
    emails = [json.loads(r.new_values)["email"] for r in m]
    assert all(e == e.strip().lower() for e in emails)
    l = P.audit_loans(spark, folder).collect()
    from tests.helpers import duck
    _, n = duck(folder, "SELECT COUNT(*) FROM loans WHERE status = 'open' AND due_date < DATE '2025-07-01'")
    assert len(l) == n[0][0]
    assert all(json.loads(r.new_values)["status"] == "overdue" for r in l)
    assert len({r.id for r in l}) == len(l)


def test_written_loans_prune_by_status(spark, tmp_path):
    from pyspark.sql import functions as F
    from shelfwise.sources.store import write_table
    from shelfwise.sources.tables import load
    src = sf("sf0.01")
    write_table(load(spark, src, "loans"), str(tmp_path), "loans")
    back = load(spark, str(tmp_path), "loans")
    assert back.columns == load(spark, src, "loans").columns
    assert norm_rows(back.collect()) == norm_rows(load(spark, src, "loans").collect())
    plan = back.filter(F.col("status") == "overdue")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan and "overdue" in plan
