import datetime as dt

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import sources as P
from tests.conftest import sf
from tests.helpers import assert_matches_sql, norm_rows

CASES = [(P.scan_table, P.SCAN_TABLE_SQL), (P.export_snapshot, P.EXPORT_SNAPSHOT_SQL),
         (P.restore_snapshot, P.RESTORE_SNAPSHOT_SQL), (P.add_column, P.ADD_COLUMN_SQL),
         (P.bulk_load, P.BULK_LOAD_SQL), (P.export_public, P.EXPORT_PUBLIC_SQL),
         (P.dedupe_request_log, P.DEDUPE_REQUEST_LOG_SQL),
         (P.request_metrics_stream, P.REQUEST_METRICS_STREAM_SQL),
         (P.error_rate_windows, P.ERROR_RATE_WINDOWS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_job_matches_sql(spark, job, sql, scale):
    folder = sf(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_restore_fails_when_a_table_is_missing(spark, tmp_path):
    from shelfwise.schemas import STORE_TABLES
    from shelfwise.sources import snapshots as Sn
    from shelfwise.sources.tables import load_many
    t = load_many(spark, sf("sf0.001"), *STORE_TABLES)
    t.pop("tokens")
    folder = Sn.snapshot_folder(str(tmp_path), dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    for n, df in t.items():
        df.write.parquet(f"{folder}/{n}.parquet")
    with pytest.raises(FileNotFoundError, match="tokens"):
        Sn.restore_snapshot(spark, folder)
    with pytest.raises(FileNotFoundError):
        Sn.restore_snapshot(spark, str(tmp_path) + "/nothing-here")


def test_snapshot_never_overwrites(spark, tmp_path):
    from shelfwise.schemas import STORE_TABLES
    from shelfwise.sources import snapshots as Sn
    from shelfwise.sources.tables import load_many
    t = load_many(spark, sf("sf0.001"), *STORE_TABLES)
    now = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    Sn.export_snapshot(spark, t, str(tmp_path), now)
    with pytest.raises(Exception):
        Sn.export_snapshot(spark, t, str(tmp_path), now)


def test_add_column_is_idempotent_and_reversible(spark):
    from shelfwise.sources.loading import add_column, drop_column
    from shelfwise.sources.tables import load
    books = load(spark, sf("sf0.001"), "books")
    once = add_column(books, "edition", 1, "year")
    twice = add_column(once, "edition", 1, "year")
    cols = books.columns
    assert once.columns == cols[:cols.index("year") + 1] + ["edition"] + cols[cols.index("year") + 1:]
    assert twice.columns == once.columns
    assert drop_column(twice, "edition").columns == cols


def test_streams_survive_restart_over_split_log(spark, tmp_path):
    """The log split into files in shipping order, streamed one file per
    batch, stopped after two files and restarted: the results equal batch."""
    from pyspark.sql import functions as F
    from shelfwise.operators import requests as Rq
    from shelfwise.streaming import request_log as St
    src = sf("sf0.01")
    table = pq.read_table(f"{src}/request_log.parquet")
    n = table.num_rows
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    mck, mout = str(tmp_path / "mck"), str(tmp_path / "mout")
    for step in (2, 4):
        for i in range(step - 2, step):
            pq.write_table(parts[i], str(inbox / f"part-{i}.parquet"))
        stream = St.read_log_stream(spark, str(inbox), files_per_trigger=1)
        St.start_dedupe(stream, out, ck).awaitTermination()
        stream = St.read_log_stream(spark, str(inbox), files_per_trigger=1)
        St.start_snapshots(St.metrics(stream), mout, mck).awaitTermination()
    from shelfwise.sources.tables import load
    log = load(spark, src, "request_log")
    got = spark.read.parquet(out)
    assert got.count() == log.select("request_id").distinct().count()
    assert got.select("request_id").distinct().count() == got.count()
    batch = Rq.request_counts(log).groupBy("method", "route", "status").agg(F.sum("requests").alias("requests"))
    assert norm_rows(St.latest_snapshot(spark, mout).collect()) == norm_rows(batch.collect())


def _split_log(folder, parts):
    """The smallest request log as a table of several files."""
    table = pq.read_table(sf("sf0.001") + "/request_log.parquet")
    (folder / "request_log.parquet").mkdir()
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), str(folder / "request_log.parquet" / f"part-{i}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [P.error_rate_windows, P.dedupe_request_log, P.request_metrics_stream])
def test_log_streams_read_a_backlog_in_one_batch(spark, tmp_path, monkeypatch, job):
    """Each batch opens the whole state, so their number must not grow with the files."""
    monkeypatch.setattr(P, "scratch_path", lambda spark, name: str(tmp_path / "work"))
    got = norm_rows(job(spark, _split_log(tmp_path, 5)).collect())
    assert [p.name for p in (tmp_path / "work/checkpoint/commits").glob("[0-9]*")] == ["0"]
    monkeypatch.undo()
    assert got == norm_rows(job(spark, sf("sf0.001")).collect())


@pytest.mark.parametrize("job", [P.dedupe_request_log, P.request_metrics_stream, P.error_rate_windows])
def test_log_streams_keep_their_state_on_disk(spark, tmp_path, monkeypatch, job):
    """Whatever the session's own state store, which stays as it was."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    monkeypatch.setattr(P, "scratch_path", lambda spark, name: str(tmp_path / "work"))
    spark.conf.set(key, heap)
    try:
        job(spark, _split_log(tmp_path, 2))
        assert spark.conf.get(key) == heap
    finally:
        spark.conf.set(key, before)
    assert list((tmp_path / "work/checkpoint/state").rglob("*.zip"))
    assert not list((tmp_path / "work/checkpoint/state").rglob("*.delta"))


def test_stream_burst_flags_equal_batch(spark, tmp_path):
    """Streamed over split files with a restart, flags equal the batch job
    for every request within the lateness bound."""
    import pyarrow as pa
    from shelfwise.operators.requests import flag_bursts
    from shelfwise.streaming.bursts import start_burst_flags
    from shelfwise.streaming.request_log import read_log_stream
    from shelfwise.sources.tables import load
    src = sf("sf0.01")
    table = pq.read_table(f"{src}/request_log.parquet")
    n = table.num_rows
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = [table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)]
    # made-up closing request far in the future: it moves the watermark past all real lines
    flush = pa.table({"ts": pa.array([dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)], table.schema.field("ts").type),
                      "request_id": ["flush"], "method": ["GET"], "path": ["/health"],
                      "status": pa.array([200], pa.int32()), "bytes": pa.array([0], pa.int64()),
                      "duration_ns": pa.array([1], pa.int64()), "client": ["flush-client"]})
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for step, files in enumerate(([0, 1], [2], [])):
        for i in files:
            pq.write_table(parts[i], str(inbox / f"part-{i}.parquet"))
        if step == 2:
            pq.write_table(flush.cast(table.schema), str(inbox / "part-9.parquet"))
        stream = read_log_stream(spark, str(inbox), files_per_trigger=1)
        start_burst_flags(stream, out, ck, lateness="60 days").awaitTermination()
    got = {r.request_id: r.refused for r in spark.read.parquet(out).collect() if r.request_id != "flush"}
    exp = {r.request_id: r.refused for r in flag_bursts(load(spark, src, "request_log")).collect()}
    assert got == exp


def test_stream_sessions_equal_batch(spark, tmp_path):
    """Sessions streamed over split files, closed by a made-up far-future line,
    equal the batch sessions."""
    import pyarrow as pa
    from shelfwise.plans.traffic import client_sessions
    from shelfwise.streaming.request_log import read_log_stream, start_sessions
    src = sf("sf0.01")
    table = pq.read_table(f"{src}/request_log.parquet")
    n = table.num_rows
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in range(2):
        pq.write_table(table.slice(i * n // 2, (i + 1) * n // 2 - i * n // 2), str(inbox / f"part-{i}.parquet"))
    # made-up closing request far in the future: it moves the watermark past all real sessions
    flush = pa.table({"ts": pa.array([dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)], table.schema.field("ts").type),
                      "request_id": ["flush"], "method": ["GET"], "path": ["/health"],
                      "status": pa.array([200], pa.int32()), "bytes": pa.array([0], pa.int64()),
                      "duration_ns": pa.array([1], pa.int64()), "client": ["flush-client"]})
    pq.write_table(flush.cast(table.schema), str(inbox / "part-9.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = read_log_stream(spark, str(inbox), files_per_trigger=1)
    start_sessions(stream, out, ck, lateness="60 days").awaitTermination()
    got = norm_rows(r for r in spark.read.parquet(out).collect() if r.client != "flush-client")
    exp = norm_rows(client_sessions(spark, src).collect())
    assert got == exp


def test_batch_operators_run_as_streams(spark, tmp_path):
    """The hourly counts and the latency histogram, run on the log stream in
    complete mode over split files, equal their batch results."""
    from shelfwise.operators import requests as Rq
    from shelfwise.sources.tables import load
    from shelfwise.streaming.request_log import latest_snapshot, read_log_stream, start_snapshots
    src = sf("sf0.01")
    table = pq.read_table(f"{src}/request_log.parquet")
    n = table.num_rows
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), str(inbox / f"part-{i}.parquet"))
    log = load(spark, src, "request_log")
    for name, op in (("counts", Rq.request_counts), ("hist", Rq.latency_histogram)):
        stream = read_log_stream(spark, str(inbox), files_per_trigger=1)
        out, ck = str(tmp_path / name), str(tmp_path / f"{name}-ck")
        start_snapshots(op(stream), out, ck).awaitTermination()
        assert norm_rows(latest_snapshot(spark, out).collect()) == norm_rows(op(log).collect()), name
