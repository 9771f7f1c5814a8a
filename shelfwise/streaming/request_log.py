"""The request log read as a stream.

The log arrives in shipping order with exact repeats and lines that are hours
or days late. Every stream here de-duplicates on ``request_id`` with a
stateful ``dropDuplicates`` and no watermark, so a repeat is recognised
however late it comes and no late line is dropped. That state grows with the
number of distinct requests; the RocksDB state store keeps it on local disk
of the executors and checkpoints it to the checkpoint folder, so a restart
neither loses nor double counts lines. Every micro-batch opens and commits the
whole state, so a backlog is best read in one batch, not file by file.

Sinks: the clean log goes to the file sink (exactly-once through its commit
log). Running aggregates run in complete mode and each micro-batch writes
the full result to a folder named by its batch id, replacing only the
folder of that same batch on a replay; the newest batch folder is the
current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.config import RECOMMENDED_CONF
from shelfwise.functions.routes import effective_status, route_of
from shelfwise.schemas import REQUEST_LOG
from shelfwise.sources.files import is_dir, list_names

THROTTLED = 429

# Keyed state on the executors' disks, with one bound on its memory per executor.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The request log at ``path`` (a folder of Parquet files, or one file) as
    a stream with its declared schema. Without ``files_per_trigger`` a
    micro-batch takes all files that are there."""
    reader = spark.readStream.schema(REQUEST_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # one file: a glob matching just that file, resolved against its folder
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def distinct_lines(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["request_id"])


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool, table: str | None = None) -> StreamingQuery:
    """Start the stream with its state in RocksDB. A query keeps the settings it
    was started with, so the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in _STATE}
    try:
        for key, value in _STATE.items():
            spark.conf.set(key, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start(table)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_dedupe(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every distinct request once to the Parquet table at ``table``."""
    w = (distinct_lines(stream).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(stream.sparkSession, w, available_now, table)


def metrics(stream: DataFrame) -> DataFrame:
    """Running distinct-request counts by method, route and status (throttled
    requests excluded, status 0 read as 200)."""
    d = distinct_lines(stream).filter(F.col("status") != THROTTLED)
    return d.groupBy("method", route_of("method", "path").alias("route"),
                     effective_status("status").alias("status")).agg(F.count(F.lit(1)).alias("requests"))


def error_rates(stream: DataFrame, size: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Per route and sliding window: requests, errors (>= 500), throttled
    (429) and the error rate, over distinct requests."""
    d = distinct_lines(stream).withColumn("_st", effective_status("status"))
    g = d.groupBy(F.window("ts", size, slide).alias("w"), route_of("method", "path").alias("route")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("_st") >= 500).alias("errors"),
        F.count_if(F.col("_st") == THROTTLED).alias("throttled"))
    return g.select(F.col("w.start").alias("window_start"), "route", "requests", "errors", "throttled",
                    (F.col("errors") / F.col("requests")).alias("error_rate"))


def start_snapshots(agg: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregate in complete mode, writing each micro-batch's full
    result to ``<table>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    w = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(agg.sparkSession, w, available_now)


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest batch folder of a snapshot table."""
    ids = [int(n.split("=", 1)[1]) for n in list_names(spark, table) if n.startswith("batch=")]
    return spark.read.parquet(f"{table}/batch={max(ids)}")


def sessions(stream: DataFrame, gap: str = "3 minutes", lateness: str = "2 days") -> DataFrame:
    """Per-client activity sessions closed by ``gap`` idle time, as a stream.
    A session is emitted once the watermark (newest line minus ``lateness``)
    has passed its end; lines later than that bound are dropped by Spark's
    session windows, so the bound should cover the log's lateness."""
    d = distinct_lines(stream).withWatermark("ts", lateness)
    g = d.groupBy("client", F.session_window("ts", gap).alias("s")).agg(F.count(F.lit(1)).alias("requests"))
    return g.select("client", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "requests")


def start_sessions(stream: DataFrame, table: str, checkpoint: str, gap: str = "3 minutes",
                   lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append closed sessions to the Parquet table at ``table``."""
    w = (sessions(stream, gap, lateness).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(stream.sparkSession, w, available_now, table)
