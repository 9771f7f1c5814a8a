"""Token-bucket burst flags over the request log read as a stream.

Each client's state holds its pending requests and its bucket. A request is
settled only once the watermark has passed it, so every request is settled
in (ts, request_id) order as long as lines are at most ``lateness`` late;
the watermark delay is that bound. After the last settled request, once the
bucket is certainly full again (burst/rate seconds), the state is dropped: a
later request starts from a full bucket either way. A line later than the
bound is settled when it arrives, after requests that came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.streaming.request_log import distinct_lines

OUTPUT = "request_id string, client string, refused boolean"
STATE = "pending_t array<bigint>, pending_id array<string>, tokens bigint, last_t bigint, started boolean"


def _settle(rate: int, burst: int):
    cap = burst * 1_000_000
    one = 1_000_000
    refill_us = -(-burst * 1_000_000 // rate)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        client = key[0]
        if state.exists:
            p_t, p_id, tokens, last_t, started = state.get
            pending = list(zip(p_t, p_id))
        else:
            pending, tokens, last_t, started = [], cap, 0, False
        for pdf in batches:
            pending.extend(zip(pdf["t"].tolist(), pdf["request_id"].tolist()))
        wm_us = state.getCurrentWatermarkMs() * 1000
        pending.sort()
        ready = [p for p in pending if p[0] <= wm_us]
        rest = [p for p in pending if p[0] > wm_us]
        ids, refused = [], []
        for t, rid in ready:
            if started:
                tokens = min(cap, tokens + rate * max(0, t - last_t))
            started = True
            last_t = max(last_t, t)
            if tokens >= one:
                tokens -= one
                refused.append(False)
            else:
                refused.append(True)
            ids.append(rid)
        if rest:
            state.update(([t for t, _ in rest], [r for _, r in rest], tokens, last_t, started))
            state.setTimeoutTimestamp(rest[0][0] // 1000 + 1)
        elif started and wm_us < last_t + refill_us:
            state.update(([], [], tokens, last_t, started))
            state.setTimeoutTimestamp((last_t + refill_us) // 1000 + 1)
        else:
            state.remove()
        if ids:
            yield pd.DataFrame({"request_id": ids, "client": [client] * len(ids), "refused": refused})

    return run


def burst_flags(stream: DataFrame, rate: int = 10, burst: int = 20, lateness: str = "2 days") -> DataFrame:
    """Streaming flags: one row per distinct request once it is settled."""
    d = distinct_lines(stream).withWatermark("ts", lateness).select(
        "client", "request_id", "ts", F.unix_micros("ts").alias("t"))
    return d.groupBy("client").applyInPandasWithState(
        _settle(rate, burst), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_burst_flags(stream: DataFrame, table: str, checkpoint: str, rate: int = 10, burst: int = 20,
                      lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append settled flags to the Parquet table at ``table``."""
    w = (burst_flags(stream, rate, burst, lateness).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(table)
