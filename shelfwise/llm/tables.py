"""Intermediate tables of the text operators, kept in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import scratch_path

# A side with at most this many rows of a few numbers each is sent to every executor.
SMALL_ROWS = 2_000_000
# Vectors travel in parts of this many numbers, so that an Arrow batch of them stays small.
_PART = 4096


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = SMALL_ROWS, numbers: str | None = None) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; otherwise as
    it is, for a shuffled join. Each entry of the array column ``numbers`` counts as
    one more row. Count a saved table, not a plan."""
    if numbers is None:
        count = df.limit(rows + 1).count()
    else:
        count = df.agg(F.sum(1 + F.coalesce(F.size(numbers), F.lit(0)))).first()[0] or 0
    return F.broadcast(df) if count <= rows else df


def vector_rows(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's vector of 32-bit floats as rows for ``summed_vectors``."""
    parts = [vector[at:at + _PART].tobytes() for at in range(0, len(vector), _PART)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                     names=["part", "numbers"])


def summed_vectors(df: DataFrame, vector: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   ) -> np.ndarray:
    """The sum of the equally long vectors that ``vector`` makes of each partition. Every
    part is added up in one task, so the driver gets a single vector."""
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                numbers = np.frombuffer(numbers.as_buffer(), np.float32)
                sums[part] = sums[part] + numbers if part in sums else numbers.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            names=["part", "numbers"])

    schema = "part int, numbers binary"
    rows = df.mapInArrow(vector, schema).repartition("part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(row.numbers, np.float32) for row in sorted(rows, key=lambda r: r.part)])
