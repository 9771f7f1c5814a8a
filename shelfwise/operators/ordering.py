"""Order-dependent computations that stay parallel when one key is hot.

A running count or rank "per key in seq order" is usually a window
partitioned by the key, which sends every row of a hot key (a heavy borrower,
a popular book, a crawler) through one task. These helpers split each key's
order into buckets of consecutive order values: one small aggregate per
(key, bucket) gives each bucket's starting offset (a window over the buckets
of a key, which are few), and the row-level window runs per (key, bucket).
The result equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("bigint")


def running_sums(df: DataFrame, keys: list[str], order: str, values: dict[str, Column | str],
                 bucket_width: int, inclusive: bool = True, tiebreak: list[str] | None = None) -> DataFrame:
    """Add one column per entry of ``values`` (out name -> value): the sum of
    that value over rows of the same ``keys`` that come before (and, if
    ``inclusive``, at) each row in (``order``, ``tiebreak``) order. ``order``
    must be numeric; rows are bucketed by ``floor(order / bucket_width)``."""
    tb = [F.col(c) for c in (tiebreak or [])]
    d = df.withColumn("_bk", _bucket(F.col(order), bucket_width))
    vals = {}
    for i, (out, value) in enumerate(values.items()):
        v = F.col(value) if isinstance(value, str) else value
        vals[out] = f"_v{i}"
        d = d.withColumn(f"_v{i}", v.cast("bigint"))
    per_bucket = d.groupBy(*keys, "_bk").agg(*[F.sum(v).alias(f"{v}_t") for v in vals.values()])
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bk", *[
        F.coalesce(F.sum(f"{v}_t").over(wb), F.lit(0)).alias(f"{v}_o") for v in vals.values()])
    d = d.join(offsets, [*keys, "_bk"])
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*keys, "_bk").orderBy(F.col(order), *tb).rowsBetween(*frame)
    for out, v in vals.items():
        d = d.withColumn(out, F.col(f"{v}_o") + F.coalesce(F.sum(v).over(w), F.lit(0)))
    return d.drop("_bk", *vals.values(), *[f"{v}_o" for v in vals.values()])


def running_sum(df: DataFrame, keys: list[str], order: str, value: Column | str, out: str,
                bucket_width: int, inclusive: bool = True, tiebreak: list[str] | None = None) -> DataFrame:
    """Single-value form of ``running_sums``."""
    return running_sums(df, keys, order, {out: value}, bucket_width, inclusive, tiebreak)


def rank_in_order(df: DataFrame, keys: list[str], order: str, out: str,
                  bucket_width: int, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its keys in
    (``order``, ``tiebreak``) order."""
    return running_sum(df, keys, order, F.lit(1), out, bucket_width, tiebreak=tiebreak)


def global_rank(df: DataFrame, order: str, out: str, bucket_width: int,
                tiebreak: list[str] | None = None) -> DataFrame:
    """1-based position of each row in (``order``, ``tiebreak``) over the whole
    table, without a single-partition window."""
    return rank_in_order(df.withColumn("_all", F.lit(0)), ["_all"], order, out, bucket_width,
                         tiebreak).drop("_all")


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                   bucket_width: int, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same keys in
    (``order``, ``tiebreak``) order, null for the first row."""
    tb = [F.col(c) for c in (tiebreak or [])]
    d = df.withColumn("_bk", _bucket(F.col(order), bucket_width))
    w = Window.partitionBy(*keys, "_bk").orderBy(F.col(order), *tb)
    d = d.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    # the last value of each bucket, carried to the next non-empty bucket of the key
    latest = F.max(value) if value == order else F.max_by(F.col(value), F.struct(F.col(order), *tb))
    last = d.groupBy(*keys, "_bk").agg(latest.alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bk")
    carried = last.select(*keys, "_bk", F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carried, [*keys, "_bk"])
    return (d.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_bk", "_lag", "_first", "_carry"))
