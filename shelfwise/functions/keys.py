"""Repeatable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_uuid(table: str, key: Column, salt: str = "shelfwise") -> Column:
    """Lower-case 8-4-4-4-12 hex identifier from SHA-256 of salt, table and key:
    the same inputs give the same uuid on every run."""
    h = F.sha2(F.concat_ws(":", F.lit(salt), F.lit(table), key.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def enum_position(c: Column | str, values: tuple[str, ...]) -> Column:
    """1-based position of a value in an enumeration (0 when absent), for
    sorting enums in declaration order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(v) for v in values]), col)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour containing a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
