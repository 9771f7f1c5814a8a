"""Field validators as column expressions (null input -> null unless stated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import trim_space

UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Plain address: one @, a local part without spaces or angle brackets, and a
# domain with a dot that has a character before it and two after it.
EMAIL_RE = r"^[^@\s<>]+@[^@]+\.[^@]{2,}\z"
MAX_EMAIL_BYTES = 254


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c: Column | str) -> Column:
    return F.coalesce(_c(c).rlike(UUID_RE), F.lit(False))


def clean_email(c: Column | str) -> Column:
    """Trimmed, lower-cased email."""
    return F.lower(trim_space(c))


def is_email(clean: Column | str) -> Column:
    """Validity of an already cleaned email (false for null)."""
    col = _c(clean)
    return F.coalesce(
        (F.octet_length(col) <= MAX_EMAIL_BYTES) & col.rlike(EMAIL_RE),
        F.lit(False))


def clean_isbn(c: Column | str) -> Column:
    """ISBN with hyphens and spaces removed."""
    return F.regexp_replace(_c(c), "[- ]", "")


def is_isbn13(clean: Column | str) -> Column:
    """Exactly 13 ASCII digits whose last digit is the ISBN-13 check digit
    (weights 1,3,1,3,... over the first twelve)."""
    col = _c(clean)
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(12)), F.lit(0),
        lambda acc, i: acc + F.substring(col, i, 1).cast("int")
        * F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(3)))
    check = (10 - weighted % 10) % 10
    return F.when(col.rlike(r"^[0-9]{13}\z"),
                  check == F.substring(col, 13, 1).cast("int")).otherwise(F.lit(False))


def is_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` that names a real calendar date."""
    col = _c(c)
    return F.coalesce(col.rlike(ISO_DATE_RE) & F.try_to_date(col, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def char_len(c: Column | str) -> Column:
    """Length in code points."""
    return F.char_length(_c(c))
