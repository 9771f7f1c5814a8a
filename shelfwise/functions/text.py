"""Text comparison the way the lending store compares text.

The store's collation ignores case, accents and trailing blanks. For equality,
grouping and joins the ``UNICODE_CI_AI_RTRIM`` collation does exactly that;
for ``LIKE`` search and for sort keys we fold text instead: lower-case, strip
combining marks, map accented Latin letters to their base letter and spell out
the ligatures.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI_RTRIM"


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters with a diacritic (U+00C0..U+024F) mapped to the
    ASCII letter they decompose to; built from Unicode decompositions."""
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    # Letters with a stroke or dot have no decomposition but compare equal to
    # their base letter when accents are ignored.
    for ch, base in (("ø", "o"), ("đ", "d"), ("ł", "l"), ("ħ", "h"), ("ŧ", "t"), ("ı", "i")):
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, PLAIN = _accent_table()

# Ligatures that fold to two letters.
LIGATURES = (("œ", "oe"), ("æ", "ae"), ("ß", "ss"))


def fold(c: Column | str) -> Column:
    """Case- and accent-insensitive form of a text column."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.regexp_replace(F.lower(col), r"\p{M}+", "")
    out = F.translate(out, ACCENTED, PLAIN)
    for lig, spelled in LIGATURES:
        out = F.regexp_replace(out, lig, spelled)
    return out


def sort_key(c: Column | str) -> Column:
    """Sort key ignoring case, accents and trailing blanks."""
    col = F.col(c) if isinstance(c, str) else c
    return fold(F.regexp_replace(col, " +$", ""))


def collated(c: Column | str) -> Column:
    """The column under the store's collation, for equality, grouping and joins."""
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(col, COLLATION)


def like_term(term: str) -> str:
    """A search term made safe for Spark's LIKE: ``%`` and ``_`` stay wildcards,
    a backslash escapes only ``%``, ``_`` or another backslash and is dropped
    elsewhere (Spark refuses other escapes)."""
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term) and term[i + 1] in "%_\\":
                out.append(term[i:i + 2])
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def contains_folded(c: Column | str, term: str) -> Column:
    """``c LIKE '%term%'`` ignoring case and accents; a blank term matches every
    non-null value."""
    col = F.col(c) if isinstance(c, str) else c
    pattern = fold(F.concat(F.lit("%"), F.lit(like_term(term)), F.lit("%")))
    return F.like(fold(col), pattern)


def trim_space(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (Spark's ``trim`` only
    removes ASCII spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^[\s\p{Z}\x{0085}]+|[\s\p{Z}\x{0085}]+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text."""
    return F.coalesce(trim_space(c) == F.lit(""), F.lit(True))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, as stored (an empty first name leaves
    a leading space)."""
    f = F.col(first) if isinstance(first, str) else first
    l = F.col(last) if isinstance(last, str) else last
    return F.concat_ws(" ", f, l)
