"""White-space words of whole Arrow text columns, found and hashed with numpy.

Words are maximal runs of characters other than the ASCII white space
``\\x20`` and ``\\x09``-``\\x0D``. Because those separators are single bytes in
UTF-8, everything works on the column's byte buffer without building strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
# Longer lists of powers, for very long texts, are made anew each time.
_KEPT_POWERS = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power(radix: int, n: int) -> np.ndarray:
    """At least the first n powers of radix modulo 2**64, kept between calls."""
    if radix in _powers and len(_powers[radix]) >= n:
        return _powers[radix]
    row = np.full(max(n, 1 << 16), radix, np.uint64)
    row[0] = 1
    np.multiply.accumulate(row, out=row)
    if n <= _KEPT_POWERS:
        _powers[radix] = row
    return row


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a text column: ``data`` holds its bytes, ``start`` and ``end``
    each word's byte range, ``first`` the index of every row's first word (with
    one more entry for the end)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power(_RADIX, n)[:n], out=total[1:])
        return mix((total[self.end] - total[self.start]) * _power(_INVERSE, n)[self.start])

    def text(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """The words of every row, with A-Z as a-z if ``lower``. ``between`` marks the
    single-byte characters that separate words."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20,
           ) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most_bytes`` of text, so that working
    memory stays bounded; a longer text forms a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)
    # The worker lives on beside other tasks.
    pa.default_memory_pool().release_unused()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` word hashes; the run starting at word i is
    entry i."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + words[k:k + n]
    return mix(out)
