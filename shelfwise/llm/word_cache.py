"""Number lists that depend on a word alone, computed once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfwise.llm.words import Words


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... of each given length, joined."""
    ends = np.cumsum(length)
    if not len(length) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(start - (ends - length), length)


class WordCache:
    """Looks up the numbers of words, asking ``compute`` for those of new words.

    ``compute(words, index)`` gets the positions of distinct words and returns
    their numbers joined, with the count for each. Words are told apart by a
    64-bit hash. When more than ``most`` words are held, the cache starts afresh,
    so its memory stays bounded; results don't depend on what it holds.
    """

    def __init__(self, compute: Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 most: int = 1_500_000):
        self.compute, self.most = compute, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.values: np.ndarray | None = None

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in order, and how many each word has."""
        hashes, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != hashes[inside]
        if new.any():
            if len(self.keys) + new.sum() > self.most:
                self._clear()
                new[:] = True
            values, length = self.compute(words, first[new])
            old = self.values if self.values is not None else values[:0]
            start = len(old) + np.cumsum(length) - length
            self.values = np.concatenate([old, values])
            place = np.searchsorted(self.keys, hashes[new])
            self.keys = np.insert(self.keys, place, hashes[new])
            self.start = np.insert(self.start, place, start)
            self.length = np.insert(self.length, place, length)
            at = np.searchsorted(self.keys, hashes)
        length = self.length[at][inverse]
        if self.values is None:
            return np.zeros(0, np.int64), length
        return self.values[runs(self.start[at][inverse], length)], length
