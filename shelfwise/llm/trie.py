"""A double-array trie over byte strings, walked for many positions at once."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np


@dataclass
class Trie:
    """State s has the child ``base[s] + byte`` if ``check`` there is s. ``value`` is
    the index of the key that ends in a state, or -1. State 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    order: list[tuple[int, int, int]]  # (parent, byte, state), parents first

    def step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The child of each state for its byte, or -1."""
        child = self.base[state] + byte
        return np.where(self.check[child] == state, child, -1)


def build_trie(keys: list[bytes]) -> Trie:
    """The trie of distinct, non-empty keys."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    size = 1024 + 2 * sum(map(len, keys))
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    links, free = [], 1
    queue = deque([(0, 0, len(keys), 0)])
    while queue:
        state, low, high, depth = queue.popleft()
        if low < high and len(keys[order[low]]) == depth:
            value[state] = order[low]
            low += 1
        children, i = [], low
        while i < high:
            byte, j = keys[order[i]][depth], i
            while j < high and keys[order[j]][depth] == byte:
                j += 1
            children.append((byte, i, j))
            i = j
        if not children:
            continue
        at = free
        while used[at] or at < children[0][0] or any(used[at - children[0][0] + b] for b, _, _ in children):
            at += 1
        if len(children) == 1:
            free = at  # everything before is taken
        base[state] = at - children[0][0]
        for byte, i, j in children:
            child = int(base[state]) + byte
            used[child], check[child] = 1, state
            links.append((state, byte, child))
            queue.append((child, i, j, depth + 1))
    top = max(child for _, _, child in links) + 257 if links else 257
    return Trie(base[:top].copy(), check[:top].copy(), value[:top].copy(), links)
