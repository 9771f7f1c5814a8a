"""Token counts of greedy word pieces, without building the pieces.

A word, with a marker in front, is split by always taking the longest piece of the
vocabulary that fits. A trie alone would have to go back after every piece. Here each
state has a failure link instead, as in string matching: to the state that holds
what is left of the matched text once its longest pieces are taken off, together
with how many pieces that takes. So every character is read once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.pieces import read_vocabulary, unit_bytes
from shelfwise.llm.trie import Trie, build_trie
from shelfwise.llm.word_cache import WordCache
from shelfwise.llm.words import Words, slices, split_words


@dataclass
class Counter:
    """``fail`` is each state's failure link (-1: no pieces fit), ``popped`` the number
    of pieces taken off on the way, ``last`` the number of pieces that a word
    ending in the state still has (-1: no pieces fit)."""

    trie: Trie
    fail: np.ndarray
    popped: np.ndarray
    last: np.ndarray


def make_counter(pieces: list[bytes]) -> Counter:
    trie = build_trie(pieces)
    size = len(trie.base)
    fail, popped, last = [-1] * size, [0] * size, [-1] * size
    last[0] = 0
    base, check, value = trie.base.tolist(), trie.check.tolist(), trie.value.tolist()
    for parent, byte, state in trie.order:  # shorter texts come first
        if value[state] >= 0:
            fail[state], popped[state], last[state] = 0, 1, 1
            continue
        rest, taken = fail[parent], popped[parent]
        while rest >= 0 and check[base[rest] + byte] != rest:
            rest, taken = fail[rest], taken + popped[rest]
        if rest >= 0:
            fail[state] = base[rest] + byte
            popped[state] = taken
            if last[fail[state]] >= 0:
                last[state] = taken + last[fail[state]]
    return Counter(trie, *(np.array(x, np.int64) for x in (fail, popped, last)))


def count_pieces(words: Words, index: np.ndarray, counter: Counter) -> np.ndarray:
    """The number of pieces of each word with a marker in front; 1 where none fit."""
    data, edges = unit_bytes(words, index)
    length = np.diff(edges)
    root = np.zeros(1, np.int64)
    start = int(counter.trie.step(root, np.full(1, 32))[0])
    state, count = np.full(len(index), start), np.zeros(len(index), np.int64)
    order = np.argsort(-length, kind="stable")
    for at in range(int(length.max(initial=0))):
        order = order[:np.searchsorted(-length[order], -at)]  # words that are longer than this
        active = order[state[order] >= 0]
        byte = data[edges[active] + at].astype(np.int64)
        while len(active):
            child = counter.trie.step(state[active], byte)
            good = child >= 0
            state[active[good]] = child[good]
            active, byte = active[~good], byte[~good]
            count[active] += counter.popped[state[active]]
            state[active] = counter.fail[state[active]]
            alive = state[active] >= 0
            active, byte = active[alive], byte[alive]
    rest = np.where(state >= 0, counter.last[state], -1)
    return np.where(rest >= 0, count + rest, 1)


_caches: dict[str, WordCache] = {}


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """How many greedy word pieces each whole text has: doc_id, n_words, n_tokens.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of
    characters other than ASCII white space. A word that the vocabulary cannot spell
    counts as one token. Null and empty texts have none. Each input row gives one
    result row, also where rows repeat; an empty table gives an empty result.
    ``model`` is a sentencepiece file whose pieces serve as vocabulary, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names; only Spark's driver
    reads it.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(make_counter(read_vocabulary(model).keys))

    def run(batches):
        counter = shared.value
        if model not in _caches:
            _caches[model] = WordCache(lambda words, index: (
                count_pieces(words, index, counter), np.ones(len(index), np.int64)))
        for batch in slices(batches, most_bytes=1 << 20):
            words = split_words(batch.column("text"))
            total = np.concatenate([[0], np.cumsum(_caches[model](words)[0])])[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(words.first).astype(np.int64)),
                 pa.array(np.diff(total).astype(np.int64))], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
