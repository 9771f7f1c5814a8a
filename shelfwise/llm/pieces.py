"""Encoding texts into pieces of a vocabulary, and back.

The segmentation is the unigram one: of all ways to split a text into pieces, the
one with the largest sum of log scores, found by the Viterbi algorithm over a
double-array trie of the pieces. Characters that no piece covers become one piece
per byte. A space is part of the piece that follows it, written there with a marker,
and runs of spaces have pieces of their own; texts start with one such space more. No
piece goes on from a word into white space, so each distinct word, with the white space
before it, is segmented once and then looked up.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.trie import Trie, build_trie
from shelfwise.llm.word_cache import WordCache, runs
from shelfwise.llm.words import Words, slices, split_words

_MARKER = "▁"
# How much worse than the worst piece a character without a piece scores.
_UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces (UTF-8, marker as a space) with log scores; ``ids`` are their ids in
    the vocabulary file and ``bytes_from`` is the id of the piece for byte 0."""

    keys: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    bytes_from: int
    trie: Trie

    @functools.cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces joined, and the start and length of each id's."""
        start, length = (np.zeros(max(self.ids.max(), self.bytes_from + 255) + 1, np.int64) for _ in range(2))
        sizes = np.array([len(k) for k in self.keys])
        start[self.ids], length[self.ids] = np.cumsum(sizes) - sizes, sizes
        start[self.bytes_from:self.bytes_from + 256] = sizes.sum() + np.arange(256)
        length[self.bytes_from:self.bytes_from + 256] = 1
        return np.frombuffer(b"".join(self.keys) + bytes(range(256)), np.uint8), start, length


def make_vocabulary(pieces: list[str], scores: list[float], ids: list[int], bytes_from: int) -> Vocabulary:
    keys = [p.replace(_MARKER, " ").encode() for p in pieces]
    return Vocabulary(keys, np.array(ids, np.int32), np.array(scores, np.float32), bytes_from, build_trie(keys))


def read_vocabulary(model: str) -> Vocabulary:
    """The vocabulary of a sentencepiece model file with byte pieces.

    Files of merged pairs score a piece by its rank, not by its frequency. Such
    ranks are turned into log probabilities by Zipf's law. Pieces with a marker
    after other characters are left out: a space after a word starts a new piece.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=model)
    normal = [i for i in range(file.get_piece_size())
              if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))
              and _MARKER not in file.id_to_piece(i).lstrip(_MARKER)]
    scores = np.array([file.get_score(i) for i in normal])
    if (scores == np.round(scores)).all():
        weight = 1 / (1 - scores)
        scores = np.log(weight / weight.sum())
    return make_vocabulary([file.id_to_piece(i) for i in normal], list(scores), normal, file.piece_to_id("<0x00>"))


def unit_bytes(words: Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words joined, each with the white space in its byte range, and
    the edges between them."""
    length = words.end[index] - words.start[index]
    return words.data[runs(words.start[index], length)], np.concatenate([[0], np.cumsum(length)])


def segment(words: Words, index: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the best pieces of each word, joined, and their number per word."""
    data, edges = unit_bytes(words, index)
    trie, total = vocabulary.trie, len(data)
    length = np.diff(edges)
    begin = np.repeat(edges[:-1], length)
    stop = np.repeat(edges[1:], length)
    padded = np.concatenate([data, np.zeros(1, np.uint8)]).astype(np.int64)

    # All pieces that match anywhere, as edges from their first to their next byte.
    at = np.flatnonzero((data & 0xC0) != 0x80)
    following = np.append(at[1:], total)
    char_end = np.zeros(total + 1, np.int64)
    char_end[at] = following
    origin, state, depth = at, np.zeros(len(at), np.int64), 0
    found = []
    covered = np.zeros(total + 1, bool)
    while len(origin):
        state = trie.step(state, padded[origin + depth])
        depth += 1
        live = state >= 0
        origin, state = origin[live], state[live]
        piece = trie.value[state]
        hit = piece >= 0
        found.append((origin[hit], origin[hit] + depth, piece[hit]))
        covered[origin[hit][origin[hit] + depth == char_end[origin[hit]]]] = True
        more = origin + depth < stop[origin]
        origin, state = origin[more], state[more]
    bare = at[~covered[at]]
    found.append((bare, char_end[bare], np.full(len(bare), -1)))
    source, target, piece = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    lowest = vocabulary.scores.min() - np.float32(_UNKNOWN_PENALTY)
    score = np.append(vocabulary.scores, lowest)[piece].astype(np.float32)

    # The best way to each byte; all words advance together. target is shifted by the
    # word's number, since a word's end is the next one's start.
    number = np.repeat(np.arange(len(index)), length)
    node_from, node_to = source + number[source], target + number[source]
    offset = source - begin[source]
    order = np.lexsort((target, offset))
    groups = np.flatnonzero(np.diff(offset[order], prepend=-1))
    best = np.full(total + len(index), -np.inf, np.float32)
    best[edges[:-1] + np.arange(len(index))] = 0
    back = np.full(total + len(index), -1, np.int64)
    for low, high in zip(groups, np.append(groups[1:], len(order))):
        some = order[low:high]
        new = best[node_from[some]] + score[some]
        better = new > best[node_to[some]]
        best[node_to[some[better]]] = new[better]
        back[node_to[some[better]]] = some[better]

    used = np.zeros(len(source), bool)
    node = (edges[1:] + np.arange(len(index)))[length > 0]
    while len(node):
        edge = back[node]
        used[edge] = True
        node = node_from[edge]
        node = node[back[node] >= 0]
    path = np.flatnonzero(used)
    path = path[np.argsort(source[path])]
    unknown = piece[path] < 0
    # a character without a piece gives one id per byte
    copies = np.where(unknown, target[path] - source[path], 1)
    ids = np.repeat(vocabulary.ids[piece[path]].astype(np.int32), copies)
    spelled = np.repeat(unknown, copies)
    ids[spelled] = vocabulary.bytes_from + data.astype(np.int32)[runs(source[path][unknown], copies[unknown])]
    return ids, np.bincount(number[source[path]], copies, len(index)).astype(np.int64)


def encode(texts: pa.Array, vocabulary: Vocabulary, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts joined, and the edges between the texts."""
    plain = split_words(texts)
    data, offsets = plain.data, plain.offsets
    filled = offsets[:-1][np.diff(offsets) > 0]
    # Every text gets one more space in front.
    shift = np.cumsum(np.bincount(filled, minlength=len(data) + 1))[:len(data)] if len(data) else np.zeros(0, int)
    data = np.insert(data, filled, 32)
    lengths = np.diff(offsets)
    offsets = np.concatenate([[0], np.cumsum(lengths + (lengths > 0))])
    # A word takes in all white space before it; what ends a text stands alone.
    cuts = np.unique(np.concatenate([offsets, plain.end + shift[plain.end - 1]]))
    first = np.searchsorted(cuts[:-1], offsets)
    ids, counts = cache(Words(data, offsets, cuts[:-1], cuts[1:], first))
    return ids.astype(np.int32), np.concatenate([[0], np.cumsum(counts)])[first]


def decode(ids: np.ndarray, edges: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """The UTF-8 text of each run of ids, without the space put in front."""
    letters, start, length = vocabulary.spelled
    data = letters[runs(start[ids], length[ids])].tobytes()
    cuts = np.concatenate([[0], np.cumsum(length[ids])])[edges]
    return [data[a + 1:b] if data[a:a + 1] == b" " else data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Every document as pieces: doc_id, n_pieces, ids, and restored, whether
    decoding the ids gives back exactly the text.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts
    have no pieces. Each input row gives one result row, also where rows repeat. An
    empty table gives an empty result. ``model`` is a sentencepiece file, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names; only Spark's driver
    reads it.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model))

    def run(batches):
        vocabulary = shared.value
        # Ends with the task: workers live on, and what they hold lacks other steps.
        cache = WordCache(lambda words, index: segment(words, index, vocabulary))
        for batch in slices(batches, most_bytes=1 << 20):
            ids, edges = encode(batch.column("text"), vocabulary, cache)
            texts = split_texts(batch.column("text"))
            same = [a == b for a, b in zip(decode(ids, edges, vocabulary), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(edges).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids)), pa.array(same)],
                names=["doc_id", "n_pieces", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def split_texts(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; nulls are empty."""
    return [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
