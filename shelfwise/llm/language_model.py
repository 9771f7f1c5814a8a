"""Log-probabilities of texts under a small neural language model.

The model is log-bilinear: the vectors of the ``CONTEXT`` words before, each turned by the
matrix of its place, add up to a prediction, and its match with a word's vector is that
word's score. Each word with at least ``LEAST`` occurrences in the training texts has an
entry of its own, so the vocabulary grows with the corpus; ``VOCABULARY`` bounds what every
executor has to hold. All other words, unseen ones too, share entries by their endings and
are told apart there by their smoothed frequency. A text ends with an end token, which is
also what its first words follow.

Entries form classes of similar frequency. The prediction first gives the probabilities of
all classes, then those of the entries in the word's class, so both are normalised by
products with small matrices, however large the vocabulary.

Training is noise-contrastive: the model learns to tell the words of the texts from noise
words drawn by frequency, whose share in every step is computed rather than drawn. Every task
goes through its own texts once. After each round the tasks' models are averaged, each row
of weights by how much a task has learned about it.

Frequencies of words: the most frequent ones go to every executor, as many as ``FREQUENT``.
The occurrences of all rarer words are joined with the rest of the frequency table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved, summed_vectors, vector_rows
from shelfwise.llm.words import slices, split_words

LEAST = 20
VOCABULARY = 15_360
FREQUENT = 500_000
CONTEXT = 2
_WIDTH = 16
_NOISE = 25
_ROUNDS = 2
# Texts of this many tokens at least make a training task worth its model's transport.
_TASK_TOKENS = 4_000_000
_BATCH = 16_384
_BLOCK = 1024  # rows of scores that stay in a core's cache
_ENDINGS = 1024  # a power of two: the lowest bits of a token's key tell its ending
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end token's key


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts, each text followed by the end token, and the edges
    between texts. A key is the word's hash, with its last three bytes in the lowest bits."""
    words = split_words(texts, lower=True)
    edges = words.first + np.arange(len(words.first))
    ending = np.zeros(len(words.start), np.uint64)
    for back in (1, 2, 3):
        ending = ending * np.uint64(37) + words.data[np.maximum(words.end - back, words.start)]
    keys = words.hashes() & ~np.uint64(_ENDINGS - 1) | ending % np.uint64(_ENDINGS)
    return np.insert(keys, words.first[1:], _END), edges


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate(counts), len(keys)).astype(np.int64)


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs: key and n."""
    def count(batches):
        keys, counts, held = [], [], 0
        for batch in slices(batches, most_bytes=1 << 20):
            found, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            keys.append(found)
            counts.append(n)
            held += len(found)
            if held > 2_000_000:
                key, n = _summed(keys, counts)
                keys, counts, held = [key], [n], 0
                if len(key) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])
                    keys, counts = [], []
        if keys:
            key, n = _summed(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Entries:
    """The model's entry of every token, and the frequencies of the usual tokens.

    ``keys`` and ``counts`` are the most frequent tokens, by falling frequency; ``rest``
    holds the occurrences and the number of distinct tokens for each ending."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, rest: np.ndarray):
        own = min(VOCABULARY, int((counts >= LEAST).sum()))
        endings = (keys & np.uint64(_ENDINGS - 1)).astype(np.int64)
        rest = rest - [np.bincount(endings[:own], weights, _ENDINGS) for weights in (counts[:own], np.ones(own))]
        sizes = np.concatenate([counts[:own], rest[0]])
        order = np.argsort(-sizes, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.sizes = sizes[order]  # occurrences of every entry, most frequent first
        self.of_ending = place[own:]
        # what an entry's tokens share: nothing to tell apart where it has a single one
        self.shared = np.zeros(len(order))
        self.shared[self.of_ending] = np.log10(rest.sum(0) + 1)
        self.several = np.zeros(len(order), bool)
        self.several[self.of_ending] = True
        by_key = np.argsort(keys)
        self.keys, self.counts = keys[by_key], counts[by_key]
        self.entry = np.concatenate([place[:own], self.of_ending[endings[own:]]])[by_key]

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and frequency of each token; the frequency is 0 if it isn't a usual one."""
        entry = self.of_ending[(tokens & np.uint64(_ENDINGS - 1)).astype(np.int64)]
        if not len(self.keys):
            return entry, np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        usual = self.keys[at] == tokens
        return np.where(usual, self.entry[at], entry), np.where(usual, self.counts[at], 0)

    def before(self, entry: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The entries one, two ... places before each token; ends stand before a text."""
        end = self.find(np.array([_END]))[0][0]
        age = np.arange(len(entry)) - np.repeat(edges[:-1], np.diff(edges))
        return np.stack([np.where(age >= k, np.roll(entry, k), end) for k in range(1, CONTEXT + 1)])


def _contrast(found: np.ndarray, vectors: np.ndarray, bias: np.ndarray, share: np.ndarray, hit: np.ndarray,
              ) -> np.ndarray:
    """How the noise-contrastive likelihood changes with the score of each column (a vector
    and bias) for each row of predictions. ``share`` is the noise distribution over the
    columns, ``hit`` the true column of each row."""
    drawn = _NOISE * share
    against, offset = -vectors.T, np.log(drawn) - bias
    slope = np.empty((len(hit), len(share)), np.float32)
    for start in range(0, len(hit), _BLOCK):
        part = slope[start:start + _BLOCK]
        np.matmul(found[start:start + _BLOCK], against, out=part)
        part += offset
        with np.errstate(over="ignore"):
            np.exp(part, out=part)
        part += 1
        np.divide(-drawn, part, out=part)
    rows = np.arange(len(hit))
    at_hit = slope[rows, hit]
    slope[rows, hit] = at_hit + 1 + at_hit / drawn[hit]
    return slope


def _log_share(found: np.ndarray, vectors: np.ndarray, bias: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """The normalised log probability of the true column of each row."""
    out = np.empty(len(hit), np.float32)
    for start in range(0, len(hit), _BLOCK):
        part = slice(start, start + _BLOCK)
        scores = found[part] @ vectors.T
        scores += bias
        chance = scores[np.arange(len(scores)), hit[part]]
        top = scores.max(1)
        scores -= top[:, None]
        np.exp(scores, out=scores)
        out[part] = chance - top - np.log(scores.sum(1))
    return out


class Model:
    """A log-bilinear model over entries with the given frequencies, most frequent first.
    Untrained, it gives every entry its smoothed frequency, whatever stands before."""

    def __init__(self, sizes: np.ndarray, seed: int = 7):
        self.side = math.isqrt(len(sizes) - 1) + 1
        sizes = sizes + 1.0
        classes = np.add.reduceat(sizes, np.arange(0, len(sizes), self.side))
        self.class_share = (classes / classes.sum()).astype(np.float32)
        self.share = (sizes / np.repeat(classes, self.side)[:len(sizes)]).astype(np.float32)
        vectors = np.random.default_rng(seed).normal(0, 0.3, (len(sizes), _WIDTH))
        turns = np.stack([np.eye(_WIDTH) / k for k in range(1, CONTEXT + 1)])
        self.weights = [x.astype(np.float32) for x in (
            vectors, turns, np.zeros((len(classes), _WIDTH)), np.log(self.class_share)[:, None],
            np.zeros((len(sizes), _WIDTH)), np.log(self.share)[:, None])]
        # summed squares of the gradients of each row of weights: they slow its steps down
        self.squares = [np.full((*x.shape[:-1], 1), 1e-2, np.float32) for x in self.weights]

    def _classes(self, target: np.ndarray):
        """For sorted targets: each class that occurs, as its entries and its rows."""
        cuts = np.flatnonzero(np.diff(target // self.side)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(target)]):
            low = target[a] // self.side * self.side
            yield slice(low, low + self.side), slice(a, b)

    def _step(self, which: int, gradient: np.ndarray, rate: float) -> None:
        gradient = gradient.astype(np.float32, copy=False)
        self.squares[which] += np.square(gradient).mean(-1, keepdims=True)
        self.weights[which] += gradient * (rate / np.sqrt(self.squares[which]))

    def learn(self, before: np.ndarray, target: np.ndarray, rate: float = 0.1) -> None:
        """One step on a batch of tokens and the entries before them."""
        order = np.argsort(target)
        before, target = before[:, order], target[order]
        vectors, turns, class_vectors, class_bias, word_vectors, word_bias = self.weights
        near = vectors[before]
        found = np.matmul(near, turns).sum(0)
        slope = _contrast(found, class_vectors, class_bias[:, 0], self.class_share, target // self.side)
        pull = slope @ class_vectors
        self._step(2, slope.T @ found, rate)
        self._step(3, slope.sum(0)[:, None], rate)
        words, biases = np.zeros_like(word_vectors), np.zeros_like(word_bias)
        for own, rows in self._classes(target):
            slope = _contrast(found[rows], word_vectors[own], word_bias[own, 0], self.share[own],
                              target[rows] - own.start)
            pull[rows] += slope @ word_vectors[own]
            words[own], biases[own, 0] = slope.T @ found[rows], slope.sum(0)
        self._step(4, words, rate)
        self._step(5, biases, rate)
        self._step(1, np.matmul(near.transpose(0, 2, 1), pull), rate)
        back = np.matmul(pull, turns.transpose(0, 2, 1)).reshape(-1, _WIDTH)
        cells = before.reshape(-1, 1) * _WIDTH + np.arange(_WIDTH)
        self._step(0, np.bincount(cells.ravel(), back.ravel(), vectors.size).reshape(vectors.shape), rate)

    def log_probabilities(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The normalised log10 probability of each token's entry after those before it."""
        vectors, turns, class_vectors, class_bias, word_vectors, word_bias = self.weights
        out = np.empty(len(target))
        for start in range(0, len(target), 4 * _BATCH):
            part = slice(start, start + 4 * _BATCH)
            order = np.argsort(target[part])
            hit = target[part][order]
            found = np.matmul(vectors[before[:, part][:, order]], turns).sum(0)
            chance = _log_share(found, class_vectors, class_bias[:, 0], hit // self.side)
            for own, rows in self._classes(hit):
                chance[rows] += _log_share(found[rows], word_vectors[own], word_bias[own, 0], hit[rows] - own.start)
            out[start + order] = chance / math.log(10)
        return out

    def lesson(self, start: Model) -> np.ndarray:
        """What was learned since ``start``: changes of weights times their evidence, the
        evidence, and a one that counts the lessons when they are added up."""
        gains = [new - old for new, old in zip(self.squares, start.squares)]
        changes = [(new - old) * gain for new, old, gain in zip(self.weights, start.weights, gains)]
        return np.concatenate([*map(np.ravel, changes), *map(np.ravel, gains), [1.0]]).astype(np.float32)

    def take(self, lessons: np.ndarray) -> None:
        """Adds the average of summed lessons."""
        parts = np.split(lessons[:-1], np.cumsum([x.size for x in [*self.weights, *self.squares]])[:-1])
        for i, (weight, square) in enumerate(zip(self.weights, self.squares)):
            gain = parts[i + len(self.weights)].reshape(square.shape)
            weight += parts[i].reshape(weight.shape) / np.maximum(gain, 1e-20)
            square += gain / max(lessons[-1], 1)


def _trained(texts: DataFrame, entries, model: Model, tokens: int) -> Model:
    """The model after one pass over all texts, a part of them in each round."""
    context = texts.sparkSession.sparkContext
    for turn in range(_ROUNDS):
        start = context.broadcast(model)

        def study(batches):
            own = Model(entries.value.sizes)
            own.weights, own.squares = ([x.copy() for x in y] for y in (start.value.weights, start.value.squares))
            for batch in slices(batches, most_bytes=1 << 20):
                found, edges = _tokens(batch.column("text"))
                target = entries.value.find(found)[0]
                before = entries.value.before(target, edges)
                for at in range(0, len(target), _BATCH):
                    own.learn(before[:, at:at + _BATCH], target[at:at + _BATCH])
            yield from vector_rows(own.lesson(start.value))

        part = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_ROUNDS)) == turn).select("text")
        model.take(summed_vectors(part.coalesce(max(tokens // _TASK_TOKENS, 1)), study))
    return model


def text_probabilities(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every whole text.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in
    the training texts), train_tokens, base_score (by smoothed word frequency) and score (by
    the model). ``docs`` needs doc_id and text; other columns are ignored. Training leaves out
    the rows where ``held_out`` is true. Null texts count as empty. Each input row gives one
    result row, also where rows repeat; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = texts.filter(~F.col("held_out"))
    counts = saved(_word_counts(learned), "word-counts")
    rest = np.zeros((2, _ENDINGS))
    for ending, n, distinct in counts.groupBy(F.col("key").bitwiseAND(_ENDINGS - 1)).agg(
            F.sum("n"), F.count("*")).collect():
        rest[:, ending] = n, distinct
    total, distinct = map(int, rest.sum(1))
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    entries = Entries(top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy(), rest)
    shared = spark.sparkContext.broadcast(entries)
    model = spark.sparkContext.broadcast(_trained(learned, shared, Model(entries.sizes), total))
    all_words = np.log10(total + distinct + 1)

    def score(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, most_bytes=1 << 20):
            tokens, edges = _tokens(batch.column("text"))
            entry, count = shared.value.find(tokens)
            smooth = np.log10(count + 1.0)
            chance = model.value.log_probabilities(shared.value.before(entry, edges), entry)
            chance += np.where(shared.value.several[entry], smooth - shared.value.shared[entry], 0)
            rare = np.flatnonzero(count == 0)

            def added(values: np.ndarray) -> pa.Array:
                return pa.array(np.add.reduceat(values, edges[:-1]))

            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id").cast(pa.int64()),
                 batch.column("held_out"), pa.array(np.diff(edges).astype(np.int64)),
                 added((count > 0).astype(np.int64)), added(smooth - all_words), added(chance),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, edges).astype(np.int32)),
                                          pa.array(tokens[rare].view(np.int64)))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += batch.num_rows

    rows = saved(texts.mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
               "base_score double, score double, rare array<long>"), "text-scores")
    rest = rows.select("row", F.explode("rare").alias("key")).join(counts, "key") \
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return rows.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))
