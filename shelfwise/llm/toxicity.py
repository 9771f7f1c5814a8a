"""Toxicity of texts by a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, and digits or signs
in place of letters, become the letters they stand for. All terms are then found in one
pass with an Aho-Corasick automaton. Terms are whole words or word beginnings, since
insults come with many endings. A term inside an exception phrase doesn't count. The
summed weights are divided by a slowly growing function of the text's length and turned
into a probability.

Terms, weights and the probability curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved
from shelfwise.llm.words import slices

# Letters that look like Latin ones, and what they stand for.
_LOOKALIKES = str.maketrans("авеіјкмнорсѕтухԁɡӏαβεικνορτυχ",
                            "abeijkmhopcstyxdglabeiknoptux")
_LEET = str.maketrans("0134578@$", "oieastbas")
_LEET_RUN = re.compile(r"[0-9@$]+(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")
# In how many contexts toxic documents must use a term before it counts.
LEAST_CONTEXTS = 5
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish")
_SPARED = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, EXCEPTIONS))})(?![^\W\d_])")
_STEMS = range(4, 9)


def fold(text: str) -> str:
    text = text.lower()
    if not text.isascii():
        text = text.translate(_LOOKALIKES)
    return _LEET_RUN.sub(lambda m: m[0].translate(_LEET), text)


@dataclass
class Lexicon:
    """Weights by term (a trailing space marks whole words), exception phrases, and
    the probability curve's slope and intercept."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = -3.0

    def __post_init__(self):
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def _build(self) -> None:
        terms: dict[str, list[tuple[str, float]]] = {}
        for term, weight in [*self.weights.items(), *((f"{e} ", -1.0) for e in self.exceptions)]:
            terms.setdefault(term.rstrip(" "), []).append((term, weight))
        self.automaton = ahocorasick.Automaton()
        for text, own in terms.items():
            self.automaton.add_word(text, (len(text), own))
        if terms:
            self.automaton.make_automaton()

    def strength(self, text: str) -> float:
        """Summed weights of the terms in a text, relative to its length."""
        if self.automaton is None:
            self._build()
        if not self.automaton:
            return 0.0
        text, hits, spared = fold(text), {}, []
        for last, (length, own) in self.automaton.iter(text):
            start = last + 1 - length
            if start and text[start - 1].isalpha():
                continue
            ends = last + 1 == len(text) or not text[last + 1].isalpha()
            for term, weight in own:
                if weight < 0:
                    spared += [(start, last)] * ends
                elif ends or term[-1] != " ":
                    hits[start] = max(hits.get(start, 0.0), weight)
        total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in spared))
        return total / (1 + math.log1p(len(text) / 1000)) if total else 0.0

    def probability(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(min(self.slope * self.strength(text) + self.intercept, 50), -50)))


def _terms(batches):
    """For every word and word beginning outside exception phrases: how many toxic and
    how many clean texts use it, how often toxic texts do (``uses``), and its contexts
    there. A context is one of 64 groups of the preceding word, kept as a bit, so that
    near copies of one text don't pass for evidence."""
    for batch in slices(batches):
        seen: dict[str, list[int]] = {}
        for i, (text, toxic) in enumerate(zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())):
            before = ""
            for word in _WORD.findall(_SPARED.sub(" ", fold(text or ""))):
                bit = toxic << sum(map(ord, before)) % 64
                for term in (word + " ", *(word[:k] for k in _STEMS if len(word) > k)):
                    row = seen.setdefault(term, [0, 0, 0, 0, -1])
                    if row[4] != i:
                        row[4] = i
                        row[toxic] += 1
                    row[2] += toxic
                    row[3] |= bit
                before = word
        signed = np.array([row[:4] for row in seen.values()], np.uint64).reshape(-1, 4).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), *(pa.array(np.ascontiguousarray(signed[:, i])) for i in range(4))],
            names=["term", "clean", "toxic", "uses", "contexts"])


def learn(docs: DataFrame, labels: DataFrame, most: int = 2000) -> Lexicon:
    """A lexicon from labelled documents: at most ``most`` toxic and three times as many
    clean ones, chosen by hash. Labels that are null, or whose document is missing,
    teach nothing, and copies of a text count once. A term's weight is the logarithm of
    how much larger a share of the toxic texts uses it than of the clean ones."""
    rank = F.xxhash64("doc_id")
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        "doc_id is not null and toxic in (0, 1)").distinct()
    chosen = marked.filter("toxic = 1").orderBy(rank, "doc_id").limit(most).union(
        marked.filter("toxic = 0").orderBy(rank, "doc_id").limit(3 * most))
    # a bounded number of ids, so it can go to every executor
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct(),
                   "labelled-sample")
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = sample.mapInArrow(_terms, "term string, clean long, toxic long, uses long, contexts long") \
        .groupBy("term").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "uses")),
                             F.bit_count(F.expr("bit_or(contexts)")).alias("contexts"))
    ratio = (F.col("toxic") + 0.5) / (texts.get(1, 0) + 1) / ((F.col("clean") + 0.5) / (texts.get(0, 0) + 1))
    strong = counts.withColumn("ratio", ratio).filter(
        (F.col("contexts") >= LEAST_CONTEXTS) & (F.col("ratio") >= 8))
    rows = strong.collect()  # the sample is bounded, and few of its terms are that one-sided
    weights = {r.term: math.log(r.ratio) for r in rows}
    uses = {r.term: r.uses for r in rows}

    def beginnings(term: str) -> list[str]:
        return [term[:k] for k in _STEMS if k < len(term.rstrip(" ")) and term[:k] in weights]

    # A beginning that only one longer term has says less than that term. Other longer
    # terms add nothing to a beginning that weighs as much.
    vague = {b for term in weights for b in beginnings(term) if uses[term] >= 0.98 * uses[b]}
    kept = {t: w for t, w in weights.items()
            if t not in vague and not any(weights[b] >= w for b in beginnings(t) if b not in vague)}
    return _fitted(Lexicon(kept), sample)


def _fitted(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """The lexicon with its probability curve fitted to the labelled sample."""
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lexicon.strength(t or "") for t in batch.column("text").to_pylist()], pa.float64()),
                 batch.column("toxic")], names=["x", "toxic"])

    rows = sample.mapInArrow(measure, "x double, toxic int").collect()
    if not rows:
        return lexicon
    x, y = np.array([[r.x, 1.0] for r in rows]), np.array([r.toxic for r in rows], float)
    fit = np.array([1.0, -3.0])
    for _ in range(50):  # Newton steps with a small penalty, since classes may be separable
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        slope = x.T @ (p - y) + 0.1 * fit
        fit = fit - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    lexicon.slope, lexicon.intercept = float(max(fit[0], 0.0)), float(fit[1])
    return lexicon


def scored(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The toxicity of every whole text: doc_id and score, from 0 to 1.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts get
    the score of a text without terms. Each input row gives one result row, also where
    rows repeat; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        for batch in slices(batches):
            scores = [shared.value.probability(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
