"""Secrets in texts: fixed patterns, and formats learned from what they find.

Credentials that the fixed patterns match serve as labelled examples. For each kind a
probabilistic automaton is inferred from them: their prefix tree, with states merged as
long as the strings that follow are statistically alike (the ALERGIA method). One more
automaton is inferred from strings of harmless forms, such as card numbers or host names.
A string without a telling name in front is then reported if a credential's format explains
it far better than that automaton and a fixed model of ordinary strings. Strings of unknown
form teach nothing, so a secret stays telling however often its format occurs.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved
from shelfwise.llm.words import slices

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # the same as all runs, less the short ones
# What a secret without a name could be: long, with a digit.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
# Numbers, dates and addresses in digits; times; UUIDs; host names; paths of plain words.
_HARMLESS = re.compile(r"""[0-9.+/=_-]+|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_][0-9.-]+Z?
    |[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
    |(?:[a-z]+(?:-[a-z]+)*-?[0-9]{0,4}\.)+[a-z]{2,}
    |(?=[^/]*/)[./]*(?:[A-Z]?[a-z]+[0-9]{0,4}[_./-]+)+(?:[A-Z]?[a-z]+)?[0-9]{0,4}""", re.VERBOSE)

# Longer strings don't serve as examples; the automata still judge them whole.
LONGEST_EXAMPLE = 1000

Span = tuple[int, int, int, str]  # start, end, index of the kind, the credential itself


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: list[Span]) -> list[Span]:
    """Strings that could be secrets and touch none of the given spans, which are sorted."""
    found, passed, furthest = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while passed < len(taken) and taken[passed][0] < m.end():
            furthest = max(furthest, taken[passed][1])
            passed += 1
        if furthest <= m.start() and _DIGIT.search(m[0]):
            found.append((m.start(), m.end(), 3, m[0]))
    return found


def symbols(text: str) -> str:
    """A string with every character replaced by its class."""
    return text.translate(_CLASSES)


_CLASSES = {ord(c): name for name, chars in (
    ("0", "0123456789"), ("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"), ("A", "ABCDEF"),
    ("G", "GHIJKLMNOPQRSTUVWXYZ"), ("/", "+/=_-"), (".", ".")) for c in chars}
_SIZES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20, "/": 5, ".": 1}
# Ordinary strings mostly go on with the kind of character before: digits, small letters,
# capitals or signs. For each symbol its kind and its share of that kind in plain text.
_KIND = {"0": (0, 1.0), "a": (1, 0.3), "g": (1, 0.7), "A": (2, 0.3), "G": (2, 0.7), "/": (3, 0.5), ".": (3, 0.5)}
_STAY = 0.8
_USUAL = {(before, after): math.log(share * (_STAY if _KIND[before][0] == kind else (1 - _STAY) / 4))
          for before in _KIND for after, (kind, share) in _KIND.items()}


def usual_likelihood(text: str) -> float:
    """The log probability of a string of symbols under the fixed model of ordinary strings."""
    ends = math.log(_KIND[text[0]][1] / 4) + math.log((1 - _STAY) / 4)
    return ends + sum(map(_USUAL.__getitem__, zip(text, text[1:])))


@dataclass
class Automaton:
    """For each state: how many strings passed, how many ended there, and the state
    and number of strings for each symbol."""

    passed: list[int] = field(default_factory=lambda: [0])
    ended: list[int] = field(default_factory=lambda: [0])
    moves: list[dict[str, list[int]]] = field(default_factory=lambda: [{}])

    def add(self, text: str) -> None:
        state = 0
        self.passed[0] += 1
        for symbol in text:
            move = self.moves[state].get(symbol)
            if move is None:
                move = self.moves[state][symbol] = [len(self.passed), 0]
                self.passed.append(0)
                self.ended.append(0)
                self.moves.append({})
            move[1] += 1
            state = move[0]
            self.passed[state] += 1
        self.ended[state] += 1

    def log_likelihood(self, text: str) -> float:
        """The log probability of a string of symbols. Symbols that were never seen in a
        state keep a small share and lead back to the start."""
        state, total = 0, 0.0
        for symbol in text:
            seen = self.passed[state] + len(_SIZES) + 1
            move = self.moves[state].get(symbol)
            total += math.log(((move[1] if move else 0) + 0.1) / seen)
            state = move[0] if move else 0
        return total + math.log((self.ended[state] + 0.1) / (self.passed[state] + len(_SIZES) + 1))

    def alike(self, one: int, other: int, bound: float) -> bool:
        """Whether the strings that follow two states can come from one distribution."""
        stack = [(one, other)]
        while stack:
            a, b = stack.pop()
            n, m = self.passed[a], self.passed[b]
            if not n or not m:
                continue
            most = bound * (n ** -0.5 + m ** -0.5)
            if most >= 1:
                continue
            if abs(self.ended[a] / n - self.ended[b] / m) > most:
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > most:
                    return False
                if x and y:
                    stack.append((x[0], y[0]))
        return True

    def fold(self, one: int, other: int) -> None:
        """Adds the tree below ``other`` to ``one``."""
        stack = [(one, other)]
        while stack:
            a, b = stack.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, (state, n) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += n
                    stack.append((self.moves[a][symbol][0], state))
                else:
                    self.moves[a][symbol] = [state, n]


def infer(examples: list[str], alpha: float = 0.01) -> Automaton:
    """The automaton of the examples (strings of symbols); a smaller ``alpha`` merges
    more states."""
    automaton = Automaton()
    for text in sorted(examples):
        automaton.add(text)
    bound = math.sqrt(0.5 * math.log(2 / alpha))
    kept = [0]
    while True:
        known = set(kept)
        edge = [(automaton.passed[to], -to, state, symbol) for state in kept
                for symbol, (to, _) in automaton.moves[state].items() if to not in known]
        if not edge:
            return automaton
        _, state, source, symbol = max(edge)
        for other in kept:
            if automaton.alike(other, -state, bound):
                automaton.moves[source][symbol][0] = other
                automaton.fold(other, -state)
                break
        else:
            kept.append(-state)


def learn_formats(docs: DataFrame, most: int = 1000) -> dict[str, Automaton]:
    """An automaton for each kind of credential and, under "format", for strings of
    harmless forms. Each learns from at most ``most`` distinct examples of at most
    ``LONGEST_EXAMPLE`` characters, chosen by hash from all texts."""
    def examples(batches):
        for batch in slices(batches):
            rows = set()
            for text in batch.column("text").to_pylist():
                if text:
                    base = base_spans(text)
                    harmless = (s for s in candidates(text, base) if _HARMLESS.fullmatch(s[3]))
                    rows |= {(kind, value) for _, _, kind, value in [*base, *harmless]}
            rows = sorted(row for row in rows if len(row[1]) <= LONGEST_EXAMPLE)
            yield pa.RecordBatch.from_pydict({"kind": pa.array([r[0] for r in rows], pa.int32()),
                                              "value": pa.array([r[1] for r in rows], pa.string())})

    found = saved(docs.select("text").mapInArrow(examples, "kind int, value string").distinct(), "credentials")
    chosen = {}
    for i, name in enumerate(KINDS):
        rows = found.filter(F.col("kind") == i).orderBy(F.xxhash64("value"), "value").limit(most).collect()
        if rows:
            chosen[name] = infer([symbols(r.value) for r in rows])
    return chosen


def all_spans(text: str, formats: dict[str, Automaton], least: float) -> list[Span]:
    """Base spans, and candidates that a credential's format explains ``least`` better
    (in natural logarithms) than both ordinary ones, by start and kind."""
    base = base_spans(text)
    ordinary = formats.get("format", Automaton())

    def telling(value: str) -> bool:
        known = symbols(value)
        best = max((f.log_likelihood(known) for kind, f in formats.items() if kind != "format"), default=-math.inf)
        return best - max(ordinary.log_likelihood(known), usual_likelihood(known)) >= least

    return sorted([*base, *(s for s in candidates(text, base) if telling(s[3]))], key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, least: float = 8.0) -> DataFrame:
    """Every document's secrets: doc_id and spans, an array of (kind, start, end, base)
    by start and kind. Positions count code points and ends are exclusive; ``base`` marks
    spans of the fixed patterns.

    ``docs`` needs doc_id and text; other columns are ignored. A string is added as kind
    "format" if a credential's format makes it e ** ``least`` times likelier than the
    ordinary ones. Null and empty texts have no spans. Each input row gives one result
    row, also where rows repeat; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def run(batches):
        for batch in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "base": k < 3}
                      for a, b, k, _ in all_spans(text or "", shared.value, least)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()),
                                              pa.array(spans, pa.list_(item))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean>>")


def digest(found: DataFrame) -> DataFrame:
    """Counts of each base kind, the SHA-256 of the base spans, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}")
                    for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s.base)), 256).alias("base_sha256"), listed("spans").alias("spans"))


def redacted(docs: DataFrame, marker: str = "[secret]", least: float = 8.0) -> DataFrame:
    """The same rows and columns, with every secret in text replaced by ``marker``;
    overlapping secrets become one marker. Null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _, _ in all_spans(text or "", shared.value, least):
            if start >= at:
                parts += [text[at:start], marker]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches):
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
