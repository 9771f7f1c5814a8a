"""Phrase mining against a plain count, on texts made up for the tests."""

import collections
import random
import re

import numpy as np

from shelfwise.llm import phrases
from shelfwise.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, shard int"


def plain(rows, support, longest, top, percent=80):
    counts, words_of = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        able = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        longer = collections.Counter()
        for p, a in able.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        scored = []
        for p, a in able.items():
            if p not in longer or 100 * longer[p] < percent * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_equal_plain_count(spark):
    rng = random.Random(2)
    words = ["alpha", "Beta", "beta", "Ünder", "ünder", "x", "日本", "d\x1ce", "of", "the"]
    fixed = ["kept together always", "new york city hall", "of the"]
    rows = []
    for i in range(300):
        parts = [rng.choice(words + fixed) + rng.choice([" ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randint(0, 60))]
        rows.append((i, "".join(parts), rng.choice(["en", "en", "de", None, ""])))
    rows += [(400, None, "en"), (401, "", "only empty"), (402, "beta " * 5000, "en"), (None, "of the x", "en")] + rows[:20]
    df = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA).repartition(5)
    for support, longest, top in [(30, 4, 2000), (5, 4, 40), (1, 2, 2000)]:
        got = collocations(df, support, longest, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        expected = plain(rows, support, longest, top)
        assert expected and sorted(map(tuple, got.collect())) == expected


def test_counts_are_exchanged_as_arrays(spark, monkeypatch):
    """A task's counts take few rows, however many phrases it has seen."""
    text = " ".join(f"w{i} w{i // 2}" for i in range(20_000))
    docs = spark.createDataFrame([(text, 7, 0), (text, 7, 1)], "text string, salt long, home long").coalesce(1)
    every = np.full(1 << phrases._BITS - 6, ~np.uint64(0))
    sent = []
    totals = phrases._totals

    def watched(docs, count, names, enough):
        sent.append(docs.mapInArrow(count, ", ".join(["part int", *(f"{name} binary" for name in names)])).count())
        return totals(docs, count, names, enough)

    monkeypatch.setattr(phrases, "_totals", watched)
    found = phrases._counted(docs, every, 2, 2)
    assert found.filter("home = -1").collect() == [(7, 80_000, -1)]
    assert found.filter("home = 0").count() > 50_000
    assert sent[0] <= 1 << phrases._SPLIT


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "", 1, 1)], SCHEMA)).count() == 0
