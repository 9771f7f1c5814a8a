"""Importance resampling against a plain model, on texts made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from shelfwise.llm.resampling import resampled

SCHEMA = "doc_id long, text string, rank int, weight string, n_words int"
WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets
                        for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain(docs, target, longest, buckets=10_000):
    found = [(i, *features(text, longest, buckets)) for i, text in docs]
    corpus = collections.Counter(b for _, _, f in found for b in f)
    wanted = collections.Counter(b for text in target for b in features(text, longest, buckets)[1])
    over, under = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * over / ((corpus[b] + 1) * under))) for b in range(buckets)]
    rows = []
    for i, words, f in found:
        part = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2 ** 32))), None, words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * 10 // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_model(spark, longest):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdéABC019", k=rng.randint(1, 5))) for _ in range(80)]
    lines = [rng.choice([" ", "-", "_"]).join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(60)]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for i in range(300)]
    docs += [(400, ""), (401, None), (402, "\n\n \n"), (403, "one\r\ntwo\n" * 3000)]
    target = [*lines[:7], None, ""]
    df = spark.createDataFrame([(*r, 1, "clash", 2) for r in docs], SCHEMA).repartition(4)
    got = resampled(df, spark.createDataFrame([(t,) for t in target], "text string"), longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(docs, target, longest)


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampled(none, none).count() == 0
    rows = spark.createDataFrame([(i % 10, "same words " * 20, 0, "", 0) for i in range(40)] + [(None, "a " * 30, 0, "", 0)], SCHEMA)
    got = resampled(rows, none).collect()
    assert len(got) == 41 and sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4]
    assert [(r.score, r.rank) for r in got if r.doc_id is None] == [(None, None)]
