"""Toxicity terms and secret spans against plain models, on texts made up for the tests."""

import random
import time

from shelfwise.llm import secrets, toxicity


def test_insults_are_learned_from_labels_alone(spark):
    # "grubnak" and "zolfer" are no words: the lexicon can only know them from the labels
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    rows, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=60)
        toxic = i % 4 == 0
        if toxic:
            text[rng.randrange(1, 60)] = rng.choice(["grubnak", "Zolfer", "z0lfer"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, ""), (1002, rows[0][1]), (1002, rows[0][1])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, toxic string")
    marks = spark.createDataFrame([(i, t) for i, t in labels if i < 300] + [(None, 1), (7, None), (5000, 1)],
                                  "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, marks)
    found = toxicity.scored(docs, lexicon).collect()
    assert len(found) == len(rows)
    score = {r.doc_id: r.score for r in found}
    assert all((score[i] >= 0.3) == bool(t) for i, t in labels if i >= 300)
    assert score[1000] == score[1001] < 0.3 and score[1002] == score[0]


def test_strength_equals_plain_matching():
    rng = random.Random(8)
    lexicon = toxicity.Lexicon({"grub ": 2.0, "zolf": 1.5, "grubnak ": 3.0}, exceptions=("grub pie",))
    for _ in range(300):
        words = rng.choices(["grub", "grubs", "zolfer", "grubnak", "pie", "azolf", "fine"], k=12)
        total = 0.0
        for word, after in zip(words, [*words[1:], ""]):
            if word == "grub":
                total += 0.0 if after == "pie" else 2.0
            total += {"grubnak": 3.0, "zolfer": 1.5}.get(word, 0.0)
        text = " ".join(words)
        assert abs(lexicon.strength(text) * (1 + toxicity.math.log1p(len(text) / 1000)) - total) < 1e-9


def test_candidates_touch_no_span_and_take_linear_time():
    rng = random.Random(2)
    for _ in range(200):
        text = " ".join(rng.choice(["token=", "", "x/"]) + "".join(rng.choices("ab01Z", k=rng.randint(4, 40)))
                        for _ in range(30))
        taken = secrets.base_spans(text)
        plain = [(m.start(), m.end()) for m in secrets._CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0])
                 and not any(a < m.end() and m.start() < b for a, b, _, _ in taken)]
        assert [(a, b) for a, b, _, _ in secrets.candidates(text, taken)] == plain
    text = " ".join(f"token=abc{i}Xyz9 see src/main{i}/a0123456789" for i in range(100_000))
    start = time.process_time()
    assert len(secrets.candidates(text, secrets.base_spans(text))) == 100_000
    assert time.process_time() - start < 30
