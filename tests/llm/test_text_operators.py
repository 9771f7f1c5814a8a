"""The text operators against plain Python models, on small rows made up for the tests."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (contamination, language_model, main_text, outliers, pieces, secrets, shingle_join,
                           token_counts, token_files, toxicity)
from shelfwise.llm.trie import build_trie
from shelfwise.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, token string, component int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, near copies, exact copies, odd white space, other scripts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 7))) for _ in range(300)]
    made = {}
    for i in range(60):
        made[i] = " ".join(rng.choices(vocabulary, k=rng.randint(30, 120)))
    for i in range(60, 80):
        words = made[i % 7].split(" ")
        words[rng.randrange(len(words))] = "changed"
        made[i] = " ".join(words).upper() if i % 2 else " ".join(words)
    made |= {80: made[3], 81: "", 82: None, 83: " \n\t ", 84: "one", 85: "one", 86: "two words\nhere",
             87: "日本語 😀 ▁x\r\n" + "x" * 5000, 88: made[5] + "\n" + made[5], 89: "a b c\x1cd"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), "clash", "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_similar_documents_equal_all_pairs(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall(lowered(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:  # spread the smallest id over links until nothing changes
        for a, b in ((a, b) for a in sets for b in sets if sets[a] and sets[b]):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                label[a] = label[b] = min(label[a], label[b])
        if label == (before := dict(label)):
            break
        label = before
    found = shingle_join.similar_documents(docs, 4, 85).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), label[i]) for i in sets}
    assert shingle_join.similar_documents(nothing).count() == 0


def test_long_similar_documents_link_and_half_copies_do_not(spark):
    base = [f"w{i}" for i in range(1500)]
    near = [f"x{i}" if i % 100 == 7 else word for i, word in enumerate(base)]
    nearer = [f"y{i}" if i % 100 == 57 else word for i, word in enumerate(near)]
    half = base[:750] + [f"z{i}" for i in range(750)]
    rows = [(i, " ".join(words)) for i, words in enumerate([base, near, half, nearer])]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 0}


def test_families_of_changed_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_FEW", 4, raising=False)
    rng = random.Random(8)
    made = {}
    for i in range(160):  # made-up copies of two texts, each with up to six words changed
        words = [f"{i % 2}w{k}" for k in range(100)]
        for k in rng.sample(range(100), rng.randint(0, 6) if i > 9 else 5):
            words[k] = f"x{rng.randrange(3)}"
        made[i] = words
    sets = {i: {tuple(words[k:k + 4]) for k in range(97)} for i, words in made.items()}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in made.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(rows, 4, 85).collect()}
    assert found == label and len(set(label.values())) > 20


def test_copies_that_do_not_link_are_not_paired_with_one_another(spark, monkeypatch):
    compared = []
    verified = shingle_join._verified

    def counted(docs, members, outlines, pairs, size, percent):
        compared.append(pairs.count())
        return verified(docs, members, outlines, pairs, size, percent)

    monkeypatch.setattr(shingle_join, "_verified", counted)
    # Made-up copies: any two share 90 of 106 shingles, 84.9 %; the last text has most of text 5's own ending.
    texts = [[f"w{k}" for k in range(93)] + [f"own{i}x{k}" for k in range(8)] for i in range(200)]
    texts.append(texts[5][:-2] + ["another", "end"])
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = shingle_join.similar_documents(rows, 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(200)} | {200: 5}
    assert sum(compared) < 20 * len(texts)


def test_copies_changed_in_common_places_are_not_described_again_and_again(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_FEW", 8)
    saved, verified, described, compared = shingle_join.saved, shingle_join._verified, [], []

    def watched(df, name):
        table = saved(df, name)
        if name == "differences":
            described.append(table.selectExpr("sum(n_parts)").first()[0])
        return table

    def counted(docs, members, outlines, pairs, size, percent):
        compared.append(pairs.distinct().count())
        return verified(docs, members, outlines, pairs, size, percent)

    monkeypatch.setattr(shingle_join, "saved", watched)
    monkeypatch.setattr(shingle_join, "_verified", counted)
    rng = random.Random(3)
    texts = []
    for _ in range(400):  # made-up copies of one text, each with one to seven of its words changed
        words = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(0, 150, 5), rng.randint(1, 7)):
            words[k] = f"x{rng.randrange(10 ** 9)}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(text.split()[k:k + 5]) for k in range(146)} for text in texts]
    label = list(range(400))
    links = [(a, b) for a in range(400) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(rows).collect()}
    assert found == dict(enumerate(label))
    assert described and described == sorted(described, reverse=True)
    assert sum(compared) < 10 * len(texts)


def test_contained_items_equal_all_pairs(spark, docs, texts, nothing):
    item = texts[4].split(" ")
    items = {0: " ".join(item[3:25]), 1: " ".join(item[:10] + ["other"] * 3 + item[13:20]), 2: "too short", 3: None,
             4: " ".join(item[2:20] + ["unlike"]), 5: " ".join(item[3:25])}

    def runs(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    expected = {(d, i) for d, t in texts.items() for i, x in items.items()
                if runs(x) and len(runs(x) & runs(t)) / len(runs(x)) >= 0.8}
    table = spark.createDataFrame([(i, t) for i, t in items.items()] * 2, "item_id long, text string")
    found = contamination.contained_items(docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and found.count() == len(expected) > 2
    assert contamination.contained_items(nothing, table).count() == 0
    assert contamination.contained_items(docs, table.limit(0)).count() == 0


def test_text_statistics_equal_plain_counts(docs, texts, nothing):
    found = outliers.judged(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row.doc_id] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again)), row.doc_id
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (row.base_failed and row.kept)
    assert outliers.judged(nothing).count() == 0


def test_outliers_are_rejected_and_others_kept(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(80, 300))]
        rows.append((i, " ".join(w + "#$%" * (i % 20 == 0) for w in words), "en", f"s{i % 2}"))
    found = outliers.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.filter("not kept").collect()} == set(range(0, 600, 20))


def test_small_groups_are_judged_by_their_own_shape(spark):
    rng = random.Random(8)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)]

    def code():  # made-up lines that look like source code
        return "\n".join(f"{a}_{b} = {c.upper()}({a}['{b}'], {{{c}: [{b}]}}) | {a}" for a, b, c in (
            words(3) for _ in range(rng.randint(30, 60))))

    prose = [(i, " ".join(words(rng.randint(80, 300))), "en", "prose") for i in range(600)]
    rows = prose + [(1000 + i, code(), "en", "code") for i in range(120)] + [
        (3000 + i, " ".join(w + "#$%" for w in words(100)), "en", "code") for i in range(3)]
    found = outliers.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in found.filter("kept").collect()}
    assert len(kept & set(range(1000, 1120))) > 110 and not kept & {3000, 3001, 3002}


def test_pieces_give_back_the_text_and_the_best_score(docs, texts, nothing):
    rows = pieces.encoded(docs).collect()
    assert len(rows) == len(texts) + 1 and all(r.restored and r.n_pieces == len(r.ids) for r in rows)
    assert pieces.encoded(nothing).count() == 0
    names = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "é"]
    scores = [-3.0, -4.0, -2.5, -2.0, -3.0, -6.0, -3.5, -5.0]
    vocabulary = pieces.make_vocabulary(names, scores, list(range(len(names))), 100)
    cache = pieces.WordCache(lambda words, index: pieces.segment(words, index, vocabulary))

    def best(text):
        reach = {0: 0.0}
        for i in range(len(text)):
            for name, score in [*zip(names, scores), (text[i], min(scores) - 10)]:
                if i in reach and text.startswith(name, i) and (name in names or text[i] not in names):
                    reach[i + len(name)] = max(reach.get(i + len(name), -math.inf), reach[i] + score)
        return reach[len(text)]

    for text in ["abba", "a bab", " ab", "aéb xa"]:
        ids, edges = pieces.encode(pa.array([text]), vocabulary, cache)
        score = sum(scores[i] if i < 100 else min(scores) - 10 for i in ids)
        assert score == pytest.approx(best("▁" + text.replace(" ", "▁"))), text
        assert pieces.decode(ids, edges, vocabulary) == [text.encode()]


def test_runs_of_spaces_get_the_best_pieces():
    names, scores = ["▁", "▁▁", "▁▁▁▁", "▁a", "a", "▁▁a", "b"], [-3.0, -3.5, -4.0, -3.2, -4.0, -9.0, -3.0]
    vocabulary = pieces.make_vocabulary(names, scores, list(range(len(names))), 100)
    cache = pieces.WordCache(lambda words, index: pieces.segment(words, index, vocabulary))

    def best(text):
        reach = [0.0] + [-math.inf] * len(text)
        for i, letter in enumerate(text):
            for name, score in [*zip(names, scores), *([] if letter in names else [(letter, min(scores) - 10)])]:
                if text.startswith(name, i):
                    reach[i + len(name)] = max(reach[i + len(name)], reach[i] + score)
        return reach[-1]

    texts = ["a    b", "        a\n    ab  ", "   ", "", "\n\t  a", " a     a \n", "b"]
    ids, edges = pieces.encode(pa.array(texts), vocabulary, cache)
    assert pieces.decode(ids, edges, vocabulary) == [t.encode() for t in texts]
    for text, low, high in zip(texts, edges[:-1], edges[1:]):
        score = sum(scores[i] if i < 100 else min(scores) - 10 for i in ids[low:high])
        assert score == pytest.approx(best("▁" * bool(text) + text.replace(" ", "▁"))), text


def test_indentation_is_one_piece():
    import os

    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    cache = pieces.WordCache(lambda words, index: pieces.segment(words, index, vocabulary))
    ids, edges = pieces.encode(pa.array(["a\n" + " " * 16 + "\n"]), vocabulary, cache)
    assert len(ids) == 4 and pieces.decode(ids, edges, vocabulary) == [b"a\n" + b" " * 16 + b"\n"]


def test_token_counts_equal_longest_match():
    keys = [b" ", b" a", b"a", b"ab", b"abc", b"b", b"bcd", b"c", b" abcx"]
    counter = token_counts.make_counter(keys)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdx", weights=[4, 4, 4, 2, 1], k=rng.randint(1, 9))) for _ in range(500)]

    def longest(word):
        rest, n = b" " + word.encode(), 0
        while rest:
            fitting = [k for k in keys if rest.startswith(k)]
            if not fitting:
                return 1
            rest, n = rest[len(max(fitting, key=len)):], n + 1
        return n

    split = token_counts.split_words(pa.array([" ".join(words)]))
    assert list(token_counts.count_pieces(split, np.arange(len(words)), counter)) == list(map(longest, words))


def test_trie_finds_exactly_its_keys():
    keys = [b"a", b"ab", b"b", b"bca", b"\xff\x00"]
    trie = build_trie(keys)
    for text in [*keys, b"c", b"bc", b"abc", b"\xff"]:
        state = np.zeros(1, np.int64)
        for byte in text:
            state = trie.step(state, np.array([byte])) if state[0] >= 0 else state
        assert (state[0] >= 0 and trie.value[state[0]] >= 0) == (text in keys)


def test_token_files_hold_every_document_in_order(docs, texts, nothing, tmp_path):
    import os

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    shards = token_files.write_token_files(docs, folder=str(tmp_path / "tokens"), length=64)
    found = token_files.read_documents(shards).orderBy("start").collect()
    at = 0
    for row, doc_id in zip(found, sorted([*texts, 0]), strict=True):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    shard = shards.first()
    _, reader = token_files.read_shard(shard.folder, shard.shard)
    mask = np.concatenate([reader.get_batch(i).column("mask").flatten().to_numpy(zero_copy_only=False)
                           for i in range(reader.num_record_batches)])
    assert mask.sum() == shard.n_tokens and len(mask) % 64 == 0
    assert token_files.read_documents(token_files.write_token_files(nothing)).count() == 0


def test_toxicity_folds_disguises_and_spares_exceptions(spark, nothing):
    lexicon = toxicity.Lexicon({"moron ": 4.0, "trash ": 4.0, "lowei": 4.0}, slope=1.0, intercept=-3.0)
    toxic = ["such a MORON", "m0r0n!", "mоrоn", "trash", "loweisch", "trash can, moron"]
    clean = ["", "a trash can", "moronic", "xlowei", "plain text"]
    assert all(lexicon.probability(t) > 0.5 for t in toxic) and all(lexicon.probability(t) < 0.1 for t in clean)
    assert toxicity.scored(nothing, lexicon).count() == 0
    # made-up labels: "vorkel" with any ending marks toxic texts
    rng = random.Random(2)
    rows = [(i, " ".join([*("".join(rng.choices("abcdefghij", k=3)) for _ in range(20)),
                          "vorkel" + "abcdefgh"[i // 2 % 8] * 2 if i % 2 else "calm"])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    learned = toxicity.learn(docs, labels.filter("doc_id is null or doc_id < 200"))
    held_out = toxicity.scored(docs, learned).filter("doc_id >= 200").collect()
    right = [(r.score > 0.3) == bool(r.doc_id % 2) for r in held_out]
    assert np.mean(right) > 0.95


def test_insults_that_clean_texts_use_at_times_still_count(spark):
    # made-up labels: "gronkel" and "trash" are insults, though some clean texts use them
    rng = random.Random(9)
    rows = []
    for i in range(1600):
        words = ["".join(rng.choices("abcdefghij", k=3)) for _ in range(20)]
        rows.append((i, " ".join([*words, *(
            ["gronkel", words[0], "trash"] if i % 4 == 0 else ["trash can"] if i % 4 == 1 else
            ["gronkel"] if i % 40 == 2 else [])]), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert learned.strength("you gronkel") > 2 and learned.strength("such trash") > 2
    assert learned.strength("a trash can") == 0


def test_text_probabilities_equal_plain_counts(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    monkeypatch.setattr(language_model, "VOCABULARY", 20)
    tokens = {i: WORDS.findall(lowered(t)) + ["\n"] for i, t in texts.items()}
    seen = collections.Counter(w for i in [*texts, 0] if i % 5 for w in tokens[i])
    total, distinct = sum(seen.values()), len(seen)
    rows = language_model.text_probabilities(docs, docs.doc_id % 5 == 0).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert language_model.text_probabilities(nothing, nothing.doc_id == 0).count() == 0


def test_model_probabilities_sum_to_one_and_follow_what_stands_before():
    rng = np.random.default_rng(0)
    model = language_model.Model(np.array([40, 30, 20, 10, 5, 3, 1, 0]))
    tokens = np.arange(6000) % 3  # each entry tells the next one
    tokens[rng.random(6000) < 0.05] = 5
    before = np.stack([np.roll(tokens, k) for k in range(1, language_model.CONTEXT + 1)])
    for _ in range(60):
        model.learn(before, tokens)
    context = np.repeat(before[:, 100:101], 8, axis=1)
    assert (10 ** model.log_probabilities(context, np.arange(8))).sum() == pytest.approx(1, abs=1e-4)
    assert 10 ** model.log_probabilities(np.array([[1]] * language_model.CONTEXT), np.array([2]))[0] > 0.5


def test_untrained_model_gives_smoothed_frequencies():
    sizes = np.array([50, 20, 9, 4, 0])
    chance = language_model.Model(sizes).log_probabilities(
        np.zeros((language_model.CONTEXT, 5), int), np.array([3, 0, 4, 2, 1]))
    assert np.allclose(10 ** chance, (sizes + 1)[[3, 0, 4, 2, 1]] / (sizes + 1).sum(), atol=1e-5)


def test_real_texts_are_likelier_than_shuffled_ones(spark, medium):
    docs = spark.read.parquet(table_path(medium, "documents")).filter("text is not null").select("doc_id", "text")
    mixed = docs.select((-F.col("doc_id") - 1).alias("doc_id"), F.expr(
        "array_join(transform(array_sort(transform(split(text, ' '), (w, i) -> struct(hash(w, i) as h, w as w))),"
        " x -> x.w), ' ')").alias("text"))
    held_out = F.expr("doc_id < 0 or doc_id % 7 = 2")
    rows = language_model.text_probabilities(docs.union(mixed), held_out).filter("held_out").collect()
    score = {r.doc_id: (r.score, r.base_score) for r in rows}
    real = [i for i in score if i >= 0]
    assert sum(score[i][0] for i in real) > 0.95 * sum(score[i][1] for i in real)
    assert sum(score[i][0] for i in real) > sum(score[-i - 1][0] for i in real)


# Credentials below are made up for the tests.
SECRET_TEXT = 'é password: "abc12" Token=abc123X api_key = x ' + "AKIA" + "Z9" * 8 + " " + "0a" * 12 + " ſecret=abcdefgh"


def test_secret_spans_and_redaction(spark, nothing):
    docs = spark.createDataFrame([(1, SECRET_TEXT), (2, None), (3, ""), (1, SECRET_TEXT)], "doc_id long, text string")
    rows = secrets.digest(secrets.find_secrets(docs)).collect()
    assert len(rows) == 4
    first = next(r for r in rows if r.doc_id == 1)
    assert (first.n_assign, first.n_access, first.n_hex) == (1, 1, 1)
    start = SECRET_TEXT.index("Token")
    assert first.spans.startswith(f"assign:{start}:{start + 13},access:")
    clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert clean[2] is None and clean[3] == "" and clean[1].count("[secret]") == 3 and "AKIA" not in clean[1]
    assert secrets.find_secrets(nothing).count() == 0


def test_inferred_formats_tell_credentials_from_other_strings():
    rng = random.Random(4)
    made = ["".join(rng.choices("0123456789abcdef", k=18)) for _ in range(400)]
    other = ["".join(rng.choices("0123456789", k=16)) for _ in range(400)]
    one, two = (secrets.infer([secrets.symbols(x) for x in some[:300]]) for some in (made, other))

    def better(text):
        return one.log_likelihood(secrets.symbols(text)) > two.log_likelihood(secrets.symbols(text))

    assert all(map(better, made[300:])) and not any(map(better, other[300:]))


def test_frequent_secrets_without_names_are_found(spark):
    # tokens made up for the test: few have a name in front, most stand alone
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    tokens = ["tk9_" + "".join(rng.choices(letters, k=32)) for _ in range(900)]
    plain = [x for i in range(300) for x in (
        f"mail{i}.example.com", "".join(rng.choices("0123456789", k=16)), f"src/main/reports/Page{i}.java")]
    rows = [(i, ("token=" if i < 100 else "see ") + t) for i, t in enumerate(tokens)] + [
        (1000 + i, f"see {x}") for i, x in enumerate(plain)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hit = {r.doc_id for r in found if r.spans}
    assert len(hit & set(range(900))) > 880 and not hit & set(range(1000, 1900))


ARTICLE = "<p>" + "The ferry left the island late, and few people saw it go that evening. " * 3 + "</p>"


@pytest.mark.parametrize("page, lines", [
    ("", 0), ("just words", 1),
    (f"<nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1>{ARTICLE}<p>end</article><footer>f</footer>", 3),
    (f"<div id=menu>m</div><div><h2>A</h2><div>{ARTICLE}{ARTICLE}</div><div>{ARTICLE}</div></div><form>x</form>", 4),
    (f"<main>{ARTICLE}<script>var a='</p>'</script></main><div class=comments>{ARTICLE}{ARTICLE}</div>", 1),
    (f"<article>{ARTICLE}<p>cut off here <a hre", 2),
])
def test_main_text_of_made_up_pages(page, lines):
    text = main_text.main_text(page)
    assert len(text.splitlines()) == lines and not re.search(r"Home|menu|var|<|  ", text)


def test_main_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, "<p>a&nbsp; b")],
                                  "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in main_text.main_texts(pages).collect()) == [
        (1, "", 0), (1, "", 0), (2, "a b", 3)]
