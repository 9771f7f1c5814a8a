"""Quality rules: fixed text rules, and robust multivariate outliers.

Every document is described by a few statistics of its text, transformed so that
ordinary documents lie in a roughly elliptical cloud. For each language and source
the minimum covariance determinant is sought: the mean and covariance of the
tightest three quarters of its documents, which junk cannot pull towards itself.
A small group says little about its own shape, so its estimate is blended with that
of its language, and that with the one of all documents. The weights change smoothly
with the number of documents: one more never turns the verdicts around. Documents
too far from that mean, by Mahalanobis distance, are rejected.

The estimates come from concentration steps over all documents: measure every
distance, keep the nearest documents, estimate again from their sums. Each step is
one aggregation, so no group is ever gathered in one place.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved
from shelfwise.llm.words import mix, slices, split_words

STATISTICS = ["size", "word_length", "symbols", "marks", "capitals", "repeats"]
_STEPS = 4
_KEPT = 0.75
# A group with this many documents counts as much as the wider estimate it is blended
# with: as many as an estimate has numbers.
_PRIOR_ROWS = len(STATISTICS) * (len(STATISTICS) + 3) // 2
# Estimates of at most this many groups are sent to every executor.
_FEW_GROUPS = 100_000
# Spread that every statistic has at least, in its transformed units, so that a
# statistic that is constant in a group does not turn tiny differences into outliers.
_LEAST_SPREAD = np.array([0.35, 0.1, 0.045, 0.06, 0.08, 0.15])

_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbol": b"#*$%&|<>",
    "mark": b"!?\"'()[]{}/\\\\@^_=+~`:;",
    "capital": bytes(range(65, 91)),
}.items()}


def _seen_before(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values by row: how often each occurs in its row, and whether it did earlier."""
    _, first, inverse, count = np.unique(mix(value ^ mix(row.astype(np.uint64))), return_index=True,
                                         return_inverse=True, return_counts=True)
    return count[inverse], first[inverse] < np.arange(len(value))


def _describe(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    words = split_words(batch.column("text"))
    n, row, data = batch.num_rows, words.row, words.data
    total = np.zeros(len(data) + 1, np.int64)

    def count(flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        np.cumsum(flags, out=total[1:])
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    starts = (data & 0xC0) != 0x80  # of code points
    np.cumsum(starts, out=total[1:])
    chars = np.bincount(row, total[words.end] - total[words.start], n).astype(np.int64)
    hashes = words.hashes()

    # Lines as one more kind of word: whole, and only those that hold a word.
    cuts = np.unique(np.concatenate([words.offsets, np.flatnonzero(data == 10) + 1]))
    edge = np.searchsorted(words.start, cuts)
    full = np.flatnonzero(np.diff(edge))
    begin, end = cuts[full], cuts[full + 1]
    end = end - (data[end - 1] == 10)
    lines = type(words)(data, words.offsets, begin, end, np.searchsorted(begin, words.offsets))
    _, again = _seen_before(lines.row, lines.hashes())

    repeated = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        windows = mix(mix(hashes[:-2] + np.uint64(1)) + mix(hashes[1:-1] + np.uint64(2)) + hashes[2:])
        within = np.flatnonzero(row[:-2] == row[2:])
        times, _ = _seen_before(row[within], windows[within])
        for k in range(3):
            repeated[within[times > 1] + k] = True
    return {
        "n_words": np.diff(words.first), "word_chars": chars, "n_symbols": count(_IS["symbol"][data]),
        "n_dup_lines": np.bincount(lines.row[again], minlength=n),
        "n_repeat_words": np.bincount(row[repeated], minlength=n),
        "n_marks": count(_IS["mark"][data]), "n_capitals": count(_IS["capital"][data]),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts over each whole text: words, code points in
    words, symbols, repeated lines, words in repeated three-word runs, other marks
    and capitals."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]

    def describe(batches):
        for batch in slices(batches, most_bytes=1 << 20):
            found = _describe(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("lang").cast(pa.string()),
                 batch.column("source").cast(pa.string()),
                 *(pa.array(found[name].astype(np.int64)) for name in names)],
                names=["doc_id", "lang", "source", *names])

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        describe, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))


def _transformed() -> list[Column]:
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    share = {"symbols": "n_symbols", "marks": "n_marks", "capitals": "n_capitals"}
    return [F.log1p("n_words").alias("size"),
            F.log(chars / F.greatest(F.col("n_words"), F.lit(1))).alias("word_length"),
            *(F.sqrt(F.col(column) / chars).alias(name) for name, column in share.items()),
            F.sqrt(F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1))).alias("repeats")]


def _distance() -> Column:
    """The squared Mahalanobis distance from the joined mean and inverse covariance."""
    apart = [F.col(name) - F.get("mean", i) for i, name in enumerate(STATISTICS)]
    p = len(STATISTICS)
    terms = [apart[i] * apart[j] * F.get("inverse", i * p + j) * (1 if i == j else 2)
             for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance of each group, from sums over its rows."""
    pairs = list(itertools.combinations_with_replacement(range(len(STATISTICS)), 2))
    sums = rows.groupBy("group").agg(
        F.count("*").alias("n"), F.array(*(F.sum(c) for c in STATISTICS)).alias("sums"),
        F.array(*(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)).alias("products"))

    def invert(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples():
                mean = np.asarray(row.sums) / row.n
                covariance = np.zeros((len(mean),) * 2)
                for (i, j), value in zip(pairs, row.products):
                    covariance[i, j] = covariance[j, i] = value / row.n - mean[i] * mean[j]
                covariance += np.diag(_LEAST_SPREAD ** 2)
                out.append((row.group, mean, np.linalg.inv(covariance).ravel()))
            yield pd.DataFrame(out, columns=["group", "mean", "inverse"])

    return sums.mapInPandas(invert, "group string, mean array<double>, inverse array<double>")


def _blended(sizes: DataFrame, fits: DataFrame) -> DataFrame:
    """Mean and inverse covariance for each language and source: its own estimate, drawn
    towards that of its language and of all documents the fewer documents there are."""
    p = len(STATISTICS)
    levels = {"all": F.lit("[]"), "lang": F.to_json(F.array("lang")), "own": F.to_json(F.array("lang", "source"))}
    found = sizes
    for level, name in levels.items():
        own = fits.select(F.col("group").alias(f"{level}_group"), *(
            F.col(c).alias(f"{level}_{c}") for c in ("mean", "inverse", "scale")))
        found = found.withColumn(f"{level}_key", name).join(own, F.col(f"{level}_key") == F.col(f"{level}_group"))

    def blend(frames):
        for frame in frames:
            if not len(frame):
                continue

            def estimate(level):
                inverse = np.stack(frame[f"{level}_inverse"]).reshape(-1, p, p)
                return (np.stack(frame[f"{level}_mean"]),
                        np.linalg.inv(inverse) * frame[f"{level}_scale"].to_numpy()[:, None, None])

            mean, covariance = estimate("all")
            for level, size in (("lang", "of_lang"), ("own", "n")):
                weight = (frame[size] / (frame[size] + _PRIOR_ROWS)).to_numpy()[:, None]
                nearer, closer = estimate(level)
                mean = weight * nearer + (1 - weight) * mean
                covariance = weight[:, None] * closer + (1 - weight[:, None]) * covariance
            yield pd.DataFrame({"lang": frame["lang"], "source": frame["source"], "mean": list(mean),
                                "inverse": list(np.linalg.inv(covariance).reshape(-1, p * p))})

    return found.mapInPandas(blend, "lang string, source string, mean array<double>, inverse array<double>")


def _chi_square(p: int, z: float) -> float:
    """The quantile of the chi-square distribution that lies z standard deviations
    out in a normal one (Wilson and Hilferty's approximation)."""
    return p * (1 - 2 / (9 * p) + z * (2 / (9 * p)) ** 0.5) ** 3


def judged(docs: DataFrame, z: float = 4.0) -> DataFrame:
    """Statistics and verdict of every document, one result row for each input row.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    base_failed marks texts of fewer than 50 words or with over half of their words
    in repeated three-word runs. The others are kept if their robust squared distance
    stays below the chi-square quantile ``z`` standard deviations out. Null text counts
    as empty, so it fails; null languages and sources form groups of their own. An
    empty table gives an empty result.
    """
    counts = text_statistics(docs).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    counts = saved(counts.select("*", *_transformed()), "text-statistics")
    fit = counts.filter("not base_failed")
    sizes = saved(fit.groupBy("lang", "source").agg(F.count("*").alias("n"))
                  .withColumn("of_lang", F.expr("sum(n) over (partition by lang)")), "group-sizes")
    few = sizes.limit(_FEW_GROUPS + 1).count() <= _FEW_GROUPS

    def sent(estimates: DataFrame) -> DataFrame:
        return F.broadcast(estimates) if few else estimates

    # every document counts for its group, for its language and for the corpus
    levels = F.array(F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]"))
    pools = saved(fit.select(F.explode(levels).alias("group"), *STATISTICS), "statistic-vectors")

    centre = pools.groupBy("group").agg(*(F.percentile_approx(c, 0.5).alias(f"m_{c}") for c in STATISTICS))
    off = pools.join(sent(saved(centre, "medians")), "group")
    spread = off.groupBy("group").agg(
        F.array(*(F.any_value(f"m_{c}") for c in STATISTICS)).alias("mean"),
        F.array(*(F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{c}")), 0.5) for c in STATISTICS)).alias("mad"))
    p = len(STATISTICS)
    cells = [1 / (F.pow(1.4826 * F.get("mad", i), 2) + float(_LEAST_SPREAD[i] ** 2)) if i == j else F.lit(0.0)
             for i in range(p) for j in range(p)]
    estimate = saved(spread.select("group", "mean", F.array(*cells).alias("inverse")), "estimates")
    for _ in range(_STEPS):
        measured = pools.join(sent(estimate), "group").withColumn("distance", _distance())
        cut = measured.groupBy("group").agg(F.percentile_approx("distance", _KEPT).alias("cut"))
        estimate = saved(_estimates(measured.join(sent(cut), "group").filter("distance <= cut")), "estimates")
    # the tightest part understates the spread of the whole: scale to the median distance
    scale = pools.join(sent(estimate), "group").groupBy("group").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5) / _chi_square(p, 0.0), F.lit(1.0)).alias("scale"))
    final = saved(_blended(sizes, saved(estimate.join(scale, "group"), "estimates")), "blended-estimates")
    same = F.expr("d.lang <=> g.lang and d.source <=> g.source")
    result = counts.alias("d").join(sent(final).alias("g"), same, "left") \
        .select("d.*", F.when(~F.col("base_failed"), _distance()).alias("distance"))
    result = result.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= _chi_square(p, z)))
    return result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "lang", "source", "n_marks", "n_capitals", "distance")
