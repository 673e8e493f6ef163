"""Text quality: counts that simple rules use, and a calibrated classifier.

The classifier is a logistic regression on hashed word and character
n-grams, fitted on labelled rows.  A text's features are the shares of its
single words, word pairs and character triples that fall into each bucket.
Its probabilities are calibrated on labelled rows that the fit did not see,
and compared with a fixed threshold.

Null and empty texts have zero counts and only the model's constant as
evidence.  Texts of any length are read whole; equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stepwise.llm.samples import sampled_texts
from stepwise.llm.text import FOLDED_VALUES, WHITE, Texts, mixed, numbers, repeated, row_of, slices

#: Buckets for each of the three kinds of n-grams, as a power of two.
BUCKET_BITS = 10
KINDS = 3
#: Texts whose probability of good quality is below this are rejected.
THRESHOLD = 0.5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CHAR_FACTORS = numbers(4, 3).astype(np.uint32) | np.uint32(1)


def buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: the buckets in order, and where each text's begin and end."""
    words, at = texts.word_hashes(FOLDED_VALUES), texts.word_offsets
    shift = np.uint64(64 - BUCKET_BITS)
    yield words >> shift, at[:-1], at[1:]
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:]) >> shift
    yield pairs, at[:-1], np.maximum(at[1:] - 1, at[:-1])
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    at = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)][texts.offsets]
    a, b, c = CHAR_FACTORS
    triples = ((chars[:-2] * a ^ chars[1:-1] * b) + chars[2:] * c) * a >> np.uint32(32 - BUCKET_BITS)
    yield triples, at[:-1], np.maximum(at[1:] - 2, at[:-1])


def features(texts: Texts) -> np.ndarray:
    """The share of each text's n-grams in each bucket, kind after kind."""
    size = 1 << BUCKET_BITS
    out = np.zeros((len(texts), KINDS, size), np.float32)
    for kind, (found, begin, end) in enumerate(buckets(texts)):
        for i in range(len(texts)):
            if end[i] > begin[i]:
                out[i, kind] = np.bincount(found[begin[i] : end[i]].astype(np.int64), minlength=size) / (end[i] - begin[i])
    return out.reshape(len(texts), -1)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, decay: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the weighted log loss plus a squared penalty (Adam)."""
    w, b = np.zeros(x.shape[1] + 1), 0.9
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y)
        g = np.r_[x.T @ error + decay * w[:-1], error.sum()]
        m, v = b * m + (1 - b) * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - b**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


@dataclass
class QualityModel:
    """A weight for each bucket of each kind, a constant, and the calibration's slope and constant."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    shift: float = 0.0

    def chances(self, texts: Texts) -> np.ndarray:
        """The calibrated probability that each text is of good quality."""
        total = np.full(len(texts), self.constant)
        for weights, (found, begin, end) in zip(self.weights, buckets(texts), strict=True):
            sums = np.r_[0, np.cumsum(weights[found])]
            begin, end = np.minimum(begin, len(found)), np.minimum(end, len(found))
            total += (sums[end] - sums[begin]) / np.maximum(end - begin, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.shift, -30, 30)))


def fit(texts: DataFrame, text: str, labels: DataFrame, label: str, key: str, per_label: int = 1000) -> QualityModel:
    """Fit on labels that name their texts by ``key``.

    The fit uses about ``per_label`` texts of each label (1 good, 0 bad), whose
    features come to the driver.  Four fifths of them train the weights; the rest calibrates the
    probabilities to the share of good texts among all labelled rows.
    """
    size = KINDS << BUCKET_BITS

    @arrow_udf("binary")
    def feature_bytes(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for _, texts in slices(column) for i in range(0, len(texts), 256) for row in features(part(texts, i, i + 256))], pa.binary())

    labelled = labels.where(F.col(label).isin(0, 1))
    good, n = labelled.agg(F.avg(F.col(label).cast("double")), F.count("*")).first()
    sample = sampled_texts(texts, labelled, label, key, per_label)
    found = sample.select(F.xxhash64(key).alias("h"), F.col(label).alias("y"), feature_bytes(text).alias("x")).orderBy("h").toPandas()
    if found["y"].nunique() < 2:
        share = good if n else 1.0
        return QualityModel(np.zeros((KINDS, 1 << BUCKET_BITS)), 5.0 if share >= 0.5 else -5.0)
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, size)
    y = found["y"].to_numpy(float)
    weight = np.where(y == 1, good / y.mean(), (1 - good) / (1 - y.mean())) / len(y)
    scale = 1 / (x.std(axis=0) + 1e-3)
    train = np.arange(len(y)) % 5 != 0
    w, b = fit_logistic(x[train] * scale, y[train], weight[train], 1e-4)
    rest = (x[~train] * scale @ w + b)[:, None]
    slope, shift = fit_logistic(rest, y[~train], weight[~train], 1e-3) if len(set(y[~train])) == 2 else (np.ones(1), 0.0)
    return QualityModel((w * scale).reshape(KINDS, -1), b, max(float(slope[0]), 0.05), shift)


def part(texts: Texts, begin: int, end: int) -> Texts:
    """Some texts of a slice."""
    offsets = texts.offsets[begin : end + 1]
    return Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")] if "\n" in text else ()
    return len(lines) - len(set(lines))


def repeated_words(texts: Texts) -> np.ndarray:
    """For each text, its words in runs of three words that it holds at least twice."""
    words, rows = texts.word_hashes(), row_of(texts.word_offsets)
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = np.flatnonzero(rows[2:] == rows[:-2])
        runs = mixed(mixed(words[whole]) + words[whole + 1]) * np.uint64(3) + words[whole + 2]
        again = whole[repeated(rows[whole], runs)[0]]
        for k in range(3):
            covered[again + k] = True
    return np.bincount(rows[covered], minlength=len(texts))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess_with(model: QualityModel) -> Callable[[str | Column], Column]:
    """A column function: struct of the rule counts and ``chance``, the probability of good quality."""

    @arrow_udf(f"struct<{', '.join(f'{c} long' for c in COUNTS)}, chance double>")
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out: dict[str, list] = {c: [np.zeros(0)] for c in (*COUNTS, "chance")}
            for _, texts in slices(column):
                data = texts.data
                out["n_words"].append(np.diff(texts.word_offsets))
                out["word_chars"].append(texts.per_text(~WHITE[data] & ((data & 0xC0) != 0x80)))
                out["n_symbols"].append(texts.per_text(SYMBOLS[data]))
                out["n_repeat_words"].append(repeated_words(texts))
                out["chance"].append(model.chances(texts))
            out["n_dup_lines"].append([repeated_lines(t) if t else 0 for t in column.to_pylist()])
            whole = {c: np.concatenate(v) for c, v in out.items()}
            yield pa.StructArray.from_arrays([pa.array(v.astype(float if c == "chance" else np.int64)) for c, v in whole.items()], [*whole])

    return assess
