"""Language identification by unigram models over the pieces of a fixed vocabulary.

Every language has a probability for each piece.  A word's probability is the
sum over all ways to cut it into pieces, found by a forward pass over its
bytes; a text's is the product over its words.  The probabilities come from
labelled texts by expectation maximisation.

Text is compared in lower case and by its letters only.  A text that is null
or has no letters is ``und`` with score 0.  Equal texts get equal results, and
ties go to the language that comes first in the alphabet.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stepwise.llm.bpe import byte_symbols, read_spec
from stepwise.llm.samples import labelled_sample
from stepwise.llm.text import hash_runs, numbers, slices, texts_of

#: Bytes up to which all words of one length are worked on together.
LONGEST_WORD = 32
#: Probabilities worked on at once, for all words and languages.
PORTION = 80_000
RADIX = np.uint64(0x9E3779B97F4A7C15)
LETTER_VALUES = numbers(3, 256)


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


UP, DOWN = powers(int(RADIX), 1 << 10), powers(pow(int(RADIX), -1, 1 << 64), 1 << 10)


def letters(text: str | Column) -> Column:
    """A text's lower-case letters, with one blank for everything between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def vocabulary_pieces(path: str) -> list[bytes]:
    """The byte strings of a byte-level vocabulary, without end-of-word marks."""
    model = json.loads(read_spec(path))["model"]
    end, code = model["end_of_word_suffix"] or "", {s: i for i, s in enumerate(byte_symbols())}
    names = {k.removesuffix(end) if end else k for k in model["vocab"]}
    pieces = {bytes(code[c] for c in k) for k in names if k and all(c in code for c in k)}
    return sorted(pieces | {bytes([b]) for b in range(256)})


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Sums over each word's first bytes, from which any stretch's hash follows."""
    out = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    np.cumsum(LETTER_VALUES[words] * UP[: words.shape[1]], axis=1, out=out[:, 1:])
    return out


@dataclass
class LanguageModel:
    """Piece hashes in order, and each piece's probability in each language."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    sizes: list[int]  # lengths of pieces, in order

    def cuts(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces) of all pieces in words of one length, by end."""
        sums = prefix_hashes(words)
        for end in range(1, words.shape[1] + 1):
            for start in (end - size for size in self.sizes if size <= end):
                keys = (sums[:, end] - sums[:, start]) * DOWN[start]
                at = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
                rows = np.flatnonzero(self.hashes[at] == keys)
                if len(rows):
                    yield start, end, rows, at[rows]

    def forward(self, words: np.ndarray) -> np.ndarray:
        """Probability of each word of one length in each language."""
        part = np.zeros((words.shape[1] + 1, len(words), len(self.languages)))
        part[0] = 1
        for start, end, rows, pieces in self.cuts(words):
            part[end, rows] += part[start, rows] * self.chances[pieces]
        return part[-1]

    def forward_long(self, word: np.ndarray) -> np.ndarray:
        """Log probability of one word of any length in each language.

        The sums are scaled up as they get small, since a long word's
        probability is less than the smallest number.
        """
        longest = self.sizes[-1]
        ends: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        for begin in range(0, len(word), LONGEST_WORD):
            # Hashes reach over one stretch and the longest piece that begins in it.
            some = word[begin : begin + LONGEST_WORD + longest]
            sums = np.r_[np.uint64(0), np.cumsum(LETTER_VALUES[some] * UP[: len(some)], dtype=np.uint64)]
            for size in self.sizes:
                starts = np.arange(min(LONGEST_WORD, len(some) - size + 1))
                keys = (sums[starts + size] - sums[starts]) * DOWN[starts]
                at = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
                for start in np.flatnonzero(self.hashes[at] == keys):
                    ends[begin + start + size].append((begin + start, at[start]))
        part, scale = np.zeros((len(word) + 1, len(self.languages))), np.zeros(len(self.languages))
        part[0] = 1
        for end in range(1, len(word) + 1):
            for start, piece in ends[end]:
                part[end] += part[start] * self.chances[piece]
            if end % 16 == 0:
                recent = part[max(0, end - longest) : end + 1]
                most = recent.max(axis=0)
                recent /= most
                scale += np.log(most)
        return np.log(part[-1]) + scale

    def expected(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each language has each word."""
        n, size = words.shape
        ahead, back = np.zeros((2, size + 1, n, len(self.languages)))
        ahead[0] = back[size] = 1
        found = list(self.cuts(words))
        for start, end, rows, pieces in found:
            ahead[end, rows] += ahead[start, rows] * self.chances[pieces]
        for start, end, rows, pieces in sorted(found, key=lambda x: -x[0]):
            back[start, rows] += back[end, rows] * self.chances[pieces]
        uses, share = np.zeros_like(self.chances), counts / ahead[size]
        for start, end, rows, pieces in found:
            each = share[rows] * ahead[start, rows] * back[end, rows] * self.chances[pieces]
            for k in range(each.shape[1]):
                uses[:, k] += np.bincount(pieces, each[:, k], len(uses))
        return uses

    def log_chances(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each of the given words, by language."""
        out = np.zeros((len(starts), len(self.languages)))
        long = ends - starts > LONGEST_WORD
        short = np.flatnonzero(~long)
        for rows, words in by_length(data, starts[short], ends[short], max(1, PORTION // len(self.languages))):
            out[short[rows]] = np.log(self.forward(words))
        for row in np.flatnonzero(long):
            out[row] = self.forward_long(data[starts[row] : ends[row]])
        return out


def by_length(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = PORTION) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, byte matrix) for the words of each length, in bounded portions."""
    lengths = ends - starts
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        for at in range(0, len(rows), most):
            some = rows[at : at + most]
            yield some, data[starts[some, None] + np.arange(size)]


def stretches(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut every LONGEST_WORD bytes, to learn from: starts, ends and the word of each stretch."""
    times = -(-(ends - starts) // LONGEST_WORD)
    word = np.repeat(np.arange(len(starts)), times)
    begin = starts[word] + (np.arange(len(word)) - np.repeat(np.cumsum(times) - times, times)) * LONGEST_WORD
    return begin, np.minimum(begin + LONGEST_WORD, ends[word]), word


def fit(rows: DataFrame, text: str, label: str, key: str, vocabulary: str, per_language: int = 400, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from labelled rows.

    The sample is bounded to about ``per_language`` texts of each language, of
    which all words count.  Only here long words are cut into stretches.
    """
    sample = labelled_sample(rows.where(F.col(text).isNotNull()), label, key, per_language)
    words = sample.select(F.col(label).alias("label"), F.explode(F.split(letters(text), " ")).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("label", "word").count().toPandas().sort_values(["label", "word"])
    pieces = vocabulary_pieces(vocabulary)
    hashes = np.array([int(prefix_hashes(np.frombuffer(p, np.uint8)[None])[0, -1]) for p in pieces], np.uint64)
    hashes.sort()
    languages = sorted(set(counts["label"]))
    model = LanguageModel(languages, hashes, np.full((len(hashes), len(languages)), 1 / len(hashes)), sorted({len(p) for p in pieces}))
    if not languages:
        return model
    own = []
    for _, mine in counts.groupby("label"):
        texts = texts_of(mine["word"].tolist())
        starts, ends, word = stretches(texts.offsets[:-1], texts.offsets[1:])
        own.append((texts.data, starts, ends, mine["count"].to_numpy(float)[word, None]))
    for _ in range(rounds):
        total = np.zeros_like(model.chances)
        for k, (data, starts, ends, uses) in enumerate(own):
            alone = LanguageModel(languages[k : k + 1], hashes, model.chances[:, k : k + 1], model.sizes)
            total[:, k] = sum(alone.expected(words, uses[rows]) for rows, words in by_length(data, starts, ends))[:, 0]
        smooth = total + 0.01 + 0.05 * total.mean(axis=1, keepdims=True)
        model.chances = smooth / smooth.sum(axis=0)
    return model


def identify_with(model: LanguageModel) -> Callable[[str | Column], Column]:
    """A column function: struct of ``lang`` and ``score`` for a text column.

    The score is the language's share of the texts' probabilities, each taken
    to the power 1 / sqrt(number of words), since words are not independent.
    """

    @arrow_udf("struct<lang string, score double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, "und"], object)
        for column in batches:
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for row, texts in slices(column) if model.languages else ():
                starts, ends = texts.words
                if not len(starts):
                    continue
                keys = hash_runs(texts.data, starts, ends)
                _, first, which = np.unique(keys, return_index=True, return_inverse=True)
                logs = model.log_chances(texts.data, starts[first], ends[first])
                offsets = np.searchsorted(starts, texts.offsets)
                filled = np.flatnonzero(np.diff(offsets))
                total = np.stack([np.add.reduceat(logs[which, k], offsets[filled]) for k in range(logs.shape[1])], 1)
                total -= total.max(axis=1, keepdims=True)
                share = np.exp(total / np.sqrt(np.diff(offsets)[filled])[:, None])
                best[row + filled] = total.argmax(axis=1)
                score[row + filled] = 1 / share.sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    # So marked, Spark does not repeat the work when a filter reads the result.
    once = identify.asNondeterministic()
    return lambda text: once(letters(text))
