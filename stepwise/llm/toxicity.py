"""Toxicity by vote of the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF weights over all words of the
labelled examples.  The examples lie in an inverted index whose postings are
cut into blocks, with the highest weight of each; examples that use the same
common words are numbered together, so blocks differ.  Once the most promising
blocks are scored, blocks that cannot hold one of the nearest examples are
passed over.  The nearest examples then vote.  A vote counts by the words that
the example shares with the text, and each of them by how much its use differs
between toxic and other examples.  The result is calibrated to probabilities
on the examples themselves, each left out of its own vote.

Null and empty texts, and those without any word of the examples, get the share
of toxic examples among such texts.  Examples at equal distance rank by number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stepwise.llm.language import letters
from stepwise.llm.quality import fit_logistic
from stepwise.llm.samples import sampled_texts
from stepwise.llm.text import Texts, row_of, slices

NEIGHBOURS = 50
#: Examples in a block of the index, and the share of blocks that is scored first.
BLOCK, FIRST = 32, 0.2
#: Added to the votes of both sides, so that a few weak votes decide little.
LEAST_VOTE = 0.02


def distinct_terms(column: pa.Array) -> pa.Array:
    """The different words of each text, as hashes."""
    out = []
    for _, texts in slices(column):
        hashes, ends = texts.word_hashes(), texts.word_offsets
        out += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(ends, ends[1:], strict=False)]
    return pa.array(out, pa.list_(pa.int64()))


def uses_of(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts, terms, counts) of the vocabulary's terms, in order of texts and terms."""
    hashes, rows = texts.word_hashes(), row_of(texts.word_offsets)
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
    pairs, counts = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts


def vocabulary_uses(vocabulary: np.ndarray) -> Callable[[str | Column], Column]:
    """A column function: the vocabulary's terms in a text, and how often each occurs."""

    @arrow_udf("array<struct<term int, n int>>")
    def uses(column: pa.Array) -> pa.Array:
        ends, found = [np.zeros(1, np.int64)], [(np.zeros(0, int), np.zeros(0, int))]
        for _, texts in slices(column):
            rows, which, counts = uses_of(texts, vocabulary)
            ends.append(ends[-1][-1] + np.searchsorted(rows, np.arange(1, len(texts) + 1)))
            found.append((which, counts))
        which, counts = (pa.array(np.concatenate(x).astype(np.int32)) for x in zip(*found, strict=True))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.StructArray.from_arrays([which, counts], ["term", "n"]))

    return uses


def texts_with_terms(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of a task's texts: in how many of them each of the vocabulary's terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                total += np.bincount(uses_of(texts, vocabulary)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["term", "n"])

    return count


def weights(rows: np.ndarray, which: np.ndarray, counts: np.ndarray, rarity: np.ndarray, n: int) -> np.ndarray:
    """TF-IDF weights of length one for each of n texts."""
    found = (1 + np.log(counts)) * rarity[which]
    return found / np.sqrt(np.bincount(rows, found**2, n))[rows]


def spans(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in the ranges [begin, end), and the range of each."""
    sizes = end - begin
    of = np.repeat(np.arange(len(begin)), sizes)
    return np.arange(len(of)) + (begin - np.cumsum(sizes) + sizes)[of], of


@dataclass
class Examples:
    """Labelled examples under their terms, with the calibration of their votes."""

    vocabulary: np.ndarray
    rarity: np.ndarray
    telling: np.ndarray  # how much each term's use differs between the labels
    keys: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray  # how much each example's vote counts
    posted: np.ndarray  # examples, by term and then by number
    weight: np.ndarray
    cells: np.ndarray  # where the (term, block) pairs that have postings begin, by term
    block: np.ndarray  # block of each pair
    begin: np.ndarray  # where its postings begin
    highest: np.ndarray  # its highest weight
    none: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def indexed(cls, vocabulary, rarity, telling, keys, toxic, votes, rows, which, counts) -> Examples:
        weight = weights(rows, which, counts, rarity, len(keys))
        order = np.lexsort((rows, which))
        posted, weight, which = rows[order], weight[order], which[order]
        block = posted // BLOCK
        first = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (block[1:] != block[:-1])]) if len(posted) else np.zeros(0, int)
        cells = np.searchsorted(which[first], np.arange(len(vocabulary) + 1))
        highest = np.maximum.reduceat(weight, first) if len(first) else np.zeros(0)
        return cls(vocabulary, rarity, telling, keys, toxic, votes, posted, weight, cells, block[first], np.r_[first, len(posted)], highest)

    def scored(self, which: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each example's cosine, and the part of it that telling words make up, for all that may be among the nearest."""
        cells, term = spans(self.cells[which], self.cells[which + 1])
        block, n = self.block[cells], len(self.keys)
        bounds = np.bincount(block, weight[term] * self.highest[cells], -(-n // BLOCK))
        first = max(int(FIRST * len(bounds)), -(-2 * NEIGHBOURS // BLOCK))
        promising = bounds >= (np.partition(bounds, -first)[-first] if first < len(bounds) else 0)
        cosine, shared, telling = np.zeros(n), np.zeros(n), weight * self.telling[which]
        for chosen in (promising, ~promising):
            if n > NEIGHBOURS:  # one more, since an example may have to be left out
                chosen = chosen & (bounds >= np.partition(cosine, -NEIGHBOURS - 1)[-NEIGHBOURS - 1] - 1e-9)
            inside = np.flatnonzero(chosen[block])
            if len(inside):
                postings, cell = spans(self.begin[cells[inside]], self.begin[cells[inside] + 1])
                posted, held, asked = self.posted[postings], self.weight[postings], term[inside][cell]
                cosine += np.bincount(posted, weight[asked] * held, n)
                shared += np.bincount(posted, telling[asked] * held, n)
        return cosine, shared

    def nearest(self, which: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, nearest first, and the telling part of their cosines."""
        cosine, shared = self.scored(which, weight)
        if but >= 0:
            cosine[but] = 0
        least = np.partition(cosine, -NEIGHBOURS)[-NEIGHBOURS] - 1e-9 if len(cosine) > NEIGHBOURS else 0
        found = np.flatnonzero(cosine >= max(least, 1e-12))
        best = found[np.lexsort((found, -np.round(cosine[found], 12)))[:NEIGHBOURS]]
        return best, shared[best]

    def vote(self, found: np.ndarray, shared: np.ndarray) -> float:
        """Log odds of the neighbours' votes, each weighted by the telling words it shares."""
        votes = shared * self.votes[found]
        return float(np.log((votes @ self.toxic[found] + LEAST_VOTE) / (votes @ (1 - self.toxic[found]) + LEAST_VOTE)))

    def chance(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.shift, -30, 30))))


def fit(texts: DataFrame, text: str, labels: DataFrame, label: str, key: str, per_label: int = 1500) -> Examples:
    """Index about ``per_label`` examples of each label (1 toxic, 0 not), whose texts ``key`` names.

    The vocabulary is every word of the examples.  A word weighs by its rarity
    in all texts, and in votes also by its chi-squared between the labels.
    """
    labelled = labels.where(F.col(label).isin(0, 1))
    sample = sampled_texts(texts, labelled, label, key, per_label).select(F.col(key).alias("key"), F.col(label).alias("toxic"), letters(text).alias("text"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    whole = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    used = sample.select("toxic", F.explode(arrow_udf(distinct_terms, "array<long>")("text")).alias("term")).groupBy("term")
    found = used.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).toPandas()
    found = found.iloc[np.argsort(found["term"].to_numpy(np.int64).view(np.uint64))]
    vocabulary = found["term"].to_numpy(np.int64).view(np.uint64)
    a, b = found["a"].to_numpy(float), found["b"].to_numpy(float)
    bad, good = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    n, both = bad + good, a + b
    telling = n * (a * good - b * bad) ** 2 / (both * (n - both + 1) * bad * good)
    uses = vocabulary_uses(vocabulary)
    spread = np.zeros(len(vocabulary))
    everywhere = texts.select(letters(text).alias("text")).mapInArrow(texts_with_terms(vocabulary), "term int, n long")
    for term, count in everywhere.groupBy("term").agg(F.sum("n")).collect():
        spread[term] = count
    rarity = np.log(1 + (texts.count() + 1) / (spread + 1))

    common = F.array_max(F.transform("uses", lambda u: F.struct(u["n"], u["term"])))["term"]
    found = sample.select("key", "toxic", uses("text").alias("uses")).orderBy(common, "key").toArrow()
    lists = pa.concat_arrays([pa.array([], found.schema.field("uses").type), *found["uses"].chunks])
    sizes_of, (which, counts) = np.diff(lists.offsets.to_numpy()), (x.to_numpy().astype(int) for x in lists.flatten().flatten())
    some, label_of = sizes_of > 0, found["toxic"].to_numpy().astype(float)
    share = {y: whole[y] / sizes[y] for y in sizes}
    shares = np.array([share[y] for y in label_of])
    rows = np.repeat(np.arange(some.sum()), sizes_of[some])
    toxic, votes = label_of[some], shares[some]
    out = Examples.indexed(vocabulary, rarity, telling, found["key"].to_numpy()[some], toxic, votes, rows, which, counts)
    out.none = ((shares * label_of)[~some].sum() + 0.01) / (shares[~some].sum() + 1)
    if len(set(toxic)) == 2:
        ends = np.searchsorted(rows, np.arange(len(toxic) + 1))
        each = weights(rows, which, counts, rarity, len(toxic))
        own = np.array([out.vote(*out.nearest(which[x:y], each[x:y], i)) for i, (x, y) in enumerate(zip(ends, ends[1:], strict=False))])
        slope, out.shift = fit_logistic(own[:, None], toxic, votes / votes.sum(), 1e-4)
        out.slope = max(float(slope[0]), 0.05)
    return out


def score_with(examples: Examples) -> Callable[[str | Column], Column]:
    """A column function: struct of ``score`` (0 to 1) and ``evidence``, the keys of the three nearest examples."""

    @arrow_udf("struct<score double, evidence array<long>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            chance, evidence = np.full(len(column), examples.none), [[] for _ in range(len(column))]
            for row, texts in slices(column):
                rows, which, counts = uses_of(texts, examples.vocabulary)
                if not len(rows):
                    continue
                weight = weights(rows, which, counts, examples.rarity, len(texts))
                edges = np.r_[np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]), len(rows)]
                for a, b in zip(edges, edges[1:], strict=False):
                    found, shared = examples.nearest(which[a:b], weight[a:b])
                    if len(found):
                        chance[row + rows[a]] = examples.chance(examples.vote(found, shared))
                        evidence[row + rows[a]] = examples.keys[found[:3]]
            yield pa.StructArray.from_arrays([pa.array(chance), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return lambda text: score(letters(text))
