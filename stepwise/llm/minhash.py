"""Near-duplicate texts: MinHash signatures joined by an inverted index.

A text's set holds its distinct runs of consecutive words, with A-Z taken as
a-z; a text with fewer words has their whole sequence as its one member.
Texts with equal sets are one from the start.  The others get a signature:
the least value of their members under each of many hash functions.

The index posts texts under pairs of (coordinate, value).  Two texts that
agree in a given number of coordinates must share a posting among the rarest
of each, so only those are posted (prefix filter), and very common values are
skipped.  Texts with a shared posting count all coordinates in which they
agree; enough of them make a candidate group.  Inside a group the full sets
are compared, which alone decides a link.

Null texts and texts without words have empty sets and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.groups import across, block_pairs, each_group, forest, joined
from stepwise.llm.tables import stored
from stepwise.llm.text import FOLDED_VALUES, Texts, mixed, numbers, slices

#: Coordinates of a signature, and agreements that make a candidate: two texts
#: with a similarity of 0.8 have fewer once in several thousand pairs.
COORDINATES, AGREEMENTS = 64, 38
#: Counters for how common a (coordinate, value) pair is, as a power of two.
COUNTER_BITS = 16
#: Texts in a block of a large posting or group.
BLOCK = 512

FACTORS = numbers(5, COORDINATES).astype(np.uint32) | np.uint32(1)
OFFSETS = numbers(6, COORDINATES).astype(np.uint32)


def short_run(words: np.ndarray) -> np.uint64:
    """A hash of all words of a text with fewer than a run has."""
    return mixed((words * numbers(7, len(words))).sum(keepdims=True) + np.uint64(len(words)))[0]


def members(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text after text, and where each text's begin."""
    words, at = texts.word_hashes(FOLDED_VALUES), texts.word_offsets
    counts = np.diff(at)
    runs = words.copy()
    for k in range(1, size):
        runs[: len(runs) - k] = mixed(runs[: len(runs) - k]) + words[k:]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        runs[at[i]] = short_run(words[at[i] : at[i + 1]])
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    keep = np.repeat(at[:-1] - np.cumsum(number) + number, number) + np.arange(number.sum())
    return runs[keep], np.r_[0, np.cumsum(number)]


def signatures(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The signature of each text that has members."""
    low = (mixed(runs) >> np.uint64(32)).astype(np.uint32)
    begins = at[:-1][np.diff(at) > 0]
    return np.stack([np.minimum.reduceat((low ^ b) * a, begins) for a, b in zip(FACTORS, OFFSETS, strict=True)], 1)


def described(rows: DataFrame, size: int) -> DataFrame:
    """(id, members, same, signature) of each text; ``same`` is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                runs, at = members(texts, size)
                sets = [np.unique(runs[a:b]) for a, b in zip(at, at[1:], strict=False)]
                same = [np.array([mixed(s).sum(), mixed(s + np.uint64(1)).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
                signed = np.full(len(texts), None, object)
                signed[np.diff(at) > 0] = [s.tobytes() for s in signatures(runs, at)] if len(runs) else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), pa.array(signed, pa.binary())],
                    ["id", "members", "same", "signature"],
                )

    return rows.mapInArrow(run, "id long, members long, same binary, signature binary")


def value_keys(signed: pa.Array) -> np.ndarray:
    """A key for each (coordinate, value) pair, by text and coordinate."""
    values = np.frombuffer(b"".join(signed.to_pylist()), np.uint32).reshape(len(signed), COORDINATES)
    return mixed(values.astype(np.uint64) * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64))


def postings(texts: DataFrame) -> DataFrame:
    """(posting, id): each text under the rarest of its (coordinate, value) pairs.

    Rarity comes from a fixed number of shared counters.  They only set the
    order, which is the same for all texts, so shared counters lose no pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount((value_keys(batch.column(0)).ravel() >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    common = np.zeros(1 << COUNTER_BITS, np.int64)
    for counter, n in texts.select("signature").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        common[counter] = n

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = value_keys(batch.column(1))
                order = np.lexsort((keys, common[(keys >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]), axis=1)
                rare = np.take_along_axis(keys, order[:, : COORDINATES - AGREEMENTS + 1], 1)
                ids = np.repeat(batch.column(0).to_numpy(), rare.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(rare.ravel().view(np.int64)), pa.array(ids)], ["posting", "id"])

    return texts.select("id", "signature").mapInArrow(post, "posting long, id long")


def agreeing(columns: dict[str, pa.Array], a: int, b: int) -> list[np.ndarray]:
    """Forest of the texts of a posting that agree in enough coordinates."""
    signed = np.frombuffer(b"".join(columns["signature"].slice(a, b - a).to_pylist()), np.uint32).reshape(b - a, COORDINATES)
    agree = np.zeros((b - a, b - a), np.uint8)
    for values in signed.T:
        agree += values[:, None] == values[None]
    return forest((agree >= AGREEMENTS) & across(columns, a, b), columns["id"].slice(a, b - a).to_numpy())


def similar(size: int, percent: int):
    """Work for a group: forest of the texts whose full sets are similar enough."""

    def work(columns: dict[str, pa.Array], a: int, b: int) -> list[np.ndarray]:
        sets = []
        for _, texts in slices(columns["text"].slice(a, b - a)):
            runs, at = members(texts, size)
            sets += [np.unique(runs[x:y]) for x, y in zip(at, at[1:], strict=False)]
        sizes = np.array([len(s) for s in sets])
        _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows, shared = np.repeat(np.arange(len(sets)), sizes), uses[place] > 1
        rows, place = rows[shared], np.unique(place[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(place, kind="stable")
        rows, place = rows[order], place[order]
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            x, y = np.searchsorted(place, [start, start + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[rows[x:y], place[x:y] - start] = 1
            common += has @ has.T
        union = sizes[:, None] + sizes[None] - common
        return forest((100 * common.astype(np.int64) >= percent * union.astype(np.int64)) & across(columns, a, b), columns["id"].slice(a, b - a).to_numpy())

    return work


def near_texts(rows: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row.

    Links texts whose sets of ``size`` words in a row have a Jaccard
    similarity of ``percent`` / 100 or more.  The component is the least key
    that links lead to, and its row is the one kept.
    """
    texts = rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    about = stored(described(texts, size), "text-signatures")
    firsts = about.where("members > 0").groupBy("same").agg(F.min("id").alias("first"), F.min_by("signature", "id").alias("signature"))
    firsts = stored(firsts, "text-sets")
    distinct = firsts.select(F.col("first").alias("id"), "signature")
    shared = block_pairs(postings(distinct), "posting", "id", BLOCK).join(distinct, "id")
    candidates = joined(stored(each_group(shared, agreeing, "id long, root long").distinct(), "text-candidates"))
    compared = block_pairs(candidates, "label", "id", BLOCK).join(texts, "id")
    links = joined(stored(each_group(compared, similar(size, percent), "id long, root long").distinct(), "text-links"))
    groups = firsts.select("same", F.col("first").alias("id")).join(links, "id", "left").select("same", F.coalesce("label", "id").alias("label"))
    found = about.select("id", "members", "same").join(groups, "same", "left")
    component = F.coalesce("label", "id")
    return found.select(F.col("id").alias(key), F.col("members").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
