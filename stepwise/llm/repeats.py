"""Passages that stand word for word in an earlier text, found by seed and extend.

Each text is winnowed: of the short word runs in every window of ``size``
words, the one with the least hash is an anchor.  Equal windows choose equal
anchors, so an anchor that occurs once cannot lie in a repeat.  Texts are
joined on the anchors that occur again; these are the seeds.  A seed is
extended both ways to every window that chose it, and a window counts as
repeated unless its words occur there first.  Repeated windows that touch or
overlap are one maximal repeat of at least ``size`` words.

First occurrences are found by grouped minimums, so a passage that very many
texts share costs one row per window and occurrence, never one per pair.  An
exact copy of an earlier text is repeated as a whole without further search.

Words are as written; texts of fewer than ``size`` words, null and empty ones
have no repeats.  Earlier means a smaller key, or an earlier place in the
same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stepwise.llm.tables import stored
from stepwise.llm.text import Texts, mixed, numbers, repeated, row_of, slices

#: Words in an anchor.
ANCHOR = 7


def chosen(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, windows, anchors, hashes): the windows' first words, the anchor of each, and the hash of each run."""
    words, rows = texts.word_hashes(), row_of(texts.word_offsets)
    if len(words) < size:
        return words, *np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)
    runs = words[: len(words) - ANCHOR + 1].copy()
    for k in range(1, ANCHOR):
        runs = mixed(runs) + words[k : len(words) - ANCHOR + 1 + k]
    runs = mixed(runs)
    windows = np.flatnonzero(rows[size - 1 :] == rows[: len(rows) - size + 1])
    span = size - ANCHOR + 1
    least, at = runs[windows], np.zeros(len(windows), np.int64)
    for k in range(1, span):
        lower = runs[windows + k] < least
        at[lower] = k
        least = np.minimum(least, runs[windows + k])
    return words, windows, windows + at, runs


def anchors(rows: DataFrame, size: int) -> DataFrame:
    """(anchor, same, twice, id, place) for the anchors of texts (id, same, text).

    ``twice`` tells that the text has the anchor at another place too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, same = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, texts in slices(batch.column(2)):
                _, _, picked, runs = chosen(texts, size)
                picked = picked[np.r_[True, picked[1:] != picked[:-1]]] if len(picked) else picked
                text = np.searchsorted(texts.word_offsets, picked, "right") - 1
                found = runs[picked] if len(picked) else runs
                place = (picked - texts.word_offsets[text]).astype(np.int32)
                columns = [found.view(np.int64), same[row + text], repeated(text, found)[0], ids[row + text], place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "same", "twice", "id", "place"])

    return rows.mapInArrow(run, "anchor long, same long, twice boolean, id long, place int")


def windows_of_seeds(seeded: DataFrame, size: int) -> DataFrame:
    """(passage, id, place): hash and place of every window whose anchor is a seed, for texts (id, text, seeds)."""
    factors = numbers(8, size) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seeds = batch.column(0).to_numpy(), batch.column(2)
            for row, texts in slices(batch.column(1)):
                words, windows, picked, _ = chosen(texts, size)
                at, mine = texts.word_offsets, seeds.slice(row, len(texts))
                is_seed = np.zeros(len(words) + 1, bool)
                is_seed[mine.flatten().to_numpy() + np.repeat(at[:-1], [len(x) for x in mine])] = True
                windows = windows[is_seed[picked]]
                passage = np.zeros(len(windows), np.uint64)
                for k, factor in enumerate(factors):
                    passage += mixed(words[windows + k] + np.uint64(k)) * factor
                text = np.searchsorted(at, windows, "right") - 1
                columns = [mixed(passage).view(np.int64), ids[row + text], (windows - at[text]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["passage", "id", "place"])

    return seeded.select("id", "text", "seeds").mapInArrow(run, "passage long, id long, place int")


def without(size: int):
    """A column function of a text and its repeated windows: struct of ``removed`` (words) and ``kept`` (text)."""

    @arrow_udf("struct<removed long, kept string>")
    def remove(texts: pa.Array, places: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, starts in zip(texts, places, strict=True):
            words = (text.as_py() or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            starts = starts.values.to_numpy()
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + size, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["removed", "kept"])

    return remove


def plain_words(text: str | Column) -> Column:
    """Struct of ``n`` (words) and ``text``: a text's words joined by single blanks."""

    @arrow_udf("struct<n long, text string>")
    def split(texts: pa.Array) -> pa.Array:
        counts, plain = [], []
        for t in texts:
            words = (t.as_py() or "").encode().split()
            counts.append(len(words))
            plain.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(plain, pa.string())], ["n", "text"])

    # So marked, Spark does not repeat the work when a filter reads the result.
    return split.asNondeterministic()(text)


def repeated_passages(rows: DataFrame, key: str, text: str, size: int = 20) -> DataFrame:
    """(key, removed, kept) for the texts that lose words.

    ``removed`` counts the words that stand in a repeat, and ``kept`` has the
    others, joined by single blanks.
    """
    texts = rows.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("same"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    about = stored(texts.select("id", F.md5("text").alias("whole"), plain_words("text")["n"].alias("n")).where(F.col("n") >= size), "text-lengths")
    firsts = about.groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(about.join(firsts, "whole").where("id > first").select("id", "n"), "text-copies")

    found = anchors(texts, size)
    again = found.groupBy("anchor").agg(F.min("same").alias("a"), F.max("same").alias("b"), F.max("twice").alias("twice"))
    again = again.where(F.col("twice") | (F.col("a") != F.col("b"))).select("anchor")
    seeds = found.select("anchor", "id", "place").join(again, "anchor").groupBy("id").agg(F.collect_list("place").alias("seeds"))
    seeded = stored(texts.select("id", "text").join(seeds.join(copies, "id", "left_anti"), "id"), "texts-with-seeds")

    windows = stored(windows_of_seeds(seeded, size), "seed-windows")
    at = F.struct("id", "place")
    first = windows.groupBy("passage").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").select("passage", "first")
    later = windows.join(first, "passage").where(at != F.col("first"))
    places = later.groupBy("id").agg(F.collect_list("place").alias("places"))
    cut = seeded.select("id", "text").join(places, "id").select("id", without(size)("text", "places").alias("cut"))
    return cut.select(F.col("id").alias(key), "cut.removed", "cut.kept").unionByName(copies.select(F.col("id").alias(key), F.col("n").alias("removed"), F.lit("").alias("kept")))
