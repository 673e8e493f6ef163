"""Comparing all rows of a group with each other, however large the group.

A group larger than a block is dealt into blocks, and every pair of blocks is
compared in a task of its own.  From each comparison only a spanning forest
of the links found is kept, so no more rows come out than went in, and joined
over all tasks the forests connect just what the links connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.jobs.identity import connected_components
from stepwise.session import checkpoint_root

#: Rows of whole groups that a task works on at once.
AT_ONCE = 10_000
PAIR = ["group", "first", "second"]


def block_pairs(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Rows of groups with two rows or more, once for each pair of blocks that theirs is in.

    Adds ``group``, the two blocks ``first`` and ``second``, and the row's own
    ``block``.  Blocks have about ``size`` rows.
    """
    counts = rows.groupBy(F.col(group).alias("group")).agg(F.count("*").alias("rows")).where("rows > 1")
    found = rows.withColumnRenamed(group, "group").join(counts, "group")
    blocks = F.ceil(F.col("rows") / size).cast("int")
    own = found.withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return paired.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).drop("other", "rows")


def each_group(rows: DataFrame, work: Callable[[dict[str, pa.Array], int, int], list[np.ndarray]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows [begin, end) of every pair of blocks.

    ``work`` gets whole columns and returns the output's columns as arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held
            table = pa.Table.from_batches(held).combine_chunks()
            keys = [table[c].to_numpy() for c in PAIR]
            edges = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            edges = np.r_[0, edges, len(table)] if last else np.r_[0, edges]
            columns = {c: table[c].combine_chunks() for c in table.column_names}
            out = [work(columns, a, b) for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]
            held = table.slice(edges[-1]).to_batches()
            if out:
                arrays = [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= AT_ONCE:
                yield from done(False)
        if held:
            yield from done(True)

    names = [c.split()[0] for c in schema.split(", ")]
    return rows.repartition(*PAIR).sortWithinPartitions(*PAIR).mapInArrow(run, schema)


def across(columns: dict[str, pa.Array], begin: int, end: int) -> np.ndarray | bool:
    """Which pairs of rows this pair of blocks has to compare: all, or those between the blocks."""
    if columns["first"][begin] == columns["second"][begin]:
        return True
    block = columns["block"].slice(begin, end - begin).to_numpy()
    return block[:, None] != block[None]


def forest(linked: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """(id, root) for the rows that a matrix of links connects, the root being the least id."""
    order = np.argsort(ids, kind="stable")
    a, b = np.nonzero(linked[np.ix_(order, order)])
    label = np.arange(len(ids))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return [ids[order][moved], ids[order][label[moved]]]


def joined(edges: DataFrame) -> DataFrame:
    """(id, label): the least id that each id of the edges (id, root) is connected with."""
    checkpoint_root(edges.sparkSession)
    members = edges.select("id", F.col("root").alias("key")).unionByName(edges.select(F.col("root").alias("id"), F.col("root").alias("key"))).distinct().checkpoint()
    return connected_components(edges.sparkSession, members.select("id").distinct(), members)
