"""Near-duplicate vectors by cross-polytope hashing.

Each table of the index multiplies a vector by random signs and a fast
Hadamard transform, three times over, and takes the axis nearest to the
result as its code; two such codes name a bucket.  A vector is posted in its
own bucket and in those of the next nearest axes.  Vectors that share a
bucket are compared exactly, in double precision, and the links found join
them into groups.  Inside a group all vectors are then compared, so links
that no bucket showed count as well.

Only vectors with the same number of components are compared.  Null vectors,
and those of length zero or with null or non-finite components, link with
nothing.  Equal vectors link with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.groups import across, block_pairs, each_group, forest, joined
from stepwise.llm.tables import stored
from stepwise.llm.text import mixed, numbers

#: Tables of the index, and buckets of each in which a vector is posted.
TABLES, PROBES = 12, 3
#: Vectors in a block of a large bucket or group.
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row."""
    n, size, step = *x.shape, 1
    while step < size:
        x = x.reshape(n, -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(n, size)
        step *= 2
    return x


def codes(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest axis of a random rotation with its sign, and the second nearest."""
    size = x.shape[1]
    for turn in range(3):
        signs = np.where(numbers(seed * 3 + turn, size) >> np.uint64(63), 1.0, -1.0)
        x = hadamard(x * signs) / np.sqrt(size)
    two = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
    value = np.take_along_axis(x, two, 1)
    flip = np.abs(value[:, 0]) < np.abs(value[:, 1])
    two[flip], value[flip] = two[flip, ::-1], value[flip, ::-1]
    found = two * 2 + (value < 0)
    return found[:, 0], found[:, 1]


def buckets(x: np.ndarray) -> np.ndarray:
    """The buckets of unit vectors, by vector and posting."""
    length = numbers(x.shape[1], 1)  # vectors of another length get buckets of their own
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    out = []
    for table in range(TABLES):
        (a, a2), (b, b2) = codes(x, 100 + 2 * table), codes(x, 101 + 2 * table)
        for c, d in ((a, b), (a2, b), (a, b2))[:PROBES]:
            out.append(mixed(((c * 2 * width + d) * TABLES + table).astype(np.uint64) + length).view(np.int64))
    return np.stack(out, 1)


def same_length(batch: pa.RecordBatch, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart by the length of their vectors."""
    for length in np.unique(lengths):
        yield batch.filter(pa.array(lengths == length))


def unit_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector): the usable vectors at length one, as bytes of doubles."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in same_length(batch, batch.column(1).value_lengths().to_numpy()):
                v = some.column(1).flatten().to_numpy().reshape(len(some), -1)
                v = v / np.maximum(np.abs(v).max(axis=1, keepdims=True), 1e-300)
                v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array([r.tobytes() for r in v], pa.binary())], ["id", "vector"])

    usable = rows.where((F.size(vector) > 0) & ~bad & F.exists(x, lambda v: v != 0))
    return usable.select(F.col(key).cast("long").alias("id"), x.alias("vector")).mapInArrow(scaled, "id long, vector binary")


def near_vectors(rows: DataFrame, key: str, vector: str, least: float) -> DataFrame:
    """(key, n_links, component_id, kept) for every row, linking cosines of ``least`` or more."""
    units = stored(unit_vectors(rows, key, vector), "unit-vectors")

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in same_length(batch, np.array([len(v) for v in batch.column(1).to_pylist()])):
                found = buckets(matrix(some.column(1)))
                ids = np.repeat(some.column(0).to_numpy(), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(ids)], ["bucket", "id"])

    def matrix(vectors: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(vectors.to_pylist()), float).reshape(len(vectors), -1)

    def links(columns: dict[str, pa.Array], a: int, b: int) -> np.ndarray:
        x = matrix(columns["vector"].slice(a, b - a))
        found = (x @ x.T >= least) & across(columns, a, b)
        np.fill_diagonal(found, False)
        return found

    def connect(columns: dict[str, pa.Array], a: int, b: int) -> list[np.ndarray]:
        return forest(links(columns, a, b), columns["id"].slice(a, b - a).to_numpy())

    def count(columns: dict[str, pa.Array], a: int, b: int) -> list[np.ndarray]:
        return [columns["id"].slice(a, b - a).to_numpy(), links(columns, a, b).sum(axis=1)]

    postings = units.mapInArrow(posted, "bucket long, id long").distinct()
    shared = block_pairs(postings, "bucket", "id", BLOCK).join(units, "id")
    groups = joined(stored(each_group(shared, connect, "id long, root long").distinct(), "vector-links"))
    members = block_pairs(groups.join(units, "id"), "label", "id", BLOCK)
    counts = each_group(members, count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    found = groups.join(counts, "id").select(F.col("id").alias(key), "label", "links")
    out = rows.select(key).join(found, key, "left")
    component = F.coalesce("label", key)
    return out.select(key, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col(key)).alias("kept"))
