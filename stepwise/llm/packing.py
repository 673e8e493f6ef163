"""Training sequences packed with documents that resemble each other.

Documents are cut into tokens where they are stored, and then sorted by
content over the whole table: a tree of cuts, learned from a sample, puts
documents with similar BM25 weights side by side.  Every few thousand
neighbours in this order share an inverted index over their tokens, weighted
by how rare each token is in the whole table.  A seed document that has not
been used asks the index for its neighbours, and those still unused fill the
rest of its window, nearest first; what does not fit stays for a later
window.  So every window but a task's last is full, and the last is written
as sequences of lengths that are powers of two, which need no padding.

Null and empty texts are documents of the end token alone.  Every token lies
in exactly one piece; repeated keys are packed as documents of their own, and
ties go to the document that comes first in the order by content.
"""

from __future__ import annotations

import functools
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.bpe import encoder, forget_words, read_spec
from stepwise.llm.tables import stored
from stepwise.llm.text import mixed

#: Documents that share an index, and tokens at which it is closed earlier.
SHARD_DOCUMENTS, SHARD_TOKENS = 4000, 1 << 22
#: Indexes that a task makes, one after the other.
SHARDS = 2
#: Documents from which the order by content is learned, and about how many of them no cut parts.
SAMPLE, LEAF = 20_000, 4
#: Random directions on which the weights of a document are summed up.
DIRECTIONS = 64
#: Tokens worked on at once, unless one document has more.
AT_ONCE = 1 << 20
#: Share of an index's documents that are not used up, below which the others are taken out.
SHRINK = 0.75
#: Neighbours that are put in order first; the others only if a window has room for them.
NEAREST = 32
#: BM25's saturation and length constants.
K1, B = 1.2, 0.75


def portions(column: pa.Array, id_bytes: int) -> Iterator[list[np.ndarray]]:
    """The ids of a column's documents, some at a time."""
    some, tokens = [], 0
    for value in column:
        some.append(np.frombuffer(value.as_py(), f"u{id_bytes}"))
        tokens += len(some[-1])
        if tokens >= AT_ONCE:
            yield some
            some, tokens = [], 0
    if some:
        yield some


def uses_of(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(documents, tokens, counts) of the different tokens of each document, in order."""
    tokens = np.concatenate([np.sort(x) for x in ids])
    document = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) for x in ids])
    new = np.ones(len(tokens), bool)
    np.not_equal(tokens[1:], tokens[:-1], out=new[1:])
    new[np.cumsum([0, *map(len, ids[:-1])])] = True
    first = np.flatnonzero(new)
    return document[first], tokens[first], np.diff(np.r_[first, len(tokens)])


@dataclass
class Weights:
    """BM25 weights by the whole table's counts: each token's rarity, and the mean length."""

    rarity: np.ndarray
    length: float

    @classmethod
    def counted(cls, spread: np.ndarray, n: int, length: float) -> Weights:
        """From the number of documents, of n, that have each token."""
        return cls(np.maximum(np.log((n - spread + 0.5) / (spread + 0.5)), 0), length)

    def of(self, tokens: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.rarity[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes / self.length))

    def sketches(self, ids: list[np.ndarray]) -> np.ndarray:
        """The documents' weights on random directions, at length one, so that similar documents lie close."""
        document, tokens, counts = uses_of(ids)
        weight = self.of(tokens, counts, np.array([len(x) for x in ids])[document]).astype(np.float32)
        edges, along = np.searchsorted(document, np.arange(len(ids) + 1)), directions(len(self.rarity))
        out = np.stack([weight[a:b] @ along[tokens[a:b]] for a, b in zip(edges, edges[1:], strict=False)])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@functools.lru_cache(maxsize=1)
def directions(vocabulary: int) -> np.ndarray:
    """For each token a fixed random sign in every direction."""
    bits = mixed(np.arange(1, vocabulary + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1)[:, :DIRECTIONS].astype(np.float32) * 2 - 1


@dataclass
class Order:
    """A balanced tree of cuts through the sketches; node i has the nodes 2i + 1 and 2i + 2 below it."""

    planes: np.ndarray
    cuts: np.ndarray
    centres: np.ndarray  # of each leaf

    @classmethod
    def learned(cls, x: np.ndarray) -> Order:
        """Cut the sample in halves, each time between its two most different parts."""
        inner = (1 << max(0, (len(x) // LEAF).bit_length() - 1)) - 1
        planes, cuts, centres = np.zeros((inner, DIRECTIONS), np.float32), np.zeros(inner, np.float32), np.zeros((inner + 1, DIRECTIONS), np.float32)
        rows = {0: np.arange(len(x))}
        for node in range(2 * inner + 1):
            mine = x[rows[node]]
            if node >= inner:
                centres[node - inner] = mine.mean(axis=0) if len(mine) else 0
                continue
            if len(mine):
                a = mine[np.argmin(mine @ mine[0])]
                b = mine[np.argmin(mine @ a)]
                for _ in range(6):
                    side = mine @ (a - b) > 0
                    if side.all() or not side.any():
                        break
                    a, b = (m / max(np.linalg.norm(m), 1e-9) for m in (mine[side].mean(axis=0), mine[~side].mean(axis=0)))
                planes[node] = a - b
                cuts[node] = np.median(mine @ planes[node])
            side = mine @ planes[node] > cuts[node]
            rows[2 * node + 1], rows[2 * node + 2] = rows[node][~side], rows[node][side]
        return cls(planes, cuts, centres)

    def places(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each sketch's leaf, and its place there: on which side of the leaf's centre it lies in every direction."""
        node = np.zeros(len(x), int)
        while len(x) and node[0] < len(self.planes):
            node = 2 * node + 1 + ((x * self.planes[node]).sum(axis=1) > self.cuts[node])
        leaf = node - len(self.planes)
        return leaf, np.packbits(x > self.centres[leaf], axis=1).view(np.int64).ravel()


@dataclass
class Document:
    key: object
    ids: np.ndarray
    used: int = 0

    @property
    def left(self) -> int:
        return len(self.ids) - self.used


class Index:
    """A BM25 inverted index over a shard's documents.

    Weights are those of the whole table, if given, or else of the shard.
    Tokens found in half of the documents or more have no weight in BM25, so
    their postings are not read.
    """

    def __init__(self, documents: list[Document], vocabulary: int, weights: Weights | None = None):
        n, sizes = len(documents), np.array([len(d.ids) for d in documents])
        told = weights.rarity > 0 if weights else np.ones(vocabulary, bool)
        pairs = np.concatenate([d.ids[told[d.ids]].astype(np.int64) * n + i for i, d in enumerate(documents)])
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        uses, pairs = np.diff(np.r_[first, len(pairs)]), pairs[first]
        token, self.document = pairs // n, pairs % n
        self.begin = np.searchsorted(token, np.arange(vocabulary + 1))
        weights = weights or Weights.counted(np.diff(self.begin), n, sizes.mean())
        self.rarity = weights.rarity
        self.weight = weights.of(token, uses, sizes[self.document])

    def neighbours(self, document: Document, n: int) -> Iterator[int]:
        """All n documents of the index, the most similar first."""
        asked = np.unique(document.ids)
        asked = asked[self.rarity[asked] > 0]
        spans = [slice(a, b) for a, b in zip(self.begin[asked].tolist(), self.begin[asked + 1].tolist(), strict=True)] or [slice(0)]
        found, weight = (np.concatenate([x[span] for span in spans]) for x in (self.document, self.weight))
        far = -np.bincount(found, weight, n)
        near = np.flatnonzero(far <= np.partition(far, NEAREST)[NEAREST]) if n > NEAREST else np.arange(n)
        yield from near[np.argsort(far[near], kind="stable")]
        if len(near) < n:
            yield from np.argsort(far, kind="stable")[len(near) :]

    def keep(self, kept: np.ndarray) -> None:
        """Forget the other documents; those kept are numbered anew, in the same order."""
        number, mine = np.cumsum(kept) - 1, kept[self.document]
        self.begin = np.r_[0, np.cumsum(mine)][self.begin]
        self.document, self.weight = number[self.document[mine]], self.weight[mine]


def full_windows(documents: list[Document], window: int, weights: Weights) -> Iterator[list[tuple[Document, int, int]]]:
    """Take full windows from the documents, as lists of (document, start, length)."""

    def take(d: Document, most: int) -> tuple[Document, int, int]:
        nonlocal unused
        piece = (d, d.used, min(d.left, most))
        d.used += piece[2]
        unused -= not d.left
        return piece

    left, index, indexed, unused = sum(d.left for d in documents), None, documents, len(documents)
    for seed in documents:
        while seed.left and left >= window:
            pieces, room = [take(seed, window)], window
            room -= pieces[0][2]
            if room:
                index = index or Index(documents, len(weights.rarity), weights)
                if unused < SHRINK * len(indexed):
                    kept = np.array([d.left > 0 for d in indexed])
                    index.keep(kept)
                    indexed = [d for d, k in zip(indexed, kept, strict=True) if k]
                    unused = len(indexed)
                for i in index.neighbours(seed, len(indexed)):
                    if indexed[i].left:
                        pieces.append(take(indexed[i], room))
                        room -= pieces[-1][2]
                        if not room:
                            break
            left -= window
            yield pieces


def last_windows(documents: list[Document], window: int) -> Iterator[list[tuple[Document, int, int]]]:
    """What is left, less than a window, as sequences of falling powers of two."""
    size, pieces, room = window, [], 0
    left = sum(d.left for d in documents)
    for d in documents:
        while d.left:
            if not room:
                size = room = 1 << (left.bit_length() - 1)
            piece = (d, d.used, min(d.left, room))
            d.used += piece[2]
            pieces.append(piece)
            room, left = room - piece[2], left - piece[2]
            if not room:
                yield pieces
                pieces = []


def encoded(documents: DataFrame, key: str, text: str, spec: str, end: int, id_bytes: int) -> DataFrame:
    """(key, row, ids): each document's ids with the end token, of ``id_bytes`` each, under a number of its own."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, row = encoder(spec), np.uint32(end), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, begin, size = [], 0, 0
            for i, found in enumerate(encode.encode_all(batch.column(1)), 1):
                ids.append(np.append(found, last).astype(f"u{id_bytes}").tobytes())
                size += len(ids[-1])
                if size >= id_bytes * AT_ONCE or i == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(ids)), pa.array(range(row, row + len(ids))), pa.array(ids, pa.binary())], [key, "row", "ids"])
                    row, begin, ids, size = row + len(ids), i, [], 0
            pa.default_memory_pool().release_unused()

    return documents.select(key, text).mapInArrow(encode, f"`{key}` {documents.schema[key].dataType.simpleString()}, row long, ids binary")


def table_weights(ids: DataFrame, id_bytes: int) -> tuple[Weights, int]:
    """BM25 weights by the counts of all documents, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        spread = np.zeros(0, np.int64)
        for batch in batches:
            for some in portions(batch.column(0), id_bytes):
                more = np.bincount(uses_of(some)[1])
                spread = np.pad(spread, (0, max(0, len(more) - len(spread))))
                spread[: len(more)] += more
        used = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(spread[used])], ["token", "n"])

    n, size = ids.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    found = ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    spread = np.zeros(int(found["token"].max()) + 1 if n else 1)
    spread[found["token"]] = found["n"]
    return Weights.counted(spread, n, (size or 0) / id_bytes / max(n, 1)), n


def by_content(ids: DataFrame, weights: Weights, n: int, id_bytes: int) -> DataFrame:
    """The documents sorted by content over all tasks; equal ones may be dealt to several tasks.

    The sample from which the order is learned also tells where a task's part ends.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [x.tobytes() for some in portions(batch.column("ids"), id_bytes) for x in weights.sketches(some)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch.column("row")], ["sketch", "row"])

    few = ids.where(F.pmod(F.xxhash64(F.lit("order"), "row"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(n, 1)) * (1 << 30))
    found = sorted((bytes(r.sketch), r.row) for r in few.select("row", "ids").mapInArrow(sketch, "sketch binary, row long").collect())
    sample = np.frombuffer(b"".join(x for x, _ in found), np.float32).reshape(-1, DIRECTIONS)
    order = Order.learned(sample)
    places = sorted(zip(*(x.tolist() for x in order.places(sample)), (row for _, row in found), strict=True))
    tasks = max(1, round(n * max(1 / SHARD_DOCUMENTS, weights.length / SHARD_TOKENS) / SHARDS))
    ends = [places[len(places) * i // tasks] for i in range(1, tasks)] if places else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [weights.sketches(some) for some in portions(batch.column("ids"), id_bytes)]
            leaf, side = order.places(np.concatenate(x) if x else np.zeros((0, DIRECTIONS), np.float32))
            task = [bisect_right(ends, at) for at in zip(leaf.tolist(), side.tolist(), batch.column("row").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(side), pa.array(task, pa.int32())], [*batch.schema.names, "leaf", "side", "task"])

    key = ids.schema[0]
    placed = ids.mapInArrow(place, f"`{key.name}` {key.dataType.simpleString()}, row long, ids binary, leaf long, side long, task int")
    return placed.repartitionById(tasks, "task").sortWithinPartitions("leaf", "side", "row")


def pack(documents: DataFrame, key: str, text: str, vocabulary: str, end: int, window: int = 4096, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it begins, and its place in a sequence.

    Returns the key, ``start``, ``length``, ``ids_crc32`` (of the piece's ids
    as little-endian 32-bit numbers), ``doc_tokens`` (with the end token),
    ``sequence_id``, ``offset`` and, if asked for, the ``ids`` themselves.
    """
    kind = documents.schema[key].dataType.simpleString()
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in columns) + (", ids array<int>" if with_ids else "")
    spec = read_spec(vocabulary)
    id_bytes = 2 if max(end, encoder(spec).largest) < 1 << 16 else 4
    ids = stored(encoded(documents, key, text, spec, end, id_bytes).toDF("key", "row", "ids"), "token-ids")
    weights, n = table_weights(ids, id_bytes)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        sequence = TaskContext.get().partitionId() << 33
        shard, tokens = [], 0

        def rows(windows: Iterator[list[tuple[Document, int, int]]], keys: pa.DataType) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for pieces in windows:
                offset = 0
                for d, start, length in pieces:
                    ids = d.ids[start : start + length]
                    out.append((d.key, start, length, zlib.crc32(ids), len(d.ids), sequence, offset, *([ids.view(np.int32)] if with_ids else [])))
                    offset += length
                sequence += 1
            if out:
                kinds = [keys, *[pa.int64()] * len(columns), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=False)], [key, *columns, "ids"][: len(out[0])])

        keys = pa.null()
        for batch in batches:
            keys = batch.schema.field(0).type
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard.append(Document(name, np.frombuffer(value.as_py(), f"u{id_bytes}").astype(np.uint32)))
                tokens += len(shard[-1].ids)
                if len(shard) >= SHARD_DOCUMENTS or tokens >= SHARD_TOKENS:
                    yield from rows(full_windows(shard, window, weights), keys)
                    shard = [d for d in shard if d.left]
                    tokens = sum(d.left for d in shard)
        yield from rows(full_windows(shard, window, weights), keys)
        yield from rows(last_windows(shard, window), keys)
        pa.default_memory_pool().release_unused()

    return by_content(ids, weights, n, id_bytes).select("key", "ids").mapInArrow(packed, schema)
