"""Words, characters and lines of whole text columns as numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  In UTF-8 these bytes never occur
inside another character, so all work is on the column's bytes, for many
texts at once.  Columns are cut between texts into slices of bounded size; a
text longer than that is a slice of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, unless one text is longer.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(seed: int, n: int) -> np.ndarray:
    """The first n of a fixed sequence of pseudo-random 64-bit numbers."""
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


BYTE_VALUES = numbers(1, 256)
#: The same values with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@functools.lru_cache(maxsize=1)
def place_values(size: int) -> np.ndarray:
    return numbers(2, size) | np.uint64(1)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of the byte runs [start, end), which are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    longest = 1 << int(lengths.max()).bit_length()
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()))
    inside = data if len(place) == len(data) else data[place + np.repeat(starts - first, lengths)]
    place -= np.repeat(first, lengths)
    terms = values[inside] * place_values(max(longest, 1 << 12))[place]
    filled = lengths > 0
    sums = np.zeros(len(starts), np.uint64)
    if filled.any():
        sums[filled] = np.add.reduceat(terms, first[filled])
    return mixed(sums + lengths.astype(np.uint64))


@dataclass
class Texts:
    """Texts of some rows: their bytes, and where each begins and ends in them."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @functools.cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end bytes of all words, in order."""
        white = WHITE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.r_[True, white[:-1]] if len(white) else white
        after = np.r_[white[1:], True] if len(white) else white
        starts = np.flatnonzero(~white & (before | edge[:-1]))
        ends = np.flatnonzero(~white & (after | edge[1:])) + 1
        return starts, ends

    @functools.cached_property
    def word_offsets(self) -> np.ndarray:
        """For each text the index of its first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    def word_hashes(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        return hash_runs(self.data, *self.words, values)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sums of a number per byte over each text."""
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column, nulls as empty, into (first row, texts)."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()


def texts_of(values: list[str | None]) -> Texts:
    """Texts of a short list, for fitting models."""
    return next((t for _, t in slices(pa.array(values, pa.string()), 1 << 62)), Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row of each item, given the rows' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def repeated(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its row holds it again, and whether its row held it before."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    both = mixed(keys ^ mixed(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(both, kind="stable")
    same = np.r_[False, both[order][1:] == both[order][:-1]]
    again, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    again[order] = same | np.r_[same[1:], False]
    later[order] = same
    return again, later
