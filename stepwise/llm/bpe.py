"""Byte-pair encoding of whole texts, and decoding, with a ready vocabulary.

A vocabulary file in the ``tokenizers`` JSON format names the symbols, the
ranked merges, the special tokens and the pattern that cuts a text into
words.  Each word is encoded by itself: its symbols form a doubly linked
list, a heap holds the merges possible between neighbours by rank, and
entries whose symbols have merged meanwhile are skipped.  The ids of common
words are remembered in a table of bounded size.

``WordEncoder.encode_all`` gives the same ids for many texts at once.  It
merges the symbols of all their new words side by side in arrays, one merge of
each word at a time, which takes a fraction of the time.

Null texts count as empty and give no ids; repeated rows, ties and any other
columns pass through.  A text of any length is encoded as a whole.
"""

from __future__ import annotations

import functools
import gc
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Normalised words, and runs of text as written, whose ids a worker remembers; twice as many for a while.
CACHED_WORDS, CACHED_RUNS = 120_000, 120_000

#: Bytes of the words that are merged side by side, by group; longer ones are merged one by one.
WIDTHS = (4, 8, 12, 16, 32)

#: Bytes of the texts that are encoded at once, unless one text has more.
BYTES = 1 << 25

#: Bits of a heap entry that hold a symbol's place in its word.
PLACE_BITS = 40
PLACE = (1 << PLACE_BITS) - 1

#: Unicode white space by code point; a text can be cut there before it is normalised.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
RUNS = re.compile(f"[^{''.join(map(chr, WHITE_SPACE))}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(others)) for b in range(256)]

#: Control characters that Python alone takes for white space.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


class Remembered(dict[str, bytes]):
    """Ids by run of characters, worked out when first asked for.

    A full table is set aside and a new one begun.  Runs that are asked for
    again come back from the one set aside, so common ones are never lost.
    """

    def __init__(self, work_out: Callable[[str], bytes], most: int):
        super().__init__()
        self.work_out, self.most = work_out, most
        self.aside: dict[str, bytes] = {}

    def __missing__(self, run: str) -> bytes:
        ids = self.aside.get(run) or self.work_out(run)
        if len(run) <= 64:
            if len(self) >= self.most:
                self.aside = dict(self)
                self.clear()
            self[run] = ids
        return ids


class Merges:
    """The ranked merges of a vocabulary, for many words at once."""

    #: In place of a symbol, and of a merge, where there is none.
    NO_SYMBOL, NO_MERGE = np.int32(-1), np.iinfo(np.int32).max

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], size: int):
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        self.base = size
        self.known = pd.Index(pairs[:, 0] * self.base + pairs[:, 1])
        found = np.array(list(merges.values()), np.int64).reshape(-1, 2)
        self.rank, self.joined = (found[:, 0] >> PLACE_BITS).astype(np.int32), np.zeros(len(found), np.int32)
        self.joined[self.rank] = found[:, 1]

    def between(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The rank of the merge of two symbols and, in the low bits, the place of the left one."""
        pair = np.where((left < 0) | (right < 0), -1, left * np.int64(self.base) + right)
        at = self.known.get_indexer(pair.ravel()).reshape(pair.shape)
        return np.where(at < 0, self.NO_MERGE, self.rank[at] << 8 | place)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the words in the columns; the last row must be empty, and merged symbols leave empty places."""
        out, columns = symbols, np.arange(symbols.shape[1])
        rows = np.arange(len(symbols), dtype=np.int32)[:, None]
        after, before = (np.repeat(np.roll(rows, by), len(columns), axis=1) for by in (-1, 1))
        after[-1] = len(rows) - 1
        ready = np.full(symbols.shape, self.NO_MERGE, np.int32)
        ready[:-1] = self.between(symbols[:-1], symbols[1:], rows[:-1])
        while len(columns):
            best = ready.min(axis=0)
            more = best != self.NO_MERGE
            if not more.all():
                out[:, columns[~more]] = symbols[:, ~more]
                columns, best = columns[more], best[more]
                symbols, after, before, ready = (x.compress(more, axis=1) for x in (symbols, after, before, ready))
            symbol, right, left, merge = (x.reshape(-1) for x in (symbols, after, before, ready))
            n = len(columns)
            word, place = np.arange(n), best & 255
            i = place * n + word
            j, h = right[i] * n + word, left[i] * n + word
            k = right[j] * n + word
            joined = self.joined[best >> 8]
            right[i], left[k] = right[j], place
            symbol[i], symbol[j], merge[j] = joined, self.NO_SYMBOL, self.NO_MERGE
            merge[i] = self.between(joined, symbol[k], place)
            merge[h] = self.between(symbol[h], joined, left[i])
        return out


class WordEncoder:
    """Encodes texts with one vocabulary; ``spec`` is the text of its JSON file."""

    def __init__(self, spec: str):
        doc = json.loads(spec)
        vocab = doc["model"]["vocab"]
        self.end = doc["model"]["end_of_word_suffix"] or ""
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(doc["model"]["merges"]):
            self.merges[vocab[a], vocab[b]] = rank << PLACE_BITS, vocab[a + b]
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + self.end] for s in symbols]
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in doc["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        pieces = [p for p in doc["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(pieces[0]["pattern"]["Regex"])
        self.runs = Remembered(self.encode_run, CACHED_RUNS)
        self.seen = Remembered(self.encode_word, CACHED_WORDS)
        self.side_by_side = Merges(self.merges, max(vocab.values()) + 1)
        # Whether the pattern takes any Latin letters that stand together for one word.
        kinds = pieces[0]["pattern"]["Regex"].split("|")
        self.letters_are_words = next((k for k in kinds if not k.startswith("'")), "") == r"[\p{L}]+"
        self.largest = max([*vocab.values(), *(t["id"] for t in doc["added_tokens"])])
        self.words_or_ends = regex.compile(f"\n|{pieces[0]['pattern']['Regex']}")

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the lowest ranked merge first, the leftmost among equals."""
        ids = [self.inner[b] for b in word]
        ids[-1] = self.last[word[-1]]
        n, merges = len(ids), self.merges
        # Heap entries are a merge's rank and, in the low bits, the place of its left symbol.
        heap = [found[0] | i for i, pair in enumerate(pairwise(ids)) if (found := merges.get(pair))]
        heapify(heap)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        while heap:
            entry = heappop(heap)
            i = entry & PLACE
            j = after[i]
            if j >= n or not (found := merges.get((ids[i], ids[j]))) or found[0] | i != entry:
                continue  # one of the two has merged since
            joined = ids[i] = found[1]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, ids[k])):
                    heappush(heap, found[0] | i)
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], joined))):
                heappush(heap, found[0] | h)
        return [x for x in ids if x >= 0]

    def encode_word(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_run(self, run: str) -> bytes:
        """Ids of a run without white space, as little-endian 32-bit numbers."""
        if not run.isascii():  # a capital sigma is lower-cased without regard to its place
            run = unicodedata.normalize("NFC", run).replace("\u03a3", "\u03c3")
        return b"".join(map(self.seen.__getitem__, self.words.findall(run.lower())))

    def plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        runs = RUNS.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.runs.__getitem__, runs))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit numbers."""
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [self.plain(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return b"".join([*out, self.plain(text[at:])]) if out else self.plain(text)

    def merge_all(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and where each word's begin and the last's end."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
        text, begin, end = np.frombuffer(data or b"", np.uint8), offsets[:-1], offsets[1:]
        size, inner, last = end - begin, np.array(self.inner, np.int32), np.array(self.last, np.int32)
        count, parts = np.zeros(len(words), np.int64), []
        for least, width in pairwise((0, *WIDTHS)):
            some = np.flatnonzero((size > least) & (size <= width))
            place = np.arange(width + 1)[:, None]
            symbols = inner[text[np.minimum(begin[some] + place, len(text) - 1)]]
            symbols[place >= size[some]] = Merges.NO_SYMBOL
            symbols[size[some] - 1, np.arange(len(some))] = last[text[end[some] - 1]]
            merged = self.side_by_side.apply(symbols).T
            kept = merged != Merges.NO_SYMBOL
            count[some] = kept.sum(axis=1)
            parts.append((some, merged[kept]))
        for i in np.flatnonzero(size > WIDTHS[-1]):
            ids = self.merge(words[i].as_py().encode())
            count[i] = len(ids)
            parts.append((np.array([i]), np.array(ids)))
        edges = np.r_[0, np.cumsum(count)]
        out = np.zeros(edges[-1], np.uint32)
        for some, ids in parts:
            out[spans(edges[some], count[some])] = ids
        return out, edges

    def encode_runs(self, runs: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them those of each run without white space begin and how many they are."""
        whole = pc.and_(pc.ascii_is_alpha(runs), self.letters_are_words)
        text = "\n".join([*runs.filter(pc.invert(whole)).to_numpy(zero_copy_only=False), ""])
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        found = pa.array(self.words_or_ends.findall(text.lower()), pa.large_string())
        words = pa.concat_arrays([pc.ascii_lower(runs.filter(whole)), found]).dictionary_encode()
        ids, edges = self.merge_all(words.dictionary)
        word, whole = words.indices.to_numpy(), whole.to_numpy(zero_copy_only=False)
        begin, size = edges[word], np.diff(edges)[word]
        n = whole.sum()
        end = word[n:] == pc.index(words.dictionary, "\n").as_py()
        size[n:][end] = 0
        cuts = np.r_[0, np.cumsum(size[n:])[end]]
        begins, sizes = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
        begins[whole], sizes[whole] = begin[:n], size[:n]
        begins[~whole], sizes[~whole] = len(ids) + cuts[:-1], np.diff(cuts)
        return np.concatenate([ids, ids[spans(begin[n:], size[n:])]]), begins, sizes

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of whole texts, as ``encode`` gives them; each different run of characters is looked at once."""
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(sizes, BYTES + (sizes[begin - 1] if begin else 0))))
            some = texts[begin:end]
            special = np.zeros(len(some), bool)
            for token in self.special:
                special |= pc.match_substring(some, token).to_numpy(zero_copy_only=False)
            split = pc.ascii_split_whitespace(some)
            runs = split.flatten().dictionary_encode()
            ids, begins, counts = self.encode_runs(runs.dictionary)
            run = runs.indices.to_numpy()
            size = counts[run]
            ids = ids[spans(begins[run], size)]
            cuts = np.r_[0, np.cumsum(size)][split.offsets.to_numpy() - split.offsets[0].as_py()]
            for i, (a, b) in enumerate(pairwise(cuts.tolist())):
                yield np.frombuffer(self.encode(some[i].as_py()), np.uint32) if special[i] else ids[a:b]
            begin = end


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each beginning on, as many as its size says."""
    n = int(size.sum())
    kind = np.int32 if n + begin.max(initial=0) < 1 << 31 else np.int64
    out = np.arange(n, dtype=kind)
    out += np.repeat((begin - np.cumsum(size) + size).astype(kind), size)
    return out


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """A worker's encoder for a vocabulary; its table of words outlives a task."""
    return WordEncoder(spec)


def forget_words() -> None:
    """Free the words that a worker remembers, for steps that encode nothing more."""
    encoder.cache_clear()
    gc.collect()


def read_spec(path: str) -> str:
    """The text of a vocabulary file; the driver reads it once and ships it with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_with(path: str) -> Callable[[str | Column], Column]:
    """A column function: the ids (array of int) of a text column."""
    spec = read_spec(path)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoder(spec)
        for texts in batches:
            ids = [enc.encode(t) if t else b"" for t in texts.to_pylist()]
            offsets = np.zeros(len(ids) + 1, np.int32)
            np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode


def decode_with(path: str) -> Callable[[str | Column], Column]:
    """A column function: the text of a column of ids.

    The vocabulary's strings are put together in order, with the blank that
    separates the tokens of a vocabulary without a decoder.  Null gives an
    empty text; ids outside the vocabulary are left out.  Spark does this
    itself, with the vocabulary as a constant.
    """
    doc = json.loads(read_spec(path))
    strings = {i: s for s, i in doc["model"]["vocab"].items()} | {t["id"]: t["content"] for t in doc["added_tokens"]}
    table = F.split(F.lit("\0".join(strings.get(i, "") for i in range(max(strings) + 1))), "\0")

    def decode(ids: str | Column) -> Column:
        pieces = F.transform(ids, lambda i: F.nullif(F.get(table, i), F.lit("")))
        return F.coalesce(F.array_join(pieces, " "), F.lit(""))

    return decode
