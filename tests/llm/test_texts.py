"""Encoding, packing, repeats, near-duplicates and sharding against brute force."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from stepwise.llm import bpe, minhash, packing, repeats, sharding
from tests.llm.data import table, texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(vocabulary, values):
    library = Tokenizer.from_file(vocabulary)
    return {i * 3: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(values)}


def test_encoding_and_decoding_equal_the_library(spark, vocabulary):
    rows = table(spark).select("id", bpe.encode_with(vocabulary)("text").alias("ids"))
    rows = rows.select("id", "ids", bpe.decode_with(vocabulary)("ids").alias("back")).collect()
    library, expected = Tokenizer.from_file(vocabulary), ids_of(vocabulary, texts())
    assert {r.id: r.ids for r in rows} == expected
    assert {r.id: r.back for r in rows} == {i: library.decode(x, skip_special_tokens=False) for i, x in expected.items()}


@pytest.mark.parametrize("size", [1 << 25, 100])
def test_many_texts_encoded_at_once_equal_the_library(vocabulary, monkeypatch, size):
    """Made-up words of up to 70 bytes, most of them new, between odd texts."""
    monkeypatch.setattr(bpe, "BYTES", size)
    r = random.Random(5)
    new = [" ".join("".join(r.choices("aeinrst'4-ßÉΣ", k=r.randint(1, 40))) for _ in range(30)) for _ in range(40)]
    values = [*texts(), *new, "e\u0301 \u0301e \x1c\u3000a\u00a0b"]
    encoder = bpe.WordEncoder(bpe.read_spec(vocabulary))
    monkeypatch.setattr(encoder, "encode_word", None)  # no word may be encoded by itself
    found = [x.tolist() for x in encoder.encode_all(pa.array([v for v in values if "<|" not in (v or "")]))]
    assert found == [x for x, v in zip(ids_of(vocabulary, values).values(), values, strict=True) if "<|" not in (v or "")]


def test_null_ids_decode_to_an_empty_text(spark, vocabulary):
    rows = spark.createDataFrame([(1, None), (2, [1, None, -5, 10**6])], "id int, ids array<int>")
    assert [r[0] for r in rows.orderBy("id").select(bpe.decode_with(vocabulary)("ids")).collect()] == ["", '"']


@pytest.mark.parametrize("window", [64, 4096])
def test_every_token_is_packed_once_and_windows_are_full(spark, vocabulary, window):
    rows = packing.pack(table(spark), "id", "text", vocabulary, end=2, window=window, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) and len(r.ids) == r.length > 0
    expected = {i: [*x, 2] for i, x in ids_of(vocabulary, texts()).items()}
    assert {i: sum((r.ids for r in sorted(p, key=lambda r: r.start)), []) for i, p in pieces.items()} == expected
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        assert [r.offset for r in s] == [sum(r.length for r in s[:k]) for k in range(len(s))]
        size = sum(r.length for r in s)
        assert size <= window and size & (size - 1) == 0


def test_a_window_is_filled_with_the_most_similar_documents():
    import numpy as np

    docs = [packing.Document(i, np.array(x, np.uint32)) for i, x in enumerate([[1, 2, 3], [7, 8, 9], [2, 3, 4], [9, 5, 6], [5, 6, 8]])]
    assert list(packing.Index(docs, 10).neighbours(docs[0], 5))[:2] == [0, 2]


def test_documents_taken_out_of_an_index_leave_the_order_of_the_others():
    import numpy as np

    r = np.random.default_rng(3)
    docs = [packing.Document(i, r.integers(0, 300, r.integers(5, 60)).astype(np.uint32)) for i in range(90)]
    index, kept = packing.Index(docs, 300), np.arange(90) % 3 > 0
    before = [i for i in index.neighbours(docs[1], 90) if kept[i]]
    index.keep(kept)
    assert [np.flatnonzero(kept)[i] for i in index.neighbours(docs[1], 60)] == before


def test_repeats_equal_a_search_through_all_windows(spark):
    found = {r.id: (r.removed, r.kept) for r in repeats.repeated_passages(table(spark), "id", "text", 20).collect()}
    seen, expected = set(), {}
    for i, t in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        if gone:
            expected[i * 3] = len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    assert found == expected


@pytest.mark.parametrize("size", [4, 5])
@pytest.mark.parametrize("block", [512, 5])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    found = {r.id: tuple(r)[1:] for r in minhash.near_texts(table(spark), "id", "text", size, 80).collect()}
    sets = {}
    for i, t in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i * 3] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    assert found == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert 1 < sum(label[i] != i for i in label)


@pytest.mark.parametrize("read", [sharding.READ, 2])
def test_shards_have_the_smallest_capacity_that_keeps_groups_whole(spark, monkeypatch, read):
    rows = table(spark).select("id", "text", F.octet_length("text").alias("size"), F.lit("old").alias("shard"))
    groups = rows.groupBy(F.xxhash64("text").alias("group")).agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("size"))
    sizes = [r.size for r in groups.orderBy("group").collect()]

    def needed(capacity):
        shards, room = 1, capacity
        for s in sizes:
            if s > room:
                shards, room = shards + 1, capacity
            room -= s
        return shards

    least = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= 5)
    last = sharding.shard_cuts(groups, 5, read)
    filled = Counter()
    for r in groups.collect():
        filled[sum(r.group > c for c in last)] += r.size
    assert max(filled.values()) == least and len(last) == 4

    placed = sharding.assign_shards(rows, F.xxhash64("text"), F.col("size"), "id", 5).collect()
    assert sorted(r.id for r in placed) == sorted(r.id for r in rows.collect())
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in placed:
        by_text[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_group_larger_than_an_even_share_leaves_the_rest_even(spark):
    groups = spark.createDataFrame([(g * 10**17, 900 if g == 3 else 10) for g in range(-40, 40)], "group long, size long")
    last, filled = sharding.shard_cuts(groups, 4), Counter()
    for r in groups.collect():
        filled[sum(r.group > c for c in last)] += r.size
    assert len(filled) >= 3 and max(filled.values()) <= 1300


def test_empty_tables_give_empty_results(spark, vocabulary):
    empty = table(spark, [])
    assert packing.pack(empty, "id", "text", vocabulary, end=2).count() == 0
    assert repeats.repeated_passages(empty, "id", "text").count() == 0
    assert minhash.near_texts(empty, "id", "text").count() == 0
    assert sharding.assign_shards(empty, F.xxhash64("text"), F.lit(1), "id", 4).count() == 0


def test_similar_documents_share_windows_wherever_they_are_stored(spark, vocabulary):
    """Made-up texts on 40 subjects, dealt out so that no two neighbours in the table share one."""
    subjects = [[f"{a}{b}" for b in "lake moon fish iron corn wolf".split()] for a in "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zy bra cle dri flo gru sha ste tri pla kno".split()]
    rows = [(i, " ".join(random.Random(i).choices(subjects[i % len(subjects)], k=40))) for i in range(6000)]
    docs = spark.createDataFrame(rows, "id long, text string").repartitionByRange(8, "id")
    windows = defaultdict(list)
    for r in packing.pack(docs, "id", "text", vocabulary, end=2, window=8192).collect():
        windows[r.sequence_id].append(r.id % len(subjects))
    same = sum(max(map(w.count, set(w))) for w in windows.values())
    assert same > 0.8 * sum(map(len, windows.values()))


def test_remembered_words_stay_right_when_the_table_is_full():
    asked = []
    table = bpe.Remembered(lambda run: asked.append(run) or run.encode(), 2)
    for run in ["a", "b", "a", "c", "a", "d", "e", "a", "x" * 99, "x" * 99]:
        assert table[run] == run.encode()
    assert asked == ["a", "b", "c", "d", "e", "x" * 99, "x" * 99] and len(table) <= 2
