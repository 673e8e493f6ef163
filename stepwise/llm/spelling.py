"""Groups of words that are spellings of one another.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  A word's form is the most frequent word near it, if that is
much more frequent; following forms leads to the word's root.

Near words agree in their first half or in their second, so words are grouped
by each half.  Inside a group they form a sorted list, which is scanned once
with the edit matrices of all its words, cut to the three cells of a row that
one edit can reach.  Consecutive words share a prefix, and with it the rows
computed for it; where a prefix is more than one edit from every word, all
that begin with it are skipped.  Large groups are dealt into blocks and every pair
of blocks is a task's work, so no task holds a whole group.

Only distinct words with their counts travel, never their occurrences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.groups import block_pairs, each_group
from stepwise.llm.tables import stored

#: Runs of Latin letters, the words of a text.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a block of a large group.
BLOCK = 5000
#: Sorts behind every letter.
LAST = "\U0010ffff"


def words_of(text: Column | str) -> Column:
    """All runs of letters of a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))


def shared_prefix(a: str, b: str) -> int:
    """How many code points two words have in common at the start."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def one_edit_apart(listed: list[str], asked: list[str]) -> Iterator[tuple[int, int]]:
    """(i, j) for every word i of a sorted list and every asked word j that is one edit from it.

    Each row of the edit matrix is kept for all asked words at once, as sets of
    bits: those that equal the prefix read so far, and those that are one edit
    from it after one code point less, as many, or one more of their own.
    """
    with_letter: defaultdict[tuple[int, str], int] = defaultdict(int)
    with_length: defaultdict[int, int] = defaultdict(int)
    for j, word in enumerate(asked):
        with_length[len(word)] |= 1 << j
        for d, letter in enumerate(word):
            with_letter[d, letter] |= 1 << j
    every = (1 << len(asked)) - 1
    rows = [(every, 0, 0, every)]
    i = 0
    while i < len(listed):
        word = listed[i]
        for d in range(len(rows) - 1, len(word)):
            equal, less, same, more = rows[d]
            before, here, after = (with_letter.get((k, word[d]), 0) for k in (d - 1, d, d + 1))
            row = (equal & here, equal | less & before, equal & ~here | same & here, equal & here | more & after)
            if not any(row):
                i = bisect_left(listed, word[: d + 1] + LAST, i + 1)
                break
            rows.append(row)
        else:
            _, less, same, more = rows[-1]
            n = len(word)
            found = less & with_length.get(n - 1, 0) | same & with_length.get(n, 0) | more & with_length.get(n + 1, 0)
            while found:
                yield i, (found & -found).bit_length() - 1
                found &= found - 1
            i += 1
        if i < len(listed):
            del rows[shared_prefix(word, listed[i]) + 1 :]


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two near words of a table of distinct words (word, n), in both directions."""
    length = F.length("word")

    def halves(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [
            F.concat(shorter.cast("string"), F.lit("<"), F.left("word", half)),
            F.concat(shorter.cast("string"), F.lit(">"), F.right("word", shorter - half)),
        ]

    keys = F.array(*halves(length), *halves(length - 1))
    posted = words.where(length > 0).select("word", "n", F.explode(keys).alias("half"))

    def compare(columns: dict[str, pa.Array], begin: int, end: int) -> list[np.ndarray]:
        listed, counts = (columns[c].slice(begin, end - begin).to_pylist() for c in ("word", "n"))
        key = columns["group"][begin].as_py()
        mark = "<" if "<" in key[:12] else ">"
        shorter = int(key[: key.index(mark)])
        half = shorter // 2
        n_of = dict(zip(listed, counts, strict=True))
        within = columns["first"][begin] == columns["second"][begin]
        if within:
            held = asked = sorted(listed)
        else:
            block, first = columns["block"].slice(begin, end - begin).to_pylist(), columns["first"][begin].as_py()
            asked = [w for w, b in zip(listed, block, strict=True) if b == first]
            held = sorted(w for w, b in zip(listed, block, strict=True) if b != first)
        left, right = [], []
        for i, j in one_edit_apart(held, asked):
            word, other = held[i], asked[j]
            # a pair counts in the groups of its shorter length, and among equal second halves only if the first ones differ
            if min(len(word), len(other)) == shorter and (mark == "<" or word[:half] != other[:half]):
                left += [word] if within else [word, other]
                right += [other] if within else [other, word]
        return [np.array(left, str), np.array(right, str), np.array([n_of[w] for w in right], np.int64)]

    return each_group(block_pairs(posted, "half", "word", BLOCK), compare, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of words and their counts (word, n).

    ``form`` is the most frequent near word, the first by code points of
    several, if it has at least ``times`` the count of the word itself;
    ``root`` is where forms lead, the word itself if it has none.  ``n_near``
    counts near words.  Null words and words without a count are left out, and
    counts of repeated rows are added.
    """
    vocabulary = stored(words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = near_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    much = -F.col("best.n") >= times * F.col("n")
    known = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(much, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(much, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    return known.join(roots(known), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the words that have a form.

    Every step doubles the way followed.  Counts grow along it, so it has an end.
    """
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways
