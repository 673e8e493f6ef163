"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random

import pytest

from stepwise.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def model(counts, times=5):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= times * n else None, len(others))
    rows = set()
    for word, (form, n_near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, counts[word], n_near, counts[form] if form else None))
    return rows


def test_one_edit_apart():
    rng = random.Random(3)
    def some(n):
        return list({"".join(rng.choices("abß", k=rng.randint(1, 6))) for _ in range(n)})

    for _ in range(300):
        listed, asked = sorted(some(30)), some(20)
        assert sorted(spelling.one_edit_apart(listed, asked)) == [(i, j) for i, a in enumerate(listed) for j, b in enumerate(asked) if near(a, b)]
    assert list(spelling.one_edit_apart([], ["a"])) == list(spelling.one_edit_apart(["a"], [])) == []


@pytest.mark.parametrize("block", [5000, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(4)
    counts = {"".join(rng.choices("aeé", k=rng.randint(1, 7))): int(10 ** rng.uniform(0, 5)) for _ in range(250)}
    counts |= {"x" * 300: 1, "x" * 301: 10, "x" * 302: 100}
    halves = [(w, n - n // 2, "a", "b") for w, n in counts.items()] + [(w, n // 2, "a", "b") for w, n in counts.items()]
    words = spark.createDataFrame([*halves, (None, 5, "a", "b"), ("lost", None, "a", "b")], "word string, n long, form string, root string")
    found = spelling.spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(counts) and {tuple(r) for r in rows} == model(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Über Ab-cÉd x1y",), (None,), ("12 !",)], "text string")
    assert [r.w for r in texts.select(spelling.words_of("text").alias("w")).collect()] == [["Über", "ab", "cÉd", "x", "y"], None, []]
