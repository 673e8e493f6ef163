"""Language, quality and toxicity on held-out rows; vectors and archives against brute force."""

import base64
import hashlib
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from pyspark.sql import functions as F
from stepwise.llm import language, quality, toxicity, vectors, warc
from tests.llm.data import ODD, sentence, table, texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_languages_of_texts_that_were_not_learned(spark, vocabulary):
    words = {"en": "the with house water think bring".split(), "fr": "le avec maison eau penser porter".split(), "de": "der mit haus wasser denken bringen".split()}
    r = random.Random(5)
    rows = [(i, " ".join(r.choices(words[lang], k=12)), lang) for i, lang in enumerate([*words] * 40)]
    rows += [(1000, "a b", None), (1001, None, "en")]
    known = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.fit(known.where("id % 4 > 0"), "text", "lang", "id", vocabulary)
    found = known.where("id % 4 = 0 AND id < 1000").select("lang", language.identify_with(model)("text").alias("f")).collect()
    assert all(x.lang == x.f.lang and 0.5 < x.f.score <= 1 for x in found)
    odd = table(spark, ODD).orderBy("id").select("text", language.identify_with(model)("text").alias("f")).collect()
    assert [x.f.lang == "und" for x in odd] == [not re.search(r"[^\W\d_]", x.text or "") for x in odd]
    nothing = language.fit(known.where("false"), "text", "lang", "id", vocabulary)
    assert known.select(language.identify_with(nothing)("text")["lang"].alias("l")).distinct().collect() == [("und",)]


def test_a_language_with_few_texts_is_learned_beside_one_with_many_words(spark, vocabulary):
    """Made-up words, each used once."""
    word = "translate(CAST(id AS string), '0123456789', '{}')"
    many = spark.range(100_000, 200_000).selectExpr("id % 400 AS n", word.format("abcdefghij") + " AS word", "'aa' AS lang")
    few = spark.range(100_000, 100_060).selectExpr("1000 + id % 3 AS n", word.format("qrstuvwxyz") + " AS word", "'zz' AS lang")
    rows = many.union(few).groupBy("n", "lang").agg(F.concat_ws(" ", F.collect_list("word")).alias("text"))
    model = language.fit(rows, "text", "lang", "n", vocabulary)
    assert model.languages == ["aa", "zz"]
    found = rows.where("n >= 1000").select(language.identify_with(model)("text")["lang"].alias("l")).collect()
    assert found == [("zz",)] * 3


def test_documents_stay_when_no_language_is_given(spark):
    rows = [(1, "a river of stone"), (2, None), (3, " 42 % "), (4, "\u65e5\u672c\u8a9e"), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


@pytest.mark.parametrize("word", [b"aba", b"ab" * 16, b"abbaab" * 90, b"b" * 5000 + b"ab" * 7])
def test_a_word_sums_over_all_its_cuts(word):
    chances = {b"a": (0.4, 0.1), b"b": (0.3, 0.2), b"ab": (0.2, 0.3), b"ba": (0.05, 0.3), b"ab" * 7: (0.05, 0.1)}
    hashes = np.array([language.prefix_hashes(np.frombuffer(p, np.uint8)[None])[0, -1] for p in chances])
    order = np.argsort(hashes)
    model = language.LanguageModel(["x", "y"], hashes[order], np.array(list(chances.values()))[order], [1, 2, 14])
    part = [(Fraction(1), Fraction(1))]
    for end in range(1, len(word) + 1):
        cuts = [(part[end - len(p)], c) for p, c in chances.items() if len(p) <= end and word[end - len(p) : end] == p]
        part.append(tuple(sum(before[k] * Fraction(str(c[k])) for before, c in cuts) for k in (0, 1)))
    expected = [math.log(p.numerator) - math.log(p.denominator) for p in part[-1]]
    found = model.log_chances(np.frombuffer(b"b" + word, np.uint8), np.array([0, 1]), np.array([1, 1 + len(word)]))
    assert np.allclose(found, [[math.log(0.3), math.log(0.2)], expected], rtol=1e-12)


def test_more_languages_than_one_can_count(spark, vocabulary):
    rows = [(i, f"{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" * 3, f"l{i:03}") for i in range(300)]
    texts = spark.createDataFrame(rows, "n long, text string, lang string")
    model = language.fit(texts, "text", "lang", "n", vocabulary)
    found = texts.select("lang", language.identify_with(model)("text")["lang"].alias("found")).collect()
    assert len(model.languages) == 300 and sum(r.lang == r.found for r in found) > 290


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    extra = "quality string, found string, cut int, doc string, label double, kept string"
    columns = f"doc_id long, text string, lang string, source string, n_chars long, {extra}"
    rows = [(i, sentence(i, 80), "xx", "web", 400, "q", "f", 7, "d", 0.5, "k") for i in range(40)]
    rows += [(40, None, None, None, None, *["z", "z", 1, "z", 1.0, "z"]), (41, rows[3][1], None, "web", 1, *rows[0][5:]), (42, "", "xx", "web", 0, *rows[0][5:])]
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        kept[name] = {r.doc_id: r for r in out.collect()}
        assert all((r.found, r.cut, r.doc) == ("f", 7, "d") for r in kept[name].values() if r.doc_id != 40), name
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    assert set(kept["language"]) == {*range(40), 41} and kept["language"][41].lang == "xx"
    assert set(kept["near_duplicates"]) == {*range(41), 42}
    assert set(kept["repeated_passages"]) == {*range(41), 42}
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == set(range(43))


def labelled(spark, marks: list[str], every: int, n: int = 240):
    """Texts of which every third has a mark at every so many words, and their labels."""
    rows = []
    for i in range(n):
        words = sentence(i, 60).split(" ")
        if i % 3 == 0:
            for k in range(0, 60, every):
                words[k] = random.Random(i + k).choice(marks)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "id long, text string, label int")


def test_quality_of_texts_that_were_not_learned(spark):
    rows = labelled(spark, ["###", "%%%", "***"], 4)
    labels = rows.select("id", (1 - F.col("label")).alias("good")).where("id % 4 > 0").unionByName(spark.createDataFrame([(1, None), (7777, 1)], "id long, good int"))
    model = quality.fit(rows.select("id", "text"), "text", labels, "good", "id")
    found = rows.where("id % 4 = 0").select("label", quality.assess_with(model)("text")["chance"].alias("p")).collect()
    assert np.mean([(x.p >= quality.THRESHOLD) == (x.label == 0) for x in found]) > 0.95
    with_one_label = quality.fit(rows.select("id", "text"), "text", labels.where("good = 1"), "good", "id")
    assert rows.select(quality.assess_with(with_one_label)("text")["chance"].alias("p")).agg(F.min("p")).first()[0] > 0.5


def test_quality_counts(spark):
    flat = quality.QualityModel(np.zeros((quality.KINDS, 1 << quality.BUCKET_BITS)), 0.0)
    values = [*texts(), "a b c a b c d", "same line\n\n \nsame line\nsame line \n#<$>"]
    for r in table(spark, values).select("text", quality.assess_with(flat)("text").alias("q")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {x: runs.count(x) for x in set(runs)} if len(runs) < 1000 else {x: 2 for x in runs}
        covered = {i + k for i, x in enumerate(runs) if counts[x] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(r.q)[:5] == expected


def test_toxicity_of_texts_that_were_not_learned(spark):
    rows = labelled(spark, ["blorpish", "grumfel", "snarkbit"], 12)
    examples = toxicity.fit(rows.select("id", "text"), "text", rows.select("id", "label").where("id % 4 > 0"), "label", "id")
    found = rows.where("id % 4 = 0").select("label", toxicity.score_with(examples)("text").alias("s")).collect()
    assert all((x.s.score >= 0.5) == (x.label == 1) for x in found)
    assert all(x.s.evidence for x in found if x.label)
    odd = table(spark, ODD).select(toxicity.score_with(examples)("text")["score"].alias("s")).collect()
    assert all(0 <= x.s < 0.5 for x in odd)
    nothing = toxicity.fit(rows.select("id", "text"), "text", rows.select("id", "label").where("false"), "label", "id")
    assert rows.select(toxicity.score_with(nothing)("text")["score"].alias("s")).where("s IS NULL OR s > 0.5").count() == 0


def test_a_rare_toxic_word_finds_its_few_examples(spark):
    """Made-up words; "zorblat" stands in six labelled texts only."""
    rows = labelled(spark, ["blorpish", "grumfel", "snarkbit"], 12)
    rare = [(1000 + i, " zorblat ".join(sentence(5000 + 9 * i + k, 12) for k in range(5)), 1) for i in range(8)]
    rows = rows.union(spark.createDataFrame(rare, rows.schema))
    examples = toxicity.fit(rows.select("id", "text"), "text", rows.select("id", "label").where("id < 1006"), "label", "id")
    found = rows.where("id >= 1006").select(toxicity.score_with(examples)("text").alias("s")).collect()
    assert len(found) == 2 and all(x.s.score >= 0.5 and min(x.s.evidence) >= 1000 for x in found)


def test_the_index_finds_the_same_neighbours_as_all_cosines():
    r = np.random.default_rng(3)
    dense = (r.random((300, 40)) < 0.15) * r.integers(1, 4, (300, 40))
    rows, which = np.nonzero(dense)
    rarity = r.random(40) + 0.5
    index = toxicity.Examples.indexed(np.arange(40), rarity, np.ones(40), np.arange(300), np.zeros(300), np.ones(300), rows, which, dense[rows, which])
    full = np.zeros((300, 40))
    full[rows, which] = toxicity.weights(rows, which, dense[rows, which], rarity, 300)
    for i in range(0, 300, 7):
        mine = np.flatnonzero(full[i])
        if len(mine):
            _, cosine = index.nearest(mine, full[i][mine])
            expected = np.sort(full @ full[i])[::-1][: toxicity.NEIGHBOURS]
            assert np.allclose(cosine, expected[expected > 0][: len(cosine)]) and len(cosine) == min(toxicity.NEIGHBOURS, (expected > 0).sum())


@pytest.mark.parametrize("block", [1024, 7])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    r = np.random.default_rng(1)
    base = r.normal(size=(60, 48))
    near = [base[i % 5] + r.normal(size=48) * 0.03 * (i % 9) for i in range(60)]
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, base[0], base[0] * 3])]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48, [1.0] * 3, [float("inf"), *[1.0] * 47]]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "id long, v array<double>").withColumn("label", F.lit("x"))
    found = {x.id: tuple(x)[1:] for x in vectors.near_vectors(df, "id", "v", 0.95).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    label = np.arange(len(x))
    for _ in label:
        label = np.array([label[row].min() for row in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(x))}
    assert found == expected | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert vectors.near_vectors(df.where("false"), "id", "v", 0.95).count() == 0


@pytest.mark.parametrize("range_bytes", [warc.RANGE_BYTES, 700])
def test_archives_give_all_pages_back(spark, range_bytes):
    html = [*texts(), "<p>same</p>", "<p>same</p>", "\x1f\u008b\x08 not a record"]
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://example.com/{i} x", h) for i, h in enumerate(html)], "id long, url string, html string")
    files = warc.write_archives(pages.repartition(3), "id", "url", "html")
    found = {x.page: x for x in warc.read_archives(files, range_bytes=range_bytes).withColumn("page", warc.page_of("record_id")).withColumn("of", warc.page_of("refers_to")).collect()}
    first = {}
    assert len(found) == len(html) == warc.read_archives(files, range_bytes=range_bytes).count()
    for i, h in enumerate(html):
        payload = (h or "").encode()
        k = first.setdefault(payload, i)
        assert (found[i].record_type, found[i].of) == (("response", None) if k == i else ("revisit", k))
        assert found[i].payload_bytes == len(payload) and (k != i or bytes(found[i].payload) == payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert warc.read_archives(warc.write_archives(pages.where("false"), "id", "url", "html")).count() == 0


def test_vectors_of_two_lengths_link_with_their_own_kind(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0] * 8), (4, [1.0] * 8), (5, [1.0] * 8), (6, [-1.0] * 8), (7, [1.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v", 0.95).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 2, 3, True), (4, 2, 3, False), (5, 2, 3, False), (6, 0, 6, True), (7, 0, 7, True)]
