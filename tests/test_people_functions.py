"""Name cleaning, email and attribute rules, and the approximate people jobs."""

import math
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepwise.functions.people import clean_text, email_domain, email_usable, parsed_attrs
from stepwise.jobs import people as pj
from stepwise.sources.readers import read_table


@pytest.fixture(scope="module")
def people(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "people")


def test_clean_text_laws(spark):
    # Made-up names: decomposed accents, case, tabs and repeated spaces.
    rows = [("  José \t Ü",), ("josé ü",), ("STRASSE",), ("straße",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(clean_text("s").alias("c"))
    got = [r.c for r in df.collect()]
    assert got == ["josé ü", "josé ü", "strasse", "strasse", None, None]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aAéÉ \t́ßüÜ")), max_size=12))
def test_clean_text_ignores_form_and_spacing(spark, s):
    import unicodedata

    variants = [s, unicodedata.normalize("NFD", s), " \t" + s + "  ", s.swapcase() if s.isascii() else s]
    df = spark.createDataFrame([(v,) for v in variants], "s string")
    assert len({r.c for r in df.select(clean_text("s").alias("c")).collect()}) == 1


def test_email_rules(spark):
    # Made-up addresses.
    rows = [
        ("a@b.c", True, "b.c"),
        ("A@B.C ", False, "b.c"),
        ("noreply@CORP.invalid", False, "corp.invalid"),
        ("x@y@z", False, "z"),
        ("@y", False, "y"),
        ("y@", False, ""),
        ("plain", False, None),
        (None, False, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "e string")
    got = [tuple(r) for r in df.select(email_usable(F.col("e")), email_domain(F.col("e"))).collect()]
    assert got == [(u, d) for _, u, d in rows]


def test_attrs_parsing(spark):
    rows = [('{"source":"web","consent":true,"address":{"zip":"01","country":"NL"},"score":1.5}',), ('{"source":"x"',), (None,), ("[1]",)]
    df = spark.createDataFrame(rows, "attrs string")
    got = [tuple(r) for r in df.select(*parsed_attrs(F.col("attrs"))).collect()]
    assert got == [
        ("web", True, "01", "NL", 1.5, False),
        (None, None, None, None, None, True),
        (None, None, None, None, None, False),
        (None, None, None, None, None, False),
    ]


def test_approx_distinct_within_tolerance(people):
    exact = {r.upload_id: (r.n_ids, r.n_emails) for r in pj.distinct_counts(people).collect()}
    est = {r.upload_id: (r.n_ids_est, r.n_emails_est) for r in pj.approx_distinct_counts(people).collect()}
    assert set(est) == set(exact)
    for k in (0, 1):
        errs = [abs(est[u][k] - exact[u][k]) for u in exact]
        bounds = [exact[u][k] for u in exact]
        assert all(e <= 0.15 * b + 2 for e, b in zip(errs, bounds))
        assert sum(e <= 0.05 * b + 2 for e, b in zip(errs, bounds)) >= 0.95 * len(bounds)


def test_approx_quantiles_rank_bounds(people):
    ages = defaultdict(list)
    for r in people.select("city", "age").collect():
        if r.age is not None and 0 <= r.age <= 130:
            ages[r.city].append(r.age)
    for r in pj.approx_quantiles(people).collect():
        vals = sorted(ages[r.city])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_names_thresholds(spark, people):
    names = [r.c for r in people.select(clean_text("last_name").alias("c")).collect() if r.c is not None]
    counts, total = Counter(names), len(names)
    got = {r.last_clean: r.est_count for r in pj.frequent_names(people).collect()}
    assert all(n in got for n, c in counts.items() if c >= 0.01 * total)
    assert all(counts[n] >= 0.005 * total for n in got)
    assert all(abs(got[n] - counts[n]) <= 0.001 * total for n in got)


def test_sample_size_per_upload(people):
    sizes = Counter(r.upload_id for r in people.select("upload_id").collect())
    sample = pj.sample_records(people).collect()
    got = Counter(r.upload_id for r in sample)
    for u, n in [*sizes.items(), (None, sum(sizes.values()))]:
        drawn = got.get(u, 0) if u is not None else len(sample)
        assert abs(drawn - 0.01 * n) <= 6 * math.sqrt(0.01 * n) + 5
