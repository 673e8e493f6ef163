"""History and identity jobs against brute-force Python versions."""

import os
import unicodedata
from collections import defaultdict

import pytest

from stepwise.jobs import history, identity
from stepwise.sources.readers import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def people_rows(spark, base):
    return read_table(spark, base, "people").collect()


@pytest.fixture(scope="module")
def upload_times(spark, base):
    return {r.upload_id: r.uploaded_at for r in read_table(spark, base, "uploads").collect()}


def clean(s):
    if s is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", s).split()).casefold()
    return out or None


def full(r):
    f, l = clean(r.first_name), clean(r.last_name)
    if f is None and l is None:
        return None
    return " ".join(x for x in (f, l) if x is not None)


def usable(e):
    if e is None or e.count("@") != 1:
        return False
    a, b = e.split("@")
    return bool(a) and bool(b) and not any(c.isspace() for c in e) and e.lower() != "noreply@corp.invalid"


def test_upsert_master_equals_sequential_merge(spark, base, people_rows, upload_times, tmp_path):
    import datetime as dt

    far = dt.datetime.min
    reps = {}
    for r in people_rows:
        if r.id is None:
            continue
        k = (r.upload_id, r.id)
        if k not in reps or r.row_no > reps[k].row_no:
            reps[k] = r
    order = sorted({u for u, _ in reps}, key=lambda u: (upload_times.get(u) or far, u))
    by_upload = defaultdict(list)
    for (u, _), r in reps.items():
        by_upload[u].append(r)
    master = {}
    for u in order:
        for r in by_upload[u]:
            cur = master.get(r.id)
            if cur is None or (r.updated_at is not None and (cur[5] is None or cur[5] < r.updated_at)):
                master[r.id] = (r.first_name, r.last_name, r.age, r.email, r.city, r.updated_at, u)
    people = read_table(spark, base, "people")
    uploads = read_table(spark, base, "uploads")
    root = str(tmp_path / "master")
    history.upsert_master(spark, root, people, uploads)
    got = history.upsert_master(spark, root, people, uploads)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == master


def test_identity_clusters_equal_union_find(spark, base, people_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = defaultdict(set)
    for r in people_rows:
        if r.id is None:
            continue
        parent.setdefault(r.id, r.id)
        if usable(r.email):
            owners[("e", r.email.strip().lower())].add(r.id)
        n = full(r)
        if n is not None and r.age is not None and 0 <= r.age <= 130 and r.city is not None:
            owners[("n", n, r.age, r.city)].add(r.id)
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    roots = {i: find(i) for i in parent}
    sizes = defaultdict(int)
    for root in roots.values():
        sizes[root] += 1
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(spark, read_table(spark, base, "people")).collect()}
    assert got == {i: (root, sizes[root]) for i, root in roots.items()}


def test_a_long_chain_is_joined_in_few_rounds(spark):
    chain = spark.range(0, 400).selectExpr("id", "explode(array(id, id + 1)) AS key").checkpoint()
    alone = spark.range(1000, 1002)
    spark.sparkContext.setJobGroup("chain", "components of a long chain")
    try:
        labels = identity.connected_components(spark, spark.range(0, 400).union(alone), chain)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.id: r.label for r in labels.collect()} == {i: 0 for i in range(400)} | {1000: 1000, 1001: 1001}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 400


def lev1(a, b):
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    if len(a) > len(b):
        a, b = b, a
    for i in range(len(b)):
        if b[:i] + b[i + 1 :] == a:
            return 1
    return None


def test_near_duplicates_equal_brute_force(spark, base, people_rows):
    groups = defaultdict(set)
    for r in people_rows:
        n = full(r)
        if r.id is None or n is None or r.city is None or r.age is None or not 0 <= r.age <= 130:
            continue
        groups[(r.city, r.age)].add((r.id, n))
    want = {}
    for vals in groups.values():
        vals = sorted(vals)
        for i, (ia, na) in enumerate(vals):
            for ib, nb in vals[i + 1 :]:
                if ia == ib:
                    continue
                d = lev1(na, nb)
                if d is not None:
                    key = (min(ia, ib), max(ia, ib))
                    want[key] = min(d, want.get(key, 9))
    got = {(r.id_a, r.id_b): r.distance for r in identity.near_duplicates(read_table(spark, base, "people")).collect()}
    assert got == want
