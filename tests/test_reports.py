"""CSV changes and the sample request, sliding distinct counts and pages. All records are made up for the tests."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stepwise.jobs import activity, changes, csv_uploads
from stepwise.operators.paging import in_order, write_pages

START = datetime(2024, 1, 1)
FILE = "upload_id long, content string"
UPLOAD = "upload_id long, path string, uploaded_at timestamp_ntz"


def test_record_changes_count_copies(spark):
    files = [
        (1, "a,b\n1,x\n1,x\n2,\n3"),
        (2, "﻿b,a\nx,1\n,2\nX,1\n"),  # other column order; one copy fewer; a missing field is now empty
        (3, "a,b\n"),
        (4, "a,b\n5,6,7\n5,6,7"),
        (9, "a\n1"),
    ]
    uploads = [(n, "p", START + timedelta(days=n)) for n in (1, 2, 3, 4)] + [(9, "q", START), (10, "q", START)]
    found = changes.record_changes(spark.createDataFrame(files, FILE), spark.createDataFrame(uploads, UPLOAD)).collect()
    got = sorted(((r.old_upload_id, r.new_upload_id, sorted(r.record.items(), key=str), r.surplus, r.n_old, r.n_new) for r in found), key=str)
    assert got == sorted(
        [
            (1, 2, [("a", "1"), ("b", "x")], None, 2, 1),
            (1, 2, [("a", "3"), ("b", None)], None, 1, 0),
            (1, 2, [("a", "1"), ("b", "X")], None, 0, 1),
            (2, 3, [("a", "1"), ("b", "x")], None, 1, 0),
            (2, 3, [("a", "2"), ("b", "")], None, 1, 0),
            (2, 3, [("a", "1"), ("b", "X")], None, 1, 0),
            (3, 4, [("a", "5"), ("b", "6")], ["7"], 0, 2),
        ],
        key=str,
    )


def test_sample_request_spreads_its_files_over_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_uploads, "FILES_PER_TASK", 2, raising=False)
    # Made-up people, one in each file.
    files = [(i, f"first_name,last_name,age\nAda,Test{i},{30 + i}\n") for i in range(12)]
    found = csv_uploads.sample_request(spark.createDataFrame(files, FILE), str(tmp_path)).collect()
    assert sorted((r.upload_id, r.name, r.age) for r in found) == [(i, f"Ada Test{i}", 30.0 + i) for i in range(12)]
    parts = [p.name for p in tmp_path.glob("csv/upload_id=*/part-*")]
    assert len(parts) == 12 and len({p.split("-")[1] for p in parts}) > 1


def test_sample_request_fails_file_by_file(spark, tmp_path):
    files = [
        (1, '﻿First_Name,last_name,AGE,x\nAda,"Lo, ve",36,1\nAda,"Lo, ve",36,1\nYoung,One,18,1\n,Solo,40.5,1\nNo,Age,,1\n'),
        (2, "first_name,last_name,age\nA,B,n/a\nC,D,50\n"),
        (3, " first_name,last_name,age\nA,B,50\n"),
        (4, "first_name,last_name,age\nA,B,7\n"),
        (5, ""),
        (6, "first_name,last_name,age,age\nA,B,50,50\n"),
        (7, "first_name,last_name,age\nA,B,\n"),
    ]
    out = str(tmp_path / "out")
    found = csv_uploads.sample_request(spark.createDataFrame(files, FILE), out).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, "Ada Lo, ve", "ADA LO, VE", 36.0)] * 2 + [(1, None, None, 40.5)]))
    failed = {r.upload_id: r.reason for r in spark.read.parquet(f"{out}/failed").collect()}
    assert failed == {
        2: "age is not a number everywhere",
        3: "no column first_name",
        5: "no column first_name",
        6: "several columns age",
    }
    written = {p.parent.name: p.read_text() for p in (tmp_path / "out" / "csv").glob("*/part*")}
    assert set(written) == {"upload_id=1", "upload_id=4", "upload_id=7"}
    assert written["upload_id=4"] == "name,name_upper,age\n"
    assert written["upload_id=1"].splitlines() == ["name,name_upper,age", *['"Ada Lo, ve","ADA LO, VE",36.0'] * 2, ",,40.5"]


def test_users_of_the_last_day_within_their_error(spark):
    rng = random.Random(8)
    events = [(rng.randrange(6000), START + timedelta(minutes=rng.randrange(60 * 60))) for _ in range(20_000)]
    events += [(None, START), (1, None), (1, START + timedelta(days=9)), (1, START + timedelta(days=9))]
    exact = defaultdict(set)
    for user, ts in events:
        if user is not None and ts:
            for later in range(1, 25):
                exact[ts.replace(minute=0) + timedelta(hours=later)].add(user)
    rows = spark.createDataFrame(events, "user_id long, ts timestamp_ntz")
    found = {r.hour: r.n_users for r in activity.users_before(activity.hourly_sketches(rows)).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[h] - len(users)) <= max(2, 0.08 * len(users)) for h, users in exact.items())
    assert found[START + timedelta(days=9, hours=24)] == 1


def test_positions_have_no_gaps_and_ties_stay_together(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["b", "a", "B", "é", None, "ab"]), i) for i in range(3000)] + [("a", 5)] * 4
    table = spark.createDataFrame(rows, "name string, i long").repartition(7)
    found = in_order(table, [F.col("name").asc_nulls_last(), "i"]).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, len(rows) + 1))
    assert [(r.name, r.i) for r in found] == sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode(), r[1]))
    assert in_order(table.limit(0), ["i"]).collect() == []


def test_one_page_is_found_by_a_pushed_filter(spark, tmp_path):
    paged = write_pages(spark.range(10_000).withColumnRenamed("id", "i"), [F.desc("i")], 100, str(tmp_path / "pages"))
    page = paged.where("page = 42")
    assert sorted(r.i for r in page.collect()) == list(range(5800, 5900))
    assert paged.where("page > 100").count() == 0 and "page" in page._jdf.queryExecution().toString().split("PushedFilters")[1]
