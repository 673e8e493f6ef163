"""Streaming jobs fed file by file, stopped and restarted between files."""

import os

import pytest
from stepwise.sources.readers import read_table
from stepwise.streaming import ingest
from tests.compare import diff


@pytest.fixture(scope="module")
def log_parts(spark, data_root, tmp_path_factory):
    """The odd run log split into three arrival files, with repeats across files."""
    events = read_table(spark, os.path.join(data_root, "odd"), "run_events")
    ordered = events.orderBy("received_at").collect()
    third = len(ordered) // 3
    chunks = [ordered[:third], ordered[third : 2 * third] + ordered[:50], ordered[2 * third :]]
    folder = tmp_path_factory.mktemp("arrivals")
    paths = []
    for i, rows in enumerate(chunks):
        p = str(folder / f"part{i}")
        spark.createDataFrame(rows, events.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return events, paths


def feed(spark, paths, upto, inbox):
    """Copy the first ``upto`` arrival files into the folder the stream reads."""
    import glob
    import shutil

    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(f"{p}/part-*.parquet"):
            dst = os.path.join(inbox, f"events-{i}.parquet")
            if not os.path.exists(dst):
                shutil.copy(f, dst)


def test_ingest_keeps_each_record_once(spark, data_root, tmp_path):
    import glob
    import shutil

    people = read_table(spark, os.path.join(data_root, "odd"), "people")
    rows = people.collect()
    half = len(rows) // 2
    staged = tmp_path / "staged"
    spark.createDataFrame(rows[:half], people.schema).coalesce(1).write.parquet(str(staged / "a"))
    spark.createDataFrame(rows[half // 2 :], people.schema).coalesce(1).write.parquet(str(staged / "b"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "ingested")
    for name in ("a", "b"):
        for f in glob.glob(str(staged / name / "part-*.parquet")):
            shutil.copy(f, inbox / f"people-{name}.parquet")
        table = ingest.ingest_records(spark, str(inbox), people.schema, out)
    table = ingest.ingest_records(spark, str(inbox), people.schema, out)
    want = people.dropDuplicates(["upload_id", "row_no"])
    assert table.count() == want.count()
    assert table.exceptAll(want).count() == 0
