"""Values of queries and tables that no stored SQL states, and rows at the edges of their rules."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from stepwise.jobs import changes, csv_uploads, people, runs, warehouse
from stepwise.sources.csv_text import records_as_maps
from stepwise.sources.readers import read_table
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


def same(df, con, sql):
    got, expected = rows_of_spark(df), rows_of_duck(con, sql)
    assert got == expected, diff(got, expected)


def test_distinct_users(spark, sf001):
    counts = warehouse.users_per_event_type(spark, sf001)
    same(counts.select("event_type", "n_users"), duck(sf001), "SELECT event_type, count(DISTINCT user_id) FROM events GROUP BY 1")
    assert all(abs(r.n_users - r.n_users_est) <= 0.05 * r.n_users + 1 for r in counts.collect())


def test_line_ratios(spark, sf001):
    sql = """SELECT l_orderkey, l_linenumber, CASE WHEN l_tax <> 0 THEN l_discount / l_tax END, l_quantity >= 25, CAST(trunc(l_quantity) AS INT)
             FROM lineitem"""
    found = warehouse.line_ratios(spark, sf001)
    same(found.drop("unit_price"), duck(sf001), sql)
    exact = read_table(spark, sf001, "lineitem").select((F.col("l_extendedprice") / F.col("l_quantity")).alias("x")).where("x IS NOT NULL")
    prices = [r.unit_price for r in found.where("unit_price IS NOT NULL").orderBy("unit_price").collect()]
    assert all(abs(p - r.x) < 0.00501 for p, r in zip(prices, exact.orderBy("x").collect(), strict=True))


def test_embedding_heads(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{os.path.join(sf001, 'embeddings.parquet')}'")
    sql = "SELECT vec_id, embedding[1:4], len(embedding), embedding[1], 'l' || coalesce(CAST(label AS VARCHAR), 'none') FROM embeddings"
    same(warehouse.embedding_heads(spark, sf001), con, sql)


def test_records_of_the_wrong_length_are_kept_apart(spark, tmp_path):
    # Small uploads made up for the test; the second repeats a header name.
    files = spark.createDataFrame([(1, "name,age\nAda Lo,3\nshort\nBo Ek,4,x\n"), (2, "first_name,age,age\nCy,1,2\n")], "upload_id long, content string")
    good = csv_uploads.load_people_from_csv(spark, files, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert sorted((r.upload_id, r.first_name, r.age) for r in good.collect()) == [(1, "Ada", 3), (2, "Cy", 2)]
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted((r.record_no, r.fields) for r in bad) == [(2, ["short"]), (3, ["Bo Ek", "4", "x"])]


def test_a_lone_carriage_return_stays_in_its_field(spark):
    files = spark.createDataFrame([(1, 'a,b\r\n1\r2,"x"\r\n3,4\r')], "upload_id long, content string")
    assert [r.record for r in records_as_maps(files).orderBy("record_no").collect()] == [{"a": "1\r2", "b": "x"}, {"a": "3", "b": "4\r"}]


def test_requests_half_an_hour_apart_are_two_sessions(spark):
    at = dt.datetime(2024, 5, 1, 12)
    times = [at, at + dt.timedelta(minutes=30), at + dt.timedelta(minutes=60, microseconds=-1)]
    rows = spark.createDataFrame([("u", t) for t in times], "requested_by string, requested_at timestamp_ntz")
    found = sorted((r.session_start, r.session_end, r.n_runs) for r in runs.sessions(rows).collect())
    assert found == [(at, times[1], 1), (times[1], times[2] + dt.timedelta(minutes=30), 2)]


def test_white_space_of_every_kind_is_trimmed(spark):
    rows = spark.createDataFrame([(1, 1, 1, ["\t Red \n"], "Ann@Example.org\t")], "upload_id long, row_no long, id long, tags array<string>, email string")
    assert people.tag_rows(rows).first().tag == "red"
    from stepwise.functions.people import email_domain

    assert rows.select(email_domain(F.col("email"))).first()[0] == "example.org"


def test_drift_between_versions_of_a_file(spark):
    # Three versions of one upload, made up for the test.
    texts = ["id,Name,age\n1,a,3\n", "ID,age,city\n1,x,Oslo\n", "id,age,city\n2,y,Voss\n"]
    files = spark.createDataFrame(list(enumerate(texts)), "upload_id long, content string")
    uploads = spark.createDataFrame([(i, "f.csv", dt.datetime(2024, 1, 1 + i)) for i in range(4)], "upload_id long, path string, uploaded_at timestamp_ntz")
    found = sorted(tuple(r)[1:] for r in changes.schema_drift(files, uploads).collect())
    assert found == [(0, 1, "age", "retyped", "int", "string"), (0, 1, "city", "added", None, "string"), (0, 1, "name", "removed", "string", None)]


def test_erasing_logs_what_it_removed_and_is_done_once(spark, data_root, tmp_path):
    people_rows, uploads = (read_table(spark, os.path.join(data_root, "odd"), t) for t in ("people", "uploads"))
    left = changes.erase_withdrawn(people_rows, uploads, str(tmp_path / "a"), str(tmp_path / "log"))
    log = {r.id: r.n_removed for r in spark.read.parquet(str(tmp_path / "log")).collect()}
    assert log and sum(log.values()) == people_rows.count() - left.count()
    assert changes.erase_withdrawn(left, uploads, str(tmp_path / "b"), str(tmp_path / "log2")).count() == left.count()
