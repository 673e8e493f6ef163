"""Physical plans: pushdown, pruning, per-partition top-k, partial aggregation."""

import contextlib
import io
import os
import re

import pytest

from stepwise.jobs import people as pj
from stepwise.jobs import warehouse
from stepwise.sources.writers import write_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_filter_reaches_the_scan_through_maps(spark, base):
    text = plan(pj.full_name_adults(spark, base))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,21)]" in text


def test_select_prunes_the_scan(spark, base):
    text = plan(pj.read_people_columns(spark, base))
    assert "ReadSchema: struct<upload_id:bigint,row_no:bigint,first_name:string,age:bigint>" in text


def test_top_k_is_limited_before_the_shuffle(spark, base):
    text = plan(pj.oldest_three_per_upload(spark, base))
    assert text.count("WindowGroupLimit") >= 2


def test_aggregates_combine_before_the_shuffle(spark, base):
    text = plan(pj.people_per_upload(spark, base))
    assert "partial_count" in text and "partial_avg" in text


def test_default_sink_stays_parallel(spark, tmp_path):
    df = spark.range(0, 1000).repartition(4)
    write_table(df, "parquet", str(tmp_path / "out"))
    parts = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
    assert len(parts) == 4


def test_distinct_counts_keep_no_sketch_for_each_user(spark, base):
    text = plan(warehouse.users_per_event_type(spark, base))
    by_user = re.findall(r"Keys \[2\]: \[event_type#\d+, user_id#\d+L?\]\nFunctions( \[\d+\])?: (.*)", text)
    assert by_user and all("approx_count_distinct" not in functions for _, functions in by_user)
