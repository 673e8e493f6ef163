"""The six steps and the pipeline runner on small tables built in the test."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stepwise.operators import filter_rows, join_tables, map_column, merge_tables, reduce_groups, select_columns
from stepwise.plans import PipelineError, apply_steps, bind_template, run_pipeline
from stepwise.sources.readers import CSV_READ_OPTIONS, format_from_path, path_extension, read_source
from stepwise.sources.writers import CSV_WRITE_OPTIONS, export_single_file, write_table


@pytest.fixture
def parcels(spark):
    return spark.createDataFrame(
        [(11, "Oslo", 2.5, 4), (12, "Bergen", 0.4, 1), (13, "Oslo", 9.0, None), (14, None, 1.5, 2)],
        "parcel int, town string, kilos double, items int",
    )


def test_a_column_made_by_one_step_filters_the_next(parcels):
    steps = [
        {"operation": "Map", "input": "parcels", "new_column": "each", "expression": "kilos / items", "output": "weighed"},
        {"operation": "Filter", "input": "weighed", "condition": "each < 0.7", "output": "light"},
    ]
    made = apply_steps(steps, {"parcels": parcels})
    assert sorted((r.parcel, r.each) for r in made["light"].collect()) == [(11, 0.625), (12, 0.4)]
    assert made["weighed"].count() == 4 and set(made) == {"parcels", "weighed", "light"}


def test_null_makes_a_condition_fail_and_an_expression_null(parcels):
    steps = [
        {"operation": "Filter", "input": "parcels", "condition": "items <= 2 OR town = 'Oslo'", "output": "some"},
        {"operation": "Map", "input": "some", "new_column": "tag", "expression": "town || '-' || items", "output": "tagged"},
    ]
    rows = apply_steps(steps, {"parcels": parcels})["tagged"].select("parcel", "tag").collect()
    assert sorted(map(tuple, rows)) == [(11, "Oslo-4"), (12, "Bergen-1"), (13, None), (14, None)]


def test_every_kind_of_step_in_one_chain(spark, parcels):
    rates = spark.createDataFrame([("Oslo", 3), ("Bergen", 5), ("Bodo", 8)], "town string, rate int")
    older = spark.createDataFrame([(40.0, "Voss", 1)], "due double, town string, parcels bigint")
    steps = [
        {"operation": "Select", "input": "parcels", "columns": ["town", "kilos"], "output": "slim"},
        {"operation": "Filter", "input": "slim", "condition": "town IS NOT NULL", "output": "sent"},
        {"operation": "Reduce", "input": "sent", "group_by": ["town"], "aggregation": {"weight": "sum(kilos)", "parcels": "count(*)"}, "output": "towns"},
        {"operation": "Join", "left": "towns", "right": "rates", "on": "town", "how": "left", "output": "rated"},
        {"operation": "Map", "input": "rated", "new_column": "due", "expression": "weight * rate", "output": "billed"},
        {"operation": "Select", "input": "billed", "columns": ["town", "parcels", "due"], "output": "bills"},
        {"operation": "Merge", "left": "bills", "right": "older", "output": "all_bills"},
    ]
    out = apply_steps(steps, {"parcels": parcels, "rates": rates, "older": older})["all_bills"]
    assert sorted(map(tuple, out.collect())) == [("Bergen", 1, 2.0), ("Oslo", 2, 34.5), ("Voss", 1, 40.0)]


def test_a_join_with_a_table_that_nobody_made_is_rejected(parcels):
    steps = [{"operation": "Join", "left": "parcels", "right": "ghost", "on": "town", "how": "left", "output": "x"}]
    with pytest.raises(PipelineError, match="step 1 .*undefined dataset 'ghost'"):
        apply_steps(steps, {"parcels": parcels})


@pytest.fixture
def sides(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("n", None)], "v string, k int")
    right = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z"), (None, "m")], "k int, w string")
    return left, right


@pytest.mark.parametrize(
    "how,n", [("inner", 2), ("cross", 2), ("left", 4), ("right", 4), ("full", 6), ("semi", 1), ("anti", 2)]
)
def test_join_types(sides, how, n):
    left, right = sides
    out = join_tables(left, right, "k", how)
    assert out.count() == n
    assert out.columns[0] == "k"


def test_merge_widens_and_rejects_other_names(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([(2.5,)], "A double")
    merged = merge_tables(a, b)
    assert dict(merged.dtypes)["a"] == "double"
    with pytest.raises(Exception):
        merge_tables(a, spark.createDataFrame([(1,)], "b int")).collect()


def test_global_reduce_on_empty_input(spark, sides):
    empty = sides[0].limit(0)
    row = reduce_groups(empty, [], {"n": "count(*)", "s": "sum(k)"}).collect()
    assert [tuple(r) for r in row] == [(0, None)]


def test_select_expands_nested_and_map_replaces_in_place(spark):
    df = spark.createDataFrame([Row(s=Row(a=1, b="x"), c=5)])
    assert select_columns(df, ["s.*"]).columns == ["a", "b"]
    out = map_column(df, "C", "c * 2")
    assert out.columns == ["s", "C"] and out.first()["C"] == 10
    assert filter_rows(df, "c IS NULL").count() == 0


def test_disabled_step_never_parses_its_expression(spark, parcels):
    steps = [{"operation": "Map", "input": "in", "new_column": "x", "expression": "no_such_fn((", "output": "o", "enabled": False}]
    assert apply_steps(steps, {"in": parcels})["o"].count() == 4


def test_names_are_checked_before_anything_runs(spark, parcels):
    bad = [
        {"operation": "Filter", "input": "in", "condition": "items > 0", "output": "a"},
        {"operation": "Map", "input": "later", "new_column": "x", "expression": "1", "output": "later"},
    ]
    with pytest.raises(PipelineError, match="step 2"):
        apply_steps(bad, {"in": parcels})
    with pytest.raises(PipelineError, match="unknown field"):
        apply_steps([{"operation": "Join", "left": "in", "right": "in", "on": "town", "how": "inner", "output": "j", "enabled": True}], {"in": parcels})
    with pytest.raises(PipelineError, match="unknown operation"):
        apply_steps([{"operation": "filter", "input": "in", "condition": "true", "output": "x"}], {"in": parcels})


def test_bad_sink_writes_nothing(spark, parcels, tmp_path):
    pipeline = {
        "transformations": [{"operation": "Filter", "input": "in", "condition": "items > 0", "output": "a"}],
        "sinks": [
            {"input": "a", "format": "parquet", "path": str(tmp_path / "first"), "options": {}},
            {"input": "typo", "format": "parquet", "path": str(tmp_path / "second"), "options": {}},
        ],
    }
    with pytest.raises(PipelineError, match="sink 2"):
        run_pipeline(spark, pipeline, tables={"in": parcels})
    assert not (tmp_path / "first").exists()


def test_sink_may_overwrite_its_own_source(spark, parcels, tmp_path):
    path = str(tmp_path / "people")
    write_table(parcels, "parquet", path)
    pipeline = {
        "sources": [{"name": "p", "format": "parquet", "path": path, "options": {}}],
        "transformations": [{"operation": "Map", "input": "p", "new_column": "parcel", "expression": "parcel + 10", "output": "older"}],
        "sinks": [{"input": "older", "format": "parquet", "path": path, "options": {}}],
    }
    run_pipeline(spark, pipeline)
    assert sorted(r.parcel for r in spark.read.parquet(path).collect()) == [21, 22, 23, 24]
    assert [p.name for p in tmp_path.iterdir()] == ["people"]


def test_template_binding_rules():
    template = {"sources": [{"name": "in"}], "sinks": [{"name": "out"}], "transformations": []}
    with pytest.raises(PipelineError, match="sources not bound"):
        bind_template(template, [{"path": "a.csv", "dataset": "other"}], [{"path": "o.csv", "dataset": "out"}])
    p = bind_template(
        template,
        [{"path": "a.csv", "dataset": "in"}, {"path": "b.json", "dataset": "in"}, {"path": "c", "dataset": "unused"}],
        [{"path": "o.csv.gz", "dataset": "out"}],
    )
    assert p["sources"] == [{"name": "in", "format": "json", "path": "b.json", "options": {}}]
    assert p["sinks"][0]["format"] == "csv"


def test_extensions():
    assert path_extension("a/b.csv.gz") == "gz"
    assert path_extension("x/.env") == ""
    assert path_extension("x/File.CSV") == "CSV"
    assert path_extension("noext") == ""
    assert format_from_path("d/x.TXT") == "text"
    assert format_from_path("d/x.tsv") == "csv"
    assert format_from_path("d/x.jsonl") == "json"


def test_awkward_csv_round_trip(spark, tmp_path):
    # Values made up for the test: quotes, a line break, empty vs null, spaces.
    rows = [('say "hi"', "line\nbreak", ""), (None, "  padded\t", "a,b"), ("x", None, "ü")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "awkward")
    write_table(df, "csv", path, CSV_WRITE_OPTIONS)
    back = read_source(spark, "csv", path, CSV_READ_OPTIONS, schema=df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_files_end_after_a_number_of_rows(spark, tmp_path):
    df = spark.range(0, 250_000, 1, 1)
    path = str(tmp_path / "long")
    write_table(df, "csv", path, CSV_WRITE_OPTIONS)
    back = read_source(spark, "csv", path, CSV_READ_OPTIONS, schema=df.schema)
    assert len(back.inputFiles()) == 3 and back.distinct().count() == back.count() == 250_000
    export_single_file(spark, df, "csv", f"{path}.csv", CSV_WRITE_OPTIONS)
    assert read_source(spark, "csv", f"{path}.csv", CSV_READ_OPTIONS, schema=df.schema).count() == 250_000


def test_single_file_export_replaces_and_cleans_up(spark, parcels, tmp_path):
    target = str(tmp_path / "report.csv")
    export_single_file(spark, parcels, "csv", target, CSV_WRITE_OPTIONS)
    export_single_file(spark, parcels.where(F.col("items") > 1), "csv", target, CSV_WRITE_OPTIONS)
    assert os.path.isfile(target)
    assert sorted(os.listdir(tmp_path)) == ["report.csv"] or all(
        n.startswith(".report.csv") or n == "report.csv" for n in os.listdir(tmp_path)
    )
    back = read_source(spark, "csv", target, CSV_READ_OPTIONS, schema=parcels.schema)
    assert sorted(r.parcel for r in back.collect()) == [11, 14]


def test_empty_csv_sink_keeps_header(spark, parcels, tmp_path):
    path = str(tmp_path / "empty")
    write_table(parcels.limit(0), "csv", path, CSV_WRITE_OPTIONS)
    texts = [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv")]
    assert any(t.startswith("parcel,town") for t in texts)


def test_fanout_persists_the_shared_table():
    from stepwise.plans.pipeline import shared_inputs

    steps = [
        {"operation": "Filter", "input": "src", "condition": "true", "output": "valid"},
        {"operation": "Reduce", "input": "valid", "group_by": [], "aggregation": {"n": "count(*)"}, "output": "summary"},
        {"operation": "Map", "input": "valid", "new_column": "x", "expression": "1", "output": "detail"},
    ]
    assert shared_inputs(steps, ["detail", "summary"]) == ["valid"]
    assert shared_inputs(steps, ["valid", "summary"]) == ["valid"]
    assert shared_inputs(steps, ["summary"]) == []


def test_command_line_runs_a_bound_template(spark, tmp_path):
    import json

    from stepwise.__main__ import main

    src = tmp_path / "people.csv"
    # Rows made up for the test.
    src.write_text("first_name,last_name,age\nAnn,Lee,30\nBo,Kim,12\n")
    template = {
        "sources": [{"name": "input_data"}],
        "sinks": [{"name": "output_data"}],
        "transformations": [
            {"operation": "Map", "input": "input_data", "new_column": "name", "expression": "concat(first_name, ' ', last_name)", "output": "named"},
            {"operation": "Filter", "input": "named", "condition": "age > 18", "output": "output_data"},
        ],
    }
    (tmp_path / "template.json").write_text(json.dumps(template))
    out = tmp_path / "out.parquet"
    binds = {"source_files": [{"path": str(src), "dataset": "input_data"}], "sink_files": [{"path": str(out), "dataset": "output_data"}]}
    (tmp_path / "run.json").write_text(json.dumps(binds))
    code = main(
        [str(tmp_path / "template.json"), "--bindings", str(tmp_path / "run.json"), "--option", "header=true", "--option", "inferSchema=true"],
        spark=spark,
    )
    assert code == 0
    assert [tuple(r) for r in spark.read.parquet(str(out)).collect()] == [("Ann", "Lee", 30, "Ann Lee")]
    bad = dict(binds, sink_files=[])
    (tmp_path / "bad.json").write_text(json.dumps(bad))
    assert main([str(tmp_path / "template.json"), "--bindings", str(tmp_path / "bad.json")], spark=spark) == 2


@pytest.mark.parametrize("spelling", ["file:{}", "{}/../parcels", "tables", "glob"])
def test_a_source_survives_under_any_spelling(spark, parcels, tmp_path, spelling):
    path = str(tmp_path / "parcels")
    write_table(parcels, "parquet", path)
    source = {"tables": path, "glob": str(tmp_path / "parc*")}.get(spelling, spelling.format(path))
    pipeline = {
        "transformations": [{"operation": "Filter", "input": "p", "condition": "kilos > 1", "output": "heavy"}],
        "sinks": [{"input": "heavy", "format": "parquet", "path": path}],
    }
    if spelling == "tables":
        run_pipeline(spark, pipeline, tables={"p": spark.read.parquet(source)})
    else:
        run_pipeline(spark, pipeline | {"sources": [{"name": "p", "format": "parquet", "path": source}]})
    assert sorted(r.parcel for r in spark.read.parquet(path).collect()) == [11, 13, 14]
    assert [p.name for p in tmp_path.iterdir()] == ["parcels"]


@pytest.mark.parametrize("case", ["clash", "format", "data"])
def test_no_sink_is_written_if_one_cannot_be(spark, parcels, tmp_path, case):
    rates = spark.createDataFrame([("Oslo", 1.0)], "town string, kilos double")
    steps = [
        {"operation": "Filter", "input": "p", "condition": "true", "output": "fine"},
        {"clash": {"operation": "Join", "left": "p", "right": "rates", "on": "town", "how": "inner", "output": "bad"},
         "format": {"operation": "Map", "input": "p", "new_column": "list", "expression": "array(items)", "output": "bad"},
         "data": {"operation": "Map", "input": "p", "new_column": "list", "expression": "1 / (items - 4)", "output": "bad"}}[case],
    ]
    sinks = [{"input": "fine", "format": "csv", "path": str(tmp_path / "a")}, {"input": "bad", "format": "csv", "path": str(tmp_path / "b")}]
    with pytest.raises(Exception, match={"clash": "step 2 .Join.*kilos", "format": "CSV", "data": "DIVIDE_BY_ZERO"}[case]):
        run_pipeline(spark, {"transformations": steps, "sinks": sinks}, tables={"p": parcels, "rates": rates})
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("ending,sep", [("csv", ","), ("tsv", "\t")])
def test_bound_text_files_need_no_options(spark, tmp_path, ending, sep):
    # A small upload made up for the test.
    (tmp_path / f"in.{ending}").write_text(f"town{sep}items\nOslo{sep}7\nVoss{sep}2\n")
    template = {"sources": [{"name": "i"}], "sinks": [{"name": "o"}], "transformations": [{"operation": "Filter", "input": "i", "condition": "items + 1 > 3", "output": "o"}]}
    out = f"{tmp_path}/out.{ending}"
    run_pipeline(spark, bind_template(template, [{"path": f"{tmp_path}/in.{ending}", "dataset": "i"}], [{"path": out, "dataset": "o"}]))
    assert [r.value for r in spark.read.text(out).collect()] == [f"town{sep}items", f"Oslo{sep}7"]
    assert dict(read_source(spark, "csv", out, {"header": "true", "sep": sep, "inferSchema": "true"}).dtypes)["items"] == "int"
