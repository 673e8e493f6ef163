"""CSV text parsing against Python's csv module and hand-written cases."""

import csv
import io
import os
import re

import pytest

from stepwise.sources.csv_text import column_types, person_records, records_as_maps, text_lines
from stepwise.sources.readers import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def files(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "csv_files")


def expected_records(text):
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return {}
    header, out = rows[0], {}
    for i, r in enumerate(rows[1:], 1):
        rec = {n: (r[j] if j < len(r) else None) for j, n in enumerate(header)}
        out[i] = (rec, r[len(header):] or None)
    return out


def test_records_match_python_csv(files):
    want = {}
    for f in files.collect():
        for i, v in expected_records(f.content).items():
            want[(f.upload_id, i)] = v
    got = {
        (r.upload_id, r.record_no): (dict(r.record), list(r.surplus) if r.surplus else None)
        for r in records_as_maps(files).collect()
    }
    assert got == want


def test_lines_match_splitting_rule(files):
    want = {}
    for f in files.collect():
        parts = re.split(r"\r\n|\n|\r", f.content)
        if f.content and f.content[-1] in "\r\n":
            parts = parts[:-1]
        if f.content == "":
            parts = []
        for i, line in enumerate(parts, 1):
            want[(f.upload_id, i)] = line
    got = {(r.upload_id, r.line_no): r.line for r in text_lines(files).collect()}
    assert got == want


def to_int(v):
    if v is None:
        return None
    t = v.strip(" ")
    if re.fullmatch(r"-?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


def test_person_records_match_model(files):
    want, bad = {}, set()
    for f in files.collect():
        rows = [r for r in csv.reader(io.StringIO(f.content, newline="")) if r]
        if not rows:
            continue
        header = [h.lstrip("﻿").strip(" ").lower() for h in rows[0]]
        for i, r in enumerate(rows[1:], 1):
            if len(r) != len(header):
                bad.add((f.upload_id, i))
                continue
            val = {h: (r[j] if r[j] != "" else None) for j, h in enumerate(header)}
            first, last = val.get("first_name"), val.get("last_name")
            if "first_name" not in header and "name" in header:
                name = val["name"]
                first, last = (name.split(" ", 1) + [None])[:2] if name else (None, None)
                first = first or None
                last = last or None
            want[(f.upload_id, i)] = (to_int(val.get("id")), first, last, to_int(val.get("age")), val.get("email"))
    good, quarantined = person_records(files)
    got = {(r.upload_id, r.record_no): (r.id, r.first_name, r.last_name, r.age, r.email) for r in good.collect()}
    assert got == want
    assert {(r.upload_id, r.record_no) for r in quarantined.collect()} == bad


def test_awkward_records(spark):
    # A made-up file: doubled quotes, an embedded line break, an empty field,
    # a short row, a long row, a blank line and CRLF endings.
    text = 'a,b,c\r\n"x ""y""","two\nlines",\r\n\r\n1,2\r\n1,2,3,4,5'
    df = spark.createDataFrame([(7, text)], "upload_id bigint, content string")
    got = [(r.record_no, dict(r.record), r.surplus) for r in records_as_maps(df).orderBy("record_no").collect()]
    assert got == [
        (1, {"a": 'x "y"', "b": "two\nlines", "c": ""}, None),
        (2, {"a": "1", "b": "2", "c": None}, None),
        (3, {"a": "1", "b": "2", "c": "3"}, ["4", "5"]),
    ]


def test_column_types(spark):
    df = spark.createDataFrame(
        [(1, "id,age,name,score\n1, 42 ,Al,1.5\n2,n/a,Bo,2\n")], "upload_id bigint, content string"
    )
    types = {r.column_name: r.data_type for r in column_types(df).collect()}
    assert types == {"id": "int", "age": "string", "name": "string", "score": "double"}


def test_column_types_agree_with_spark_csv_inference(spark, files, tmp_path):
    ours = {}
    for r in column_types(files).collect():
        ours.setdefault(r.upload_id, {})[r.position] = (r.column_name, r.data_type)
    for f in files.orderBy("upload_id").limit(25).collect():
        path = tmp_path / f"{f.upload_id}.csv"
        path.write_text(f.content, encoding="utf-8", newline="")
        schema = spark.read.options(header="true", inferSchema="true", multiLine="true", escape='"').csv(str(path)).schema
        got = {i: t for i, (_, t) in ours.get(f.upload_id, {}).items()}
        assert got == {i: fld.dataType.simpleString() for i, fld in enumerate(schema.fields, 1)}, f.upload_id
