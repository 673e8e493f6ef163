"""Overlapping spans, file conflicts and outdated outputs against plain Python."""

import json
import random
from datetime import datetime, timedelta

from stepwise.jobs import access
from stepwise.operators.intervals import overlap_join
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

START = datetime(2024, 1, 1)
EVENT = "run_id long, ts timestamp_ntz, stage string, detail string, n_rows long, received_at timestamp_ntz"


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_overlap_join_equals_all_pairs(spark):
    rng = random.Random(2)

    def spans(n):
        out = [(i, rng.choice("ab"), at(s := rng.uniform(0, 5000)), at(s + rng.choice([0, 1, 60, 4000, 90_000]) * rng.random())) for i in range(n)]
        # A touching pair, a span of a century, one that ends before it begins, and ones without an end or a key.
        return [*out, (n, "a", at(10), at(20)), (n + 1, "a", at(20), at(30)), (n + 2, "b", at(-26_000_000), at(26_000_000)), (n + 3, "a", at(9), at(1)), (n + 4, "a", at(1), None), (n + 5, None, at(1), at(2))]

    left, right = spans(120), spans(90)
    a = spark.createDataFrame(left, "l long, k string, s timestamp_ntz, e timestamp_ntz")
    b = spark.createDataFrame(right, "r long, k string, s2 timestamp_ntz, e2 timestamp_ntz")
    found = overlap_join(a, b, ["k"], ("s", "e"), ("s2", "e2"))
    assert found.columns == ["k", "l", "s", "e", "r", "s2", "e2"]
    whole = [[x for x in side if x[1] and x[3] and x[2] <= x[3]] for side in (left, right)]
    want = sorted((x[0], y[0]) for x in whole[0] for y in whole[1] if x[1] == y[1] and x[2] <= y[3] and y[2] <= x[3])
    assert sorted((x.l, x.r) for x in found.collect()) == want
    assert overlap_join(a.limit(0), b, ["k"], ("s", "e"), ("s2", "e2")).count() == 0


def test_conflicts_equal_sql_on_busy_files(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for run in range(60):
        begin = rng.uniform(0, 300)
        for stage, after in (("open_source", 1), ("open_source", 2), ("apply", 3), ("write", 5), ("finish", 6)):
            if rng.random() < 0.7:
                path = rng.choice(["x", "y", "z", None]) if stage in ("open_source", "write") else "ok"
                when = at(begin + after * rng.choice([1, 1, 30]))
                rows += [(run, when, stage, path, None, when)] * rng.choice([1, 2])
    spark.createDataFrame(rows, EVENT).coalesce(1).write.parquet(str(tmp_path / "run_events.parquet"))
    found = rows_of_spark(access.conflicting_file_access(spark, str(tmp_path)))
    events = next((tmp_path / "run_events.parquet").glob("part*"))
    con = duck(str(tmp_path / "none"))
    con.sql(f"CREATE VIEW run_events AS SELECT * FROM '{events}'")
    want = rows_of_duck(con, access.CONFLICTING_FILE_ACCESS_SQL)
    assert len(want) > 50 and found == want, diff(found, want)


def test_outdated_outputs_follow_cycles_once(spark):
    def run(number, minute, sources, outputs):
        opened = [(number, at(minute), "open_source", s, None, at(minute)) for s in sources]
        return opened + [(number, at(minute + 1), "publish", o, None, at(minute + 1)) for o in outputs]

    events = (
        run(1, 10, ["in"], ["a"])  # the upload at minute 50 replaces what it read
        + run(2, 20, ["a", "fixed"], ["b"])
        + run(3, 30, ["b"], ["c", "d"])
        + run(4, 40, ["c", "e"], ["e"])  # reads its own earlier output
        + run(5, 60, ["in", "fixed"], ["fresh"])
        + run(6, 61, ["fresh", "unknown"], ["fine"])
        + run(7, 70, ["q"], ["p"])
        + run(8, 80, ["p"], ["q"])  # p was made from a q that this run replaced, and q from p
    )
    uploads = spark.createDataFrame([(1, "in", at(0)), (2, "in", at(50)), (3, "fixed", at(0)), (4, "q", at(1))], "upload_id long, path string, uploaded_at timestamp_ntz")
    found = access.outdated(spark.createDataFrame(events, EVENT), uploads)
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1, 1), ("b", 2, 0, 2), ("c", 3, 0, 3), ("d", 3, 0, 3), ("e", 4, 0, 4), ("p", 7, 1, 1), ("q", 8, 0, 2)]
    assert access.outdated(spark.createDataFrame([], EVENT), uploads).collect() == []


def test_repeated_work_equals_comparing_all_runs(spark):
    """Made-up runs of two templates over a few files that are uploaded again and again."""
    rng = random.Random(5)
    names = {1: ["i"], 2: ["i", "j"], 3: []}
    steps = [{"operation": "Filter", "input": "i", "condition": "true", "output": "o"}]
    templates = [
        (t, "t", json.dumps({"sources": [{"name": n} for n in sources], "sinks": [{"name": "o"}] if sources else [], "transformations": steps if sources else []}))
        for t, sources in names.items()
    ]
    uploads = [(u, rng.choice("ab"), at(rng.randrange(20, 2000))) for u in range(8)]
    runs, events, facts = [], [], {}
    for run in range(150):
        template, begin = rng.choice([1, 1, 2, 3]), rng.randrange(0, 3000)
        paths = {n: rng.choice("ab") for n in names[template]}
        runs.append((run, template, [(p, n) for n, p in paths.items()], [("out", "o")], at(begin)))
        opened = {p: begin + rng.randrange(5) for p in paths.values() if rng.random() < 0.95}
        end, stage = begin + rng.randrange(5, 60), rng.choice(["finish", "finish", "finish", "error"])
        log = [(run, at(begin), "start", None), *((run, at(m), "open_source", p) for p, m in opened.items()), (run, at(end), stage, None)]
        # A path opened a second time counts with its last opening; log rows may repeat.
        if opened and rng.random() < 0.3:
            p = min(opened)
            opened[p] = end
            log.append((run, at(end), "open_source", p))
        events += [(r, t, s, d, None, t) for r, t, s, d in log + log[:1]]
        read = {n: max(((t, u) for u, q, t in uploads if q == p and p in opened and t <= at(opened[p])), default=None) for n, p in paths.items()}
        if stage == "finish" and None not in read.values():
            facts[run] = ((template, tuple(paths.items()), tuple(read.items())), at(begin), at(end))
    expected = set()
    for run, (work, begin, end) in facts.items():
        first_end, original = min((e, r) for r, (w, _, e) in facts.items() if w == work)
        if run != original and begin >= first_end:
            expected.add((run, original, (end - begin).total_seconds()))
    file = "array<struct<path: string, dataset: string>>"
    found = access.repeated_work(
        spark.createDataFrame(runs, f"run_id long, template_id long, source_files {file}, sink_files {file}, requested_at timestamp_ntz"),
        spark.createDataFrame(templates, "id long, name string, json_definition string"),
        spark.createDataFrame(events, EVENT),
        spark.createDataFrame(uploads, "upload_id long, path string, uploaded_at timestamp_ntz"),
    ).collect()
    assert len(found) == len(expected) > 20 and {tuple(r) for r in found} == expected
    assert {facts[r.run_id][0][0] for r in found} == {1, 2, 3}
