"""Jobs over run requests: template matches, bindings, sessions and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.sources.readers import read_table


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "runs")


def _templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "templates")


def runs_left_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run with its template's name and description (NULL if none)."""
    t = _templates(spark, base_dir).select(
        F.col("id").alias("template_id"), "name", "description"
    )
    return (
        _runs(spark, base_dir)
        .select("run_id", "template_id", "requested_at")
        .join(t, "template_id", "left")
        .select("run_id", "template_id", "requested_at", "name", "description")
    )


RUNS_LEFT_TEMPLATES_SQL = """
SELECT run_id, template_id, requested_at, name, description
FROM runs LEFT JOIN templates ON runs.template_id = templates.id
"""


def _matched(spark: SparkSession, base_dir: str, lone_runs: bool) -> DataFrame:
    """Runs with their template, templates never run and, if asked for, runs without a template.

    One template has a large share of the runs.  Spark splits such a key in an
    inner join but not on the optional side of an outer one, so the unmatched
    rows come from joins of their own.
    """
    t = _templates(spark, base_dir).select(F.col("id").alias("template_id"), "name")
    r = _runs(spark, base_dir).select("template_id", "run_id", "requested_at")
    out = r.join(t, "template_id").unionByName(t.join(r, "template_id", "left_anti"), allowMissingColumns=True)
    return out.unionByName(r.join(t, "template_id", "left_anti"), allowMissingColumns=True) if lone_runs else out


def templates_right_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every template with each run that used it; unused templates once."""
    return _matched(spark, base_dir, lone_runs=False)


TEMPLATES_RIGHT_RUNS_SQL = """
SELECT templates.id AS template_id, run_id, requested_at, name
FROM runs RIGHT JOIN templates ON runs.template_id = templates.id
"""


def runs_full_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer match of runs and templates, key coalesced."""
    return _matched(spark, base_dir, lone_runs=True).select("template_id", "run_id", "name")


RUNS_FULL_TEMPLATES_SQL = """
SELECT coalesce(runs.template_id, templates.id) AS template_id, run_id, name
FROM runs FULL JOIN templates ON runs.template_id = templates.id
"""


def runs_without_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs naming a template id that does not exist (anti join)."""
    t = _templates(spark, base_dir).select(F.col("id").alias("template_id"))
    return (
        _runs(spark, base_dir)
        .join(t, "template_id", "left_anti")
        .select("run_id", "template_id", "requested_by", "requested_at")
    )


RUNS_WITHOUT_TEMPLATE_SQL = """
SELECT run_id, template_id, requested_by, requested_at FROM runs
WHERE NOT EXISTS (SELECT 1 FROM templates t WHERE t.id = runs.template_id)
"""


def bindings(runs: DataFrame) -> DataFrame:
    """One row per source or sink binding, with its 1-based list position."""

    def side(col: str, role: str) -> DataFrame:
        return runs.select(
            "run_id",
            F.lit(role).alias("role"),
            F.posexplode(col).alias("pos", "b"),
            "requested_at",
        ).select(
            "run_id",
            "role",
            (F.col("pos") + 1).cast("int").alias("pos"),
            F.col("b.path").alias("path"),
            F.col("b.dataset").alias("dataset"),
            "requested_at",
        )

    return side("source_files", "source").unionByName(side("sink_files", "sink"))


EXPAND_RUN_BINDINGS_SQL = """
SELECT run_id, 'source' AS role, CAST(i AS INTEGER) AS pos, source_files[i].path AS path,
       source_files[i].dataset AS dataset, requested_at
FROM (SELECT *, unnest(range(1, len(source_files) + 1)) AS i FROM runs)
UNION ALL
SELECT run_id, 'sink', CAST(i AS INTEGER), sink_files[i].path, sink_files[i].dataset, requested_at
FROM (SELECT *, unnest(range(1, len(sink_files) + 1)) AS i FROM runs)
"""


def expand_run_bindings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs flattened to one row per file binding."""
    return bindings(_runs(spark, base_dir))


def hourly_requests(runs: DataFrame) -> DataFrame:
    """Runs, distinct users and distinct templates per clock hour."""
    return runs.groupBy(F.date_trunc("hour", "requested_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("requested_by").alias("n_users"),
        F.count_distinct("template_id").alias("n_templates"),
    )


RUNS_PER_HOUR_SQL = """
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_runs,
       count(DISTINCT requested_by) AS n_users, count(DISTINCT template_id) AS n_templates
FROM runs GROUP BY 1
"""


def runs_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run requests per hour."""
    return hourly_requests(_runs(spark, base_dir))


def sessions(runs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's requests grouped into sessions split by so many minutes of inactivity.

    A request less than the gap after the previous one extends the session,
    which ends one gap after its last request.  Spark merges windows that
    touch, so they are a microsecond shorter while they are merged.
    """
    return (
        runs.groupBy("requested_by", F.session_window("requested_at", f"{gap_minutes * 60_000_000 - 1} microseconds").alias("s"))
        .agg(F.count(F.lit(1)).alias("n_runs"))
        .select(
            "requested_by",
            F.col("s.start").cast("timestamp_ntz").alias("session_start"),
            (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz").alias("session_end"),
            "n_runs",
        )
    )


REQUEST_SESSIONS_SQL = """
WITH o AS (
  SELECT requested_by, requested_at,
         CASE WHEN lag(requested_at) OVER w IS NULL
                OR requested_at - lag(requested_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM runs WINDOW w AS (PARTITION BY requested_by ORDER BY requested_at)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY requested_by ORDER BY requested_at
                               ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT requested_by, min(requested_at) AS session_start,
       max(requested_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_runs
FROM s GROUP BY requested_by, sid
"""


def request_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users' requests grouped into 30-minute inactivity sessions."""
    return sessions(_runs(spark, base_dir))


def self_overwrites(runs: DataFrame) -> DataFrame:
    """(run_id, path) where a run writes a sink over a path it also reads.

    Computed within each row with ``array_intersect``: no join, no shuffle
    beyond the final deduplication, which ``array_intersect`` already does.
    """
    return runs.select(
        "run_id",
        F.explode(F.array_intersect("source_files.path", "sink_files.path")).alias("path"),
    )


SINK_OVERWRITES_INPUT_SQL = """
SELECT DISTINCT run_id, path FROM (
  SELECT run_id, unnest(list_intersect([s.path FOR s IN source_files], [s.path FOR s IN sink_files])) AS path
  FROM runs)
"""


def sink_overwrites_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose sink overwrites one of their own sources."""
    return self_overwrites(_runs(spark, base_dir))


def retry_groups(runs: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Client retries: identical requests by one user, each within ``gap`` of the last.

    Requests are keyed by template, user and both binding lists, so the
    window partitions are the (small) sets of identical requests.
    """
    key = ["template_id", "requested_by", "source_files", "sink_files"]
    w = Window.partitionBy(*key).orderBy("requested_at", "run_id")
    prev = F.lag("requested_at").over(w)
    brk = F.when(
        prev.isNull() | (F.col("requested_at") > prev + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1
    ).otherwise(0)
    grouped = (
        runs.select(*key, "requested_at", "run_id")
        .withColumn("brk", brk)
        .withColumn("gid", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    agg = grouped.groupBy(*key, "gid").agg(
        F.min_by("run_id", F.struct("requested_at", "run_id")).alias("first_run_id"),
        F.count(F.lit(1)).alias("n_runs"),
        F.array_sort(F.collect_list("run_id")).alias("ids"),
    )
    return agg.where(F.col("n_runs") >= 2).select(
        "first_run_id",
        "n_runs",
        F.array_sort(F.array_remove("ids", F.col("first_run_id"))).alias("retry_ids"),
    )


RETRY_REQUEST_GROUPS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL
                   OR requested_at > lag(requested_at) OVER w + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS brk
  FROM runs WINDOW w AS (PARTITION BY template_id, requested_by, source_files, sink_files
                         ORDER BY requested_at, run_id)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY template_id, requested_by, source_files, sink_files
                               ORDER BY requested_at, run_id ROWS UNBOUNDED PRECEDING) AS gid FROM o),
a AS (SELECT arg_min(run_id, (requested_at, run_id)) AS first_run_id, count(*) AS n_runs,
             list(run_id) AS ids
      FROM g GROUP BY template_id, requested_by, source_files, sink_files, gid HAVING count(*) >= 2)
SELECT first_run_id, n_runs, list_sort(list_filter(ids, lambda x: x <> first_run_id)) AS retry_ids FROM a
"""


def retry_request_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of retried identical requests."""
    return retry_groups(_runs(spark, base_dir))
