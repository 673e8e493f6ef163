"""Batch jobs over the run log: gaps, lateness, failures, outcomes, concurrency.

The log is delivered at least once, so every job starts from distinct rows.
Per-run work is keyed by ``run_id``; a run has a handful of events, so
windows and groups stay small whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.sources.readers import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_events").distinct()


def _micros(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def event_gaps(events: DataFrame) -> DataFrame:
    """Position, previous stage, gap and running error count of each event."""
    w = Window.partitionBy("run_id").orderBy(
        "ts", "stage", F.col("detail").asc_nulls_first(), "n_rows", "received_at"
    )
    prev_ts = F.lag("ts").over(w)
    return events.select(
        "run_id",
        F.row_number().over(w).alias("seq"),
        "ts",
        "stage",
        F.lag("stage").over(w).alias("prev_stage"),
        F.floor((_micros("ts") - _micros(prev_ts)) / 1000).cast("bigint").alias("gap_ms"),
        F.sum(F.when(F.col("stage") == "error", 1).otherwise(0))
        .over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("bigint")
        .alias("n_errors_so_far"),
    )


RUN_EVENT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_events)
SELECT run_id, CAST(row_number() OVER w AS INTEGER) AS seq, ts, stage, lag(stage) OVER w AS prev_stage,
       CAST(floor((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000) AS BIGINT) AS gap_ms,
       CAST(sum(CASE WHEN stage = 'error' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS n_errors_so_far
FROM d WINDOW w AS (PARTITION BY run_id ORDER BY ts, stage, detail NULLS FIRST, n_rows, received_at)
"""


def run_event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time since the previous event and running error count per run."""
    return event_gaps(_events(spark, base_dir))


def lateness(events: DataFrame) -> DataFrame:
    """Events, late events (over one hour) and the largest delay per arrival day."""
    delay = F.floor((_micros("received_at") - _micros("ts")) / 1_000_000)
    return events.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("n_late"),
        F.max(delay).cast("bigint").alias("max_delay_secs"),
    )


LATE_EVENT_AUDIT_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS n_late,
       CAST(max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000)) AS BIGINT) AS max_delay_secs
FROM (SELECT DISTINCT * FROM run_events) GROUP BY 1
"""


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late events arrive, per arrival day."""
    return lateness(_events(spark, base_dir))


def error_kind(detail: Column) -> Column:
    """Kind of an error message.

    The text in a leading ``[...]``; else the text before the first ':' of the
    first line, trimmed; else the first line trimmed.
    """
    first_line = F.regexp_extract(detail, r"^([^\r\n]*)", 1)
    bracket = F.regexp_extract(detail, r"^\[([^\]]*)\]", 1)
    return (
        F.when(detail.isNull(), F.lit(None))
        .when(detail.rlike(r"^\[[^\]]*\]"), bracket)
        .when(F.instr(first_line, ":") > 0, F.trim(F.substring_index(first_line, ":", 1)))
        .otherwise(F.trim(first_line))
    )


def failure_kinds(events: DataFrame) -> DataFrame:
    """Failed runs counted by the stage before their first error and its kind."""
    first_error = (
        events.where(F.col("stage") == "error")
        .groupBy("run_id")
        .agg(F.min(F.struct("ts", "detail")).alias("e"))
        .select("run_id", F.col("e.ts").alias("error_ts"), F.col("e.detail").alias("detail"))
    )
    before = (
        events.where(F.col("stage") != "error")
        .select("run_id", "ts", "stage")
        .join(first_error.select("run_id", "error_ts"), "run_id")
        .where(F.col("ts") <= F.col("error_ts"))
        .groupBy("run_id")
        .agg(F.max(F.struct("ts", "stage")).alias("b"))
        .select("run_id", F.col("b.stage").alias("failed_after"))
    )
    return (
        first_error.join(before, "run_id", "left")
        .select(
            F.coalesce("failed_after", F.lit("none")).alias("failed_after"),
            error_kind(F.col("detail")).alias("kind"),
        )
        .groupBy("failed_after", "kind")
        .agg(F.count(F.lit(1)).alias("n_runs"))
    )


ERROR_KINDS_BY_STAGE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM run_events),
e AS (SELECT run_id, min(ts) AS error_ts, arg_min(detail, (ts, detail IS NOT NULL, detail)) AS detail
      FROM d WHERE stage = 'error' GROUP BY run_id),
b AS (SELECT e.run_id, arg_max(d.stage, (d.ts, d.stage)) AS failed_after
      FROM e JOIN d ON d.run_id = e.run_id AND d.stage <> 'error' AND d.ts <= e.error_ts GROUP BY e.run_id),
k AS (SELECT e.*, b.failed_after, regexp_extract(detail, '^([^
]*)', 1) AS fl FROM e LEFT JOIN b USING (run_id))
SELECT coalesce(failed_after, 'none') AS failed_after,
       CASE WHEN detail IS NULL THEN NULL
            WHEN regexp_matches(detail, '^\[[^\]]*\]') THEN regexp_extract(detail, '^\[([^\]]*)\]', 1)
            WHEN strpos(fl, ':') > 0 THEN trim(split_part(fl, ':', 1))
            ELSE trim(fl) END AS kind,
       count(*) AS n_runs
FROM k GROUP BY 1, 2
"""


def error_kinds_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run failures by preceding stage and error kind."""
    return failure_kinds(_events(spark, base_dir))


def state_columns(events: DataFrame) -> list[Column]:
    """Aggregates giving a run's state from its (distinct) events.

    All are algebraic (min/max/sum over structs), so they combine map-side in
    batch and keep one small state row per run in streaming.
    """
    prio = F.coalesce(
        F.when(F.col("stage") == "error", 2).when(F.col("stage") == "finish", 1), F.lit(0)
    )
    # min over (-ts, -priority, stage): latest time, then error, finish, then name.
    last_key = F.struct((-_micros("ts")).alias("k1"), (-prio).alias("k2"), F.col("stage").alias("stage"))
    is_err = F.col("stage") == "error"
    return [
        F.max(is_err.cast("int")).alias("has_error"),
        F.max((F.col("stage") == "finish").cast("int")).alias("has_finish"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(last_key).alias("last_key"),
        F.sum(F.when(F.col("stage") == "write", F.col("n_rows"))).alias("rows_written"),
        F.min(F.when(is_err, F.struct("ts", "detail"))).alias("first_error"),
    ]


def finish_states(agg: DataFrame) -> DataFrame:
    """Turn the aggregates of ``state_columns`` into the run state columns."""
    return agg.select(
        "run_id",
        F.when(F.col("has_error") == 1, "failed")
        .when(F.col("has_finish") == 1, "succeeded")
        .otherwise("running")
        .alias("outcome"),
        "first_ts",
        "last_ts",
        F.col("last_key.stage").alias("last_stage"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
        F.col("first_error.detail").alias("error"),
    )


def run_states(events: DataFrame) -> DataFrame:
    """Current state of every run: outcome, first/last event, rows, error."""
    return finish_states(events.groupBy("run_id").agg(*state_columns(events)))


RUN_STATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_events)
SELECT run_id,
       CASE WHEN bool_or(stage = 'error') THEN 'failed' WHEN bool_or(stage = 'finish') THEN 'succeeded'
            ELSE 'running' END AS outcome,
       min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(stage, (-epoch_us(ts), CASE stage WHEN 'error' THEN -2 WHEN 'finish' THEN -1 ELSE 0 END, stage))
         AS last_stage,
       CAST(sum(n_rows) FILTER (WHERE stage = 'write') AS BIGINT) AS rows_written,
       arg_min(detail, (ts, detail)) FILTER (WHERE stage = 'error') AS error
FROM d GROUP BY run_id
"""


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) with the middle two values averaged, for groups of any size.

    A quantile sketch brackets the middle of each group; the values below the
    bracket are only counted, and those inside it are counted by value, so no
    buffer holds a whole group.
    """
    rows = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    near = F.percentile_approx(value, [0.495, 0.505], 1000)
    ends = rows.groupBy(group).agg(near.alias("ends"), F.count(F.lit(1)).alias("n"))
    placed = rows.join(ends, group)
    below = F.col(value) < F.col("ends")[0]
    inside = ~below & (F.col(value) <= F.col("ends")[1])
    counts = placed.where(below | inside).groupBy(group, F.when(inside, F.col(value)).alias("v")).agg(F.count(F.lit(1)).alias("c"), F.first("n").alias("n"))
    upto = Window.partitionBy(group).orderBy(F.col("v").asc_nulls_first())
    ranked = counts.withColumn("upto", F.sum("c").over(upto)).where("v IS NOT NULL")
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return ranked.groupBy(group).agg(
        ((F.min(F.when(F.col("upto") >= low, F.col("v"))) + F.min(F.when(F.col("upto") >= high, F.col("v")))) / 2).alias("median")
    )


def usage_report(templates: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per template: runs, outcomes, median successful duration, last run.

    Run states are computed per run first, then joined to runs (both keyed by
    run id) and aggregated per template.
    """
    states = run_states(events).select(
        "run_id",
        "outcome",
        ((_micros("last_ts") - _micros("first_ts")) / 1_000_000).alias("secs"),
    )
    per_run = runs.select("run_id", "template_id", "requested_at").join(states, "run_id", "left")
    outcome = F.coalesce("outcome", F.lit("running"))
    agg = per_run.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(outcome == "succeeded").alias("n_succeeded"),
        F.count_if(outcome == "failed").alias("n_failed"),
        F.count_if(outcome == "running").alias("n_running"),
        F.max("requested_at").alias("last_run"),
    )
    zero = F.lit(0).cast("bigint")
    medians = exact_medians(per_run.where(outcome == "succeeded"), "template_id", "secs").withColumnRenamed("median", "median_secs")
    return (
        templates.select("id", "name")
        .join(agg.join(medians, "template_id", "left").withColumnRenamed("template_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            F.coalesce("n_runs", zero).alias("n_runs"),
            F.coalesce("n_succeeded", zero).alias("n_succeeded"),
            F.coalesce("n_failed", zero).alias("n_failed"),
            F.coalesce("n_running", zero).alias("n_running"),
            F.col("median_secs").cast("double").alias("median_secs"),
            "last_run",
        )
    )


TEMPLATE_USAGE_REPORT_SQL = f"""
WITH s AS ({RUN_STATES_SQL}),
r AS (SELECT runs.run_id, template_id, requested_at, coalesce(outcome, 'running') AS outcome,
             (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS secs
      FROM runs LEFT JOIN s ON runs.run_id = s.run_id),
a AS (SELECT template_id, count(*) AS n_runs,
             count(*) FILTER (WHERE outcome = 'succeeded') AS n_succeeded,
             count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
             count(*) FILTER (WHERE outcome = 'running') AS n_running,
             quantile_cont(secs, 0.5) FILTER (WHERE outcome = 'succeeded') AS median_secs,
             max(requested_at) AS last_run
      FROM r GROUP BY template_id)
SELECT t.id, t.name, coalesce(n_runs, 0) AS n_runs, coalesce(n_succeeded, 0) AS n_succeeded,
       coalesce(n_failed, 0) AS n_failed, coalesce(n_running, 0) AS n_running, median_secs, last_run
FROM templates t LEFT JOIN a ON t.id = a.template_id
"""


def template_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run counts, outcomes and durations per template."""
    return usage_report(
        read_table(spark, base_dir, "templates"),
        read_table(spark, base_dir, "runs"),
        _events(spark, base_dir),
    )


def concurrency_peaks(events: DataFrame) -> DataFrame:
    """Per day, the most runs executing at once at any run start of that day.

    A run's span is [first ts, last ts].  Each minute is swept on its own: its
    starts add one, its ends subtract one just after their time, and the runs
    that began earlier and still run enter as one number, a running total of
    starts and ends by minute.  So a task holds no more than a minute's runs,
    and the running total has a row per minute.
    """
    spans = events.groupBy("run_id").agg(F.min("ts").alias("s"), F.max("ts").alias("e"))
    events_of = [(F.col("s"), 0, 1), (F.col("e"), 1, -1)]
    changes = [spans.select(t.alias("t"), F.lit(late).alias("late"), F.lit(delta).alias("delta")) for t, late, delta in events_of]
    sweep = changes[0].unionByName(changes[1]).withColumn("minute", F.date_trunc("minute", "t"))
    # At the same instant starts count before ends.
    inside = Window.partitionBy("minute").orderBy(_micros("t") * 2 + F.col("late")).rangeBetween(Window.unboundedPreceding, 0)
    running = sweep.withColumn("active", F.sum("delta").over(inside))
    minutes = sweep.groupBy("minute").agg(F.sum("delta").alias("change"))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    return (
        running.where(F.col("late") == 0)
        .groupBy("minute")
        .agg(F.max("active").alias("peak"), F.count(F.lit(1)).alias("n"))
        .join(carried, "minute")
        .groupBy(F.to_date("minute").alias("day"))
        .agg(F.max(F.col("peak") + F.col("carried")).cast("bigint").alias("peak"), F.sum("n").alias("n_runs"))
    )


CONCURRENT_RUNS_PEAK_SQL = """
WITH sp AS (SELECT run_id, min(ts) AS s, max(ts) AS e FROM run_events GROUP BY run_id)
SELECT CAST(a.s AS DATE) AS day, max(c) AS peak, count(*) AS n_runs FROM (
  SELECT a.run_id, a.s, (SELECT count(*) FROM sp b WHERE b.s <= a.s AND b.e >= a.s) AS c FROM sp a) a
GROUP BY 1
"""


def concurrent_runs_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak number of simultaneously executing runs per day."""
    return concurrency_peaks(_events(spark, base_dir))


#: The stages a run logs, in the order in which it passes them.
STAGES = ["request", "lookup", "bind", "start", "open_source", "apply", "write", "publish", "finish", "error"]


def stage_times(events: DataFrame) -> DataFrame:
    """Milliseconds that led up to each stage of a run, one column per stage.

    Stages that are not known share the column ``other``, so none is lost and
    the columns stay the same whatever the log holds.
    """
    stage = F.when(F.col("stage").isin(STAGES), F.col("stage")).otherwise("other")
    gaps = event_gaps(events).select("run_id", stage.alias("stage"), F.coalesce("gap_ms", F.lit(0)).alias("ms"))
    return gaps.groupBy("run_id").pivot("stage", [*STAGES, "other"]).agg(F.sum("ms"))


RUN_STAGE_TIMES_SQL = f"""
WITH g AS ({RUN_EVENT_GAPS_SQL})
SELECT run_id, {", ".join(f"CAST(sum(coalesce(gap_ms, 0)) FILTER (stage = '{s}') AS BIGINT) AS {s}" for s in STAGES)},
       CAST(sum(coalesce(gap_ms, 0)) FILTER (stage NOT IN ({", ".join(f"'{s}'" for s in STAGES)})) AS BIGINT) AS other
FROM g GROUP BY run_id
"""


def run_stage_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each run spends its time."""
    return stage_times(_events(spark, base_dir))
