"""Jobs on how runs use files at the same time, and which outputs their sources have left behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.jobs.changes import versions_read
from stepwise.jobs.run_log import run_states
from stepwise.jobs.templates import bind_requests
from stepwise.operators.intervals import overlap_join
from stepwise.operators.skew import skew_split_join
from stepwise.session import checkpoint_root
from stepwise.sources.readers import read_table


def file_use(events: DataFrame) -> DataFrame:
    """(path, run_id, read_from, write_from, until) for each file that a run reads or writes.

    A run reads a file from when it opens it, and writes it from when it starts
    to compute, both until its last event.
    """
    per_run = events.groupBy("run_id").agg(F.max("ts").alias("until"), F.min(F.when(F.col("stage") == "apply", F.col("ts"))).alias("applied"))
    first = {s: F.min(F.when(F.col("stage") == s, F.col("ts"))) for s in ("open_source", "write")}
    files = events.where("stage IN ('open_source', 'write') AND detail IS NOT NULL")
    used = files.groupBy("run_id", F.col("detail").alias("path")).agg(first["open_source"].alias("read_from"), first["write"].alias("written"))
    write_from = F.when(F.col("written").isNotNull(), F.least("written", "applied"))
    return used.join(per_run, "run_id").select("path", "run_id", "read_from", write_from.alias("write_from"), "until")


def access_conflicts(events: DataFrame) -> DataFrame:
    """Pairs of runs of which one wrote a file while the other used it, once for each file.

    Only files that some run writes are joined, and always a writer with
    another user, so a file that many runs merely read gives no pairs.
    """
    use = file_use(events)
    columns = ["run_id", "read_from", "write_from", "until"]
    writers = use.where("write_from IS NOT NULL").select("path", *(F.col(c).alias(f"w_{c}") for c in columns))
    users = use.select("path", *(F.col(c).alias(f"u_{c}") for c in columns), F.least("read_from", "write_from").alias("u_from"))
    met = overlap_join(writers, users, ["path"], ("w_write_from", "w_until"), ("u_from", "u_until")).where("w_run_id != u_run_id")
    to = F.least("w_until", "u_until")

    def at_once(a: str, b: str) -> Column:
        """When both uses have begun, if neither has ended by then."""
        later = F.greatest(a, b)
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (later <= to), later)

    both_write = at_once("w_write_from", "u_write_from")
    one_reads = F.least(at_once("w_write_from", "u_read_from"), at_once("w_read_from", "u_write_from"))
    return met.select(
        "path",
        F.least("w_run_id", "u_run_id").alias("run_a"),
        F.greatest("w_run_id", "u_run_id").alias("run_b"),
        F.when(both_write.isNotNull(), "write_write").otherwise("read_write").alias("kind"),
        F.coalesce(both_write, one_reads).alias("from_ts"),
        to.alias("to_ts"),
    ).distinct()


CONFLICTING_FILE_ACCESS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
r AS (SELECT run_id, max(ts) AS until, min(ts) FILTER (stage = 'apply') AS applied FROM e GROUP BY run_id),
f AS (SELECT run_id, detail AS path, min(ts) FILTER (stage = 'open_source') AS rd, min(ts) FILTER (stage = 'write') AS wr
      FROM e WHERE stage IN ('open_source', 'write') AND detail IS NOT NULL GROUP BY ALL),
u AS (SELECT path, run_id, rd, CASE WHEN wr IS NOT NULL THEN least(wr, applied) END AS wr, until FROM f JOIN r USING (run_id)),
p AS (SELECT a.path, a.run_id AS run_a, b.run_id AS run_b, least(a.until, b.until) AS to_ts,
             CASE WHEN a.wr IS NOT NULL AND b.wr IS NOT NULL THEN greatest(a.wr, b.wr) END AS ww,
             CASE WHEN a.wr IS NOT NULL AND b.rd IS NOT NULL THEN greatest(a.wr, b.rd) END AS wr,
             CASE WHEN a.rd IS NOT NULL AND b.wr IS NOT NULL THEN greatest(a.rd, b.wr) END AS rw
      FROM u a JOIN u b ON a.path = b.path AND a.run_id < b.run_id)
SELECT path, run_a, run_b, CASE WHEN ww <= to_ts THEN 'write_write' ELSE 'read_write' END AS kind,
       CASE WHEN ww <= to_ts THEN ww ELSE least(CASE WHEN wr <= to_ts THEN wr END, CASE WHEN rw <= to_ts THEN rw END) END AS from_ts, to_ts
FROM p WHERE ww <= to_ts OR wr <= to_ts OR rw <= to_ts
"""


def conflicting_file_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that used the same file at once while at least one of them wrote it."""
    return access_conflicts(read_table(spark, base_dir, "run_events").distinct())


def outdated(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Outputs that derive, directly or through other outputs, from a file that was replaced since.

    Starts from outputs whose own sources changed and follows the outputs made
    from them, one step at a time; an output counts at its first step, so
    cycles end.
    """
    checkpoint_root(events.sparkSession)
    published = events.where("stage = 'publish' AND detail IS NOT NULL")
    versions = uploads.select("path", F.struct(F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), F.col("upload_id").alias("number")).alias("v")).unionByName(
        published.select(F.col("detail").alias("path"), F.struct(F.col("ts").alias("at"), F.lit(1).alias("kind"), F.col("run_id").alias("number")).alias("v"))
    )
    current = versions.groupBy("path").agg(F.max("v").alias("v")).checkpoint()
    outputs = current.where("v.kind = 1").select("path", F.col("v.number").alias("run_id"))
    version = F.struct(F.col("version_at").alias("at"), F.when(F.col("upload_id").isNull(), 1).otherwise(0).alias("kind"), F.coalesce("upload_id", "written_by").alias("number"))
    last = F.max(F.struct("opened_at", F.when(F.col("version_at").isNotNull(), version).alias("v")))["v"]
    read = versions_read(events, uploads).groupBy("run_id", F.col("path").alias("source")).agg(last.alias("read"))
    latest = current.select(F.col("path").alias("source"), F.col("v").alias("now"))
    sources = outputs.join(read, "run_id").where("path != source").join(latest, "source", "left")
    sources = sources.select("path", "run_id", "source", F.coalesce(F.col("read") != F.col("now"), F.lit(False)).alias("changed")).checkpoint()
    changed = sources.groupBy("path", "run_id").agg(F.count_if("changed").alias("n_changed")).checkpoint()
    step, hops = changed.where("n_changed > 0").select("path", F.lit(1).alias("hops")), 1
    found = step
    while True:
        hops += 1
        reached = sources.join(step.select(F.col("path").alias("source")), "source", "left_semi").select("path").distinct()
        step = reached.join(found, "path", "left_anti").select("path", F.lit(hops).alias("hops")).checkpoint()
        if step.isEmpty():
            return changed.join(found, "path").select("path", "run_id", "n_changed", "hops")
        found = found.unionByName(step)


def stale_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published outputs that need a rerun, with how far away the change is."""
    return outdated(read_table(spark, base_dir, "run_events"), read_table(spark, base_dir, "uploads"))


def repeated_work(runs: DataFrame, templates: DataFrame, events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Succeeded runs that applied a template to the same file versions as a run that had ended before.

    Each source counts with its bound path and the version that the run last
    opened there; runs with a source they never opened, or whose version is not
    known, are left out.  The original is the first of a work's runs to end.  It is
    found by one grouped minimum, so that work repeated by very many runs does not
    gather in one task.
    """
    sources = bind_requests(runs, templates).where("status = 'bound'").select("run_id", "template_id", F.size("source_paths").alias("n_sources"), F.explode_outer("source_paths").alias("dataset", "path"))
    version = F.struct("version_at", "upload_id", "written_by")
    last_read = versions_read(events, uploads).groupBy("run_id", "path").agg(F.max_by(version, "opened_at").alias("version"))
    known = F.col("version.version_at").isNotNull()
    inputs = F.array_sort(F.collect_list(F.when(known, F.struct("dataset", "path", "version"))))
    read = sources.join(last_read, ["run_id", "path"], "left").groupBy("run_id", "template_id", "n_sources").agg(inputs.alias("inputs"))
    work = F.to_json(F.struct("template_id", "inputs")).alias("work")
    ended = run_states(events).where("outcome = 'succeeded'").select("run_id", "first_ts", "last_ts")
    done = read.where(F.size("inputs") == F.col("n_sources")).select("run_id", work).join(ended, "run_id")
    originals = done.groupBy("work").agg(F.min(F.struct("last_ts", "run_id")).alias("original"))
    repeats = skew_split_join(done, originals, "work", "inner").where("run_id != original.run_id AND first_ts >= original.last_ts")
    secs = (F.unix_micros(F.col("last_ts").cast("timestamp")) - F.unix_micros(F.col("first_ts").cast("timestamp"))) / 1e6
    return repeats.select("run_id", F.col("original.run_id").alias("original_run_id"), secs.alias("secs"))


def reusable_run_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that could have taken the results of an earlier run, and the time they took."""
    return repeated_work(*(read_table(spark, base_dir, name) for name in ("runs", "templates", "run_events", "uploads")))
