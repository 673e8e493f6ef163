"""Person history: latest versions, validity history, master upserts, changes.

A person (``id``) recurs across uploads with changed values.  Versions are
ordered by ``updated_at`` (NULL oldest), then the upload's ``uploaded_at``
(missing oldest), then ``upload_id`` and ``row_no``.  Picking a winner per
id uses ``max``/``min`` over structs, which Spark combines map-side, so no
window has to sort all versions of a busy id in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.operators.skew import skew_split_join
from stepwise.session import checkpoint_root, scratch_dir
from stepwise.sources.readers import read_table
from stepwise.sources.versions import finished_versions

PERSON_VALUES = ["first_name", "last_name", "age", "email", "city", "tags", "attrs", "updated_at"]


def with_upload_time(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """People rows with their upload's ``uploaded_at`` (NULL when unknown)."""
    return skew_split_join(people, uploads.select("upload_id", "uploaded_at"), "upload_id", "left")


def latest_snapshot(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """The latest version of every person and its number of distinct versions."""
    rows = with_upload_time(people.where(F.col("id").isNotNull()), uploads)
    key = F.struct("updated_at", "uploaded_at", "upload_id", "row_no", *PERSON_VALUES[:-1])
    agg = rows.groupBy("id").agg(
        F.max(key).alias("w"), F.count_distinct("upload_id", "row_no").alias("n_versions")
    )
    return agg.select(
        "id",
        "w.upload_id",
        "w.row_no",
        *[F.col(f"w.{c}").alias(c) for c in PERSON_VALUES[:-1]],
        F.col("w.updated_at").alias("updated_at"),
        "n_versions",
    )


PEOPLE_LATEST_SNAPSHOT_SQL = """
WITH r AS (SELECT p.*, u.uploaded_at FROM people p LEFT JOIN uploads u USING (upload_id) WHERE p.id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        uploaded_at DESC NULLS LAST, upload_id DESC, row_no DESC) AS rn,
        count(DISTINCT (upload_id, row_no)) OVER (PARTITION BY id) AS n_versions FROM r)
SELECT id, upload_id, row_no, first_name, last_name, age, email, city, tags, attrs, updated_at, n_versions
FROM o WHERE rn = 1
"""


def people_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every person."""
    return latest_snapshot(read_table(spark, base_dir, "people"), read_table(spark, base_dir, "uploads"))


def _version_order() -> list[Column]:
    return [F.col("updated_at"), F.col("uploaded_at").asc_nulls_first(), F.col("upload_id"), F.col("row_no")]


def validity_history(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """Type-2 history of name, age and city per person.

    Versions with an id and an update time are deduplicated, ordered, and a
    history row starts wherever the tracked values change (NULLs equal).
    Of history rows sharing a start time the last is kept; each row is valid
    until the next one starts.
    """
    tracked = ["first_name", "last_name", "age", "city"]
    rows = with_upload_time(
        people.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
        .select("id", "upload_id", "row_no", "updated_at", *tracked)
        .dropDuplicates(["upload_id", "row_no"]),
        uploads,
    )
    w = Window.partitionBy("id").orderBy(*_version_order())
    value = F.struct(*tracked)
    changes = rows.withColumn("prev", F.lag(value).over(w)).where(
        F.col("prev").isNull() | ~value.eqNullSafe(F.col("prev"))
    )
    # Rows at the same start time: keep the last in version order.
    w_same = Window.partitionBy("id", "updated_at").orderBy(
        F.col("uploaded_at").desc_nulls_last(), F.col("upload_id").desc(), F.col("row_no").desc()
    )
    kept = changes.withColumn("k", F.row_number().over(w_same)).where(F.col("k") == 1)
    w2 = Window.partitionBy("id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w2)
    return kept.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        *tracked,
        nxt.isNull().alias("is_current"),
    )


def people_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity history of each person's name, age and city."""
    return validity_history(read_table(spark, base_dir, "people"), read_table(spark, base_dir, "uploads"))


MASTER_COLUMNS = ["id", "first_name", "last_name", "age", "email", "city", "updated_at", "last_upload_id"]


def upload_candidates(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """One candidate row per (upload, id): the largest row_no of the id in the upload."""
    reps = (
        people.where(F.col("id").isNotNull())
        .groupBy("upload_id", "id")
        .agg(F.max(F.struct("row_no", "first_name", "last_name", "age", "email", "city", "updated_at")).alias("r"))
        .select("upload_id", "id", "r.*")
        .drop("row_no")
    )
    return with_upload_time(reps, uploads)


def merge_into_master(master: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Apply uploads to a master table in upload order, in one aggregate.

    Applying candidates in order (insert unseen ids; replace when the new
    ``updated_at`` is set and the master's is NULL or earlier) leaves, per id,
    the first candidate, in order, holding the latest ``updated_at`` - or the
    first candidate if none has one.  The current master row takes part as
    the earliest candidate.  This closed form is one grouped ``min`` per id
    instead of one pass per upload.
    """
    cand = candidates.select(
        "id",
        F.lit(1).alias("src"),
        "uploaded_at",
        "upload_id",
        *MASTER_COLUMNS[1:-1],
        F.col("upload_id").alias("last_upload_id"),
    )
    if master is not None:
        cand = master.select(
            "id",
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp_ntz").alias("uploaded_at"),
            F.lit(None).cast("bigint").alias("upload_id"),
            *MASTER_COLUMNS[1:],
        ).unionByName(cand)
    ts = F.unix_micros(F.col("updated_at").cast("timestamp"))
    key = F.struct(
        F.col("updated_at").isNull().alias("k0"),
        (-ts).alias("k1"),
        F.col("src").alias("k2"),
        F.col("uploaded_at").alias("k3"),
        F.col("upload_id").alias("k4"),
        *[F.col(c) for c in MASTER_COLUMNS[1:]],
    )
    return cand.groupBy("id").agg(F.min(key).alias("w")).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in MASTER_COLUMNS[1:]]
    )


def upsert_master(spark: SparkSession, root: str, people: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge the uploads in ``batch`` into the master table under ``root``.

    ``batch`` holds uploads rows that all come after every upload merged
    before (in upload order).

    The master is kept as numbered versions ``root/v=<n>``, each with the
    people and the ids of all uploads merged so far.  The ids are written
    last; a version without them was interrupted and is written again.
    Uploads merged before are skipped, so rerunning a merge changes nothing.
    Returns the new master.
    """
    checkpoint_root(spark)
    finished = finished_versions(spark, root, "merged/_SUCCESS")
    last = f"{root}/v={finished[-1]}" if finished else None
    master = spark.read.parquet(f"{last}/people") if last else None
    merged = spark.read.parquet(f"{last}/merged") if last else batch.select("upload_id").limit(0)
    batch = batch.join(merged, "upload_id", "left_anti").select("upload_id", "uploaded_at").checkpoint()
    if batch.isEmpty() and master is not None:
        return master
    cands = upload_candidates(people.join(batch.select("upload_id"), "upload_id", "left_semi"), batch)
    version = f"{root}/v={finished[-1] + 1 if finished else 1}"
    merge_into_master(master, cands).write.mode("overwrite").parquet(f"{version}/people")
    merged.unionByName(batch.select("upload_id")).write.mode("overwrite").parquet(f"{version}/merged")
    return spark.read.parquet(f"{version}/people")


def upsert_people_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all uploads into a person master in upload order, in two batches.

    Uploads up to the median upload time are merged first, then the rest,
    then the first batch again, which changes nothing.
    """
    people = read_table(spark, base_dir, "people")
    uploads = read_table(spark, base_dir, "uploads")
    root = scratch_dir(spark, "people-master")
    middle = uploads.agg(F.percentile_approx(F.unix_micros(F.col("uploaded_at").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("uploaded_at").cast("timestamp")) <= F.lit(middle)
    upsert_master(spark, root, people, uploads.where(early))
    upsert_master(spark, root, people, uploads.where(~early))
    return upsert_master(spark, root, people, uploads.where(early))


def version_pairs(uploads: DataFrame) -> DataFrame:
    """(path, old_upload_id, new_upload_id) for consecutive versions of a path."""
    w = Window.partitionBy("path").orderBy("uploaded_at", "upload_id")
    return (
        uploads.select("path", "upload_id", F.lag("upload_id").over(w).alias("old_upload_id"))
        .where(F.col("old_upload_id").isNotNull())
        .select("path", "old_upload_id", F.col("upload_id").alias("new_upload_id"))
    )


def change_capture(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """Ids inserted, deleted or updated between consecutive versions of a path."""
    checkpoint_root(people.sparkSession)
    compared = ["first_name", "last_name", "age", "email", "city", "attrs"]
    pairs = version_pairs(uploads).checkpoint()
    versions = pairs.select(F.explode(F.array("old_upload_id", "new_upload_id")).alias("upload_id")).distinct()
    # Written once: both sides of the comparison read it.
    reps = (
        people.where(F.col("id").isNotNull())
        .join(versions, "upload_id", "left_semi")
        .groupBy("upload_id", "id")
        .agg(F.max(F.struct("row_no", *compared)).alias("r"))
        .select("upload_id", "id", F.struct(*[F.col(f"r.{c}").alias(c) for c in compared]).alias("v"))
        .checkpoint()
    )
    old = reps.withColumnRenamed("upload_id", "old_upload_id").join(pairs, "old_upload_id").select("new_upload_id", "id", F.col("v").alias("old_v"))
    new = reps.withColumnRenamed("upload_id", "new_upload_id").join(pairs, "new_upload_id").select("new_upload_id", "id", F.col("v").alias("new_v"))
    both = old.join(new, ["new_upload_id", "id"], "full").join(
        pairs.select(F.col("path").alias("p2"), F.col("old_upload_id").alias("o2"), "new_upload_id"),
        "new_upload_id",
    )
    change = (
        F.when(F.col("old_v").isNull(), "insert")
        .when(F.col("new_v").isNull(), "delete")
        .when(~F.col("old_v").eqNullSafe(F.col("new_v")), "update")
    )
    return both.select(
        F.col("p2").alias("path"),
        F.col("o2").alias("old_upload_id"),
        "new_upload_id",
        "id",
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def upload_change_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes between consecutive uploads of the same path."""
    return change_capture(read_table(spark, base_dir, "people"), read_table(spark, base_dir, "uploads"))


PEOPLE_HISTORY_SCD2_SQL = """
WITH d AS (SELECT DISTINCT ON (upload_id, row_no) id, upload_id, row_no, updated_at, first_name, last_name, age, city
           FROM people WHERE id IS NOT NULL AND updated_at IS NOT NULL),
r AS (SELECT d.*, u.uploaded_at FROM d LEFT JOIN uploads u USING (upload_id)),
o AS (SELECT *, lag((first_name, last_name, age, city)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY id ORDER BY updated_at, uploaded_at NULLS FIRST, upload_id, row_no)),
c AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM (first_name, last_name, age, city)),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at
                     ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC, row_no DESC) AS k FROM c) WHERE k = 1)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       first_name, last_name, age, city,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM k
"""

UPLOAD_CHANGE_CAPTURE_SQL = """
WITH pairs AS (
  SELECT path, lag(upload_id) OVER (PARTITION BY path ORDER BY uploaded_at, upload_id) AS old_upload_id,
         upload_id AS new_upload_id FROM uploads),
p AS (SELECT * FROM pairs WHERE old_upload_id IS NOT NULL),
reps AS (SELECT upload_id, id, arg_max((first_name, last_name, age, email, city, attrs), row_no) AS v
         FROM people WHERE id IS NOT NULL GROUP BY upload_id, id),
o AS (SELECT p.path, p.old_upload_id, p.new_upload_id, r.id, r.v FROM p JOIN reps r ON r.upload_id = p.old_upload_id),
n AS (SELECT p.path, p.old_upload_id, p.new_upload_id, r.id, r.v FROM p JOIN reps r ON r.upload_id = p.new_upload_id)
SELECT coalesce(o.path, n.path) AS path, coalesce(o.old_upload_id, n.old_upload_id) AS old_upload_id,
       coalesce(o.new_upload_id, n.new_upload_id) AS new_upload_id, coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM o FULL JOIN n ON o.new_upload_id = n.new_upload_id AND o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.v IS DISTINCT FROM n.v
"""
