"""Jobs that follow changed files: versions read, schema drift, and erasure of withdrawn persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.functions.people import parsed_attrs
from stepwise.jobs.history import latest_snapshot, version_pairs
from stepwise.session import scratch_dir
from stepwise.sources.csv_text import BYTE_ORDER_MARK, column_types, records_as_maps
from stepwise.sources.readers import read_table


def versions_read(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each opening of a source file, the version of the path that was current.

    Versions are uploads and publishes.  All rows of a path are put in order
    of time, versions before openings, and each opening takes the last version
    before it, so the cost does not grow with versions times openings.
    """
    events = events.where(F.col("detail").isNotNull())
    opened = events.where("stage = 'open_source'").select("run_id", F.col("detail").alias("path"), F.col("ts").alias("at")).distinct()
    published = events.where("stage = 'publish'").select(F.col("detail").alias("path"), F.col("ts").alias("at"), F.lit(1).alias("kind"), F.col("run_id").alias("number"))
    uploaded = uploads.select("path", F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), F.col("upload_id").alias("number"))
    versions = uploaded.unionByName(published).select("*", F.struct("at", "kind", "number").alias("version"))
    rows = versions.unionByName(opened.withColumn("kind", F.lit(2)), allowMissingColumns=True)
    before = Window.partitionBy("path").orderBy("at", "kind", "number").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("read", F.last("version", ignorenulls=True).over(before)).where("kind = 2")
    return found.select(
        "run_id",
        "path",
        F.col("at").alias("opened_at"),
        F.col("read.at").alias("version_at"),
        F.when(F.col("read.kind") == 0, F.col("read.number")).alias("upload_id"),
        F.when(F.col("read.kind") == 1, F.col("read.number")).alias("written_by"),
    )


SOURCE_VERSIONS_READ_SQL = """
WITH o AS (SELECT DISTINCT run_id, detail AS path, ts FROM run_events WHERE stage = 'open_source' AND detail IS NOT NULL),
v AS (SELECT path, uploaded_at AS since, 0 AS kind, upload_id AS number FROM uploads
      UNION SELECT detail, ts, 1, run_id FROM run_events WHERE stage = 'publish' AND detail IS NOT NULL),
m AS (SELECT o.run_id, o.path, o.ts, v.since, v.kind, v.number, row_number() OVER (PARTITION BY o.run_id, o.path, o.ts ORDER BY since DESC NULLS LAST, kind DESC, number DESC) AS rn
      FROM o LEFT JOIN v ON o.path = v.path AND v.since <= o.ts)
SELECT run_id, path, ts AS opened_at, since AS version_at, CASE WHEN kind = 0 THEN number END AS upload_id, CASE WHEN kind = 1 THEN number END AS written_by
FROM m WHERE rn = 1
"""


def source_versions_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which version of each source file every run read."""
    return versions_read(read_table(spark, base_dir, "run_events"), read_table(spark, base_dir, "uploads"))


def schema_drift(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between a CSV file and its previous version."""
    first = F.min(F.struct("position", "data_type"))["data_type"]
    columns = column_types(files).groupBy("upload_id", F.lower("column_name").alias("column")).agg(first.alias("type"))
    pairs = version_pairs(uploads.join(files.select("upload_id"), "upload_id", "left_semi"))
    old = pairs.join(columns.withColumnRenamed("upload_id", "old_upload_id"), "old_upload_id").select("new_upload_id", "column", F.col("type").alias("old_type"))
    new = pairs.join(columns.withColumnRenamed("upload_id", "new_upload_id"), "new_upload_id").select("new_upload_id", "column", F.col("type").alias("new_type"))
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    differ = old.join(new, ["new_upload_id", "column"], "full").where(~F.col("old_type").eqNullSafe(F.col("new_type")))
    return differ.join(pairs, "new_upload_id").select("path", "old_upload_id", "new_upload_id", "column", change.alias("change"), "old_type", "new_type")


def csv_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the columns of re-uploaded CSV files changed."""
    return schema_drift(read_table(spark, base_dir, "csv_files"), read_table(spark, base_dir, "uploads"))


def erase_withdrawn(people: DataFrame, uploads: DataFrame, table_path: str, log_path: str) -> DataFrame:
    """Write all records but those of persons whose current record withdraws consent.

    The log lists each erased id with its number of removed rows.  Both tables
    are replaced.  Returns the remaining records as written.
    """
    spark = people.sparkSession
    withdrawn = latest_snapshot(people, uploads).select("id", *parsed_attrs(F.col("attrs"))).where("consent = false").select("id")
    people.join(withdrawn, "id", "left_anti").select(people.columns).write.mode("overwrite").parquet(table_path)
    removed = people.join(withdrawn, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("n_removed"))
    removed.write.mode("overwrite").parquet(log_path)
    return spark.read.schema(people.schema).parquet(table_path)


ERASE_WITHDRAWN_PEOPLE_SQL = """
WITH o AS (SELECT id, attrs, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
             uploaded_at DESC NULLS LAST, p.upload_id DESC, row_no DESC) AS rn
           FROM people p LEFT JOIN uploads u ON p.upload_id = u.upload_id WHERE id IS NOT NULL),
w AS (SELECT id FROM o WHERE rn = 1 AND json_valid(attrs) AND TRY_CAST(json_extract(CASE WHEN json_valid(attrs) THEN attrs END, '$.consent') AS BOOLEAN) = false)
SELECT * FROM people WHERE id IS NULL OR id NOT IN (SELECT id FROM w)
"""


def erase_withdrawn_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People without those who withdrew their consent."""
    out = scratch_dir(spark, "consenting-people")
    return erase_withdrawn(read_table(spark, base_dir, "people"), read_table(spark, base_dir, "uploads"), f"{out}/people", f"{out}/erased")


def record_changes(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Records whose number of copies differs between a CSV file and its previous version.

    Records are equal if they have the same fields under the same header names,
    in any order of columns.  Copies are counted in each version before old and
    new ones meet, so a record that fills a file is one row there.
    """
    content = F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
    records = records_as_maps(files.withColumn("content", content)).select("upload_id", F.array_sort(F.map_entries("record")).alias("fields"), "surplus")
    copies = records.groupBy("upload_id", "fields", "surplus").agg(F.count("*").alias("n"))
    pairs = version_pairs(uploads.join(files.select("upload_id"), "upload_id", "left_semi"))
    sides = F.explode(F.array(F.struct(F.col("old_upload_id").alias("upload_id"), F.lit(True).alias("old")), F.struct(F.col("new_upload_id").alias("upload_id"), F.lit(False).alias("old"))))
    versions = pairs.select("*", sides.alias("side")).select("path", "old_upload_id", "new_upload_id", "side.*")
    both = copies.join(versions, "upload_id").groupBy("path", "old_upload_id", "new_upload_id", "fields", "surplus")
    counted = both.agg(*(F.sum(F.when(F.col("old") == old, F.col("n")).otherwise(0)).alias(name) for name, old in (("n_old", True), ("n_new", False))))
    return counted.where("n_old != n_new").select("path", "old_upload_id", "new_upload_id", F.map_from_entries("fields").alias("record"), "surplus", "n_old", "n_new")


def csv_record_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that re-uploaded CSV files gained or lost, copies counted."""
    return record_changes(read_table(spark, base_dir, "csv_files"), read_table(spark, base_dir, "uploads"))
