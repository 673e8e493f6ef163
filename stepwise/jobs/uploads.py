"""Jobs over the upload area: formats, storage, versions and quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.text import one_json_value
from stepwise.functions.people import email_usable, valid_age
from stepwise.sources.readers import read_table

# Formats the service can open by the name its path extension gives.
READABLE_EXTENSIONS = ["csv", "json", "parquet", "orc", "text", "xml"]


def extension_of(path: Column) -> Column:
    """Text after the last dot of the final path segment, case kept.

    Empty when the segment has no dot or its only dot is the first character.
    """
    segment = F.substring_index(path, "/", -1)
    return F.regexp_extract(segment, r"(?s)^.+\.([^.]*)$", 1)


def upload_formats(uploads: DataFrame) -> DataFrame:
    """Each upload's extension and whether a reader of that name exists."""
    ext = extension_of(F.col("path"))
    return uploads.select(
        "upload_id",
        ext.alias("extension"),
        ext.isin(READABLE_EXTENSIONS).alias("readable"),
    )


DETECT_UPLOAD_FORMAT_SQL = r"""
SELECT upload_id, ext AS extension, ext IN ('csv','json','parquet','orc','text','xml') AS readable
FROM (SELECT upload_id, coalesce(regexp_extract(string_split(path, '/')[-1], '^.+\.([^.]*)$', 1), '') AS ext
      FROM uploads)
"""


def detect_upload_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """File format of every upload, derived from its path."""
    return upload_formats(read_table(spark, base_dir, "uploads"))


def storage_by_format(uploads: DataFrame) -> DataFrame:
    """Files and bytes per owner and lower-cased extension."""
    return (
        uploads.withColumn("extension", F.lower(extension_of(F.col("path"))))
        .groupBy("owner", "extension")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size"),
        )
    )


OWNER_STORAGE_BY_FORMAT_SQL = r"""
SELECT owner, lower(coalesce(regexp_extract(string_split(path, '/')[-1], '^.+\.([^.]*)$', 1), '')) AS extension,
       count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes IS NULL) AS n_unknown_size
FROM uploads GROUP BY ALL
"""


def owner_storage_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded files and bytes per owner and extension."""
    return storage_by_format(read_table(spark, base_dir, "uploads"))


def latest_versions(uploads: DataFrame) -> DataFrame:
    """The newest upload of each path (ties: larger id) and the version count.

    ``max`` over a struct orders by its fields in turn and combines map-side,
    so no window sorts all versions of a path.
    """
    return (
        uploads.groupBy("path")
        .agg(
            F.max(F.struct("uploaded_at", "upload_id")).alias("w"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select("path", "w.upload_id", "w.uploaded_at", "n_versions")
    )


LATEST_UPLOAD_PER_PATH_SQL = """
SELECT path, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id,
       max(uploaded_at) AS uploaded_at, count(*) AS n_versions
FROM uploads GROUP BY path
"""


def latest_upload_per_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest upload per path."""
    return latest_versions(read_table(spark, base_dir, "uploads"))


def source_bindings(runs: DataFrame) -> DataFrame:
    """(run_id, path) for every source binding of every run."""
    return runs.select("run_id", F.explode("source_files").alias("b")).select(
        "run_id", F.col("b.path").alias("path")
    )


def read_counts(uploads: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs and bindings reading each upload's path (0 when never read).

    Bindings are aggregated per path before the join, so the join sees one
    row per path.
    """
    per_path = (
        source_bindings(runs)
        .groupBy("path")
        .agg(F.count_distinct("run_id").alias("n_runs"), F.count(F.lit(1)).alias("n_bindings"))
    )
    return uploads.select("upload_id", "path").join(per_path, "path", "left").select(
        "upload_id",
        "path",
        F.coalesce("n_runs", F.lit(0)).alias("n_runs"),
        F.coalesce("n_bindings", F.lit(0)).alias("n_bindings"),
    )


UPLOAD_READ_COUNTS_SQL = """
WITH b AS (SELECT run_id, unnest(source_files).path AS path FROM runs),
     p AS (SELECT path, count(DISTINCT run_id) AS n_runs, count(*) AS n_bindings FROM b GROUP BY path)
SELECT upload_id, u.path, coalesce(n_runs, 0) AS n_runs, coalesce(n_bindings, 0) AS n_bindings
FROM uploads u LEFT JOIN p ON u.path = p.path
"""


def upload_read_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each upload's path is read by runs."""
    return read_counts(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "runs"))


def never_read(uploads: DataFrame, runs: DataFrame, people: DataFrame) -> DataFrame:
    """Uploads no run reads by path and no person record comes from.

    Both exclusions are anti joins against deduplicated keys; the people side
    is reduced to its distinct upload ids with a map-side combined aggregate.
    """
    read_paths = source_bindings(runs).select("path").distinct()
    loaded = people.select("upload_id").distinct()
    return (
        uploads.join(read_paths, "path", "left_anti")
        .join(loaded, "upload_id", "left_anti")
        .select("upload_id", "path", "owner", "uploaded_at")
    )


UPLOADS_NEVER_READ_SQL = """
SELECT upload_id, path, owner, uploaded_at FROM uploads
WHERE path NOT IN (SELECT unnest(source_files).path FROM runs WHERE true)
  AND upload_id NOT IN (SELECT upload_id FROM people WHERE upload_id IS NOT NULL)
"""


def uploads_never_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads that nothing reads or loads."""
    return never_read(
        read_table(spark, base_dir, "uploads"),
        read_table(spark, base_dir, "runs"),
        read_table(spark, base_dir, "people"),
    )


def with_text(uploads: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Uploads that have raw CSV text stored (semi join, each once)."""
    return uploads.join(csv_files.select("upload_id"), "upload_id", "left_semi")


UPLOADS_WITH_TEXT_SQL = "SELECT * FROM uploads WHERE upload_id IN (SELECT upload_id FROM csv_files)"


def uploads_with_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads with stored CSV text."""
    return with_text(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "csv_files"))


def quality_report(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """Data quality counts of every upload's person records.

    Copies share (upload_id, row_no), so one shuffle keyed by that pair gives
    the distinct records; everything else is an algebraic aggregate.  The
    report is keyed by upload, and uploads without records get zeros.
    """
    bad_attrs = F.col("attrs").isNotNull() & one_json_value(F.col("attrs")).isNull()
    rows = people.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.count_if(~F.coalesce(valid_age(F.col("age")), F.lit(False))).alias("n_bad_age"),
        F.count_if(~email_usable(F.col("email"))).alias("n_bad_email"),
        F.count_if(bad_attrs).alias("n_bad_attrs"),
    )
    records = people.groupBy("upload_id", "row_no").agg(F.first("id", ignorenulls=True).alias("id"))
    distinct_rows = records.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    dup_ids = (
        records.where(F.col("id").isNotNull())
        .groupBy("upload_id", "id")
        .count()
        .where(F.col("count") > 1)
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("dup_ids"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        uploads.select("upload_id", "path")
        .join(rows, "upload_id", "left")
        .join(distinct_rows, "upload_id", "left")
        .join(dup_ids, "upload_id", "left")
        .select(
            "upload_id",
            "path",
            F.coalesce("n_rows", zero).alias("n_rows"),
            (F.coalesce("n_rows", zero) - F.coalesce("n_distinct", zero)).alias("n_repeats"),
            F.coalesce("n_null_id", zero).alias("n_null_id"),
            F.coalesce("n_bad_age", zero).alias("n_bad_age"),
            F.coalesce("n_bad_email", zero).alias("n_bad_email"),
            F.coalesce("n_bad_attrs", zero).alias("n_bad_attrs"),
            F.coalesce("dup_ids", zero).alias("dup_ids"),
        )
    )


UPLOAD_QUALITY_REPORT_SQL = r"""
WITH p AS (
  SELECT upload_id, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
         count(*) FILTER (WHERE age IS NULL OR age < 0 OR age > 130) AS n_bad_age,
         count(*) FILTER (WHERE NOT coalesce(length(email) - length(replace(email, '@', '')) = 1
                AND strpos(email, '@') > 1 AND strpos(email, '@') < length(email)
                AND NOT regexp_matches(email, '\s') AND lower(email) <> 'noreply@corp.invalid', false)) AS n_bad_email,
         count(*) FILTER (WHERE attrs IS NOT NULL AND NOT json_valid(attrs)) AS n_bad_attrs
  FROM people GROUP BY upload_id),
r AS (SELECT DISTINCT * FROM people),
d AS (SELECT upload_id, count(*) AS n_distinct FROM r GROUP BY upload_id),
i AS (SELECT upload_id, count(*) AS dup_ids FROM (
        SELECT upload_id, id FROM r WHERE id IS NOT NULL GROUP BY upload_id, id HAVING count(*) > 1) GROUP BY upload_id)
SELECT u.upload_id, u.path, coalesce(n_rows, 0) AS n_rows, coalesce(n_rows, 0) - coalesce(n_distinct, 0) AS n_repeats,
       coalesce(n_null_id, 0) AS n_null_id, coalesce(n_bad_age, 0) AS n_bad_age, coalesce(n_bad_email, 0) AS n_bad_email,
       coalesce(n_bad_attrs, 0) AS n_bad_attrs, coalesce(dup_ids, 0) AS dup_ids
FROM uploads u LEFT JOIN p USING (upload_id) LEFT JOIN d USING (upload_id) LEFT JOIN i USING (upload_id)
"""


def upload_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality profile of every upload."""
    return quality_report(read_table(spark, base_dir, "people"), read_table(spark, base_dir, "uploads"))


def subtotals(uploads: DataFrame) -> DataFrame:
    """Files and bytes by owner, content type and day, with subtotals and a total.

    ``level`` tells how many of the three columns a row is for, so an unknown
    content type is not taken for a subtotal.  Uploads are summed up at the
    finest level first, and only those sums enter the coarser ones.
    """
    by = ["owner", "content_type", "day"]
    finest = uploads.withColumn("day", F.to_date("uploaded_at")).groupBy(*by).agg(F.count("*").alias("n"), F.sum("size_bytes").alias("bytes"))
    left_out = F.length(F.replace(F.bin(F.grouping_id()), F.lit("0")))
    levels = finest.rollup(*by).agg((3 - left_out).cast("int").alias("level"), F.sum("n").alias("n_files"), F.sum("bytes").alias("total_bytes"))
    # A total over no uploads at all is no row.
    return levels.where("n_files IS NOT NULL").select("level", *by, "n_files", "total_bytes")


STORAGE_SUBTOTALS_SQL = """
SELECT CAST(3 - bit_count(grouping(owner, content_type, day)) AS INTEGER) AS level, owner, content_type, day,
       count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM (SELECT *, CAST(uploaded_at AS DATE) AS day FROM uploads) GROUP BY ROLLUP (owner, content_type, day) HAVING count(*) > 0
"""


def storage_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded bytes per owner, content type and day, with subtotals."""
    return subtotals(read_table(spark, base_dir, "uploads"))
