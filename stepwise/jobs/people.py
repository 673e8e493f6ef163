"""Jobs over person records loaded from uploaded files.

``people`` is the largest table, and one bulk upload holds about a tenth of
its rows, so nothing here sends all rows of an upload to one task:
aggregates are algebraic (combined map-side before the shuffle), top-k uses
a rank filter that Spark limits per partition before the shuffle, and joins
on ``upload_id`` split hot uploads off to a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.functions.text import stripped
from stepwise.functions.people import (
    age_band,
    clean_text,
    email_domain,
    email_usable,
    full_clean,
    normalized_email,
    parsed_attrs,
    valid_age,
)
from stepwise.operators.skew import skew_split_join
from stepwise.plans.pipeline import apply_steps
from stepwise.operators.paging import write_pages
from stepwise.session import scratch_dir
from stepwise.sources.readers import read_source, read_table

PEOPLE_COLUMNS = [
    "upload_id",
    "row_no",
    "id",
    "first_name",
    "last_name",
    "age",
    "email",
    "city",
    "tags",
    "attrs",
    "updated_at",
]


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


# ---------------------------------------------------------------- summaries


def upload_age_summary(people: DataFrame) -> DataFrame:
    """Rows, aged rows and age mean/min/max per upload (repeats counted)."""
    return people.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("age").alias("n_aged"),
        F.avg("age").cast("double").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


PEOPLE_PER_UPLOAD_SQL = """
SELECT upload_id, count(*) AS n_rows, count(age) AS n_aged, avg(age) AS avg_age,
       min(age) AS min_age, max(age) AS max_age
FROM people GROUP BY upload_id
"""


def people_per_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count and age summary of every upload."""
    return upload_age_summary(_people(spark, base_dir))


def table_totals(people: DataFrame) -> DataFrame:
    """One row over the whole table, also when it is empty."""
    return people.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.sum("age").cast("bigint").alias("sum_age"),
        F.max("updated_at").alias("latest_update"),
    )


PEOPLE_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       CAST(sum(age) AS BIGINT) AS sum_age, max(updated_at) AS latest_update
FROM people
"""


def people_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global summary row: rows, rows without id, age sum, latest update."""
    return table_totals(_people(spark, base_dir))


def distinct_counts(people: DataFrame) -> DataFrame:
    """Exact distinct ids and distinct normalized emails per upload.

    Spark plans distinct aggregates in two levels: (upload_id, value) pairs are
    deduplicated in a shuffle keyed by both, then counted with a map-side
    partial count, so a large upload is spread over many tasks.
    """
    return people.groupBy("upload_id").agg(
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct(normalized_email(F.col("email"))).alias("n_emails"),
    )


DISTINCT_PEOPLE_PER_UPLOAD_SQL = """
SELECT upload_id, count(DISTINCT id) AS n_ids, count(DISTINCT lower(trim(email))) AS n_emails
FROM people GROUP BY upload_id
"""


def distinct_people_per_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct persons and emails per upload."""
    return distinct_counts(_people(spark, base_dir))


def approx_distinct_counts(people: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct ids and emails per upload.

    Each task keeps a fixed-size sketch per upload and sketches merge in the
    final aggregate, so the cost does not grow with the number of distinct
    values and no deduplicating shuffle is needed.
    """
    return people.groupBy("upload_id").agg(
        F.approx_count_distinct("id", rsd).alias("n_ids_est"),
        F.approx_count_distinct(normalized_email(F.col("email")), rsd).alias("n_emails_est"),
    )


def approx_distinct_people_per_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct persons and emails per upload (about 2% standard error)."""
    return approx_distinct_counts(_people(spark, base_dir))


def city_age_stats(people: DataFrame) -> DataFrame:
    """Conditional, statistical and collecting aggregates of valid ages per city.

    The exact median keeps a value-to-count map per group, which stays small
    because ages take few values; all other aggregates are algebraic.
    """
    ok = valid_age(F.col("age"))
    age_ok = F.when(ok, F.col("age"))
    source = parsed_attrs(F.col("attrs"))[0]
    return people.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("age").isNotNull() & ~ok).alias("n_invalid"),
        F.count_if(ok & (F.col("age") >= 18)).alias("n_adults"),
        F.percentile(age_ok, F.lit(0.5)).cast("double").alias("median_age"),
        F.stddev_samp(age_ok).cast("double").alias("stddev_age"),
        F.array_sort(F.collect_set(source)).alias("sources"),
    )


AGE_STATS_BY_CITY_SQL = """
SELECT city, count(*) AS n_rows,
       count(*) FILTER (WHERE age IS NOT NULL AND NOT (age BETWEEN 0 AND 130)) AS n_invalid,
       count(*) FILTER (WHERE age BETWEEN 0 AND 130 AND age >= 18) AS n_adults,
       quantile_cont(age, 0.5) FILTER (WHERE age BETWEEN 0 AND 130) AS median_age,
       stddev_samp(age) FILTER (WHERE age BETWEEN 0 AND 130) AS stddev_age,
       coalesce(list_sort(list_distinct(list(
           CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT'
                THEN json_extract_string(attrs, '$.source') END))), []) AS sources
FROM people GROUP BY city
"""


def age_stats_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: invalid and adult counts, median and spread of ages, sources."""
    return city_age_stats(_people(spark, base_dir))


def approx_quantiles(people: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of valid ages per city.

    ``percentile_approx`` merges fixed-size quantile sketches, so one city
    with most of the rows costs the same memory as a small one.  Its results
    are always ages present in the group, within ``1/accuracy`` of the rank.
    """
    valid = people.where(valid_age(F.col("age")))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        valid.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "city",
            "n",
            F.col("q")[0].cast("bigint").alias("p25"),
            F.col("q")[1].cast("bigint").alias("p50"),
            F.col("q")[2].cast("bigint").alias("p75"),
            F.col("q")[3].cast("bigint").alias("p99"),
        )
    )


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles and p99 per city."""
    return approx_quantiles(_people(spark, base_dir))


# ------------------------------------------------------------------- top-k


def oldest_per_upload(people: DataFrame, k: int = 3) -> DataFrame:
    """The k oldest valid distinct records of every upload.

    Copies of a record share (upload_id, row_no) and so share a dense rank over
    (age desc, row_no asc); the dense rank is therefore the row number among
    distinct records.  Filtering on it lets Spark cut every partition to k
    ranks per upload before the shuffle, so a huge upload costs no more than a
    small one; the few surviving copies are dropped at the end.
    """
    w = Window.partitionBy("upload_id").orderBy(F.col("age").desc(), F.col("row_no").asc())
    ranked = (
        people.where(valid_age(F.col("age")))
        .select("upload_id", "row_no", "id", "age")
        .withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= k)
    )
    return ranked.dropDuplicates(["upload_id", "rank"]).select(
        "upload_id", F.col("rank").cast("int").alias("rank"), "row_no", "id", "age"
    )


OLDEST_THREE_PER_UPLOAD_SQL = """
SELECT upload_id, CAST(rank AS INTEGER) AS rank, row_no, id, age FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY age DESC, row_no ASC) AS rank
  FROM (SELECT DISTINCT * FROM people WHERE age BETWEEN 0 AND 130)
) WHERE rank <= 3
"""


def oldest_three_per_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three oldest valid records per upload."""
    return oldest_per_upload(_people(spark, base_dir), 3)


# ------------------------------------------------------- derived columns


def adults_filter(people: DataFrame) -> DataFrame:
    """The service's sample Filter step: age > 18 (NULL ages dropped)."""
    steps = [{"operation": "Filter", "input": "people", "condition": "age > 18", "output": "adults"}]
    return apply_steps(steps, {"people": people})["adults"]


FILTER_ADULTS_SQL = "SELECT * FROM people WHERE age > 18"


def filter_adults(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows with age over 18."""
    return adults_filter(_people(spark, base_dir))


def clean_age(people: DataFrame) -> DataFrame:
    """A Map step that replaces ``age`` in place with NULL outside 0-130."""
    steps = [
        {
            "operation": "Map",
            "input": "people",
            "new_column": "age",
            "expression": "CASE WHEN age BETWEEN 0 AND 130 THEN age END",
            "output": "cleaned",
        }
    ]
    return apply_steps(steps, {"people": people})["cleaned"]


CLEAN_AGE_IN_PLACE_SQL = """
SELECT upload_id, row_no, id, first_name, last_name,
       CASE WHEN age BETWEEN 0 AND 130 THEN age END AS age,
       email, city, tags, attrs, updated_at
FROM people
"""


def clean_age_in_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with invalid ages replaced by NULL, column order kept."""
    return clean_age(_people(spark, base_dir))


def tag_rows(people: DataFrame) -> DataFrame:
    """One row per tag element with its 0-based position, trimmed and lower-cased."""
    return people.select(
        "upload_id", "row_no", "id", F.posexplode("tags").alias("pos", "tag")
    ).select(
        "upload_id",
        "row_no",
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.lower(stripped(F.col("tag"))).alias("tag"),
    )


EXPLODE_PEOPLE_TAGS_SQL = """
SELECT upload_id, row_no, id, CAST(pos - 1 AS INTEGER) AS pos, lower(trim(tags[pos])) AS tag
FROM (SELECT *, unnest(range(1, len(tags) + 1)) AS pos FROM people WHERE len(tags) > 0)
"""


def explode_people_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned tag per row."""
    return tag_rows(_people(spark, base_dir))


def clean_names(people: DataFrame) -> DataFrame:
    """Comparable first, last and full names (NFC, spacing, case folding)."""
    first = clean_text(F.col("first_name"))
    last = clean_text(F.col("last_name"))
    return people.select(
        "upload_id", "row_no", first.alias("first_clean"), last.alias("last_clean")
    ).withColumn("full_clean", full_clean(F.col("first_clean"), F.col("last_clean")))


def normalize_person_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned first, last and full names of every record."""
    return clean_names(_people(spark, base_dir))


def email_facts(people: DataFrame) -> DataFrame:
    """Each record's email domain and whether the address is usable."""
    return people.select(
        "upload_id",
        "row_no",
        "email",
        email_domain(F.col("email")).alias("domain"),
        email_usable(F.col("email")).alias("usable"),
    )


EMAIL_DOMAINS_SQL = r"""
SELECT upload_id, row_no, email,
       CASE WHEN strpos(email, '@') > 0 THEN lower(trim(string_split(email, '@')[-1])) END AS domain,
       coalesce(length(email) - length(replace(email, '@', '')) = 1
                AND strpos(email, '@') > 1 AND strpos(email, '@') < length(email)
                AND NOT regexp_matches(email, '\s')
                AND lower(email) <> 'noreply@corp.invalid', false) AS usable
FROM people
"""


def email_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email domain and usability per record."""
    return email_facts(_people(spark, base_dir))


def age_labels(people: DataFrame) -> DataFrame:
    """Age band, decade (valid ages only) and adult flag per record."""
    band = age_band(F.col("age"))
    return people.select(
        "upload_id",
        "row_no",
        "age",
        band.alias("band"),
        F.when(valid_age(F.col("age")), F.floor(F.col("age") / 10)).cast("bigint").alias("decade"),
        (F.col("age") >= 18).alias("is_adult"),
    )


AGE_BANDS_SQL = """
SELECT upload_id, row_no, age,
       CASE WHEN age IS NULL THEN 'missing' WHEN age < 0 OR age > 130 THEN 'invalid'
            WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'young' WHEN age < 60 THEN 'middle'
            ELSE 'senior' END AS band,
       CASE WHEN age BETWEEN 0 AND 130 THEN CAST(floor(age / 10) AS BIGINT) END AS decade,
       age >= 18 AS is_adult
FROM people
"""


def age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age band labels per record."""
    return age_labels(_people(spark, base_dir))


def attrs_fields(people: DataFrame) -> DataFrame:
    """Typed fields of the attribute JSON text, with a bad-JSON flag."""
    return people.select("upload_id", "row_no", *parsed_attrs(F.col("attrs")))


PARSE_PEOPLE_ATTRS_SQL = """
SELECT upload_id, row_no,
       json_extract_string(j, '$.source') AS source,
       TRY_CAST(json_extract(j, '$.consent') AS BOOLEAN) AS consent,
       json_extract_string(j, '$.address.zip') AS zip,
       json_extract_string(j, '$.address.country') AS country,
       TRY_CAST(json_extract(j, '$.score') AS DOUBLE) AS score,
       bad_json
FROM (SELECT *, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j,
             coalesce(attrs IS NOT NULL AND NOT json_valid(attrs), false) AS bad_json FROM people)
"""


def parse_people_attrs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed attribute fields per record."""
    return attrs_fields(_people(spark, base_dir))


# --------------------------------------------------------- pipelines on people


def read_people_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """People read as a named Parquet source, four columns in a chosen order.

    Only the four columns reach the Parquet scan's read schema.
    """
    source = read_source(spark, "parquet", f"{base_dir.rstrip('/')}/people.parquet", {})
    steps = [
        {
            "operation": "Select",
            "input": "people",
            "columns": ["ROW_NO", "age", "First_Name", "upload_id"],
            "output": "chosen",
        }
    ]
    out = apply_steps(steps, {"people": source})["chosen"]
    return out.toDF("row_no", "age", "first_name", "upload_id")


READ_PEOPLE_COLUMNS_SQL = "SELECT row_no, age, first_name, upload_id FROM people"

# All four one-input steps, switched off: the chain returns its input.
DISABLED_STEPS = [
    {"operation": "Select", "input": "people", "columns": ["id", "age"], "output": "s1", "enabled": False},
    {"operation": "Filter", "input": "s1", "condition": "age > 18", "output": "s2", "enabled": False},
    {"operation": "Map", "input": "s2", "new_column": "x", "expression": "1", "output": "s3", "enabled": False},
    {
        "operation": "Reduce",
        "input": "s3",
        "group_by": ["city"],
        "aggregation": {"n": "count(*)"},
        "output": "s4",
        "enabled": False,
    },
]


def disabled_steps_pass_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """A chain of disabled steps returns people unchanged under the last name."""
    return apply_steps(DISABLED_STEPS, {"people": _people(spark, base_dir)})["s4"]


DISABLED_STEPS_PASS_THROUGH_SQL = "SELECT * FROM people"

# Filter, derive, join and aggregate, as a user would write the pipeline.
CHAINED_STEPS = [
    {"operation": "Filter", "input": "people", "condition": "age BETWEEN 0 AND 130", "output": "valid"},
    {"operation": "Map", "input": "valid", "new_column": "is_adult", "expression": "age >= 18", "output": "flagged"},
    {"operation": "Join", "left": "flagged", "right": "uploads", "on": "upload_id", "how": "inner", "output": "joined"},
    {
        "operation": "Reduce",
        "input": "joined",
        "group_by": ["owner", "is_adult"],
        "aggregation": {"n_rows": "count(*)", "avg_age": "avg(age)"},
        "output": "per_owner",
    },
]


def chained_people_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter, derive, join uploads and aggregate per owner in one plan."""
    uploads = read_table(spark, base_dir, "uploads").select("upload_id", "owner")
    tables = {"people": _people(spark, base_dir), "uploads": uploads}
    return apply_steps(CHAINED_STEPS, tables)["per_owner"]


CHAINED_PEOPLE_STEPS_SQL = """
SELECT owner, age >= 18 AS is_adult, count(*) AS n_rows, avg(age) AS avg_age
FROM people JOIN uploads USING (upload_id)
WHERE age BETWEEN 0 AND 130 GROUP BY owner, age >= 18
"""

# The most used stored template: full name, its upper-case form, age 21+.
FULL_NAME_TEMPLATE = {
    "sources": [{"name": "people_in"}],
    "sinks": [{"name": "people_out"}],
    "transformations": [
        {
            "operation": "Map",
            "input": "people_in",
            "new_column": "full_name",
            "expression": "concat(first_name, ' ', last_name)",
            "output": "named",
            "enabled": True,
        },
        {
            "operation": "Map",
            "input": "named",
            "new_column": "shout_name",
            "expression": "upper(full_name)",
            "output": "shouted",
            "enabled": True,
        },
        {"operation": "Filter", "input": "shouted", "condition": "age >= 21", "output": "people_out", "enabled": True},
    ],
}


def full_name_adults_of(people: DataFrame) -> DataFrame:
    """Apply the full-name template to a people table."""
    return apply_steps(FULL_NAME_TEMPLATE["transformations"], {"people_in": people})["people_out"]


def full_name_adults(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most used template on people: full name, upper-cased, age 21+."""
    return full_name_adults_of(_people(spark, base_dir))


FULL_NAME_ADULTS_SQL = """
SELECT *, first_name || ' ' || last_name AS full_name,
       upper(first_name || ' ' || last_name) AS shout_name
FROM people WHERE age >= 21
"""

# Keep age 21+ and add a full name; bound to two inputs and merged.
TWO_BINDING_TEMPLATE = [
    {"operation": "Filter", "input": "people_in", "condition": "age >= 21", "output": "kept"},
    {
        "operation": "Map",
        "input": "kept",
        "new_column": "full_name",
        "expression": "concat(first_name, ' ', last_name)",
        "output": "people_out",
    },
]


def template_on_two_bindings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One template run on upload 1 and on all other uploads, results merged."""
    people = _people(spark, base_dir)
    a = apply_steps(TWO_BINDING_TEMPLATE, {"people_in": people.where(F.col("upload_id") == 1)})
    b = apply_steps(
        TWO_BINDING_TEMPLATE,
        {"people_in": people.where((F.col("upload_id") != 1) | F.col("upload_id").isNull())},
    )
    steps = [{"operation": "Merge", "left": "a", "right": "b", "output": "merged"}]
    return apply_steps(steps, {"a": a["people_out"], "b": b["people_out"]})["merged"]


TEMPLATE_ON_TWO_BINDINGS_SQL = """
SELECT *, first_name || ' ' || last_name AS full_name FROM people WHERE age >= 21
"""

# The service's six-step sample, made runnable: Select (disabled), Filter,
# Map, Reduce.
ADULT_SUMMARY_STEPS = [
    {"operation": "Select", "input": "people", "columns": ["id", "first_name", "age"], "output": "picked", "enabled": False},
    {"operation": "Filter", "input": "picked", "condition": "age > 21", "output": "older"},
    {"operation": "Map", "input": "older", "new_column": "is_adult", "expression": "age >= 18", "output": "flagged"},
    {
        "operation": "Reduce",
        "input": "flagged",
        "group_by": ["is_adult"],
        "aggregation": {"count": "count(*)", "avg_age": "avg(age)"},
        "output": "summary",
    },
]


def adult_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep age > 21, flag adults, count and average age per flag."""
    return apply_steps(ADULT_SUMMARY_STEPS, {"people": _people(spark, base_dir)})["summary"]


ADULT_SUMMARY_SQL = """
SELECT age >= 18 AS is_adult, count(*) AS count, avg(age) AS avg_age
FROM people WHERE age > 21 GROUP BY age >= 18
"""


# ------------------------------------------------------------------- joins


def attach_uploads(people: DataFrame, uploads: DataFrame) -> DataFrame:
    """People rows with their upload's path, owner and upload time.

    The bulk upload holds a tenth of all rows; its rows join against a
    broadcast of its one uploads row while the rest use a shuffle join.
    """
    dim = uploads.select("upload_id", "path", "owner", "uploaded_at")
    return skew_split_join(people, dim, "upload_id", "inner")


PEOPLE_WITH_UPLOADS_SQL = """
SELECT p.*, u.path, u.owner, u.uploaded_at FROM people p JOIN uploads u USING (upload_id)
"""


def people_with_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person record with its upload's path and owner."""
    return attach_uploads(_people(spark, base_dir), read_table(spark, base_dir, "uploads"))


def read_by_runs(people: DataFrame, uploads: DataFrame, runs: DataFrame) -> DataFrame:
    """People rows whose upload path is read as a source by some run.

    The paths read are deduplicated first, the uploads holding them are found
    with a semi join, and people are semi-joined to those upload ids, so each
    people row appears once however many runs read it.
    """
    read_paths = runs.select(F.explode("source_files.path").alias("path")).distinct()
    read_uploads = uploads.join(read_paths, "path", "left_semi").select("upload_id")
    return skew_split_join(people, read_uploads, "upload_id", "left_semi")


PEOPLE_READ_BY_RUNS_SQL = """
SELECT * FROM people WHERE upload_id IN (
  SELECT upload_id FROM uploads WHERE path IN (
    SELECT s.path FROM (SELECT unnest(source_files) AS s FROM runs)))
"""


def people_read_by_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows from uploads that some run reads."""
    return read_by_runs(
        _people(spark, base_dir),
        read_table(spark, base_dir, "uploads"),
        read_table(spark, base_dir, "runs"),
    )


# ------------------------------------------------------------- duplicates


def duplicate_records(people: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies.

    Copies agree on (upload_id, row_no), so grouping on those two keys finds
    them without hashing every column.
    """
    return (
        people.groupBy("upload_id", "row_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


EXACT_DUPLICATE_PEOPLE_SQL = """
SELECT upload_id, row_no, count(*) AS copies FROM people
GROUP BY ALL HAVING count(*) > 1
"""


def exact_duplicate_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that occur more than once, with copy counts."""
    return duplicate_records(_people(spark, base_dir))


# ----------------------------------------------------------------- sketches


def frequent_names(people: DataFrame, share: float = 0.01) -> DataFrame:
    """Cleaned last names held by at least ``share`` of the named records.

    Counts are exact: a grouped count combines map-side, so the shuffle
    carries one row per name and task.  The total comes from a scalar
    subquery over the same counts.
    """
    names = people.select(clean_text(F.col("last_name")).alias("last_clean")).where(
        F.col("last_clean").isNotNull()
    )
    counts = names.groupBy("last_clean").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)


def frequent_last_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last names held by at least 1% of records, with counts."""
    return frequent_names(_people(spark, base_dir))


def sample_records(people: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Draw every record independently with probability ``fraction``.

    Repeated rows are drawn separately.  Rows are filtered where they are
    read, so a huge upload costs the same per row as a small one.
    """
    return people.sample(False, fraction, seed)


def sample_people_per_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-percent random sample of people rows, uniform across uploads."""
    return sample_records(_people(spark, base_dir))


PAGE_ROWS = 1000

PEOPLE_IN_PAGES_SQL = """
SELECT position, CAST((position - 1) // 1000 + 1 AS BIGINT) AS page, upload_id, row_no, id, first_name, last_name
FROM (SELECT *, row_number() OVER (ORDER BY last_name NULLS LAST, first_name NULLS LAST, id NULLS LAST, upload_id, row_no) AS position FROM people)
"""


def people_in_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All person records in order of name, in pages that can be fetched one by one."""
    people = read_table(spark, base_dir, "people").select("upload_id", "row_no", "id", "first_name", "last_name")
    order = [F.col(c).asc_nulls_last() for c in ("last_name", "first_name", "id", "upload_id", "row_no")]
    pages = write_pages(people, order, PAGE_ROWS, scratch_dir(spark, "people-pages"))
    return pages.select("position", "page", *people.columns)
