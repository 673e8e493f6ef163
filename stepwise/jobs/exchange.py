"""Jobs that write tables to files and read them back.

These cover the service's sinks: text formats written so that they read back
unchanged, repeated writes to one path, fan-out of one input to several
sinks, partitioned output and single-file export.  Each job writes under a
fresh folder in the checkpoint location and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.plans.pipeline import run_pipeline
from stepwise.session import scratch_dir
from stepwise.sources.readers import CSV_READ_OPTIONS, TIMESTAMP_NTZ_FORMAT, read_source, read_table
from stepwise.sources.writers import CSV_WRITE_OPTIONS, JSON_WRITE_OPTIONS, export_single_file, write_table

# XML keeps white space and line breaks in text; nulls are written as absent
# elements and read back as NULL.
XML_ROW_TAG = "event"
XML_OPTIONS = {
    "rowTag": XML_ROW_TAG,
    "rootTag": "events",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreSurroundingSpaces": "false",
}


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with its own schema."""
    write_table(df, "csv", path, CSV_WRITE_OPTIONS)
    return read_source(spark, "csv", path, CSV_READ_OPTIONS, schema=df.schema)


def people_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """People (without the tag list) through CSV and back, losslessly."""
    people = read_table(spark, base_dir, "people").drop("tags")
    return csv_round_trip(spark, people, scratch_dir(spark, "people-csv"))


def json_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with its own schema."""
    write_table(df, "json", path, JSON_WRITE_OPTIONS)
    return read_source(spark, "json", path, {"timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}, schema=df.schema)


def runs_json_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run requests through JSON Lines and back, nested bindings intact."""
    return json_round_trip(spark, read_table(spark, base_dir, "runs"), scratch_dir(spark, "runs-json"))


def orc_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as ORC and read it back."""
    write_table(df, "orc", path)
    return read_source(spark, "orc", path)


def templates_orc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored templates through ORC and back."""
    return orc_round_trip(spark, read_table(spark, base_dir, "templates"), scratch_dir(spark, "templates-orc"))


def xml_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as XML, one element per row, and read it back with its schema."""
    write_table(df, "xml", path, XML_OPTIONS)
    return read_source(spark, "xml", path, XML_OPTIONS, schema=df.schema)


def run_events_xml_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run log through XML and back."""
    events = read_table(spark, base_dir, "run_events")
    return xml_round_trip(spark, events, scratch_dir(spark, "run-events-xml"))


def overwrite_sink_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two writes to one sink path; only the second remains."""
    people = read_table(spark, base_dir, "people")
    path = scratch_dir(spark, "overwrite")
    write_table(people, "parquet", path)
    write_table(people.where(F.col("age") >= 21), "parquet", path)
    return spark.read.parquet(path)


FANOUT_PIPELINE = {
    "transformations": [
        {"operation": "Filter", "input": "people", "condition": "age BETWEEN 0 AND 130", "output": "valid"},
        {
            "operation": "Reduce",
            "input": "valid",
            "group_by": ["city"],
            "aggregation": {"n_rows": "count(*)", "n_people": "count(DISTINCT id)", "avg_age": "avg(age)"},
            "output": "per_city",
        },
    ],
}


def people_fanout_sinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One filtered people table feeding a detail sink and a per-city summary sink.

    The shared filtered table is persisted once for both writes.
    """
    out = scratch_dir(spark, "fanout")
    pipeline = dict(FANOUT_PIPELINE)
    pipeline["sinks"] = [
        {"input": "valid", "format": "parquet", "path": f"{out}/detail", "options": {}},
        {"input": "per_city", "format": "parquet", "path": f"{out}/summary", "options": {}},
    ]
    run_pipeline(spark, pipeline, tables={"people": read_table(spark, base_dir, "people")})
    return spark.read.parquet(f"{out}/summary")


def with_day(people: DataFrame) -> DataFrame:
    """People plus ``day``, the calendar date of ``updated_at``."""
    return people.withColumn("day", F.to_date("updated_at"))


def write_partitioned_by_day(spark: SparkSession, people: DataFrame, path: str) -> DataFrame:
    """Write people split into one folder per day of ``updated_at``.

    Rows are range-partitioned on (day, upload_id, row_no) first: small days
    land whole in one task (few files per folder) while a day holding a large
    share of the rows is split over several tasks instead of one.  A NULL day
    gets its own folder.  Reading a day back prunes all other folders.
    """
    dated = with_day(people)
    spread = dated.repartitionByRange("day", "upload_id", "row_no")
    spread.write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(*dated.columns)


def write_people_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """People written partitioned by day of update, read back."""
    return write_partitioned_by_day(
        spark, read_table(spark, base_dir, "people"), scratch_dir(spark, "people-by-day")
    )


def export_counts(spark: SparkSession, people: DataFrame, path: str) -> DataFrame:
    """Per-upload row counts exported as exactly one CSV file at ``path``."""
    counts = people.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    export_single_file(spark, counts, "csv", path, CSV_WRITE_OPTIONS)
    return read_source(spark, "csv", path, CSV_READ_OPTIONS, schema=counts.schema)


def export_single_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export per-upload counts as one CSV file, replacing an earlier export."""
    folder = scratch_dir(spark, "export")
    target = f"{folder}/people_counts.csv"
    people = read_table(spark, base_dir, "people")
    export_counts(spark, people.where(F.col("upload_id") == -1), target)
    return export_counts(spark, people, target)


EXPORT_SINGLE_FILE_SQL = "SELECT upload_id, count(*) AS n_rows FROM people GROUP BY upload_id"
PEOPLE_FANOUT_SINKS_SQL = """
SELECT city, count(*) AS n_rows, count(DISTINCT id) AS n_people, avg(age) AS avg_age
FROM people WHERE age BETWEEN 0 AND 130 GROUP BY city
"""
OVERWRITE_SINK_TWICE_SQL = "SELECT * FROM people WHERE age >= 21"
PEOPLE_CSV_ROUND_TRIP_SQL = (
    "SELECT upload_id, row_no, id, first_name, last_name, age, email, city, attrs, updated_at FROM people"
)
RUNS_JSON_ROUND_TRIP_SQL = "SELECT * FROM runs"
TEMPLATES_ORC_ROUND_TRIP_SQL = "SELECT * FROM templates"
RUN_EVENTS_XML_ROUND_TRIP_SQL = "SELECT * FROM run_events"
WRITE_PEOPLE_PARTITIONED_SQL = "SELECT *, CAST(updated_at AS DATE) AS day FROM people"
