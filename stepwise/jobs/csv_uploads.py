"""Jobs over the raw text of uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.session import scratch_dir
from stepwise.sources.csv_text import BYTE_ORDER_MARK, column_types, person_records, records_as_maps, split_records, text_lines
from stepwise.sources.readers import read_table


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_files")


def csv_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded CSV file as physical lines, for inspection before parsing."""
    return text_lines(_files(spark, base_dir))


def csv_to_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each CSV record as a map keyed by the file's header, all values text."""
    return records_as_maps(_files(spark, base_dir))


def load_people_from_csv(
    spark: SparkSession, files: DataFrame, good_path: str, quarantine_path: str
) -> DataFrame:
    """Load CSV texts into typed person records, quarantining malformed ones.

    Good records are written to ``good_path`` and records whose field count
    differs from their header to ``quarantine_path`` (with raw fields); both
    are replaced.  Returns the good records as written.
    """
    from pyspark import StorageLevel

    from stepwise.sources.csv_text import record_rows

    # Parse each file once for both outputs.
    parsed = record_rows(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = person_records(files, parsed)
        good.write.mode("overwrite").parquet(good_path)
        bad.write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(good_path)


def load_csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed person records from uploaded CSV texts (bad records quarantined)."""
    out = scratch_dir(spark, "csv-people")
    return load_people_from_csv(spark, _files(spark, base_dir), f"{out}/good", f"{out}/quarantine")


def union_csv_and_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records loaded from CSV texts stacked with person records by column name."""
    good, _ = person_records(_files(spark, base_dir))
    people = read_table(spark, base_dir, "people").select(
        "email", "age", "last_name", "first_name", "id", "upload_id", F.col("row_no").alias("record_no")
    )
    return good.unionByName(people)


def infer_csv_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred column names and types of every uploaded CSV file."""
    return column_types(_files(spark, base_dir))


NUMBERS = ["int", "bigint", "double"]

# CSV files that one task writes, about.
FILES_PER_TASK = 500


def sample_request(files: DataFrame, out: str) -> DataFrame:
    """Full names of the adults in every CSV file, as one CSV file for each.

    A file needs the columns ``first_name``, ``last_name`` and ``age``, in any
    case, and numbers in the last.  One that has not fails alone, and
    ``out/failed`` says why.  The others are written to
    ``out/csv/upload_id=<id>`` with a header, also if nobody in them is an
    adult.  Returns (upload_id, name, name_upper, age) of everyone written.
    """
    spark = files.sparkSession
    files = files.select("upload_id", F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", "").alias("content"))
    # Splitting the texts costs most, so it is done once.
    texts = split_records(files)
    texts.write.mode("overwrite").parquet(f"{out}/records")
    texts = spark.read.schema(texts.schema).parquet(f"{out}/records")
    ages = column_types(files, texts, "age").groupBy("upload_id")
    number = F.col("data_type").isin(NUMBERS) | F.col("data_type").startswith("decimal") | (F.col("n_values") == F.col("n_empty"))
    parsed = texts.withColumn("header", F.transform("header", F.lower)).join(ages.agg(F.bool_and(number).alias("numbers")), "upload_id", "left")

    def wrong(name: str) -> Column:
        """Why a column cannot be read, or null."""
        n = F.size(F.filter(F.coalesce("header", F.array()), lambda h: h == name))
        return F.when(n == 0, f"no column {name}").when(n > 1, f"several columns {name}")

    def field(record: Column, name: str) -> Column:
        return F.nullif(F.get(record["fields"], (F.array_position("header", name) - 1).cast("int")), F.lit(""))

    reason = F.coalesce(*map(wrong, ("first_name", "last_name", "age")), F.when(~F.col("numbers"), "age is not a number everywhere"))
    person = F.transform(
        "records",
        lambda r: F.struct(F.concat(field(r, "first_name"), F.lit(" "), field(r, "last_name")).alias("name"), field(r, "age").try_cast("double").alias("age")),
    )
    done = parsed.select("upload_id", reason.alias("reason"), F.when(reason.isNull(), F.filter(person, lambda p: p["age"] > 18)).alias("people"))
    done.write.mode("overwrite").parquet(f"{out}/people")
    done = spark.read.schema(done.schema).parquet(f"{out}/people")
    done.where("reason IS NOT NULL").select("upload_id", "reason").write.mode("overwrite").parquet(f"{out}/failed")

    people = done.where("reason IS NULL")
    named = F.struct(F.col("p.name").alias("name"), F.upper("p.name").alias("name_upper"), F.col("p.age").alias("age"))
    rows = people.select("upload_id", F.posexplode_outer("people").alias("at", "p")).select("upload_id", "at", named.alias("row"))
    header = people.select("upload_id", F.lit(-1).alias("at"), F.lit("name,name_upper,age").alias("value"))
    lines = header.unionByName(rows.where("at IS NOT NULL").select("upload_id", "at", F.to_csv("row", {"escape": '"'}).alias("value")))
    # The work is in the number of files, not in their size: each task writes about
    # FILES_PER_TASK and also moves them to their place.
    tasks = people.count() // FILES_PER_TASK + 1
    spread = lines.repartition(tasks, "upload_id").sortWithinPartitions("upload_id", "at").select("upload_id", "value")
    spread.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("upload_id").text(f"{out}/csv")
    return rows.where("at IS NOT NULL").select("upload_id", "row.*")


def run_sample_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample request on every uploaded CSV file: full names of people over 18."""
    return sample_request(_files(spark, base_dir), scratch_dir(spark, "sample-request"))
