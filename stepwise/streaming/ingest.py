"""Exactly-once ingestion of arriving person records.

Records are read as a stream.  Repeats agree in the record key
(upload_id, row_no) and in every other column; each micro-batch adds only the
records that the table does not have yet.  Progress lives in the checkpoint
folder and a replayed micro-batch replaces its own files, so a stopped job
resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepwise.streaming.run_log import FILES_PER_BATCH, add_new_rows, read_file_stream, run_until_caught_up, stored_rows

RECORD_KEY = ["upload_id", "row_no"]
#: Partitions of the table, by upload, of which a micro-batch reads only its own.
UPLOAD_GROUPS = 64


def ingest_records(spark: SparkSession, source: str, schema: StructType, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append every distinct record under ``source`` once to ``out/table``."""

    def take(batch: DataFrame, number: int) -> None:
        add_new_rows(batch, number, f"{out}/table", RECORD_KEY, F.pmod("upload_id", F.lit(UPLOAD_GROUPS)))

    run_until_caught_up(read_file_stream(spark, source, schema, files_per_batch), f"{out}/_checkpoint", take)
    return stored_rows(spark, f"{out}/table", schema)
