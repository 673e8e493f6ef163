"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stepwise.session import scratch_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet under the checkpoint folder and read them back.

    Later jobs read the files instead of repeating the work, also when
    executors are lost.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
