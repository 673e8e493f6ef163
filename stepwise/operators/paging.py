"""A whole table in one order, cut into pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.session import scratch_dir


def in_order(rows: DataFrame, order: list[Column | str]) -> DataFrame:
    """Adds ``position``, the row's place from 1 in the given order, without gaps.

    Rows are sorted by ranges of the order, so no task sorts the whole table.
    The sorted rows are stored; the number of rows in each range then gives
    where the range begins.
    """
    spark = rows.sparkSession
    place = F.monotonically_increasing_id()
    path = scratch_dir(spark, "ordered")
    placed = rows.orderBy(*order).select("*", F.shiftright(place, 33).alias("_range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    starts, before = [], 0
    for number, n in placed.groupBy("_range").count().orderBy("_range").collect():
        starts.append((number, before))
        before += n
    begins = F.broadcast(spark.createDataFrame(starts, "_range long, _begin long"))
    return placed.join(begins, "_range").withColumn("position", F.col("_begin") + F.col("_place") + 1).select("position", *rows.columns)


def write_pages(rows: DataFrame, order: list[Column | str], size: int, path: str) -> DataFrame:
    """Write a table in order with ``position`` and ``page``, and return it as written.

    Files hold ranges of pages and Parquet keeps the first and last page of
    each, so a filter on ``page`` reads only the file that has it.
    """
    paged = in_order(rows, order).withColumn("page", F.ceil(F.col("position") / size).cast("bigint"))
    paged.repartitionByRange("page").sortWithinPartitions("position").write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(paged.schema).parquet(path)
