"""Distinct users over sliding windows, from small summaries that are stored once an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.session import scratch_dir
from stepwise.sources.readers import read_table

#: Size of a sketch as a power of two; counts are within about 3 % nineteen times in twenty.
SKETCH_BITS = 12


def hourly_sketches(events: DataFrame) -> DataFrame:
    """(hour, users): for each hour a sketch of the users active in it.

    A sketch has at most a few kilobytes however many users it holds.
    """
    seen = events.where("ts IS NOT NULL AND user_id IS NOT NULL")
    return seen.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(F.hll_sketch_agg(F.col("user_id").cast("string"), SKETCH_BITS).alias("users"))


def users_before(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """(hour, n_users): the number of different users in the given hours before each full hour.

    Only hours with a user in their window have a row.  Each sketch goes to the
    windows that it is part of, where sketches are merged before the shuffle.
    """
    ends = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("later")
    windows = sketches.select("hour", "users", ends).select((F.col("hour") + F.make_dt_interval(hours=F.col("later"))).alias("hour"), "users")
    return windows.groupBy("hour").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))


def active_users_last_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hour, about how many users were active in the 24 hours before it."""
    path = scratch_dir(spark, "hourly-users")
    hourly_sketches(read_table(spark, base_dir, "events")).write.parquet(path)
    return users_before(spark.read.parquet(path))
