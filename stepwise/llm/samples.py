"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so the choice is the same at every
    run and does not depend on how the table is stored.  Rows without a label
    are left out.  The number of rows of each label value goes to the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    shares = [F.lit(x) for value, n in counts.collect() for x in (value, min(1.0, per_label / n))]
    share: Column = F.coalesce(F.create_map(*shares)[F.col(label)], F.lit(0.0)) if shares else F.lit(0.0)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share * F.lit(1 << 30))


def sampled_texts(texts: DataFrame, labels: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """The texts of a sample of labelled keys; both tables have the column ``key``.

    The sample is drawn from the labels alone, so only its few keys travel to
    the texts.  A key that is labelled twice counts once, with its smaller label.
    """
    few = labelled_sample(labels, label, key, per_label).groupBy(key).agg(F.min(label).alias(label))
    return texts.drop(label).join(F.broadcast(few), key)
