"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and
returns the documents it keeps, with the columns of the ``documents`` table;
the last returns the pieces of the packed sequences.  ``run`` writes the
result of every stage as Parquet and hands it to the next, so a lost executor
repeats no more than its part of one stage.

Any further columns pass through, whatever their names; an empty table gives
an empty result.  ``doc_id`` tells documents apart.
"""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import language, minhash, packing, quality, repeats
from stepwise.llm.queries import vocabulary
from stepwise.llm.tables import stored
from stepwise.sources.readers import read_table


def with_changes(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The documents held whole in the column ``doc``, with some columns changed and all types kept."""
    return rows.select(*(changed.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def free_disk(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier stages.

    Executors keep them until the driver's JVM has collected the finished
    plans, which a small plan of its own would not bring about for long.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language; note the one found where none was given.

    If no document has a language to learn from, only those without letters are dropped.
    """
    model = language.fit(docs, "text", "lang", "doc_id", vocabulary())
    if not model.languages:
        return docs.where(F.trim(language.letters("text")) != "")
    found = docs.select(F.struct("*").alias("doc"), language.identify_with(model)("text")["lang"].alias("found")).where("found != 'und'")
    return with_changes(found, docs, lang=F.coalesce("doc.lang", "found"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, "text", read_table(spark, sf_dir, "labels"), "quality", "doc_id")
    return docs.where(quality.assess_with(model)("text")["chance"] >= quality.THRESHOLD).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    others = minhash.near_texts(docs, "doc_id", "text").where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents of which nothing is left."""
    free_disk(spark)
    cut = repeats.repeated_passages(docs, "doc_id", "text").select("doc_id", F.col("kept").alias("cut"))
    left = docs.select("doc_id", F.struct("*").alias("doc")).join(cut, "doc_id", "left").where("cut IS NULL OR cut != ''")
    n_chars = F.when(F.col("cut").isNull(), F.col("doc.n_chars")).otherwise(F.length("cut"))
    return with_changes(left, docs, text=F.coalesce("cut", "doc.text"), n_chars=n_chars)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of up to 4096 tokens."""
    free_disk(spark)
    return packing.pack(docs, "doc_id", "text", vocabulary(), end=2)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
