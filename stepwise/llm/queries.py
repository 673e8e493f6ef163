"""The operators applied to the whole tables of a folder, with production parameters.

Every function takes (spark, base_dir) and returns one row per document,
page, vector or piece, with digests of the operator's full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import articles, bpe, language, minhash, packing, quality, repeats, sharding, toxicity, vectors, warc, whitening
from stepwise.sources.readers import read_table


def vocabulary() -> str:
    """The word-level BPE vocabulary among the public tokenizers in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    placed = sharding.assign_shards(docs, F.col("same_text"), F.col("size"), "doc_id", 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def remainder(key: str, divisor: int) -> Column:
    """The CRC-32 of a key written as text, by which rows are held out, modulo a divisor."""
    return F.crc32(F.col(key).cast("string")) % divisor


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", (remainder("doc_id", 4) == 2).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")), "text", "lang", "doc_id", vocabulary())
    found = docs.select("doc_id", "held_out", language.identify_with(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of every document, and whether the rules and the classifier keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, "text", read_table(spark, base_dir, "labels"), "quality", "doc_id")
    found = docs.select("doc_id", quality.assess_with(model)("text").alias("q"))
    failed = (F.col("q.n_words") < 50) | (100 * F.col("q.n_repeat_words") > 50 * F.col("q.n_words"))
    return found.select(
        "doc_id",
        *(F.col(f"q.{c}").alias(c) for c in quality.COUNTS),
        failed.alias("base_failed"),
        (~failed & (F.col("q.chance") >= quality.THRESHOLD)).alias("kept"),
        F.col("q.chance").alias("chance"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of up to 4096 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"), "doc_id", "text", vocabulary(), end=2)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", (remainder("doc_id", 5) == 0).alias("held_out"))
    known = read_table(spark, base_dir, "labels").where(remainder("doc_id", 5) != 0)
    examples = toxicity.fit(docs, "text", known, "toxic", "doc_id")
    found = docs.select("doc_id", "held_out", toxicity.score_with(examples)("text").alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("found.evidence").alias("evidence"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", 0.95)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return minhash.near_texts(read_table(spark, base_dir, "documents"), "doc_id", "text", size=4, percent=80)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    lost = repeats.repeated_passages(docs, "doc_id", "text", 20).select("doc_id", "removed", F.sha2("kept", 256).alias("kept"))
    whole = docs.select("doc_id", repeats.plain_words("text").alias("words")).select("doc_id", F.col("words.n").alias("n_words"), F.sha2("words.text", 256).alias("whole"))
    both = whole.join(lost, "doc_id", "left")
    return both.select("doc_id", "n_words", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept", "whole").alias("kept_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    files = warc.write_archives(read_table(spark, base_dir, "pages"), "page_id", "url", "html")
    found = warc.read_archives(files, with_payload=False)
    return found.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to")
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text encoded to ids and decoded again: counts and digests of both."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", bpe.encode_with(vocabulary())("text").alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode_with(vocabulary())("ids").alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", articles.main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components, each of variance one."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", 32)
