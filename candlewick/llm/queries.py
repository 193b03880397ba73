"""The subpackage's queries: each applies one operator, with production parameters, to its
whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import contamination, language_model, near_duplicates, overlap_join, packing, quality, resampling, shards, toxicity, url_filter, vector_codes
from candlewick.llm.common import stored, text_remainder
from candlewick.llm.tokens import default_tokenizer

# Host, path and action of each rule that page urls are judged by.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, action)
"""
LABEL_SALTS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its url's host and path, the URL rule that decides and the verdict."""
    judged = url_filter.judge_urls(table(spark, folder, "pages"), spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.assign_shards(rows, "doc_id", 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in token sequences of at most 2048 ids."""
    return packing.packed_documents(table(spark, folder, "documents"), default_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity. Documents whose doc_id has remainder 0 are held out: the
    model is fitted without their labels."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(text_remainder(F.col("doc_id"), 5) != 0))
    scored = documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", *judged(F.col("found.score"), 5, 0), F.col("found.spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality. Documents whose doc_id has remainder 1 are held out: the
    model is fitted without their labels."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(documents, labels.where(text_remainder(F.col("doc_id"), 3) != 1))
    scored = documents.select("doc_id", quality.quality(F.col("text"), model).alias("score"))
    return scored.select("doc_id", *judged(F.col("score"), 3, 1))


def judged(score: Column, divisor: int, remainder: int) -> list[Column]:
    """Whether the row is held out, its score, and 1 for a score of at least one half."""
    held_out = F.coalesce(text_remainder(F.col("doc_id"), divisor) == remainder, F.lit(False))
    return [held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")]


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, also with words replaced."""
    return contamination.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def loss_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How typical every document is of those labelled as good, by two language models."""
    good = table(spark, folder, "labels").where(F.col("quality") == 1)
    return language_model.loss_differences(table(spark, folder, "documents"), good, default_tokenizer())


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates.duplicate_classes(table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lowest doc_id that is connected to it by texts sharing nine tenths
    of their runs of three words."""
    return overlap_join.components(table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by how much its words look like the benchmark's, and the tenth of the
    documents that is drawn by these weights, ranked."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code and error, its label's total error, and a digest of the codebooks."""
    coded, books = vector_codes.compress(table(spark, folder, "embeddings"))
    coded = stored(coded, "coded-vectors").withColumn("salt", F.pmod(F.hash("vec_id"), F.lit(LABEL_SALTS)))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    # One label may hold most vectors, so each total is there once a salt.
    totals = totals.select(F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1))).alias("part"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("part")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
