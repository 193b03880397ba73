"""Turns raw documents into packed training sequences, one stage after the other.

Every stage works on all documents that the one before kept, written as Parquet and read
again. The first four return documents with their original columns, the last the pieces
of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import contamination, near_duplicates, packing, quality, toxicity
from candlewick.llm.common import stored
from candlewick.llm.queries import table
from candlewick.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on their labels, doesn't reject."""
    model = quality.fit_quality(documents, table(spark, folder, "labels"))
    return documents.where(quality.quality(F.col("text"), model) >= 0.5)


def keep_harmless(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in which no token is more likely toxic than not."""
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"))
    return documents.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def keep_distinct(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.one_per_class(documents)


def keep_unseen(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return contamination.without_overlaps(documents, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.packed_documents(documents, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the folder's documents after all stages."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
