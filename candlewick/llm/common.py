"""What several of these operators share: stored tables, bounded label samples and a
bounded memory of what a word maps to."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import fresh_run_dir

EDGE_MARKS = string.punctuation + "¡¿«»“”„‘’…–—"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes df once to the cluster's shared folder and reads it back. Later steps start
    from the files, so a lost executor costs no earlier step."""
    path = fresh_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_remainder(key: Column, divisor: int) -> Column:
    """crc32 of a key written as text, modulo divisor; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def one_label(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label, one row per document: of several labels the highest holds, and
    rows without a label or a doc_id are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def label_sample(labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """At most rows_per_class labelled documents of each class, those with the lowest
    hash of their doc_id: the same ones in every run, and few enough to broadcast."""
    each = one_label(labels, label)
    parts = [each.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for k in (0, 1)]
    return parts[0].unionByName(parts[1])


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """doc_id, label and text of a label_sample's documents: one row for each, however often the table
    repeats it. Null texts count as empty."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    met = texts.join(F.broadcast(label_sample(labels, label, rows_per_class)), "doc_id")
    return met.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def plain_word(word: str) -> str:
    """The word in lower case without the punctuation around it."""
    return word.lower().strip(EDGE_MARKS)


class WordMemory(dict):
    """Remembers what a function gives for a word. It starts afresh at `limit` words, so
    memory stays bounded however large the vocabulary is."""

    def __init__(self, function: Callable[[str], object], limit: int = 150_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.function(word)
        return value

    def array(self, words: list[str], kind: type) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), kind, len(words))


def take_places(rows: DataFrame, cell: str, order: Column, places: DataFrame) -> DataFrame:
    """Adds to each row `rank`, its number from 0 in its cell, and `place`, the last of the
    cell's places that starts at or before that rank.

    places: the cell column and `places`, an array of structs that lead with `first`, in
    ascending order. Cells are small shares of the table, so no task sorts a large one.
    """
    rank = F.row_number().over(Window.partitionBy(cell).orderBy(order)) - 1
    placed = rows.withColumn("rank", rank.cast("long")).join(places, cell)
    return placed.withColumn("place", F.element_at(F.filter("places", lambda p: p["first"] <= F.col("rank")), -1)).drop("places")
