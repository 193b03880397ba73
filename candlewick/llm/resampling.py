"""Draws the documents that look most like a target, with chance in proportion to likeness.

Every word, or run of words, falls into one of BUCKETS buckets. A bucket's gain is the logarithm of how much more of
the target's features than of the corpus's it holds. A document's weight is the mean gain of
its features. Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, in proportion to their importance. Noise comes from a hash of the
doc_id, so a draw can be repeated. Gains are one array that scores whole texts, and the order of
the sums comes from a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import WordMemory, stored
from candlewick.llm.radix_sort import ranked

BUCKETS = 10_000
# Bytes of a word: digits, letters and everything beyond ASCII. All others part words.
PARTING = bytes(b for b in range(128) if not chr(b).isalnum())
SPACES = bytes.maketrans(PARTING, b" " * len(PARTING))


class Features:
    """The buckets of a text's runs of 1 to `longest` words, and how many words it has."""

    def __init__(self, longest: int):
        self.longest = longest
        self.buckets = WordMemory(lambda run: crc32(run) % BUCKETS)

    def __call__(self, text: str | None) -> tuple[np.ndarray, int]:
        words = (text or "").encode().lower().translate(SPACES).split()
        runs = list(words)
        for size in range(2, self.longest + 1):
            runs += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        return self.buckets.array(runs, np.int64), len(words)


def bucket_counts(texts: DataFrame, longest: int) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, total = Features(longest), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(features(text)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.nonzero(total)[0], "n": total[total > 0]})

    counts = [0] * BUCKETS
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, each count raised by one."""
    size, wanted = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((t + 1) * size) / float((s + 1) * wanted))) for s, t in zip(corpus, target)])


def weigh(text: Column, gains: np.ndarray, longest: int) -> Column:
    """n_features, words, and as weight the mean gain of all features, rounded down."""

    @F.pandas_udf("struct<n_features: long, words: long, weight: long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = Features(longest)
        for texts in batches:
            rows = []
            for text in texts:
                buckets, words = features(text)
                rows.append((len(buckets), words, int(gains[buckets].sum()) // max(1, len(buckets))))
            yield pd.DataFrame(rows, columns=["n_features", "words", "weight"])

    return score(text)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that a key and a seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document. Of those with at least
    least_words words, the given share has a rank: 1 for the highest score, the smaller doc_id first of equal ones.

    A null text has no words and a document without features has weight 0. A null doc_id counts as the smallest.
    Repeated rows count, and are drawn, one by one. Empty tables are allowed on both sides.
    """
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    scored = documents.select("doc_id", weigh(F.col("text"), gains, longest).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score")
    )
    scored = stored(scored, "document-weights")
    eligible = scored.where(F.col("words") >= least_words)
    n, top = eligible.agg(F.count(F.lit(1)), F.max("score")).first()
    keyed = eligible.select("*", (F.lit(top or 0) - F.col("score")).alias("_below"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"))
    order = ranked(keyed, ["_below", "_id"])
    drawn = order.withColumn("rank", F.when(F.col("rank") <= percent * n // 100, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    others = scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(columns).union(others.select(columns))
