"""Scores documents by the difference of two language models' losses.

Both models are bigram models over the tokenizer's whole vocabulary, smoothed alike. The target
model is counted on the documents that are wanted more of, the background model on all documents.
A text that the target model predicts better than the background model is typical of the
wanted documents rather than merely easy to predict.

Every pair of neighbouring tokens in the corpus is counted and keeps its own loss in both models,
in a table that grows with the corpus. Pairs that make up more than a given share of the corpus
are few, whatever its size: tasks hold their losses in memory. The rest are joined to the table,
where no pair is frequent enough to make one task's work large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored
from candlewick.llm.tokens import ID, text_tokens

# Weight of a token's overall frequency within its frequency after a given token.
SMOOTHING = 20.0
# A pair is common if it makes up more than one in so many pairs of the corpus, so there are fewer than that.
COMMON = 1_000_000
PAIRS_AT_ONCE = 1_000_000
KNOWN = "struct<tokens: long, target: double, background: double, rare: array<long>>"


def token_ids(text: Column, tokenizer: str) -> Column:
    """A text's token ids, four bytes each; none for a null or empty text."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_tokens(tokenizer).ids(t or "").tobytes() for t in texts], dtype=object)

    return encode(text)


def token_pairs(ids: bytes, start: int) -> np.ndarray:
    """Each token of a text with the one before it, as one number: the earlier token's id times
    2^32, plus the token's. Before the first token stands `start`."""
    tokens = np.frombuffer(ids, ID).astype(np.int64)
    return np.concatenate([[start], tokens])[: len(tokens)] << 32 | tokens


def count_pairs(texts: DataFrame, start: int) -> DataFrame:
    """pair, total and wanted: how often each pair occurs in all texts and in those whose
    column `wanted` is true."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def summed(pairs: list[np.ndarray], wanted: list[bool]) -> pd.DataFrame:
            own, where = np.unique(np.concatenate(pairs), return_inverse=True)
            weight = np.repeat(np.array(wanted, float), [len(p) for p in pairs])
            return pd.DataFrame({"pair": own, "total": np.bincount(where), "wanted": np.bincount(where, weight).astype(np.int64)})

        pairs, wanted, size = [], [], 0
        for batch in batches:
            for ids, want in zip(batch["ids"], batch["wanted"]):
                pairs.append(token_pairs(ids, start))
                wanted.append(bool(want))
                size += len(pairs[-1])
                if size > PAIRS_AT_ONCE:
                    yield summed(pairs, wanted)
                    pairs, wanted, size = [], [], 0
        if size:
            yield summed(pairs, wanted)

    marked = texts.select("ids", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counted = marked.mapInPandas(count, "pair long, total long, wanted long")
    return counted.groupBy("pair").agg(F.sum("total").alias("total"), F.sum("wanted").alias("wanted"))


def pair_losses(counts: DataFrame, vocabulary: int, common: int) -> DataFrame:
    """pair, its losses `target` and `background`, and whether it is common."""
    counts = counts.withColumns({"before": F.shiftright("pair", 32), "token": F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))})
    size = counts.agg(F.sum("total")).first()[0] or 0
    # Both have at most one row for each token of the vocabulary.
    tokens = counts.groupBy("token").agg(((F.sum("total") + 1) / (size + vocabulary)).alias("share"))
    after = counts.groupBy("before").agg(F.sum("total").alias("total_after"), F.sum("wanted").alias("wanted_after"))
    joined = counts.join(F.broadcast(tokens), "token").join(F.broadcast(after), "before")

    def loss(times: str) -> Column:
        return -F.log((F.col(times) + SMOOTHING * F.col("share")) / (F.col(f"{times}_after") + SMOOTHING))

    return joined.select("pair", loss("wanted").alias("target"), loss("total").alias("background"), (F.col("total") * common > size).alias("common"))


def common_losses(ids: Column, losses: DataFrame, start: int) -> Column:
    """A text's number of tokens, the summed losses of its common pairs, and its other pairs."""
    table = losses.where("common").select("pair", "target", "background").toPandas().sort_values("pair")
    known = np.append(table["pair"].to_numpy(np.int64), np.iinfo(np.int64).max)  # the last stands for any higher pair
    target, background = (table[c].to_numpy(np.float32) for c in ("target", "background"))

    @F.pandas_udf(KNOWN)
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                pairs = token_pairs(t, start)
                at = np.searchsorted(known, pairs)
                found = known[at] == pairs
                at = at[found]
                rows.append((len(pairs), target[at].sum(dtype=float), background[at].sum(dtype=float), pairs[~found]))
            yield pd.DataFrame(rows, columns=["tokens", "target", "background", "rare"])

    return look_up(ids)


def loss_differences(documents: DataFrame, wanted: DataFrame, tokenizer: str, common: int = COMMON) -> DataFrame:
    """doc_id, tokens, target_loss, background_loss and their difference, `score`, for every row
    of documents: the lower, the more typical of the wanted documents. The losses are a token's
    mean, and 0 for a null or empty text. wanted: the doc_ids of the wanted documents; without
    any, the target model knows only how frequent each token is. common: see COMMON; it changes
    how the work is done, not the losses."""
    vocabulary = text_tokens(tokenizer).tokenizer.get_vocab_size()
    start = vocabulary  # the start of a text is numbered after the last token
    encoded = documents.select("doc_id", token_ids(F.col("text"), tokenizer).alias("ids"), F.monotonically_increasing_id().alias("row"))
    texts = stored(encoded, "token-ids")
    # Merged at every size: a plan that starts to move the texts only at some size is hard to plan for.
    marks = wanted.select("doc_id").distinct().withColumn("wanted", F.lit(True)).hint("merge")
    counts = stored(count_pairs(texts.where(F.length("ids") > 0).join(marks, "doc_id", "left"), start), "token-pairs")
    losses = stored(pair_losses(counts, vocabulary, common), "pair-losses")

    scored = stored(texts.select("row", "doc_id", common_losses(F.col("ids"), losses, start).alias("l")).select("row", "doc_id", "l.*"), "common-losses")
    others = losses.where("NOT common").select("pair", F.col("target").alias("t"), F.col("background").alias("b")).hint("merge")
    rare = scored.select("row", F.explode("rare").alias("pair")).join(others, "pair").groupBy("row").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))

    def mean(known: str, rest: str) -> Column:
        return (F.col(known) + F.coalesce(rest, F.lit(0.0))) / F.greatest("tokens", F.lit(1))

    both = scored.drop("rare").join(rare.hint("merge"), "row", "left")
    means = both.select("doc_id", "tokens", mean("target", "t").alias("target_loss"), mean("background", "b").alias("background_loss"))
    return means.withColumn("score", F.col("target_loss") - F.col("background_loss"))
