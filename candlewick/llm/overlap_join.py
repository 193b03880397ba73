"""Links texts that share most of their runs of three words, and finds the connected ones.

Two texts link if their common runs make up at least PERCENT of all their runs. The join finds
every link between classes, in three steps:

1. Candidates. Runs are dealt by their hash into cells, one more than the number of runs in which
   two linked texts can differ. So linked texts agree in one whole cell at least and
   meet in that cell's bucket. This holds within a range of sizes; a text near the upper end of its range
   also takes part in the next. An almost empty cell says little about a text and is
   therefore combined with the cells of a second dealing.
2. Families. Every text goes to the most sought-after text it meets. A family's texts form an inverted
   index, which is searched for those with enough of a text's runs (see InvertedIndex).
3. The rest. Buckets that still hold several classes are searched in blocks: each text outside the
   bucket's largest class against all.

Texts with equal sets of runs are one set from the start, however many they are.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import WordMemory, stored
from candlewick.llm.near_duplicates import connected, row_id

SHINGLE, PERCENT = 3, 90
# Sets that are searched together.
SETS_AT_ONCE = 500
# A cell with fewer runs is combined with a second dealing's.
FEW = 2
# Each set's id is joined to its texts under several salts, as one set may have very many texts.
SALTS = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
SKETCH = "struct<n_shingles: long, set_id: binary, buckets: array<long>>"


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, memory: WordMemory) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of words: words end at ASCII white space, and A to
    Z are lower-cased. A text of fewer words has one run, one without words none."""
    words = memory.array((text or "").encode().lower().split(), np.uint64)
    size = min(SHINGLE, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mixed(total + words[i : i + n])
    return np.unique(total)


def size_ranges(largest: int, percent: int) -> list[tuple[int, int]]:
    """Ranges of set sizes as (first size, number of cells), up to that of the largest set."""
    ranges, first = [], 1
    while first <= largest:
        after = max(first + 1, first * 5 // 4)
        ranges.append((first, 2 * (after - 1) * (100 - percent) // (100 + percent) + 1))
        first = after
    return ranges


@lru_cache(maxsize=1000)
def cell_edges(cells: int) -> np.ndarray:
    """Where all cells but the first begin."""
    return np.array([(i << 64) // cells for i in range(1, cells)], np.uint64)


def cell_sums(shingles: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of so many equal ranges of hashes, a hash of the sorted shingles in it and their number."""
    at = np.concatenate([[0], np.searchsorted(shingles, cell_edges(cells)), [len(shingles)]])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])[at]
    return total[1:] - total[:-1], np.diff(at)


def buckets(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Where a set meets every set that it links with."""
    found = []
    for first, cells in reversed(size_ranges(len(shingles) * 100 // percent, percent)):
        if cells > 1:  # else only equal sets link
            number = mixed(np.arange(cells, dtype=np.uint64) + np.uint64(first << 32))
            sums, sizes = cell_sums(shingles, cells)
            own = mixed(sums + number)
            few = sizes < FEW
            found.append(own[~few])
            if few.any():
                second = mixed(cell_sums(np.sort(mixed(shingles ^ ODD)), cells)[0] + number)
                found.append(mixed(own[few][:, None] * ODD + second).ravel())
        if first <= len(shingles):
            break
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


def sketch(text: Column, percent: int) -> Column:
    """Each text's number of distinct runs, a digest of their set, and its buckets."""

    @F.pandas_udf(SKETCH)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = WordMemory(word_hash)
        for texts in batches:
            rows = []
            for text in texts:
                own = shingle_set(text, memory)
                rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), buckets(own, percent)))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "buckets"])

    return find(text)


class InvertedIndex:
    """For each shingle the list of sets that hold it, searched for sets that overlap enough.

    A set links only if it holds at least `least` of the query's shingles. The longest lists are set
    aside, fewer than `least` of them. The short lists are merged with a heap, which leaves the
    sets that occur in enough of them. Only for these are the long lists searched, each by
    bisection, and a set is dropped as soon as too few lists are left.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        held = np.concatenate(sets)
        order = np.argsort(held, kind="stable")
        self.shingles, starts = np.unique(held[order], return_index=True)
        self.ends = np.append(starts, len(held))
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def linked(self, query: np.ndarray) -> np.ndarray:
        """The numbers of all sets that link with the query."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        least = -(-self.percent * len(query) // 100)
        if len(at) < least:
            return np.empty(0, int)
        at = at[np.argsort(self.ends[at + 1] - self.ends[at], kind="stable")]
        lists = [self.holders[self.ends[i] : self.ends[i + 1]] for i in at]
        aside = min(least - 1, int(least / (1 + 0.01 * math.log2(len(lists[-1]) + 1))))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        counts = Counter(heapq.merge(*(each.tolist() for each in short)))
        enough = [(number, n) for number, n in counts.items() if n >= least - aside]
        numbers, found = np.array(enough, int).reshape(-1, 2).T
        for left, each in zip(range(aside, 0, -1), long):
            going = found + left >= least
            if not going.all():
                numbers, found = numbers[going], found[going]
            if not len(numbers):
                break
            place = np.minimum(np.searchsorted(each, numbers), len(each) - 1)
            found = found + (each[place] == numbers)
        return numbers[100 * found >= self.percent * (len(query) + self.sizes[numbers] - found)]


def search(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the texts of one block: key, text, `root` for what is known to be connected, and
    `asks`. Texts with asks = 0 are only found, the others are also searched for. If one asks twice, all
    ask: it comes first, and texts that link with it needn't ask, as every other class does."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        memory, found = WordMemory(word_hash), []
        block = block.sort_values(["asks", "key"], ascending=False)
        if len(block) > 1 and block["asks"].any():
            sets = [shingle_set(text, memory) for text in block["text"]]
            index = InvertedIndex(sets, percent)
            keys, roots, asks = (block[c].to_numpy() for c in ("key", "root", "asks"))
            first = set()
            for i in range(len(block)):
                if asks[i] and i not in first:
                    near = index.linked(sets[i])
                    if asks[i] == 2:
                        first = {*near.tolist()}
                    others = near[roots[near] != roots[i]]
                    found += [(keys[i], key) for key in dict(zip(roots[others], keys[others])).values()]
        return pd.DataFrame(found, columns=["key", "leader"])

    return links


def parts_of(size: Column) -> Column:
    return F.ceil(size / SETS_AT_ONCE).cast("int")


def families(shared: DataFrame) -> DataFrame:
    """shared: key, bucket and the bucket's count. key, family and part: each key beside the key that
    meets most others in the buckets they share. A family's namesake is in each of its parts and asks first."""
    wanted = stored(shared.join(shared.groupBy("key").agg(F.sum("count").alias("wanted")), "key"), "wanted")
    leaders = wanted.groupBy("bucket").agg(F.max(F.struct("wanted", "key")).alias("leader"))
    own = wanted.join(leaders, "bucket").groupBy("key").agg(F.max("leader")["key"].alias("family"))
    sizes = own.groupBy("family").agg(parts_of(F.count(F.lit(1))).alias("parts"))
    placed = own.join(sizes, "family").selectExpr("key", "family", "pmod(hash(key), parts) AS part", "1 AS asks")
    return placed.union(sizes.selectExpr("family", "family", "explode(sequence(0, parts - 1))", "2"))


def divided_buckets(shared: DataFrame, roots: DataFrame, homes: DataFrame) -> DataFrame:
    """Blocks of the buckets that hold several classes and were not searched whole as part of one family: each
    text outside the largest class asks once in a block with each part of the bucket."""
    members = stored(shared.join(roots, "key").join(homes, "key", "left"), "bucket-members")
    classes = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"), F.min("home").alias("low"), F.max("home").alias("high"), F.count("home").alias("known"))
    divided = classes.groupBy("bucket").agg(
        F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("size"), F.sum("known").alias("known")
    ).where("roots > 1 AND NOT (low = high AND known = size)")
    placed = members.join(divided, "bucket").select(
        "bucket", "key", "root", (F.col("root") != F.col("main.root")).alias("outside"), parts_of(F.col("size")).alias("all_parts"), parts_of(F.col("size") - F.col("main.n")).alias("outside_parts")
    )
    met = "transform(sequence(0, outside_parts - 1), i -> struct(i, pmod(hash(key), all_parts) AS j, 0 AS asks))"
    asking = "transform(sequence(0, all_parts - 1), j -> struct(pmod(hash(key), outside_parts) AS i, j, 1 AS asks))"
    blocks = placed.selectExpr("bucket", "key", "root", f"inline(if(outside, concat({met}, {asking}), {met}))")
    return blocks.groupBy("bucket", "i", "j", "key", "root").agg(F.max("asks").alias("asks"))


def linked_sets(documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every document's row (at, n_shingles, set_id), and every set's (set_id, component)."""
    texts = documents.select(row_id(F.col("doc_id")).alias("at"), "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(texts.select("at", "text_hash", sketch(F.col("text"), percent).alias("s")).select("at", "text_hash", "s.*"), "shingle-sets")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("at", "text_hash", "buckets")).alias("r"))
    sets = stored(sets.select(F.monotonically_increasing_id().alias("key"), "set_id", "r.*"), "distinct-sets")

    each = sets.select("key", F.explode("buckets").alias("bucket"))
    # Most buckets hold one set. Counting within the bucket moves these many rows only once.
    met = stored(each.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("count > 1"), "met-in-buckets")
    held = met.groupBy("bucket", "count").agg(F.bit_xor(F.xxhash64("key")).alias("mix"), F.min("key").alias("low"), F.max("key").alias("high"))
    # Of buckets with the same members one is enough.
    held = held.groupBy("count", "mix", "low", "high").agg(F.min("bucket").alias("bucket"))
    shared = stored(met.join(held.select("bucket"), "bucket", "left_semi"), "shared-buckets")
    wanted = shared.select("key").distinct().join(sets.select("key", "at", "text_hash"), "key")
    whole = stored(texts.join(wanted, ["at", "text_hash"]).dropDuplicates(["key"]).select("key", "text"), "candidate-texts")

    placed = stored(families(shared), "families")
    once = placed.groupBy("family", "part", "key").agg(F.max("asks").alias("asks"))
    blocks = once.join(whole, "key").withColumn("root", F.col("key")).groupBy("family", "part")
    found = stored(blocks.applyInPandas(search(percent), "key long, leader long"), "family-links")
    roots = connected(found)
    every = shared.select("key").distinct().join(roots, "key", "left").select("key", F.coalesce("root", "key").alias("root"))
    homes = placed.where("asks = 1").select("key", F.xxhash64("family", "part").alias("home"))
    blocks = stored(divided_buckets(shared, every, homes), "divided-buckets")
    more = blocks.join(whole, "key").groupBy("bucket", "i", "j").applyInPandas(search(percent), "key long, leader long")
    roots = connected(found.union(more))

    classes = sets.select("key", "set_id", "at").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    lowest = classes.groupBy("root").agg(F.min("at").alias("component"))
    return rows.select("at", "n_shingles", "set_id"), stored(classes.join(lowest, "root").select("set_id", "component"), "set-classes")


def components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the lowest doc_id reachable by links, for every document.

    A null or blank text has no runs and is its own component. Repeated rows are linked with each other. A null
    doc_id counts as the lowest and stays null. Other columns are ignored; an empty table gives an empty result.
    """
    rows, sets = linked_sets(documents, percent)
    salted = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    named = rows.withColumn("salt", F.pmod(F.hash("at"), F.lit(SALTS))).join(salted, ["set_id", "salt"], "left")
    known = lambda c: F.when(c != -(1 << 63), c)
    return named.select(known(F.col("at")).alias("doc_id"), "n_shingles", known(F.coalesce("component", "at")).alias("component_id"))
