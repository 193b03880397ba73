"""Classes of near-duplicate texts from consistent weighted samples of their shingles.

A text is a weighted set of its runs of five words: how often a run occurs, less if very many
documents hold it. Each consistent weighted sample picks one run so that two texts pick
the same with a probability of exactly their weighted Jaccard similarity. ROWS samples form a
band, and texts that share a band are candidates.

Within a band's bucket, every text is first compared with one leader, the text that meets most
others across all its buckets. Texts that merely share a frequent passage meet in buckets too,
under leaders they have nothing to do with. So texts are also grouped by each two buckets they
share, where such chance company is rare. Pairs that reach the threshold by their whole texts
are links, and the connected texts are a class.

This joins most near copies by as many comparisons as there are texts. Then every pair that shares
a bucket and is still in different classes is compared too, a block of texts against another at a
time. Copies of a text share its class from the start and are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import WordMemory, stored

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 10, 3
# Texts of a bucket in a block, about: one task holds two blocks at a time.
TEXTS_AT_ONCE = 500
# A run of words is frequent if this share of documents holds it. Only frequent runs weigh less,
# down to 1 - DAMPING if all hold them: more would part near copies of which there are many.
FREQUENT, DAMPING = 0.01, 0.25
# Runs are first counted in 2 ** CELL_BITS cells, by the highest bits of their hashes.
CELL_BITS = 18
CELL_SHIFT = np.uint64(64 - CELL_BITS)
# Runs that a task holds at a time to count them one by one.
RUNS_COUNTED_AT_ONCE = 1_000_000
# Runs of one text that are sampled together, which bounds the memory for very long texts.
RUNS_AT_ONCE = 20_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

# The random numbers of the samples, by bits of a run's hash: r and c are gamma distributed with
# shape 2, b is uniform.
_draw = np.random.default_rng(20240229)
GAMMA_R = _draw.gamma(2, size=1 << 12).astype(np.float32)
LOG_C = np.log(_draw.gamma(2, size=1 << 16)).astype(np.float32)
SAMPLE_KEYS = _draw.integers(1, 1 << 63, size=(BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)


def word_hash(word: str) -> int:
    raw = word.encode()
    return crc32(raw) << 32 | crc32(raw, 0x5EED)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * GOLDEN
    return values ^ (values >> np.uint64(29))


def run_hashes(text: str, memory: WordMemory) -> np.ndarray:
    """The hashes of a text's runs of words as they stand. A text of fewer words has one run; an
    empty text has none."""
    words = memory.array(text.split(), np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + words[i : i + n]) * GOLDEN
        total ^= total >> np.uint64(32)
    return total


def shingles(text: str, memory: WordMemory) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct runs of words, in order of their hashes, and how often each occurs."""
    return np.unique(run_hashes(text, memory), return_counts=True)


def crowded_cells(texts: DataFrame, least: float) -> np.ndarray:
    """Which of the cells that runs fall into by their hash hold at least so many runs. Each task adds
    up all its texts first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, cells = WordMemory(word_hash), np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(cells, (run_hashes(text, memory) >> CELL_SHIFT).astype(np.int64), 1)
        held = np.nonzero(cells)[0]
        yield pd.DataFrame({"cell": held, "n": cells[held]})

    counts = texts.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    crowded = np.zeros(1 << CELL_BITS, bool)
    crowded[counts.where(F.col("n") >= least).toPandas()["cell"].to_numpy(int)] = True
    return crowded


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The runs that at least the share FREQUENT of documents hold, in order of their hashes, and
    their weights. There are at most 1 / FREQUENT times as many as an average document has.

    A run that is frequent makes its cell crowded, so only the runs of crowded cells are counted one by
    one. The counts are exact, however the documents are partitioned."""
    total = texts.count()
    least = max(3, FREQUENT * total)
    crowded = crowded_cells(texts, least)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, held, size = WordMemory(word_hash), [np.empty(0, np.uint64)], 0

        def counted() -> pd.DataFrame:
            runs, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"run": runs.view(np.int64), "n": n})

        for batch in batches:
            for text in batch["text"]:
                runs = run_hashes(text, memory)
                held.append(np.unique(runs[crowded[runs >> CELL_SHIFT]]))
                size += len(held[-1])
                if size >= RUNS_COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = texts.select("text").mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= least).toPandas()
    runs = rows["run"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(runs)
    share = np.log(rows["n"].to_numpy(float)[order] / max(1, total) / FREQUENT) / np.log(1 / FREQUENT)
    return runs[order], 1 - DAMPING * np.clip(share, 0, 1)


class Weigher:
    """Turns texts into weighted runs."""

    def __init__(self, frequent: tuple[np.ndarray, np.ndarray]):
        self.runs, self.weights = frequent
        self.memory = WordMemory(word_hash)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        runs, counts = shingles(text, self.memory)
        weights = counts.astype(float)
        if len(self.runs) and len(runs):
            at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
            weights *= np.where(self.runs[at] == runs, self.weights[at], 1.0)
        return runs, weights


def weighted_samples(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BANDS x ROWS consistent weighted samples, each as a hash of the run and its level."""
    samples, lowest = np.zeros(BANDS * ROWS, np.uint64), np.full(BANDS * ROWS, np.inf)
    every = np.arange(BANDS * ROWS)
    for i in range(0, len(runs), RUNS_AT_ONCE):
        part = runs[i : i + RUNS_AT_ONCE]
        own = part * SAMPLE_KEYS
        own ^= own >> np.uint64(32)
        own *= GOLDEN
        r = GAMMA_R[own >> np.uint64(52)]
        b = ((own >> np.uint64(36)) & np.uint64(0xFFFF)).astype(np.float32) / 65536
        level = np.floor(np.log(weights[i : i + RUNS_AT_ONCE]).astype(np.float32) / r + b)
        height = LOG_C[(own >> np.uint64(20)) & np.uint64(0xFFFF)] - r * (level - b + 1)
        best = height.argmin(axis=1)
        better = height[every, best] < lowest
        lowest = np.where(better, height[every, best], lowest)
        samples = np.where(better, mixed(part[best] + level[every, best].astype(np.int64).view(np.uint64)), samples)
    return samples


def band_values(text: Column, frequent: tuple[np.ndarray, np.ndarray]) -> Column:
    """A text's bands as an array of longs; none for an empty text."""

    @F.pandas_udf("array<long>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weigh, number = Weigher(frequent), np.arange(BANDS, dtype=np.uint64)
        for texts in batches:
            found = []
            for t in texts:
                runs, weights = weigh(t)
                total = number
                for row in weighted_samples(runs, weights).reshape(BANDS, ROWS).T:
                    total = mixed(total * GOLDEN + row)
                found.append(total.view(np.int64) if len(runs) else np.empty(0, np.int64))
            yield pd.Series(found, dtype=object)

    return bands(text)


def similarity(one: Column, other: Column, frequent: tuple[np.ndarray, np.ndarray]) -> Column:
    """The weighted Jaccard similarity of two whole texts."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weigh = Weigher(frequent)
        last, leader = None, None
        for ones, others in batches:
            found = []
            for a, b in zip(ones, others):
                if b != last:  # many texts in a row have the same leader
                    last, leader = b, weigh(b)
                runs, weights = weigh(a)
                _, i, j = np.intersect1d(runs, leader[0], assume_unique=True, return_indices=True)
                shared = np.minimum(weights[i], leader[1][j]).sum()
                found.append(shared / (weights.sum() + leader[1].sum() - shared))
            yield pd.Series(found, dtype=float)

    return compare(one, other)


def leader_pairs(rows: DataFrame, popularity: DataFrame) -> DataFrame:
    """rows: key and bucket. Each key with the most popular other key of each of its buckets."""
    ranked = rows.join(popularity, "key")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("popularity", "key"))["key"].alias("leader"), F.count(F.lit(1)).alias("size"))
    return rows.join(leaders.where("size > 1"), "bucket").where("key != leader").select("key", "leader")


def shared_bands(texts: DataFrame) -> DataFrame:
    """texts: key and bands. Each key with its buckets that hold others too, and their count."""
    each = texts.select("key", F.explode("bands").alias("bucket"))
    return each.join(each.groupBy("bucket").count().where("count > 1"), "bucket")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """The pairs (key, leader) to compare first, each once."""
    popularity = stored(shared.groupBy("key").agg(F.sum("count").alias("popularity")), "popularity")
    crowded = shared.where("count > 2").groupBy("key").agg(F.sort_array(F.collect_set("bucket")).alias("b"))
    both = F.flatten(F.transform("b", lambda x, i: F.transform(F.slice("b", i + 2, BANDS), lambda y: F.xxhash64(x, y))))
    pairs = leader_pairs(shared.select("key", "bucket"), popularity)
    return pairs.union(leader_pairs(crowded.select("key", F.explode(both).alias("bucket")), popularity)).distinct()


def block_links(weigh: Weigher, threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares every text of a block that is `outside` with every other row's text, and returns one
    link to each root that it reaches."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        outside, others, links = block[block["outside"]], block[~block["outside"]], []
        if len(outside) and len(others):
            keys, roots = others["key"].to_numpy(), others["root"].to_numpy()
            weighed = [weigh(t) for t in others["text"]]
            starts = np.cumsum([0, *(len(runs) for runs, _ in weighed[:-1])])
            known, column = np.unique(np.concatenate([runs for runs, _ in weighed]), return_inverse=True)
            weight = np.concatenate([weights for _, weights in weighed])
            total, own = np.add.reduceat(weight, starts), np.zeros(len(known))
            for key, root, text in zip(outside["key"], outside["root"], outside["text"]):
                runs, weights = weigh(text)
                at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                held = known[at] == runs
                own[at[held]] = weights[held]
                shared = np.add.reduceat(np.minimum(own[column], weight), starts)
                own[at[held]] = 0
                near = (shared / (weights.sum() + total - shared) >= threshold) & (roots != root)
                links += [(key, leader) for leader in dict(zip(roots[near], keys[near])).values()]
        return pd.DataFrame(links, columns=["key", "leader"])

    return compare


def parted_blocks(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """roots: key and root. The texts of each bucket with several roots in blocks (bucket, i, j), so
    that each text outside the bucket's largest class, `outside`, meets every text of the bucket.
    A bucket of two texts has no pair left to compare."""
    members = stored(shared.where("count > 2").join(roots, "key"), "bucket-members")
    sizes = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    parts = members.join(largest, "bucket").selectExpr(
        "*",
        f"cast(ceil(count / {TEXTS_AT_ONCE}) AS int) AS all_parts",
        f"cast(ceil((count - main.n) / {TEXTS_AT_ONCE}) AS int) AS outside_parts",
    )
    met = "transform(sequence(0, outside_parts - 1), i -> struct(i, pmod(hash(key), all_parts) AS j, false AS outside))"
    meets = "transform(sequence(0, all_parts - 1), j -> struct(pmod(hash(key), outside_parts) AS i, j, true AS outside))"
    placed = parts.selectExpr("bucket", "key", "root", f"explode(if(root = main.root, {met}, concat({met}, {meets}))) AS b")
    return placed.select("bucket", "key", "root", "b.*")


def connected(links: DataFrame) -> DataFrame:
    """links: key and leader. Every linked key with `root`, the lowest key it is connected to.

    Rounds of two steps bring each key's neighbours to its lowest one, until nothing changes;
    the number of rounds grows with the logarithm of the number of keys."""
    edges = stored(links.select(F.greatest("key", "leader").alias("key"), F.least("key", "leader").alias("root")).distinct(), "links")
    state = None
    while True:
        either = edges.union(edges.select("root", "key"))
        lowest = either.groupBy("key").agg(F.least(F.min("root"), F.col("key")).alias("low"))
        up = either.where("root > key").join(lowest, "key").select(F.col("root").alias("key"), F.col("low").alias("root")).distinct()
        lowest = up.groupBy("key").agg(F.min("root").alias("low"))
        down = up.join(lowest, "key").select("root", "low").where("root != low").union(lowest)
        edges = stored(down.toDF("key", "root").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("key", "root"))).first()
        if now == state:
            return edges
        state = now


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def row_id(doc_id: Column) -> Column:
    """The doc_id, or the lowest number for a null one, so that it can be joined on."""
    return F.coalesce(doc_id, F.lit(-(1 << 63)))


def classify(documents: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The rows of documents (key, at) and the distinct texts (key, at, root): `key` stands for a
    text, `at` for a doc_id, in the second table the text's lowest. Texts of one class share
    a root."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    frequent = frequent_shingles(texts)
    keyed = texts.select(text_key(F.col("text")).alias("key"), row_id(F.col("doc_id")).alias("at"), "text")
    rows = stored(keyed.select("key", "at", band_values(F.col("text"), frequent).alias("bands")), "text-bands")
    distinct = stored(rows.groupBy("key").agg(F.min("at").alias("at"), F.first("bands").alias("bands")), "distinct-texts")

    def classes(roots: DataFrame) -> DataFrame:
        return distinct.select("key", "at").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))

    shared = stored(shared_bands(distinct), "shared-bands")
    pairs = stored(candidate_pairs(shared), "candidate-pairs")
    # Every text that shares a bucket is in one of these pairs.
    wanted = pairs.select("key").union(pairs.select("leader")).distinct().join(distinct.select("key", "at"), "key")
    whole = stored(keyed.join(wanted, ["key", "at"], "left_semi").dropDuplicates(["key", "at"]).select("key", "text"), "candidate-texts")
    compared = pairs.join(whole, "key").join(whole.toDF("leader", "leader_text"), "leader")
    roots = connected(compared.where(similarity(F.col("text"), F.col("leader_text"), frequent) >= threshold).select("key", "leader"))
    blocks = stored(parted_blocks(shared, classes(roots).select("key", "root")), "parted-blocks")
    in_blocks = blocks.join(whole, "key").groupBy("bucket", "i", "j")
    more = in_blocks.applyInPandas(block_links(Weigher(frequent), threshold), "key string, leader string")
    roots = connected(roots.toDF("key", "leader").union(more))
    return rows.select("key", "at"), stored(classes(roots), "text-classes")


def duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and class_id, the lowest doc_id of the document's class, for every document.
    Null and empty texts are copies of each other. A null doc_id stays null."""
    rows, texts = classify(documents, threshold)
    named = texts.join(texts.groupBy("root").agg(F.min("at").alias("class_id")), "root").select("key", "class_id")
    known = lambda c: F.when(F.col(c) != -(1 << 63), F.col(c))
    return rows.join(named, "key").select(known("at").alias("doc_id"), known("class_id").alias("class_id"))


def one_per_class(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, of which the lowest doc_id of each class stays. Of
    rows with the same doc_id and text one stays."""
    _, texts = classify(documents, threshold)
    kept = texts.groupBy("root").agg(F.min(F.struct("at", "key")).alias("k")).select(F.col("k.key").alias("_key"), F.col("k.at").alias("_at"))
    marked = documents.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("_key"), row_id(F.col("doc_id")).alias("_at"))
    # Merged at every size, as the kept rows outgrow any broadcast; repeats then go without another shuffle.
    return marked.join(kept.hint("merge"), ["_key", "_at"], "left_semi").dropDuplicates(["_key", "_at"]).select("row.*")
