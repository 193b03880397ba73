"""Finds benchmark passages in documents by spaced seeds, also where words were replaced.

A mask keeps some of a run's words and ignores the others. The kept words are hashed
together, so two runs meet even if they differ at ignored places. Each hit of a document's
hash among the benchmark's fixes how the two texts line up. The whole benchmark passage is
then compared with the document along that line, word by word, and the stretch with the
most agreement is reported if it is long enough, or else the whole line if four fifths of the
passage agree.

The benchmark is searched in blocks of bounded size, each sent to all tasks. Documents are
neither shuffled nor joined, so a passage that very many of them hold costs no more there
than elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import WordMemory, plain_word

# Each keeps six words. One of them meets an overlap of 13 words with any two words replaced.
MASKS = ["111111", "11101011", "1101000111", "110010100011"]
# Also for passages of up to SHORT words: with these, one meets any of them in which a fifth is replaced.
SHORT_MASKS, SHORT = ["1111", "11011"], 15
# A passage shorter than a mask is found only as it stands, and one shorter than this not at all: it
# can't be told from chance.
LEAST_PASSAGE = 4
# Words that must agree for an overlap to count, or all but a fifth of a shorter passage.
LEAST_WORDS = 12
# Benchmark words that one block holds at most: about 100 MB of seeds in each task.
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22
OVERLAPS = "array<struct<item_id: long, start: long, words: long, agreeing: long>>"


def word_number(word: str) -> int:
    """A 64-bit number for a word, whatever its case and the punctuation around it; 0 if
    nothing else is left of it."""
    plain = plain_word(word).encode()
    return (crc32(plain) << 32 | crc32(plain, 0x5EED)) if plain else 0


def word_numbers(text: str, memory: WordMemory) -> np.ndarray:
    numbers = memory.array(text.split(), np.uint64)
    return numbers[numbers != 0]


def masks_of(words: int) -> list[str]:
    """The masks that find a passage of so many words."""
    if words < len(MASKS[0]):
        return ["1" * words]
    return MASKS + SHORT_MASKS if words <= SHORT else MASKS


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the kept words of every run as long as the mask."""
    runs = max(0, len(words) - len(mask) + 1)
    total = np.full(runs, len(mask), np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1":
            total = (total ^ words[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
    return total


def best_stretch(agrees: np.ndarray) -> tuple[int, int]:
    """The stretch with the highest score, a word that agrees counting 1 and any other -2."""
    total = np.concatenate([[0], np.cumsum(np.where(agrees, 1, -2))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    return int(np.nonzero(gain[: end + 1] == 0)[0][-1]), end


@dataclass
class Block:
    """The seeds of some benchmark passages, in order of their hashes."""

    ids: list[int]
    passages: list[np.ndarray]

    def __post_init__(self) -> None:
        found = [
            np.stack([h := seed_hashes(p, m), np.full(len(h), i, np.uint64), np.arange(len(h), dtype=np.uint64)])
            for i, p in enumerate(self.passages)
            for m in masks_of(len(p))
        ]
        seeds = np.concatenate([np.empty((3, 0), np.uint64), *found], axis=1)
        self.hashes, self.item, self.at = seeds[:, np.argsort(seeds[0], kind="stable")]
        self.masks = sorted({m for p in self.passages for m in masks_of(len(p))})
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def overlaps(self, words: np.ndarray) -> list[dict]:
        """Each passage's longest overlap with a document."""
        lines = set()
        for mask in self.masks:
            hashes = seed_hashes(words, mask)
            for place in np.nonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])[0]:
                low, high = np.searchsorted(self.hashes, hashes[place], "left"), np.searchsorted(self.hashes, hashes[place], "right")
                lines.update((int(self.item[k]), int(place) - int(self.at[k])) for k in range(low, high))
        best: dict[int, dict] = {}
        for item, shift in sorted(lines):
            passage = self.passages[item]
            begin, end = max(0, -shift), min(len(passage), len(words) - shift)
            agrees = passage[begin:end] == words[begin + shift : end + shift]
            first, last = best_stretch(agrees)
            n = int(agrees[first:last].sum())
            if n < LEAST_WORDS and 5 * int(agrees.sum()) >= 4 * len(passage):  # replaced words near the ends
                first, last, n = 0, len(agrees), int(agrees.sum())
            least = min(LEAST_WORDS, 0.8 * len(passage)) if len(passage) >= len(MASKS[0]) else len(passage)
            if n >= least and n > best.get(item, {"agreeing": 0})["agreeing"]:
                best[item] = {"item_id": self.ids[item], "start": begin + first + shift, "words": last - first, "agreeing": n}
        return list(best.values())


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The passages in blocks of at most BLOCK_WORDS words. Equal passages are searched once,
    under their lowest item_id; those under LEAST_PASSAGE words are left out."""
    memory = WordMemory(word_number)
    ids, passages, size = [], [], 0
    once = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    for row in once.orderBy("item_id", "text").toLocalIterator():
        words = word_numbers(row["text"], memory)
        if len(words) < LEAST_PASSAGE:
            continue
        if passages and size + len(words) > BLOCK_WORDS:
            yield Block(ids, passages)
            ids, passages, size = [], [], 0
        ids.append(row["item_id"])
        passages.append(words)
        size += len(words)
    yield Block(ids, passages)


def benchmark_overlaps(text: Column, block: Block) -> Column:
    """The overlaps of a whole text with a block's passages: item_id, the first word and the
    number of words (counting words only, from 0), and how many of them agree. A null or empty
    text has none."""

    @F.pandas_udf(OVERLAPS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = WordMemory(word_number)
        for texts in batches:
            yield pd.Series([block.overlaps(word_numbers(t or "", memory)) for t in texts], dtype=object)

    return search.asNondeterministic()(text)  # or Spark would compute it twice, to leave out empty arrays


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start, words and agreeing of every overlap. Documents without one do not
    appear; repeated documents each do."""
    found = [
        documents.select("doc_id", F.explode(benchmark_overlaps(F.col("text"), block)).alias("o")).select("doc_id", "o.*")
        for block in benchmark_blocks(benchmark)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    for block in benchmark_blocks(benchmark):
        documents = documents.where(F.size(benchmark_overlaps(documents["text"], block)) == 0)
    return documents
