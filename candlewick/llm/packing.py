"""Packs documents into token sequences of a fixed length by cutting stock.

A document's tokens are cut into full pieces of the sequence length and one rest. How many
rests of each length there are is a histogram of at most length / UNIT classes. Filling
sequences from it is the cutting-stock problem: a linear program chooses how often to use
each pattern (so many rests of these classes in one sequence), and a knapsack over the
program's prices finds the next pattern worth adding, until none is. Whole numbers of those
patterns, and a first-fit packing of the few rests left over, then say where the first,
second, ... rest of each class goes. Spark ranks the pieces and places them. Only the
histogram and the patterns reach the driver, and their size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import stored, take_places
from candlewick.llm.tokens import ID, text_tokens

SEQUENCE = 2048
END_ID = 1
# Lengths are rounded up to a multiple of this within the linear program.
UNIT = 16
# Cells that each class is split into at least, and pieces in a cell, about, beyond that: a frequent
# length, such as that of full pieces, is spread over as many tasks as it needs.
SPLITS, PIECES_PER_CELL = 64, 100_000
# A cell's number is its class times this, and its number within the class.
CLASS = 1 << 32
PLACE = "cell long, places array<struct<first: long, sequence: long, each: long>>"


def token_pieces(text: Column, tokenizer: str, length: int = SEQUENCE) -> Column:
    """The text's pieces: an array of (start, length, ids), ids as little-endian unsigned
    32-bit numbers. Every text ends with END_ID, so a null or empty one has a single token."""

    @F.pandas_udf("array<struct<start: long, length: long, ids: binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = text_tokens(tokenizer)
        end = np.array([END_ID], ID)
        for texts in batches:
            found = []
            for t in texts:
                ids = np.concatenate([tokens.ids(t or ""), end])
                found.append([{"start": i, "length": len(part := ids[i : i + length]), "ids": part.tobytes()} for i in range(0, len(ids), length)])
            yield pd.Series(found)

    return cut.asNondeterministic()(text)  # or Spark would compute it twice, to leave out empty arrays


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The fill of one sequence with the highest total price: an unbounded knapsack."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        fits = sizes <= space
        if fits.any():
            worth = np.where(fits, best[np.maximum(space - sizes, 0)] + prices, -1)
            i = int(worth.argmax())
            if worth[i] > best[space] + 1e-12:
                best[space], last[space] = worth[i], i
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return best[room], pattern


def cutting_patterns(counts: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (class: how many) and how many sequences follow each. counts: pieces by
    class, a class being a length in units; room: a sequence's length in units."""
    if not counts:
        return []
    sizes = np.array(sorted(counts))
    demand = np.array([counts[s] for s in sizes], float)
    basis = np.diag(room // sizes).astype(float)
    wanted = demand * (1 + 1e-7 * np.arange(len(sizes)))  # no two ratios tie, so no step repeats
    while True:
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, pattern = best_pattern(prices, sizes, room)
        if worth <= 1 + 1e-6:
            break
        used, change = np.linalg.solve(basis, wanted), np.linalg.solve(basis, pattern)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = pattern
    times = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-9).astype(int)
    found, left = [], demand.astype(int)
    for i, n in enumerate(times):
        pattern = basis[:, i].astype(int)
        n = min([n, *(left[j] // pattern[j] for j in np.nonzero(pattern)[0])])
        if n:
            left = left - n * pattern
            found.append((pattern, int(n)))
    while left.any():  # the few that whole numbers leave over, largest first
        space, pattern = room, np.zeros(len(sizes), int)
        for j in range(len(sizes) - 1, -1, -1):
            pattern[j] = min(left[j], space // sizes[j])
            space -= pattern[j] * sizes[j]
        n = int(min(left[j] // pattern[j] for j in np.nonzero(pattern)[0]))
        left = left - n * pattern
        found.append((pattern, n))
    return [({int(sizes[j]): int(p[j]) for j in np.nonzero(p)[0]}, n) for p, n in found]


def cell_places(counts: dict[int, int], room: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each cell, which rank starts in which sequence, and how many of the cell's class
    each sequence from there on takes."""
    by_class: dict[int, int] = {}
    for cell, n in counts.items():
        by_class[cell // CLASS] = by_class.get(cell // CLASS, 0) + n
    spans: dict[int, list[tuple[int, int, int]]] = {size: [] for size in by_class}
    given, sequence = dict.fromkeys(by_class, 0), 0
    for pattern, n in cutting_patterns(by_class, room):
        for size, each in pattern.items():
            spans[size].append((given[size], sequence, each))
            given[size] += n * each
        sequence += n
    rows, before = [], dict.fromkeys(by_class, 0)
    for cell in sorted(counts):
        size, begin = cell // CLASS, before[cell // CLASS]
        before[size] = end = begin + counts[cell]
        ends = [first for first, *_ in spans[size][1:]] + [given[size]]
        # Ranks within the cell; a span that began earlier starts at a rank below 0.
        rows.append((cell, [(first - begin, s, each) for (first, s, each), last in zip(spans[size], ends) if last > begin and first < end]))
    return rows


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """pieces with `sequence_id` and `offset`, the piece's start within its sequence.

    pieces needs a column `length` of 1 to the sequence length; others are carried along and
    shuffled, so leave out token ids unless they are wanted. Equal pieces count one by one,
    and an empty table gives an empty result. Columns named sequence_id or offset are
    replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = F.ceil(F.col("length") / UNIT)
    held = stored(pieces.select(F.struct("*").alias("piece"), size.alias("size"), F.xxhash64(*pieces.columns).alias("spot")), "token-pieces")
    splits = {r["size"]: max(SPLITS, -(-r["count"] // PIECES_PER_CELL)) for r in held.groupBy("size").count().collect()}
    of_class = F.element_at(F.create_map(*(F.lit(n).cast("long") for pair in (splits or {0: 1}).items() for n in pair)), F.col("size"))
    held = held.select("piece", (F.col("size") * CLASS + F.pmod("spot", of_class)).alias("cell"))
    counts = {r["cell"]: r["count"] for r in held.groupBy("cell").count().collect()}
    places = pieces.sparkSession.createDataFrame(cell_places(counts, length // UNIT), PLACE)
    placed = take_places(held, "cell", F.xxhash64("piece"), places)
    after = F.floor((F.col("rank") - F.col("place.first")) / F.col("place.each"))
    placed = placed.select("piece", (F.col("place.sequence") + after).alias("sequence_id"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.col("piece.length").desc(), F.xxhash64("piece")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("piece.*", "sequence_id", F.coalesce(F.sum("piece.length").over(earlier), F.lit(0)).alias("offset"))


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document, described by a checksum of its ids instead of the ids:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset."""
    cut = documents.select("doc_id", token_pieces(F.col("text"), tokenizer).alias("pieces"))
    tokens = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"])
    each = cut.select("doc_id", tokens.alias("doc_tokens"), F.explode("pieces").alias("p"))
    pieces = each.select("doc_id", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
