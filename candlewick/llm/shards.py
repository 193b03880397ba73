"""Shards of equal row counts from a consistent-hash ring with bounded loads.

The ring has SEGMENTS equal segments. Every shard owns several points on it, its virtual
nodes, and a segment belongs to the first point at or after it. A row's key hashes to a
segment, and the row goes to that segment's shard. Shards that are full pass the rows
beyond their bound on, clockwise, to the next shard with room; of very many shards some own no
segment and are filled last. The bounds add up to the
number of rows, so the counts of any two shards differ by one at most. Nearly all rows stay
where the ring puts them when rows or shards are added.

Spark counts the rows of each cell (a segment, split by a hash of the whole row), the driver
shares out the counts, at most SEGMENTS x SPLITS numbers whatever the table's size, and
Spark then ranks the rows within their cells to carry that out.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored, take_places

SEGMENTS = 4096
POINTS_PER_SHARD = 64
# Each segment's rows are split by a hash of the row, so that a key with many rows does not
# meet in one task.
SPLITS = 8
PLACE = "cell long, places array<struct<first: long, shard: int, slot: long>>"


def ring_owners(shards: int) -> list[int]:
    """The shard that owns each segment."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest()) % SEGMENTS, shard)
        for shard in range(shards)
        for i in range(POINTS_PER_SHARD)
    )
    at = [p for p, _ in points]
    return [points[bisect_left(at, segment) % len(points)][1] for segment in range(SEGMENTS)]


def share_out(counts: dict[int, int], shards: int) -> dict[int, list[tuple[int, int, int]]]:
    """Where each cell's rows go: (first rank, shard, slot of that rank), in rank order.
    Shards first take the rows of their own segments, then what overflows elsewhere."""
    total = sum(counts.values())
    bound = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, owners = [0] * shards, ring_owners(shards)
    places: dict[int, list[tuple[int, int, int]]] = {cell: [] for cell in counts}
    beyond = {}

    def put(cell: int, first: int, shard: int) -> int:
        taken = min(counts[cell] - first, bound[shard] - filled[shard])
        if taken:
            places[cell].append((first, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    for cell in sorted(counts):
        beyond[cell] = put(cell, 0, owners[cell // SPLITS])
    landless = sorted({*range(shards)}.difference(owners))
    for cell, first in beyond.items():
        segment = cell // SPLITS
        for shard in chain(owners[segment + 1 :], owners[: segment + 1], landless):
            if first == counts[cell]:
                break
            first = put(cell, first, shard)
    return places


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """rows with `shard` (0 to shards - 1) and `slot` (the row's number in its shard, from 0
    without gaps).

    Rows with a null key share one place on the ring and overflow like any others; equal
    rows count one by one; an empty table gives an empty result. Existing columns named
    shard or slot are replaced. Every column takes part in the order within a cell, so pass
    the columns that are wanted, not whole texts.
    """
    rows = rows.drop("shard", "slot")
    split = F.pmod(F.xxhash64(*rows.columns, F.lit(1)), F.lit(SPLITS))
    segment = F.pmod(F.xxhash64(key), F.lit(SEGMENTS))
    held = stored(rows.select(F.struct("*").alias("row"), (segment * SPLITS + split).alias("cell")), "shard-rows")
    counts = {r["cell"]: r["count"] for r in held.groupBy("cell").count().collect()}
    places = rows.sparkSession.createDataFrame(list(share_out(counts, shards).items()), PLACE)
    placed = take_places(held, "cell", F.xxhash64("row"), places)
    return placed.select("row.*", F.col("place.shard"), (F.col("place.slot") + F.col("rank") - F.col("place.first")).alias("slot"))
