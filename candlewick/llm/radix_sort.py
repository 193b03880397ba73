"""Ranks of rows by a radix sort that Spark carries out, one digit of the keys after the other.

Every pass is a stable counting sort. Rows lie in blocks by their place in the order so far. The
rows of each digit are counted per block, running totals over these counts say where a
block's rows with that digit begin, and a row goes to that place plus its number among them.
After the highest digit of the first key, places are ranks. Tasks hold blocks of equal size,
however many rows share a key, and nothing passes through the driver but which digits differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import stored

DIGIT_BITS = 12
ROWS_PER_BLOCK = 100_000


def digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits that differ between rows, from the last key's lowest to the first key's highest.
    Keys count as unsigned once their sign bit is flipped."""
    flipped = {key: F.col(key).bitwiseXOR(F.lit(-(1 << 63))) for key in keys}
    bounds = [f(column) for column in flipped.values() for f in (F.bit_or, F.bit_and)]
    some = [x or 0 for x in rows.agg(*bounds).first()]
    found = []
    for i, column in reversed([*enumerate(flipped.values())]):
        differ = (some[2 * i] ^ some[2 * i + 1]) % (1 << 64)
        for shift in range(0, 64, DIGIT_BITS):
            if differ >> shift & ((1 << DIGIT_BITS) - 1):
                found.append(F.shiftrightunsigned(column, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    return found


def sort_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """rows in the stable order of one digit: `_place` is renewed."""
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_digit", digit)
    counts = rows.groupBy("_block", "_digit").agg(F.count(F.lit(1)).alias("n"))
    # One row a digit: a few thousand at most.
    totals = counts.groupBy("_digit").agg(F.sum("n").alias("all")).select(
        "_digit", F.coalesce(F.sum("all").over(before(Window.orderBy("_digit"))), F.lit(0)).alias("lower")
    )
    earlier = F.coalesce(F.sum("n").over(before(Window.partitionBy("_digit").orderBy("_block"))), F.lit(0))
    starts = counts.withColumn("earlier", earlier).join(totals, "_digit").selectExpr("_block", "_digit", "lower + earlier AS _start")
    number = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_place")) - 1
    placed = rows.withColumn("_number", number).join(starts, ["_block", "_digit"])
    return placed.withColumn("_place", F.col("_start") + F.col("_number")).drop("_digit", "_number", "_start")


def ranked(rows: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """rows with `rank`, 1 for the row with the lowest keys; keys are columns of longs without
    nulls. Rows with equal keys get successive ranks. An empty table stays empty."""
    first = rows.select("*", F.monotonically_increasing_id().alias("_place"))
    rows = stored(first.withColumn("_block", F.shiftright("_place", 33)), "unsorted")
    for digit in digits(rows, keys):
        placed = sort_pass(rows, digit)
        rows = stored(placed.withColumn("_block", F.floor(F.col("_place") / ROWS_PER_BLOCK)), "sorted-by-digit")
    return rows.withColumn(rank, F.col("_place") + 1).drop("_place", "_block")
