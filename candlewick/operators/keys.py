"""Key operators: first and latest row per key, gap-free surrogate ids, insert-if-absent,
and the first-come pairing that decides which SIC codes are stored.

None of these moves a whole table, or a whole group of unbounded size, into one task:
per-key picks are aggregations with map-side partial results, and numbering splits the
rows into buckets that follow the numbering order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import shared_dir

# Rounds of the first-come pairing between lineage cuts.
ROUNDS_PER_CHECKPOINT = 8


def _struct_pick(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], pick) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    picked = df.groupBy(*keys).agg(pick(F.struct(*order_cols, *rest)).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in [*order_cols, *rest]])


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes first in order_cols (a total order).

    A min over a struct led by the order columns is a plain aggregation, so each
    partition keeps only its own first row per key before the shuffle and a key that
    holds a third of all rows costs no more than any other."""
    return _struct_pick(df, keys, order_cols, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes last in order_cols."""
    return _struct_pick(df, keys, order_cols, F.max)


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    buckets: Sequence[Column],
    offset: Column | None = None,
) -> DataFrame:
    """Adds id_col numbering the rows offset + 1, offset + 2, ... in order_cols order.

    order_cols must order the rows totally, and buckets must coarsen that order: a row
    that comes earlier never falls in a later bucket (for example the landed file of a
    record ordered by landed_at, src_file, src_pos). Each bucket numbers its own rows in
    one window partition; a running total over the per-bucket row counts (one row per
    bucket) gives each bucket its starting offset. No task sees more than one bucket's
    rows, no sampling job runs, and unlike monotonically_increasing_id the ids do not
    depend on how the input is partitioned.
    """
    bucket_cols = [f"_bucket{i}" for i in range(len(buckets))]
    bucketed = df.select("*", *[b.alias(name) for b, name in zip(buckets, bucket_cols)])
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*order_cols))
    )
    sizes = local.groupBy(*bucket_cols).agg(F.max("_local").alias("_size"))
    before = sizes.select(
        *bucket_cols,
        F.coalesce(
            F.sum("_size").over(Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    base = offset if offset is not None else F.lit(0)
    numbered = local.join(before, bucket_cols)
    return numbered.withColumn(id_col, (F.col("_before") + F.col("_local") + base).cast("long")).drop(
        *bucket_cols, "_local", "_before"
    )


def max_id(table: DataFrame | None, id_col: str) -> Column:
    """The largest stored id as a scalar subquery, 0 for an empty or absent table."""
    if table is None:
        return F.lit(0).cast("long")
    return F.coalesce(table.select(F.max(id_col)).scalar(), F.lit(0)).cast("long")


def insert_if_absent(
    candidates: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    id_col: str,
    buckets: Sequence[Column],
    stored: DataFrame | None = None,
) -> DataFrame:
    """The rows to insert into a table keyed by keys: the first candidate per key in
    order_cols order, minus keys already stored. Stored rows always win and are never
    updated. New ids continue after the largest stored id, in order of first appearance,
    so loading batches one at a time in order gives the same ids as loading them at once.
    buckets coarsen order_cols as number_rows requires. Candidate keys must not be null."""
    first = first_per_key(candidates, keys, order_cols)
    if stored is not None:
        first = first.join(stored.select(*keys), on=list(keys), how="left_anti")
    return number_rows(first, order_cols, id_col, buckets, max_id(stored, id_col))


def first_come_pairs(
    rows: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    order_cols: Sequence[str],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Walks rows in order_cols order and keeps a row only when neither its left key nor
    its right key belongs to a row kept before (or to a stored row).

    This is the greedy first-come matching between left and right keys, computed in
    rounds instead of a row-by-row walk. A round is one window pass partitioned by the
    left key and one partitioned by the right key, over the distinct pairs, so no task
    holds more than one key's pairs. In a round, an undecided pair sharing a key with a
    kept pair is dropped, and an undecided pair that is not dropped and comes first
    among the undecided pairs of both its keys is kept. The greedy walk keeps exactly
    such a pair: every earlier pair at either of its keys is decided, and none was kept.
    A minimum taken over pairs that this same round drops is only too early, never
    wrong, so at worst a choice waits a round. Every round decides at least one pair,
    and in practice the rounds number the longest chain of pairs displacing each other.
    Returns the kept rows (left, right and order columns), one per left key.
    """
    left, right, order_cols = list(left), list(right), list(order_cols)
    edges = first_per_key(rows.select(*left, *right, *order_cols), [*left, *right], order_cols)
    if stored is not None:
        edges = edges.join(stored.select(*left), left, "left_anti").join(stored.select(*right), right, "left_anti")
    by_left, by_right = Window.partitionBy(*left), Window.partitionBy(*right)
    kept, order = F.col("_kept"), F.struct(*order_cols)
    undecided_order = F.when(kept.isNull(), order)
    state = edges.withColumn("_kept", F.lit(None).cast("boolean"))
    previous: DataFrame | None = None
    rounds = 0
    while True:
        rounds += 1
        step = state.select(
            "*",
            F.max(F.when(kept, 1)).over(by_left).alias("_taken_left"),
            F.min(undecided_order).over(by_left).alias("_first_left"),
        ).select(
            "*",
            F.max(F.when(kept, 1)).over(by_right).alias("_taken_right"),
            F.min(undecided_order).over(by_right).alias("_first_right"),
        )
        taken = F.col("_taken_left").isNotNull() | F.col("_taken_right").isNotNull()
        first = (order == F.col("_first_left")) & (order == F.col("_first_right"))
        decided = (
            F.when(kept.isNotNull(), kept).when(taken, F.lit(False)).when(first, F.lit(True))
        )
        step = step.withColumn("_kept", decided).drop("_taken_left", "_first_left", "_taken_right", "_first_right")
        if rounds % ROUNDS_PER_CHECKPOINT == 0:
            shared_dir(rows.sparkSession)
            step = step.checkpoint(eager=True)
        else:
            step = step.persist(StorageLevel.MEMORY_AND_DISK)
        undecided = step.where(kept.isNull()).count()
        if previous is not None:
            previous.unpersist()
        previous = state = step
        if undecided == 0:
            break
    return state.where(kept).select(*left, *right, *order_cols)
