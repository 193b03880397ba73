"""Constraint checks over stored tables: key uniqueness and foreign keys, counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row (violations): rows beyond the first of every repeated key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))


def fk_violations(
    df: DataFrame, refs: Sequence[tuple[Sequence[str], DataFrame, Sequence[str]]]
) -> DataFrame:
    """One row (violations): rows for which any of the references finds no row.

    Each reference is (columns of df, referenced table, its key columns). A null
    reference finds no row."""
    tagged = df
    for i, (cols, ref, ref_cols) in enumerate(refs):
        flag = f"_found{i}"
        keys = ref.select(*[F.col(r).alias(c) for c, r in zip(cols, ref_cols)]).distinct()
        keys = keys.withColumn(flag, F.lit(True))
        tagged = tagged.join(keys, on=list(cols), how="left")
    missing = F.lit(False)
    for i in range(len(refs)):
        missing = missing | F.col(f"_found{i}").isNull()
    return tagged.agg(F.count_if(missing).cast("long").alias("violations"))


def rule_counts(rules: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stacks one-row violation counts into (rule, violations)."""
    out = None
    for name, counted in rules:
        row = counted.select(F.lit(name).alias("rule"), F.col("violations"))
        out = row if out is None else out.unionByName(row)
    return out
