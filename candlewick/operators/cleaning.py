"""Row cleaning shared by the master-data loads: blanks to null, incomplete rows out,
repeated deliveries out, and a guard on required columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.text import blank_to_null

RECORD_KEY = ["src_file", "src_pos"]
INPUT_ORDER = ["landed_at", "src_file", "src_pos"]


def landed_file_buckets() -> list:
    """Buckets that follow input order: one per landed file, ordered by landing time and
    name. A file is one API response, so its size is bounded by the request cap."""
    return [F.col("landed_at"), F.col("src_file")]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per landed record: copies of a record share src_file and src_pos and are
    equal in every column, so any one of them stands for all. Records are dealt out before
    copies are looked for: that sorts them in small parts, where sorting whole input splits
    would spill."""
    return df.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def distinct_by_date(df: DataFrame) -> DataFrame:
    """distinct_records of rows that have their batch_date, laid out in its order, so that they
    can be written by date without being moved again. A date with many records is split."""
    keys = ["batch_date", *RECORD_KEY]
    return df.repartitionByRange(*keys).dropDuplicates(keys)


def blanks_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty or whitespace-only text in the given columns becomes null."""
    cols = set(cols)
    return df.select(*[blank_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a null in any of the given columns."""
    return df.dropna(how="any", subset=list(cols))


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Projects the required columns, or stops with the names of the missing ones."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*required)
