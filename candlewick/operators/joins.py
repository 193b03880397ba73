"""Lookup joins between fact-sized rows and dimension-sized lookups.

No side is broadcast on a guess. Adaptive query execution measures the lookup side
after its shuffle map stage and turns the join into a broadcast hash join only when
that measured size is under spark.sql.adaptive.autoBroadcastJoinThreshold; a larger
lookup keeps the shuffled sort-merge join, which adaptive execution can still split
when one key is skewed. The size check therefore runs on the real data, costs no
extra job, and holds whatever the lookup grows to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-joins rows with a lookup; the engine picks broadcast or shuffle by measured size."""
    return df.join(lookup, on=on, how=how)
