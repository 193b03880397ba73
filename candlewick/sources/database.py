"""Relational databases as a source: master tables or a query result read over JDBC, and
copied into the lake as a dated Parquet snapshot.

A table read is split into num_partitions range scans over a numeric key (such as the
master id), so every executor reads its own slice rather than one connection reading
the whole table; a query result without such a key is read by one connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Reads a table, or the result of a query that the database runs, as a DataFrame."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions)
            )
    else:
        reader = reader.option("query", query)
    return reader.load()


def database_to_lake(
    spark: SparkSession,
    url: str,
    reads: Mapping[str, Mapping],
    lake_root: str,
    batch_date: str,
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Copies each named read (keyword arguments of read_database) into the lake under
    NAME/batch_date=..., replacing that date's snapshot. Returns name -> written path."""
    written = {}
    for name, read in reads.items():
        df = read_database(spark, url, properties=properties, **read)
        path = f"{lake_root.rstrip('/')}/{name}/batch_date={batch_date}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
