"""Sinks of the stored pipeline: the Parquet lake of landed feeds, dated JSON Lines
staging snapshots, and partition-replacing writes.

Every write here can be repeated: a dated write replaces only the partitions its rows
name, so rerunning a batch rewrites that batch and leaves every other one alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from candlewick import schemas
from candlewick.functions.time import batch_date_of
from candlewick.operators.cleaning import RECORD_KEY, distinct_by_date
from candlewick.session import fresh_run_dir, path_exists


def replace_partitions(df: DataFrame, path: str, dates: Sequence = (), in_order: bool = False) -> None:
    """Writes rows partitioned by batch_date, replacing the partitions present in the rows.

    dates names all batch dates being rebuilt. Their stored partitions are emptied first, so
    that a date without rows any more keeps none; a load that stops in between is completed by
    running it again. df must not read from path then. Rows are rebalanced on batch_date
    first, so a partition is written by few tasks and adaptive execution splits one that
    holds most rows; rows that lie in the order of their dates already (in_order) aren't moved."""
    spark = df.sparkSession
    for partition in (f"{path}/batch_date={d}" for d in dates):
        if path_exists(spark, partition):
            spark.createDataFrame([], df.drop("batch_date").schema).write.mode("overwrite").parquet(partition)
    (
        (df if in_order else df.hint("rebalance", "batch_date"))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("batch_date")
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Appends rows to a table folder."""
    df.write.mode("append").parquet(path)


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Writes rows that several outputs need to the shared folder and reads them back. They
    are computed once, a lost executor costs no earlier step, each output reads only its
    columns, and a join knows the real size."""
    path = fresh_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A stored table with its declared schema, or None when it was never written."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_staging_snapshot(df: DataFrame, path: str) -> None:
    """Writes cleaned rows as a dated JSON Lines snapshot, replacing that date's snapshot.
    Null fields are written as nulls rather than left out, so every line has every key, and
    times keep their microseconds, which order the rows when they are loaded again."""
    (
        df.hint("rebalance", "batch_date")
        .write.option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .mode("overwrite")
        .partitionBy("batch_date")
        .json(path)
    )


def read_staging_snapshot(spark: SparkSession, path: str, schema, batch_date=None) -> DataFrame:
    """A JSON Lines staging snapshot read back with its schema, one date or all of them."""
    df = spark.read.schema(StructType([*schema.fields, StructField("batch_date", DateType(), True)])).json(path)
    return df if batch_date is None else df.where(F.col("batch_date") == F.lit(batch_date).cast("date"))


def with_batch_date(feed: DataFrame) -> DataFrame:
    """Landing rows with the batch date named by their file's dated folder."""
    return feed.withColumn("batch_date", batch_date_of(F.col("src_file")))


def publish_feed(feed: DataFrame, path: str) -> DataFrame:
    """Writes one feed's records to its lake dataset, partitioned by batch date; a record
    delivered twice is written once. Returns what was written, per batch date."""
    records = distinct_by_date(with_batch_date(feed))
    replace_partitions(records, path, in_order=True)
    return records


def publish_increment(landed: DataFrame, path: str, feed: str, dates: Sequence) -> DataFrame:
    """Adds newly landed records to the lake partitions of their batch dates. Records that these
    hold already are left out, so replaying the same files, also after a write that stopped
    half way, changes nothing.

    Only files that the lake holds already, or that hold a record twice, have their records
    compared. Those of all other files are written as they lie, without being moved. Of the
    stored records only the keys are read, and none is written again. Returns the records added."""
    spark, keys = landed.sparkSession, ["batch_date", *RECORD_KEY]
    stored = spark.createDataFrame([], lake_schema(feed))
    if path_exists(spark, path):
        stored = spark.read.schema(lake_schema(feed)).parquet(path)
        stored = stored.where(F.col("batch_date").isin(list(dates)) | F.col("batch_date").isNull())
    repeats = F.count(F.lit(1)) > F.count_distinct(F.struct("src_pos"))
    repeating = landed.groupBy("src_file").agg(repeats.alias("repeats")).where("repeats").select("src_file")
    to_compare = repeating.union(stored.select("src_file")).distinct().withColumnRenamed("src_file", "_file")
    to_compare = stored_once(to_compare, "files-to-compare")

    records, named = with_batch_date(landed), F.col("src_file").eqNullSafe(F.col("_file"))
    new = records.join(to_compare, named, "left_anti")
    compared = records.join(to_compare, named, "left_semi")
    if not compared.isEmpty():
        known = stored.select(*keys, F.lit(True).alias("_stored"))
        both = compared.withColumn("_stored", F.lit(False)).unionByName(known, allowMissingColumns=True)
        stored_first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_stored")))
        first = both.repartitionByRange(*keys).withColumn("_nth", stored_first).where("_nth = 1 AND NOT _stored")
        new = new.unionByName(first.drop("_nth", "_stored"))
    new.write.mode("append").partitionBy("batch_date").parquet(path)
    return new


def lake_schema(feed: str) -> StructType:
    """A feed's landing columns plus its batch_date partition column."""
    return StructType([*schemas.FEEDS[feed].fields, StructField("batch_date", DateType(), True)])


def read_lake(spark: SparkSession, path: str, feed: str, dates: Sequence | None = None) -> DataFrame:
    """A lake dataset with the feed's columns, pruned to the given batch dates."""
    df = spark.read.schema(lake_schema(feed)).parquet(path)
    if dates is not None:
        df = df.where(F.col("batch_date").isin(list(dates)))
    return df.drop("batch_date")


def read_published(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A whole lake dataset; one that nothing was published to has no rows."""
    return read_lake(spark, path, feed) if path_exists(spark, path) else spark.createDataFrame([], schemas.FEEDS[feed])


LAKE_SUMMARY_COLUMNS = ["dataset", "batch_date", "records", "files"]


def lake_summary(spark: SparkSession, root: str, datasets: dict[str, str]) -> DataFrame:
    """One row per lake dataset and batch date: distinct records and landed files."""
    out = None
    for feed, dataset in datasets.items():
        path = f"{root}/{dataset}"
        if not path_exists(spark, path):
            continue
        part = spark.read.schema(lake_schema(feed)).parquet(path).groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("records"), F.count_distinct("src_file").alias("files")
        )
        part = part.select(F.lit(dataset).alias("dataset"), "batch_date", "records", "files")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "dataset string, batch_date date, records long, files long")
    return out
