"""Incremental loads: landed feed files as a stream, each trigger rebuilding the batch
dates its files touch.

The source is a folder that landed files arrive in, read as a file stream in the
order they landed (file modification time). The stream's checkpoint records which
files were processed, so a stopped load resumes with the first unprocessed file and a
file is never loaded twice; a trigger that fails is replayed whole, and since each
trigger replaces whole batch dates, a replay leaves the same tables. A file that lands
days after its batch date simply rebuilds that date again, with all of its files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.plans import jobs, warehouse
from candlewick.sources.landing import MAX_FILE_AGE


def landed_files(spark: SparkSession, folder: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landing records in the files that arrive in folder, oldest first."""
    reader = spark.readStream.schema(schemas.FEEDS[feed]).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_new_files(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hands the records of every file not yet processed to each_batch, a trigger at a time."""
    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incremental_candle_load(
    store: jobs.Store, folder: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Processes every candle file in folder not yet processed: each trigger publishes
    its files to the lake, adds their dates to dim_time and rebuilds those dates of
    fact_candles. Returns the whole fact_candles table once the files are processed."""
    stream = landed_files(store.spark, folder, "ohlc_feed", files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.load_candle_dates(store, batch, merge=True)

    run_new_files(stream, each_batch, checkpoint)
    return store.require(jobs.WAREHOUSE, "fact_candles").select(*warehouse.FACT_CANDLE_COLUMNS)


def incremental_news_load(
    store: jobs.Store,
    folder: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    cap: int = warehouse.NEWS_REQUEST_CAP,
) -> DataFrame:
    """Processes every news file in folder not yet processed: each trigger rebuilds the
    batch dates its files touch, window choice included, so a half-day file landing
    after its full-day file decides that crawl again. dim_topics only gains names, so
    topic ids stay stable across triggers. Returns the whole dim_news table."""
    stream = landed_files(store.spark, folder, "news_feed", files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.load_news_dates(store, batch, cap, merge=True)

    run_new_files(stream, each_batch, checkpoint)
    return store.require(jobs.WAREHOUSE, "dim_news").select(*warehouse.DIM_NEWS_COLUMNS)
