"""Fills a lasting warehouse from many landed dates and accounts for every record delivered.

Dates are loaded in steps of DATES_PER_STEP. After each step its dates go into a ledger with what
became of their records, so a stopped run goes on with the first step that isn't in it. A date whose
files have changed since (more records, or later ones) is loaded again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.time import batch_date_of
from candlewick.operators.joins import lookup_join
from candlewick.plans import jobs, warehouse
from candlewick.plans.load import Warehouse
from candlewick.session import fresh_run_dir
from candlewick.sources import lake
from candlewick.sources.landing import Feeds, ohlc_columns

DATES_PER_STEP = 31
DATASETS = {"ohlc": "ohlc_feed", "news": "news_feed"}
COUNTS = ["records", "repeated", "left_out", "rejected", "loaded"]
ACCOUNT = "dataset string, batch_date date, records long, repeated long, left_out long, rejected long, loaded long"
LEDGER = f"{ACCOUNT}, last_landed timestamp"


def landed_dates(feeds: Feeds, from_date: dt.date | None, to_date: dt.date | None) -> DataFrame:
    """dataset, batch_date, records and last_landed of every landed date in the range."""
    parts = []
    for dataset, feed in DATASETS.items():
        rows = getattr(feeds, feed).select(batch_date_of(F.col("src_file")).alias("batch_date"), "src_file", "src_pos", "landed_at")
        parts.append(rows.groupBy(F.lit(dataset).alias("dataset"), "batch_date").agg(
            F.count_distinct("src_file", "src_pos").alias("records"), F.max("landed_at").alias("last_landed")
        ))
    found = parts[0].unionByName(parts[1]).where("batch_date IS NOT NULL")
    if from_date:
        found = found.where(F.col("batch_date") >= F.lit(from_date))
    return found.where(F.col("batch_date") <= F.lit(to_date)) if to_date else found


def _per_date(rows: DataFrame, name: str) -> DataFrame:
    """Counts rows by date under one name, and 0 under the others."""
    counts = [F.count(F.lit(1)).alias(c) if c == name else F.lit(0).cast("long").alias(c) for c in COUNTS[1:]]
    return rows.groupBy("batch_date").agg(*counts)


def account(store: jobs.Store, dataset: str, dates: list[dt.date], cap: int) -> DataFrame:
    """batch_date, repeated, left_out, rejected and loaded of loaded dates, each counted in its own table."""
    spark, feed = store.spark, DATASETS[dataset]
    landed = lake.read_lake(spark, store.lake_path(feed), feed, dates)
    of_dates = F.col("batch_date").isin(dates)
    rejects = "candles" if dataset == "ohlc" else "news"
    fact = "fact_candles" if dataset == "ohlc" else "dim_news"
    rejected = spark.read.schema("reason string, batch_date date").parquet(store.path("rejects", rejects))
    parts = [_per_date(rejected.where(of_dates), "rejected"), _per_date(store.require(jobs.WAREHOUSE, fact).where(of_dates), "loaded")]
    if dataset == "ohlc":
        content = landed.select(batch_date_of(F.col("src_file")).alias("batch_date"), *ohlc_columns())
        copies = content.groupBy(*warehouse.CANDLE_CONTENT).agg((F.count(F.lit(1)) - 1).alias("n"))
        repeated = copies.groupBy("batch_date").agg(F.sum("n").alias("repeated"), *[F.lit(0).cast("long").alias(c) for c in COUNTS[2:]])
        tickers = warehouse.known_tickers(store.require(jobs.WAREHOUSE, "dim_companies"))
        parts += [repeated, _per_date(lookup_join(copies, tickers, "ticker", "left_anti"), "left_out")]
    else:
        rows = warehouse.news_rows(landed).select("src_file", "src_pos", "crawl", "batch_date", "request_window")
        kept = warehouse.select_news_windows(rows, cap, repeats=False).select("src_file", "src_pos")
        parts.append(_per_date(rows.join(kept, ["src_file", "src_pos"], "left_anti"), "left_out"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("batch_date").agg(*[F.sum(c).alias(c) for c in COUNTS[1:]])


def _ledger(store: jobs.Store) -> DataFrame:
    path = store.path("logs", "backfill")
    if not lake.path_exists(store.spark, path):
        return store.spark.createDataFrame([], LEDGER)
    return store.spark.read.schema(LEDGER).parquet(path)


def _store_topics(store: jobs.Store, landed: DataFrame, cap: int) -> None:
    """Numbers all topic names of the articles to come at once, so that their ids follow input order
    however the dates are divided into steps."""
    rows = warehouse.news_rows(landed)
    news = warehouse.dim_news_rows(rows, cap, warehouse.news_files(rows))
    lake.append_rows(warehouse.dim_topics_rows(news), store.path(jobs.WAREHOUSE, "dim_topics"))


def warehouse_backfill(
    store: jobs.Store,
    feeds: Feeds,
    from_date: str | dt.date | None = None,
    to_date: str | dt.date | None = None,
    cap: int = warehouse.NEWS_REQUEST_CAP,
    dates_per_step: int = DATES_PER_STEP,
) -> DataFrame:
    """Loads every landed batch date from from_date to to_date (both included; None: no bound) and
    returns one row per dataset and date: its records, and how many of them are repeated, left
    out, rejected and loaded. Companies come from all pulls. Running it again changes nothing."""
    first, last = (jobs.as_date(d) if d else None for d in (from_date, to_date))
    if store.warehouse_table("dim_companies") is None:
        companies = Warehouse(feeds, fresh_run_dir(store.spark, "backfill-companies")).dim_companies
        lake.append_rows(companies, store.path(jobs.WAREHOUSE, "dim_companies"))
    landed = lake.stored_once(landed_dates(feeds, first, last), "landed-dates")
    key = ["dataset", "batch_date"]
    open_dates = landed.join(_ledger(store), [*key, "records", "last_landed"], "left_anti")
    waiting: dict[str, list[dt.date]] = {dataset: [] for dataset in DATASETS}
    for row in open_dates.select(*key).orderBy(*key).collect():  # a row a date
        waiting[row["dataset"]].append(row["batch_date"])
    of_dates = lambda feed, dates: feed.where(batch_date_of(F.col("src_file")).isin(dates))
    if waiting["news"] and store.warehouse_table("dim_topics") is None:
        _store_topics(store, of_dates(feeds.news_feed, waiting["news"]), cap)
    for dataset, dates in waiting.items():
        for i in range(0, len(dates), dates_per_step):
            step = dates[i : i + dates_per_step]
            rows = of_dates(getattr(feeds, DATASETS[dataset]), step)
            if dataset == "ohlc":
                jobs.load_candle_dates(store, rows)
            else:
                jobs.load_news_dates(store, rows, cap)
            done = landed.where(F.col("dataset") == dataset).join(account(store, dataset, step, cap), "batch_date")
            done = done.select("dataset", "records", *COUNTS[1:], "last_landed", "batch_date")
            write = done.hint("rebalance", *key).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
            write.partitionBy(*key).parquet(store.path("logs", "backfill"))
    return _ledger(store).join(landed.select(*key), key, "left_semi").select(*key, *COUNTS)
