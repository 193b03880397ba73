"""A board of every ticker's latest price and news, kept current from JSON responses as they land.

Each trigger rebuilds the warehouse's batch dates that its files touch, and with them what these
dates tell the board: a ticker's last two sessions, its number of articles and the latest of
them. The board joins these few rows per ticker and date, so no trigger reads the whole
warehouse again, and it doesn't matter in which order files land or how often one is replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import ratio_minus_one
from candlewick.plans import jobs
from candlewick.session import path_exists
from candlewick.sources import lake, landing
from candlewick.streaming.incremental import run_new_files

LOADS = {"ohlc_feed": jobs.load_candle_dates, "news_feed": jobs.load_news_dates}
PRICES = "batch_date date, ticker string, time_stamp timestamp, volume long, close double"
NEWS = "batch_date date, ticker string, articles long, title string, published_at timestamp, src_file string, src_pos int"
BOARD = "ticker string, trade_date date, close double, daily_return double, articles long, headline string, published_at timestamp"


def last_sessions(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last two sessions per keys, each with its largest volume and, of equal ones, close."""
    sessions = candles.groupBy(*keys, "time_stamp").agg(F.max(F.struct("volume", "close")).alias("best"))
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("time_stamp")))
    return sessions.select(*keys, "time_stamp", "best.*", newest.alias("nth")).where("nth <= 2")


def latest_article() -> Column:
    order = F.struct(-F.unix_micros("published_at"), "src_file", "src_pos")
    return F.min_by(F.struct("title", "published_at", "src_file", "src_pos"), order).alias("latest")


def date_prices(store: jobs.Store, dates: Sequence[dt.date]) -> DataFrame:
    candles = store.require(jobs.WAREHOUSE, "fact_candles").where(F.col("batch_date").isin(list(dates)))
    return last_sessions(candles, ["batch_date", "ticker"]).drop("nth")


def date_news(store: jobs.Store, dates: Sequence[dt.date]) -> DataFrame:
    def of_dates(name: str) -> DataFrame:
        return store.require(jobs.WAREHOUSE, name).where(F.col("batch_date").isin(list(dates)))

    # An article counts once for a ticker, however often it mentions it.
    mentions = of_dates("fact_news_companies").select("batch_date", "news_id", "ticker").distinct()
    articles = of_dates("dim_news").select("batch_date", "news_id", "title", "published_at", "src_file", "src_pos")
    found = mentions.join(articles, ["batch_date", "news_id"]).groupBy("batch_date", "ticker")
    return found.agg(F.count(F.lit(1)).alias("articles"), latest_article()).select("batch_date", "ticker", "articles", "latest.*")


def _part(store: jobs.Store, name: str, columns: str) -> DataFrame:
    path = store.path("board", name)
    return store.spark.read.schema(columns).parquet(path) if path_exists(store.spark, path) else store.spark.createDataFrame([], columns)


def write_board(store: jobs.Store) -> None:
    last = last_sessions(_part(store, "prices", PRICES), ["ticker"]).groupBy("ticker").agg(
        F.max(F.when(F.col("nth") == 1, F.to_date("time_stamp"))).alias("trade_date"),
        F.max(F.when(F.col("nth") == 1, F.col("close"))).alias("close"),
        F.max(F.when(F.col("nth") == 2, F.col("close"))).alias("previous"),
    )
    prices = last.withColumn("daily_return", ratio_minus_one(F.col("close"), F.col("previous")))
    news = _part(store, "news", NEWS).groupBy("ticker").agg(F.sum("articles").alias("articles"), latest_article())
    board = prices.join(news, "ticker", "full").select(
        "ticker", "trade_date", "close", "daily_return", F.coalesce("articles", F.lit(0)).alias("articles"),
        F.col("latest.title").alias("headline"), F.col("latest.published_at").alias("published_at"),
    )
    board.write.mode("overwrite").parquet(store.path("board", "tickers"))


def stored_board(store: jobs.Store) -> DataFrame:
    """One row per ticker with a candle or an article: its latest session's date, close and return
    since the session before, its number of articles, and the latest article's title and time."""
    return _part(store, "tickers", BOARD)


def follow_responses(
    store: jobs.Store,
    folder: str,
    progress: str,
    feed: str,
    manifest: DataFrame | None = None,
    files_per_trigger: int | None = None,
) -> None:
    """Loads every candle or news response under folder that isn't loaded yet into the warehouse
    and the board. progress is the folder that remembers which are; a trigger that was stopped
    is run again whole. manifest is as in read_landed_json. The two feeds have a stream
    each; run them one after the other, as both write dim_time and the board.

    One trigger takes all of these files, so that each of their dates is rebuilt once. With
    files_per_trigger it takes only so many, and a date is rebuilt by every trigger that
    finds a file of it."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        dates = LOADS[feed](store, lake.stored_once(batch, "landed-records"), merge=True)
        if dates:
            part, rows = ("prices", date_prices) if feed == "ohlc_feed" else ("news", date_news)
            lake.replace_partitions(rows(store, dates), store.path("board", part), dates)
            write_board(store)

    responses = landing.read_landed_json(store.spark, folder, feed, manifest, True, files_per_trigger)
    run_new_files(responses, each_batch, progress)
