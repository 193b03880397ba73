"""Named queries over a folder of landing tables.

Every function here takes a SparkSession and a folder holding market_hours.parquet,
company_listings.parquet, ohlc_feed.parquet and news_feed.parquet, loads every landed
record at once into empty tables (see Warehouse), and returns one table or report as a
lazy DataFrame. Stored, repeatable jobs over the same builders live in
candlewick.plans.jobs.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.cleaning import distinct_records
from candlewick import schemas
from candlewick.plans import backfill, backtest, history, insights, jobs, master, outlook, prediction, reports, restore, saved, signals, warehouse
from candlewick.plans.load import Warehouse
from candlewick.session import fresh_run_dir
from candlewick.sources import lake, landing


# All-at-once loads of this process, by session, landing folder, the landing files'
# fingerprint and load options.
_LOADS: dict[tuple, Warehouse] = {}
_LOADS_LOCK = threading.Lock()


def _load(spark: SparkSession, folder: str, **options) -> Warehouse:
    """The all-at-once load of the folder's feeds, stored under the shared folder.

    Queries over the same landing files share one stored load: its tables are written
    once, when a query first needs them, and later queries read them. The landing
    files' fingerprint (paths, sizes and modification times, from a metadata listing)
    is part of the key, so changed or newly landed files get a fresh load."""
    key = (
        spark.sparkContext.applicationId,
        folder.rstrip("/"),
        landing.fingerprint(spark, folder),
        tuple(sorted(options.items())),
    )
    with _LOADS_LOCK:
        if key not in _LOADS:
            _LOADS[key] = Warehouse(landing.load_feeds(spark, folder), fresh_run_dir(spark, "load"), **options)
        return _LOADS[key]


# ---------------------------------------------------------------- landing reads


def read_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Market-status crawls as typed rows with the exchange list split."""
    return landing.read_markets(landing.load_feeds(spark, folder).market_hours)


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Company request files of every pull as one typed table."""
    return landing.read_companies(landing.load_feeds(spark, folder).company_listings)


def read_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Daily candle records in warehouse names and types."""
    return landing.read_ohlc(landing.load_feeds(spark, folder).ohlc_feed)


def read_news(spark: SparkSession, folder: str) -> DataFrame:
    """News records with window tag, publication time and numeric scores."""
    return landing.read_news(landing.load_feeds(spark, folder).news_feed)


def latest_market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the most recently landed market crawl file (ties: greatest name),
    as the master-data loads pick their input."""
    market_hours = landing.load_feeds(spark, folder).market_hours
    latest = market_hours.select(F.max(F.struct("landed_at", "src_file"))["src_file"]).scalar()
    return distinct_records(market_hours.where(F.col("src_file") == latest)).select(
        "src_file",
        "src_pos",
        "market_type",
        "region",
        "primary_exchanges",
        "local_open",
        "local_close",
        "current_status",
        "notes",
    )


# ---------------------------------------------------------------- master data


def load_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The regions master table: first hours seen per region name."""
    return _load(spark, folder).regions


def load_industries(spark: SparkSession, folder: str) -> DataFrame:
    """The industries master table: every (industry, sector) pair of the company pulls."""
    return _load(spark, folder).industries


def load_sic_industries(spark: SparkSession, folder: str) -> DataFrame:
    """The SIC industries master table: a label pair keeps its first code."""
    return _load(spark, folder).sic_industries


def load_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """The exchanges master table with the region id of each exchange."""
    return _load(spark, folder).exchanges


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The companies master table: first accepted row per (ticker, delisted flag)."""
    return _load(spark, folder).companies


def company_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Company records that pass cleaning but would break a master-table constraint."""
    return _load(spark, folder).company_rejects.select("src_file", "src_pos", "ticker", "reason")


def export_companies(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """The flattened export of the run_date pull, or of every pull when none is given: each
    company is exported by the pull that first stored it, so the union over pulls lists
    every stored company once."""
    exports = _load(spark, folder).exports
    if run_date:
        exports = exports.where(F.col("batch_date") == F.lit(jobs.as_date(run_date)))
    return exports.drop("batch_date")


# ---------------------------------------------------------------- companies in the warehouse


def load_dim_companies(spark: SparkSession, folder: str) -> DataFrame:
    """dim_companies: each pull's export appended as versions stamped with its date."""
    return _load(spark, folder).dim_companies


def current_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every ticker."""
    return _load(spark, folder).current_companies


def last_company_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """The last stored version of every ticker by id."""
    return warehouse.last_company_per_ticker(_load(spark, folder).dim_companies)


def preview_table(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n rows of dim_companies by id."""
    return reports.preview_rows(_load(spark, folder).dim_companies, n)


def companies_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return reports.companies_by_exchange(_load(spark, folder).current_companies)


def companies_by_delisted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.companies_by_delisted(_load(spark, folder).current_companies)


def companies_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.companies_by_country(_load(spark, folder).current_companies)


def companies_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return reports.companies_by_sector(_load(spark, folder).current_companies)


def companies_by_sic_sector(spark: SparkSession, folder: str) -> DataFrame:
    return reports.companies_by_sic_sector(_load(spark, folder).current_companies)


def companies_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.companies_by_category(_load(spark, folder).current_companies)


# ---------------------------------------------------------------- candles


def load_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """dim_time: one calendar row per batch date with candles or news."""
    return _load(spark, folder).dim_time


def load_fact_candles(spark: SparkSession, folder: str) -> DataFrame:
    """fact_candles: every distinct candle of a known ticker with company and date keys."""
    return _load(spark, folder).fact_candles


def candle_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Candles of known tickers lacking VWAP or trades, with the reason."""
    return _load(spark, folder).candle_rejects.select("ticker", "batch_date", "time_stamp", "reason")


def unmatched_candle_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Candle tickers the load drops because no company version carries them."""
    load = _load(spark, folder)
    return warehouse.unmatched_candle_tickers(load.candle_content, load.dim_companies)


def daily_market_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_market_activity(_load(spark, folder).fact_candles)


def candles_with_current_company(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return reports.candles_with_current_company(load.fact_candles, load.current_companies)


def _current_candles(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return reports.candles_with_current_company(load.fact_candles, load.current_companies)


def avg_volume_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Mean volume per candle by industry sector of current company versions, ranked."""
    return reports.avg_volume_by_sector(_current_candles(spark, folder))


def avg_volume_by_sic_sector(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_volume_by_sic_sector(_current_candles(spark, folder))


def avg_volume_by_sector_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean volume per candle by sector with company history rolled up by ticker."""
    load = _load(spark, folder)
    return reports.avg_volume_by_sector(
        reports.candles_with_ticker_history(load.fact_candles, load.current_companies)
    )


def sector_volume_share(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    """Each industry sector's traded volume and share of all volume, per month."""
    return reports.sector_volume_share(_current_candles(spark, folder), period)


def top_companies_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_companies_by_volume(_current_candles(spark, folder))


def ohlc_resample(spark: SparkSession, folder: str, period: str = "week") -> DataFrame:
    return insights.ohlc_resample(_load(spark, folder).fact_candles, period)


def price_trend(spark: SparkSession, folder: str, short: int = 5, long: int = 20) -> DataFrame:
    return insights.price_trend(_load(spark, folder).fact_candles, short, long)


def weekly_price_trend(
    spark: SparkSession, folder: str, period: str = "week", short: int = 5, long: int = 20
) -> DataFrame:
    return insights.weekly_price_trend(_load(spark, folder).fact_candles, period, short, long)


def price_forecast(spark: SparkSession, folder: str, lookback: int = 20, horizon: int = 1) -> DataFrame:
    return insights.price_forecast(_load(spark, folder).fact_candles, lookback, horizon)


def volume_outliers(spark: SparkSession, folder: str, lookback: int = 20, z: float = 3.0) -> DataFrame:
    return insights.volume_outliers(_load(spark, folder).fact_candles, lookback, z)


def volume_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return insights.volume_price_correlation(_load(spark, folder).fact_candles)


def sector_performance(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    load = _load(spark, folder)
    return insights.sector_performance(load.fact_candles, load.current_companies, period)


# ---------------------------------------------------------------- news


def select_news_windows(spark: SparkSession, folder: str, cap: int = warehouse.NEWS_REQUEST_CAP) -> DataFrame:
    """Per crawl: the full-day response under the cap, else the two half-day responses."""
    load = _load(spark, folder, news_cap=cap)
    return load.selected_news.select("src_file", "src_pos", "request_window", "url", "cap_reached")


def news_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Selected news records the warehouse cannot store, with the reason."""
    return _load(spark, folder).news_rejects.select("src_file", "src_pos", "time_published", "reason")


def load_dim_news(spark: SparkSession, folder: str) -> DataFrame:
    """dim_news: one row per selected, valid article record."""
    return _load(spark, folder).dim_news


def load_dim_topics(spark: SparkSession, folder: str) -> DataFrame:
    """dim_topics: every topic name of the loaded articles, numbered by first appearance."""
    return _load(spark, folder).dim_topics


def load_fact_news_topics(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).fact_news_topics


def load_fact_news_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).fact_news_companies


def unmatched_news_mentions(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return warehouse.unmatched_news_mentions(load.news, load.dim_companies)


def distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_topics(warehouse.topic_entries(_load(spark, folder).news))


def news_source_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, articles, mean overall sentiment and the count of each label."""
    return reports.news_source_sentiment(_load(spark, folder).dim_news)


def repeated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by more than one loaded article record."""
    return reports.repeated_titles(_load(spark, folder).dim_news)


def news_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.news_by_source(_load(spark, folder).dim_news)


def news_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.news_by_hour(_load(spark, folder).dim_news)


def ticker_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return insights.ticker_daily_sentiment(_load(spark, folder).news_company_entries)


def topic_sentiment(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    return insights.topic_sentiment(_load(spark, folder).news_topic_entries, period)


def session_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and session, the latest daily news sentiment known on the session date."""
    load = _load(spark, folder)
    return insights.session_news_sentiment(load.fact_candles, load.news_company_entries)


def topic_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return insights.topic_price_impact(load.fact_candles, load.news_company_entries, load.news_topic_entries)


def ticker_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, its volatility, sensitivity to the market and deepest fall."""
    return signals.ticker_risk_profile(_load(spark, folder).fact_candles)


def daily_market_brief(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per trading date, the biggest gainers and losers, each with the news behind it."""
    load = _load(spark, folder)
    return signals.daily_market_brief(load.fact_candles, load.news_company_entries, load.current_companies, top)


def sector_outlook(spark: SparkSession, folder: str, days: int = 30, span: int = 20) -> DataFrame:
    """The industry sectors ranked by price trend, price forecast, recent news and trading interest."""
    load = _load(spark, folder)
    return outlook.sector_outlook(load.fact_candles, load.news_company_entries, load.current_companies, days, span)


def next_session_model(spark: SparkSession, folder: str, split_date: str = "2025-08-29") -> DataFrame:
    """How likely each ticker's next close is higher, by a model of the sessions up to split_date. The
    model is saved under the shared folder."""
    load = _load(spark, folder)
    path = fresh_run_dir(spark, "next-session-model")
    return prediction.next_session_model(load.fact_candles, load.news_company_entries, split_date, path)


def next_session_losses(spark: SparkSession, folder: str, split_date: str = "2025-08-29") -> DataFrame:
    """The next-session model's log loss on known and on later sessions, beside a constant guess's."""
    return prediction.model_losses(next_session_model(spark, folder, split_date))


# ---------------------------------------------------------------- feed health and listing changes


def news_event_study(spark: SparkSession, folder: str, threshold: float = 0.35, window: int = 5) -> DataFrame:
    """How prices moved in the sessions around clearly good and bad news about a company."""
    load = _load(spark, folder)
    return signals.news_event_study(load.fact_candles, load.news_company_entries, threshold, window)


def momentum_backtest(spark: SparkSession, folder: str, lookback: int = 20, hold: int = 5, cost: float = 0.001) -> DataFrame:
    """What keeping the tickers that rose most would have earned, beside holding all of them."""
    return backtest.momentum_backtest(_load(spark, folder).fact_candles, lookback, hold, cost)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files of every feed that arrived more than a day after their batch date."""
    feeds = landing.load_feeds(spark, folder)
    return reports.late_files({f: getattr(feeds, f) for f in schemas.FEEDS}, schemas.LAKE_DATASETS)


def ticker_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the trading sessions it misses between its first and last candle."""
    return reports.ticker_session_gaps(_load(spark, folder).fact_candles)


def company_pull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each monthly company pull differs from the one before it, per ticker."""
    return reports.company_pull_changes(landing.read_companies(landing.load_feeds(spark, folder).company_listings))


# ---------------------------------------------------------------- stored jobs


def _store(spark: SparkSession, label: str) -> jobs.Store:
    """A fresh stored pipeline under the shared folder."""
    return jobs.Store(spark, fresh_run_dir(spark, label))


def monthly_company_refresh(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """The monthly master-data job run for every pull up to run_date (the latest pull when
    none is given), in order, into a fresh store; returns the dim_companies versions of
    run_date."""
    feeds = landing.load_feeds(spark, folder)
    store = _store(spark, "monthly")
    dates = jobs.pull_dates(feeds)
    last = jobs.as_date(run_date) if run_date else (dates[-1] if dates else None)
    out = store.require(jobs.WAREHOUSE, "dim_companies").limit(0)
    for day in dates:
        if last is not None and day <= last:
            out = jobs.monthly_company_refresh(store, feeds, day)
    return out


def restore_master_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the five master tables in a fresh store from the snapshots that loading them
    left, and returns the companies."""
    load, store = _load(spark, folder), _store(spark, "restored")
    load.master_tables()
    restore.restore_master_tables(store, f"{load.root}/staging")
    return store.require(jobs.MASTER, "companies").select(*master.COMPANY_COLUMNS)


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every company's versions with the dates they held, from all pulls added in order to a
    fresh store."""
    feeds, store = landing.load_feeds(spark, folder), _store(spark, "history")
    for day in jobs.pull_dates(feeds):
        history.add_company_pull(store, feeds, day)
    return history.stored_history(store)


def warehouse_backfill(spark: SparkSession, folder: str, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """Loads every landed date, or those of a range, into a fresh store and accounts for every
    candle and news record."""
    return backfill.warehouse_backfill(_store(spark, "backfill"), landing.load_feeds(spark, folder), from_date, to_date)


def _store_with_companies(spark: SparkSession, folder: str, label: str) -> tuple[jobs.Store, landing.Feeds]:
    """A fresh store whose dim_companies holds every pull's versions."""
    feeds = landing.load_feeds(spark, folder)
    store = _store(spark, label)
    lake.append_rows(_load(spark, folder).dim_companies, store.path(jobs.WAREHOUSE, "dim_companies"))
    return store, feeds


def daily_candle_load(spark: SparkSession, folder: str, batch_date: str | None = None) -> DataFrame:
    """The daily candle job for batch_date, or for every landed date in one pass when none
    is given; returns the fact_candles rows of the dates loaded."""
    store, feeds = _store_with_companies(spark, folder, "candles")
    if batch_date:
        return jobs.daily_candle_load(store, feeds, batch_date)
    jobs.load_candle_dates(store, feeds.ohlc_feed)
    return store.require(jobs.WAREHOUSE, "fact_candles").select(*warehouse.FACT_CANDLE_COLUMNS)


def daily_news_load(spark: SparkSession, folder: str, batch_date: str | None = None) -> DataFrame:
    """The daily news job for batch_date, or for every landed date in one pass when none is
    given; returns the dim_news rows of the dates loaded."""
    store, feeds = _store_with_companies(spark, folder, "news")
    if batch_date:
        return jobs.daily_news_load(store, feeds, batch_date)
    jobs.load_news_dates(store, feeds.news_feed)
    return store.require(jobs.WAREHOUSE, "dim_news").select(*warehouse.DIM_NEWS_COLUMNS)


def publish_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Copies the four feeds into a fresh Parquet lake and lists, per dataset and batch
    date, the records and landed files written."""
    feeds = landing.load_feeds(spark, folder)
    store = _store(spark, "lake")
    jobs.publish_to_lake(store, feeds)
    return lake.lake_summary(spark, store.path("lake"), schemas.LAKE_DATASETS)


# ---------------------------------------------------------------- whole warehouse


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_row_counts(_load(spark, folder).warehouse_tables())


def query_to_parquet(
    spark: SparkSession,
    folder: str,
    text: str = saved.TRADED_MONEY,
    parameters: str = '{"otc": false}',
    run_date: str = "2025-09-14",
    path: str | None = None,
) -> DataFrame:
    """Saves the rows of one SELECT over the master and warehouse tables as the Parquet file of run_date
    under path (a new shared folder when none is given). parameters: JSON text with the values of
    the text's named parameters."""
    load = _load(spark, folder)
    rows = saved.select(spark, {**load.master_tables(), **load.warehouse_tables()}, text, json.loads(parameters))
    return saved.save_dated(rows, path or fresh_run_dir(spark, "saved-query"), jobs.as_date(run_date))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness and foreign-key violations, one count per rule."""
    load = _load(spark, folder)
    return reports.check_constraints(load.master_tables(), load.warehouse_tables())
