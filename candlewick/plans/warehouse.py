"""Warehouse loads: dim_companies, dim_time, fact_candles, and the news dimensions and facts.

The builders take landing records and dimension tables and return the rows to store.
Daily tables are keyed by batch date (the yyyy_MM_dd folder of the landed file), so one
date can be rebuilt on its own and reruns replace rather than add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.text import is_blank
from candlewick.functions.time import batch_date_of, calendar_columns, crawl_of, time_id_of
from candlewick.operators.cleaning import INPUT_ORDER, distinct_by_date, distinct_records, landed_file_buckets, require_columns
from candlewick.operators.joins import lookup_join
from candlewick.operators.keys import insert_if_absent, last_per_key, max_id, number_rows
from candlewick.sources.landing import news_columns, ohlc_columns

# Largest number of articles one API request returns; a full-day response that reaches
# it is replaced by the two half-day responses.
NEWS_REQUEST_CAP = 1000

EXPORT_COLUMNS = [
    "master_id",
    "company_name",
    "company_ticket",
    "company_is_delisted",
    "company_category",
    "company_currency",
    "company_location",
    "exchange_name",
    "region_name",
    "industry_name",
    "industry_sector",
    "sic_industry",
    "sic_sector",
]

DIM_COMPANY_COLUMNS = [
    "company_id",
    "batch_date",
    "company_name",
    "company_ticket",
    "company_is_delisted",
    "company_category",
    "company_currency",
    "company_location",
    "company_exchange_name",
    "company_region_name",
    "company_industry_name",
    "company_industry_sector",
    "company_sic_industry",
    "company_sic_sector",
]

CANDLE_CONTENT = [
    "batch_date",
    "ticker",
    "time_stamp",
    "open",
    "high",
    "low",
    "close",
    "vwap",
    "volume",
    "trades",
    "is_otc",
]
FACT_CANDLE_COLUMNS = [
    "company_id",
    "ticker",
    "batch_date",
    "time_id",
    "time_stamp",
    "open",
    "high",
    "low",
    "close",
    "vwap",
    "volume",
    "trades",
    "is_otc",
]
DIM_NEWS_COLUMNS = [
    "news_id",
    "src_file",
    "src_pos",
    "batch_date",
    "time_id",
    "title",
    "url",
    "published_at",
    "authors",
    "summary",
    "source",
    "overall_sentiment_score",
    "overall_sentiment_label",
]
# Company versions numbered within one window partition, at most.
IDS_PER_BUCKET = 1_000_000

# Ids of one batch date's articles: days since 1970 times this, plus a position within the
# date. A date that needs more positions stops the load.
NEWS_IDS_PER_DATE = 10**14


# ---------------------------------------------------------------- companies


def dim_companies_rows(exports: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New dim_companies versions: each export row stamped with its pull date, for pull
    dates not stored yet, numbered after the stored ids by (batch_date, master_id)."""
    exports = require_columns(exports, [*EXPORT_COLUMNS, "batch_date"])
    if stored is not None:
        exports = exports.join(stored.select("batch_date").distinct(), "batch_date", "left_anti")
    buckets = [F.col("batch_date"), F.floor(F.col("master_id") / IDS_PER_BUCKET)]
    numbered = number_rows(exports, ["batch_date", "master_id"], "company_id", buckets, max_id(stored, "company_id"))
    return numbered.select(
        "company_id",
        "batch_date",
        "company_name",
        "company_ticket",
        "company_is_delisted",
        "company_category",
        "company_currency",
        "company_location",
        F.col("exchange_name").alias("company_exchange_name"),
        F.col("region_name").alias("company_region_name"),
        F.col("industry_name").alias("company_industry_name"),
        F.col("industry_sector").alias("company_industry_sector"),
        F.col("sic_industry").alias("company_sic_industry"),
        F.col("sic_sector").alias("company_sic_sector"),
    )


def current_companies(dim_companies: DataFrame) -> DataFrame:
    """The current version of every ticker: latest batch_date, then highest company_id."""
    return last_per_key(dim_companies, ["company_ticket"], ["batch_date", "company_id"]).select(
        *DIM_COMPANY_COLUMNS
    )


def last_company_per_ticker(dim_companies: DataFrame) -> DataFrame:
    """The last stored version of every ticker by company_id."""
    return last_per_key(
        dim_companies.select("company_ticket", "company_id", "company_name", "company_is_delisted", "batch_date"),
        ["company_ticket"],
        ["company_id"],
    ).select("company_ticket", "company_id", "company_name", "company_is_delisted", "batch_date")


def known_tickers(dim_companies: DataFrame) -> DataFrame:
    """Every ticker some company version carries."""
    return dim_companies.select(F.col("company_ticket").alias("ticker")).distinct()


# ---------------------------------------------------------------- dim_time


def feed_dates(*feeds: DataFrame) -> DataFrame:
    """Batch dates that delivered at least one record in any of the feeds."""
    dates = None
    for feed in feeds:
        d = feed.select(batch_date_of(F.col("src_file")).alias("date"))
        dates = d if dates is None else dates.unionByName(d)
    return dates.where(F.col("date").isNotNull()).distinct()


def dim_time_rows(dates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Calendar rows for dates not stored yet. time_id is yyyymmdd, so it does not depend
    on load order or reruns."""
    if stored is not None:
        dates = dates.join(stored.select("date"), "date", "left_anti")
    d = F.col("date")
    return dates.select(time_id_of(d).alias("time_id"), d, *calendar_columns(d))


# ---------------------------------------------------------------- candles


def candle_content(ohlc_feed: DataFrame) -> DataFrame:
    """Candles counted once per batch date and content: retried files and repeated
    deliveries differ only in src_file and src_pos, so they collapse here."""
    typed = ohlc_feed.select(batch_date_of(F.col("src_file")).alias("batch_date"), *ohlc_columns())
    return typed.dropDuplicates(CANDLE_CONTENT)


def known_candles(content: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Candles whose ticker (case-sensitive) a company version carries, with the highest
    company_id of that ticker."""
    lookup = last_company_per_ticker(dim_companies).select(
        F.col("company_ticket").alias("ticker"), "company_id"
    )
    return lookup_join(content, lookup, "ticker")


def candle_reject_reason() -> F.Column:
    return F.when(F.col("vwap").isNull(), F.lit("null_vwap")).when(F.col("trades").isNull(), F.lit("null_trades"))


def fact_candle_rows(known: DataFrame) -> DataFrame:
    """Known candles with every required value, keyed to company and date."""
    return known.where(F.col("vwap").isNotNull() & F.col("trades").isNotNull()).select(
        *[time_id_of(F.col("batch_date")).alias("time_id") if c == "time_id" else F.col(c) for c in FACT_CANDLE_COLUMNS]
    )


def candle_reject_rows(known: DataFrame) -> DataFrame:
    """Known candles lacking a required value, with the reason. The plain null tests reach
    the scan, so only these few candles are shuffled and joined."""
    lacking = known.where(F.col("vwap").isNull() | F.col("trades").isNull())
    return lacking.select("ticker", "batch_date", "time_stamp", candle_reject_reason().alias("reason"))


def unmatched_candle_tickers(content: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Candle tickers that no company version carries, with how many candles they had."""
    unknown = lookup_join(content, known_tickers(dim_companies), "ticker", how="left_anti")
    return unknown.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("candles"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
    )


# ---------------------------------------------------------------- news


def news_rows(news_feed: DataFrame) -> DataFrame:
    """Article records with their crawl, landing time and typed fields; copies of a
    delivered record are still present (select_news_windows drops them)."""
    return news_feed.select(
        "src_file",
        "src_pos",
        "landed_at",
        batch_date_of(F.col("src_file")).alias("batch_date"),
        crawl_of(F.col("src_file")).alias("crawl"),
        "time_published",
        *news_columns(),
    )


def news_files(rows: DataFrame) -> DataFrame:
    """One row per landed news file: its distinct records (file_records), the size of its
    crawl's full-day response (crawl_full, null without one) and its first position within
    the batch date (file_offset).

    Positions follow the date's files in name order, each taking as many as its largest
    src_pos + 1. Only file names, positions and windows are read, and copies of a record
    collapse before they are shuffled."""
    sizes = rows.groupBy("crawl", "batch_date", "src_file").agg(
        F.count_distinct(F.struct("src_pos")).alias("file_records"),
        F.bool_or(F.col("request_window") == "full").alias("_full"),
        (F.max("src_pos") + 1).cast("long").alias("_span"),
    )
    earlier = Window.partitionBy("batch_date").orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "src_file",
        "file_records",
        F.max(F.when(F.col("_full"), F.col("file_records"))).over(Window.partitionBy("crawl")).alias("crawl_full"),
        F.coalesce(F.sum("_span").over(earlier), F.lit(0)).alias("file_offset"),
    )


def select_news_windows(
    rows: DataFrame, cap: int = NEWS_REQUEST_CAP, files: DataFrame | None = None, repeats: bool = True
) -> DataFrame:
    """Keeps, per crawl, the full-day response when it holds fewer than cap records, else
    the two half-day responses; a crawl without a full-day response keeps everything.
    cap_reached marks records of half-day files that themselves reached the cap.

    files is news_files of the whole crawls (taken from rows when not given); rows may then
    be only some of their records. A stored files table small enough is broadcast, so
    records are dropped before anything is shuffled. Copies of a delivered record collapse
    last; without repeats in the rows, that step and its shuffle are left out."""
    window = F.col("request_window")
    files = (news_files(rows) if files is None else files).withColumnRenamed("src_file", "_file")
    half = window.isin("am", "pm")
    keep = (
        F.when(F.col("crawl_full").isNull(), F.lit(True))
        .when(F.col("crawl_full") < cap, F.coalesce(window == "full", F.lit(False)))
        .otherwise(F.coalesce(half, F.lit(False)))
    )
    cap_reached = F.coalesce(half & (F.col("file_records") >= cap), F.lit(False))
    kept = rows.join(files, F.col("src_file").eqNullSafe(F.col("_file"))).where(keep)
    kept = kept.withColumn("cap_reached", cap_reached).drop("_file", "file_records", "crawl_full")
    return distinct_records(kept) if repeats else kept


def news_reject_reason() -> F.Column:
    def blank(c: str) -> F.Column:
        return F.coalesce(is_blank(F.col(c)), F.lit(True))

    return (
        F.when(F.col("published_at").isNull(), F.lit("bad_time_published"))
        .when(blank("title"), F.lit("null_title"))
        .when(blank("url"), F.lit("null_url"))
    )


def news_reject_rows(rows: DataFrame, cap: int, files: DataFrame, repeats: bool = True) -> DataFrame:
    """Selected records that the warehouse cannot store, with the reason. They are picked out
    before the window choice, so no other article is shuffled."""
    rejected = rows.withColumn("reason", news_reject_reason()).where(F.col("reason").isNotNull())
    return select_news_windows(
        rejected.select("src_file", "src_pos", "time_published", "reason", "batch_date", "request_window"), cap, files, repeats
    ).select("src_file", "src_pos", "time_published", "reason", "batch_date")


def news_id_of(batch_date: F.Column, position: F.Column) -> F.Column:
    """The id of the article at a position within its batch date."""
    too_many = F.raise_error(F.lit(f"a batch date holds more than {NEWS_IDS_PER_DATE} news positions"))
    within = F.when(position < NEWS_IDS_PER_DATE, position).otherwise(too_many.cast("long"))
    return F.unix_date(batch_date).cast("long") * NEWS_IDS_PER_DATE + within


def dim_news_rows(rows: DataFrame, cap: int, files: DataFrame, repeats: bool = True) -> DataFrame:
    """Selected articles that can be stored, with a news_id and the date key; landed_at,
    topics and ticker_sentiment ride along for the facts.

    news_id is the date's days since 1970 * 10^14 plus the record's position within it (see
    news_files). It depends only on the date's own files, so a rerun of the date gives the
    same ids. Records of a file without a dated folder have no date and are left out. The rows
    come in the order of their dates, or without repeats as they lie in rows."""
    valid = rows.where(news_reject_reason().isNull() & F.col("batch_date").isNotNull())
    numbered = select_news_windows(valid, cap, files, repeats=False)
    numbered = distinct_by_date(numbered) if repeats else numbered
    time_id = time_id_of(F.col("batch_date"))
    return numbered.select(
        news_id_of(F.col("batch_date"), F.col("file_offset") + F.col("src_pos")).alias("news_id"),
        "src_file",
        "src_pos",
        "batch_date",
        time_id.alias("time_id"),
        "title",
        "url",
        "published_at",
        "authors",
        "summary",
        "source",
        "overall_sentiment_score",
        "overall_sentiment_label",
        "landed_at",
        "topics",
        "ticker_sentiment",
    )


def topic_entries(dim_news: DataFrame) -> DataFrame:
    """One row per topics entry of each article, with its array position."""
    carried = ["news_id", *INPUT_ORDER, "batch_date", "title", "published_at", "overall_sentiment_score"]
    return dim_news.select(*carried, F.posexplode("topics").alias("topic_pos", "t")).select(
        *carried,
        "topic_pos",
        F.col("t.topic").alias("topic_name"),
        F.col("t.relevance_score").alias("relevance_score"),
    )


def dim_topics_rows(dim_news: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New topic names, numbered by first appearance (input order, then array position)."""
    names = topic_entries(dim_news).where(F.col("topic_name").isNotNull()).select(
        *INPUT_ORDER, "topic_pos", "topic_name"
    )
    new = insert_if_absent(
        names, ["topic_name"], [*INPUT_ORDER, "topic_pos"], "topic_id", landed_file_buckets(), stored
    )
    return new.select("topic_id", "topic_name")


def fact_news_topic_entries(dim_news: DataFrame, dim_topics: DataFrame) -> DataFrame:
    """Topic entries of each article that name a stored topic and carry a numeric score."""
    entries = topic_entries(dim_news).where(F.col("relevance_score").isNotNull())
    return lookup_join(entries, dim_topics.select("topic_name", "topic_id"), "topic_name")


def fact_news_topic_rows(entries: DataFrame) -> DataFrame:
    return entries.select("news_id", "src_file", "src_pos", "topic_id", "topic_name", "relevance_score")


def mention_entries(dim_news: DataFrame) -> DataFrame:
    """One row per ticker_sentiment entry of each article."""
    carried = ["news_id", "src_file", "src_pos", "batch_date", "title", "published_at"]
    return dim_news.select(*carried, F.explode("ticker_sentiment").alias("m")).select(
        *carried,
        F.col("m.ticker").alias("ticker"),
        F.col("m.relevance_score").alias("relevance_score"),
        F.col("m.ticker_sentiment_score").alias("ticker_sentiment_score"),
        F.col("m.ticker_sentiment_label").alias("ticker_sentiment_label"),
    )


def fact_news_company_entries(dim_news: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Mentions of known tickers with numeric scores and a label, linked to the ticker's
    current company version."""
    complete = mention_entries(dim_news).where(
        F.col("relevance_score").isNotNull()
        & F.col("ticker_sentiment_score").isNotNull()
        & F.col("ticker_sentiment_label").isNotNull()
    )
    current = current_companies(dim_companies).select(F.col("company_ticket").alias("ticker"), "company_id")
    return lookup_join(complete, current, "ticker")


def fact_news_company_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        "news_id",
        "src_file",
        "src_pos",
        "ticker",
        "company_id",
        "relevance_score",
        "ticker_sentiment_score",
        "ticker_sentiment_label",
    )


def unmatched_news_mentions(dim_news: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Mentioned ticker texts that no company version carries."""
    mentions = mention_entries(dim_news).where(F.col("ticker").isNotNull())
    unknown = lookup_join(mentions, known_tickers(dim_companies), "ticker", how="left_anti")
    return unknown.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("news_id").alias("articles"),
    )
