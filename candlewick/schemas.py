"""Schemas of the landing feeds and of the master and warehouse tables.

Landing tables hold one row per record of a landed JSON response plus where and when
it landed (src_file, src_pos, landed_at). Master and warehouse schemas are the typed
tables the loads write; they are declared here so that a first load sees typed empty
tables and every write keeps the same column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LANDING_FIELDS = (
    ("src_file", StringType()),
    ("src_pos", IntegerType()),
    ("landed_at", TimestampType()),
)

MARKET_HOURS = _schema(
    *LANDING_FIELDS,
    ("market_type", StringType()),
    ("region", StringType()),
    ("primary_exchanges", StringType()),
    ("local_open", StringType()),
    ("local_close", StringType()),
    ("current_status", StringType()),
    ("notes", StringType()),
)

COMPANY_LISTINGS = _schema(
    *LANDING_FIELDS,
    ("name", StringType()),
    ("ticker", StringType()),
    ("exchange", StringType()),
    ("category", StringType()),
    ("currency", StringType()),
    ("isDelisted", BooleanType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("sicSector", StringType()),
    ("sicIndustry", StringType()),
    ("sic", StringType()),
    ("location", StringType()),
)

OHLC_FEED = _schema(
    *LANDING_FIELDS,
    ("ticker", StringType()),
    ("session_ms", LongType()),
    ("open_price", DoubleType()),
    ("high_price", DoubleType()),
    ("low_price", DoubleType()),
    ("close_price", DoubleType()),
    ("volume", DoubleType()),
    ("vwap", DoubleType()),
    ("trade_count", LongType()),
    ("otc", BooleanType()),
)

RAW_TOPIC = _schema(("topic", StringType()), ("relevance_score", StringType()))
RAW_TICKER_SENTIMENT = _schema(
    ("ticker", StringType()),
    ("relevance_score", StringType()),
    ("ticker_sentiment_score", StringType()),
    ("ticker_sentiment_label", StringType()),
)

NEWS_FEED = _schema(
    *LANDING_FIELDS,
    ("time_from", StringType()),
    ("time_to", StringType()),
    ("title", StringType()),
    ("url", StringType()),
    ("time_published", StringType()),
    ("authors", ArrayType(StringType())),
    ("summary", StringType()),
    ("source", StringType()),
    ("overall_sentiment_score", DoubleType()),
    ("overall_sentiment_label", StringType()),
    ("topics", ArrayType(RAW_TOPIC)),
    ("ticker_sentiment", ArrayType(RAW_TICKER_SENTIMENT)),
)

FEEDS = {
    "market_hours": MARKET_HOURS,
    "company_listings": COMPANY_LISTINGS,
    "ohlc_feed": OHLC_FEED,
    "news_feed": NEWS_FEED,
}

# Lake dataset name of each feed.
LAKE_DATASETS = {
    "market_hours": "markets",
    "company_listings": "companies",
    "ohlc_feed": "ohlc",
    "news_feed": "news",
}

TOPIC = _schema(("topic", StringType()), ("relevance_score", DoubleType()))
TICKER_SENTIMENT = _schema(
    ("ticker", StringType()),
    ("relevance_score", DoubleType()),
    ("ticker_sentiment_score", DoubleType()),
    ("ticker_sentiment_label", StringType()),
)

# Master tables.
REGIONS = _schema(
    ("region_id", LongType()),
    ("region_name", StringType()),
    ("region_local_open", StringType()),
    ("region_local_close", StringType()),
)
INDUSTRIES = _schema(
    ("industry_id", LongType()),
    ("industry_name", StringType()),
    ("industry_sector", StringType()),
)
SIC_INDUSTRIES = _schema(
    ("sic_id", IntegerType()),
    ("sic_industry", StringType()),
    ("sic_sector", StringType()),
)
EXCHANGES = _schema(
    ("exchange_id", LongType()),
    ("exchange_name", StringType()),
    ("exchange_region_id", LongType()),
)
COMPANIES = _schema(
    ("company_id", LongType()),
    ("company_exchange_id", LongType()),
    ("company_industry_id", LongType()),
    ("company_sic_id", IntegerType()),
    ("company_name", StringType()),
    ("company_ticket", StringType()),
    ("company_is_delisted", BooleanType()),
    ("company_category", StringType()),
    ("company_currency", StringType()),
    ("company_location", StringType()),
)

# Warehouse tables.
DIM_TIME = _schema(
    ("time_id", LongType()),
    ("date", DateType()),
    ("day_of_week", StringType()),
    ("month", StringType()),
    ("quarter", StringType()),
    ("year", IntegerType()),
)
DIM_COMPANIES = _schema(
    ("company_id", LongType()),
    ("batch_date", DateType()),
    ("company_name", StringType()),
    ("company_ticket", StringType()),
    ("company_is_delisted", BooleanType()),
    ("company_category", StringType()),
    ("company_currency", StringType()),
    ("company_location", StringType()),
    ("company_exchange_name", StringType()),
    ("company_region_name", StringType()),
    ("company_industry_name", StringType()),
    ("company_industry_sector", StringType()),
    ("company_sic_industry", StringType()),
    ("company_sic_sector", StringType()),
)
DIM_TOPICS = _schema(("topic_id", LongType()), ("topic_name", StringType()))
DIM_NEWS = _schema(
    ("news_id", LongType()),
    ("src_file", StringType()),
    ("src_pos", IntegerType()),
    ("batch_date", DateType()),
    ("time_id", LongType()),
    ("title", StringType()),
    ("url", StringType()),
    ("published_at", TimestampType()),
    ("authors", ArrayType(StringType())),
    ("summary", StringType()),
    ("source", StringType()),
    ("overall_sentiment_score", DoubleType()),
    ("overall_sentiment_label", StringType()),
)
FACT_CANDLES = _schema(
    ("company_id", LongType()),
    ("ticker", StringType()),
    ("batch_date", DateType()),
    ("time_id", LongType()),
    ("time_stamp", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("vwap", DoubleType()),
    ("volume", LongType()),
    ("trades", LongType()),
    ("is_otc", BooleanType()),
)
FACT_NEWS_TOPICS = _schema(
    ("news_id", LongType()),
    ("src_file", StringType()),
    ("src_pos", IntegerType()),
    ("topic_id", LongType()),
    ("topic_name", StringType()),
    ("relevance_score", DoubleType()),
)
FACT_NEWS_COMPANIES = _schema(
    ("news_id", LongType()),
    ("src_file", StringType()),
    ("src_pos", IntegerType()),
    ("ticker", StringType()),
    ("company_id", LongType()),
    ("relevance_score", DoubleType()),
    ("ticker_sentiment_score", DoubleType()),
    ("ticker_sentiment_label", StringType()),
)

MASTER_TABLES = {
    "regions": REGIONS,
    "industries": INDUSTRIES,
    "sicindustries": SIC_INDUSTRIES,
    "exchanges": EXCHANGES,
    "companies": COMPANIES,
}

WAREHOUSE_TABLES = {
    "dim_time": DIM_TIME,
    "dim_companies": DIM_COMPANIES,
    "dim_topics": DIM_TOPICS,
    "dim_news": DIM_NEWS,
    "fact_candles": FACT_CANDLES,
    "fact_news_topics": FACT_NEWS_TOPICS,
    "fact_news_companies": FACT_NEWS_COMPANIES,
}
