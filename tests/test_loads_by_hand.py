"""Master tables and news facts of a few made-up records, with the rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans import master, warehouse

from .test_history import listing

DAY = dt.date(2025, 7, 1)


def feed(spark, name, records):
    fields = schemas.FEEDS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in records], schemas.FEEDS[name])


def crawl(position, region, exchanges, opens="09:30"):
    return {
        "src_file": "markets/2025_07_01/000/markets.json", "src_pos": position, "landed_at": dt.datetime(2025, 7, 1, 3),
        "region": region, "primary_exchanges": exchanges, "local_open": opens, "local_close": "16:00",
    }


def test_master_tables(spark):
    markets = feed(spark, "market_hours", [
        crawl(0, "United States", "NASDAQ, NYSE"),
        crawl(1, "Canada", " "),  # a region without exchanges
        crawl(2, "United States", "NYSE, BATS", opens="08:00"),  # the first hours stay
        crawl(3, "Nowhere", "NONE", opens=""),  # without hours it is no region, so its exchange has none either
    ])
    pulls = feed(spark, "company_listings", [
        listing(DAY, "AAA", 0),
        listing(DAY, "BBB", 1, exchange="BATS"),  # listed elsewhere
        listing(DAY, "CCC", 2, industry="Mining"),
        listing(DAY, "AAA", 3, name="Later Name"),  # the first row of a ticker stays
        listing(DAY, "DDD", 4, currency="EUR"),
        listing(DAY, "EEE", 5, sic="none"),
    ])
    tables = master.build_master(markets, pulls)
    assert sorted(map(tuple, tables.regions.collect())) == [(1, "United States", "09:30", "16:00"), (2, "Canada", "09:30", "16:00")]
    assert sorted(map(tuple, tables.exchanges.collect())) == [(1, "NASDAQ", 1), (2, "NYSE", 1), (3, "BATS", 1)]
    assert sorted(r.industry_id for r in tables.industries.collect()) == [1, 2]
    found = sorted((r.company_id, r.company_ticket, r.company_industry_id) for r in tables.companies.collect())
    assert found == [(1, "AAA", 1), (2, "CCC", 2)]
    assert "Later Name" not in {r.company_name for r in tables.companies.collect()}


def test_news_facts(spark):
    news = spark.createDataFrame(
        [
            (7, "a.json", 0, dt.datetime(2025, 7, 1), DAY, "First", dt.datetime(2025, 7, 1, 9), [("Energy", 0.5), (None, 0.9), ("Tech", None)], [("AAA", 0.4, 0.2, "Bullish"), ("ZZZ", 0.1, 0.1, "Neutral")]),
            (8, "a.json", 1, dt.datetime(2025, 7, 1), DAY, "Second", dt.datetime(2025, 7, 1, 8), [("Energy", 0.7)], [("AAA", None, 0.2, "Bullish")]),
        ],
        "news_id long, src_file string, src_pos int, landed_at timestamp, batch_date date, title string, published_at timestamp, "
        "topics array<struct<topic: string, relevance_score: double>>, "
        "ticker_sentiment array<struct<ticker: string, relevance_score: double, ticker_sentiment_score: double, ticker_sentiment_label: string>>",
    ).withColumn("overall_sentiment_score", F.lit(0.1))
    topics = warehouse.dim_topics_rows(news)
    assert sorted(map(tuple, topics.collect())) == [(1, "Energy"), (2, "Tech")]
    facts = warehouse.fact_news_topic_rows(warehouse.fact_news_topic_entries(news, topics))
    assert sorted((r.news_id, r.topic_name, r.relevance_score) for r in facts.collect()) == [(7, "Energy", 0.5), (8, "Energy", 0.7)]
    unknown = warehouse.unmatched_news_mentions(news, spark.createDataFrame([(1, "AAA")], "company_id long, company_ticket string"))
    assert [tuple(r) for r in unknown.collect()] == [("ZZZ", 1, 1)]
