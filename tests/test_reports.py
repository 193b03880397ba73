"""The reports on a few made-up rows, with their expected results written out: nulls, ties,
superseded company versions and companies that share a name."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.plans import reports, warehouse

DAY, NEXT = dt.date(2025, 7, 1), dt.date(2025, 8, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def companies(spark):
    columns = (
        "company_id long, batch_date date, company_ticket string, company_name string, company_is_delisted boolean, "
        "company_location string, company_exchange_name string, company_industry_sector string, company_sic_sector string"
    )
    versions = [
        (1, DAY, "AAA", "Alpha Old", False, "Texas; U.S.A", "NYSE", "Energy", "Mining"),
        (2, DAY, "BBB", "Twin", False, "Canada", "NYSE", "Tech", None),
        (3, DAY, "CCC", "Twin", True, "Ohio; U.S.A", "NASDAQ", "Tech", "Services"),
        (4, NEXT, "AAA", "Alpha", False, "Ontario; Canada", "NASDAQ", "Energy", "Mining"),
        (5, NEXT, "DDD", "Delta", False, None, None, None, None),
    ]
    made = spark.createDataFrame(versions, columns)
    missing = [c for c in warehouse.DIM_COMPANY_COLUMNS if c not in made.columns]
    return warehouse.current_companies(made.withColumns({c: F.lit(None).cast("string") for c in missing}))


@pytest.fixture(scope="module")
def candles(spark, companies):
    at = dt.datetime(2025, 8, 4, 20)
    traded = [
        (1, "AAA", at, 1000, 9),  # of the superseded version
        (4, "AAA", at, 10, 1), (4, "AAA", at, 11, 1),
        (2, "BBB", at, 30, 2), (3, "CCC", at, 12, 3),
        (5, "DDD", at, 21, 4),
    ]
    facts = spark.createDataFrame(traded, "company_id long, ticker string, time_stamp timestamp, volume long, trades long")
    return facts, reports.candles_with_current_company(facts, companies)


def test_company_counts_take_the_latest_version(companies):
    assert rows(reports.companies_by_country(companies)) == [("Canada", 2), ("U.S.A", 1), (None, 1)]
    assert rows(reports.companies_by_sector(companies)) == [("Tech", 2), ("Energy", 1), (None, 1)]
    assert rows(reports.companies_by_sic_sector(companies)) == [(None, 2), ("Mining", 1), ("Services", 1)]
    assert set(rows(reports.companies_by_exchange(companies))) == {("NASDAQ", 2), ("NYSE", 1), (None, 1)}
    assert set(rows(reports.companies_by_delisted(companies))) == {(False, 3), (True, 1)}


def test_average_volume_is_rounded_half_up_and_ranked(candles, companies):
    facts, current = candles
    assert rows(reports.avg_volume_by_sector(current)) == [("Tech", 21, 1), (None, 21, 2), ("Energy", 11, 3)]
    history = reports.candles_with_ticker_history(facts, companies)
    assert rows(reports.avg_volume_by_sector(history)) == [("Energy", 340, 1), ("Tech", 21, 2), (None, 21, 3)]


def test_companies_sharing_a_name_merge_and_ties_go_by_name(candles):
    assert rows(reports.top_companies_by_volume(candles[1])) == [(1, "Twin", 42, 5), (2, "Alpha", 21, 2), (3, "Delta", 21, 4)]
    assert rows(reports.top_companies_by_volume(candles[1], k=2)) == [(1, "Twin", 42, 5), (2, "Alpha", 21, 2)]


def test_news_counts(spark):
    articles = [("B Wire", 9), ("A Wire", 9), ("A Wire", 23), (None, 0), ("B Wire", 9)]
    news = spark.createDataFrame([(s, dt.datetime(2025, 7, 1, h, 59)) for s, h in articles], "source string, published_at timestamp")
    assert rows(reports.news_by_source(news)) == [("A Wire", 2), ("B Wire", 2), (None, 1)]
    assert rows(reports.news_by_hour(news)) == [(0, 1), (9, 3), (23, 1)]
