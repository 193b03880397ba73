"""The sector ranking on a few made-up companies whose measures can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.plans.outlook import sector_outlook

CANDLES = "ticker string, time_stamp timestamp, open double, high double, low double, close double, vwap double, volume long, trades long"
MENTIONS = "ticker string, published_at timestamp, relevance_score double, ticker_sentiment_score double"
START = dt.datetime(2025, 1, 1, 20)


def outlook(spark, prices, news, sectors, **options):
    """prices: per ticker its closes and volumes by day; news: ticker, hours before the last session,
    relevance and score; sectors: per ticker."""
    candles = [(t, START + dt.timedelta(days=i), c, c, c, c, c, v, 1) for t, own in prices.items() for i, (c, v) in enumerate(own)]
    last = max((c[1] for c in candles), default=START)
    mentions = [(t, last - dt.timedelta(hours=h), rel, score) for t, h, rel, score in news]
    found = sector_outlook(
        spark.createDataFrame(candles, CANDLES),
        spark.createDataFrame(mentions, MENTIONS),
        spark.createDataFrame(list(sectors.items()), "company_ticket string, company_industry_sector string"),
        **options,
    )
    return {r.sector: tuple(r)[1:] for r in found.collect()}


def test_measures_and_ranks(spark):
    prices = {
        "UP": [(float(c), 10) for c in (1, 2, 3, 4, 5, 6)],
        "FLAT": [(2.0, 5)] * 4 + [(2.0, 10)] * 2,
        "ZERO": [(1.0, 10)] * 5 + [(0.0, 10)],
        "NEW": [(3.0, 1)],
    }
    news = [("UP", 0, 1.0, 0.5), ("UP", 24, 3.0, 0.1), ("UP", 25, 9.0, -1.0), ("UP", -1, 9.0, -1.0), ("FLAT", 3, 0.0, 0.9)]
    sectors = {"UP": "A", "FLAT": "A", "ZERO": "B", "NEW": "C", "UNTRADED": "D"}
    got = outlook(spark, prices, news, sectors, days=1, span=2)
    # A: UP is forecast 7 after 6, FLAT stays; volumes 40 after 30.
    assert got["A"] == pytest.approx((2, 0.5, (7 / 6 - 1) / 2, 0.8 / 4, 40 / 30 - 1, 1.0, 1))
    # B's latest close is 0, so it has no forecast return. Equal measures and nulls share a rank.
    assert got["B"] == (1, 0.0, None, None, 0.0, 2.0, 2)
    assert got["C"] == (1, 0.0, None, None, None, 2.25, 3)
    assert "D" not in got


def test_no_sessions_give_no_sectors(spark):
    assert outlook(spark, {}, [], {"A": "x"}) == {}
