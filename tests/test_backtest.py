"""The trading rule on a few made-up price series whose outcome can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick import queries
from candlewick.plans.backtest import momentum_backtest

SCHEMA = "ticker string, time_stamp timestamp, open double, high double, low double, close double, vwap double, volume long, trades long"


def candles(spark, closes):
    """closes: per ticker its close on each day, None for a day without a session."""
    start = dt.datetime(2025, 1, 1, 5)
    rows = [(t, start + dt.timedelta(days=i), c, c, c, c, c, 10, 1) for t, own in closes.items() for i, c in enumerate(own) if c is not None]
    return spark.createDataFrame(rows, SCHEMA)


def test_picks_costs_and_values(spark):
    # A rises first and B later; C has no last session, so it is sold at the close before.
    rows = candles(spark, {"A": [1.0, 2.0, 4.0, 4.0, 2.0], "B": [1.0, 1.0, 1.0, 3.0, 6.0], "C": [1.0, 1.0, 2.0, 2.0, None], "D": [0.0, 1.0, 1.0, 1.0, 1.0]})
    got = [tuple(r)[2:] for r in momentum_backtest(rows, lookback=1, hold=1, cost=0.1).orderBy("buy_date").collect()]
    expected = [
        (3, 1, 1.0 - 0.1, 2 / 3, 1.9, 5 / 3),  # day 1: A; D's close of 0 is no session
        (4, 1, 0.0, 0.5, 1.9, 2.5),  # day 2: A again, ahead of C by name
        (4, 1, 1.0 - 0.1, 0.125, 1.9 * 1.9, 2.5 * 1.125),  # day 3: B
    ]
    assert got == [pytest.approx(e) for e in expected]


def test_too_few_dates_give_no_rows(spark):
    assert momentum_backtest(candles(spark, {"A": [1.0, 2.0]})).count() == 0
    assert momentum_backtest(candles(spark, {"A": [1.0]}).limit(0)).count() == 0


def test_landed_prices_and_news_give_results(spark, small_folder):
    study = {(r.direction, r.offset) for r in queries.news_event_study(spark, small_folder).collect()}
    assert ("good", 0) in study and all(-5 <= offset <= 5 for _, offset in study)
    assert queries.momentum_backtest(spark, small_folder).count() > 0
