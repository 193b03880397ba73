"""The price, volume and sentiment analyses against brute-force pandas versions that
walk each ticker's series directly, over the stored warehouse of the small tables."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.plans import insights
from candlewick.plans.load import Warehouse
from candlewick.sources import landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def load(request, spark, small_folder, odd_folder, tmp_path_factory):
    folder = small_folder if request.param == "sf0.01" else odd_folder
    return Warehouse(landing.load_feeds(spark, folder), str(tmp_path_factory.mktemp("insights")))


@pytest.fixture(scope="module")
def series(load):
    """Each ticker's series: one candle per time, the larger volume then close winning."""
    facts = load.fact_candles.toPandas()
    facts = facts.sort_values(["ticker", "time_stamp", "volume", "close"])
    best = facts.groupby(["ticker", "time_stamp"], as_index=False).tail(1)
    best = best.sort_values(["ticker", "time_stamp"]).reset_index(drop=True)
    best["trade_date"] = best["time_stamp"].dt.date
    return best


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def ret(c, prev):
    if prev is None or (isinstance(prev, float) and math.isnan(prev)) or prev == 0:
        return None
    return c / prev - 1


def test_price_trend(load, series):
    got = {(r.ticker, r.trade_date): r for r in insights.price_trend(load.fact_candles).collect()}
    assert len(got) == len(series)
    for ticker, g in series.groupby("ticker"):
        closes = g["close"].tolist()
        for i, (_, row) in enumerate(g.iterrows()):
            r = got[(ticker, row["trade_date"])]
            short = np.mean(closes[max(0, i - 4) : i + 1])
            long = np.mean(closes[max(0, i - 19) : i + 1])
            assert close(r.daily_return, ret(closes[i], closes[i - 1] if i else None))
            assert close(r.sma_short, short) and close(r.sma_long, long)
            exact = [Fraction(str(c)) for c in closes[max(0, i - 19) : i + 1]]
            gap = sum(exact[-5:]) / len(exact[-5:]) - sum(exact) / len(exact)
            assert r.trend == ("up" if gap > 0 else "down" if gap < 0 else "flat")


def test_price_forecast(load, series):
    got = {r.ticker: r for r in insights.price_forecast(load.fact_candles).collect()}
    assert set(got) == set(series["ticker"])
    for ticker, g in series.groupby("ticker"):
        y = g["close"].tolist()[-20:]
        m = len(y)
        r = got[ticker]
        assert r.sessions == m and r.last_date == g["trade_date"].iloc[-1]
        if m < 2:
            assert r.slope is None and r.forecast_close is None
            continue
        x = np.arange(1, m + 1, dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        assert close(r.slope, slope, 1e-6) or abs(r.slope - slope) < 1e-9
        assert close(r.forecast_close, intercept + slope * (m + 1), 1e-6)
        if np.std(y) == 0:
            assert r.r2 is None
        else:
            assert close(r.r2, np.corrcoef(x, y)[0, 1] ** 2, 1e-6)


def test_volume_outliers(load, series):
    got = {(r.ticker, r.trade_date): r for r in insights.volume_outliers(load.fact_candles).collect()}
    expected = {}
    for ticker, g in series.groupby("ticker"):
        vols = g["volume"].astype(float).tolist()
        for i in range(len(vols)):
            window = vols[max(0, i - 20) : i]
            if len(window) < 2:
                continue
            mean, std = np.mean(window), np.std(window, ddof=1)
            if std > 0 and abs(vols[i] - mean) > 3 * std:
                expected[(ticker, g["trade_date"].iloc[i])] = (mean, std)
    assert set(got) == set(expected)
    for key, (mean, std) in expected.items():
        assert close(got[key].mean_volume, mean) and close(got[key].std_volume, std, 1e-7)


def test_volume_price_correlation(load, series):
    got = {r.ticker: r for r in insights.volume_price_correlation(load.fact_candles).collect()}

    def pearson(a, b):
        a, b = np.asarray(a, float), np.asarray(b, float)
        if len(a) < 2 or a.std() == 0 or b.std() == 0:
            return None
        return float(np.corrcoef(a, b)[0, 1])

    for ticker, g in series.groupby("ticker"):
        closes, vols = g["close"].tolist(), g["volume"].tolist()
        rets = [ret(closes[i], closes[i - 1]) if i else None for i in range(len(closes))]
        pairs = [(v, r) for v, r in zip(vols, rets) if r is not None]
        r = got[ticker]
        assert r.sessions == len(g)
        assert close(r.corr_volume_close, pearson(vols, closes), 1e-6)
        assert close(r.corr_volume_return, pearson(*zip(*pairs)) if len(pairs) >= 2 else None, 1e-6)


@pytest.mark.parametrize("period", ["week", "month", "day"])
def test_ohlc_resample(load, series, period):
    got = {(r.ticker, r.period_start): r for r in insights.ohlc_resample(load.fact_candles, period).collect()}
    s = series.copy()
    d = pd.to_datetime(s["trade_date"])
    if period == "week":
        s["p"] = (d - pd.to_timedelta(d.dt.weekday, unit="D")).dt.date
    elif period == "month":
        s["p"] = d.dt.to_period("M").dt.start_time.dt.date
    else:
        s["p"] = s["trade_date"]
    assert len(got) == s.groupby(["ticker", "p"]).ngroups
    for (ticker, p), g in s.groupby(["ticker", "p"]):
        r = got[(ticker, p)]
        assert r.open == g["open"].iloc[0] and r.close == g["close"].iloc[-1]
        assert r.high == g["high"].max() and r.low == g["low"].min()
        assert r.volume == g["volume"].sum() and r.sessions == len(g)
        total = g["volume"].sum()
        assert close(r.vwap, (g["vwap"] * g["volume"]).sum() / total if total else None)


def test_ticker_daily_sentiment(load):
    mentions = load.news_company_entries.toPandas()
    mentions["news_date"] = mentions["published_at"].dt.date
    got = {(r.ticker, r.news_date): r for r in insights.ticker_daily_sentiment(load.news_company_entries).collect()}
    assert len(got) == mentions.groupby(["ticker", "news_date"]).ngroups
    for (ticker, day), g in mentions.groupby(["ticker", "news_date"]):
        r = got[(ticker, day)]
        w = g["relevance_score"].sum()
        assert r.mentions == len(g) and close(r.mean_score, g["ticker_sentiment_score"].mean())
        expected = (g["relevance_score"] * g["ticker_sentiment_score"]).sum() / w if w else None
        assert close(r.weighted_score, expected, 1e-7)


def test_topic_sentiment(load):
    rows = load.news_topic_entries.toPandas()
    rows["p"] = rows["published_at"].dt.date
    got = {(r.topic_name, r.period_start): r for r in insights.topic_sentiment(load.news_topic_entries).collect()}
    assert len(got) == rows.groupby(["topic_name", "p"]).ngroups
    for (topic, day), g in rows.groupby(["topic_name", "p"]):
        r = got[(topic, day)]
        articles = g.drop_duplicates("news_id")
        w = g["relevance_score"].sum()
        assert r.articles == len(articles)
        assert close(r.mean_score, articles["overall_sentiment_score"].mean())
        expected = (g["relevance_score"] * g["overall_sentiment_score"]).sum() / w if w else None
        assert close(r.weighted_score, expected, 1e-7)


def test_topic_price_impact(load, series):
    got = {r.topic_name: r for r in insights.topic_price_impact(load.fact_candles, load.news_company_entries, load.news_topic_entries).collect()}
    mentions = load.news_company_entries.toPandas()
    topics = load.news_topic_entries.toPandas()[["news_id", "topic_name"]].drop_duplicates()
    joined = mentions.merge(topics, on="news_id")
    joined["day"] = joined["published_at"].dt.date
    daily = joined.groupby(["topic_name", "ticker", "day"], as_index=False)["ticker_sentiment_score"].mean()
    sessions = {}
    for ticker, g in series.groupby("ticker"):
        closes = g["close"].tolist()
        sessions[ticker] = [(g["trade_date"].iloc[i], ret(closes[i], closes[i - 1]) if i else None) for i in range(len(g))]
    pairs = {}
    for row in daily.itertuples():
        after = [s for s in sessions.get(row.ticker, []) if s[0] > row.day]
        if after and after[0][1] is not None:
            pairs.setdefault(row.topic_name, []).append((row.ticker_sentiment_score, after[0][1]))
    assert set(got) == set(pairs)
    for topic, ps in pairs.items():
        a, b = np.array(ps).T
        expected = None if len(ps) < 2 or a.std() == 0 or b.std() == 0 else float(np.corrcoef(a, b)[0, 1])
        assert got[topic].pairs == len(ps) and close(got[topic].correlation, expected, 1e-6)


def bars(series, period):
    s = series.copy()
    d = pd.to_datetime(s["trade_date"])
    if period == "week":
        s["p"] = (d - pd.to_timedelta(d.dt.weekday, unit="D")).dt.date
    else:
        s["p"] = d.dt.to_period("M").dt.start_time.dt.date
    grouped = s.groupby(["ticker", "p"])
    return grouped.agg(open=("open", "first"), close=("close", "last"), volume=("volume", "sum")).reset_index()


@pytest.mark.parametrize("period", ["week", "month"])
def test_weekly_price_trend(load, series, period):
    got = {(r.ticker, r.period_start): r for r in insights.weekly_price_trend(load.fact_candles, period).collect()}
    b = bars(series, period)
    assert len(got) == len(b)
    for ticker, g in b.groupby("ticker"):
        closes = g["close"].tolist()
        for i, p in enumerate(g["p"]):
            r = got[(ticker, p)]
            assert close(r.period_return, ret(closes[i], closes[i - 1] if i else None))
            assert close(r.sma_short, np.mean(closes[max(0, i - 4) : i + 1]))
            assert close(r.sma_long, np.mean(closes[max(0, i - 19) : i + 1]))


def test_sector_performance(load, series):
    got = {(r.period_start, r.sector): r for r in insights.sector_performance(load.fact_candles, load.current_companies).collect()}
    b = bars(series, "month")
    sectors = load.current_companies.select("company_ticket", "company_industry_sector").toPandas()
    b = b.merge(sectors, left_on="ticker", right_on="company_ticket")
    b["r"] = [ret(c, o) for c, o in zip(b["close"], b["open"])]
    expected = {}
    for (p, sector), g in b.groupby(["p", "company_industry_sector"], dropna=False):
        rs = [x for x in g["r"] if x is not None and not (isinstance(x, float) and math.isnan(x))]
        expected[(p, None if isinstance(sector, float) else sector)] = (len(rs), np.mean(rs) if rs else None, g["volume"].sum())
    assert set(got) == set(expected)
    for key, (members, mean, volume) in expected.items():
        assert got[key].members == members and got[key].total_volume == volume
        assert close(got[key].mean_return, mean)
    for p in {k[0] for k in expected}:
        ranked = sorted((r for k, r in got.items() if k[0] == p and r.mean_return is not None), key=lambda r: -r.mean_return)
        assert [r.rank for r in ranked] == sorted(r.rank for r in ranked)
        assert ranked[0].rank == 1 if ranked else True


def test_constant_prices_are_flat_and_forecast_themselves(spark):
    start = dt.datetime(2025, 6, 2, 20)
    rows = [(t, start + dt.timedelta(days=i), p, p, p, p, 100, 1, p) for t, p in (("AA", 10.13), ("BB", 12.34), ("CC", 0.1)) for i in range(25)]
    candles = spark.createDataFrame(rows, "ticker string, time_stamp timestamp, open double, high double, low double, close double, volume long, trades long, vwap double")
    candles = candles.withColumns({"batch_date": F.to_date("time_stamp"), "company_id": F.lit(1)})
    assert {r.trend for r in insights.price_trend(candles).collect()} == {"flat"}
    assert {r.trend for r in insights.weekly_price_trend(candles).collect()} == {"flat"}
    assert {r.ticker: r.forecast_close for r in insights.price_forecast(candles).collect()} == {"AA": 10.13, "BB": 12.34, "CC": 0.1}
