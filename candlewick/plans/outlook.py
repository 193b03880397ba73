"""Which industry sectors look promising: one ranking from prices, forecasts, news and trading.

Everything is gathered per ticker first, so that the sectors are formed from one small row
for each of their companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import ratio_minus_one, safe_ratio
from candlewick.operators.joins import lookup_join
from candlewick.plans.insights import price_forecast, ticker_series, trend_call

MEASURES = ["up_share", "forecast_return", "sentiment", "volume_change"]
HOUR = 3_600_000_000  # microseconds


def latest_sessions(series: DataFrame, span: int, short: int = 5, long: int = 20) -> DataFrame:
    """Per ticker: trend and close of its latest session, and its volume on the market's last `span`
    trading dates (new_volume) and on as many before them (old_volume)."""
    by_ticker = Window.partitionBy("ticker").orderBy("time_stamp")
    trend = trend_call(F.col("close"), by_ticker.rowsBetween(1 - short, 0), by_ticker.rowsBetween(1 - long, 0))
    newest_first = F.row_number().over(Window.orderBy(F.col("trade_date").desc()))  # one row a date
    dates = series.select("trade_date").distinct().withColumn("nth", newest_first)
    sessions = lookup_join(series.withColumn("trend", trend), dates, "trade_date")
    return sessions.groupBy("ticker").agg(
        F.max_by("trend", "time_stamp").alias("trend"),
        F.max_by("close", "time_stamp").alias("close"),
        F.sum(F.when(F.col("nth") <= span, F.col("volume"))).alias("new_volume"),
        F.sum(F.when(F.col("nth").between(span + 1, 2 * span), F.col("volume"))).alias("old_volume"),
    )


def recent_sentiment(series: DataFrame, mentions: DataFrame, days: int) -> DataFrame:
    """Per ticker: the summed relevance, and relevance times sentiment, of its articles in the `days`
    times 24 hours up to the market's latest session."""
    end = series.agg(F.max(F.unix_micros("time_stamp"))).first()[0]
    published, rel = F.unix_micros("published_at"), F.col("relevance_score")
    recent = mentions.where(published.between(F.lit(end) - days * 24 * HOUR, F.lit(end)))
    return recent.groupBy("ticker").agg(
        F.sum(rel).alias("relevance"), F.sum(rel * F.col("ticker_sentiment_score")).alias("mood")
    )


def _place(measure: str) -> Column:
    """Rank from the highest down; nulls come last, and equals share the smallest rank."""
    return F.rank().over(Window.orderBy(F.col(measure).desc_nulls_last()))  # one row a sector


def sector_outlook(fact_candles: DataFrame, mentions: DataFrame, current: DataFrame, days: int = 30, span: int = 20) -> DataFrame:
    """Per industry sector of the current companies with sessions: how many they are, the share of
    them in an upward trend, their mean forecast return, the weighted sentiment of their recent news
    and the change of their volume. Each measure ranks the sectors; score is the mean of these
    ranks, and rank orders the scores, lowest first. A measure without data is null."""
    series = ticker_series(fact_candles)
    names = current.select(F.col("company_ticket").alias("ticker"), F.col("company_industry_sector").alias("sector"))
    members = (
        lookup_join(latest_sessions(series, span), names, "ticker")
        .join(price_forecast(fact_candles).select("ticker", "forecast_close"), "ticker")
        .join(recent_sentiment(series, mentions, days), "ticker", "left")
    )
    expected = F.when(F.col("close") > 0, ratio_minus_one(F.col("forecast_close"), F.col("close")))
    sectors = members.groupBy("sector").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg((F.col("trend") == "up").cast("int")).alias("up_share"),
        F.avg(expected).alias("forecast_return"),
        safe_ratio(F.sum("mood"), F.sum("relevance")).alias("sentiment"),
        ratio_minus_one(F.sum("new_volume"), F.sum("old_volume")).alias("volume_change"),
    )
    places = sum((_place(m) for m in MEASURES), F.lit(0))
    scored = sectors.withColumn("score", places / len(MEASURES))
    return scored.withColumn("rank", F.rank().over(Window.orderBy("score")).cast("int"))
