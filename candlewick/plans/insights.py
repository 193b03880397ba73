"""Price, volume and sentiment analyses over the warehouse: resampled bars, trends,
forecasts, outliers, correlations, sector performance and news sentiment.

Per-ticker windows run over a ticker's sessions only (one row per ticker and session
time), so a window partition is bounded by the calendar, not by the feed volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import ratio_minus_one, safe_ratio
from candlewick.functions.time import period_start
from candlewick.operators.joins import lookup_join


def ticker_series(fact_candles: DataFrame) -> DataFrame:
    """One row per ticker and session time: of candles sharing both, the one with the
    larger volume, then the larger close. trade_date is the UTC date."""
    best = fact_candles.groupBy("ticker", "time_stamp").agg(
        F.max(F.struct("volume", "close", "open", "high", "low", "vwap", "trades")).alias("c")
    )
    return best.select(
        "ticker",
        "time_stamp",
        F.to_date("time_stamp").alias("trade_date"),
        F.col("c.open").alias("open"),
        F.col("c.high").alias("high"),
        F.col("c.low").alias("low"),
        F.col("c.close").alias("close"),
        F.col("c.volume").alias("volume"),
        F.col("c.trades").alias("trades"),
        F.col("c.vwap").alias("vwap"),
    )


def _by_ticker(order: str) -> Window:
    return Window.partitionBy("ticker").orderBy(order)


def trend_call(close: Column, short: Window, long: Window) -> Column:
    """Compares the mean closes of two windows by exact decimal sums: means of doubles can
    differ in the last digit where all closes are equal."""
    exact = close.try_cast("decimal(20,8)")
    short_side = F.sum(exact).over(short) * F.count(close).over(long).cast("decimal(4,0)")
    long_side = F.sum(exact).over(long) * F.count(close).over(short).cast("decimal(4,0)")
    return F.when(short_side > long_side, "up").when(short_side < long_side, "down").otherwise("flat")


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both sides are set; null under two
    pairs or with zero variance on either side (never a division error)."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_samp(xs, ys), sx * sy))


def ohlc_resample(fact_candles: DataFrame, period: str = "week") -> DataFrame:
    """Bars per ticker and period: first open, last close, extremes, summed volume and
    trades, volume-weighted VWAP and the number of sessions."""
    series = ticker_series(fact_candles)
    return series.groupBy("ticker", period_start(F.col("trade_date"), period).alias("period_start")).agg(
        F.min_by("open", "time_stamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time_stamp").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("trades").cast("long").alias("trades"),
        safe_ratio(F.sum(F.col("vwap") * F.col("volume")), F.sum("volume")).alias("vwap"),
        F.count(F.lit(1)).alias("sessions"),
    )


def price_trend(fact_candles: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Per ticker and session: daily return, trailing mean closes and the trend call."""
    w = _by_ticker("time_stamp")
    series = ticker_series(fact_candles)
    short_window, long_window = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
    return series.select(
        "ticker",
        "trade_date",
        "close",
        ratio_minus_one(F.col("close"), F.lag("close").over(w)).alias("daily_return"),
        F.avg("close").over(short_window).alias("sma_short"),
        F.avg("close").over(long_window).alias("sma_long"),
        trend_call(F.col("close"), short_window, long_window).alias("trend"),
    )


def weekly_price_trend(fact_candles: DataFrame, period: str = "week", short: int = 5, long: int = 20) -> DataFrame:
    """Trend calls on resampled bars: period return and trailing means of bar closes."""
    w = _by_ticker("period_start")
    short_window, long_window = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
    bars = ohlc_resample(fact_candles, period)
    return bars.select(
        "ticker",
        "period_start",
        "close",
        ratio_minus_one(F.col("close"), F.lag("close").over(w)).alias("period_return"),
        F.avg("close").over(short_window).alias("sma_short"),
        F.avg("close").over(long_window).alias("sma_long"),
        trend_call(F.col("close"), short_window, long_window).alias("trend"),
    )


def price_forecast(fact_candles: DataFrame, lookback: int = 20, horizon: int = 1) -> DataFrame:
    """Least-squares line through each ticker's last closes (x = 1..m in time order),
    extended horizon sessions past the last one."""
    series = ticker_series(fact_candles)
    newest_first = Window.partitionBy("ticker").orderBy(F.col("time_stamp").desc())
    recent = series.withColumn("_k", F.row_number().over(newest_first)).where(F.col("_k") <= lookback)
    recent = recent.withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    recent = recent.withColumn("_x", (F.col("_m") - F.col("_k") + 1).cast("double"))
    x, y = F.col("_x"), F.col("close")
    fit = recent.groupBy("ticker").agg(
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("sessions"),
        F.covar_samp(x, y).alias("_cxy"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.when(F.min(y) == F.max(y), F.max(y)).alias("_constant"),
    )
    enough = F.col("sessions") >= 2
    slope = F.when(enough, F.try_divide(F.col("_cxy"), F.col("_vx")))
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    r2 = F.when(enough & (F.col("_vy") > 0), F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")))
    return fit.select(
        "ticker",
        "last_date",
        "sessions",
        "slope",
        "intercept",
        r2.alias("r2"),
        F.when(
            enough, F.coalesce("_constant", F.col("intercept") + F.col("slope") * (F.col("sessions") + horizon))
        ).alias("forecast_close"),
    )


def volume_outliers(fact_candles: DataFrame, lookback: int = 20, z: float = 3.0) -> DataFrame:
    """Sessions whose volume is more than z sample deviations from the mean of the up to
    lookback sessions before it."""
    prior = _by_ticker("time_stamp").rowsBetween(-lookback, -1)
    series = ticker_series(fact_candles)
    stats = series.select(
        "ticker",
        "trade_date",
        "volume",
        F.count("volume").over(prior).alias("_n"),
        F.avg("volume").over(prior).alias("mean_volume"),
        F.stddev_samp("volume").over(prior).alias("std_volume"),
    )
    deviation = F.abs(F.col("volume") - F.col("mean_volume"))
    flagged = stats.where((F.col("_n") >= 2) & (F.col("std_volume") > 0) & (deviation > z * F.col("std_volume")))
    return flagged.select(
        "ticker",
        "trade_date",
        "volume",
        "mean_volume",
        "std_volume",
        ((F.col("volume") - F.col("mean_volume")) / F.col("std_volume")).alias("zscore"),
    )


def volume_price_correlation(fact_candles: DataFrame) -> DataFrame:
    """Per ticker: Pearson correlation of volume with close, and with daily return."""
    w = _by_ticker("time_stamp")
    series = ticker_series(fact_candles).withColumn(
        "daily_return", ratio_minus_one(F.col("close"), F.lag("close").over(w))
    )
    volume = F.col("volume").cast("double")
    return series.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"),
        pearson(volume, F.col("close")).alias("corr_volume_close"),
        pearson(volume, F.col("daily_return")).alias("corr_volume_return"),
    )


def sector_performance(fact_candles: DataFrame, current: DataFrame, period: str = "month") -> DataFrame:
    """Per period and industry sector: members with a bar return, their mean return, the
    sector's total bar volume, and the dense rank of the mean return within the period."""
    bars = ohlc_resample(fact_candles, period).withColumn(
        "_return", ratio_minus_one(F.col("close"), F.col("open"))
    )
    sectors = current.select(F.col("company_ticket").alias("ticker"), F.col("company_industry_sector").alias("sector"))
    per_sector = lookup_join(bars, sectors, "ticker").groupBy("period_start", "sector").agg(
        F.count("_return").alias("members"),
        F.avg("_return").alias("mean_return"),
        F.sum("volume").cast("long").alias("total_volume"),
    )
    ranking = Window.partitionBy("period_start").orderBy(F.col("mean_return").desc_nulls_last())
    rank = F.when(F.col("mean_return").isNotNull(), F.dense_rank().over(ranking)).cast("int")
    return per_sector.withColumn("rank", rank)


def ticker_daily_sentiment(mentions: DataFrame) -> DataFrame:
    """Per ticker and UTC publication date: mentions, mean sentiment and the
    relevance-weighted sentiment. mentions are fact_news_companies rows with their
    article's published_at."""
    rel, score = F.col("relevance_score"), F.col("ticker_sentiment_score")
    return mentions.groupBy("ticker", F.to_date("published_at").alias("news_date")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg(score).alias("mean_score"),
        safe_ratio(F.sum(rel * score), F.sum(rel)).alias("weighted_score"),
    )


def topic_sentiment(topic_rows: DataFrame, period: str = "day") -> DataFrame:
    """Per topic and publication period: distinct articles, their mean overall sentiment,
    and the relevance-weighted overall sentiment over the topic rows. topic_rows are
    fact_news_topics rows with their article's published_at and overall score."""
    rel, score = F.col("relevance_score"), F.col("overall_sentiment_score")
    per_article = topic_rows.groupBy(
        "topic_name", period_start(F.col("published_at"), period).alias("period_start"), "news_id"
    ).agg(
        F.max(score).alias("_score"),
        F.sum(rel).alias("_rel"),
        F.sum(rel * score).alias("_rel_score"),
    )
    return per_article.groupBy("topic_name", "period_start").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("_score").alias("mean_score"),
        safe_ratio(F.sum("_rel_score"), F.sum("_rel")).alias("weighted_score"),
    )


def topic_price_impact(fact_candles: DataFrame, mentions: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Per topic: Pearson correlation between a ticker's mean sentiment on a day, over the
    articles of that day listing the topic, and the ticker's return in its next session.

    The next session is found as an as-of lookup without a range join: sessions and
    (topic, ticker, day) rows are stacked per ticker, newest first, and each day row takes
    the nearest session before it in that order, i.e. the first session after the day."""
    w = _by_ticker("time_stamp")
    sessions = ticker_series(fact_candles).select(
        "ticker",
        F.col("trade_date").alias("day"),
        ratio_minus_one(F.col("close"), F.lag("close").over(w)).alias("ret"),
    )
    article_topics = topic_rows.select("news_id", "topic_name").distinct()
    daily = (
        mentions.select("news_id", "ticker", "ticker_sentiment_score", F.to_date("published_at").alias("day"))
        .join(article_topics, "news_id")
        .groupBy("topic_name", "ticker", "day")
        .agg(F.avg("ticker_sentiment_score").alias("sentiment"))
    )
    stacked = sessions.select(
        "ticker",
        "day",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("topic_name"),
        F.lit(None).cast("double").alias("sentiment"),
        F.struct(F.col("day").alias("session"), F.col("ret")).alias("_session"),
    ).unionByName(
        daily.select(
            "ticker",
            "day",
            F.lit(1).alias("_kind"),
            "topic_name",
            "sentiment",
            F.lit(None).cast("struct<session:date,ret:double>").alias("_session"),
        )
    )
    newest_first = (
        Window.partitionBy("ticker")
        .orderBy(F.col("day").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nxt = F.last("_session", ignorenulls=True).over(newest_first)
    pairs = (
        stacked.withColumn("_next", nxt)
        .where((F.col("_kind") == 1) & F.col("_next.ret").isNotNull())
        .select("topic_name", "sentiment", F.col("_next.ret").alias("ret"))
    )
    return pairs.groupBy("topic_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        pearson(F.col("sentiment"), F.col("ret")).alias("correlation"),
    )


def session_news_sentiment(fact_candles: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per ticker and session: the ticker's latest daily news sentiment known on the
    session date, an as-of lookup of ticker_daily_sentiment on or before trade_date.

    Sessions and the ticker's news days are stacked per ticker in date order, a news day
    ahead of a session on the same date, and each session takes the last news day
    before it; a ticker's partition holds its sessions and news days only. Columns:
    ticker, trade_date, close, daily_return, news_date (null when no news came before),
    days_since_news, mentions and weighted_score of that news day."""
    w = _by_ticker("time_stamp")
    sessions = ticker_series(fact_candles).select(
        "ticker",
        "trade_date",
        "close",
        ratio_minus_one(F.col("close"), F.lag("close").over(w)).alias("daily_return"),
    )
    daily = ticker_daily_sentiment(mentions)
    news_day = "struct<news_date:date,mentions:bigint,weighted_score:double>"
    stacked = sessions.select(
        "ticker",
        F.col("trade_date").alias("_day"),
        F.lit(1).alias("_kind"),
        "trade_date",
        "close",
        "daily_return",
        F.lit(None).cast(news_day).alias("_news"),
    ).unionByName(
        daily.select(
            "ticker",
            F.col("news_date").alias("_day"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("date").alias("trade_date"),
            F.lit(None).cast("double").alias("close"),
            F.lit(None).cast("double").alias("daily_return"),
            F.struct("news_date", "mentions", "weighted_score").cast(news_day).alias("_news"),
        )
    )
    upto = (
        Window.partitionBy("ticker")
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = stacked.withColumn("_known", F.last("_news", ignorenulls=True).over(upto)).where(F.col("_kind") == 1)
    return known.select(
        "ticker",
        "trade_date",
        "close",
        "daily_return",
        F.col("_known.news_date").alias("news_date"),
        F.datediff("trade_date", F.col("_known.news_date")).alias("days_since_news"),
        F.col("_known.mentions").alias("mentions"),
        F.col("_known.weighted_score").alias("weighted_score"),
    )
