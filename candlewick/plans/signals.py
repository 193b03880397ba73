"""What a trader reads before a session: how risky each ticker is, and which tickers moved most
and the news behind each move.

A ticker's window holds one row per session. News meets sessions by ticker and day, so the
many articles about one ticker are spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import ratio_minus_one
from candlewick.operators.joins import lookup_join
from candlewick.plans.insights import ticker_series


def priced_sessions(fact_candles: DataFrame) -> DataFrame:
    """Each ticker's sessions with a close above 0, with the time of the one before (`previous`)
    and the return since then; both are null for the first."""
    by_ticker = Window.partitionBy("ticker").orderBy("time_stamp")
    return ticker_series(fact_candles).where("close > 0").select(
        "ticker",
        "time_stamp",
        "trade_date",
        "close",
        F.lag("time_stamp").over(by_ticker).alias("previous"),
        ratio_minus_one(F.col("close"), F.lag("close").over(by_ticker)).alias("daily_return"),
    )


def ticker_risk_profile(fact_candles: DataFrame) -> DataFrame:
    """Per ticker: number of sessions, volatility (deviation of its returns), beta (its returns
    regressed on the market's, the mean return of all tickers on a date) and the deepest fall
    from an earlier high."""
    so_far = Window.partitionBy("ticker").orderBy("time_stamp").rowsBetween(Window.unboundedPreceding, 0)
    sessions = priced_sessions(fact_candles).withColumn("fall", F.col("close") / F.max("close").over(so_far) - 1)
    market = sessions.groupBy("trade_date").agg(F.avg("daily_return").alias("market_return"))
    own = F.col("daily_return")
    other = F.when(own.isNotNull(), F.col("market_return"))
    moving = F.min(other) < F.max(other)  # the variance of equal numbers may not be exactly 0
    return lookup_join(sessions, market, "trade_date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.stddev_samp(own).alias("volatility"),
        F.when(moving, F.try_divide(F.covar_samp(own, other), F.var_samp(other))).alias("beta"),
        F.min("fall").alias("max_drawdown"),
    )


def news_of_sessions(sessions: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each mention of a ticker with the ticker's session (`time_stamp`) it came before: published
    after `previous` and not after the session itself. sessions: ticker, time_stamp and
    previous; mentions: ticker, published_at and others."""
    days = F.explode(F.sequence(F.to_date("previous"), F.to_date("time_stamp")))
    spans = sessions.where("previous IS NOT NULL").select("ticker", "time_stamp", "previous", days.alias("_day"))
    dated = mentions.withColumn("_day", F.to_date("published_at"))
    met = dated.join(spans, ["ticker", "_day"]).where("published_at > previous AND published_at <= time_stamp")
    return met.drop("_day", "previous")


def _picks(sessions: DataFrame, side: str, top: int, order: Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("trade_date").orderBy(order, "ticker"))
    return sessions.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).withColumn("side", F.lit(side))


def daily_market_brief(fact_candles: DataFrame, mentions: DataFrame, current: DataFrame, top: int = 10) -> DataFrame:
    """Per trading date, the `top` tickers that gained most and those that lost most since their
    last session, each with its company's name, the number of articles about it since then
    and the title of the one that concerns it most. mentions are fact_news_companies rows with their
    article's title and published_at."""
    sessions, change = priced_sessions(fact_candles), F.col("daily_return")
    picks = _picks(sessions.where(change > 0), "gainer", top, change.desc()).unionByName(
        _picks(sessions.where(change < 0), "loser", top, change.asc())
    )
    closest = F.struct(-F.col("relevance_score"), -F.unix_micros("published_at"), "src_file", "src_pos")
    news = news_of_sessions(picks, mentions).groupBy("ticker", "time_stamp").agg(
        F.count_distinct("news_id").alias("articles"), F.min_by("title", closest).alias("headline")
    )
    names = current.select(F.col("company_ticket").alias("ticker"), "company_name")
    named = lookup_join(picks, names, "ticker", "left").join(news, ["ticker", "time_stamp"], "left")
    return named.select(
        "trade_date",
        "side",
        "rank",
        "ticker",
        "company_name",
        "close",
        "daily_return",
        F.coalesce("articles", F.lit(0)).alias("articles"),
        "headline",
    )


def news_event_study(fact_candles: DataFrame, mentions: DataFrame, threshold: float = 0.35, window: int = 5) -> DataFrame:
    """How prices moved around clearly good and bad news, apart from the market's own moves. A session is
    an event if the mean sentiment of what was published about the ticker since its session before
    reaches threshold on either side. Per direction and offset, the ticker's sessions from `window`
    before to `window` after: the events with a return there, its mean excess over the market's,
    and that mean over its standard error."""
    sessions = priced_sessions(fact_candles)
    market = sessions.groupBy("trade_date").agg(F.avg("daily_return").alias("market_return"))
    nth = F.row_number().over(Window.partitionBy("ticker").orderBy("time_stamp"))
    numbered = lookup_join(sessions, market, "trade_date").select(
        "ticker", "time_stamp", "previous", nth.alias("nth"), (F.col("daily_return") - F.col("market_return")).alias("abnormal")
    )
    # Exact sums: a mean of doubles may miss a threshold that it equals.
    score = F.col("ticker_sentiment_score").try_cast("decimal(18,8)")
    limit = F.count(score) * F.lit(threshold).cast("decimal(18,8)")
    direction = F.when(F.sum(score) >= limit, "good").when(F.sum(score) <= -limit, "bad")
    news = news_of_sessions(sessions, mentions).groupBy("ticker", "time_stamp").agg(direction.alias("direction"))
    events = news.where("direction IS NOT NULL").join(numbered.select("ticker", "time_stamp", "nth"), ["ticker", "time_stamp"])
    around = events.select("ticker", "direction", "nth", F.explode(F.sequence(F.lit(-window), F.lit(window))).alias("offset"))
    around = around.withColumn("nth", F.col("nth") + F.col("offset"))
    moves = around.join(numbered.where("abnormal IS NOT NULL").select("ticker", "nth", "abnormal"), ["ticker", "nth"])

    own = F.col("abnormal")
    error = F.stddev_samp(own) / F.sqrt(F.count(own))
    return moves.groupBy("direction", "offset").agg(
        F.count(own).alias("events"),
        F.avg(own).alias("mean_abnormal"),
        F.when(F.min(own) < F.max(own), F.try_divide(F.avg(own), error)).alias("t_stat"),
    )
