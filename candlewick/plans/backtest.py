"""Tests a trading rule on past prices: keep buying the tickers that rose most, and compare with
holding every ticker that could have been bought.

A ticker's prices are walked in windows of its own sessions. What spans all tickers, the calendar and
the results per buying date, has a row a date at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.joins import lookup_join
from candlewick.plans.signals import priced_sessions


def momentum_backtest(fact_candles: DataFrame, lookback: int = 20, hold: int = 5, cost: float = 0.001) -> DataFrame:
    """Every `hold` trading dates, buys the tenth of the tickers whose closes rose most over the last
    `lookback` dates and sells them `hold` dates later, at the last close known by then. Of the return,
    `cost` is lost on the share of tickers that weren't held already. One row per buying date with
    the returns of these picks and of all eligible tickers, and what 1 invested at first has become."""
    sessions = priced_sessions(fact_candles).groupBy("ticker", "trade_date").agg(F.max_by("close", "time_stamp").alias("close"))
    number = F.row_number().over(Window.orderBy("trade_date")) - 1
    calendar = sessions.select("trade_date").distinct().withColumn("day", number)
    exits = calendar.select((F.col("day") - hold).alias("day"), F.col("trade_date").alias("exit_date"))

    by_day = Window.partitionBy("ticker").orderBy("day")
    walked = lookup_join(sessions, calendar, "trade_date").select(
        "ticker",
        "day",
        F.col("trade_date").alias("buy_date"),
        (F.col("close") / F.first("close").over(by_day.rangeBetween(-lookback, -lookback))).alias("momentum"),
        (F.last("close").over(by_day.rangeBetween(0, hold)) / F.col("close") - 1).alias("gain"),
    )
    buying = (F.col("day") >= lookback) & ((F.col("day") - lookback) % hold == 0) & F.col("momentum").isNotNull()
    eligible = lookup_join(walked.where(buying), exits, "day")

    of_day = Window.partitionBy("day")
    rank = F.row_number().over(of_day.orderBy(F.desc("momentum"), "ticker"))
    ranked = eligible.withColumn("picked", rank <= F.ceil(F.count(F.lit(1)).over(of_day) / 10))
    # The buying date before each, which is further back where no ticker was eligible in between.
    days = ranked.select("day").distinct().withColumn("before", F.lag("day").over(Window.orderBy("day")))
    held = ranked.where("picked").select("ticker", F.col("day").alias("before"), F.lit(0).alias("bought"))
    known = lookup_join(ranked, days, "day").join(held, ["ticker", "before"], "left")

    picked = F.col("picked")
    results = known.groupBy("buy_date", "exit_date").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(picked).alias("picks"),
        (F.avg(F.when(picked, F.col("gain"))) - cost * F.avg(F.when(picked, F.coalesce("bought", F.lit(1))))).alias("portfolio_return"),
        F.avg("gain").alias("market_return"),
    )
    so_far = Window.orderBy("buy_date").rowsBetween(Window.unboundedPreceding, 0)
    values = [F.product(1 + F.col(f"{side}_return")).over(so_far).alias(f"{side}_value") for side in ("portfolio", "market")]
    return results.select("*", *values)
