"""A model of how likely each ticker's next close is higher.

One logistic regression for all tickers, trained by Spark on the sessions whose outcome was known on
the split date. Each session's features use what was dated up to that session: the ticker's own
bars and volumes, the market's return at the same time, and the news since the session before.
Measures without enough history are 0, which is each feature's neutral value. Extreme values
are cut off, so that single wrong prices don't decide the model.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import ratio_minus_one, safe_ratio
from candlewick.operators.joins import lookup_join
from candlewick.plans.insights import ticker_series
from candlewick.plans.signals import news_of_sessions
from candlewick.sources.lake import stored_once

SHORT, LONG = 5, 20
FEATURES = [
    "last_return", "short_return", "long_return", "gap", "range_place", "deviation", "volume_change",
    "market_return", "own_return", "articles", "sentiment", "sentiment_change",
]
PENALTY = 1e-4


def _measure(value: Column, limit: float = 0.2) -> Column:
    """The value within -limit to limit, in parts of the limit; 0 when it is missing or not a number."""
    known = F.when(value.isNotNull() & ~F.isnan(value), value)
    return F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), known / limit)), F.lit(0.0))


def session_features(fact_candles: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per ticker and session: ticker, trade_date, went_up (whether the next close is higher,
    null on the last session), next_date (of the next session) and FEATURES."""
    by_ticker = Window.partitionBy("ticker").orderBy("time_stamp")
    before = by_ticker.rowsBetween(-LONG, -1)
    close, volume = F.col("close"), F.col("volume").cast("double")
    series = ticker_series(fact_candles)
    bars = series.select(
        "ticker",
        "time_stamp",
        "trade_date",
        F.lag("time_stamp").over(by_ticker).alias("previous"),
        (F.lead("close").over(by_ticker) > close).alias("went_up"),
        F.lead("trade_date").over(by_ticker).alias("next_date"),
        ratio_minus_one(close, F.lag("close").over(by_ticker)).alias("change"),
        ratio_minus_one(close, F.avg("close").over(by_ticker.rowsBetween(1 - SHORT, 0))).alias("short"),
        ratio_minus_one(close, F.avg("close").over(by_ticker.rowsBetween(1 - LONG, 0))).alias("long"),
        ratio_minus_one(F.col("open"), F.lag("close").over(by_ticker)).alias("open_change"),
        (safe_ratio(close - F.col("low"), F.col("high") - F.col("low")) - 0.5).alias("place"),
        safe_ratio(F.stddev_samp("close").over(before), F.avg("close").over(before)).alias("spread"),
        F.ln(safe_ratio(volume, F.avg(volume).over(before))).alias("more_volume"),
    )
    market = bars.groupBy("time_stamp").agg(F.avg(_measure(F.col("change")) * 0.2).alias("market"))
    rel, score = F.col("relevance_score"), F.col("ticker_sentiment_score")
    news = news_of_sessions(bars.select("ticker", "time_stamp", "previous"), mentions).groupBy("ticker", "time_stamp").agg(
        F.count_distinct("news_id").alias("n"), safe_ratio(F.sum(rel * score), F.sum(rel)).alias("mood")
    )
    rows = lookup_join(bars, market, "time_stamp").join(news, ["ticker", "time_stamp"], "left")
    mood_before = F.last("mood", ignorenulls=True).over(by_ticker.rowsBetween(Window.unboundedPreceding, -1))
    measures = [
        _measure(F.col("change")), _measure(F.col("short")), _measure(F.col("long")), _measure(F.col("open_change")),
        _measure(F.col("place"), 0.5), _measure(F.col("spread")), _measure(F.col("more_volume"), 3.0),
        _measure(F.col("market"), 0.05), _measure(F.col("change") - F.col("market")), _measure(F.log1p("n"), 4.0),
        _measure(F.col("mood"), 1.0), _measure(F.col("mood") - mood_before, 1.0),
    ]
    return rows.select("ticker", "trade_date", "time_stamp", "went_up", "next_date", *[m.alias(name) for m, name in zip(measures, FEATURES)])


def with_part(features: DataFrame, split_date: str | dt.date) -> DataFrame:
    """Adds `part`: next for a ticker's last session, train when the next session was on or before
    split_date, else test."""
    known = F.col("next_date") <= F.lit(str(split_date)).cast("date")
    return features.withColumn("part", F.when(F.col("next_date").isNull(), "next").when(known, "train").otherwise("test"))


def train(features: DataFrame, path: str) -> PipelineModel | None:
    """Fits the model on the rows of part train, saves it under path, a new folder, and returns it as
    saved: the fitted one holds on to the session, which can't always be sent to tasks. Without
    such rows there is no model."""
    rows = features.where("part = 'train'").select(F.col("went_up").cast("double").alias("label"), *FEATURES)
    if rows.isEmpty():
        return None
    regression = LogisticRegression(regParam=PENALTY, maxIter=100)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)
    model.save(path)
    return PipelineModel.load(path)


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Features with `probability`, that the next close is higher; null without a model. A saved
    model is loaded with PipelineModel.load."""
    if model is None:
        return features.withColumn("probability", F.lit(None).cast("double"))
    scored = model.transform(features.drop("probability"))
    return scored.select(*features.columns, vector_to_array("probability")[1].alias("probability"))


def next_session_model(fact_candles: DataFrame, mentions: DataFrame, split_date: str | dt.date, path: str) -> DataFrame:
    """Trains and saves the model under path, and scores every session with it: ticker, trade_date,
    part, went_up and probability."""
    features = stored_once(with_part(session_features(fact_candles, mentions), split_date), "session-features")
    return score(features, train(features, path)).select("ticker", "trade_date", "part", "went_up", "probability")


def model_losses(scored: DataFrame) -> DataFrame:
    """Per part with known outcomes: rows, share of rises, the mean log loss of the model, and that of
    always giving the share of rises among the train rows."""
    label, tiny = F.col("went_up").cast("double"), math.ulp(1.0)
    loss = lambda p: -F.ln(F.greatest(F.lit(tiny), F.when(F.col("went_up"), p).otherwise(1 - p)))
    share = F.lit(scored.where("part = 'train'").agg(F.avg(label)).first()[0]).cast("double")
    known = scored.where("part IN ('train', 'test')").groupBy("part", "went_up").agg(
        F.count(F.lit(1)).alias("n"), F.sum(loss(F.col("probability"))).alias("loss")
    )
    compared = known.withColumn("constant", F.col("n") * loss(share))
    total = F.sum("n")
    return compared.groupBy("part").agg(
        total.alias("sessions"),
        (F.sum(F.when(F.col("went_up"), F.col("n")).otherwise(0)) / total).alias("rises"),
        (F.sum("loss") / total).alias("log_loss"),
        (F.sum("constant") / total).alias("constant_log_loss"),
    )
