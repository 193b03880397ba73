"""The next-session model: what it may know, how well it does, and that it can be used again."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from candlewick.plans import prediction
from candlewick.plans.load import Warehouse
from candlewick.sources import landing

SPLIT = dt.date(2025, 8, 29)


@pytest.fixture(scope="module")
def tables(spark, small_folder, tmp_path_factory):
    load = Warehouse(landing.load_feeds(spark, small_folder), str(tmp_path_factory.mktemp("prediction")))
    return load.fact_candles, load.news_company_entries


@pytest.fixture(scope="module")
def scored(tables, tmp_path_factory):
    return prediction.next_session_model(*tables, SPLIT, str(tmp_path_factory.mktemp("model") / "saved")).toPandas()


def test_parts_and_outcomes(tables, scored):
    closes = {}
    for r in tables[0].orderBy("time_stamp", "volume", "close").collect():
        closes.setdefault(r.ticker, {})[r.time_stamp] = r.close
    want = {}
    for ticker, series in closes.items():
        times = [*series]
        for now, after in zip(times, [*times[1:], None]):
            part = "next" if after is None else "train" if after.date() <= SPLIT else "test"
            want[ticker, now.date()] = (part, None if after is None else series[after] > series[now])
    assert {(r.ticker, r.trade_date): (r.part, r.went_up) for r in scored.itertuples()} == want
    assert scored.probability.between(0, 1).all()


def test_log_loss_beats_a_constant_guess(spark, scored):
    losses = {r.part: r for r in prediction.model_losses(spark.createDataFrame(scored)).collect()}
    known = scored[scored.part == "train"]
    loss = [-math.log(p if up else 1 - p) for p, up in zip(known.probability, known.went_up)]
    assert losses["train"].log_loss == pytest.approx(sum(loss) / len(loss))
    share = known.went_up.astype(float).mean()
    assert losses["train"].constant_log_loss == pytest.approx(-share * math.log(share) - (1 - share) * math.log(1 - share))
    assert losses["train"].log_loss <= losses["train"].constant_log_loss + 0.001
    assert losses["test"].sessions == (scored.part == "test").sum()


def test_later_data_change_no_earlier_probability(tables, scored, tmp_path):
    candles, mentions = (t.where(F.to_date(c) <= F.lit(SPLIT)) for t, c in zip(tables, ("time_stamp", "published_at")))
    again = prediction.next_session_model(candles, mentions, SPLIT, str(tmp_path / "saved")).toPandas()
    both = scored.merge(again[again.part == "train"], on=["ticker", "trade_date"])
    assert len(both) == (scored.part == "train").sum() > 100
    assert (both.probability_x - both.probability_y).abs().max() < 1e-6


def test_saved_model_scores_alike_and_none_is_made_without_sessions(tables, tmp_path):
    features = prediction.with_part(prediction.session_features(*tables), SPLIT)
    path = str(tmp_path / "saved")
    model = prediction.train(features, path)
    first, second = (prediction.score(features, m).agg(F.sum("probability")).first()[0] for m in (model, PipelineModel.load(path)))
    assert first == pytest.approx(second)
    early = prediction.next_session_model(*tables, "2020-01-01", str(tmp_path / "none"))
    assert early.where("probability IS NOT NULL OR part = 'train'").isEmpty() and not (tmp_path / "none").exists()
