"""Stored jobs run from the command line, from landed JSON responses to warehouse tables."""

from __future__ import annotations

import json

import pytest

from candlewick.__main__ import main, parameters
from candlewick.plans import jobs
from candlewick.queries import price_trend


def land(path, payload):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(payload))


def test_landed_json_becomes_facts(spark, tmp_path):
    # Made-up responses: one market, one company, and two candles, one without a VWAP.
    land(tmp_path / "in/markets/2025_06_30/000/markets.json", {"markets": [
        {"market_type": "Equity", "region": "United States", "primary_exchanges": "NYSE", "local_open": "09:30", "local_close": "16:00"}]})
    land(tmp_path / "in/companies/2025_07_01/000/nyse.json", [
        {"name": "Example Corp", "ticker": "EXMP", "exchange": "NYSE", "category": "Stock", "currency": "USD", "isDelisted": False,
         "sector": "Energy", "industry": "Oil", "sicSector": "Mining", "sicIndustry": "Crude", "sic": "1311", "location": "Texas; U.S.A"}])
    candle = {"T": "EXMP", "t": 1751400000000, "o": 1.0, "h": 2.0, "l": 0.5, "c": 1.5, "v": 10, "n": 3}
    land(tmp_path / "in/ohlc/2025_07_01/000/grouped.json", {"results": [{**candle, "vw": 1.2}, candle]})
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    # The files land now, so the pull that counts the market crawl has to be of a later date.
    later = tmp_path / "in/companies/2999_01_01/000/nyse.json"
    land(later, json.loads((tmp_path / "in/companies/2025_07_01/000/nyse.json").read_text()))
    main(["monthly_company_refresh", folder, "--json", "--store", store, "--date", "2999-01-01"])
    main(["daily_candle_load", folder, "--json", "--store", store, "--date", "2025-07-01"])
    facts = jobs.Store(spark, store).require(jobs.WAREHOUSE, "fact_candles").collect()
    assert [(r.ticker, r.company_id, r.close, r.volume) for r in facts] == [("EXMP", 1, 1.5, 10)]
    rejects = spark.read.parquet(f"{store}/rejects/candles").collect()
    assert [(r.ticker, r.reason) for r in rejects] == [("EXMP", "null_vwap")]


def test_parameters_take_the_type_of_their_default():
    assert parameters(price_trend, ["short=3", "long=7"]) == {"short": 3, "long": 7}
    with pytest.raises(SystemExit, match="no parameter"):
        parameters(price_trend, ["days=3"])


def test_a_store_needs_a_dated_job(tmp_path):
    with pytest.raises(SystemExit):
        main(["price_trend", str(tmp_path), "--store", str(tmp_path)])
