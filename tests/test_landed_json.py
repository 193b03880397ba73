"""Reading landed JSON responses into landing rows."""

from __future__ import annotations

import json

from candlewick.sources.landing import read_landed_json


def write(path, payload):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(payload))


def test_wrapped_and_bare_arrays(spark, tmp_path):
    # made-up responses for the test
    write(tmp_path / "markets/2025_06_24/000/markets.json", {"markets": [
        {"market_type": "Equity", "region": "United States", "primary_exchanges": "NYSE, NASDAQ",
         "local_open": "09:30", "local_close": "16:00", "current_status": "open", "notes": ""}]})
    write(tmp_path / "markets/2025_06_25/000/markets.json", {"other": []})
    rows = read_landed_json(spark, str(tmp_path / "markets"), "market_hours").collect()
    assert len(rows) == 1 and rows[0].region == "United States" and rows[0].src_pos == 0
    assert rows[0].src_file.endswith("markets/2025_06_24/000/markets.json")

    write(tmp_path / "companies/2025_07_01/000/nyse.json", [
        {"name": "Example Corp", "ticker": "EXMP", "exchange": "NYSE", "isDelisted": False, "sic": 7371},
        {"name": "Other Inc", "ticker": "OTHR", "exchange": "NASDAQ", "isDelisted": True, "sic": "2834"}])
    companies = read_landed_json(spark, str(tmp_path / "companies"), "company_listings").orderBy("src_pos").collect()
    assert [(c.ticker, c.sic, c.isDelisted, c.src_pos) for c in companies] == [
        ("EXMP", "7371", False, 0), ("OTHR", "2834", True, 1)]


def test_candle_keys_differ_only_by_case(spark, tmp_path):
    # made-up candle response for the test
    write(tmp_path / "ohlc/2025_06_16/000/grouped.json", {"results": [
        {"T": "EXMP", "t": 1750104000000, "o": 1.0, "h": 2.0, "l": 0.5, "c": 1.5, "v": 10.5, "vw": 1.2, "n": 3},
        {"T": "OTHRF", "t": 1750104000000, "o": 1.0, "h": 1.0, "l": 1.0, "c": 1.0, "v": 4, "otc": True}]})
    rows = read_landed_json(spark, str(tmp_path / "ohlc"), "ohlc_feed").orderBy("src_pos").collect()
    assert [(r.ticker, r.session_ms, r.volume, r.vwap, r.trade_count, r.otc) for r in rows] == [
        ("EXMP", 1750104000000, 10.5, 1.2, 3, None), ("OTHRF", 1750104000000, 4.0, None, None, True)]


def test_news_windows_come_from_the_file_name(spark, tmp_path):
    # made-up article for the test
    article = {"title": "Example headline", "url": "https://example.com/a", "time_published": "20250620T131500",
               "authors": ["A. Writer"], "summary": "text", "source": "Example Wire",
               "overall_sentiment_score": 0.1, "overall_sentiment_label": "Neutral",
               "topics": [{"topic": "Earnings", "relevance_score": "0.5"}],
               "ticker_sentiment": [{"ticker": "EXMP", "relevance_score": "0.9",
                                     "ticker_sentiment_score": "0.2", "ticker_sentiment_label": "Neutral"}]}
    write(tmp_path / "news/2025_06_20/000/am.json", {"feed": [article]})
    row = read_landed_json(spark, str(tmp_path / "news"), "news_feed").collect()[0]
    assert (row.time_from, row.time_to) == ("20250620T0000", "20250620T1200")
    assert row.topics[0].topic == "Earnings" and row.ticker_sentiment[0].relevance_score == "0.9"


def test_latest_landed_file_is_read(spark, tmp_path):
    import os

    # made-up market responses for the test
    older = tmp_path / "markets/2025_06_24/000/markets.json"
    newer = tmp_path / "markets/2025_07_01/000/markets.json"
    write(older, {"markets": [{"region": "Old"}]})
    write(newer, {"markets": [{"region": "New"}, {"region": "Newer"}]})
    os.utime(older, (1_750_000_000, 1_750_000_000))
    os.utime(newer, (1_751_000_000, 1_751_000_000))
    from candlewick.sources.landing import read_latest_landed_json

    rows = read_latest_landed_json(spark, str(tmp_path / "markets"), "market_hours").collect()
    assert sorted(r.region for r in rows) == ["New", "Newer"]
    assert read_latest_landed_json(spark, str(tmp_path / "markets"), "market_hours", "*.csv").count() == 0


def test_staging_snapshot_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    from candlewick.sources.lake import read_staging_snapshot, write_staging_snapshot

    # made-up cleaned rows for the test
    rows = spark.createDataFrame([("Example", None, "09:30")], "region_name string, region_local_open string, region_local_close string")
    write_staging_snapshot(rows.withColumn("batch_date", F.lit("2025-07-01").cast("date")), str(tmp_path / "regions"))
    text = next((tmp_path / "regions").glob("batch_date=2025-07-01/*.json")).read_text()
    assert '"region_local_open":null' in text
    back = read_staging_snapshot(spark, str(tmp_path / "regions"), rows.schema, "2025-07-01").collect()
    assert [(r.region_name, r.region_local_open, r.region_local_close) for r in back] == [("Example", None, "09:30")]
