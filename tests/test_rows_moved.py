"""Loads move each landed record once: whole records are neither sorted before they are dealt out
nor dealt out again to be written by date."""

from __future__ import annotations

import datetime as dt

from candlewick.operators.cleaning import distinct_records
from candlewick.plans import jobs, warehouse
from candlewick.schemas import FEEDS
from candlewick.sources import lake
from candlewick.streaming import board

DAY = dt.date(2025, 7, 1)


def articles(spark, *places):
    """Records made up for the test, one for each file name and position."""
    rows = [
        {"src_file": f"news/{DAY:%Y_%m_%d}/000/{name}.json", "src_pos": at, "landed_at": dt.datetime(2025, 7, 2),
         "title": f"{name} {at}", "url": "u", "time_published": "20250701T100000"}
        for name, at in places
    ]
    return spark.createDataFrame([{f: r.get(f) for f in FEEDS["news_feed"].fieldNames()} for r in rows], FEEDS["news_feed"])


def moves(df) -> list[str]:
    """What lies below each exchange that deals out records."""
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return [part for part in text.split("Exchange ")[1:] if part.startswith(("hashpartitioning(", "rangepartitioning("))]


def stored_files(folder) -> set[str]:
    return {str(f.relative_to(folder)) for f in folder.rglob("*.parquet")}


def test_copies_are_looked_for_after_records_are_dealt_out(spark):
    rows = articles(spark, ("full", 0), ("full", 1), ("full", 0))
    found = distinct_records(rows)
    assert sorted(r.title for r in found.collect()) == ["full 0", "full 1"]
    assert len(moves(found)) == 1 and "Aggregate" not in moves(found)[0]


def test_articles_come_in_the_order_of_their_dates(spark):
    rows = warehouse.news_rows(articles(spark, ("full", 0), ("full", 1), ("full", 0)))
    files = spark.createDataFrame(warehouse.news_files(rows).collect(), warehouse.news_files(rows).schema)
    found = warehouse.dim_news_rows(rows, 1000, files)
    assert sorted(r.title for r in found.collect()) == ["full 0", "full 1"]
    assert any(m.startswith("rangepartitioning(batch_date") for m in moves(found))


def test_publishing_a_feed_moves_its_records_once(spark, tmp_path):
    records = lake.publish_feed(articles(spark, ("full", 0), ("full", 0), ("am", 3)), str(tmp_path / "news"))
    assert len(moves(records)) == 1 and "Aggregate" not in moves(records)[0]
    assert lake.read_lake(spark, str(tmp_path / "news"), "news_feed").count() == 2


def test_new_records_leave_stored_ones_where_they_are(spark, tmp_path):
    folder = tmp_path / "news"

    def publish(*places):
        lake.publish_increment(articles(spark, *places), str(folder), "news_feed", [DAY])
        return sorted(r.title for r in lake.read_lake(spark, str(folder), "news_feed").collect())

    assert publish(("am", 0), ("am", 0)) == ["am 0"]
    first = stored_files(folder)
    assert publish(("am", 0), ("am", 1), ("pm", 0)) == ["am 0", "am 1", "pm 0"]
    second = stored_files(folder)
    assert first < second
    assert publish(("am", 0), ("am", 1), ("pm", 0)) == ["am 0", "am 1", "pm 0"]


def test_records_of_new_files_are_added_without_being_moved(spark, tmp_path):
    def publish(*places):
        return lake.publish_increment(articles(spark, *places), str(tmp_path / "news"), "news_feed", [DAY])

    for places in ([("am", 0), ("am", 1)], [("pm", 0)]):
        added = publish(*places)
        assert moves(added) == [] and added.count() == len(places)
    assert sorted(r.title for r in publish(("pm", 0), ("pm", 1), ("full", 0), ("full", 0)).collect()) == ["full 0", "pm 1"]


def test_one_trigger_takes_all_waiting_responses(spark, tmp_path, monkeypatch):
    """However many there are, so that none of their dates is rebuilt more than once."""
    (tmp_path / "ohlc").mkdir()
    for n in range(1001):
        (tmp_path / "ohlc" / f"{n}.json").write_text('[{"T": "MADEUP"}]')
    taken = []
    monkeypatch.setitem(board.LOADS, "ohlc_feed", lambda store, landed, merge: taken.append(landed.count()))
    board.follow_responses(jobs.Store(spark, str(tmp_path / "store")), str(tmp_path / "ohlc"), str(tmp_path / "progress"), "ohlc_feed")
    assert taken == [1001]
