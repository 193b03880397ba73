"""Filling a warehouse over many dates: every record accounted for, in any number of steps."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from candlewick.plans import backfill, jobs
from candlewick.plans.load import Warehouse
from candlewick.sources import landing

from .compare import spark_rows


def counted(df):
    return {(r.dataset, r.batch_date): tuple(r)[2:] for r in df.collect()}


def test_a_stopped_run_goes_on_and_fills_the_same_tables(spark, small_folder, tmp_path, monkeypatch):
    feeds = landing.load_feeds(spark, small_folder)
    store, calls = jobs.Store(spark, str(tmp_path / "store")), Counter()
    real = jobs.load_news_dates

    def stops_once(*args, **kwargs):
        calls["news"] += 1
        if calls["news"] == 2:
            raise InterruptedError
        return real(*args, **kwargs)

    monkeypatch.setattr(jobs, "load_news_dates", stops_once)
    with pytest.raises(InterruptedError):
        backfill.warehouse_backfill(store, feeds, dates_per_step=50)
    found = counted(backfill.warehouse_backfill(store, feeds, dates_per_step=50))
    assert calls["news"] == 3  # the first step wasn't repeated

    for dataset, feed in backfill.DATASETS.items():
        rows = getattr(feeds, feed).select("src_file", "src_pos").distinct().collect()
        want = Counter(dt.datetime.strptime(r.src_file.split("/")[1], "%Y_%m_%d").date() for r in rows)
        assert {day: n for (name, day), (n, *_) in found.items() if name == dataset} == want
    assert all(records == sum(others) for records, *others in found.values())
    assert all(sum(column) for column in zip(*found.values()))

    once = Warehouse(feeds, str(tmp_path / "once")).warehouse_tables()
    for name, table in once.items():
        assert spark_rows(store.require(jobs.WAREHOUSE, name).select(*table.columns)) == spark_rows(table), name
    assert counted(backfill.warehouse_backfill(store, feeds)) == found


def test_a_range_loads_its_dates_only(spark, odd_folder, tmp_path):
    feeds, store = landing.load_feeds(spark, odd_folder), jobs.Store(spark, str(tmp_path))
    found = counted(backfill.warehouse_backfill(store, feeds, "2025-07-07", "2025-07-09"))
    assert {day for _, day in found} <= {dt.date(2025, 7, d) for d in (7, 8, 9)} and found
    assert all(records == sum(others) for records, *others in found.values())
    stored = {r.batch_date for r in store.require(jobs.WAREHOUSE, "dim_news").select("batch_date").distinct().collect()}
    assert stored == {day for (name, day), n in found.items() if name == "news" and n[-1]}
