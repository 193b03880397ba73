"""The stored jobs: loading pull by pull or date by date, in any order, and rerunning,
leaves the same tables as loading everything at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.functions.time import batch_date_of
from candlewick.plans import jobs, warehouse
from candlewick.plans.load import Warehouse
from candlewick.sources import lake, landing

from .compare import normalize


def rows(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feeds(spark, small_folder):
    return landing.load_feeds(spark, small_folder)


@pytest.fixture(scope="module")
def all_at_once(feeds, tmp_path_factory):
    return Warehouse(feeds, str(tmp_path_factory.mktemp("all_at_once")))


@pytest.fixture(scope="module")
def monthly(spark, feeds, tmp_path_factory):
    store = jobs.Store(spark, str(tmp_path_factory.mktemp("monthly")))
    jobs.create_tables(store)
    for day in jobs.pull_dates(feeds):
        jobs.monthly_company_refresh(store, feeds, day)
    return store


def test_pulls_in_order_equal_one_load(monthly, all_at_once):
    for name in ("regions", "exchanges", "industries", "sicindustries"):
        stored = monthly.require(jobs.MASTER, name).drop("batch_date")
        assert rows(stored) == rows(all_at_once.master_tables()[name]), name
    assert rows(monthly.require(jobs.MASTER, "companies").select(*all_at_once.companies.columns)) == rows(
        all_at_once.companies
    )
    assert rows(monthly.require(jobs.WAREHOUSE, "dim_companies")) == rows(all_at_once.dim_companies)


def test_rerunning_a_pull_changes_nothing(monthly, feeds):
    before = {n: rows(monthly.require(jobs.MASTER, n)) for n in jobs.STORED_MASTER}
    dims = rows(monthly.require(jobs.WAREHOUSE, "dim_companies"))
    again = jobs.monthly_company_refresh(monthly, feeds, jobs.pull_dates(feeds)[0])
    assert {n: rows(monthly.require(jobs.MASTER, n)) for n in jobs.STORED_MASTER} == before
    assert rows(monthly.require(jobs.WAREHOUSE, "dim_companies")) == dims
    assert again.count() == len([d for d in dims if d[1] == jobs.pull_dates(feeds)[0]])


def test_screening_is_logged_per_pull(spark, monthly, feeds):
    log = {r.batch_date: r for r in spark.read.parquet(monthly.path("logs", "company_screening")).collect()}
    assert set(log) == set(jobs.pull_dates(feeds))
    for row in log.values():
        assert row.records >= row.screened >= row.accepted >= 0


def test_staging_snapshots_and_export_are_dated(spark, monthly, feeds):
    first = jobs.pull_dates(feeds)[0]
    snapshot = spark.read.json(monthly.path("staging", "regions"))
    assert snapshot.where(F.col("batch_date") == str(first)).count() > 0
    export = spark.read.parquet(monthly.path("exports", f"batch_date={first}"))
    assert "master_id" in export.columns


def test_dates_in_any_order_equal_one_load(spark, feeds, all_at_once, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    lake.append_rows(all_at_once.dim_companies, store.path(jobs.WAREHOUSE, "dim_companies"))
    dates = jobs.touched_dates(feeds.ohlc_feed)
    later, earlier = dates[len(dates) // 2 :], dates[: len(dates) // 2]
    for part in (later, earlier):
        jobs.load_candle_dates(store, feeds.ohlc_feed.where(batch_date_of(F.col("src_file")).isin(part)))
    jobs.daily_candle_load(store, feeds, dates[0])
    stored = store.require(jobs.WAREHOUSE, "fact_candles").select(*warehouse.FACT_CANDLE_COLUMNS)
    assert rows(stored) == rows(all_at_once.fact_candles)
    assert rows(store.require(jobs.WAREHOUSE, "dim_time")) == rows(all_at_once.dim_time.where(F.col("date").isin(dates)))


def test_news_dates_in_any_order_equal_one_load(spark, feeds, all_at_once, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    lake.append_rows(all_at_once.dim_companies, store.path(jobs.WAREHOUSE, "dim_companies"))
    dates = jobs.touched_dates(feeds.news_feed)
    first_half, second_half = dates[: len(dates) // 2], dates[len(dates) // 2 :]
    for part in (first_half, second_half):
        jobs.load_news_dates(store, feeds.news_feed.where(batch_date_of(F.col("src_file")).isin(part)))
    jobs.daily_news_load(store, feeds, dates[-1])
    assert rows(store.require(jobs.WAREHOUSE, "dim_news")) == rows(all_at_once.dim_news)
    assert rows(store.require(jobs.WAREHOUSE, "dim_topics")) == rows(all_at_once.dim_topics)
    topics = store.require(jobs.WAREHOUSE, "fact_news_topics").drop("batch_date")
    assert rows(topics) == rows(all_at_once.fact_news_topics)
    companies = store.require(jobs.WAREHOUSE, "fact_news_companies").drop("batch_date")
    assert rows(companies) == rows(all_at_once.fact_news_companies)


def test_declared_tables_are_typed_and_empty(spark, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    listing = jobs.create_tables(store)
    assert {r.table_name for r in listing.collect()} == set(jobs.STORED_MASTER) | set(jobs.STORED_WAREHOUSE)
    assert store.require(jobs.WAREHOUSE, "fact_candles").count() == 0
    assert store.require(jobs.WAREHOUSE, "fact_candles").schema["volume"].dataType.simpleString() == "bigint"


def test_publish_replaces_only_its_partitions(spark, feeds, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    jobs.publish_to_lake(store, feeds)
    summary = rows(lake.lake_summary(spark, store.path("lake"), {"ohlc_feed": "ohlc"}))
    first = jobs.touched_dates(feeds.ohlc_feed)[0]
    jobs.publish_to_lake(store, feeds, [first])
    assert rows(lake.lake_summary(spark, store.path("lake"), {"ohlc_feed": "ohlc"})) == summary
    expected = feeds.ohlc_feed.select("src_file", "src_pos").distinct().count()
    assert sum(r[2] for r in summary) == expected


def test_rejects_can_stop_the_load(spark, feeds, all_at_once, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    lake.append_rows(all_at_once.dim_companies, store.path(jobs.WAREHOUSE, "dim_companies"))
    assert all_at_once.candle_rejects.count() > 0
    with pytest.raises(jobs.RejectedRows, match="null_"):
        jobs.load_candle_dates(store, feeds.ohlc_feed, on_error="raise")
    assert store.warehouse_table("fact_candles") is None
    jobs.load_candle_dates(store, feeds.ohlc_feed)
    assert store.require(jobs.WAREHOUSE, "fact_candles").count() == all_at_once.fact_candles.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_built_tables_break_no_constraint(spark, small_folder, odd_folder, which):
    from candlewick import queries

    folder = small_folder if which == "small" else odd_folder
    counts = {r.rule: r.violations for r in queries.check_constraints(spark, folder).collect()}
    assert len(counts) == 10 and set(counts.values()) == {0}


def test_a_rebuilt_date_without_rows_keeps_none(spark, tmp_path):
    path, days = str(tmp_path / "facts"), [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    facts = spark.createDataFrame([(1, days[0]), (2, days[1])], "id int, batch_date date")
    lake.replace_partitions(facts, path, days)
    lake.replace_partitions(facts.where("id = 3"), path, days[:1])
    assert [r.id for r in spark.read.schema(facts.schema).parquet(path).collect()] == [2]


def test_news_ids_of_crowded_neighbouring_dates_differ(spark):
    days = [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    rows = [(d, p) for d in days for p in (0, 10**9, 10**9 + 1, 10**12)]
    ids = spark.createDataFrame(rows, "d date, p long").select(warehouse.news_id_of(F.col("d"), F.col("p")).alias("id"))
    assert ids.distinct().count() == len(rows)


def test_a_rerun_ignores_codes_that_a_later_pull_stored(spark, feeds, tmp_path):
    # Made-up pulls: the first names code 200 with labels that code 100 already has.
    def listing(day, ticker, sic, label):
        values = {
            "src_file": f"companies/{day:%Y_%m_%d}/0/nyse.json", "src_pos": int(sic), "landed_at": dt.datetime(day.year, day.month, day.day, 1),
            "name": f"{ticker} Inc", "ticker": ticker, "exchange": "NYSE", "category": "Stock", "currency": "USD", "isDelisted": False,
            "sector": "Energy", "industry": "Oil", "sicSector": "Mining", "sicIndustry": label, "sic": sic, "location": "Texas; U.S.A",
        }
        return tuple(values[c] for c in feeds.company_listings.columns)

    first, second = dt.date(2025, 7, 1), dt.date(2025, 8, 1)
    pulls = [listing(first, "AAA", "100", "Oil"), listing(first, "BBB", "200", "Oil"), listing(second, "BBB", "200", "Gas")]
    made = landing.Feeds(**{**vars(feeds), "company_listings": spark.createDataFrame(pulls, feeds.company_listings.schema)})
    store = jobs.Store(spark, str(tmp_path))
    jobs.create_tables(store)
    for day in (first, second):
        jobs.monthly_company_refresh(store, made, day)
    before = {n: rows(store.require(jobs.MASTER, n)) for n in jobs.STORED_MASTER}
    assert len(before["companies"]) == 2
    jobs.monthly_company_refresh(store, made, first)
    assert {n: rows(store.require(jobs.MASTER, n)) for n in jobs.STORED_MASTER} == before
