"""Company history: pulls added one by one against all at once, on hand-written listings."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick import schemas
from candlewick.plans import history, jobs
from candlewick.sources.landing import Feeds

JUL, AUG, SEP, OCT = (dt.date(2025, month, 1) for month in (7, 8, 9, 10))


def listing(day, ticker, position=0, file="nyse", **changes):
    """A made-up listing of one pull."""
    row = {
        "src_file": f"companies/{day:%Y_%m_%d}/000/{file}.json", "src_pos": position, "landed_at": dt.datetime(day.year, day.month, 1, 5),
        "name": f"{ticker} Corp", "ticker": ticker, "exchange": "NYSE", "isDelisted": False, "category": "Common Stock", "currency": "USD",
        "sector": "Energy", "industry": "Oil", "sic": "1311", "sicSector": "Mining", "sicIndustry": "Crude", "location": "Texas; U.S.A",
    }
    return {**row, **changes}


ROWS = [
    *[listing(day, "SAME", 0) for day in (JUL, AUG, SEP, OCT)],
    listing(JUL, "BACK", 1), listing(SEP, "BACK", 1), listing(OCT, "BACK", 1),  # gone in August
    listing(JUL, "NAME", 2), listing(AUG, "NAME", 2, name="NAME corp"), listing(SEP, "NAME", 2, name="NAME corp"),
    # Listed and delisted in one pull: the listed record counts.
    listing(AUG, "BOTH", 3, isDelisted=True), listing(AUG, "BOTH", 4, name="Both Inc"), listing(SEP, "BOTH", 3, isDelisted=True),
    listing(JUL, "EURO", 5, currency="EUR"), listing(JUL, "GAPS", 6, sector=" "), listing(JUL, "OTHR", 7, exchange="OTC"),
]
WANT = {
    ("SAME", JUL, None, "SAME Corp", False),
    ("BACK", JUL, AUG, "BACK Corp", False), ("BACK", SEP, None, "BACK Corp", False),
    ("NAME", JUL, AUG, "NAME Corp", False), ("NAME", AUG, OCT, "NAME corp", False),
    ("BOTH", AUG, SEP, "Both Inc", False), ("BOTH", SEP, OCT, "BOTH Corp", True),
}


@pytest.fixture
def feeds(spark):
    fields = schemas.FEEDS["company_listings"].fieldNames()
    listings = spark.createDataFrame([tuple(r[f] for f in fields) for r in [*ROWS, ROWS[0]]], schemas.FEEDS["company_listings"])
    return Feeds(listings, listings, listings, listings)


def versions(df):
    rows = [(r.ticker, r.valid_from, r.valid_to, r.name, r.is_delisted) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_all_pulls_at_once(feeds):
    assert versions(history.company_history(feeds.company_listings)) == WANT


def test_pulls_one_by_one_and_again(spark, feeds, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    assert history.stored_history(store).isEmpty()
    assert versions(history.add_company_pull(store, feeds, JUL)) == {(t, JUL, None, f"{t} Corp", False) for t in ("SAME", "BACK", "NAME")}
    history.add_company_pull(store, feeds, AUG)
    history.add_company_pull(store, feeds, SEP)
    assert versions(history.add_company_pull(store, feeds, OCT)) == WANT
    for day in (AUG, OCT):
        assert versions(history.add_company_pull(store, feeds, day)) == WANT


def test_a_pull_that_was_skipped_is_refused(spark, feeds, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    history.add_company_pull(store, feeds, AUG)
    with pytest.raises(ValueError, match="2025-07-01"):
        history.add_company_pull(store, feeds, JUL)
