"""An earlier company pull loaded again, after a later crawl named a new exchange."""

from __future__ import annotations

import datetime as dt

from candlewick import schemas
from candlewick.plans import jobs
from candlewick.sources.landing import Feeds

from .compare import spark_rows
from .test_history import listing

JUL, AUG = dt.date(2025, 7, 1), dt.date(2025, 8, 1)


def test_a_rerun_knows_no_later_exchange(spark, tmp_path):
    # Made-up crawls: NASDAQ first appears in August.
    crawls = [
        (f"markets/{day:%Y_%m_%d}/000/markets.json", 0, dt.datetime(day.year, day.month, 1, 3), "Equity", "United States", names, "09:30", "16:00", "open", "")
        for day, names in ((JUL, "NYSE"), (AUG, "NYSE, NASDAQ"))
    ]
    columns = ["src_file", "src_pos", "landed_at", "market_type", "region", "primary_exchanges", "local_open", "local_close", "current_status", "notes"]
    markets = spark.createDataFrame(crawls, columns).select(*schemas.FEEDS["market_hours"].fieldNames())
    fields = schemas.FEEDS["company_listings"].fieldNames()
    pulls = [listing(JUL, "OLDE"), listing(JUL, "NEWE", 1, exchange="NASDAQ"), listing(AUG, "LATE", exchange="NASDAQ")]
    listings = spark.createDataFrame([tuple(row[f] for f in fields) for row in pulls], schemas.FEEDS["company_listings"])
    feeds, store = Feeds(markets.selectExpr("* EXCEPT (src_pos)", "int(src_pos) AS src_pos"), listings, listings, listings), jobs.Store(spark, str(tmp_path))

    for day in (JUL, AUG):
        jobs.monthly_company_refresh(store, feeds, day)
    before = {name: spark_rows(store.require(jobs.MASTER, name)) for name in ("exchanges", "companies")}
    assert {r.company_ticket for r in store.require(jobs.MASTER, "companies").collect()} == {"OLDE", "LATE"}
    jobs.monthly_company_refresh(store, feeds, JUL)
    assert {name: spark_rows(store.require(jobs.MASTER, name)) for name in before} == before
