"""Runs one named query over a folder of landing tables, or one stored job into a lasting
store, and writes or shows the resulting rows.

    python -m candlewick QUERY FOLDER [--set NAME=VALUE ...] [--out PATH] [--format parquet|json|csv]
    python -m candlewick JOB FOLDER --store PATH --date YYYY-MM-DD [--json] [--set NAME=VALUE ...]
    python -m candlewick warehouse_backfill FOLDER --store PATH [--json] [--set from_date=YYYY-MM-DD ...]
    spark-submit --py-files candlewick.zip candlewick/__main__.py QUERY FOLDER [--out PATH]

QUERY is a function of candlewick.queries (for example avg_volume_by_sector), FOLDER
holds market_hours.parquet, company_listings.parquet, ohlc_feed.parquet and
news_feed.parquet. With --store, JOB is monthly_company_refresh, company_history,
daily_candle_load or daily_news_load; it adds one date to the tables under PATH, and
warehouse_backfill adds every landed date or those of a range. With --json, FOLDER holds the
landed JSON responses under markets/, companies/, ohlc/ and news/. --set gives a query
or job one of its other parameters. Without --out the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from candlewick import queries
from candlewick.plans import backfill, history, jobs
from candlewick.sources import landing

DATED_JOBS = {
    "monthly_company_refresh": jobs.monthly_company_refresh,
    "daily_candle_load": jobs.daily_candle_load,
    "daily_news_load": jobs.daily_news_load,
    "company_history": history.add_company_pull,
}
RANGE_JOBS = {"warehouse_backfill": backfill.warehouse_backfill}


def named_queries() -> dict:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    }


def parameters(function: Callable, given: Iterable[str]) -> dict:
    """NAME=VALUE texts as arguments of a function, each of the type of its default."""
    known = {n: p.default for n, p in inspect.signature(function).parameters.items() if p.default is not p.empty}
    out = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise SystemExit(f"{function.__name__} has no parameter {name!r}; it takes {', '.join(known) or 'none'}")
        out[name] = value if known[name] is None else type(known[name])(value)
    return out


def main(argv: list[str] | None = None) -> None:
    available = named_queries()
    parser = argparse.ArgumentParser(prog="candlewick", description="Run a named query or a stored job.")
    parser.add_argument("name", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query or job")
    parser.add_argument("--store", help="run a stored job into the tables under this folder")
    parser.add_argument("--date", help="the batch date or pull date of the stored job")
    parser.add_argument("--json", action="store_true", help="the stored job reads landed JSON responses")
    parser.add_argument("--out", help="write the rows here instead of showing them")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    if args.store and not (args.name in DATED_JOBS and args.date or args.name in RANGE_JOBS and not args.date):
        parser.error(f"--store needs --date and one of {', '.join(DATED_JOBS)}, or no --date and {', '.join(RANGE_JOBS)}")
    if not args.store and (args.date or args.json):
        parser.error("--date and --json go with --store")

    spark = SparkSession.builder.appName(f"candlewick {args.name}").getOrCreate()
    if args.store:
        job = DATED_JOBS.get(args.name) or RANGE_JOBS[args.name]
        feeds = (landing.load_landed_json if args.json else landing.load_feeds)(spark, args.folder)
        dates = [args.date] if args.date else []
        result = job(jobs.Store(spark, args.store), feeds, *dates, **parameters(job, args.set))
    else:
        query = available[args.name]
        result = query(spark, args.folder, **parameters(query, args.set))
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
