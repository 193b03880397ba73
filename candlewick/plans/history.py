"""Each company's history: one version per span of monthly pulls with unchanged details.

Pulls are added in date order. A pull closes the versions whose ticker vanished or changed, and
opens versions for tickers that appeared or changed. Under the table's folder,
closed/valid_to=DATE holds the versions that the pull of DATE closed, and open/pull=DATE those
still open after it. So a pull writes two folders of its own and changes no older one, and
running it again writes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import batch_date_of
from candlewick.operators.cleaning import INPUT_ORDER
from candlewick.plans import jobs, master
from candlewick.session import path_exists
from candlewick.sources.landing import Feeds

DETAILS = {
    "name": "company_name",
    "is_delisted": "company_is_delisted",
    "category": "company_category",
    "exchange": "exchange",
    "sector": "sector",
    "industry": "industry",
    "sic_code": "company_sic_id",
    "location": "company_location",
}
HISTORY_COLUMNS = ["ticker", "valid_from", "valid_to", *DETAILS]
VERSION = (
    "ticker string, valid_from date, name string, is_delisted boolean, category string, exchange string, "
    "sector string, industry string, sic_code int, location string"
)


def counted_records(company_listings: DataFrame) -> DataFrame:
    """The record that counts for each ticker and pull, with its details: a listed one before a
    delisted one, then the first in input order."""
    rows = master.listed_companies(company_listings).withColumn("pull", batch_date_of(F.col("src_file")))
    details = F.struct(*[F.col(column).alias(name) for name, column in DETAILS.items()])
    first = F.min_by(details, F.struct("company_is_delisted", *INPUT_ORDER))
    per_pull = rows.where(F.col("pull").isNotNull()).groupBy(F.col("company_ticket").alias("ticker"), "pull").agg(first.alias("d"))
    return per_pull.select("ticker", "pull", "d.*")


def company_history(company_listings: DataFrame) -> DataFrame:
    """The history of all pulls at once. A ticker's window holds one row per pull."""
    pulls = company_listings.select(batch_date_of(F.col("src_file")).alias("pull")).where("pull IS NOT NULL").distinct()
    in_order = Window.orderBy("pull")  # one row a pull
    pulls = pulls.select("pull", F.row_number().over(in_order).alias("_number"), F.lead("pull").over(in_order).alias("_next"))
    by_ticker = Window.partitionBy("ticker").orderBy("pull")
    details = F.struct(*DETAILS)
    same = (F.lag("_number").over(by_ticker) == F.col("_number") - 1) & (F.lag(details).over(by_ticker) == details)
    runs = counted_records(company_listings).join(pulls, "pull").withColumn("_new", F.when(same, 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_new").over(by_ticker))
    versions = runs.groupBy("ticker", "_run", *DETAILS).agg(F.min("pull").alias("valid_from"), F.max_by("_next", "pull").alias("valid_to"))
    return versions.select(*HISTORY_COLUMNS)


def _folder(store: jobs.Store, *parts: str) -> str:
    return store.path(jobs.WAREHOUSE, "company_history", *parts)


def stored_pulls(store: jobs.Store) -> list[dt.date]:
    """The pulls added so far, in order; one value a pull."""
    if not path_exists(store.spark, _folder(store, "log")):
        return []
    return sorted(r.pull for r in store.spark.read.schema("pull date").parquet(_folder(store, "log")).distinct().collect())


def add_company_pull(store: jobs.Store, feeds: Feeds, run_date: str | dt.date) -> DataFrame:
    """Adds the company pull of run_date to the stored history and returns the whole history.
    Pulls must come in date order; adding a stored one again, also an earlier one, changes
    nothing. A stopped run is completed by running it again: a pull counts once its
    folders are written."""
    day, spark = jobs.as_date(run_date), store.spark
    done = stored_pulls(store)
    earlier = [pull for pull in done if pull < day]
    if done and day not in done and day < done[-1]:
        raise ValueError(f"the pull of {day} comes before that of {done[-1]}, which is already stored")
    before = spark.createDataFrame([], VERSION)
    if earlier:
        before = spark.read.schema(VERSION).parquet(_folder(store, "open", f"pull={earlier[-1]}"))
    now = counted_records(jobs.rows_of_date(feeds.company_listings, day))
    now = now.select("ticker", F.struct(*DETAILS).alias("now"))
    met = before.select("ticker", "valid_from", F.struct(*DETAILS).alias("was")).join(now, "ticker", "full_outer")
    kept = F.coalesce(F.col("was") == F.col("now"), F.lit(False))
    closed = met.where(F.col("was").isNotNull() & ~kept).select("ticker", "valid_from", "was.*")
    still = met.where(F.col("now").isNotNull())
    still = still.select("ticker", F.when(kept, F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from"), "now.*")
    closed.write.mode("overwrite").parquet(_folder(store, "closed", f"valid_to={day}"))
    still.write.mode("overwrite").parquet(_folder(store, "open", f"pull={day}"))
    if day not in done:
        spark.createDataFrame([(day,)], "pull date").write.mode("append").parquet(_folder(store, "log"))
    return stored_history(store)


def stored_history(store: jobs.Store) -> DataFrame:
    """The stored history: every closed version, and those open after the last pull."""
    done = stored_pulls(store)
    if not done:
        return store.spark.createDataFrame([], VERSION).withColumn("valid_to", F.lit(None).cast("date")).select(*HISTORY_COLUMNS)
    closed = store.spark.read.schema(f"{VERSION}, valid_to date").parquet(_folder(store, "closed"))
    still = store.spark.read.schema(VERSION).parquet(_folder(store, "open", f"pull={done[-1]}"))
    # A pull that stopped midway may have left a folder that doesn't count yet.
    closed = closed.where(F.col("valid_to") <= F.lit(done[-1]))
    return closed.unionByName(still.withColumn("valid_to", F.lit(None).cast("date"))).select(*HISTORY_COLUMNS)
