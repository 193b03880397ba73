"""The stored, repeatable jobs: the monthly master-data refresh, the daily candle and
news loads, publishing to the lake, and declaring the tables.

A Store is one root folder holding the lake, the master tables, staging snapshots,
rejects, exports and the warehouse. Master tables and dimensions only ever gain rows
whose key is new (insert if absent), so a rerun adds nothing; daily tables are
partitioned by batch date and a load replaces exactly the dates it touches, so a
rerun, or dates loaded in any order, leave the same tables. Dimensions are written
before the facts that reference them, and every table is read back after it is
written, so later steps see stored rows rather than re-evaluating their own input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.time import batch_date_of
from candlewick.plans import master, warehouse
from candlewick.sources import lake
from candlewick.session import run_together
from candlewick.sources.landing import Feeds

MASTER = "master"
WAREHOUSE = "warehouse"


class Store:
    """Folders of one stored pipeline under root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def lake_path(self, feed: str) -> str:
        return self.path("lake", schemas.LAKE_DATASETS[feed])

    def master_table(self, name: str) -> DataFrame | None:
        return lake.read_stored(self.spark, self.path(MASTER, name), STORED_MASTER[name])

    def warehouse_table(self, name: str) -> DataFrame | None:
        return lake.read_stored(self.spark, self.path(WAREHOUSE, name), STORED_WAREHOUSE[name])

    def require(self, layer: str, name: str) -> DataFrame:
        table = self.master_table(name) if layer == MASTER else self.warehouse_table(name)
        if table is None:
            return self.spark.createDataFrame([], (STORED_MASTER if layer == MASTER else STORED_WAREHOUSE)[name])
        return table


def _with(schema, *fields) -> schemas.StructType:
    return schemas.StructType([*schema.fields, *[schemas.StructField(n, t, True) for n, t in fields]])


# Stored schemas: the declared tables, plus the provenance the loads rely on (which
# record and pull first stored a company) and the batch_date partition of daily facts.
STORED_MASTER = {
    **schemas.MASTER_TABLES,
    "sicindustries": _with(schemas.MASTER_TABLES["sicindustries"], ("batch_date", schemas.DateType())),
    "companies": _with(
        schemas.COMPANIES,
        ("src_file", schemas.StringType()),
        ("src_pos", schemas.IntegerType()),
        ("landed_at", schemas.TimestampType()),
        ("batch_date", schemas.DateType()),
    ),
}
STORED_WAREHOUSE = {
    **schemas.WAREHOUSE_TABLES,
    "fact_news_topics": _with(schemas.FACT_NEWS_TOPICS, ("batch_date", schemas.DateType())),
    "fact_news_companies": _with(schemas.FACT_NEWS_COMPANIES, ("batch_date", schemas.DateType())),
}
PARTITIONED = {"fact_candles", "dim_news", "fact_news_topics", "fact_news_companies"}


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def rows_of_date(df: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one batch date. The folder test is a plain substring match that the scan
    can use to skip row groups; the batch date test then decides exactly."""
    folder = f"/{day:%Y_%m_%d}/"
    return df.where(F.col("src_file").contains(folder) & (batch_date_of(F.col("src_file")) == F.lit(day)))


# ---------------------------------------------------------------- declaring tables


def create_tables(store: Store) -> DataFrame:
    """Writes every master and warehouse table that does not exist yet as a typed empty
    table, so a first load sees the declared columns. Returns one row per table column:
    layer, table_name, column_name, data_type, as stored."""
    spark = store.spark
    rows = []
    for layer, tables in ((MASTER, STORED_MASTER), (WAREHOUSE, STORED_WAREHOUSE)):
        for name, schema in tables.items():
            path = store.path(layer, name)
            if not lake.path_exists(spark, path):
                empty = spark.createDataFrame([], schema)
                if name in PARTITIONED:
                    empty.write.partitionBy("batch_date").parquet(path)
                else:
                    empty.write.parquet(path)
            stored = spark.read.schema(schema).parquet(path)
            rows.extend((layer, name, f.name, f.dataType.simpleString()) for f in stored.schema.fields)
    return spark.createDataFrame(rows, "layer string, table_name string, column_name string, data_type string")


# ---------------------------------------------------------------- publishing


def publish_to_lake(store: Store, feeds: Feeds, dates: Iterable | None = None) -> None:
    """Copies landed records of all four feeds into the lake, replacing the partitions of
    the batch dates present (all dates when none are given)."""
    def publish(feed: str) -> None:
        rows = getattr(feeds, feed)
        if dates is not None:
            rows = rows.where(batch_date_of(F.col("src_file")).isin([as_date(d) for d in dates]))
        lake.publish_feed(rows, store.lake_path(feed))

    # The four datasets are independent, so they are written by concurrent Spark jobs.
    run_together(*[partial(publish, feed) for feed in schemas.FEEDS])


# ---------------------------------------------------------------- monthly master data


def _insert(store: Store, name: str, new: DataFrame) -> DataFrame:
    lake.append_rows(new.select(*STORED_MASTER[name].fieldNames()), store.path(MASTER, name))
    return store.require(MASTER, name)


def _snapshot(store: Store, name: str, rows: DataFrame, day: dt.date) -> None:
    lake.write_staging_snapshot(rows.withColumn("batch_date", F.lit(day)), store.path("staging", name))


def monthly_company_refresh(
    store: Store, feeds: Feeds, run_date: str | dt.date, on_error: str = "quarantine"
) -> DataFrame:
    """Loads the market crawls landed by run_date and the run_date company pull into the
    master tables, exports the companies that pull stored first as a dated Parquet
    file, and appends them to dim_companies as versions of run_date. Returns those
    versions. Rerunning a date changes no table. With on_error="raise", a pull holding
    a company row that breaks a constraint stops before its companies are stored."""
    day = as_date(run_date)
    landed_by = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    markets = feeds.market_hours.where(F.col("landed_at") < F.lit(landed_by))
    pull = rows_of_date(feeds.company_listings, day)

    _snapshot(store, "regions", master.region_rows(markets), day)
    regions = _insert(store, "regions", master.load_regions(markets, store.master_table("regions")))
    _snapshot(store, "exchanges", master.exchange_rows(markets, regions), day)
    exchanges = _insert(store, "exchanges", master.load_exchanges(markets, regions, store.master_table("exchanges")))
    # A rerun must not accept companies by exchanges that only a later crawl named.
    named = master.exchange_rows(markets, regions).select("exchange_name").distinct()
    exchanges = exchanges.join(named, "exchange_name", "left_semi")
    _snapshot(store, "industries", master.industry_rows(pull), day)
    industries = _insert(store, "industries", master.load_industries(pull, store.master_table("industries")))
    _snapshot(store, "sicindustries", master.sic_rows(pull), day)
    new_sic = master.load_sic_industries(pull, store.master_table("sicindustries")).withColumn("batch_date", F.lit(day))
    # A rerun must not accept companies by codes that only a later pull stored.
    sic = _insert(store, "sicindustries", new_sic).where(F.col("batch_date") <= F.lit(day)).drop("batch_date")

    tagged = master.tag_company_rejects(master.screened_companies(pull, exchanges, industries), sic)
    _check_rejects(master.company_rejects(tagged), "company", on_error)
    lake.replace_partitions(master.company_rejects(tagged), store.path("rejects", "companies"), [day])
    screening = Observation("company_screening")
    accepted = tagged.observe(
        screening,
        F.count(F.lit(1)).alias("screened"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    _snapshot(store, "companies", accepted.where(F.col("reason").isNull()).drop("reason", "batch_date"), day)
    companies = _insert(store, "companies", master.load_companies(tagged, store.master_table("companies")))
    _log_screening(store, day, pull, screening.get)

    export = master.export_companies(companies, exchanges, regions, industries, sic, run_date=day.isoformat())
    export_path = store.path("exports", f"batch_date={day.isoformat()}")
    export.drop("batch_date").write.mode("overwrite").parquet(export_path)
    stored_export = store.spark.read.parquet(export_path).withColumn("batch_date", F.lit(day))

    new_versions = warehouse.dim_companies_rows(stored_export, store.warehouse_table("dim_companies"))
    lake.append_rows(new_versions, store.path(WAREHOUSE, "dim_companies"))
    return store.require(WAREHOUSE, "dim_companies").where(F.col("batch_date") == F.lit(day))


class RejectedRows(ValueError):
    """Raised by a load run with on_error="raise" when some rows would be rejected."""


def _check_rejects(rejects: DataFrame, what: str, on_error: str) -> None:
    """With on_error="raise", stops the load before the table that would reject rows is
    written; with "quarantine" (the default) rejects are written aside instead."""
    if on_error not in ("quarantine", "raise"):
        raise ValueError(f"on_error must be quarantine or raise, not {on_error!r}")
    if on_error == "raise" and not rejects.isEmpty():
        reasons = {r.reason: r.n for r in rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
        raise RejectedRows(f"{what} rows break the table's constraints: {reasons}")


def _log_screening(store: Store, day: dt.date, pull: DataFrame, screened: dict) -> None:
    """Records how many of a pull's records passed cleaning, filters and joins
    (screened), and how many of those broke no constraint (accepted), beside the total,
    in the load log; a rerun of the date replaces its row."""
    totals = pull.agg(F.count_distinct("src_file", "src_pos").alias("records"))
    log = totals.select(
        F.lit(day).alias("batch_date"),
        "records",
        F.lit(screened.get("screened", 0)).cast("long").alias("screened"),
        F.lit(screened.get("accepted", 0)).cast("long").alias("accepted"),
    )
    lake.replace_partitions(log, store.path("logs", "company_screening"))


def pull_dates(feeds: Feeds) -> list[dt.date]:
    """The batch dates of the landed company pulls, in order. One row per pull reaches
    the driver, so this stays small whatever the pulls hold."""
    dates = feeds.company_listings.select(batch_date_of(F.col("src_file")).alias("d")).distinct()
    return sorted(r.d for r in dates.collect() if r.d is not None)


# ---------------------------------------------------------------- daily loads


def touched_dates(rows: DataFrame) -> list[dt.date]:
    """The batch dates some landed rows belong to; one value per date reaches the driver."""
    dates = rows.select(batch_date_of(F.col("src_file")).alias("d")).distinct()
    return sorted(r.d for r in dates.collect() if r.d is not None)


def _add_dates(store: Store, landed: DataFrame) -> DataFrame:
    new = warehouse.feed_dates(landed)
    rows = warehouse.dim_time_rows(new, store.warehouse_table("dim_time"))
    lake.append_rows(rows, store.path(WAREHOUSE, "dim_time"))
    return store.require(WAREHOUSE, "dim_time")


def _publish(store: Store, feed: str, landed: DataFrame, dates: Sequence[dt.date], merge: bool) -> None:
    if merge:
        lake.publish_increment(landed, store.lake_path(feed), feed, dates)
    else:
        lake.publish_feed(landed, store.lake_path(feed))


def load_candle_dates(
    store: Store, landed: DataFrame, merge: bool = False, on_error: str = "quarantine"
) -> list[dt.date]:
    """Rebuilds fact_candles and the candle rejects for every batch date the landed rows
    touch, from all of that date's files: the rows are published to the lake first and
    each date is then read back whole. With merge, the landed rows are only some of a
    date's files (newly landed ones) and join the date's records already in the lake;
    otherwise they are all of them. Returns the dates loaded."""
    dates = touched_dates(landed)
    if not dates:
        return dates
    _publish(store, "ohlc_feed", landed, dates, merge)
    day_rows = lake.read_lake(store.spark, store.lake_path("ohlc_feed"), "ohlc_feed", dates)
    _add_dates(store, landed)
    known = warehouse.known_candles(warehouse.candle_content(day_rows), store.require(WAREHOUSE, "dim_companies"))
    _check_rejects(warehouse.candle_reject_rows(known), "candle", on_error)
    run_together(
        lambda: lake.replace_partitions(warehouse.candle_reject_rows(known), store.path("rejects", "candles"), dates),
        lambda: lake.replace_partitions(warehouse.fact_candle_rows(known), store.path(WAREHOUSE, "fact_candles"), dates),
    )
    return dates


def daily_candle_load(
    store: Store, feeds: Feeds, batch_date: str | dt.date, on_error: str = "quarantine"
) -> DataFrame:
    """One batch date's candle files, whenever they landed, into the lake, dim_time and
    fact_candles. Returns that date's fact_candles rows."""
    day = as_date(batch_date)
    load_candle_dates(store, rows_of_date(feeds.ohlc_feed, day), on_error=on_error)
    facts = store.require(WAREHOUSE, "fact_candles")
    return facts.where(F.col("batch_date") == F.lit(day)).select(*warehouse.FACT_CANDLE_COLUMNS)


def load_news_dates(
    store: Store,
    landed: DataFrame,
    cap: int = warehouse.NEWS_REQUEST_CAP,
    merge: bool = False,
    on_error: str = "quarantine",
) -> list[dt.date]:
    """Rebuilds dim_news, both news facts and the news rejects for every batch date the
    landed rows touch, from all of that date's files, after adding the dates to dim_time
    and unseen topic names to dim_topics. merge is as in load_candle_dates. Returns the
    dates loaded."""
    dates = touched_dates(landed)
    if not dates:
        return dates
    spark = store.spark
    _publish(store, "news_feed", landed, dates, merge)
    day_rows = lake.read_lake(spark, store.lake_path("news_feed"), "news_feed", dates)
    _add_dates(store, landed)

    # The lake holds every record once, so no copies have to be looked for again.
    rows = warehouse.news_rows(day_rows)
    files = lake.stored_once(warehouse.news_files(rows), "news-files")
    rejects = warehouse.news_reject_rows(rows, cap, files, repeats=False)
    _check_rejects(rejects, "news", on_error)
    lake.replace_partitions(rejects, store.path("rejects", "news"), dates)
    # The accepted records feed dim_news, dim_topics and both facts. Each reads its own columns from
    # the lake, where records lie by date already, so that no article is moved or stored twice.
    news = warehouse.dim_news_rows(rows, cap, files, repeats=False)

    def write_topic_names() -> None:
        new_topics = warehouse.dim_topics_rows(news, store.warehouse_table("dim_topics"))
        lake.append_rows(new_topics, store.path(WAREHOUSE, "dim_topics"))

    def write_topics() -> None:
        topic_rows = warehouse.fact_news_topic_entries(news, store.require(WAREHOUSE, "dim_topics"))
        lake.replace_partitions(
            topic_rows.select(*STORED_WAREHOUSE["fact_news_topics"].fieldNames()),
            store.path(WAREHOUSE, "fact_news_topics"),
            dates,
        )

    def write_news() -> None:
        lake.replace_partitions(
            news.select(*STORED_WAREHOUSE["dim_news"].fieldNames()), store.path(WAREHOUSE, "dim_news"), dates, in_order=True
        )

    def write_companies() -> None:
        company_rows = warehouse.fact_news_company_entries(news, store.require(WAREHOUSE, "dim_companies"))
        lake.replace_partitions(
            company_rows.select(*STORED_WAREHOUSE["fact_news_companies"].fieldNames()),
            store.path(WAREHOUSE, "fact_news_companies"),
            dates,
        )

    # Dimensions before facts, so that a stop in between leaves no fact without its article
    # or topic. The two outputs of a step don't read each other and are written concurrently.
    run_together(write_news, write_topic_names)
    run_together(write_topics, write_companies)
    return dates


def daily_news_load(
    store: Store,
    feeds: Feeds,
    batch_date: str | dt.date,
    cap: int = warehouse.NEWS_REQUEST_CAP,
    on_error: str = "quarantine",
) -> DataFrame:
    """One batch date's news crawl, whenever its files landed, through window choice,
    validation, the dimensions and both facts. Returns that date's dim_news rows."""
    day = as_date(batch_date)
    load_news_dates(store, rows_of_date(feeds.news_feed, day), cap, on_error=on_error)
    news = store.require(WAREHOUSE, "dim_news")
    return news.where(F.col("batch_date") == F.lit(day)).select(*warehouse.DIM_NEWS_COLUMNS)
