"""One all-at-once load of the four feeds into empty master and warehouse tables.

Warehouse writes each table it builds to Parquet under its root folder and hands out
the stored table, read back with its schema. So every table is computed once, a
report's plan starts from stored tables rather than from a tree that re-derives each
dependency, and lineage stops at each table. Tables are built on first use, so a
report only builds the tables it reads; tables that do not depend on each other are
built at the same time, as concurrent Spark jobs.

A master table's cleaned rows are kept beside it as JSON Lines snapshots by batch date
(staging/NAME), and the rows that a load rejects with their reason (company_rejects,
candle_rejects, news_rejects). Exports and daily tables are partitioned by batch date.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.plans import master, warehouse
from candlewick.session import run_together
from candlewick.sources import lake
from candlewick.sources.landing import Feeds


def store_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), in_order: bool = False) -> DataFrame:
    """Writes a table to Parquet, replacing what the folder held, and returns it read
    back with the same columns and types. A partitioned table is rebalanced on its
    partition columns first, so each task writes few files and adaptive execution
    splits a partition that holds most of the rows; one whose rows lie in the order of
    these columns (in_order) is written as it is."""
    spark = df.sparkSession
    writer_df = df.hint("rebalance", *partition_by) if partition_by and not in_order else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(spark, path, df)


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table read with the columns and types of a frame of the same shape."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


class Warehouse:
    """Master and warehouse tables of loading every landed record at once, stored under
    root. Each property builds its table from the stored tables it depends on."""

    def __init__(self, feeds: Feeds, root: str, news_cap: int = warehouse.NEWS_REQUEST_CAP, repeats: bool = True):
        """repeats: whether the news feed may hold a record more than once, or in no order of dates."""
        self.repeats = repeats
        self.feeds = feeds
        self.root = root.rstrip("/")
        self.news_cap = news_cap
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    def _table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        beside: Sequence[Callable] = (),
        in_order: bool = False,
    ) -> DataFrame:
        """The named table, built and stored on first use. beside are steps that write what
        belongs to the same load; they run at the same time."""
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._tables:
                self._tables[name] = run_together(
                    lambda: store_table(build(), f"{self.root}/{name}", partition_by, in_order), *beside
                )[0]
        return self._tables[name]

    def prefetch(self, *names: str) -> None:
        """Builds the named tables (properties) concurrently, each as its own Spark jobs."""
        run_together(*[partial(getattr, self, name) for name in names])

    def _snapshot(self, name: str, rows: Callable[[], DataFrame]) -> Callable[[], None]:
        """A step that writes a master table's cleaned rows as snapshots by batch date."""
        return lambda: lake.write_staging_snapshot(lake.with_batch_date(rows()), f"{self.root}/staging/{name}")

    # ------------------------------------------------------------ master data

    @property
    def regions(self) -> DataFrame:
        markets = self.feeds.market_hours
        snapshot = self._snapshot("regions", lambda: master.region_rows(markets))
        return self._table("regions", lambda: master.load_regions(markets), beside=[snapshot])

    @property
    def exchanges(self) -> DataFrame:
        markets = self.feeds.market_hours
        snapshot = self._snapshot("exchanges", lambda: master.exchange_rows(markets, self.regions))
        return self._table("exchanges", lambda: master.load_exchanges(markets, self.regions), beside=[snapshot])

    @property
    def industries(self) -> DataFrame:
        pulls = self.feeds.company_listings
        snapshot = self._snapshot("industries", lambda: master.industry_rows(pulls))
        return self._table("industries", lambda: master.load_industries(pulls), beside=[snapshot])

    @property
    def sic_industries(self) -> DataFrame:
        pulls = self.feeds.company_listings
        snapshot = self._snapshot("sicindustries", lambda: master.sic_rows(pulls))
        return self._table("sicindustries", lambda: master.load_sic_industries(pulls), beside=[snapshot])

    @property
    def tagged_companies(self) -> DataFrame:
        """Screened company rows with their reject reason (null when accepted)."""

        def build() -> DataFrame:
            self.prefetch("exchanges", "industries", "sic_industries")
            screened = master.screened_companies(self.feeds.company_listings, self.exchanges, self.industries)
            return master.tag_company_rejects(screened, self.sic_industries)

        return self._table("_staging/screened_companies", build)

    @property
    def companies_with_provenance(self) -> DataFrame:
        def accepted() -> DataFrame:
            return self.tagged_companies.where("reason IS NULL").drop("reason")

        return self._table(
            "companies",
            lambda: master.load_companies(self.tagged_companies),
            beside=[self._snapshot("companies", accepted), lambda: self.company_rejects],
        )

    @property
    def companies(self) -> DataFrame:
        return self.companies_with_provenance.select(*master.COMPANY_COLUMNS)

    @property
    def company_rejects(self) -> DataFrame:
        return self._table("company_rejects", lambda: master.company_rejects(self.tagged_companies))

    def master_tables(self) -> dict[str, DataFrame]:
        self.prefetch("companies_with_provenance")
        return {
            "regions": self.regions,
            "exchanges": self.exchanges,
            "industries": self.industries,
            "sicindustries": self.sic_industries,
            "companies": self.companies,
        }

    @property
    def exports(self) -> DataFrame:
        """Every pull's export, a folder per pull date: each company is exported by the pull
        that first stored it."""

        def build() -> DataFrame:
            return master.export_companies(
                self.companies_with_provenance, self.exchanges, self.regions, self.industries, self.sic_industries
            )

        return self._table("exports", build, ["batch_date"])

    # ------------------------------------------------------------ warehouse: companies and dates

    @property
    def dim_companies(self) -> DataFrame:
        return self._table("dim_companies", lambda: warehouse.dim_companies_rows(self.exports))

    @property
    def current_companies(self) -> DataFrame:
        return warehouse.current_companies(self.dim_companies)

    @property
    def dim_time(self) -> DataFrame:
        return self._table(
            "dim_time",
            lambda: warehouse.dim_time_rows(warehouse.feed_dates(self.feeds.ohlc_feed, self.feeds.news_feed)),
        )

    # ------------------------------------------------------------ candles

    @property
    def candle_content(self) -> DataFrame:
        return warehouse.candle_content(self.feeds.ohlc_feed)

    @property
    def known_candles(self) -> DataFrame:
        """Distinct candles of known tickers, with the highest company_id of the ticker."""
        return warehouse.known_candles(self.candle_content, self.dim_companies)

    @property
    def fact_candles(self) -> DataFrame:
        return self._table(
            "fact_candles",
            lambda: warehouse.fact_candle_rows(self.known_candles),
            ["batch_date"],
            beside=[lambda: self.candle_rejects],
        )

    @property
    def candle_rejects(self) -> DataFrame:
        return self._table("candle_rejects", lambda: warehouse.candle_reject_rows(self.known_candles))

    # ------------------------------------------------------------ news

    @property
    def news_rows(self) -> DataFrame:
        return warehouse.news_rows(self.feeds.news_feed)

    @property
    def news_files(self) -> DataFrame:
        """Sizes and id offsets of the landed news files, which decide the window choice."""
        return self._table("_staging/news_files", lambda: warehouse.news_files(self.news_rows))

    @property
    def selected_news(self) -> DataFrame:
        """Records kept by the window choice."""
        return warehouse.select_news_windows(self.news_rows, self.news_cap, self.news_files)

    @property
    def news_rejects(self) -> DataFrame:
        return self._table(
            "news_rejects", lambda: warehouse.news_reject_rows(self.news_rows, self.news_cap, self.news_files, self.repeats)
        )

    @property
    def news(self) -> DataFrame:
        """The stored dim_news, with landed_at and the nested topics and mentions that the
        facts are built from."""
        return self._table(
            "dim_news",
            lambda: warehouse.dim_news_rows(self.news_rows, self.news_cap, self.news_files, self.repeats),
            ["batch_date"],
            beside=[lambda: self.news_rejects],
            in_order=True,
        )

    @property
    def dim_news(self) -> DataFrame:
        return self.news.select(*warehouse.DIM_NEWS_COLUMNS)

    @property
    def dim_topics(self) -> DataFrame:
        return self._table("dim_topics", lambda: warehouse.dim_topics_rows(self.news))

    @property
    def news_topic_entries(self) -> DataFrame:
        """fact_news_topics rows with their article's date, title and sentiment."""
        return self._table(
            "_staging/news_topics", lambda: warehouse.fact_news_topic_entries(self.news, self.dim_topics)
        )

    @property
    def fact_news_topics(self) -> DataFrame:
        return warehouse.fact_news_topic_rows(self.news_topic_entries)

    @property
    def news_company_entries(self) -> DataFrame:
        """fact_news_companies rows with their article's date and title."""
        return self._table(
            "_staging/news_companies",
            lambda: warehouse.fact_news_company_entries(self.news, self.dim_companies),
        )

    @property
    def fact_news_companies(self) -> DataFrame:
        return warehouse.fact_news_company_rows(self.news_company_entries)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        self.prefetch("dim_time", "dim_companies", "news")
        self.prefetch("dim_topics", "fact_candles", "news_company_entries", "news_topic_entries")
        return {
            "dim_time": self.dim_time,
            "dim_companies": self.dim_companies,
            "dim_topics": self.dim_topics,
            "dim_news": self.dim_news,
            "fact_candles": self.fact_candles,
            "fact_news_topics": self.fact_news_topics,
            "fact_news_companies": self.fact_news_companies,
        }


def load_published(spark: SparkSession, lake_root: str, root: str) -> Warehouse:
    """All master and warehouse tables, loaded under root from the feeds' datasets in a lake, which
    hold every record once and by date."""
    feeds = {name: lake.read_published(spark, f"{lake_root}/{dataset}", name) for name, dataset in schemas.LAKE_DATASETS.items()}
    loaded = Warehouse(Feeds(**feeds), root, repeats=False)
    loaded.master_tables()
    loaded.warehouse_tables()
    return loaded
