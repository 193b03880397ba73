"""Master-data loads: regions, exchanges, industries, SIC industries and companies.

Builders that keep the first row per key read the landing rows as they are: copies of
a delivered record are equal, so they collapse in the pick. Each builder takes landing
records and, for a load into tables that already hold
earlier batches, the stored table; it returns the rows to insert. Stored rows always
win and are never updated, and new ids continue in input order (landed_at, src_file,
src_pos), so loading batch by batch in landing order gives the same tables as loading
everything at once. A load_ function cleans the records first; the new_ function it calls
takes cleaned rows, which may also come from a snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import read_int
from candlewick.functions.text import split_exchanges
from candlewick.functions.time import batch_date_of
from candlewick.operators.cleaning import (
    INPUT_ORDER,
    blanks_to_null,
    landed_file_buckets,
    distinct_records,
    drop_incomplete,
)
from candlewick.operators.joins import lookup_join
from candlewick.operators.keys import first_come_pairs, insert_if_absent

REGION_COLUMNS = ["region_id", "region_name", "region_local_open", "region_local_close"]
EXCHANGE_COLUMNS = ["exchange_id", "exchange_name", "exchange_region_id"]
INDUSTRY_COLUMNS = ["industry_id", "industry_name", "industry_sector"]
SIC_COLUMNS = ["sic_id", "sic_industry", "sic_sector"]
COMPANY_COLUMNS = [
    "company_id",
    "company_exchange_id",
    "company_industry_id",
    "company_sic_id",
    "company_name",
    "company_ticket",
    "company_is_delisted",
    "company_category",
    "company_currency",
    "company_location",
]
# Where a stored company row came from: its record and that record's pull.
PROVENANCE_COLUMNS = ["src_file", "src_pos", "landed_at", "batch_date"]
COMPANY_KEY = ["company_ticket", "company_is_delisted"]

# Exchanges and currency of the companies kept in the master table (exact, case-sensitive).
LISTED_EXCHANGES = ("NYSE", "NASDAQ")
LISTED_CURRENCY = "USD"

# Longest text each company column may hold.
MAX_LENGTHS = {
    "company_name": 255,
    "company_category": 255,
    "company_location": 255,
    "company_ticket": 10,
    "company_currency": 10,
}


def region_rows(market_hours: DataFrame) -> DataFrame:
    """Cleaned (region, open, close) rows of market records, in input order."""
    rows = market_hours.select(
        *INPUT_ORDER,
        F.col("region").alias("region_name"),
        F.col("local_open").alias("region_local_open"),
        F.col("local_close").alias("region_local_close"),
    )
    cols = ["region_name", "region_local_open", "region_local_close"]
    return drop_incomplete(blanks_to_null(rows, cols), cols)


def new_regions(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    new = insert_if_absent(rows, ["region_name"], INPUT_ORDER, "region_id", landed_file_buckets(), stored)
    return new.select(*REGION_COLUMNS)


def load_regions(market_hours: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New regions: each region name once, from its first complete record."""
    return new_regions(region_rows(market_hours), stored)


def exchange_rows(market_hours: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per exchange name in each market's list, with the list position and the
    region id of the market's region. Lists are split after cleaning, so a trailing
    empty piece survives as a name."""
    rows = market_hours.select(*INPUT_ORDER, "region", "primary_exchanges")
    rows = drop_incomplete(blanks_to_null(rows, ["region", "primary_exchanges"]), ["region", "primary_exchanges"])
    pieces = rows.select(
        *INPUT_ORDER,
        "region",
        F.posexplode(split_exchanges(F.col("primary_exchanges"))).alias("list_pos", "exchange_name"),
    )
    region_ids = regions.select(F.col("region_name").alias("region"), F.col("region_id").alias("exchange_region_id"))
    return lookup_join(pieces, region_ids, "region").drop("region")


def new_exchanges(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    order = [*INPUT_ORDER, "list_pos"]
    new = insert_if_absent(rows, ["exchange_name"], order, "exchange_id", landed_file_buckets(), stored)
    return new.select(*EXCHANGE_COLUMNS)


def load_exchanges(market_hours: DataFrame, regions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New exchanges: each name once, from its first occurrence by input order and list
    position, with that occurrence's region."""
    return new_exchanges(exchange_rows(market_hours, regions), stored)


def industry_rows(company_listings: DataFrame) -> DataFrame:
    """Cleaned (industry, sector) pairs of every company record, whatever its exchange."""
    rows = company_listings.select(
        *INPUT_ORDER, F.col("industry").alias("industry_name"), F.col("sector").alias("industry_sector")
    )
    cols = ["industry_name", "industry_sector"]
    return drop_incomplete(blanks_to_null(rows, cols), cols)


def new_industries(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    keys = ["industry_name", "industry_sector"]
    new = insert_if_absent(rows, keys, INPUT_ORDER, "industry_id", landed_file_buckets(), stored)
    return new.select(*INDUSTRY_COLUMNS)


def load_industries(company_listings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New industries: each (industry, sector) pair once, numbered by first appearance."""
    return new_industries(industry_rows(company_listings), stored)


def sic_rows(company_listings: DataFrame) -> DataFrame:
    """Cleaned (code, industry, sector) rows of every company record."""
    rows = company_listings.select(
        *INPUT_ORDER,
        F.col("sic").alias("sic_id"),
        F.col("sicIndustry").alias("sic_industry"),
        F.col("sicSector").alias("sic_sector"),
    )
    rows = blanks_to_null(rows, ["sic_id", "sic_industry", "sic_sector"])
    rows = rows.withColumn("sic_id", read_int(F.col("sic_id")))
    return drop_incomplete(rows, ["sic_id", "sic_industry", "sic_sector"])


def new_sic_industries(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The SIC industries to store, with the date of the pull that named each."""
    kept = first_come_pairs(rows, ["sic_id"], ["sic_industry", "sic_sector"], INPUT_ORDER, stored)
    return kept.select(*SIC_COLUMNS, batch_date_of(F.col("src_file")).alias("batch_date"))


def load_sic_industries(company_listings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New SIC industries. Walking the rows in input order, a row is stored only when
    neither its code nor its label pair is stored already: a label pair keeps its first
    code, and a stored code never takes new labels."""
    return new_sic_industries(sic_rows(company_listings), stored).select(*SIC_COLUMNS)


def listed_companies(company_listings: DataFrame) -> DataFrame:
    """Company records that are complete after cleaning and listed in US dollars on NYSE or
    NASDAQ; in company_ column names, with their provenance."""
    rows = company_listings.select(
        *INPUT_ORDER,
        batch_date_of(F.col("src_file")).alias("batch_date"),
        F.col("name").alias("company_name"),
        F.col("ticker").alias("company_ticket"),
        F.col("exchange"),
        F.col("category").alias("company_category"),
        F.col("currency").alias("company_currency"),
        F.col("isDelisted").alias("company_is_delisted"),
        F.col("sector"),
        F.col("industry"),
        F.col("sic").alias("company_sic_id"),
        F.col("location").alias("company_location"),
    )
    text = [
        "company_name",
        "company_ticket",
        "exchange",
        "company_category",
        "company_currency",
        "sector",
        "industry",
        "company_sic_id",
        "company_location",
    ]
    rows = blanks_to_null(rows, text).withColumn("company_sic_id", read_int(F.col("company_sic_id")))
    rows = drop_incomplete(rows, [*text, "company_is_delisted"])
    return rows.where(F.col("exchange").isin(*LISTED_EXCHANGES) & (F.col("company_currency") == LISTED_CURRENCY))


def screened_companies(company_listings: DataFrame, exchanges: DataFrame, industries: DataFrame) -> DataFrame:
    """Listed companies matched to an exchange and an industry."""
    rows = listed_companies(company_listings)
    exchange_ids = exchanges.select(F.col("exchange_name").alias("exchange"), F.col("exchange_id").alias("company_exchange_id"))
    industry_ids = industries.select(
        F.col("industry_name").alias("industry"),
        F.col("industry_sector").alias("sector"),
        F.col("industry_id").alias("company_industry_id"),
    )
    rows = lookup_join(rows, exchange_ids, "exchange")
    rows = lookup_join(rows, industry_ids, ["industry", "sector"])
    return rows.drop("exchange", "industry", "sector")


def reject_reason(known_sic) -> F.Column:
    too_long = F.lit(False)
    for col, limit in MAX_LENGTHS.items():
        too_long = too_long | (F.length(F.col(col)) > limit)
    return F.when(known_sic.isNull(), F.lit("unknown_sic")).when(too_long, F.lit("too_long"))


def tag_company_rejects(screened: DataFrame, sic_industries: DataFrame) -> DataFrame:
    """Screened rows with reason set when the row would break a master-table constraint:
    unknown_sic for a code with no SIC row, else too_long for text over its length."""
    known = sic_industries.select(F.col("sic_id").alias("company_sic_id"), F.lit(True).alias("_known_sic"))
    tagged = lookup_join(screened, known, "company_sic_id", how="left")
    return tagged.withColumn("reason", reject_reason(F.col("_known_sic"))).drop("_known_sic")


def company_rejects(tagged: DataFrame) -> DataFrame:
    """Rejected company records with their reason, one row per record: copies of a
    delivered record collapse here, after the screening has thinned the rows."""
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "src_file", "src_pos", F.col("company_ticket").alias("ticker"), "reason", "batch_date"
    )
    return distinct_records(rejected)


def new_companies(accepted: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    new = insert_if_absent(accepted, COMPANY_KEY, INPUT_ORDER, "company_id", landed_file_buckets(), stored)
    return new.select(*COMPANY_COLUMNS, *PROVENANCE_COLUMNS)


def load_companies(tagged: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New companies: the first accepted row per (ticker, delisted flag), numbered in input
    order, with the provenance of that row."""
    return new_companies(tagged.where(F.col("reason").isNull()).drop("reason"), stored)


def export_companies(
    companies: DataFrame,
    exchanges: DataFrame,
    regions: DataFrame,
    industries: DataFrame,
    sic_industries: DataFrame,
    run_date: str | None = None,
) -> DataFrame:
    """Companies first stored by one pull (all pulls when run_date is None), flattened with
    their exchange, region, industry and SIC labels. batch_date is the pull's date."""
    chosen = companies if run_date is None else companies.where(F.col("batch_date") == F.lit(run_date).cast("date"))
    ex = exchanges.select(
        F.col("exchange_id").alias("company_exchange_id"), "exchange_name", "exchange_region_id"
    )
    rg = regions.select(F.col("region_id").alias("exchange_region_id"), "region_name")
    ind = industries.select(F.col("industry_id").alias("company_industry_id"), "industry_name", "industry_sector")
    sic = sic_industries.select(F.col("sic_id").alias("company_sic_id"), "sic_industry", "sic_sector")
    flat = lookup_join(chosen, ex, "company_exchange_id", "left")
    flat = lookup_join(flat, rg, "exchange_region_id", "left")
    flat = lookup_join(flat, ind, "company_industry_id", "left")
    flat = lookup_join(flat, sic, "company_sic_id", "left")
    return flat.select(
        F.col("company_id").alias("master_id"),
        "company_name",
        "company_ticket",
        "company_is_delisted",
        "company_category",
        "company_currency",
        "company_location",
        "exchange_name",
        "region_name",
        "industry_name",
        "industry_sector",
        "sic_industry",
        "sic_sector",
        "batch_date",
    )


@dataclass(frozen=True)
class MasterTables:
    """The master tables of one load, plus the company rows it rejected."""

    regions: DataFrame
    exchanges: DataFrame
    industries: DataFrame
    sic_industries: DataFrame
    companies: DataFrame
    company_rejects: DataFrame


def build_master(market_hours: DataFrame, company_listings: DataFrame) -> MasterTables:
    """Loads all market crawls and company pulls at once into empty master tables."""
    regions = load_regions(market_hours)
    exchanges = load_exchanges(market_hours, regions)
    industries = load_industries(company_listings)
    sic = load_sic_industries(company_listings)
    tagged = tag_company_rejects(screened_companies(company_listings, exchanges, industries), sic)
    return MasterTables(
        regions=regions,
        exchanges=exchanges,
        industries=industries,
        sic_industries=sic,
        companies=load_companies(tagged),
        company_rejects=company_rejects(tagged),
    )
