"""Rebuilds master tables that were lost from the dated JSON Lines snapshots of their loads.

A snapshot holds the cleaned rows of one crawl or pull, with the record each came from. The rows
of all snapshots are inserted in the order in which their records landed, as the loads did, so
every row gets its former id and the ids that companies and exchanges refer to hold again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import StructType

from candlewick.plans import jobs, master
from candlewick.session import path_exists, run_together
from candlewick.sources import lake

RECORD = "landed_at timestamp, src_file string, src_pos int"
# Per master table, the columns of its snapshots and what picks the rows to insert.
SNAPSHOTS = {
    "regions": ("region_name string, region_local_open string, region_local_close string", master.new_regions),
    "exchanges": ("list_pos int, exchange_name string, exchange_region_id long", master.new_exchanges),
    "industries": ("industry_name string, industry_sector string", master.new_industries),
    "sicindustries": ("sic_id int, sic_industry string, sic_sector string", master.new_sic_industries),
    "companies": (
        "company_name string, company_ticket string, company_category string, company_currency string, "
        "company_is_delisted boolean, company_sic_id int, company_location string, company_exchange_id long, "
        "company_industry_id long",
        master.new_companies,
    ),
}


def restore_master_tables(store: jobs.Store, snapshots: str) -> None:
    """Inserts what the snapshots under a folder hold into the store's master tables. Keys already
    stored stay as they are, so restoring again, or after a stop, adds only what is missing.
    A table without snapshots stays as it is, or empty."""

    def restore(name: str) -> None:
        columns, new_rows = SNAPSHOTS[name]
        path = f"{snapshots}/{name}"
        if path_exists(store.spark, path):
            rows = lake.read_staging_snapshot(store.spark, path, StructType.fromDDL(f"{RECORD}, {columns}"))
            new = new_rows(rows, store.master_table(name))
            lake.append_rows(new.select(*jobs.STORED_MASTER[name].fieldNames()), store.path(jobs.MASTER, name))

    # Each snapshot holds the ids it refers to, so no table waits for another.
    run_together(*[partial(restore, name) for name in SNAPSHOTS])
