"""Master tables rebuilt from snapshots equal those that the loads stored."""

from __future__ import annotations

import pytest

from candlewick.plans import jobs, restore
from candlewick.plans.load import Warehouse
from candlewick.sources import landing

from .compare import normalize


def stored_rows(store, name, columns):
    return sorted((normalize(r) for r in store.require(jobs.MASTER, name).select(*columns).collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_restored_tables_equal_the_loaded_ones(spark, folder, request, tmp_path):
    load = Warehouse(landing.load_feeds(spark, request.getfixturevalue(folder)), str(tmp_path / "load"))
    loaded = load.master_tables()
    store = jobs.Store(spark, str(tmp_path / "restored"))
    for _ in range(2):  # the second time nothing is missing
        restore.restore_master_tables(store, f"{load.root}/staging")
        for name in restore.SNAPSHOTS:
            expected = sorted((normalize(r) for r in loaded[name].collect()), key=repr)
            assert stored_rows(store, name, loaded[name].columns) == expected, name


def test_monthly_pulls_are_restored_with_their_dates(spark, small_folder, tmp_path):
    feeds, lost = landing.load_feeds(spark, small_folder), jobs.Store(spark, str(tmp_path / "lost"))
    for day in jobs.pull_dates(feeds)[:2]:
        jobs.monthly_company_refresh(lost, feeds, day)
    store = jobs.Store(spark, str(tmp_path / "restored"))
    restore.restore_master_tables(store, lost.path("staging"))
    for name, schema in jobs.STORED_MASTER.items():
        assert stored_rows(store, name, schema.fieldNames()) == stored_rows(lost, name, schema.fieldNames()), name


def test_without_snapshots_the_tables_are_empty(spark, tmp_path):
    store = jobs.Store(spark, str(tmp_path / "restored"))
    restore.restore_master_tables(store, str(tmp_path / "none"))
    assert store.require(jobs.MASTER, "companies").count() == 0
