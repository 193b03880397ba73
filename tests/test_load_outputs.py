"""What the all-at-once load leaves beside its tables: snapshots of cleaned rows, rejects
with a reason, and folders by batch date."""

from __future__ import annotations

from candlewick import queries
from candlewick.plans.load import Warehouse
from candlewick.sources import landing


def test_snapshots_rejects_and_dated_folders(spark, small_folder, tmp_path):
    load = Warehouse(landing.load_feeds(spark, small_folder), str(tmp_path))
    load.master_tables(), load.fact_candles, load.dim_news, load.dim_companies
    for name in ("regions", "exchanges", "industries", "sicindustries", "companies"):
        days = {r.batch_date for r in spark.read.json(f"{tmp_path}/staging/{name}").select("batch_date").distinct().collect()}
        assert len(days) >= 3 and None not in days, name
    for name in ("company_rejects", "candle_rejects", "news_rejects"):
        rejects = spark.read.parquet(f"{tmp_path}/{name}")
        assert rejects.count() > 0 and rejects.where("reason IS NULL").count() == 0, name
    for name in ("fact_candles", "dim_news", "exports"):
        assert list(tmp_path.glob(f"{name}/batch_date=*/*.parquet")), name


def test_exports_of_each_pull_add_up(spark, small_folder):
    every = queries.export_companies(spark, small_folder)
    parts = [queries.export_companies(spark, small_folder, d) for d in ("2025-07-01", "2025-08-01", "2025-09-01")]
    assert parts[0].count() > 0 and sum(p.count() for p in parts) == every.count()
    assert parts[0].join(parts[1], "master_id").count() == 0
