"""SQL texts over named tables, with values that can't change the text, saved by date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ParseException

from candlewick.plans import saved


def test_values_stay_values_and_only_queries_run(spark):
    tables = {"names": spark.createDataFrame([("O'Hara",), ("x' OR '1'='1",), ("other",)], "name string")}
    for value in ("O'Hara", "x' OR '1'='1"):
        found = saved.select(spark, tables, "SELECT name FROM names WHERE name = :wanted -- by name", {"wanted": value})
        assert [r.name for r in found.collect()] == [value]
    assert not spark.catalog.tableExists("names")
    with pytest.raises(ParseException):
        saved.select(spark, tables, "DROP VIEW names", {})


def test_a_rerun_replaces_its_date_only(spark, tmp_path):
    numbers, path = spark.range(3), str(tmp_path)
    first, second = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    saved.save_dated(numbers, path, first)
    saved.save_dated(numbers, path, second)
    assert saved.save_dated(numbers.limit(0), path, second).dtypes == numbers.dtypes
    counts = {r.run_date: r["count"] for r in spark.read.parquet(path).groupBy("run_date").count().collect()}
    assert counts == {first: 3}
