"""Plan checks over every named query: no Python UDFs, no cartesian products or
nested-loop joins, and scans of stored tables read only the columns they use."""

from __future__ import annotations

import inspect

import pytest

from candlewick import queries

NAMED = sorted(
    name
    for name, fn in vars(queries).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMED)
def test_plan_has_no_python_or_pairing_operators(spark, small_folder, name):
    text = plan_text(getattr(queries, name)(spark, small_folder))
    assert not [op for op in FORBIDDEN if op in text]


def test_reports_prune_columns_at_the_scan(spark, small_folder):
    text = plan_text(queries.avg_volume_by_sector(spark, small_folder))
    fact_scan = [line for line in text.splitlines() if "FileScan parquet" in line and "volume" in line][0]
    assert "open" not in fact_scan.split("]")[0] and "vwap" not in fact_scan.split("]")[0]
