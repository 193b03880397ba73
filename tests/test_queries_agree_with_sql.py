"""Every query with a SQL statement returns exactly the statement's rows, on the
regular landing tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from candlewick import queries
from candlewick.plans.sql import statements

from .compare import assert_same

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_scale(spark, small_folder, name):
    assert_same(getattr(queries, name)(spark, small_folder), small_folder, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_rows(spark, odd_folder, name):
    assert_same(getattr(queries, name)(spark, odd_folder), odd_folder, STATEMENTS[name])
