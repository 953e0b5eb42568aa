"""Every query that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from airlens import entrypoints
from airlens.operators import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    cols, rows = duckdb_rows(small_dir, reference_sql(name))
    assert_same_rows(getattr(entrypoints, name)(spark, small_dir), cols, rows)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    cols, rows = duckdb_rows(odd_dir, reference_sql(name))
    assert_same_rows(getattr(entrypoints, name)(spark, odd_dir), cols, rows)
