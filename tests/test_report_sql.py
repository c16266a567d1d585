"""Reports compared with their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duckdb_rows, spark_rows
from conftest import data_dir

from tidetable.plans import catalog_jobs, history_jobs, session_load, watch_jobs
from tidetable.plans.sql import reference_sql, reports_with_sql

MODULES = [history_jobs, catalog_jobs, watch_jobs, session_load]


def _report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    df = _report(name)(spark, tables)
    got = spark_rows(df)
    expected = duckdb_rows(reference_sql(name), tables, df.columns)
    assert got, f"{name} returned no rows"
    assert_same(got, expected, name)
