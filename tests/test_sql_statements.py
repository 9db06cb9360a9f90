"""Every job that has a DuckDB statement returns the same rows as it."""

import os

import pytest

from compare import diff, duckdb_rows
from shelfwise.plans import (
    forecast_reports,
    inventory_reports,
    loads,
    order_reports,
    plan_reports,
    sales_reports,
    scorecard_reports,
    sell_through_reports,
)
from shelfwise.plans.sql_statements import statements
from shelfwise.streaming import streams

MODULES = [
    sales_reports, forecast_reports, plan_reports, inventory_reports, scorecard_reports,
    sell_through_reports, order_reports, loads, streams,
]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, tables)
    cols, expected = duckdb_rows(tables, SQL[name])
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == []
