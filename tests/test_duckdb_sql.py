"""Every job that has DuckDB SQL returns the same rows as DuckDB does, on the
sf0.01 tables and on the small tables with NULLs and repeated rows."""

import os

import pytest

from compare import diff_rows, duckdb_rows
from flowpanel import jobs
from flowpanel.plans.duckdb_sql import available, job_sql

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_job_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in result.collect()]
    columns, expected = duckdb_rows(data_dir, job_sql(name))
    assert result.columns == columns
    problem = diff_rows(rows, expected)
    assert problem is None, problem
