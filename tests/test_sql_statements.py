"""Tests that each job with a DuckDB statement returns the same rows as that statement."""

from importlib.resources import files

import pytest

from muster.jobs import JOBS
from muster.plans import sql
from tests.compare import assert_rows_equal, run_sql

SQL_STATEMENT_NAMES = sorted(
    file.name[:-4] for file in files(sql).iterdir() if file.name.endswith(".sql")
)
SQL_STATEMENT_NAMES.remove("shared_views")


@pytest.mark.parametrize("name", SQL_STATEMENT_NAMES)
def test_job_matches_sql_statement(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, sql.load_statement(name))
    assert all(list(row) == result_df.columns for row in expected)
    assert_rows_equal(result_df, expected)
