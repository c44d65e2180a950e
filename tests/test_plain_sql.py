"""Check that every job with a reference SQL file matches the result of running that SQL in DuckDB."""

import pytest

from scorevane.cli import get_default_jobs
from scorevane.plain_sql import sql_files
from tests.tables import assert_rows_equal, run_reference_sql

JOBS = get_default_jobs()


@pytest.mark.parametrize("name", sql_files())
def test_result_matches_reference_sql(spark, tables, name):
    expected = run_reference_sql(tables, name)
    assert expected.num_rows > 0
    assert_rows_equal(JOBS[name](spark, tables), expected)
