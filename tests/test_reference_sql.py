"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from questlog.plans import identity_jobs, landing_jobs, recommender_jobs, report_jobs, table_jobs
from questlog.plans.oracle import reference_sql
from questlog.streaming import jobs as streaming_jobs
from tests.compare import diff, duckdb_rows, spark_rows

JOB_MODULES = [landing_jobs, table_jobs, identity_jobs, recommender_jobs, report_jobs, streaming_jobs]


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    expected_cols, expected = duckdb_rows(reference_sql()[name], tables_dir)
    actual_cols, actual = spark_rows(job(name)(spark, tables_dir))
    assert actual_cols == expected_cols
    assert diff(expected, actual) == ""
