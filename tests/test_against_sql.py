"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from pointledger.models import exact_sql, forecasts, points
from pointledger.plans import (
    audits,
    audits_sql,
    incremental,
    incremental_sql,
    kpis,
    kpis_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    rollback,
    runs,
    runs_sql,
    summaries,
    summaries_sql,
    users,
    users_sql,
)
from pointledger.session import concurrently
from pointledger.streaming import combining, ingest, results_sql, totals
from tests.helpers import assert_matches_sql

SQL_MODULES = {
    audits: audits_sql,
    incremental: incremental_sql,
    kpis: kpis_sql,
    loading: loading_sql,
    quality: quality_sql,
    rollback: runs_sql,
    runs: runs_sql,
    summaries: summaries_sql,
    users: users_sql,
    forecasts: exact_sql,
    points: exact_sql,
    combining: results_sql,
    ingest: results_sql,
    totals: results_sql,
}

# Each reference query is named after its job, in uppercase.
CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, job in vars(module).items()
    if callable(job) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, job, sql):
    def check(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, sql)

    # Running concurrently also verifies that dry runs sharing a session are isolated.
    with concurrently(spark) as submit:
        for data_dir in (small_dir, odd_dir, empty_dir):
            submit(check, data_dir)
