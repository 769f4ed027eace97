"""Test that summary partition counts scale with input size without changing the results."""

from pointledger.operators import summary, user_days
from pointledger.plans import incremental, incremental_sql
from pointledger.sources.tables import read_staged
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows


def test_summary_results_are_unchanged_with_more_partitions(
    spark, odd_dir, monkeypatch
):
    staged_dfs = read_staged(spark, odd_dir)
    expected_report = collect_rows(summary.build_exact_report(*staged_dfs))
    monkeypatch.setattr(
        user_days, "ROWS_PER_TASK", summary.entries(*staged_dfs).count() // 10
    )
    hourly_df = summary.summarize(*staged_dfs)
    assert hourly_df.rdd.getNumPartitions() >= 10
    assert hourly_df.schema.simpleString() == summary.SCHEMA.simpleString()
    assert_same_rows(summary.build_exact_report(*staged_dfs), expected_report)
    for job in (
        incremental.refresh_summary_incrementally,
        incremental.summary_restatements,
    ):
        sql = getattr(incremental_sql, job.__name__.upper())
        assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
