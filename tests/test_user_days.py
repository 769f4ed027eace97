"""Tests that tables too large for one task are partitioned by user and day with the same results."""

from pointledger.models import anomalies
from pointledger.operators import activity, user_days
from pointledger.sources.tables import read_staged
from tests.helpers import assert_same_rows, collect_rows


def test_repartitioning_preserves_activity_results(spark, odd_dir, monkeypatch):
    staged_dfs = read_staged(spark, odd_dir)

    def compute_results():
        hours_df = activity.aggregate_user_hours_by_day(*staged_dfs)
        return (
            hours_df,
            activity.aggregate_user_days(*staged_dfs),
            anomalies.compute_behaviour_metrics(hours_df),
        )

    baseline_dfs = compute_results()
    monkeypatch.setattr(
        user_days, "ROWS_PER_TASK", activity.union_events(*staged_dfs).count() // 10
    )
    repartitioned_dfs = compute_results()
    assert repartitioned_dfs[0].rdd.getNumPartitions() >= 10
    for actual_df, expected_df in zip(repartitioned_dfs, baseline_dfs):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, collect_rows(expected_df))
