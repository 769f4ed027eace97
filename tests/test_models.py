"""Test models for holdout accuracy against naive baselines, data leakage and edge-case input."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from pointledger.models import (
    anomalies,
    forecasts,
    outliers,
    points,
    propensity,
    segments,
)
from pointledger.plans.users_sql import USER_LIFETIME_TOTALS
from pointledger.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)

CUTOFF = datetime(2024, 2, 26)
HELD_OUT_WEEK = datetime(2024, 3, 4)

_SEEN_USERS = """(
    SELECT DISTINCT user_id FROM (FROM staged_loyalty UNION ALL BY NAME FROM staged_purchases)
    WHERE event_time < '2024-02-26') LEFT JOIN staged_purchases USING (user_id) GROUP BY ALL"""
_PRE_PERIOD_FILTER = "FILTER (event_time >= '2024-02-12' AND event_time < '2024-02-26')"
_POST_PERIOD_FILTER = (
    "FILTER (event_time >= '2024-02-26' AND event_time < '2024-03-11')"
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def beats_constant_baseline(probabilities: pd.Series, labels: pd.Series) -> bool:
    return ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_purchase_model_beats_recent_purchases_baseline(spark, medium_dir):
    users = propensity.predict_purchasers(spark, medium_dir).toPandas()
    baseline_auc = compute_roc_auc(users.recent_purchases, users.purchased)
    assert compute_roc_auc(users.probability, users.purchased) > baseline_auc
    assert beats_constant_baseline(users.probability, users.purchased)


def test_churn_model_is_comparable_to_idle_days_baseline(spark, medium_dir):
    users = propensity.predict_churn(spark, medium_dir).toPandas()
    baseline_auc = compute_roc_auc(users.idle_days, users.churned)
    assert compute_roc_auc(users.probability, users.churned) > baseline_auc - 0.02
    assert beats_constant_baseline(users.probability, users.churned)


def test_revenue_model_beats_recent_revenue_baseline(spark, medium_dir):
    users = (
        propensity.predict_user_revenue(spark, medium_dir).drop("user_id").toPandas()
    )
    log_revenue = np.log1p(users.astype(float))
    msle = (log_revenue.sub(log_revenue.actual_revenue, axis=0) ** 2).mean()
    assert msle.predicted_revenue < msle.recent_revenue


def test_forecast_beats_last_week_baseline(spark, medium_dir):
    hourly = (
        forecasts.forecast_hourly_revenue(spark, medium_dir)
        .drop("hour_start")
        .toPandas()
    )
    mae = (
        hourly.astype(float)
        .sub(hourly.actual_revenue.astype(float), axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_revenue < mae.last_week_revenue


def test_points_imputation_beats_median_baseline(spark, medium_dir):
    imputed = points.impute_missing_points(spark, medium_dir).dropna().toPandas()
    history = [
        r[3]
        for r in read_table_rows(medium_dir, "staged_loyalty")
        if r[0] < HELD_OUT_WEEK
    ]
    baseline_mae = (imputed.total_lp_earned - pd.Series(history).median()).abs().mean()
    assert (
        imputed.total_lp_earned - imputed.estimated_points
    ).abs().mean() < 0.7 * baseline_mae


def test_purchase_model_scores_every_known_user(spark, any_dir):
    users_df = propensity.predict_purchasers(spark, any_dir)
    agg_exprs = f"count(*) {_PRE_PERIOD_FILTER} AS recent_purchases, count(*) {_POST_PERIOD_FILTER} > 0 AS purchased"
    assert_matches_sql(
        users_df.drop("probability"),
        any_dir,
        f"SELECT user_id, {agg_exprs} FROM {_SEEN_USERS}",
    )
    assert all(0 <= row[-1] <= 1 for row in collect_rows(users_df))


def test_churn_model_scores_every_recently_active_user(spark, any_dir):
    users_df = propensity.predict_churn(spark, any_dir)
    sql = f"""SELECT user_id, DATE '2024-02-26' - max(event_time::DATE) {_PRE_PERIOD_FILTER} AS idle_days,
        count(*) {_POST_PERIOD_FILTER} = 0 AS churned FROM staged_loyalty GROUP BY ALL HAVING idle_days > 0"""
    assert_matches_sql(users_df.drop("probability"), any_dir, sql)
    assert all(0 <= row[-1] <= 1 for row in collect_rows(users_df))


def test_revenue_model_scores_every_known_user(spark, any_dir):
    users_df = propensity.predict_user_revenue(spark, any_dir)
    sql = f"""SELECT user_id, coalesce(sum(revenue) {_PRE_PERIOD_FILTER}, 0) AS recent_revenue,
        coalesce(sum(revenue) {_POST_PERIOD_FILTER}, 0) AS actual_revenue FROM {_SEEN_USERS}"""
    assert_matches_sql(users_df.drop("predicted_revenue"), any_dir, sql)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(users_df))


def test_forecast_covers_every_hour_of_the_week(spark, any_dir):
    revenue = Counter()
    for event_time, _, price, _ in read_table_rows(any_dir, "staged_purchases"):
        revenue[event_time.replace(minute=0, second=0, microsecond=0)] += price
    hours = [HELD_OUT_WEEK + timedelta(hours=n) for n in range(168)]
    rows = collect_rows(forecasts.forecast_hourly_revenue(spark, any_dir))
    assert_same_rows(
        [r[:3] for r in rows],
        [(h, revenue[h], revenue[h - timedelta(7)]) for h in hours],
    )
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_every_null_and_held_out_row_gets_one_estimate(spark, any_dir):
    rows = collect_rows(points.impute_missing_points(spark, any_dir))
    expected = [
        r
        for r in read_table_rows(any_dir, "staged_loyalty")
        if r[3] is None or r[0] >= HELD_OUT_WEEK
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert all(0 <= row[-1] < math.inf for row in rows)
    assert len({row[:3] for row in rows}) == len({(*row[:3], row[-1]) for row in rows})


@pytest.mark.parametrize(
    "job, cutoff, key_length",
    [
        (propensity.predict_purchasers, CUTOFF, 1),
        (propensity.predict_churn, CUTOFF, 1),
        (propensity.predict_user_revenue, CUTOFF, 1),
        (forecasts.forecast_hourly_revenue, HELD_OUT_WEEK, 1),
    ],
)
def test_future_rows_do_not_affect_predictions(
    spark, small_dir, tmp_path, job, cutoff, key_length
):
    tables = {
        name: [row for row in read_table_rows(small_dir, name) if row[0] < cutoff]
        for name in ("staged_loyalty", "staged_purchases")
    }
    tables["staged_purchases"].append((cutoff, "gu00est", Decimal(5000), "late"))
    before, after = (
        {row[:key_length]: row[-1] for row in collect_rows(job(spark, folder))}
        for folder in (small_dir, write_tables(tmp_path, **tables))
    )
    assert before == after


def test_held_out_points_do_not_affect_estimates(spark, small_dir, tmp_path):
    loyalty = [
        row if row[0] < HELD_OUT_WEEK else (*row[:3], [None, 10**6][index % 2])
        for index, row in enumerate(read_table_rows(small_dir, "staged_loyalty"))
    ]
    purchases = read_table_rows(small_dir, "staged_purchases")
    modified_dir = write_tables(
        tmp_path, staged_loyalty=loyalty, staged_purchases=purchases
    )
    before, after = (
        {
            row[:3]: row[-1]
            for row in collect_rows(points.impute_missing_points(spark, folder))
        }
        for folder in (small_dir, modified_dir)
    )
    assert before == after


def test_training_dates_cover_weeks_with_complete_labels(spark):
    days_before = [-3, 14, 15, 21, 22, 700]
    event_times = [(CUTOFF - timedelta(days),) for days in days_before]
    events_df = spark.createDataFrame(event_times, "event_time timestamp_ntz")
    dates = propensity.training_dates(events_df, CUTOFF.date())
    assert [(CUTOFF.date() - day).days for day in dates] == [693, 21, 14]


def test_spending_bonus_is_split_across_rows_in_same_hour(spark, tmp_path):
    purchase_time = CUTOFF + timedelta(hours=1)
    holdout_time = HELD_OUT_WEEK
    loyalty = [
        (CUTOFF, "a", "US", 10),
        (purchase_time, "a", "US", 110),
        *[(holdout_time, "a", "US", None)] * 5,
    ]
    purchases = [(ts, "a", Decimal(10), "t") for ts in (purchase_time, holdout_time)]
    folder = write_tables(tmp_path, staged_loyalty=loyalty, staged_purchases=purchases)
    estimates = [
        row[-1] for row in collect_rows(points.impute_missing_points(spark, folder))
    ]
    assert estimates == pytest.approx([30] * 5, rel=0.01)


def test_models_are_stored_as_readable_weights(spark, small_dir, tmp_path):
    propensity.predict_churn(spark, small_dir, tmp_path)
    weights = dict(
        spark.read.parquet(str(tmp_path / "artifacts/churn_model")).collect()
    )
    assert {"intercept", "idle_days"} <= set(weights)


def test_segments_are_compact_and_ordered_by_revenue(spark, medium_dir):
    users = segments.segment_users(spark, medium_dir).toPandas()
    log_features = np.log1p(users[segments.TRAITS].astype(float))
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = z_scores.groupby(users.segment).mean()
    distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    quintiles = pd.qcut(z_scores.sum(axis=1).rank(method="first"), 5, labels=False)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        users.revenue.astype(float)
        .groupby(users.segment)
        .mean()
        .is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == users.segment).mean() > 0.95
    assert compute_inertia(users.segment) < compute_inertia(quintiles)


def test_segments_ignore_row_order(spark, any_dir, tmp_path):
    reversed_tables = {
        n: read_table_rows(any_dir, n)[::-1]
        for n in ("staged_loyalty", "staged_purchases")
    }
    users_df = segments.segment_users(spark, any_dir)
    assert_same_rows(
        segments.segment_users(spark, write_tables(tmp_path, **reversed_tables)),
        collect_rows(users_df),
    )
    sql = f"SELECT user_id, active_days, points, purchases, revenue FROM ({USER_LIFETIME_TOTALS})"
    assert_matches_sql(users_df.drop("segment"), any_dir, sql)


def test_identical_users_form_one_segment(spark, tmp_path):
    folder = write_tables(
        tmp_path, staged_loyalty=[(CUTOFF, user, "US", 5) for user in "abc"]
    )
    assert {row.segment for row in segments.segment_users(spark, folder).collect()} == {
        1
    }


def reference_sigma_clip(values: list[int]) -> tuple:
    sample, iterations = values, 0
    while True:
        mean = Fraction(sum(sample), len(sample))
        variance = sum((v - mean) ** 2 for v in sample) / len(sample)
        inliers = [v for v in sample if (v - mean) ** 2 <= 9 * variance]
        if inliers == sample:
            return (
                len(sample),
                len(values) - len(sample),
                iterations,
                min(sample),
                max(sample),
                float(mean),
            )
        sample, iterations = inliers, iterations + 1


def test_outlier_limits_match_reference(spark, any_dir):
    points_by_user = defaultdict(list)
    for _, user, _, points_earned in read_table_rows(any_dir, "staged_loyalty"):
        if points_earned is not None:
            points_by_user[user].append(points_earned)
    expected = [
        (user, *reference_sigma_clip(values)) for user, values in points_by_user.items()
    ]
    assert_same_rows(outliers.points_outlier_limits(spark, any_dir), expected)


@pytest.mark.parametrize("values_per_task", [0, 4, 1000])
def test_in_task_and_distributed_outlier_limits_match(spark, tmp_path, values_per_task):
    points_by_user = {
        "exactly three": [7] * 9 + [1000],
        "just beyond": [7] * 10 + [1000],
        "ladder": [1, 2] * 20 + [10**n for n in (2, 4, 6, 8)] + [-(10**8)],
        "extremes": [2**63 - 1] * 12 + [2**63 - 2, -(2**63)],
        "alone": [3],
    }
    rows = [
        (CUTOFF, user, "US", v) for user in points_by_user for v in points_by_user[user]
    ]
    loyalty_df = read_table(
        spark, write_tables(tmp_path, staged_loyalty=rows), "staged_loyalty"
    )
    expected = [
        (user, *reference_sigma_clip(values)) for user, values in points_by_user.items()
    ]
    assert_same_rows(
        outliers.compute_normal_ranges(loyalty_df, values_per_task), expected
    )


def test_injected_bots_rank_first(spark, tmp_path):
    # Synthetic data: 200 normal accounts and four abusive ones.
    rng = random.Random(3)

    def generate_events(
        user: str, hours: int, scale: float, noise: float = 0.4, devices: int = 1
    ):
        return [
            (
                CUTOFF + timedelta(day, hours=hour),
                user,
                "US",
                int(scale * rng.lognormvariate(0, noise)),
            )
            for day in range(15)
            for hour in rng.sample(range(24), hours) * devices
        ]

    rows = [
        r
        for n in range(200)
        for r in generate_events(f"user {n}", rng.randint(2, 4), rng.uniform(50, 150))
    ]
    rows += generate_events("sleepless", 24, 100) + generate_events("farmer", 3, 5000)
    rows += generate_events("script", 3, 100, noise=0) + generate_events(
        "shared", 3, 100, devices=9
    )
    folder = write_tables(tmp_path, staged_loyalty=rows)
    ranked = anomalies.flag_unusual_accounts(spark, folder).collect()
    assert {row.user_id: row.main_reason for row in ranked if row.flagged} == {
        "sleepless": "active_for_too_many_hours",
        "farmer": "earns_too_much_without_spending",
        "script": "earns_too_evenly",
        "shared": "shared_by_many_devices",
    }
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )


def test_every_account_gets_a_finite_score(spark, any_dir):
    ranked_df = anomalies.flag_unusual_accounts(spark, any_dir)
    assert_matches_sql(
        ranked_df.select("user_id"),
        any_dir,
        f"SELECT user_id FROM ({USER_LIFETIME_TOTALS})",
    )
    assert all(0 <= row.score < math.inf for row in ranked_df.collect())
