"""Test the error bounds of approximate jobs and the guarantees of sampling jobs."""

import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from pointledger.plans import estimates, loading, quality, quality_sql
from tests import brute_force as slow
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

NOON = datetime(2024, 1, 31, 12)


def test_active_users_are_exact_below_sketch_capacity(spark, any_dir):
    groups = defaultdict(list)
    for time, user, country, _ in read_table_rows(any_dir, "staged_loyalty"):
        day = time.date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for grain, start in period_starts.items():
            groups[grain, start, country].append(user)
    expected = [(*key, len(users), len(set(users))) for key, users in groups.items()]
    assert_same_rows(estimates.approx_active_users(spark, any_dir), expected)


def test_saturated_sketch_is_within_tolerance_and_ignores_duplicates(spark, tmp_path):
    rows = [(NOON + timedelta(n % 2), f"user {n}", "US", 1) for n in range(90_000)]
    counts, counts_with_duplicates = (
        {
            r[:2]: r[-1]
            for r in collect_rows(estimates.approx_active_users(spark, data_dir))
        }
        for data_dir in (
            write_tables(tmp_path / "once", staged_loyalty=rows),
            write_tables(tmp_path / "twice", staged_loyalty=rows[::-1] + rows),
        )
    )
    assert counts == counts_with_duplicates
    for (grain, _), user_count in counts.items():
        assert user_count == pytest.approx(
            90_000 if grain == "week" else 45_000, rel=0.03
        )


def test_quantiles_are_within_rank_error_bound(spark, any_dir):
    prices_by_day = defaultdict(list)
    for time, _, price, _ in read_table_rows(any_dir, "staged_purchases"):
        prices_by_day[time.date()].append(price)
    rows = collect_rows(estimates.approx_revenue_quantiles(spark, any_dir))
    assert_same_rows(
        [r[:3] for r in rows],
        [(d, p, len(prices_by_day[d])) for d in prices_by_day for p in (50, 90, 99)],
    )
    for day, percentile, n, amount in rows:
        ranks = [
            rank
            for rank, price in enumerate(sorted(prices_by_day[day]), 1)
            if price == amount
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= n / 200 + 1


def test_finds_all_heavy_hitters(spark, any_dir):
    expected = []
    for dataset in ("loyalty", "purchases"):
        counts = Counter(
            r[4] for r in read_table_rows(any_dir, f"raw_{dataset}") if slow.value(r[4])
        )
        total = counts.total()
        expected += [
            (dataset, user, n, total) for user, n in counts.items() if n * 200 >= total
        ]
    assert_same_rows(estimates.approx_heavy_users(spark, any_dir), expected)


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_data(spark, tmp_path):
    users = ["heavy"] * 100 + [f"user {n}" for n in range(19_900)]
    rows = [(n, "run", NOON, None, user, None, None) for n, user in enumerate(users)]
    heavy_hitters_df = estimates.approx_heavy_users(
        spark, write_tables(tmp_path, raw_loyalty=rows)
    )
    assert collect_rows(heavy_hitters_df) == [("loyalty", "heavy", 100, 20_000)]


def test_seen_transactions_have_no_false_negatives(spark, any_dir):
    seen_ids = {row[3] for row in read_table_rows(any_dir, "staged_purchases")}
    rows = collect_rows(estimates.approx_seen_transactions(spark, any_dir))
    raw_transactions = [
        (r[0], r[6])
        for r in read_table_rows(any_dir, "raw_purchases")
        if slow.value(r[6])
    ]
    assert_same_rows([row[:2] for row in rows], raw_transactions)
    assert all(
        maybe_seen for _, transaction, maybe_seen in rows if transaction in seen_ids
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(n))) for n in range(40_000)]
    data_dir = write_tables(
        tmp_path,
        staged_purchases=[
            (NOON, "user", Decimal(1), transaction) for transaction in ids[:20_000]
        ],
        raw_purchases=[
            (n, "run", NOON, None, None, None, t) for n, t in enumerate(ids)
        ],
    )
    result_df = estimates.approx_seen_transactions(spark, data_dir, tmp_path / "out")
    assert 20_000 <= result_df.filter("maybe_seen").count() < 20_000 + 100
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "out").rglob("part-*")
    )
    assert stored_bytes < 20_000 * 36 / 10


def test_stratified_sample_takes_up_to_fifty_rows_per_reason(spark, any_dir):
    strata = defaultdict(set)
    for dataset, sql in (
        ("loyalty", quality_sql.LOYALTY_REJECTS),
        ("purchases", quality_sql.PURCHASE_REJECTS),
    ):
        for row_id, _, time, user, *_, reason in run_sql(any_dir, sql)[1]:
            strata[dataset, reason].add((dataset, row_id, reason, time, user))
    rows = collect_rows(quality.sample_rejects(spark, any_dir))
    assert Counter((r[0], r[2]) for r in set(rows)) == {
        k: min(len(v), 50) for k, v in strata.items()
    }
    assert all(
        r[:5] in strata[r[0], r[2]] and r[5] == len(strata[r[0], r[2]]) for r in rows
    )


def test_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    rows = [(n, "run", NOON, None, None, None, None) for n in range(10_000)]
    sampled_ids, reversed_input_ids = (
        {r[1] for r in collect_rows(quality.sample_rejects(spark, data_dir, size=1000))}
        for data_dir in (
            write_tables(tmp_path / "a", raw_loyalty=rows),
            write_tables(tmp_path / "b", raw_loyalty=rows[::-1]),
        )
    )
    assert sampled_ids == reversed_input_ids
    assert all(
        65 < n < 135 for n in Counter(row_id // 1000 for row_id in sampled_ids).values()
    )


def test_preview_returns_subset_of_table(spark, any_dir):
    table_counts = Counter(read_table_rows(any_dir, "staged_purchases"))
    preview_counts = Counter(
        collect_rows(loading.preview_staged_purchases(spark, any_dir))
    )
    assert preview_counts <= table_counts and preview_counts.total() == min(
        table_counts.total(), 10
    )
