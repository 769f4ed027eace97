"""Test each report on small edge-case inputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pointledger.datasets import PURCHASES
from pointledger.models import forecasts, points
from pointledger.operators import summary
from pointledger.operators.validation import ValueCheck
from pointledger.plans import audits, incremental, kpis, quality, summaries, users
from pointledger.sources.tables import read_staged
from tests.helpers import assert_same_rows, write_tables

USER = "ab12cde"
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"


def day(day_of_month: int) -> date:
    """Return a date in January 2024. The month starts on a Monday."""
    return date(2024, 1, day_of_month)


def january_time(day_of_month: int, *time_parts: int) -> datetime:
    return datetime(2024, 1, day_of_month, *time_parts)


def loyalty_row(
    time: datetime, user: str = "a", amount: int | None = 1, country: str = "US"
) -> tuple:
    return time, user, country, amount


def purchase_row(
    time: datetime, user: str = "a", revenue: int | str = 1, transaction: str = "t"
) -> tuple:
    return time, user, Decimal(revenue), transaction


def landed(*rows: tuple) -> list[tuple]:
    """Build raw rows from a run ID and four strings, adding 1-based IDs and a landing time of January 10, 00:00."""
    return [
        (row_id, run_id, january_time(10), *fields)
        for row_id, (run_id, *fields) in enumerate(rows, 1)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job, expected: list[tuple], loyalty=(), purchases=(), **tables
    ) -> None:
        data_dir = write_tables(
            tmp_path, staged_loyalty=loyalty, staged_purchases=purchases, **tables
        )
        assert_same_rows(job(spark, data_dir), expected)

    return assert_job_output


def test_unmatched_purchases(check):
    _, off_hour, other_hours, unknown_user = purchases = [
        purchase_row(january_time(1, 9, 59, 59)),
        purchase_row(january_time(1, 10)),
        purchase_row(january_time(1, 11)),
        purchase_row(january_time(1, 9), "A"),
    ]
    expected = [
        (*off_hour, "off_hour"),
        (*other_hours, "other_hours"),
        (*unknown_user, "unknown_user"),
    ]
    check(
        audits.unmatched_purchases,
        expected,
        [loyalty_row(january_time(1, 9)), loyalty_row(january_time(1, 10, 30))],
        purchases,
    )


def test_join_fanout_audit(check):
    loyalty = [
        loyalty_row(january_time(1), amount=5),
        loyalty_row(january_time(1), amount=None, country="CA"),
        loyalty_row(january_time(2)),
    ]
    purchases = [
        purchase_row(january_time(1, 0, minute), revenue=2) for minute in (0, 1, 59)
    ] + [purchase_row(january_time(2))]
    check(
        audits.join_fanout_audit,
        [(january_time(1), "a", 2, 3, 6, 10, 6)],
        loyalty,
        purchases,
    )


def test_revenue_reconciliation(check):
    loyalty = [loyalty_row(january_time(1))] * 3 + [loyalty_row(january_time(2))]
    purchases = [
        purchase_row(january_time(1, 0, 30), revenue=2),
        purchase_row(january_time(1, 23, 59, 59), revenue=5),
    ]
    expected = [(day(1), 7, 5, 4, 6), (day(2), 0, 0, 0, 0)]
    check(audits.revenue_reconciliation, expected, loyalty, purchases)


def test_conflicting_transactions(check):
    purchases = (
        [purchase_row(january_time(1))] * 2
        + [purchase_row(january_time(3), "A", 4)]
        + [purchase_row(january_time(1), transaction="T")] * 2
    )
    check(
        audits.conflicting_transactions,
        [("t", 3, 2, 2, january_time(1), january_time(3), 1, 4)],
        [],
        purchases,
    )


def test_double_charges_include_sixty_second_gap_across_midnight(check):
    first = january_time(1, 23, 59, 30)
    second = january_time(2, 0, 0, 30)
    too_late = january_time(2, 0, 1, 30, 1)
    times = {"t1": first, "t2": second, "t3": second, "t4": too_late}
    purchases = [
        purchase_row(time, transaction=transaction_id)
        for transaction_id, time in times.items()
    ] * 2
    expected = [
        ("a", 1, second, "t2", first, "t1"),
        ("a", 1, second, "t3", second, "t2"),
    ]
    check(
        audits.double_charges,
        expected,
        [],
        [*purchases, purchase_row(second, revenue=2)],
    )


def test_loyalty_feed_gaps(check):
    loyalty = [
        loyalty_row(january_time(1, 22, 59)),
        loyalty_row(january_time(2, 1, 30)),
        loyalty_row(january_time(2, 2)),
        loyalty_row(january_time(2), country="CA"),
    ]
    purchases = [
        purchase_row(january_time(1, 23), "b", 3),
        purchase_row(january_time(2, 1), revenue=5),
        purchase_row(january_time(1, 22, 59, 59)),
    ]
    check(
        audits.loyalty_feed_gaps,
        [("US", january_time(1, 23), january_time(2, 1), 2, 1, 3)],
        loyalty,
        purchases,
    )


def test_linked_accounts(check):
    user_transactions = [
        ("c", "x"),
        ("b", "x"),
        ("b", "y"),
        ("Z", "y"),
        ("c", PLACEHOLDER_ID),
    ]
    purchases = [
        purchase_row(january_time(1), user, 1, transaction_id)
        for user, transaction_id in [*user_transactions, ("d", PLACEHOLDER_ID)]
    ]
    check(audits.linked_accounts, [(user, "Z", 3, 5) for user in "Zbc"], [], purchases)


def test_country_daily_kpis(check):
    loyalty = [
        loyalty_row(january_time(1), amount=2),
        loyalty_row(january_time(1, 5), country="CA"),
        loyalty_row(january_time(1), "b", None),
    ]
    expected = [
        (day(1), "CA", 1, 1, 3, 1, 4, 4.0, 4.0),
        (day(1), "US", 1, 0, 0, 0, 0, 0.0, None),
        (day(1), "unknown", 1, 1, 0, 1, 1, 1.0, 1.0),
    ]
    check(
        kpis.country_daily_kpis,
        expected,
        loyalty,
        [purchase_row(january_time(1, 9), "a", 4), purchase_row(january_time(1), "c")],
    )


def test_top_daily_spenders_break_ties_by_id(check):
    purchases = [purchase_row(january_time(1), user) for user in "abcdefghijkk"] + [
        purchase_row(january_time(2), revenue=0)
    ]
    expected = [(day(1), 1, "k", 2, 2, 2 / 12), (day(2), 1, "a", 0, 1, None)]
    expected += [
        (day(1), rank, user, 1, 1, 1 / 12) for rank, user in enumerate("abcdefghi", 2)
    ]
    check(kpis.top_daily_spenders, expected, [], purchases)


def test_rolling_active_users_expire_after_7_and_28_days(check):
    loyalty = [
        loyalty_row(january_time(day_of_month), f"user {day_of_month}")
        for day_of_month in (1, 7, 8, 28, 29)
    ]
    counts = {1: (1, 1), 7: (2, 2), 8: (2, 3), 28: (1, 4), 29: (2, 4)}
    expected = [(day(n), 1, wau, mau, 1 / mau) for n, (wau, mau) in counts.items()]
    check(kpis.rolling_active_users, expected, loyalty)


def test_cohort_retention(check):
    loyalty = [loyalty_row(january_time(7, 23, 59)), loyalty_row(january_time(8), "c")]
    expected = [
        (day(1), 0, 2, 2, 1.0, 2, 1.0),
        (day(1), 2, 2, 1, 0.5, 4, 3.0),
        (day(8), 0, 1, 1, 1.0, 0, 0.0),
    ]
    check(
        kpis.cohort_retention,
        expected,
        loyalty,
        [purchase_row(january_time(1), "b", 2), purchase_row(january_time(15), "a", 4)],
    )


def test_revenue_concentration(check):
    expected = [(percent, 1, 3, 3, 0.75) for percent in range(1, 51)]
    expected += [(percent, 2, 4, 1, 1.0) for percent in range(51, 101)]
    check(
        kpis.revenue_concentration,
        expected,
        [],
        [purchase_row(january_time(1), user) for user in "abbb"],
    )


def test_user_lifetime_totals(check):
    loyalty = [
        loyalty_row(january_time(1, 23), amount=7),
        loyalty_row(january_time(5), "b", None),
    ]
    expected = [
        (
            "a",
            january_time(1, 23),
            january_time(2, 1),
            2,
            7,
            2,
            2,
            january_time(2, 1),
            1,
        ),
        ("b", january_time(5), january_time(5), 1, 0, 0, 0, None, None),
    ]
    check(
        users.user_lifetime_totals,
        expected,
        loyalty,
        [purchase_row(january_time(2, 1))] * 2,
    )


def test_user_running_totals(check):
    loyalty = [
        loyalty_row(january_time(1), amount=3),
        loyalty_row(january_time(8), amount=4),
    ]
    expected = [
        ("a", day(1), 3, 1, 3, 1),
        ("a", day(7), 0, 2, 3, 3),
        ("a", day(8), 4, 0, 7, 2),
    ]
    check(
        users.user_running_totals,
        expected,
        loyalty,
        [purchase_row(january_time(1)), purchase_row(january_time(7), revenue=2)],
    )


def test_user_country_history(check):
    country_events = [
        (january_time(1), "US"),
        (january_time(2), "US"),
        (january_time(2, 5), "US"),
        (january_time(2, 5), "CA"),
        (january_time(4), "US"),
    ]
    expected = [
        ("a", 1, "US", january_time(1), january_time(2, 5)),
        ("a", 2, "CA", january_time(2, 5), january_time(4)),
        ("a", 3, "US", january_time(4), None),
    ]
    check(
        users.user_country_history,
        expected,
        [loyalty_row(t, country=c) for t, c in country_events],
    )


def test_purchase_country_asof(check):
    changed_at = january_time(1, 10, 30)
    before_change, at_change, after_change = purchases = [
        purchase_row(january_time(1, 10, 29, 59)),
        purchase_row(changed_at),
        purchase_row(january_time(31)),
    ]
    expected = [
        (*before_change, None, None),
        (*at_change, changed_at, "CA"),
        (*after_change, changed_at, "CA"),
    ]
    loyalty = [loyalty_row(changed_at), loyalty_row(changed_at, country="CA")]
    check(users.purchase_country_asof, expected, loyalty, purchases)


def test_earning_sessions_continue_after_exactly_one_hour(check):
    loyalty = [
        loyalty_row(january_time(1, 23, 30)),
        loyalty_row(january_time(2, 0, 30)),
        loyalty_row(january_time(2, 1, 30, 1), amount=None),
    ]
    purchases = [
        purchase_row(january_time(1, 23, 30), revenue=2),
        purchase_row(january_time(2, 1, 30), revenue=5),
    ]
    expected = [
        ("a", january_time(1, 23, 30), january_time(2, 1, 30), 2, 2, 1, 2),
        ("a", january_time(2, 1, 30, 1), january_time(2, 2, 30, 1), 1, 0, 0, 0),
    ]
    check(users.earning_sessions, expected, loyalty, purchases)


def test_points_around_purchases_use_24_hour_windows(check):
    purchase = purchase_row(january_time(2, 12, 30))
    times = [
        january_time(1, 11, 59),
        january_time(1, 12),
        january_time(2, 12),
        january_time(2, 13),
        january_time(3, 12, 59),
        january_time(3, 13),
    ]
    loyalty = [loyalty_row(time, amount=10**index) for index, time in enumerate(times)]
    check(users.points_around_purchases, [(*purchase, 10, 11_000)], loyalty, [purchase])


def test_rfm_scores_are_equal_for_tied_values(check):
    purchases = [
        purchase_row(january_time(1), "a", 9),
        purchase_row(january_time(3), "b"),
        purchase_row(january_time(3, 23), "c"),
        purchase_row(january_time(2), "c"),
    ]
    expected = [
        ("a", 2, 1, 9, 1, 1, 4),
        ("b", 0, 1, 1, 2, 1, 1),
        ("c", 0, 2, 2, 2, 4, 2),
    ]
    check(users.rfm_scores, expected, [], purchases)


def test_purchase_with_null_id_adds_revenue_but_is_not_counted(check):
    def summarize(spark, data_dir):
        return summary.summarize(*read_staged(spark, data_dir))

    purchases = [
        purchase_row(january_time(1), revenue=3),
        purchase_row(january_time(1), revenue=5, transaction=None),
    ]
    check(
        summarize,
        [(january_time(1), "a", "US", 2, 8, 1, 8, 8)],
        [loyalty_row(january_time(1))],
        purchases,
    )


def test_complete_hourly_summary(check):
    loyalty = [
        loyalty_row(january_time(1), amount=2),
        loyalty_row(january_time(1, 0, 30), amount=None, country="CA"),
    ]
    purchases = [
        purchase_row(january_time(1)),
        purchase_row(january_time(1)),
        purchase_row(january_time(1, 5), revenue=4),
    ]
    expected = [
        (january_time(1), "a", ["CA", "US"], 2, 2, 2, 2, 6),
        (january_time(1, 5), "a", [], 0, 0, 1, 4, 6),
    ]
    check(summaries.complete_hourly_summary, expected, loyalty, purchases)


def test_summary_rollup_counts_distinct_users_and_rounds_half_up(check):
    loyalty = [
        loyalty_row(january_time(1)),
        loyalty_row(january_time(2), amount=None, country="CA"),
    ]
    us_metrics = (1, 1, Decimal("0.01"), 1, Decimal("0.01"))
    ca_metrics = (1, 0, 2, 1, 2)
    total_metrics = (1, 1, Decimal("2.01"), 2, Decimal("1.01"))
    expected = [
        ("2024-01-01", False, "US", *us_metrics),
        ("2024-01-01", True, "all", *us_metrics),
    ]
    expected += [
        ("2024-01-02", False, "CA", *ca_metrics),
        ("2024-01-02", True, "all", *ca_metrics),
    ]
    for period in ("2024-01", "all"):
        expected += [
            (period, False, "US", *us_metrics),
            (period, False, "CA", *ca_metrics),
        ]
        expected += [(period, True, "all", *total_metrics)]
    purchases = [
        purchase_row(january_time(1), revenue="0.01"),
        purchase_row(january_time(2), revenue=2),
    ]
    check(summaries.summary_rollup, expected, loyalty, purchases)


def test_summary_restatements(check):
    loyalty = [
        loyalty_row(january_time(1, 9), USER),
        loyalty_row(january_time(1, 10), USER, None),
        loyalty_row(january_time(1), "b"),
    ]
    expected = [
        (january_time(1, 9), USER, "US", "updated", 1, 1, 0, 3, 0, 1, 0, 3),
        (january_time(1, 10), USER, "US", "updated", None, None, 0, 0, 0, 0, 0, 3),
        (
            january_time(1, 11),
            USER,
            "CA",
            "inserted",
            None,
            5,
            None,
            0,
            None,
            0,
            None,
            3,
        ),
    ]
    raw_tables = {
        "raw_loyalty": landed(
            *(
                ("r", str(t), USER, "CA", "5")
                for t in (january_time(1, 11), january_time(2))
            )
        ),
        "raw_purchases": landed(("r", "2024-01-01 09:15", USER, "3", "t")),
    }
    check(incremental.summary_restatements, expected, loyalty, **raw_tables)


def test_activity_state_outlook_marks_user_lapsed_on_eighth_idle_day(check):
    # One of the seven transitions from `idle` goes to `lapsed`. None are observed from `paying`.
    def forecast_first_two_days(spark, data_dir):
        forecast_df = forecasts.activity_state_outlook(spark, data_dir)
        return forecast_df.filter("days_ahead <= 2 AND expected_users > 0")

    expected = [(1, "paying", 1.0), (1, "idle", 1.0), (1, "lapsed", 1.0)]
    expected += [(2, "paying", 1.0), (2, "idle", 6 / 7), (2, "lapsed", 8 / 7)]
    check(
        forecast_first_two_days,
        expected,
        [loyalty_row(january_time(1)), loyalty_row(january_time(9), "b")],
        [purchase_row(january_time(9), "c")],
    )


def test_fit_points_on_revenue(check):
    loyalty = [
        loyalty_row(january_time(1, x), amount=y) for x, y in enumerate([1, 3, 2, None])
    ]
    loyalty += [
        loyalty_row(january_time(8), amount=5),
        loyalty_row(january_time(8), amount=6),
    ]
    purchases = [purchase_row(january_time(1, x, 30), revenue=x) for x in (1, 2, 3)]
    expected = [("US", day(1), 3, 0.5, 1.5, 0.25), ("US", day(8), 2, None, None, None)]
    check(points.fit_points_on_revenue, expected, loyalty, purchases)


RAW_TABLES = {
    "raw_loyalty": landed(
        ("r1", "2024-01-07", USER, "US", "1e19"),
        ("r1", "2024-01-06 23:59:59.9", USER, " us", "2"),
        ("r2", "2024-01-10 00:00:01", USER, "MX", "-1"),
        ("r2", "NA", f" {USER}", "US", None),
    ),
    "raw_purchases": landed(
        ("r1", "2024-01-09", USER, "PriceInUSD=5", "t"),
        ("r2", "01/09/2024", USER, "5.0", "t"),
    ),
}


def test_reject_history(check):
    expected = [
        ("loyalty", "r1", "invalid_country", 1, 1),
        ("loyalty", "r2", "invalid_country", 1, 2),
        ("loyalty", "r2", "missing_value", 1, 1),
    ]
    check(quality.reject_history, expected, **RAW_TABLES)


def test_run_row_balance(check):
    expected = [
        ("loyalty", "r1", 2, 1, 1, 0, 1, 0.5),
        ("loyalty", "r2", 2, 0, 2, 0, 0, 1.0),
        ("purchases", "r1", 1, 1, 0, 0, 0, 0.0),
        ("purchases", "r2", 1, 0, 0, 1, 0, 0.0),
    ]
    check(quality.run_row_balance, expected, **RAW_TABLES)


def test_set_aside_rows(check):
    row = ("loyalty", 1, "r1", "2024-01-07", USER, "US", "1e19", None, None)
    check(quality.set_aside_rows, [(*row, "unfit_total_lp_earned")], **RAW_TABLES)


def test_rule_failure_overlap(check):
    expected = [
        ("loyalty", "none", 1, 1),
        ("loyalty", "invalid_country", 1, 2),
        ("loyalty", "invalid_country,negative_points", 1, 3),
        ("loyalty", "missing_value,invalid_user_id", 1, 4),
        ("purchases", "none", 2, 1),
    ]
    check(quality.rule_failure_overlap, expected, **RAW_TABLES)


def test_replay_repaired_rejects(check):
    expected = [
        (2, "invalid_country", january_time(6, 23, 59, 59, 900_000), USER, "US", 2)
    ]
    check(quality.replay_repaired_rejects, expected, **RAW_TABLES)


def test_arrival_delay_counts_rows_as_late_only_after_72_hours(check):
    expected = [
        ("loyalty", "r1", 2, 0, 1, 259_200, 259_201, 259_201),
        ("loyalty", "r2", 1, 1, 0, -1, -1, -1),
        *(
            ("purchases", run_id, 1, 0, 0, 86_400, 86_400, 86_400)
            for run_id in ("r1", "r2")
        ),
    ]
    check(quality.arrival_delay, expected, **RAW_TABLES)


def test_raw_column_profile(check):
    expected = [
        ("loyalty", "event_time", 4, 0, 1, 3, 10, 21, "2024-01-06 23:59:59.9", 1),
        ("loyalty", "user_id", 4, 0, 0, 2, 7, 8, USER, 3),
        ("loyalty", "country", 4, 0, 0, 3, 2, 3, "US", 2),
        ("loyalty", "total_lp_earned", 4, 1, 1, 3, 1, 4, "-1", 1),
        *(
            ("purchases", name, 0, 0, 0, 0, None, None, None, None)
            for name in PURCHASES.columns
        ),
    ]
    check(quality.raw_column_profile, expected, raw_loyalty=RAW_TABLES["raw_loyalty"])


def test_custom_column_checks(check):
    def validate_price_prefix(spark, data_dir):
        checks = {
            "revenue": ValueCheck(
                "is_tagged", lambda text: text.startswith("PriceInUSD=")
            )
        }
        return quality.custom_column_checks(spark, data_dir, checks, PURCHASES)

    error = "Column 'revenue' has incorrect data type. Expected is_tagged."
    check(validate_price_prefix, [("r2", "revenue", error, 1, 1)], **RAW_TABLES)


def test_feed_outage_alerts_on_every_affected_run(check):
    def get_alerts(spark, data_dir):
        alerts_df = quality.run_quality_alerts(spark, data_dir).filter(
            "size(alerts) > 0"
        )
        return alerts_df.select("dataset", "run_id", "input_rows", "alerts")

    raw_tables = {
        "raw_loyalty": landed(
            *((f"r{n}", "2024-01-01", USER, "US", "1") for n in range(7))
        ),
        "raw_purchases": landed(
            *((f"r{n}", "2024-01-01", USER, "1", "t") for n in (1, 2))
        ),
    }
    check(
        get_alerts,
        [("purchases", f"r{n}", 0, ["too_few_rows"]) for n in range(3, 7)],
        **raw_tables,
    )
