"""Forecast next week's hourly revenue and the number of users in each activity state."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.functions.money import as_money, safe_divide, total
from pointledger.functions.times import hours_since_epoch, time_literal
from pointledger.operators import activity
from pointledger.operators.frames import create_local_df, union_by_name
from pointledger.sources.tables import read_staged, read_table

FORECAST_START = date(2024, 3, 4)
HOURS_PER_WEEK = 168
# Weekly exponential decay factors for the level and the seasonality of revenue.
LEVEL_MEMORY = 0.4
RHYTHM_MEMORY = 0.9

STATES = ("paying", "earning", "idle", "lapsed")
IDLE_DAYS = 7


def forecast_hourly_revenue(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast hourly revenue for the week from `start`, alongside actual and prior-week revenue.

    An exponentially weighted weekly total is allocated by historical day-of-week and hour-of-day
    revenue shares. The full history is used, with older weeks weighted less.
    """
    slots = _revenue_by_hour_of_week(
        read_table(spark, data_dir, "staged_purchases"), start
    )
    slot = F.col("slot")

    def sum_over(name: str, *partition_by: Column) -> Column:
        """Sum a column over a window of the 168 hourly slots, optionally partitioned."""
        return F.sum(name).over(Window.partitionBy(*partition_by)).cast("double")

    num_weeks = F.max("weeks").over(Window.partitionBy())
    total_weight = (1 - F.pow(F.lit(LEVEL_MEMORY), num_weeks)) / (1 - LEVEL_MEMORY)
    weekly_total = safe_divide(sum_over("level"), total_weight)
    day_share = safe_divide(sum_over("rhythm", F.floor(slot / 24)), sum_over("rhythm"))
    hour_share = safe_divide(sum_over("rhythm", slot % 24), sum_over("rhythm"))
    return slots.select(
        (time_literal(start) + F.make_dt_interval(hours=slot)).alias("hour_start"),
        "actual_revenue",
        "last_week_revenue",
        F.greatest(weekly_total * day_share * hour_share, F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    )


def activity_state_outlook(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Forecast how many current users will be paying, earning, idle or lapsed on each future day.

    A user is idle for seven days after their last activity, and lapsed from then on. Spark counts
    the daily state transitions; the resulting 4x4 Markov transition matrix is applied once per day.
    """
    user_days = activity.aggregate_user_days(*read_staged(spark, data_dir))
    transitions, user_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for origin, target, count in count_state_transitions(user_days).collect():
        if target is None:
            user_counts[STATES.index(origin)] = count
        else:
            transitions[STATES.index(origin), STATES.index(target)] = count
    # Treat states with no observed outgoing transitions as absorbing.
    transitions += np.diag(transitions.sum(axis=1) == 0)
    transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
    rows = []
    for day in range(1, days + 1):
        user_counts = user_counts @ transition_probs
        rows += [
            (day, state, float(count)) for state, count in zip(STATES, user_counts)
        ]
    return create_local_df(
        spark, rows, "days_ahead int, state string, expected_users double"
    )


def count_state_transitions(user_days: DataFrame) -> DataFrame:
    """Count daily state transitions across all users, as `origin, target, moves` rows.

    Rows with a null target count the users in each state on the last day. Transitions on inactive
    days are derived from the gap length, so those days are never expanded into rows.
    """
    day = F.col("event_day")
    state = F.col("state")
    gap_days = F.col("quiet_days")
    user_window = Window.partitionBy("user_id").orderBy(day)
    last_day = user_days.select(F.max(day)).scalar()
    gap_to_next_visit = F.datediff(F.lead(day).over(user_window), day) - 1
    gap_counts = (
        user_days.withColumn(
            "state", F.when(F.col("purchases") > 0, "paying").otherwise("earning")
        )
        .select(
            state,
            F.coalesce(gap_to_next_visit, F.datediff(last_day, day)).alias(
                "quiet_days"
            ),
            F.lead(state).over(user_window).alias("next_state"),
        )
        .groupBy(state, gap_days, "next_state")
        .count()
    )
    gap_end_state = (
        F.when(gap_days == 0, state)
        .when(gap_days <= IDLE_DAYS, "idle")
        .otherwise("lapsed")
    )
    transition_rules = [
        (state, "idle", gap_days > 0),
        ("idle", "idle", F.least(gap_days, F.lit(IDLE_DAYS)) - 1),
        ("idle", "lapsed", gap_days > IDLE_DAYS),
        ("lapsed", "lapsed", gap_days - IDLE_DAYS - 1),
        (gap_end_state, F.col("next_state"), F.lit(1)),
    ]
    transitions = (
        F.struct(
            F.lit(origin).alias("origin"),
            F.lit(target).alias("target"),
            (F.greatest(occurrences.cast("int"), F.lit(0)) * F.col("count")).alias(
                "moves"
            ),
        )
        for origin, target, occurrences in transition_rules
    )
    return (
        gap_counts.select(F.inline(F.array(*transitions)))
        .groupBy("origin", "target")
        .agg(F.sum("moves").alias("moves"))
    )


def _revenue_by_hour_of_week(purchases: DataFrame, start: date) -> DataFrame:
    """Aggregate actual, prior-week and decayed past revenue per hour of the week from `start`."""
    hours_ahead = F.col("hours_ahead")
    weeks_back = F.col("weeks_back")
    revenue = F.col("revenue")
    hourly_revenue = (
        purchases.filter(F.col("event_time") < time_literal(start + timedelta(weeks=1)))
        .withColumn(
            "hours_ahead",
            hours_since_epoch("event_time") - hours_since_epoch(time_literal(start)),
        )
        .groupBy(hours_ahead)
        .agg(F.sum(revenue).alias("revenue"))
    )
    hour_spine = purchases.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF(
        "hours_ahead"
    )

    def sum_with_decay(decay: float) -> Column:
        weight = F.when(weeks_back > 0, F.pow(F.lit(decay), weeks_back - 1))
        return total(revenue * weight.cast("decimal(10,9)"))

    return (
        union_by_name([hourly_revenue, hour_spine])
        .withColumn("weeks_back", -F.floor(hours_ahead / HOURS_PER_WEEK))
        .groupBy(F.pmod(hours_ahead, HOURS_PER_WEEK).cast("int").alias("slot"))
        .agg(
            as_money(F.sum(F.when(weeks_back == 0, revenue))).alias("actual_revenue"),
            as_money(F.sum(F.when(weeks_back == 1, revenue))).alias(
                "last_week_revenue"
            ),
            sum_with_decay(LEVEL_MEMORY).alias("level"),
            F.greatest(sum_with_decay(RHYTHM_MEMORY), F.lit(0)).alias("rhythm"),
            F.max(weeks_back).alias("weeks"),
        )
    )
