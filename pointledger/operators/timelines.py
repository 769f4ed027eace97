"""Per-user time series operators: sessionization, as-of joins and validity periods.

None of them sorts a user's full history. Rows are first processed within their hour or day, and
only one row per hour or day enters the per-user window.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointledger.functions.money import as_money, total
from pointledger.functions.times import (
    ONE_HOUR,
    to_day,
    floor_hour,
    hours_since_epoch,
    time_literal,
)
from pointledger.operators.frames import union_by_name
from pointledger.session import materialize

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "loyalty_rows", "points"]


def build_hourly_intervals(loyalty: DataFrame) -> DataFrame:
    """Build one session interval per user and clock hour, as no session can split within an hour."""
    return (
        loyalty.groupBy("user_id", hours_since_epoch("event_time"))
        .agg(
            F.min("event_time").alias("session_start"),
            (F.max("event_time") + F.lit(ONE_HOUR)).alias("session_end"),
            F.count("*").alias("loyalty_rows"),
            total("total_lp_earned").alias("points"),
        )
        .select(*SESSION_COLUMNS)
    )


def merge_intervals(intervals: DataFrame, *within: str) -> DataFrame:
    """Merge each user's overlapping or adjacent intervals. Can also extend existing sessions."""
    window = Window.partitionBy("user_id", *within).orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("breaks", F.col("session_start") > max_previous_end)
        .withColumn("session_no", F.count_if("breaks").over(window))
        .groupBy("user_id", *within, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("loyalty_rows").alias("loyalty_rows"),
            F.sum("points").alias("points"),
        )
        .select(*SESSION_COLUMNS)
    )


def with_session_purchases(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add each session's purchase count and revenue via an equi-join on the clock hours it covers."""
    time = F.col("event_time")
    start = F.col("session_start")
    end = F.col("session_end")
    inclusive_end = end - F.expr("INTERVAL 1 MICROSECOND")
    covered_hours = F.sequence(
        hours_since_epoch(start), hours_since_epoch(inclusive_end)
    )
    session_hours = sessions.withColumn("hour", F.explode(covered_hours))
    purchase_totals = purchases.groupBy(F.col("user_id").alias("payer"), time).agg(
        F.count("*").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    same_user_hour = (F.col("user_id") == F.col("payer")) & (
        F.col("hour") == hours_since_epoch(time)
    )
    return (
        session_hours.join(
            purchase_totals, same_user_hour & (time >= start) & (time < end), "left"
        )
        .groupBy(*SESSION_COLUMNS)
        .agg(
            total("purchases").alias("purchases"),
            as_money(F.sum("revenue")).alias("revenue"),
        )
    )


def country_sort_key() -> Column:
    """Return a struct that sorts loyalty rows by time descending, then country ascending."""
    age = time_literal(date(1970, 1, 1)) - F.col("event_time")
    return F.struct(
        age.alias("age"), "country", F.col("event_time").alias("loyalty_time")
    )


def with_country_as_of(df: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Add `loyalty_time` and `country` from the user's latest loyalty row at or before each row.

    Ties on time are broken by taking the country that sorts first.
    """
    time, hour = F.col("event_time"), F.col("hour")
    country_events = loyalty.select("user_id", time, country_sort_key().alias("mark"))
    country_events = country_events.withColumn("hour", floor_hour(time))
    lookup_keys = df.select("user_id", time).distinct()
    lookup_keys = lookup_keys.withColumns(
        {"hour": floor_hour(time), "asked": F.lit(True)}
    )

    # Resolve the country at the start of each lookup hour, then forward-fill within that hour.
    first_full_hour = F.when(time == hour, hour).otherwise(hour + F.lit(ONE_HOUR))
    hour_start_state = (
        union_by_name([country_events.withColumn("hour", first_full_hour), lookup_keys])
        .groupBy("user_id", "hour")
        .agg(F.min("mark").alias("mark"), F.max("asked").alias("asked"))
        .withColumn(
            "mark", F.min("mark").over(Window.partitionBy("user_id").orderBy(hour))
        )
        .filter("asked")
        .select("user_id", hour.alias("event_time"), hour, "mark")
    )
    lookup_results = (
        union_by_name(
            [
                hour_start_state,
                country_events.filter(time != hour).distinct(),
                lookup_keys,
            ]
        )
        .withColumn(
            "mark",
            F.min("mark").over(Window.partitionBy("user_id", hour).orderBy(time)),
        )
        .filter("asked")
        .select("user_id", time, "mark.loyalty_time", "mark.country")
    )
    joined_df = df.join(lookup_results, ["user_id", "event_time"], "left")
    return joined_df.select(*df.columns, "loyalty_time", "country")


def build_country_periods(loyalty: DataFrame) -> DataFrame:
    """Build each user's numbered country periods (SCD Type 2); the last has a null `valid_to`.

    Periods are first built within each day. A day's first period is then flagged `carried` and
    merged into the preceding one if the user's previous day ended in the same country.
    """
    daily_periods = materialize(_build_daily_country_periods(loyalty))
    user_window = Window.partitionBy("user_id").orderBy("day")
    carried = F.col("carried")
    daily_period_no = F.col("stay_no")
    is_continuation = (
        F.lag("last_country").over(user_window).eqNullSafe(F.col("country"))
    )
    periods_to_date = F.sum(F.col("stays") - carried).over(user_window)
    first_change = F.when(carried == 1, F.col("until")).otherwise(F.col("valid_from"))
    days_with_changes = (
        daily_periods.filter(daily_period_no == 1)
        .withColumn("carried", is_continuation.cast("int"))
        .filter(F.col("stays") > carried)
        .select(
            "user_id",
            "day",
            carried,
            (periods_to_date - F.col("stays")).alias("offset"),
            F.lead(first_change).over(user_window).alias("next_change"),
        )
    )
    return (
        daily_periods.join(days_with_changes, ["user_id", "day"])
        .filter(daily_period_no > carried)
        .select(
            "user_id",
            (F.col("offset") + daily_period_no).cast("int").alias("period_no"),
            "country",
            "valid_from",
            F.coalesce("until", "next_change").alias("valid_to"),
        )
    )


def _build_daily_country_periods(loyalty: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("user_id", "day").orderBy("valid_from", "country")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def drop_consecutive_duplicates(df: DataFrame, column: str) -> DataFrame:
        is_duplicate = F.lag(column).over(day_window).eqNullSafe(F.col(column))
        return (
            df.withColumn("repeats", is_duplicate).filter("NOT repeats").drop("repeats")
        )

    return (
        loyalty.select("user_id", F.col("event_time").alias("valid_from"), "country")
        .distinct()
        .withColumn("day", to_day("valid_from"))
        .transform(drop_consecutive_duplicates, "valid_from")
        .transform(drop_consecutive_duplicates, "country")
        .select(
            "*",
            F.row_number().over(day_window).alias("stay_no"),
            F.lead("valid_from").over(day_window).alias("until"),
            F.count("*").over(full_day_window).alias("stays"),
            F.last("country").over(full_day_window).alias("last_country"),
        )
    )
