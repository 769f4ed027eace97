"""User activity aggregates over both staged tables, with every row counted exactly once.

Most analyses start from these aggregates. They combine the tables with a union rather than a
join, and limit skew by reducing each user to one row per hour or day before any downstream window
or join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.functions.money import as_money, total
from pointledger.functions.times import to_day, floor_hour
from pointledger.operators.frames import union_by_name
from pointledger.operators.user_days import reduce_user_days

COUNT_MEASURES = ["loyalty_rows", "points", "purchases"]
MEASURES = [*COUNT_MEASURES, "revenue"]


def union_events(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union both tables into time, user, country and `MEASURES`, null where not applicable."""
    points = F.col("total_lp_earned").alias("points")
    loyalty_events = loyalty.select(
        "event_time", "user_id", "country", F.lit(1).alias("loyalty_rows"), points
    )
    purchase_events = purchases.select(
        "event_time", "user_id", F.lit(1).alias("purchases"), "revenue"
    )
    return union_by_name([loyalty_events, purchase_events])


def sum_measures() -> list[Column]:
    """Return a sum expression for each of `MEASURES`, defaulting to 0 when there are no values."""
    counts = [total(name).alias(name) for name in COUNT_MEASURES]
    return [*counts, as_money(F.sum("revenue")).alias("revenue")]


def aggregate_user_hours(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate `MEASURES` per user and clock hour.

    `pairing_rows` and `pairing_points` cover the loyalty rows exactly at `hour_start`, which are
    the only ones that the summary matches to purchases.
    """
    return aggregate_user_hours_by_day(loyalty, purchases).drop("event_day")


def aggregate_user_hours_by_day(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Like `aggregate_user_hours`, but keep `event_day` for cheap regrouping by user and day."""
    is_on_the_hour = F.col("event_time") == F.col("hour_start")
    pairing_cols = {
        "pairing_rows": F.when(is_on_the_hour, F.col("loyalty_rows")),
        "pairing_points": F.when(is_on_the_hour, F.col("points")),
    }
    events = union_events(loyalty, purchases).withColumn(
        "hour_start", floor_hour("event_time")
    )
    sums = [*sum_measures(), *(total(name).alias(name) for name in pairing_cols)]
    return reduce_user_days(
        events.withColumns(pairing_cols), "event_time", ["hour_start"], sums
    )


def aggregate_user_days(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate `MEASURES` per user and calendar day, with the day's first and last timestamps."""
    event_time = F.col("event_time")
    purchase_time = F.when(F.col("purchases") > 0, event_time)
    time_cols = {
        "first_seen": event_time,
        "last_seen": event_time,
        "first_purchase": purchase_time,
    }
    time_aggs = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.min, F.max, F.min), time_cols)
    ]
    events = union_events(loyalty, purchases).withColumns(time_cols)
    return reduce_user_days(events, "event_time", [], [*sum_measures(), *time_aggs])


def aggregate_user_totals(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per user with activity span, points, spending and days to first purchase."""
    return (
        aggregate_user_days(loyalty, purchases)
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("*").cast("int").alias("active_days"),
            *sum_measures(),
            F.min("first_purchase").alias("first_purchase"),
        )
        .drop("loyalty_rows")
        .withColumn(
            "days_to_purchase",
            F.datediff(to_day("first_purchase"), to_day("first_seen")),
        )
    )
