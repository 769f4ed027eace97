"""Per-user analyses of the staged tables: profiles, histories, sessions and scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.datasets import PURCHASES
from pointledger.functions.money import as_money, coalesce_zero
from pointledger.functions.times import to_day, floor_hour, hours_since_epoch
from pointledger.operators import activity, timelines
from pointledger.operators.ranking import with_quantile_scores
from pointledger.session import materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.tables import read_staged, read_table


def user_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user: activity, points, spending and time to first purchase."""
    return activity.aggregate_user_totals(*read_staged(spark, data_dir))


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative points and rolling 7-day revenue for each user's active days."""
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    daily_totals = activity.aggregate_user_days(*read_staged(spark, data_dir))
    return daily_totals.withColumn("day_no", F.unix_date("event_day")).select(
        "user_id",
        "event_day",
        "points",
        "revenue",
        F.sum("points").over(user_window).alias("points_to_date"),
        F.sum("revenue").over(user_window.rangeBetween(-6, 0)).alias("revenue_7d"),
    )


def user_country_history(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Overwrite the user country history (SCD Type 2), with one row per validity period."""
    periods = timelines.build_country_periods(
        read_table(spark, data_dir, "staged_loyalty")
    )
    return Lake(spark, output_root).production.replace("user_country_history", periods)


def purchase_country_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every purchase to the user's latest loyalty country, for revenue attribution."""
    loyalty, purchases = read_staged(spark, data_dir)
    return timelines.with_country_as_of(purchases, loyalty)


def earning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's loyalty events with a maximum gap of one hour, and join purchases."""
    loyalty, purchases = read_staged(spark, data_dir)
    sessions = timelines.merge_intervals(timelines.build_hourly_intervals(loyalty))
    return timelines.with_session_purchases(sessions, purchases)


def points_around_purchases(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Sum the points earned in the `hours` before and after each purchase, excluding its hour."""
    loyalty, purchases = read_staged(spark, data_dir)
    user_window = Window.partitionBy("user_id").orderBy("hour_no")
    points_cols = {
        "points_before": coalesce_zero(
            F.sum("points").over(user_window.rangeBetween(-hours, -1))
        ),
        "points_after": coalesce_zero(
            F.sum("points").over(user_window.rangeBetween(1, hours))
        ),
    }
    purchase_hours = (
        activity.aggregate_user_hours(loyalty, purchases)
        .withColumn("hour_no", hours_since_epoch("hour_start"))
        .withColumns(points_cols)
        .filter(F.col("purchases") > 0)
        .select("user_id", "hour_start", *points_cols)
    )
    purchases_with_hour = purchases.withColumn("hour_start", floor_hour("event_time"))
    return purchases_with_hour.join(purchase_hours, ["user_id", "hour_start"]).select(
        *PURCHASES.columns, *points_cols
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payer from 1 to 5 on recency, frequency and monetary value; ties share a score."""
    payers = materialize(
        read_table(spark, data_dir, "staged_purchases")
        .groupBy("user_id")
        .agg(
            to_day(F.max("event_time")).alias("last_day"),
            F.count("*").alias("purchases"),
            as_money(F.sum("revenue")).alias("revenue"),
        )
    )
    rfm_metrics = {
        "recency_score": F.unix_date("last_day"),
        "frequency_score": F.col("purchases"),
        "money_score": F.col("revenue") * 100,
    }
    reference_date = payers.select(F.max("last_day")).scalar()
    recency = F.datediff(reference_date, "last_day").alias("recency_days")
    return with_quantile_scores(payers, rfm_metrics, 5).select(
        "user_id", recency, "purchases", "revenue", *rfm_metrics
    )
