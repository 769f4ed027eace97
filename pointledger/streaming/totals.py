"""Running totals as streaming aggregates. None uses a watermark, as late rows must be kept."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import LOYALTY
from pointledger.functions.money import as_money, mean_price, coalesce_zero, total
from pointledger.functions.times import ONE_HOUR, floor_hour
from pointledger.operators import cleaning, staging, timelines
from pointledger.sinks.increments import KeyedTable
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.streaming.replay import replay
from pointledger.streaming.runner import (
    Stream,
    append,
    aggregate_batch_by_key,
    foreach_batch_writer,
    running_totals_with_arrivals,
    upsert,
)

_HOURLY_SALES = """hour_start timestamp_ntz, purchases bigint, payers bigint,
    revenue decimal(38,2), avg_revenue decimal(10,2)"""


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Aggregate the staged purchase stream into purchases, payers and revenue per hour."""
    lake = Lake(spark, output_root)
    return hourly_revenue(replay(lake, data_dir, "staged_purchases"), lake).catch_up()


def stream_points_with_cutoff(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Aggregate the raw loyalty stream into points per hour and country, with a 72-hour cutoff."""
    lake = Lake(spark, output_root)
    return points_with_cutoff(replay(lake, data_dir, "raw_loyalty"), lake).catch_up()


def stream_user_points(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Aggregate the staged loyalty stream into each user's point balance and current country."""
    lake = Lake(spark, output_root)
    return user_points(replay(lake, data_dir, "staged_loyalty"), lake).catch_up()


def hourly_revenue(purchases: DataFrame, lake: Lake) -> Stream:
    """Maintain hourly sales totals with an exact count of distinct payers.

    Each purchase is aggregated by hour for the totals, and by hour and user to detect new payers.
    Each micro-batch adds its new payers to the stored count.
    """
    sales_df = purchases.select(
        floor_hour("event_time").alias("hour_start"),
        F.explode(F.array("user_id", F.lit(None))).alias("payer"),
        "revenue",
    )
    aggregations = F.count("*").alias("purchases"), F.sum("revenue").alias("revenue")
    key_columns = ["hour_start", "payer"]
    running_totals_df = running_totals_with_arrivals(
        sales_df, key_columns, *aggregations
    )
    hourly_table = KeyedTable(
        lake.increments("live/hourly_revenue", _HOURLY_SALES), ["hour_start"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_total = F.col("payer").isNull()
        updates_df = (
            aggregate_batch_by_key(batch_df, key_columns)
            .groupBy("hour_start")
            .agg(
                F.max(F.when(is_total, F.col("purchases"))).alias("purchases"),
                as_money(F.max(F.when(is_total, F.col("revenue")))).alias("revenue"),
                F.count_if(~is_total & F.col("is_new")).alias("new_payers"),
            )
        )
        existing_df = hourly_table.current(before=batch_id).select(
            "hour_start", "payers"
        )
        derived_columns = {
            "payers": coalesce_zero("payers") + F.col("new_payers"),
            "avg_revenue": mean_price(F.col("revenue"), F.col("purchases")),
        }
        hourly_table.upsert(
            updates_df.join(existing_df, "hour_start", "left").withColumns(
                derived_columns
            ),
            batch_id,
        )

    return Stream(
        [
            foreach_batch_writer(
                running_totals_df, upsert_batch, lake, "live/hourly_revenue"
            )
        ],
        hourly_table.current,
    )


def points_with_cutoff(
    raw: DataFrame, lake: Lake, open_for: timedelta = timedelta(hours=72)
) -> Stream:
    """Maintain hourly points, counting late rows separately and routing them to the error zone.

    A row is late if its `landed_at` is more than `open_for` after the end of its event hour.
    A watermark would make lateness depend on read order. Rows that are rejected or too large to
    stage are quarantined in the error zone with their reason.
    """
    hour_start = F.col("hour_start")
    is_late = F.col("late")
    points = F.col("total_lp_earned")
    staged_df = (
        staging.stage(cleaning.clean_rows(raw, LOYALTY), LOYALTY)
        .withColumn("hour_start", floor_hour("event_time"))
        .withColumn(
            "late", F.col("landed_at") > hour_start + F.lit(ONE_HOUR + open_for)
        )
    )
    totals_df = staged_df.groupBy(hour_start, "country").agg(
        F.count_if(~is_late).alias("loyalty_rows"),
        total(F.when(~is_late, points)).alias("points"),
        F.count_if(is_late).alias("late_rows"),
        total(F.when(is_late, points)).alias("late_points"),
    )
    late_stream = append(
        staged_df.filter(is_late).drop("hour_start", "late"), lake, "error/late/loyalty"
    )
    quarantine_stream = append(
        staging.get_quarantine_rows(raw, LOYALTY), lake, "error/unstaged/loyalty"
    )
    hourly_stream = upsert(
        totals_df, ["hour_start", "country"], lake, "live/hourly_points"
    )
    return hourly_stream.along_with(late_stream).along_with(quarantine_stream)


def user_points(loyalty: DataFrame, lake: Lake) -> Stream:
    """Maintain user balances. Late rows add points but never overwrite a newer time or country."""
    latest = F.min(timelines.country_sort_key())
    balances_df = loyalty.groupBy("user_id").agg(
        F.count("*").alias("loyalty_rows"),
        total("total_lp_earned").alias("points"),
        latest["loyalty_time"].alias("last_time"),
        latest["country"].alias("country"),
    )
    return upsert(balances_df, ["user_id"], lake, "live/user_points")
