"""Audits of the staged tables: rows the summary drops or duplicates, and source data issues."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.datasets import PURCHASES
from pointledger.functions.money import as_money, total
from pointledger.functions.times import ONE_HOUR, to_day, floor_hour, hours_since_epoch
from pointledger.operators import activity
from pointledger.operators.components import connected_components
from pointledger.operators.frames import look_up
from pointledger.sources.tables import read_staged, read_table

# Sentinel value that the store sends when the transaction id is missing.
PLACEHOLDER_TRANSACTION = "00000000-0000-0000-0000-000000000000"


def unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases dropped from the summary because no loyalty row matches their hour start.

    The cause is `off_hour` if the user has a loyalty row later in that hour, `other_hours` if the
    user has one at any other time, and `unknown_user` otherwise.
    """
    loyalty, purchases = read_staged(spark, data_dir)
    has_loyalty = F.max("loyalty_rows").over(Window.partitionBy("user_id")) > 0
    cause = F.when(F.col("loyalty_rows") > 0, "off_hour").when(
        has_loyalty, "other_hours"
    )
    unmatched_hours = (
        activity.aggregate_user_hours(loyalty, purchases)
        .withColumn("cause", cause.otherwise("unknown_user"))
        .filter((F.col("purchases") > 0) & (F.col("pairing_rows") == 0))
        .select("user_id", "hour_start", "cause")
    )
    purchases_with_hour = purchases.withColumn("hour_start", floor_hour("event_time"))
    unmatched = look_up(
        purchases_with_hour, unmatched_hours, ["user_id", "hour_start"], "inner"
    )
    return unmatched.select(*PURCHASES.columns, "cause")


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the excess points and revenue that join fan-out adds to the summary per user-hour."""
    loyalty_count = F.col("pairing_rows")
    purchase_count = F.col("purchases")
    return (
        activity.aggregate_user_hours(*read_staged(spark, data_dir))
        .filter(loyalty_count * purchase_count > 1)
        .select(
            "hour_start",
            "user_id",
            loyalty_count.alias("loyalty_rows"),
            "purchases",
            (loyalty_count * purchase_count).alias("pair_count"),
            (F.col("pairing_points") * (purchase_count - 1)).alias("excess_points"),
            as_money(F.col("revenue") * (loyalty_count - 1)).alias("excess_revenue"),
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and published revenue per day, reporting dropped and duplicated amounts."""
    fanout = F.col("pairing_rows")
    revenue = F.when(F.col("purchases") > 0, F.col("revenue"))
    amounts = {
        "staged_revenue": revenue,
        "lost_revenue": F.when(fanout == 0, revenue),
        "repeated_revenue": F.when(fanout > 1, revenue * (fanout - 1)),
        "summary_revenue": revenue * fanout,
    }
    return (
        activity.aggregate_user_hours(*read_staged(spark, data_dir))
        .groupBy(to_day("hour_start").alias("event_day"))
        .agg(*(as_money(F.sum(amount)).alias(name) for name, amount in amounts.items()))
    )


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids with conflicting timestamps, users or amounts."""
    versions = (
        read_table(spark, data_dir, "staged_purchases")
        .groupBy(*PURCHASES.columns)
        .count()
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        .filter(F.col("versions") > 1)
    )


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find repeat purchases (same user and amount, new transaction id) within `within_seconds`.

    The window is partitioned by time bucket to avoid sorting a user's full history. A purchase near
    the end of its bucket is replicated into the next one, where it serves only as input to `lag`.
    """
    ts = F.col("event_time")
    max_gap = timedelta(seconds=within_seconds)
    bucket_hours = within_seconds // 3600 + 1
    first_bucket, last_bucket = (
        F.floor(hours_since_epoch(t) / bucket_hours) for t in (ts, ts + F.lit(max_gap))
    )
    window = Window.partitionBy("user_id", "revenue", "slice").orderBy(
        ts, "transaction_id"
    )
    return (
        read_table(spark, data_dir, "staged_purchases")
        .distinct()
        .select(
            "*",
            F.posexplode(F.sequence(first_bucket, last_bucket)).alias(
                "slices_ahead", "slice"
            ),
        )
        .select(
            "user_id",
            "revenue",
            "event_time",
            "transaction_id",
            F.lag(ts).over(window).alias("previous_time"),
            F.lag("transaction_id").over(window).alias("previous_transaction_id"),
            "slices_ahead",
        )
        .filter(
            (F.col("slices_ahead") == 0)
            & (F.col("previous_transaction_id") != F.col("transaction_id"))
            & (F.col("previous_time") + F.lit(max_gap) >= ts)
        )
        .drop("slices_ahead")
    )


def loyalty_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly gaps in each country's loyalty feed and total the purchases made during them.

    Gaps are exploded into one row per day so they can be equi-joined to hourly purchase totals.
    """
    loyalty, purchases = read_staged(spark, data_dir)
    hour = F.col("hour_start")
    start = F.col("gap_start")
    end = F.col("gap_end")
    gaps = (
        loyalty.select("country", floor_hour("event_time").alias("hour_start"))
        .distinct()
        .select(
            "country",
            (hour + F.lit(ONE_HOUR)).alias("gap_start"),
            F.lead(hour)
            .over(Window.partitionBy("country").orderBy(hour))
            .alias("gap_end"),
        )
        .filter(end > start)
        .withColumn(
            "gap_day",
            F.explode(F.sequence(*(F.unix_date(to_day(t)) for t in (start, end)))),
        )
    )
    hourly_sales = purchases.groupBy(floor_hour("event_time").alias("hour_start")).agg(
        F.count("*").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    in_gap = (
        (F.col("gap_day") == F.unix_date(to_day(hour))) & (hour >= start) & (hour < end)
    )
    return (
        gaps.join(hourly_sales, in_gap, "left")
        .groupBy("country", start, end)
        .agg(
            (hours_since_epoch(end) - hours_since_epoch(start))
            .cast("bigint")
            .alias("gap_hours"),
            total("purchases").alias("purchases"),
            as_money(F.sum("revenue")).alias("revenue"),
        )
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared transaction ids.

    Each user of a transaction id is linked to its minimum user id, so n users need n - 1 edges.
    """
    purchases = read_table(spark, data_dir, "staged_purchases")
    with_id = purchases.filter(F.col("transaction_id") != PLACEHOLDER_TRANSACTION)
    shared_ids = (
        with_id.groupBy("transaction_id")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .filter(F.col("first_user") != F.col("last_user"))
    )
    edges = look_up(with_id, shared_ids, ["transaction_id"], "inner").select(
        "user_id", "first_user"
    )
    user_revenue = purchases.groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    members = connected_components(edges).toDF("user_id", "group_id")
    groups = (
        members.join(user_revenue, "user_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            as_money(F.sum("revenue")).alias("group_revenue"),
        )
    )
    return look_up(members, groups, ["group_id"]).select("user_id", *groups.columns)
