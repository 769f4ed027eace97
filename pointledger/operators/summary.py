"""The hourly summary: points, revenue and purchases per user, loyalty time and country.

Logically, every loyalty row is joined to every purchase its user made in that hour, and the
result is summed. So n purchases count an hour's points n times, and k loyalty rows count its
revenue k times. This fan-out is never materialized. Both tables are reduced in one aggregation
and the aggregates are multiplied, so a shared account with k rows and n purchases in an hour
costs k + n instead of k * n. The plan has two shuffles and no join, and its windows run over the
aggregates of one user and day. In a large table only skewed users go through both shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from pointledger.functions.money import (
    MONEY_TOTAL,
    PRICE,
    as_money,
    join_cents,
    mean_price,
    coalesce_zero,
    split_cents,
)
from pointledger.functions.times import to_day, floor_hour
from pointledger.operators.frames import union_by_name
from pointledger.operators.user_days import USER_DAY, reduce_user_days

KEY = ["app_date", "user_id", "country"]
PURCHASE_MEASURES = ["purchases", "revenue", "without_id"]
MEASURES = ["loyalty_rows", "points", *PURCHASE_MEASURES]
SCHEMA = (
    StructType()
    .add("app_date", TimestampNTZType())
    .add("user_id", StringType())
    .add("country", StringType())
    .add("user_total_lp_earned", LongType())
    .add("user_total_revenue", MONEY_TOTAL)
    .add("user_total_purchases", LongType())
    .add("user_avg_revenue_per_purchase", PRICE)
    .add("total_daily_revenue", MONEY_TOTAL)
)


def summarize(
    loyalty: DataFrame, purchases: DataFrame, points_once: bool = False
) -> DataFrame:
    """Build the summary from staged rows. With `points_once`, purchases do not multiply points.

    Only purchase times are truncated to the hour, so a loyalty row off the hour matches nothing,
    and a purchase without a loyalty row at the start of its hour is excluded. A purchase with a
    null `transaction_id` contributes to revenue but not to the purchase count.
    """
    return _summarize_aggregates(
        _aggregate_with_event_day(entries(loyalty, purchases), MEASURES), points_once
    )


def summarize_by_group(loyalty: DataFrame, purchases: DataFrame, by: str) -> DataFrame:
    """Build one summary per value of the `by` column. Rows never match across groups."""
    composite_key = F.struct(by, "user_id")
    summary_df = summarize(
        loyalty.withColumn("user_id", composite_key),
        purchases.withColumn("user_id", composite_key),
    )
    return summary_df.withColumns(
        {name: F.col("user_id")[name] for name in (by, "user_id")}
    )


def entries(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union both tables into `KEY` and `MEASURES` columns; purchases have a null country."""
    one = F.lit(1).cast("bigint")
    loyalty_entries = loyalty.select(
        F.col("event_time").alias("app_date"),
        "user_id",
        "country",
        one.alias("loyalty_rows"),
        F.col("total_lp_earned").alias("points"),
    )
    has_ids = "transaction_id" in purchases.columns
    purchase_entries = purchases.select(
        floor_hour("event_time").alias("app_date"),
        "user_id",
        one.alias("purchases"),
        "revenue",
        F.when(F.isnull("transaction_id") if has_ids else F.lit(False), one).alias(
            "without_id"
        ),
    )
    return union_by_name([loyalty_entries, purchase_entries])


def aggregate_entries(
    df: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Sum entries per `KEY`. The output rows are also entries, so they can be re-aggregated."""
    return df.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in measures))


def summarize_entries(df: DataFrame, points_once: bool = False) -> DataFrame:
    """Summarize a batch of entries or aggregates, which must be complete for each user-day in it."""
    return _summarize_aggregates(
        aggregate_entries(df).withColumn("event_day", to_day("app_date")), points_once
    )


def _aggregate_with_event_day(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Like `aggregate_entries`, but scales to stored tables of any size and adds `event_day`."""
    sums = [F.sum(name).alias(name) for name in measures]
    return reduce_user_days(df, "app_date", ["app_date", "country"], sums)


def _summarize_aggregates(aggregated_df: DataFrame, points_once: bool) -> DataFrame:
    hourly_df = _attach_purchase_measures(aggregated_df, PURCHASE_MEASURES)
    metrics = _summary_metrics()
    return hourly_df.select(
        *KEY,
        (F.col("points") if points_once else metrics["points"]).alias(
            "user_total_lp_earned"
        ),
        metrics["revenue"].alias("user_total_revenue"),
        metrics["purchases"].alias("user_total_purchases"),
        mean_price(F.col("revenue"), _purchase_count_with_id()).alias(
            "user_avg_revenue_per_purchase"
        ),
        metrics["daily_revenue"].alias("total_daily_revenue"),
    )


def compute_restatements(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the summary rows that new entries insert or update, with old and new metrics.

    Both versions are computed in the same aggregation, so neither summary is built or joined.
    """
    old_measures = {f"old_{name}": F.col(name) for name in MEASURES}
    combined_df = union_by_name([old_entries.withColumns(old_measures), new_entries])
    aggregated_df = _aggregate_with_event_day(combined_df, [*MEASURES, *old_measures])
    hourly_df = _attach_purchase_measures(
        aggregated_df,
        [prefix + name for prefix in ("", "old_") for name in PURCHASE_MEASURES],
    )
    existed = F.col("old_loyalty_rows").isNotNull()
    old_metrics = _summary_metrics("old_")
    new_metrics = _summary_metrics()
    columns = [F.when(existed, "updated").otherwise("inserted").alias("change_kind")]
    for name in new_metrics:
        columns += [
            F.when(existed, old_metrics[name]).alias(f"old_{name}"),
            new_metrics[name].alias(f"new_{name}"),
        ]
    before, after = (
        F.struct(*(f"{version}_{name}" for name in new_metrics))
        for version in ("old", "new")
    )
    return hourly_df.select(*KEY, *columns).filter(~before.eqNullSafe(after))


def build_exact_report(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build the summary from clean, unrounded rows, rounding each metric once (half to even).

    All-null points count as 0, and the calendar day is returned as a separate column.
    """
    parts = {}
    for name in ("points", "revenue"):
        parts[f"{name}_cents"], parts[f"{name}_rest"] = split_cents(F.col(name))
    split_df = entries(loyalty, purchases).withColumns(parts)
    aggregated_df = _aggregate_with_event_day(
        split_df, ["loyalty_rows", "purchases", "without_id", *parts]
    )
    hourly_df = _attach_purchase_measures(
        aggregated_df, ["purchases", "without_id", "revenue_cents", "revenue_rest"]
    )
    loyalty_count = F.col("loyalty_rows")
    purchase_count = F.col("purchases")
    purchase_revenue = [F.col("revenue_cents"), F.col("revenue_rest")]
    points = [
        F.col(f"points_{part}") * F.coalesce(purchase_count, F.lit(1))
        for part in ("cents", "rest")
    ]
    revenue = [part * loyalty_count for part in purchase_revenue]
    daily_revenue = {
        f"daily_{i}": F.sum(part).over(_user_day_window())
        for i, part in enumerate(revenue)
    }
    return hourly_df.withColumns(daily_revenue).select(
        *KEY,
        coalesce_zero(join_cents(*points)).alias("user_total_lp_earned"),
        coalesce_zero(join_cents(*revenue)).alias("user_total_revenue"),
        coalesce_zero(loyalty_count * _purchase_count_with_id()).alias(
            "user_total_purchases"
        ),
        coalesce_zero(join_cents(*purchase_revenue, _purchase_count_with_id())).alias(
            "user_avg_revenue_per_purchase"
        ),
        F.col("event_day").alias("date_daily"),
        coalesce_zero(join_cents(*map(F.col, daily_revenue))).alias(
            "total_daily_revenue"
        ),
    )


def _user_day_window() -> WindowSpec:
    return Window.partitionBy(*USER_DAY)


def _attach_purchase_measures(
    aggregated_df: DataFrame, purchase_measures: Sequence[str]
) -> DataFrame:
    """Return the loyalty aggregates with the purchase measures for the same user and time."""
    same_time_window = (
        _user_day_window()
        .orderBy("app_date")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    enriched_df = aggregated_df.withColumns(
        {name: F.max(name).over(same_time_window) for name in purchase_measures}
    )
    return enriched_df.filter(F.col("loyalty_rows").isNotNull())


def _purchase_count_with_id(prefix: str = "") -> Column:
    return F.col(f"{prefix}purchases") - coalesce_zero(f"{prefix}without_id")


def _summary_metrics(prefix: str = "") -> dict[str, Column]:
    """Derive metrics from the aggregates, equivalent to summing over the loyalty-purchase join."""
    loyalty_count, points, purchase_count, revenue, _ = (
        F.col(prefix + name) for name in MEASURES
    )
    return {
        "points": points * F.coalesce(purchase_count, F.lit(1)),
        "revenue": as_money(revenue * loyalty_count),
        "purchases": coalesce_zero(_purchase_count_with_id(prefix) * loyalty_count),
        "daily_revenue": as_money(
            F.sum(revenue * loyalty_count).over(_user_day_window())
        ),
    }
