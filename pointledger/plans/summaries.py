"""Jobs that build, roll up and export hourly summaries of the staged tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS
from pointledger.functions.money import as_money, mean_price, coalesce_zero, total
from pointledger.functions.times import to_day, floor_hour
from pointledger.operators import activity, summary
from pointledger.sinks.export import export_csv, read_export
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.warehouse import SUMMARY_TABLE
from pointledger.sources.tables import read_staged


def hourly_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points, revenue and purchases per user, hour and country, with daily revenue."""
    return _summarize_staged(*read_staged(spark, data_dir))


def summary_points_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary without multiplying an hour's points by its number of purchases."""
    return _summarize_staged(*read_staged(spark, data_dir), points_once=True)


def complete_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly summary that reconciles with both staged tables, counting each row once."""
    user_day_window = Window.partitionBy("user_id", "event_day")
    ordered_window = user_day_window.orderBy("hour_start")
    hour_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    # Merge each hour's per-country rows using the window partitioning the daily total already needs.
    return (
        activity.union_events(*read_staged(spark, data_dir))
        .groupBy(floor_hour("event_time").alias("hour_start"), "user_id", "country")
        .agg(*(F.sum(name).alias(name) for name in activity.MEASURES))
        .withColumn("event_day", to_day("hour_start"))
        .select(
            "hour_start",
            "user_id",
            F.sort_array(F.collect_list("country").over(hour_window)).alias(
                "countries"
            ),
            *(
                coalesce_zero(F.sum(name).over(hour_window)).alias(name)
                for name in activity.COUNT_MEASURES
            ),
            as_money(F.max("revenue").over(hour_window)).alias("revenue"),
            as_money(F.sum("revenue").over(user_day_window)).alias("daily_revenue"),
            (
                F.row_number().over(ordered_window) == F.rank().over(ordered_window)
            ).alias("is_first"),
        )
        .filter("is_first")
        .drop("is_first")
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary to daily, monthly and all-time totals, per country and across countries.

    Only a user's first row in each group is counted, so the distinct user count reduces to a sum.
    """
    day = F.col("day")
    month = F.col("month")
    country = F.col("country")

    def is_first_in_period(period: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("user_id", *partition_cols).orderBy(day)
        return ~F.lag(period).over(window).eqNullSafe(period)

    periods = {"day": day, "month": month, "all": F.lit("all")}
    geo_levels = {"country": [country], "all": []}
    first_row_flags = {
        f"first_{p}_{g}": is_first_in_period(periods[p], *geo_levels[g])
        for p in periods
        for g in geo_levels
    }
    measures = ["points", "revenue", "purchases"]
    daily_totals = (
        hourly_daily_summary(spark, data_dir)
        .groupBy("user_id", to_day("app_date").alias("day"), country)
        .agg(
            F.sum("user_total_lp_earned").alias("points"),
            F.sum("user_total_revenue").alias("revenue"),
            F.sum("user_total_purchases").alias("purchases"),
        )
        .withColumn("month", F.trunc(day, "month"))
        .withColumns(first_row_flags)
        .groupBy(day, month, country)
        .agg(
            *(F.count_if(n).alias(n) for n in first_row_flags),
            *(F.sum(n).alias(n) for n in measures),
        )
    )
    period_labels = periods | {
        "day": day.cast("string"),
        "month": month.cast("string").substr(1, 7),
    }
    grouping_sets = (
        F.struct(
            period_labels[period].alias("period"),
            F.lit(geo_level == "all").alias("all_countries"),
            (F.lit("all") if geo_level == "all" else country).alias("country"),
            F.col(f"first_{period}_{geo_level}").alias("users"),
        )
        for period in periods
        for geo_level in geo_levels
    )
    return (
        daily_totals.select(F.inline(F.array(*grouping_sets)), *measures)
        .groupBy("period", "all_countries", "country")
        .agg(*(total(name).alias(name) for name in ["users", *measures]))
        .withColumn("avg_revenue", mean_price(F.col("revenue"), F.col("purchases")))
    )


def export_summary_csv(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Export the summary as globally sorted CSV and read it back with record numbers."""
    summary_df = hourly_daily_summary(spark, data_dir)
    path = Lake(spark, output_root).path("export", SUMMARY_TABLE)
    export_csv(summary_df, path, summary.KEY, headings={})
    return read_export(spark, path, summary_df.schema)


def publish_summary(lake: Lake) -> DataFrame:
    """Rebuild the production summary from the stored staging tables and return it."""
    staged = (lake.staged(dataset) for dataset in DATASETS)
    return lake.production.replace(SUMMARY_TABLE, _summarize_staged(*staged))


def _summarize_staged(
    loyalty: DataFrame, purchases: DataFrame, points_once: bool = False
) -> DataFrame:
    """Summarize staged rows, pruning `transaction_id`, the widest column.

    Staging guarantees that every purchase has an ID, so the column does not need to be read.
    """
    return summary.summarize(loyalty, purchases.drop("transaction_id"), points_once)
