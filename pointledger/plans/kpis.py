"""Business KPIs from the staged tables: activity, retention and revenue distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.functions.money import as_money, safe_divide, total
from pointledger.functions.times import to_day, week_start_date
from pointledger.operators import activity
from pointledger.operators.ranking import with_running_totals
from pointledger.sources.tables import read_staged, read_table

ACTIVITY_SPANS = (1, 7, 28)


def country_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users, payers, points and revenue per day and country, without double counting.

    A user's daily activity is attributed to the country with the most loyalty rows that day.
    """
    main_country = F.min(F.struct(-F.col("loyalty_rows"), "country"))["country"]
    revenue = F.col("revenue")
    return (
        activity.union_events(*read_staged(spark, data_dir))
        .groupBy("user_id", to_day("event_time").alias("event_day"), "country")
        .agg(*activity.sum_measures())
        .groupBy("user_id", "event_day")
        .agg(
            F.coalesce(main_country, F.lit("unknown")).alias("country"),
            *activity.sum_measures(),
        )
        .groupBy("event_day", "country")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("purchases") > 0).alias("payers"),
            *activity.sum_measures(),
        )
        .drop("loyalty_rows")
        .withColumn("revenue_per_user", safe_divide(revenue, F.col("active_users")))
        .withColumn("revenue_per_payer", safe_divide(revenue, F.col("payers")))
    )


def top_daily_spenders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's top spenders, with their share of the day's revenue.

    Spark applies the limit in each task before the shuffle, which avoids a full sort per day.
    """
    purchases = read_table(spark, data_dir, "staged_purchases").withColumn(
        "event_day", to_day("event_time")
    )
    rank_window = Window.partitionBy("event_day").orderBy(F.desc("revenue"), "user_id")
    top_spenders = (
        purchases.groupBy("event_day", "user_id")
        .agg(
            as_money(F.sum("revenue")).alias("revenue"), F.count("*").alias("purchases")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    daily_revenue = purchases.groupBy("event_day").agg(
        F.sum("revenue").alias("day_revenue")
    )
    revenue_share = safe_divide(F.col("revenue"), F.col("day_revenue")).alias(
        "revenue_share"
    )
    return top_spenders.join(daily_revenue, "event_day").select(
        "event_day", "place", "user_id", "revenue", "purchases", revenue_share
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users for each day with loyalty activity.

    Each visit covers the days until that user's next visit, so a user is counted once per day.
    Visits can therefore be pre-aggregated by day and interval length before exploding into days.
    """
    day = F.col("event_day")
    max_span = max(ACTIVITY_SPANS)
    next_visit = F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
    visit_counts = (
        read_table(spark, data_dir, "staged_loyalty")
        .select("user_id", to_day("event_time").alias("event_day"))
        .distinct()
        .select(
            day, F.least(F.datediff(next_visit, day), F.lit(max_span)).alias("days")
        )
        .groupBy(day, "days")
        .count()
    )
    user_counts = (
        total(F.when(F.col("age") < n, F.col("count"))).alias(f"users_{n}d")
        for n in ACTIVITY_SPANS
    )
    return (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add(day, "age").alias("event_day"))
        .agg(*user_counts)
        .filter(F.col("users_1d") > 0)
        .withColumn(
            "stickiness", safe_divide(F.col("users_1d"), F.col(f"users_{max_span}d"))
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per user for weekly cohorts."""
    window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_size = F.first("active_users").over(window)
    return (
        activity.union_events(*read_staged(spark, data_dir))
        .groupBy("user_id", week_start_date("event_time").alias("week"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count("*").alias("active_users"),
            as_money(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_users"),
            "active_users",
            safe_divide(F.col("active_users"), cohort_size).alias("retention"),
            "revenue",
            safe_divide(F.sum("revenue").over(window), cohort_size).alias(
                "revenue_per_user_to_date"
            ),
        )
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact share of total revenue from the top 1% to 100% of payers.

    Payers are grouped by total spend, and each group emits the percentile cutoffs that fall in it.
    """
    spend = F.col("spend")
    payers_before = F.col("users_before")
    total_payers = F.col("users_overall")
    spend_groups = (
        read_table(spark, data_dir, "staged_purchases")
        .groupBy("user_id")
        .agg(F.sum("revenue").alias("spend"))
        .groupBy(spend)
        .agg(F.count("*").alias("users"), F.sum(spend).alias("revenue"))
    )
    first_percent = _integer_divide(payers_before * 100, total_payers) + 1
    last_percent = _integer_divide((payers_before + F.col("users")) * 100, total_payers)
    payer_count = _integer_divide(total_payers * F.col("top_percent") + 99, F.lit(100))
    revenue = as_money(F.col("revenue_before") + (payer_count - payers_before) * spend)
    return (
        with_running_totals(spend_groups, -spend * 100, ["users", "revenue"])
        .filter(first_percent <= last_percent)
        .withColumn("top_percent", F.explode(F.sequence(first_percent, last_percent)))
        .select(
            F.col("top_percent").cast("int"),
            payer_count.alias("payers"),
            revenue.alias("revenue"),
            as_money(spend).alias("lowest_spend"),
            safe_divide(revenue, F.col("revenue_overall")).alias("revenue_share"),
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
