"""Regression of loyalty points on revenue, and imputation of points left null by cleaning."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import LOYALTY
from pointledger.functions.money import coalesce_zero, safe_divide
from pointledger.functions.times import (
    to_day,
    floor_hour,
    time_literal,
    week_start_date,
)
from pointledger.operators.frames import look_up, union_by_name
from pointledger.session import materialize
from pointledger.sources.tables import read_staged

HELD_OUT_FROM = date(2024, 3, 4)
# Weight of the prior, in rows, when shrinking a user's mean towards the mean of all users.
PRIOR_ROWS = 0.5

_USER_HOUR = ["user_id", "event_time"]
# Logarithms are summed as integer millionths so that estimates do not depend on row order.
_MILLION = 1_000_000


def fit_points_on_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of points on the user's hourly revenue, per country and week.

    Exact sums prevent outliers from causing catastrophic cancellation in the intercept. Their
    products would overflow a decimal, so they are computed in Python on one row per group.
    """

    @F.udf("slope double, intercept double, r_squared double", useArrow=True)
    def solve_least_squares(y_variance, *sums):
        n, sum_x, sum_y, sum_xx, sum_xy = (Fraction(value or 0) for value in sums)
        scaled_var_x = n * sum_xx - sum_x * sum_x
        scaled_cov = n * sum_xy - sum_x * sum_y
        if not scaled_var_x:
            return None, None, None
        slope = scaled_cov / scaled_var_x
        explained_variance = float(slope * scaled_cov / n / n)
        r_squared = min(explained_variance / y_variance, 1.0) if y_variance else None
        return float(slope), float((sum_y - slope * sum_x) / n), r_squared

    loyalty, purchases = read_staged(spark, data_dir)
    hourly_total = F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    hourly_revenue = (
        _floor_purchases_to_hour(purchases).groupBy(*_USER_HOUR).agg(hourly_total)
    )
    x, y = F.col("revenue"), F.col("total_lp_earned")
    sums = [F.count("*"), *map(F.sum, (x, y.cast("decimal(19,0)"), x * x, x * y))]
    y_variance = F.when(F.min(y) < F.max(y), F.var_pop(y))
    return (
        look_up(loyalty.filter(y.isNotNull()), hourly_revenue, _USER_HOUR)
        .groupBy("country", week_start_date("event_time").alias("week_start"))
        .agg(
            F.count("*").alias("observations"),
            solve_least_squares(y_variance, *sums).alias("line"),
        )
        .select("country", "week_start", "observations", "line.*")
    )


def impute_missing_points(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Estimate null points, plus all points on or after the cutoff as a holdout set.

    An estimate is the user's baseline points for an hour without purchases, adjusted for weekday,
    plus a bonus per dollar spent in that hour. Holdout points are never used for fitting.
    """
    loyalty, purchases = read_staged(spark, data_dir)
    needs_estimate = F.col("total_lp_earned").isNull() | (
        F.col("event_time") >= time_literal(cutoff)
    )
    hours = materialize(
        _join_hourly_points_and_spend(
            loyalty.withColumn("wanted", needs_estimate), purchases
        )
    )
    no_spend_hours = hours.filter((F.col("known") > 0) & (F.col("spend") == 0))

    weekday_mean = _weekday_mean_log_points(no_spend_hours)
    residual_sum = F.sum(F.col("log_sum") - F.col("known") * weekday_mean)
    offset = (residual_sum / (F.sum("known") + PRIOR_ROWS)).alias("offset")
    user_offsets = materialize(no_spend_hours.groupBy("user_id").agg(offset))
    baseline = F.exp((weekday_mean + coalesce_zero("offset")) / _MILLION)
    hours = hours.join(user_offsets, "user_id", "left").withColumn("usual", baseline)

    estimate = F.greatest(
        F.col("usual") + F.col("spend") * _fit_bonus_per_dollar(hours), F.lit(0.0)
    )
    estimates = hours.filter("wanted").select(
        *_USER_HOUR, estimate.alias("estimated_points")
    )
    imputed_df = loyalty.filter(needs_estimate).join(estimates, _USER_HOUR)
    return imputed_df.select(*LOYALTY.columns, "estimated_points")


def _join_hourly_points_and_spend(
    loyalty: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate observed positive points and `spend` per row, by user and loyalty timestamp."""
    points = F.col("total_lp_earned")
    observed_points = F.when(~F.col("wanted") & (points > 0), points)
    spend_per_row = safe_divide(F.sum("revenue"), F.count("wanted"))
    return (
        union_by_name([loyalty, _floor_purchases_to_hour(purchases)])
        .groupBy(*_USER_HOUR)
        .agg(
            F.bool_or("wanted").alias("wanted"),
            F.count(observed_points).alias("known"),
            F.sum(F.floor(F.log(observed_points) * _MILLION)).alias("log_sum"),
            coalesce_zero(spend_per_row).alias("spend"),
        )
        .dropna(subset="wanted")
        .withColumn("weekday", F.weekday(to_day("event_time")))
    )


def _floor_purchases_to_hour(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        "user_id", floor_hour("event_time").alias("event_time"), "revenue"
    )


def _weekday_mean_log_points(no_spend_hours: DataFrame) -> Column:
    """Return the mean log points for each row's weekday, in millionths."""
    rollup_df = no_spend_hours.rollup("weekday").agg(
        F.floor(F.sum("log_sum") / F.sum("known"))
    )
    weekday_means = dict(rollup_df.collect())
    overall_mean = weekday_means.get(None, 0)
    return F.lit([weekday_means.get(day, overall_mean) for day in range(7)])[
        F.col("weekday")
    ]


def _fit_bonus_per_dollar(hours: DataFrame) -> float:
    """Return the spend-weighted median bonus rate over hours with purchases.

    This minimises the absolute error. Rates are rounded to a few thousand log-scale bins to bound
    the memory needed to compute the median.
    """
    spend, bins_per_log_unit = F.col("spend"), 200
    rate = (
        F.exp(F.col("log_sum") / F.col("known") / _MILLION) - F.col("usual")
    ) / spend
    median_bin = F.percentile(
        F.round(F.asinh(rate) * bins_per_log_unit), 0.5, F.ceil(spend)
    )
    spend_hours = hours.filter((F.col("known") > 0) & (spend > 0))
    return spend_hours.agg(F.sinh(median_bin / bins_per_log_unit)).first()[0] or 0.0
