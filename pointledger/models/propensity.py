"""Per-user purchase, churn and revenue predictions for the two weeks after a cutoff.

Models train on every earlier week whose label was known by the cutoff, so no data on or after the
cutoff leaks into a prediction. Each job returns the actual outcome alongside its prediction.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.functions.money import as_money, total
from pointledger.functions.times import to_day
from pointledger.models import linear
from pointledger.operators import activity
from pointledger.session import concurrently, materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.tables import read_staged

CUTOFF = date(2024, 2, 26)
HORIZON_DAYS = 14
# Far above the logarithm of any real amount; this cap only keeps extreme extrapolations finite.
_GREATEST_LOG = 80.0


def predict_purchasers(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a two-week purchase propensity model and score every user seen before the cutoff."""
    train_df, test_df = _load_train_test_snapshots(spark, data_dir, cutoff)
    features = _features()
    purchased = F.col("next_purchases") > 0
    weights = linear.fit(train_df, features, purchased, "binomial")
    model = Lake(spark, output_root).keep("purchase_model", weights)
    return test_df.select(
        "user_id",
        "recent_purchases",
        purchased.alias("purchased"),
        linear.probability(model, features).alias("probability"),
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a churn model (no loyalty rows for two weeks) and score recently active users."""
    is_active = F.col("idle_days") <= HORIZON_DAYS
    train_df, test_df = (
        df.filter(is_active)
        for df in _load_train_test_snapshots(spark, data_dir, cutoff)
    )
    features = _activity_features()
    churned = F.col("next_loyalty_rows") == 0
    weights = linear.fit(train_df, features, churned, "binomial")
    model = Lake(spark, output_root).keep("churn_model", weights)
    return test_df.select(
        "user_id",
        "idle_days",
        churned.alias("churned"),
        linear.probability(model, features).alias("probability"),
    )


def predict_user_revenue(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each user's revenue for the two weeks starting at the cutoff.

    Most users spend nothing, so this is a two-part model: the probability of spending, and
    ln(1 + amount) among spenders. Their product is the expected ln(1 + amount), so a prediction is
    a typical amount rather than a mean; predictions do not add up to a revenue forecast.
    """
    lake = Lake(spark, output_root)
    features = _features()
    train_df, test_df = _load_train_test_snapshots(spark, data_dir, cutoff)
    is_spender = F.col("next_revenue") > 0

    def fit_and_save(name: str, df: DataFrame, label: Column, family: str) -> DataFrame:
        return lake.keep(
            f"spending_{name}_model", linear.fit(df, features, label, family)
        )

    with concurrently(spark) as submit:
        classifier_future = submit(
            fit_and_save, "chance", train_df, is_spender, "binomial"
        )
        regressor = fit_and_save(
            "amount",
            train_df.filter(is_spender),
            _safe_log1p("next_revenue"),
            "gaussian",
        )
    expected_log = linear.probability(
        classifier_future.result(), features
    ) * linear.score(regressor, features)
    clipped_log = F.least(F.greatest(expected_log, F.lit(0.0)), F.lit(_GREATEST_LOG))
    return test_df.select(
        "user_id",
        "recent_revenue",
        F.col("next_revenue").alias("actual_revenue"),
        F.expm1(clipped_log).alias("predicted_revenue"),
    )


def build_user_snapshots(user_days: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Build a point-in-time snapshot for each date and each user seen before it.

    A snapshot holds the user's history, plus `next_` columns covering the following two weeks.
    """
    age = F.col("age")
    is_past = age > 0
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    earned = is_past & (F.col("loyalty_rows") > 0)
    purchased = is_past & (F.col("purchases") > 0)

    def sum_if(condition: Column, measure: str) -> Column:
        return total(F.when(condition, F.col(measure)))

    return (
        user_days.repartition("user_id")
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("age", F.datediff("as_of", "event_day"))
        .groupBy("user_id", "as_of")
        .agg(
            F.max(age).alias("tenure_days"),
            F.min(F.when(earned, age)).alias("idle_days"),
            F.min(F.when(purchased, age)).alias("days_since_purchase"),
            F.count_if(is_past).alias("active_days"),
            *(F.count_if(age.between(1, n)).alias(f"active_days_{n}") for n in (7, 14)),
            sum_if(is_past, "loyalty_rows").alias("loyalty_rows"),
            sum_if(is_past, "purchases").alias("purchases"),
            sum_if(is_past, "revenue").alias("revenue"),
            sum_if(age.between(1, HORIZON_DAYS), "purchases").alias("recent_purchases"),
            as_money(sum_if(age.between(1, HORIZON_DAYS), "revenue")).alias(
                "recent_revenue"
            ),
            sum_if(in_horizon, "loyalty_rows").alias("next_loyalty_rows"),
            sum_if(in_horizon, "purchases").alias("next_purchases"),
            as_money(sum_if(in_horizon, "revenue")).alias("next_revenue"),
        )
        .filter(F.col("tenure_days") > 0)
    )


def training_dates(events: DataFrame, cutoff: date) -> list[date]:
    """Return the end date of every week with activity whose label is known by the cutoff.

    Weeks are counted back from the cutoff. The date range bounds the number of rows collected.
    """
    weeks_back = F.floor((F.datediff(F.lit(cutoff), to_day("event_time")) - 1) / 7)
    week_offsets = (
        events.select(weeks_back).filter(weeks_back * 7 >= HORIZON_DAYS).distinct()
    )
    return sorted(
        cutoff - timedelta(weeks=offset) for (offset,) in week_offsets.collect()
    )


def _load_train_test_snapshots(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    staged = read_staged(spark, data_dir)
    as_of_dates = [*training_dates(activity.union_events(*staged), cutoff), cutoff]
    snapshots = materialize(
        build_user_snapshots(activity.aggregate_user_days(*staged), as_of_dates)
    )
    return snapshots.filter(F.col("as_of") < cutoff), snapshots.filter(
        F.col("as_of") == cutoff
    )


def _safe_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0.0)))


def _activity_features() -> dict[str, Column]:
    idle_days = F.coalesce("idle_days", "tenure_days")
    visit_rate = F.col("active_days") / (F.col("tenure_days") - idle_days + 3)
    return {
        "idle_days": _safe_log1p(idle_days),
        "habit": _safe_log1p(visit_rate),
        # Expected number of visits since the last one, at the user's historical visit rate.
        "missed_visits": _safe_log1p((idle_days - 1) * visit_rate),
        "tenure_days": _safe_log1p("tenure_days"),
        "active_days": _safe_log1p("active_days"),
        "active_days_7": _safe_log1p("active_days_7"),
        "active_days_14": _safe_log1p("active_days_14"),
        "rows_per_day": _safe_log1p(F.col("loyalty_rows") / F.col("active_days")),
    }


def _features() -> dict[str, Column]:
    purchases = F.col("purchases")
    return _activity_features() | {
        "has_bought": purchases > 0,
        "purchases_per_day": _safe_log1p(purchases / F.col("active_days")),
        "mean_price": _safe_log1p(
            F.col("revenue").cast("double") / F.greatest(purchases, F.lit(1))
        ),
        "purchases": _safe_log1p(purchases),
        "recent_purchases": _safe_log1p("recent_purchases"),
        "recent_revenue": _safe_log1p("recent_revenue"),
        "days_since_purchase": _safe_log1p("days_since_purchase"),
    }
