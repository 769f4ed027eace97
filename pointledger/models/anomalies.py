"""Rank accounts by how far their earning and spending behaviour deviates from peer baselines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.functions.money import safe_divide
from pointledger.operators import activity
from pointledger.operators.frames import with_columns_evaluated_once
from pointledger.operators.ranking import with_running_totals
from pointledger.session import materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.tables import read_staged

# For each metric, accounts are banded by observation count: 1, 2-3, 4-7, 8-15, 16-31 and 32+.
PEER_BANDS = 6
# Each band's baseline is shrunk towards the global baseline, weighted as this many accounts.
PRIOR_PEERS = 30
# Lower bound on the log-scale spread, for metrics with almost no variance among peers.
LEAST_SPREAD = 0.15
# Sampling noise of one observation. The standard error of a mean of n is this divided by sqrt(n).
CHANCE_SPREAD = 0.7


@dataclass(frozen=True)
class BehaviourMetric:
    """A behaviour metric, its observation count column, and the reason reported for an anomaly.

    `direction` is 1 if high values are suspicious and -1 if low values are. Deviations are shrunk
    towards zero by adding `prior` pseudo-observations at the baseline.
    """

    name: str
    evidence: str
    reason: str
    direction: int = 1
    prior: int = 0

    @property
    def log_value(self) -> Column:
        return F.log(F.abs(self.name) + 0.01)

    @property
    def band(self) -> Column:
        return F.least(
            F.floor(F.log2(F.col(self.evidence) + 0.5)), F.lit(PEER_BANDS - 1)
        )


HABITS = (
    BehaviourMetric("hours_per_day", "active_days", "active_for_too_many_hours"),
    BehaviourMetric("rows_per_hour", "earning_hours", "shared_by_many_devices"),
    BehaviourMetric(
        "points_per_row", "unpaid_hours", "earns_too_much_without_spending"
    ),
    # Small samples often show low variance by chance.
    BehaviourMetric(
        "points_variation", "unpaid_hours", "earns_too_evenly", direction=-1, prior=16
    ),
    BehaviourMetric("purchases_per_hour", "earning_hours", "buys_too_often"),
    BehaviourMetric("mean_price", "purchases", "pays_unusual_prices"),
)


def flag_unusual_accounts(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Rank accounts by anomaly score, report the main reason, and flag those reaching `threshold`.

    Each metric is compared across accounts with similar observation counts, so short histories are
    not flagged for being noisy. The score is the Euclidean norm of an account's deviations.
    """
    metrics = materialize(
        compute_behaviour_metrics(
            activity.aggregate_user_hours_by_day(*read_staged(spark, data_dir))
        )
    )
    baselines = Lake(spark, output_root).keep(
        "normal_habits", fit_peer_baselines(metrics)
    )
    return rank_accounts(metrics, baselines, threshold)


def compute_behaviour_metrics(user_hours: DataFrame) -> DataFrame:
    """Compute the `HABITS` metrics and observation counts per user. Unobserved metrics are null."""
    rows = F.col("loyalty_rows")
    points = F.col("points")
    purchases = F.col("purchases")
    # Use fixed-point integers (thousandths) so that the sums do not depend on row order.
    log_points = F.round(
        F.log(F.when(purchases == 0, safe_divide(points, rows))) * 1000
    ).cast("bigint")
    aggregates = {
        "earning_hours": F.count_if(rows > 0),
        "unpaid_hours": F.count(log_points),
        "log_sum": F.sum(log_points),
        "log_squares": F.sum(log_points * log_points),
        **{name: F.sum(name) for name in ("loyalty_rows", "purchases", "revenue")},
    }
    user_totals = (
        user_hours.groupBy("user_id", "event_day")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
    earning_hours = F.col("earning_hours")
    unpaid_hours = F.col("unpaid_hours")
    log_mean = safe_divide(F.col("log_sum"), unpaid_hours)
    variance = safe_divide(
        F.col("log_squares") - F.col("log_sum") * log_mean, unpaid_hours - 1
    )
    log_stddev = F.sqrt(F.abs(variance)) / 1000
    return user_totals.select(
        "user_id",
        *sorted({metric.evidence for metric in HABITS}),
        safe_divide(earning_hours, F.col("active_days")).alias("hours_per_day"),
        safe_divide(rows, earning_hours).alias("rows_per_hour"),
        F.exp(log_mean / 1000).alias("points_per_row"),
        log_stddev.alias("points_variation"),
        F.when(purchases > 0, safe_divide(purchases, earning_hours)).alias(
            "purchases_per_hour"
        ),
        safe_divide(F.col("revenue"), purchases).alias("mean_price"),
    )


def fit_peer_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each metric's median and spread per peer band, and globally where `band` is null.

    Both are derived from quartiles, which are robust to anomalous accounts. Values are rounded to
    0.001 so that exact quartiles need little memory.
    """
    observations = (
        F.struct(
            F.lit(metric.name).alias("habit"),
            metric.band.alias("band"),
            F.round(metric.log_value, 3).alias("value"),
        )
        for metric in HABITS
    )
    q1, median, q3 = (F.percentile("value", [0.25, 0.5, 0.75])[i] for i in range(3))
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    spread = F.greatest((q3 - q1) / 1.349, F.lit(LEAST_SPREAD))
    return (
        metrics.select(F.inline(F.array(*observations)))
        .dropna()
        .groupingSets([["habit", "band"], ["habit"]], "habit", "band")
        .agg(
            F.count("*").alias("accounts"),
            median.alias("median"),
            spread.alias("spread"),
        )
    )


def rank_accounts(
    metrics: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Score and rank every account. Equal scores share a rank."""
    baseline_lookup = {(row.habit, row.band): row for row in baselines.collect()}

    def get_baseline(metric: BehaviourMetric, statistic: str) -> Column:
        """Return `statistic` for an account's band, shrinking small bands to the global value."""
        global_value = baseline_lookup.get((metric.name, None), {statistic: 0.0})[
            statistic
        ]
        band_values = [global_value] * PEER_BANDS
        for band in range(PEER_BANDS):
            if band_stats := baseline_lookup.get((metric.name, band)):
                weight = band_stats.accounts / (band_stats.accounts + PRIOR_PEERS)
                band_values[band] += weight * (band_stats[statistic] - global_value)
        return F.get(F.lit(band_values), metric.band.cast("int"))

    def compute_deviation(metric: BehaviourMetric) -> Column:
        sample_size = F.greatest(metric.evidence, F.lit(1))
        spread = F.greatest(
            get_baseline(metric, "spread"), CHANCE_SPREAD / F.sqrt(sample_size)
        )
        z_score = (
            (metric.log_value - get_baseline(metric, "median"))
            / spread
            * metric.direction
        )
        return F.greatest(
            z_score * sample_size / (sample_size + metric.prior), F.lit(0.0)
        )

    deviations = {metric.reason: compute_deviation(metric) for metric in HABITS}
    score = F.col("score")
    l2_norm = F.sqrt(sum(F.col(reason) ** 2 for reason in deviations))
    reasons = (
        F.struct(F.col(r).alias("size"), F.lit(r).alias("reason")) for r in deviations
    )
    scored = with_columns_evaluated_once(metrics, **deviations).withColumn(
        "score", F.round(l2_norm, 4)
    )
    rank_offsets = with_running_totals(
        scored.groupBy(score).count(), F.round(-score * 10_000), ["count"]
    )
    return scored.join(rank_offsets, "score").select(
        (F.col("count_before") + 1).alias("rank"),
        "user_id",
        score,
        (score >= threshold).alias("flagged"),
        F.when(score > 0, F.greatest(*reasons)["reason"]).alias("main_reason"),
        "active_days",
        *(metric.name for metric in HABITS),
    )
