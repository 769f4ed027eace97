"""Distribution drift between a run's values and historical data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointledger.functions.money import coalesce_zero, safe_divide, total
from pointledger.operators.frames import union_by_name

# Cumulative sums are partitioned into bins, each 0.4% wide. 64-bit numbers span under 23,000 bins.
_BINS_PER_LOG_UNIT = 256


def build_histogram(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null `value` per group, as `n`."""
    non_null_df = df.filter(F.col("value").isNotNull())
    return non_null_df.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))


def compute_ks_distance(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each run's histogram from its dataset's.

    The CDF difference is monotonic between consecutive run values, so it peaks at a run value or
    at the last historical value before one. Only those points are evaluated: the work is the sum
    of the histogram sizes, and no run is cross joined with the full history.
    """
    group_cols = ["dataset", "run_id"]
    grouped_values = union_by_name([history, runs.select("dataset", "value")]).groupBy(
        "dataset", "value"
    )
    baseline = _with_cumulative_counts(
        grouped_values.agg(total("n").alias("n")), ["dataset"], "past"
    )
    cumulative_df = _with_cumulative_counts(runs, group_cols, "run").join(
        baseline, ["dataset", "value"]
    )
    run, baseline = F.col("run"), F.col("past")

    def compute_cdf_gap(
        baseline_count: Column, run_count: Column, value: Column
    ) -> Column:
        """Scale the CDF gap by both totals; negate so min picks the widest, then lowest value."""
        scaled_gap = _decimal_product(baseline_count, run["total"]) - _decimal_product(
            run_count, baseline["total"]
        )
        return F.struct((-F.abs(scaled_gap)).alias("width"), value.alias("value"))

    gap_at_value = compute_cdf_gap(
        baseline["below"] + baseline["n"], run["below"] + run["n"], F.col("value")
    )
    has_value_between = F.coalesce(
        baseline["previous"] > run["previous"], baseline["previous"].isNotNull()
    )
    gap_before_value = F.when(
        has_value_between,
        compute_cdf_gap(baseline["below"], run["below"], baseline["previous"]),
    )
    is_out_of_range = (baseline["below"] + baseline["n"] == 0) | (
        baseline["below"] == baseline["total"]
    )
    run_stats = cumulative_df.groupBy(*group_cols).agg(
        F.max(run["total"]).alias("run_values"),
        F.max(baseline["total"]).alias("history_values"),
        total(F.when(is_out_of_range, run["n"])).alias("out_of_range"),
        F.min(F.least(gap_at_value, gap_before_value)).alias("peak"),
    )
    totals_product = _decimal_product(F.col("run_values"), F.col("history_values"))
    metrics = {
        "out_of_range": F.col("out_of_range"),
        "distance": safe_divide(F.abs("peak.width"), totals_product),
        "at_value": F.col("peak.value"),
    }
    metric_cols = (
        F.when(F.col("history_values") > 0, expr).alias(name)
        for name, expr in metrics.items()
    )
    return run_stats.select(*group_cols, "run_values", "history_values", *metric_cols)


def _decimal_product(a: Column, b: Column) -> Column:
    return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct with each value's `n`, the count `below` it, the `previous` value and `total`.

    One window runs over a group's bins and another within each bin, so no window partition has to
    hold all values.
    """
    value = F.col("value")
    log_scaled = F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT
    binned_df = counts.withColumns(
        {"range": F.floor(log_scaled), "seen": F.when(F.col("n") > 0, value)}
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = (Window.unboundedPreceding, -1)
    across_bins = group_window.orderBy("range").rowsBetween(*preceding_rows)
    within_bin = (
        Window.partitionBy(*group_cols, "range")
        .orderBy(value)
        .rowsBetween(*preceding_rows)
    )
    bin_stats = (
        binned_df.groupBy(*group_cols, "range")
        .agg(F.sum("n").alias("n"), F.max("seen").alias("seen"))
        .select(
            *group_cols,
            "range",
            F.sum("n").over(across_bins).alias("n_before"),
            F.max("seen").over(across_bins).alias("seen_before"),
            F.sum("n").over(group_window).alias("total"),
        )
    )
    count_below = coalesce_zero("n_before") + coalesce_zero(F.sum("n").over(within_bin))
    previous_value = F.coalesce(F.max("seen").over(within_bin), "seen_before")
    stats = F.struct(
        "n", count_below.alias("below"), previous_value.alias("previous"), "total"
    )
    return binned_df.join(bin_stats, [*group_cols, "range"]).select(
        *group_cols, value, stats.alias(output_col)
    )
