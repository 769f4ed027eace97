"""Compute each user's normal range of hourly points by iterative sigma clipping.

A value is an outlier if it is more than three standard deviations from the mean of the remaining
values. The check uses exact integer arithmetic, so a value on the boundary is always retained.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointledger.operators.frames import union_by_name
from pointledger.session import materialize
from pointledger.sources.tables import read_table

DEVIATIONS = 3

_LIMITS = pa.schema(
    [
        ("user_id", pa.string()),
        ("kept_values", pa.int64()),
        ("removed_values", pa.int64()),
        ("rounds", pa.int32()),
        ("kept_min", pa.int64()),
        ("kept_max", pa.int64()),
        ("kept_mean", pa.float64()),
    ]
)


def points_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's normal range of hourly points and the number of outliers."""
    return compute_normal_ranges(read_table(spark, data_dir, "staged_loyalty"))


def compute_normal_ranges(
    loyalty: DataFrame, values_per_task: int = 200_000
) -> DataFrame:
    """Sigma-clip each user's points histogram until convergence.

    Histograms with at most `values_per_task` distinct values are clipped within a single task.
    Larger ones stay distributed, with one Spark aggregation per iteration.
    """
    points = loyalty.select("user_id", F.col("total_lp_earned").alias("value")).dropna()
    histogram = materialize(points.groupBy("user_id", "value").count())
    cardinalities = histogram.groupBy("user_id").agg(F.count("*").alias("size"))
    skewed_users = cardinalities.where(F.col("size") > values_per_task).select(
        "user_id"
    )
    if skewed_users.isEmpty():
        return _clip_in_tasks(histogram)
    skewed_users = materialize(skewed_users)
    unskewed_limits = _clip_in_tasks(
        histogram.join(skewed_users, "user_id", "left_anti")
    )
    return union_by_name(
        [
            unskewed_limits,
            *_clip_distributed(
                histogram.join(skewed_users, "user_id", "left_semi"), skewed_users
            ),
        ]
    )


def compute_inlier_range(count: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the inclusive integer bounds for inliers, given the count, sum and sum of squares."""
    scaled_margin = math.isqrt(DEVIATIONS**2 * (count * sum_squares - total * total))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_in_tasks(histogram: DataFrame) -> DataFrame:
    bins = F.sort_array(F.collect_list(F.struct("value", "count"))).alias("bars")
    user_histograms = histogram.repartition("user_id").groupBy("user_id").agg(bins)
    histogram_arrays = user_histograms.select("user_id", "bars.value", "bars.count")
    return histogram_arrays.mapInArrow(_clip_batches, from_arrow_schema(_LIMITS))


def _clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        limits = [
            _clip_user_histogram(*row)
            for row in zip(*(column.to_pylist() for column in batch.columns))
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(limits, pa.struct(_LIMITS)))


def _clip_user_histogram(user_id: str, values: list[int], counts: list[int]) -> tuple:
    """Clip one sorted histogram. Inliers are contiguous, so prefix sums give moments in O(1)."""
    prefix_sums = [
        list(accumulate((n * v**power for v, n in zip(values, counts)), initial=0))
        for power in range(3)
    ]
    start, end, iterations = 0, len(values), 0
    while True:
        count, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        low, high = compute_inlier_range(count, total, sum_squares)
        min_value = values[start]
        max_value = values[end - 1]
        if low <= min_value and max_value <= high:
            return (
                user_id,
                count,
                sum(counts) - count,
                iterations,
                min_value,
                max_value,
                total / count,
            )
        start, end = bisect_left(values, low, start, end), bisect_right(
            values, high, start, end
        )
        iterations += 1


def _clip_distributed(histogram: DataFrame, users: DataFrame) -> Iterator[DataFrame]:
    """Tighten each user's `low` and `high` bounds, yielding the converged users per iteration."""
    histogram, iterations = materialize(histogram), 0
    ranges = users.withColumns({"low": F.lit(-(2**63)), "high": F.lit(2**63 - 1)})
    has_converged = (F.col("kept_min") == F.col("low")) & (
        F.col("kept_max") == F.col("high")
    )
    while not ranges.isEmpty():
        stats = materialize(_compute_range_stats(histogram.join(ranges, "user_id")))
        yield stats.where(has_converged).withColumn("rounds", F.lit(iterations)).select(
            *_LIMITS.names
        )
        ranges = stats.where(~has_converged).select("user_id", "low", "high")
        iterations = iterations + 1


def _compute_range_stats(histogram: DataFrame) -> DataFrame:
    """Compute per-user statistics for in-range values, and the bounds for the next iteration.

    Squares of 64-bit values can overflow a decimal, so they are summed from their 32-bit halves.
    """

    @F.udf("low bigint, high bigint", useArrow=True)
    def compute_next_range(min_value, max_value, sums):
        count, total, upper_squares, cross_products, lower_squares = map(int, sums)
        low, high = compute_inlier_range(
            count, total, (upper_squares << 64) + (cross_products << 33) + lower_squares
        )
        return max(low, int(min_value)), min(high, int(max_value))

    in_range = F.col("value").between(F.col("low"), F.col("high"))
    value = F.when(in_range, F.col("value"))
    count = F.when(in_range, F.col("count"))
    upper = F.shiftright(value, 32)
    lower = value.bitwiseAND(2**32 - 1)
    n = count.cast("decimal(19,0)")
    terms = [n, n * value, n * upper * upper, n * upper * lower, n * lower * lower]
    user_stats = histogram.groupBy("user_id").agg(
        F.sum(count).alias("kept_values"),
        (F.sum("count") - F.sum(count)).alias("removed_values"),
        F.min(value).alias("kept_min"),
        F.max(value).alias("kept_max"),
        (F.sum(n * value).cast("double") / F.sum(count)).alias("kept_mean"),
        compute_next_range(
            F.min(value), F.max(value), F.array(*map(F.sum, terms))
        ).alias("next"),
    )
    return user_stats.select("*", "next.*").drop("next")


# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
