"""Approximate jobs that accept a small, known error for bounded memory and far smaller shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS, Dataset
from pointledger.functions.parsing import is_missing
from pointledger.functions.times import to_day, week_start_date
from pointledger.operators import membership
from pointledger.operators.frames import union_by_name
from pointledger.session import concurrently
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.tables import read_table

# A sketch keeps 2^14 hashes (128 KB): exact up to that many users, then within 0.8% (one sigma).
SKETCH_LOG_SIZE = 14
PERCENTILES = (50, 90, 99)
# The relative rank error of a reported percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def approx_active_users(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Estimate distinct loyalty users per day, week and month from stored daily theta sketches.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect estimates.
    """
    daily_sketches = (
        read_table(spark, data_dir, "staged_loyalty")
        .groupBy(to_day("event_time").alias("day"), "country")
        .agg(
            F.count("*").alias("loyalty_rows"),
            F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_LOG_SIZE).alias("users"),
        )
    )
    stored_sketches = Lake(spark, output_root).keep(
        "daily_user_sketches", daily_sketches
    )
    periods = {
        "day": F.col("day"),
        "week": week_start_date("day"),
        "month": F.trunc("day", "month"),
    }
    approx_users = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_LOG_SIZE))
    return (
        stored_sketches.withColumns(periods)
        .unpivot(
            ["country", "loyalty_rows", "users"], list(periods), "grain", "period_start"
        )
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("loyalty_rows").alias("loyalty_rows"),
            approx_users.alias("approx_users"),
        )
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median, 90th and 99th percentile purchase amount."""
    quantiles = F.percentile_approx(
        "revenue", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "amounts")
    return (
        read_table(spark, data_dir, "staged_purchases")
        .groupBy(to_day("event_time").alias("event_day"))
        .agg(F.count("*").alias("purchases"), quantiles.alias("amounts"))
        .select("*", F.explode(by_percentile).alias("pct", "approx_revenue"))
        .select("event_day", "pct", "purchases", "approx_revenue")
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find user ids that account for at least 1 / `one_in` of raw rows, such as shared accounts.

    A bounded-size frequent-items sketch yields candidates with no false negatives. A second scan
    counts only those candidates, which avoids shuffling millions of infrequent ids.
    """

    def find_heavy_hitters(dataset: Dataset) -> DataFrame:
        user_id = F.col("user_id")
        with_id = read_table(spark, data_dir, f"raw_{dataset.name}").filter(
            ~is_missing(user_id)
        )
        candidates = with_id.stat.freqItems(["user_id"], support=0.8 / one_in).first()[
            0
        ]
        counts = with_id.groupBy(
            F.when(user_id.isin(candidates), user_id).alias("user_id")
        ).count()
        entry = F.struct(user_id, F.col("count").alias("approx_rows"))
        return (
            counts.agg(
                F.collect_list(entry).alias("entries"),
                F.sum("count").alias("counted_rows"),
            )
            .select(
                F.lit(dataset.name).alias("dataset"),
                F.inline("entries"),
                "counted_rows",
            )
            .filter(
                user_id.isNotNull()
                & (F.col("approx_rows") * one_in >= F.col("counted_rows"))
            )
        )

    with concurrently(spark) as submit:
        futures = [submit(find_heavy_hitters, dataset) for dataset in DATASETS]
    return union_by_name(future.result() for future in futures)


def approx_seen_transactions(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Check raw purchases against a stored Bloom filter of all staged transaction ids."""
    staged = read_table(spark, data_dir, "staged_purchases")
    bloom_blocks = membership.build_bloom_filter(staged, "transaction_id")
    bloom_filter = Lake(spark, output_root).keep("seen_transactions", bloom_blocks)
    raw = read_table(spark, data_dir, "raw_purchases").select(
        "row_id", "transaction_id"
    )
    with_id = raw.filter(~is_missing(F.col("transaction_id")))
    return membership.might_contain(
        with_id, "transaction_id", bloom_filter, answer="maybe_seen"
    )
