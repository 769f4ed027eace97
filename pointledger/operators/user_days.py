"""Skew-aware aggregation per user and day, with task sizes independent of the table size.

Most users have about one row per hour. Map-side aggregation gains nothing for them and needs a
hash table as large as the task's input, so their rows are repartitioned first. Only the few skewed
users are pre-aggregated, so that no single task receives all their rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.functions.times import to_day
from pointledger.operators.frames import union_by_name

USER_DAY = ["user_id", "event_day"]
ROWS_PER_TASK = 500_000

_SAMPLED_ROWS = 50_000
_MOST_BUSY_USERS = 200


def reduce_user_days(
    df: DataFrame, time: str, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Compute `aggregates` grouped by `user_id`, `event_day` (derived from `time`) and `keys`.

    Each aggregate must keep its input column's name and be safe to re-aggregate, like sum or min.
    The input is counted first, so it should be read from storage. For a large table the output
    stays partitioned by `USER_DAY`, so a window or grouping on it needs no further shuffle.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*USER_DAY, *keys).agg(*aggregates)

    df, row_count = df.withColumn("event_day", to_day(time)), df.count()
    if row_count <= ROWS_PER_TASK:
        return aggregate(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(row_count / (parallelism * ROWS_PER_TASK))
    is_skewed = _is_skewed_user(df, row_count)
    preaggregated_df = union_by_name(
        [aggregate(df.filter(is_skewed)), df.filter(~is_skewed)]
    )
    return aggregate(preaggregated_df.repartition(num_partitions, *USER_DAY))


def _is_skewed_user(df: DataFrame, row_count: int) -> Column:
    """Flag rows whose user is frequent in a sample. This affects execution only, not results."""
    user_hash = F.xxhash64("user_id")
    sample_size = min(row_count, _SAMPLED_ROWS)
    counts = (
        df.select("user_id")
        .sample(sample_size / row_count, seed=0)
        .groupBy(user_hash)
        .count()
    )
    skewed_users = counts.filter(
        F.col("count") * _MOST_BUSY_USERS > sample_size
    ).collect()
    return user_hash.isin([hash_value for hash_value, _ in skewed_users])
