"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.llm.storage import store
from pointledger.operators.frames import create_local_df
from pointledger.session import get_parallelism


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields), *result_columns
    )


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards of `shard_size` needed, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / shard_size)
    )


def repartition_and_sort(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Repartition by `key` and sort within partitions, so a task can stream each key's rows.

    The partition count is explicit because Spark would size tasks by bytes, not compute cost.
    """
    return df.repartition(get_parallelism(df.sparkSession), key).sortWithinPartitions(
        key, *order_by
    )


def with_running_sum(
    df: DataFrame, output_column: str, value: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `output_column`, the sum of `value` over all preceding rows when sorted by `order_by`.

    Rows are range-partitioned, and only one total per partition is collected to the driver.
    `order_by` should have no ties, so that any run of rows can be split across partitions.
    """
    spark = df.sparkSession
    partitioned = df.repartitionByRange(get_parallelism(spark), *order_by)
    partitioned = store(partitioned.withColumn("range_no", F.spark_partition_id()))
    partition_sums = dict(
        sorted(partitioned.groupBy("range_no").agg(F.sum(value)).collect())
    )
    offsets = zip(partition_sums, accumulate(partition_sums.values(), initial=0))
    offsets = create_local_df(spark, offsets, "range_no int, range_base bigint")
    window = Window.partitionBy("range_no").orderBy(*order_by)
    local_sum = (
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
    )
    joined = partitioned.join(F.broadcast(offsets), "range_no")
    return joined.select(
        *df.columns, (F.col("range_base") + local_sum).alias(output_column)
    )
