"""DataFrame and query plan helpers shared by several operators."""

from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pointledger.datasets import DATASETS, Dataset
from pointledger.session import materialize, get_parallelism

MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, e.g. model weights. Arrow avoids a Python job."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_datasets(build_fn: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union the results of `build_fn` for every dataset, with a leading `dataset` column."""
    return union_by_name(
        build_fn(d).select(F.lit(d.name).alias("dataset"), "*") for d in DATASETS
    )


def filter_dataset(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter rows or files to one dataset and drop the `dataset` column."""
    return rows.where(F.col("dataset") == dataset.name).drop("dataset")


def split_and_distribute(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into chunks with `split_fn`, which numbers them by `piece_no`.

    Each file is split in the task that read it, so whole files are never shuffled. Only chunks of
    files flagged `spread` (or of all files, if that column is missing) are repartitioned.
    """
    files = (
        files if "spread" in files.columns else files.withColumn("spread", F.lit(True))
    )
    num_partitions = get_parallelism(files.sparkSession)
    partition_id = F.pmod(
        F.hash("file_id").cast("bigint") + F.col("piece_no"), num_partitions
    )
    repartitioned_df = split_fn(files.where("spread")).repartitionById(
        num_partitions, partition_id.cast("int")
    )
    return split_fn(files.where("NOT spread")).unionByName(repartitioned_df)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def look_up(
    rows: DataFrame, values: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to an aggregate with one row per join key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle, which an aggregate on the join keys does not. The rebalance hint adds that
    shuffle, and lets Spark broadcast the aggregate if its runtime size allows.
    """
    return rows.join(values.hint("rebalance"), keys, how)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize the narrow, usually small side of a join, and broadcast it if small enough.

    Spark estimates the size of a derived table from that of its source. By the time adaptive query
    execution has the actual size, the large side of the join has already been shuffled.
    """
    materialized_df = materialize(rows)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
