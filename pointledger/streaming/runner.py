"""Helpers for running streaming queries with checkpointed, restartable sinks."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pointledger.operators.frames import union_by_name
from pointledger.sinks.increments import KeyedTable
from pointledger.sinks.lake import Lake


@dataclass(frozen=True)
class Stream:
    """Streaming queries that are ready to start, and a function that reads their current output."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start or resume the queries, with a trigger such as `processingTime="1 minute"`."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        with ExitStack() as stack:
            queries = []
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
        return self.result()

    def along_with(self, side_output: "Stream") -> "Stream":
        return Stream([*self.writers, *side_output.writers], self.result)

    def reading(self, transform: Callable[[DataFrame], DataFrame]) -> "Stream":
        """Return a stream with the same queries and `transform` applied to their result."""
        return Stream(self.writers, lambda: transform(self.result()))


def append(df: DataFrame, lake: Lake, folder: str) -> Stream:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    path = lake.path(folder)
    writer = (
        _checkpointed_writer(df, lake, folder).format("parquet").option("path", path)
    )
    return Stream([writer], lambda: lake.spark.read.schema(df.schema).parquet(path))


def upsert(
    aggregated_df: DataFrame, key_columns: Sequence[str], lake: Lake, folder: str
) -> Stream:
    """Upsert a streaming aggregate into a stored table, writing only the rows that change."""
    table = KeyedTable(lake.increments(folder, aggregated_df.schema), key_columns)
    return Stream(
        [foreach_batch_writer(aggregated_df, table.upsert, lake, folder)], table.current
    )


def foreach_batch_writer(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    checkpoint_name: str,
) -> DataStreamWriter:
    """Pass new and updated rows to `write_batch`, which may be retried with the same batch ID."""
    return (
        _checkpointed_writer(df, lake, checkpoint_name)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def running_totals_with_arrivals(
    df: DataFrame, key_columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Union the running `aggregations` per key with the key of every incoming row.

    Unlike `dropDuplicates`, this combines duplicates before any shuffle. Use
    `aggregate_batch_by_key` to process each micro-batch of the result.
    """
    running_totals_df = df.groupBy(*key_columns).agg(
        F.count("*").alias("seen"), *aggregations
    )
    return union_by_name([running_totals_df, df.select(*key_columns)])


def aggregate_batch_by_key(
    batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Reduce a micro-batch of `running_totals_with_arrivals` to one row per key.

    `is_new` is true if all of the key's rows arrived in this micro-batch.
    """
    aggregations = (
        F.max(name).alias(name) for name in batch_df.columns if name not in key_columns
    )
    is_new = F.max("seen") == F.count_if(F.col("seen").isNull())
    return batch_df.groupBy(*key_columns).agg(is_new.alias("is_new"), *aggregations)


def _checkpointed_writer(
    df: DataFrame, lake: Lake, checkpoint_name: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", lake.path("checkpoints", checkpoint_name)
    )
