"""Day-partitioned Parquet tables whose updates rewrite only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

from pointledger import filesystem
from pointledger.functions.times import to_day
from pointledger.operators.frames import create_local_df
from pointledger.session import concurrently

DAY = "event_day"


def day_partitioned_writer(
    df: DataFrame, time_column: str, *subpartition_cols: str
) -> DataFrameWriter:
    """Return a day-partitioned writer. Rebalancing gives small days one file and splits large ones."""
    rebalanced_df = df.withColumn(DAY, to_day(time_column)).hint("rebalance", DAY)
    return rebalanced_df.write.mode("overwrite").partitionBy(DAY, *subpartition_cols)


def read_partitions(
    spark: SparkSession, table_path: str, partition_paths: list[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet partitions, or return an empty DataFrame if none are given."""
    if not partition_paths:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*partition_paths)
    )


def day_partition_predicate(days_df: DataFrame) -> Column:
    """Build a partition-pruning predicate that matches the `event_day` values in `days_df`.

    Only distinct days are collected to the driver, so their number is bounded by the date range.
    """
    epoch_days = [
        str(n) for (n,) in days_df.select(F.unix_date(DAY)).distinct().collect()
    ]
    return (
        F.expr(f"unix_date({DAY}) IN ({', '.join(epoch_days)})")
        if epoch_days
        else F.lit(False)
    )


def filter_days(df: DataFrame, days_df: DataFrame) -> DataFrame:
    return df.filter(day_partition_predicate(days_df))


@dataclass(frozen=True)
class DayPartitionedTable:
    """A single-writer table stored under `<path>/event_day=<day of time_column>/`."""

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str

    def create(self, df: DataFrame) -> None:
        """Write the initial rows, unless an earlier run already created the table."""
        marker_path = f"{self.path}/_CREATED"
        if not filesystem.exists(self.spark, marker_path):
            self.replace_days(df)
            filesystem.touch(self.spark, marker_path)

    def read(self) -> DataFrame:
        """Read all rows, including the `event_day` partition column."""
        schema = StructType(list(self.schema)).add(DAY, DateType())
        return self.spark.read.schema(schema).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that are absent from `df`."""
        writer = day_partitioned_writer(df.select(*self.schema.names), self.time_column)
        writer.option("partitionOverwriteMode", "static").parquet(self.path)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Use `rewrite` if it derives from this table."""
        writer = day_partitioned_writer(df.select(*self.schema.names), self.time_column)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, dropping rows flagged as `removed`.

        Partition overwrites are not atomic and the old rows have no backup, so the new data is
        first written to a journal. `recover` replays it to complete an interrupted rewrite.
        """
        entry_id = (
            max(map(int, filesystem.list_names(self.spark, self._journal)), default=0)
            + 1
        )
        entry_path = f"{self._journal}/{entry_id:010d}"
        df.select(*self.schema.names, "removed").write.parquet(entry_path)
        self._apply(entry_path)

    def recover(self) -> None:
        """Complete the last rewrite if it was interrupted. Call this before computing a new one."""
        for name in filesystem.list_names(self.spark, self._journal)[-1:]:
            entry_path = f"{self._journal}/{name}"
            is_applied = filesystem.exists(self.spark, f"{entry_path}/_APPLIED")
            if filesystem.is_write_complete(self.spark, entry_path) and not is_applied:
                self._apply(entry_path)

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _apply(self, entry_path: str) -> None:
        schema = StructType(list(self.schema)).add("removed", BooleanType())
        journal_df = self.spark.read.schema(schema).parquet(entry_path)
        days_df = journal_df.groupBy(to_day(self.time_column)).agg(
            F.bool_and("removed").alias("emptied")
        )
        with concurrently(self.spark) as submit:
            submit(self.replace_days, journal_df.filter(~F.col("removed")))
            emptied_days = days_df.filter("emptied").collect()
        for day, _ in emptied_days:
            empty_df = journal_df.select(*self.schema.names).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{DAY}={day.isoformat()}"
            )
        filesystem.touch(self.spark, f"{entry_path}/_APPLIED")
