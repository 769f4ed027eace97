"""Parquet tables partitioned by increment id, for incremental loads and streams."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from pointledger import filesystem
from pointledger.operators.frames import union_by_name
from pointledger.sinks.days import DAY, day_partitioned_writer, read_partitions


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored under `<path>/increment=<n>/`, subpartitioned by day if `time_column` is set.

    Writing an existing increment overwrites it, and readers see only committed increments, so
    retries neither lose nor duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str | None = None

    def put(self, df: DataFrame, increment_id: int) -> None:
        df = df.select(*self.schema.names)
        writer = (
            day_partitioned_writer(df, self.time_column)
            if self.time_column
            else df.write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self._folder(increment_id))

    def numbers(self) -> list[int]:
        """List committed ids, ascending. Writes are sequential, so only the last can be partial."""
        names = filesystem.list_names(self.spark, self.path)
        increment_ids = sorted(
            int(n.partition("=")[2]) for n in names if n.startswith("increment=")
        )
        if increment_ids and not filesystem.is_write_complete(
            self.spark, self._folder(increment_ids[-1])
        ):
            increment_ids.pop()
        return increment_ids

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def read(self, increment_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given increments (default: all committed), including the `increment` column."""
        paths = [
            self._folder(n)
            for n in (self.numbers() if increment_ids is None else increment_ids)
        ]
        schema = StructType(list(self.schema)).add("increment", LongType())
        if self.time_column:
            schema = schema.add(DAY, DateType())
        return read_partitions(self.spark, self.path, paths, schema)

    def _folder(self, increment_id: int) -> str:
        return f"{self.path}/increment={increment_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A table of the latest row per key, backed by a changelog of increments.

    Upserts are numbered consecutively from 0 and write only the changed rows. A full snapshot is
    written instead every `snapshot_every` increments, so a read never merges more than that many.
    """

    log: IncrementalTable
    key: Sequence[str]
    snapshot_every: int = 64

    def upsert(self, df: DataFrame, increment_id: int) -> None:
        if increment_id and increment_id % self.snapshot_every == 0:
            changes_df = df.withColumn("increment", F.lit(increment_id))
            df = self._latest(
                union_by_name([self._versions(before=increment_id), changes_df])
            )
        self.log.put(df, increment_id)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only increments below `before`."""
        return self._latest(
            self._versions(self.log.next_number() if before is None else before)
        )

    def _versions(self, before: int) -> DataFrame:
        last_snapshot_id = (
            max(before - 1, 0) // self.snapshot_every * self.snapshot_every
        )
        return self.log.read(range(last_snapshot_id, before))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        columns = self.log.schema.names
        agg_exprs = [
            F.max_by(name, "increment").alias(name)
            for name in columns
            if name not in self.key
        ]
        return versions_df.groupBy(*self.key).agg(*agg_exprs).select(*columns)
