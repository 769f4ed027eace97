"""Day-partitioned stream history, compacted to limit the directory count as batches accumulate."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointledger import filesystem
from pointledger.functions.times import to_day
from pointledger.sinks.days import DAY, day_partitioned_writer, read_partitions


class Segment(NamedTuple):
    """A subpartition of one day. Supersedes all lower-level segments up to `last_batch`."""

    last_batch: int
    level: int

    @property
    def name(self) -> str:
        return f"{self.last_batch}-{self.level}"


@dataclass(frozen=True)
class DayLog:
    """A log of micro-batch rows stored under `<path>/event_day=<day>/segment=<name>/`.

    Reads scan only the requested day partitions. When a day has `fan_in` segments at one level,
    they are compacted into one segment at the next, so a row is rewritten only once per level.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    fan_in: int = 4

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. A replayed batch has the same rows, so it overwrites its own segments."""
        self._write(
            df.withColumn("batch", F.lit(batch_id)), F.lit(Segment(batch_id, 0).name)
        )

    def compact(self, days: Iterable[str], before: int) -> None:
        """Compact eligible segments for batch ids below `before`. Retries redo the same merges."""
        target_segments, source_paths = {}, []
        for day in days:
            active_segments = _get_active_segments(
                s for s in self._segments(day) if s <= Segment(before - 1, 0)
            )
            level = 0
            while (
                sum(s.level == level for s in active_segments) + (level > 0)
                >= self.fan_in
            ):
                level += 1
            if level:
                target_segments[day] = Segment(before - 1, level).name
                source_paths += [
                    self._folder(day, s) for s in active_segments if s.level < level
                ]
        if target_segments:
            segment_by_day = F.map_from_arrays(
                F.lit(list(target_segments)), F.lit(list(target_segments.values()))
            )
            self._write(
                self._read(source_paths), segment_by_day[F.col(DAY).cast("string")]
            )

    def days_of(self, df: DataFrame) -> list[str]:
        days_df = df.select(to_day(self.time_column).cast("string")).distinct()
        return [day for (day,) in days_df.collect()]

    def days(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.path)
        return [name.removeprefix(f"{DAY}=") for name in names if name.startswith(DAY)]

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given days (all by default), including the `event_day` and `batch` columns."""
        days = self.days() if days is None else days
        return self._read(
            [
                self._folder(d, s)
                for d in days
                for s in _get_active_segments(self._segments(d))
            ]
        )

    def _segments(self, day: str) -> list[Segment]:
        names = filesystem.list_names(self.spark, f"{self.path}/{DAY}={day}")
        names = (
            name.removeprefix("segment=")
            for name in names
            if name.startswith("segment=")
        )
        return [Segment(*map(int, name.split("-"))) for name in names]

    def _folder(self, day: str, segment: Segment) -> str:
        return f"{self.path}/{DAY}={day}/segment={segment.name}"

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long").add(DAY, "date")
        df = read_partitions(
            self.spark, self.path, paths, schema.add("segment", "string")
        )
        return df.drop("segment")

    def _write(self, df: DataFrame, segment_col: Column) -> None:
        batch_col = F.col("batch").cast("long")
        df = df.select(*self.schema.names, batch_col, segment_col.alias("segment"))
        writer = day_partitioned_writer(df, self.time_column, "segment")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)


def _get_active_segments(segments: Iterable[Segment]) -> list[Segment]:
    active_segments = []
    for segment in sorted(segments, reverse=True):
        if not active_segments or segment.level >= active_segments[-1].level:
            active_segments.append(segment)
    return active_segments
