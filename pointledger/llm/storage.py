"""Intermediate tables under `spark.checkpoint.dir`, where they outlive any executor."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pointledger import filesystem
from pointledger.session import new_scratch_path, get_parallelism

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows may hold megabytes each, so row groups are kept small and their size is checked early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet at a new path, by default in scratch space, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(spark: SparkSession) -> int:
    return min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write `df` bucketed by `key` and read it back, so that grouping by `key` needs no shuffle."""
    spark = df.sparkSession
    path = filesystem.qualify_path(spark, path)
    with _temporary_table_name(spark) as table_name, _shuffle_cleanup_enabled(spark):
        writer = df.write.format("parquet").options(path=path, **_PARQUET_OPTIONS)
        writer.option("parquet.enable.dictionary", False).bucketBy(
            num_buckets, key
        ).saveAsTable(table_name)
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed`. The schema, key and bucket count must match."""
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


class ScratchSpace:
    """Context manager that stores temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = filesystem.resolve_path(self._spark, self._folder)
        fs.delete(path, True)

    def new_folder(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        return store(df, self.new_folder())


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog, but a resolved DataFrame no longer needs the entry.
    """
    table_name = f"pointledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are not read again after a write."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
