"""Spark session setup, shared scratch space and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Numeric overflow in a total must fail the job rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Text rows are dense and expensive to parse, so even a few megabytes benefit from splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has no TTL, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # These jobs run many short queries, so planning and codegen overhead is significant.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, extra_config: dict | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by `extra_config`."""
    builder = SparkSession.builder.appName("pointledger").config(
        map=SPARK_CONFIG | (extra_config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not spark.conf.get(_SHUFFLE_PARTITIONS, None):
        spark.conf.set(_SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks. Spark's default of 200 is too high for local mode."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS, None):
        return cores
    return max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS)))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession) -> str:
    """The name of a new folder that all executors can reach, under `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pointledger-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/pointledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: dict | None = None) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, so they survive executor loss."""
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.options(**(options or {})).parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(action, *args)`, which runs a Spark action on a thread pool.

    This lets the last tasks of one write overlap with the next. On exit, the block waits for all
    actions before raising the first error, so no write is still in flight when the caller retries.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
