"""Streaming sources that read stored tables and folders and pick up newly added files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pointledger import filesystem
from pointledger.operators.frames import create_local_df
from pointledger.session import materialize
from pointledger.sinks.lake import Lake
from pointledger.sources import folders
from pointledger.sources.folders import BATCH_BYTES
from pointledger.sources.tables import SCHEMAS, read_table, table_path

_SPLIT_FILES_SCHEMA = "file string, length bigint"


def replay(
    lake: Lake,
    data_dir: str,
    table: str,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a table's backlog in at least `batches` micro-batches, followed by any new files.

    Files are read in place, at most `batch_bytes` per micro-batch, and must not change. Spark never
    splits a file across micro-batches, so oversized backlog files are read from smaller chunks.
    """
    spark = lake.spark
    path = table_path(data_dir, table)
    max_bytes = min(
        batch_bytes, filesystem.get_file_count_and_size(spark, path)[1] // batches + 1
    )
    replay_dir = lake.path("replay", table)
    parallelism = spark.sparkContext.defaultParallelism
    split_files = _split_backlog_files(
        read_table(spark, data_dir, table), path, replay_dir, max_bytes, parallelism
    )

    def create_reader() -> DataStreamReader:
        return spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", folders.MAX_FILE_AGE
        )

    # A streaming source path cannot be a single file, so use a glob that matches only that file.
    pattern = f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path
    source_df = create_reader().option("maxBytesPerTrigger", max_bytes).parquet(pattern)
    chunks_df = (
        create_reader()
        .option("maxFilesPerTrigger", parallelism)
        .parquet(f"{replay_dir}/pieces")
    )
    return source_df.filter(~F.col("_metadata.file_path").isin(split_files)).union(
        chunks_df
    )


def watch_all_files(lake: Lake, input_dir: str) -> DataFrame:
    """Stream all files in a folder.

    Spark skips empty and hidden files, so each call finds new ones and adds them to the stream.
    """
    spark = lake.spark
    path = lake.path("replay", "unscanned_files")
    skipped_df = folders.read_empty_and_hidden_files(spark, input_dir)
    if filesystem.exists(spark, path):
        existing_df = spark.read.schema(skipped_df.schema).parquet(path)
        skipped_df = materialize(skipped_df.join(existing_df, "file_id", "left_anti"))
    if not (filesystem.exists(spark, path) and skipped_df.isEmpty()):
        skipped_df.write.parquet(path, mode="append")
    skipped_stream_df = spark.readStream.schema(skipped_df.schema).parquet(path)
    return folders.watch_folder(spark, input_dir).unionByName(skipped_stream_df)


def _split_backlog_files(
    df: DataFrame, path: str, replay_dir: str, max_bytes: int, parallelism: int
) -> list[str]:
    """Return the files to read from chunks. The first call splits them and writes a manifest."""
    spark = df.sparkSession
    manifest_path = f"{replay_dir}/cut_files"
    files_df = spark.read.format("binaryFile").load(path)
    files_df = files_df.select(F.col("_metadata.file_path").alias("file"), "length")
    if filesystem.is_write_complete(spark, manifest_path):
        file_sizes = dict(
            spark.read.schema(_SPLIT_FILES_SCHEMA).parquet(manifest_path).collect()
        )
        for file, size in files_df.filter(
            F.col("file").isin(list(file_sizes))
        ).collect():
            if size != file_sizes[file]:
                raise ValueError(
                    f"{file} has changed since it was read. Add rows as new files."
                )
        return list(file_sizes)

    file_sizes = dict(files_df.filter(F.col("length") > max_bytes).collect())
    oversized_df = df.filter(F.col("_metadata.file_path").isin(list(file_sizes)))
    num_partitions = parallelism * math.ceil(sum(file_sizes.values()) / max_bytes) or 1
    arrival_ordered_df = oversized_df.repartitionByRange(num_partitions, df.columns[0])
    arrival_ordered_df.write.parquet(f"{replay_dir}/pieces", "overwrite")
    create_local_df(spark, file_sizes.items(), _SPLIT_FILES_SCHEMA).write.parquet(
        manifest_path, "overwrite"
    )
    return list(file_sizes)
