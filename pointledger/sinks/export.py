"""Sorted CSV exports that are written and read in parallel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointledger import filesystem
from pointledger.session import materialize
from pointledger.sinks.zones import (
    CSV_WRITE_OPTIONS,
    ROWS_PER_FILE,
    format_for_csv,
    read_text,
)

_FILES_PER_BROADCAST = 100_000


def export_csv(
    df: DataFrame, path: str, order: Sequence[str], headings: Mapping[str, str]
) -> None:
    """Overwrite the export at `path`. Each file has a header, and file names follow sort order.

    The input is materialized first because a sort scans it an extra time to sample range bounds.
    """
    csv_df = format_for_csv(materialize(df).orderBy(*order), headings)
    writer = csv_df.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.mode("overwrite").csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export and add `record_no`, the 1-based row number across all files.

    Each file is read sequentially by one task, and Spark's row ids are consecutive within a task,
    so the global ordering needs only each file's row count and last id.
    """
    df = read_text(spark, path, schema, headings={}).select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("read_id"),
    )
    file_stats_df = df.groupBy("file").agg(
        F.count("*").alias("size"), F.max("read_id").alias("last_id")
    )
    offset = F.sum("size").over(Window.orderBy("file")) - F.col("last_id")
    offsets_df = file_stats_df.select("file", offset.alias("shift"))
    can_broadcast = filesystem.list_input_files(df).count() <= _FILES_PER_BROADCAST
    joined_df = df.join(
        F.broadcast(offsets_df) if can_broadcast else offsets_df, "file"
    )
    return joined_df.select(
        *schema.names, (F.col("read_id") + F.col("shift")).alias("record_no")
    )
