"""Read the jobs' input tables, each stored as `<data_dir>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger import filesystem
from pointledger.datasets import DATASETS, LOYALTY, PURCHASES, Dataset
from pointledger.sources import folders

# A single run ID, a sequence of run IDs, or None for all runs.
RunIds = str | Sequence[str] | None

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20

_CSV_FILE_SCHEMA = (
    "file_id bigint, dataset string, run_id string, path string, content string"
)
_RAW_BASE_SCHEMA = "row_id bigint, run_id string, landed_at timestamp_ntz, event_time string, user_id string"

SCHEMAS = {
    "workbooks": "file_id bigint, path string, modified_at timestamp_ntz, content binary",
    "landing_files": _CSV_FILE_SCHEMA,
    "processed_files": _CSV_FILE_SCHEMA,
    "raw_loyalty": f"{_RAW_BASE_SCHEMA}, country string, total_lp_earned string",
    "raw_purchases": f"{_RAW_BASE_SCHEMA}, revenue string, transaction_id string",
    "staged_loyalty": LOYALTY.staging_schema,
    "staged_purchases": PURCHASES.staging_schema,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return filesystem.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed loyalty and purchase rows staged by previous loads."""
    loyalty, purchases = (
        read_table(spark, data_dir, f"staged_{d.name}") for d in DATASETS
    )
    return loyalty, purchases


def read_raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw landed rows, with source values as strings."""
    return read_table(spark, data_dir, f"raw_{dataset.name}")


def read_workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per file from the `workbooks` table, falling back to the folder itself."""
    if not has_table(spark, input_dir, "workbooks"):
        return folders.read_folder(spark, str(input_dir))
    return _read_packed_files(spark, input_dir, "workbooks")


def read_csv_files(
    spark: SparkSession, input_dir: str, name: str, run_id: RunIds = None
) -> DataFrame:
    """Read one row per CSV file of a known dataset from table `name`, falling back to the folder."""
    if not has_table(spark, input_dir, name):
        return filter_runs(folders.read_csv_folder(spark, str(input_dir)), run_id)
    return filter_runs(
        _read_packed_files(spark, input_dir, name).filter(_has_known_dataset()), run_id
    )


def list_files(
    spark: SparkSession, input_dir: str, name: str, suffixes: Sequence[str] = (".csv",)
) -> DataFrame:
    """Return `run_id, path, ignored` for every file in table `name`, falling back to the folder.

    Folder listings exclude Spark's `_SUCCESS` markers, which are not input files.
    """
    if has_table(spark, input_dir, name):
        files = read_table(spark, input_dir, name)
        is_used = _has_known_dataset()
    else:
        files = folders.with_file_metadata(folders.read_folder(spark, str(input_dir)))
        files = files.filter(~F.col("path").rlike(r"(^|/)_SUCCESS\z"))
        is_used = folders.is_data_file(*suffixes)
    return files.select("run_id", "path", (~is_used.eqNullSafe(True)).alias("ignored"))


def filter_runs(df: DataFrame, run_id: RunIds) -> DataFrame:
    """Filter to the given run or runs, or return all rows if `run_id` is None."""
    if run_id is None:
        return df
    return df.filter(
        F.col("run_id").isin([run_id] if isinstance(run_id, str) else list(run_id))
    )


def _has_known_dataset() -> Column:
    return F.col("dataset").isin([dataset.name for dataset in DATASETS])


def _read_packed_files(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a file table, setting `spread` if decoding in the scan would leave most cores idle."""
    file_count, total_bytes = filesystem.get_file_count_and_size(
        spark, table_path(input_dir, name)
    )
    needs_repartition = (
        2 * max(file_count, total_bytes // _ROW_GROUP_BYTES)
        < spark.sparkContext.defaultParallelism
    )
    return read_table(spark, input_dir, name).withColumn(
        "spread", F.lit(needs_repartition)
    )
