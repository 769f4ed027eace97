"""Read records that are ready to load: CSV files of any size, and Parquet from the cleaning step."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import Dataset
from pointledger.operators import cleaning
from pointledger.operators.frames import filter_dataset, union_by_name
from pointledger.sinks.zones import text_of
from pointledger.sources import folders
from pointledger.sources.csv_text import (
    data_records,
    group_lines_into_chunks,
    parse_chunk_records,
)
from pointledger.sources.tables import RunIds, has_table, filter_runs, read_csv_files

TABLE = "processed_files"
SUFFIXES = (".csv", ".parquet")
# CSV files above this size are read in parallel chunks. The parsed records are the same either way.
STREAMED_BYTES = 32 << 20

_ORIGIN = ["file_id", "run_id", "path"]


def read_processed_records(
    spark: SparkSession,
    input_dir: str,
    dataset: Dataset,
    run_id: RunIds = None,
    stream_all: bool = False,
) -> DataFrame:
    """Return `file_id, run_id, path, position, fields` for a dataset's records in the given runs.

    Headers are excluded. Positions increase within a file but may have gaps. With `stream_all`, a
    folder's CSV files are read in chunks regardless of size.
    """

    def read_whole_files() -> DataFrame:
        return filter_dataset(read_csv_files(spark, input_dir, TABLE, run_id), dataset)

    if has_table(spark, input_dir, TABLE):
        return _parse_in_memory_records(read_whole_files())
    max_in_memory_bytes = 0 if stream_all else STREAMED_BYTES
    record_dfs = [
        _read_streamed_records(
            spark, str(input_dir), dataset, run_id, max_in_memory_bytes
        ),
        _read_parquet_records(spark, str(input_dir), dataset, run_id),
    ]
    if max_in_memory_bytes:
        record_dfs.append(
            _parse_in_memory_records(
                read_whole_files().filter(F.col("size") <= max_in_memory_bytes)
            )
        )
    return union_by_name(record_dfs)


def _parse_in_memory_records(files: DataFrame) -> DataFrame:
    return data_records(files).select(
        *_ORIGIN, F.col("record_no").alias("position"), "fields"
    )


def _read_streamed_records(
    spark: SparkSession, folder: str, dataset: Dataset, run_id: RunIds, above_bytes: int
) -> DataFrame:
    lines = _create_reader(spark, ".csv").text(folder, lineSep="\n")
    large_file_lines = lines.filter(F.col("_metadata.file_size") > above_bytes)
    chunks = group_lines_into_chunks(
        _filter_dataset_and_run(large_file_lines, folder, dataset, run_id)
    )
    chunks_with_path = chunks.withColumn(
        "path", folders.relative_path(spark, folder, F.col("uri"))
    )
    return parse_chunk_records(folders.with_file_metadata(chunks_with_path), _ORIGIN)


def _read_parquet_records(
    spark: SparkSession, folder: str, dataset: Dataset, run_id: RunIds
) -> DataFrame:
    schema = cleaning.clean_schema(dataset)
    df = _filter_dataset_and_run(
        _create_reader(spark, ".parquet").schema(schema).parquet(folder),
        folder,
        dataset,
        run_id,
    )
    position = F.col("_metadata.row_index")
    fields = _to_text_array(map(text_of, schema))
    return df.select(*_ORIGIN, position.alias("position"), fields.alias("fields"))


def _create_reader(spark: SparkSession, suffix: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")


def _filter_dataset_and_run(
    df: DataFrame, folder: str, dataset: Dataset, run_id: RunIds
) -> DataFrame:
    """Filter a scan to the given dataset and runs. Other files are pruned without being opened."""
    path = folders.relative_path(df.sparkSession, folder).alias("path")
    return filter_runs(
        filter_dataset(
            folders.with_file_metadata(df.select("*", "_metadata", path)), dataset
        ),
        run_id,
    )


def _to_text_array(values: Iterable[Column | str]) -> Column:
    return F.array(*(F.coalesce(value, F.lit("")) for value in values))
