"""Read folders of input files into the same schema as the file tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger import filesystem
from pointledger.datasets import DATASETS
from pointledger.operators.frames import create_local_df, union_by_name
from pointledger.session import new_scratch_path

# Files above this size are split across tasks. The rest are decoded by the task that reads them.
LARGE_FILE_BYTES = 1 << 20
BATCH_BYTES = 32 << 30
# By default, a file stream skips new files more than a week older than the latest it has seen.
MAX_FILE_AGE = "36500d"

_FILE_SCHEMA = "path string, size bigint, content binary"
# Spark writes an empty run ID to the Hive default partition.
_RUN_PARTITION_PATTERN = r"(?:^|/)run_id=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/"
_RUN_TIMESTAMP_PATTERN = r"\d{4}(?:-\d\d){5}"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_id, path, size, content, spread` for every file under `folder`.

    `path` is relative to the folder and `file_id` is its hash, so IDs are stable across runs.
    Filters on any column except `content` are pushed down before files are opened. A hidden folder,
    such as one left by an unfinished write, is listed as one entry whose path ends in a slash.
    """
    return _with_file_id(
        union_by_name(
            [
                _select_file_columns(_load_binary_files(spark, folder), folder),
                _read_unscanned_files(spark, folder),
            ]
        )
    )


def watch_folder(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream each new file once, excluding those covered by `read_empty_and_hidden_files`."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(folder)
    )
    return _with_file_id(_select_file_columns(files, folder))


def read_empty_and_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `read_folder` rows for empty and hidden files, which Spark's readers skip."""
    return _with_file_id(_read_unscanned_files(spark, folder))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files of known datasets as text via `read_folder`, adding `dataset` and `run_id`."""
    content_without_bom = F.regexp_replace(F.col("content").cast("string"), r"^﻿", "")
    files = with_file_metadata(read_folder(spark, folder)).filter(is_data_file(".csv"))
    return files.withColumn("content", content_without_bom)


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add `file_id`, `dataset` and `run_id`, derived from the relative `path`.

    `dataset` is the dataset whose name is a case-insensitive prefix of the path, as in
    `loyalty/a.csv` or `Purchases_May.csv`, or null if none matches. `run_id` comes from a `run_id=`
    partition folder, falling back to the run timestamp in the path, then to an empty string.
    """
    path = F.col("path")
    dataset = F.coalesce(
        *(F.when(F.lower(path).startswith(d.name), d.name) for d in DATASETS)
    )
    run_id = F.when(
        path.rlike(_RUN_PARTITION_PATTERN),
        _percent_decode(F.regexp_extract(path, _RUN_PARTITION_PATTERN, 1)),
    )
    run_id = run_id.otherwise(F.regexp_extract(path, _RUN_TIMESTAMP_PATTERN, 0))
    return files.withColumns(
        {"file_id": F.xxhash64(path), "dataset": dataset, "run_id": run_id}
    )


def is_data_file(*suffixes: str) -> Column:
    """Check whether a `with_file_metadata` row has a known dataset and one of the given suffixes."""
    suffix = F.regexp_extract("path", r"\.[^./]*\z", 0)
    return suffix.isin(*suffixes) & F.col("dataset").isNotNull()


def relative_path(
    spark: SparkSession, folder: str, uri: Column | None = None
) -> Column:
    """Return the path of `uri` relative to `folder`. `uri` defaults to the row's source file."""
    prefix = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    uri = F.regexp_replace(
        F.col("_metadata.file_path") if uri is None else uri, ":///", ":/"
    )
    return F.substr(_percent_decode(uri), F.lit(len(prefix) + 1))


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _load_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _select_file_columns(files: DataFrame, folder: str) -> DataFrame:
    filesystem.require_decodable_filenames(files.sparkSession, folder)
    path = relative_path(files.sparkSession, folder)
    return files.select(
        path.alias("path"), F.col("_metadata.file_size").alias("size"), "content"
    )


def _read_unscanned_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read empty files, which Spark lists but never scans, and hidden files, which it never lists."""
    files = _load_binary_files(spark, folder)
    listed = filesystem.list_input_files(files)
    listed = listed.select(relative_path(spark, folder, F.col("uri")).alias("path"))
    empty_files = listed.join(_select_file_columns(files, folder), "path", "left_anti")
    empty_files = empty_files.withColumns({"size": F.lit(0), "content": F.lit(b"")})
    return union_by_name([empty_files, _read_hidden_files(spark, folder)])


def _read_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read hidden files from scratch copies, since Spark skips names that start with `_` or `.`."""
    entries = filesystem.list_hidden_entries(spark, folder)
    empty_entries = create_local_df(
        spark, [(path, 0, b"") for path, size in entries if not size], _FILE_SCHEMA
    )
    if not (paths := [path for path, size in entries if size]):
        return empty_entries
    scratch_dir = new_scratch_path(spark)
    for index, path in enumerate(paths):
        filesystem.copy(spark, f"{folder}/{path}", f"{scratch_dir}/{index}")
    original_path = F.lit(paths)[F.col("path").cast("int")]
    return union_by_name(
        [
            empty_entries,
            _select_file_columns(
                _load_binary_files(spark, scratch_dir), scratch_dir
            ).withColumn("path", original_path),
        ]
    )


def _with_file_id(files: DataFrame) -> DataFrame:
    is_large = F.col("size") > LARGE_FILE_BYTES
    return files.select(
        F.xxhash64("path").alias("file_id"), "*", is_large.alias("spread")
    )
