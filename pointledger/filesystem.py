"""File and directory utilities built on the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _file_name_encoding(spark: SparkSession) -> str:
    return spark._jvm.System.getProperty("sun.jnu.encoding")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under `path` and their total size in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`, without copying the list out of the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def list_hidden_entries(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Return the relative path and size of each entry under `folder` that Spark treats as hidden.

    Directory paths end with a slash.
    """
    fs, _ = resolve_path(spark, folder)
    prefix = qualify_path(spark, folder).rstrip("/") + "/"

    def glob_status(pattern: str):
        return fs.globStatus(resolve_path(spark, pattern)[1]) or []

    entries, level_glob = [], prefix
    while len(glob_status(f"{level_glob}*")):
        for status in glob_status(f"{level_glob}[_.]*"):
            path = status.getPath().toString().removeprefix(prefix)
            *parents, name = path.split("/")
            if _is_hidden(name) and not any(map(_is_hidden, parents)):
                entries.append(
                    (path, status.getLen()) if status.isFile() else (f"{path}/", 0)
                )
        level_glob += "*/"
    return entries


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def require_decodable_filenames(spark: SparkSession, folder: str) -> None:
    """Raise `OSError` if a local directory has files that the JVM would silently fail to list.

    This affects non-ASCII file names when Spark was started without a UTF-8 locale.
    """
    scheme, _, local_path = qualify_path(spark, folder).partition(":")
    if scheme == "file" and _file_name_encoding(spark) != "UTF-8":
        for path in Path(local_path).rglob("*"):
            if not path.name.isascii():
                raise OSError(f"Spark cannot see {path}. Start it with LC_ALL=C.UTF-8.")


def copy(spark: SparkSession, source: str, target: str) -> None:
    copy_args = *resolve_path(spark, source), *resolve_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system, creating the target's parent directory if needed."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory under `parent` and delete it on exit."""
    folder = f"{parent}/.work-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def can_concat(spark: SparkSession, folder: str) -> bool:
    """Check whether files under an existing directory can be concatenated.

    HDFS does not support concatenating encrypted files.
    """
    fs, hadoop_path = _resolve_raw_path(spark, folder)
    supports_concat = fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")
    return supports_concat and not fs.getFileStatus(hadoop_path).isEncrypted()


def concat(spark: SparkSession, sources: list[str], target: str) -> None:
    """Concatenate files from one directory into a new file in that directory.

    Some file systems delete the source files.
    """
    fs, target_path = _resolve_raw_path(spark, target)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for i, source in enumerate(sources):
        source_paths[i] = path_class(source)
    fs.createNewFile(target_path)
    fs.concat(target_path, source_paths)


def _resolve_raw_path(spark: SparkSession, path: str):
    """Like `resolve_path`, but bypass the checksum layer that prevents concat on local files."""
    fs, hadoop_path = resolve_path(spark, path)
    if (uri := fs.getUri()).getScheme() == "file":
        fs = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
        fs.initialize(uri, spark._jsc.hadoopConfiguration())
    return fs, hadoop_path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)
