"""Zone tables partitioned by run id: each run adds a partition, and a retry overwrites only it."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from pointledger import filesystem
from pointledger.datasets import COLUMN_TO_HEADER
from pointledger.functions.parsing import EXACT_NUMBER
from pointledger.session import cached, concurrently

# Run ids are generated from the run's start time.
RUN_ID_FORMAT = "%Y-%m-%d-%H-%M-%S"

# Write standard, lossless CSV. Spark's defaults trim whitespace and escape with a backslash.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null sentinel that never occurs, an empty field reads as null and "" as an empty string.
CSV_READ_OPTIONS = CSV_WRITE_OPTIONS | {"multiLine": True, "nullValue": "\0null\0"}

# Multiline CSV is not splittable, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 2_000_000

# Characters that Spark percent-encodes in partition directory names.
_UNSAFE_PARTITION_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def new_run_id() -> str:
    return datetime.now().strftime(RUN_ID_FORMAT)


def run_partition_name(run_id: str) -> str:
    escaped_id = _UNSAFE_PARTITION_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", run_id
    )
    return f"run_id={escaped_id or '__HIVE_DEFAULT_PARTITION__'}"


def text_of(field: StructField) -> Column:
    """Format a column as a string: plain-notation numbers without trailing zeros, arrays as JSON."""
    value = F.col(field.name)
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, ArrayType):
        return F.when(F.size(value) > 0, F.to_json(value))
    if field.dataType == DoubleType():
        decimal_strings = (
            value.try_cast(dtype).cast("string")
            for dtype in (EXACT_NUMBER, "decimal(38,0)")
        )
        return F.coalesce(
            F.when(
                text.contains("E"), _strip_trailing_zeros(F.coalesce(*decimal_strings))
            ),
            text,
        )
    return _strip_trailing_zeros(text) if field.dataType == EXACT_NUMBER else text


def _strip_trailing_zeros(number: Column) -> Column:
    return F.regexp_replace(number, r"(?:\.|(\.\d*[1-9]))0*\z", "$1")


def format_for_csv(
    df: DataFrame, headings: Mapping[str, str] = COLUMN_TO_HEADER
) -> DataFrame:
    """Format all columns as strings for CSV output and rename them using `headings`."""
    return df.select(
        *(text_of(f).alias(headings.get(f.name, f.name)) for f in df.schema)
    )


def read_text(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headings: Mapping[str, str] = COLUMN_TO_HEADER,
) -> DataFrame:
    """Read CSV formatted by `format_for_csv` and cast the columns back to `schema`."""

    def parse_column(text: Column, field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType):
            return F.coalesce(F.from_json(text, field.dataType), F.array())
        return text.cast(field.dataType)

    string_schema = StructType(
        [StructField(headings.get(n, n), StringType()) for n in schema.names]
    )
    raw_df = spark.read.schema(string_schema).options(**CSV_READ_OPTIONS).csv(path)
    return raw_df.select(
        *(
            parse_column(F.col(s.name), f).alias(f.name)
            for s, f in zip(string_schema, schema)
        )
    )


def _collect_run_ids(df: DataFrame) -> set[str]:
    return {row.run_id for row in df.select("run_id").distinct().collect()}


@dataclass(frozen=True)
class ZoneTable:
    """A table stored as `csv` or `parquet` under `<path>/run_id=<run>/`."""

    spark: SparkSession
    path: str
    format: str = "csv"
    rows_per_file: int = ROWS_PER_FILE

    def has_run(self, run_id: str) -> bool:
        return filesystem.exists(
            self.spark, f"{self.path}/{run_partition_name(run_id)}"
        )

    def replace_run(self, df: DataFrame, run_id: str) -> None:
        """Overwrite one run's partition. An empty `df` produces a header-only file."""
        self._writer(df).save(f"{self.path}/{run_partition_name(run_id)}")

    def report_run(self, df: DataFrame, run_id: str) -> None:
        """Like `replace_run`, but skip the write if `df` is empty and no stale report exists."""
        with cached(df) as findings_df:
            if not findings_df.isEmpty() or self.has_run(run_id):
                self.replace_run(findings_df.hint("rebalance"), run_id)

    def replace_runs(self, df: DataFrame, source_df: DataFrame) -> None:
        """Like `report_runs`, but write a header for an empty table so any tool can read it."""
        self.report_runs(df, source_df)
        self._keep_readable(df, source_df)

    def replace_runs_by_one_file(self, df: DataFrame, source_df: DataFrame) -> None:
        """Like `replace_runs`, but write a single file per run for consumers that require it.

        CSV part files are written in parallel, then concatenated by the file system under one
        header. For Parquet, or if concat is unsupported, each run is written by a single task.
        """
        existing_partitions = set(self._run_folders(self.path))
        with filesystem.work_folder(self.spark, self.path) as work_dir:
            if self.format != "csv" or not filesystem.can_concat(self.spark, work_dir):
                replace(self, rows_per_file=0).replace_runs(
                    df.repartition("run_id"), source_df
                )
                return
            merged_files = self._joined_runs(df, work_dir)
            with concurrently(self.spark) as submit:
                for partition_name, file_path in merged_files.items():
                    submit(
                        self._put_in_place,
                        df,
                        file_path,
                        f"{self.path}/{partition_name}",
                    )
        if untouched_partitions := existing_partitions - set(merged_files):
            for run_id in _collect_run_ids(source_df):
                if run_partition_name(run_id) in untouched_partitions:
                    self._clear(df, run_id)
        self._keep_readable(df, source_df)

    def report_runs(self, df: DataFrame, source_df: DataFrame) -> None:
        """Write `df` partitioned by `run_id`, overwriting only the runs present in `source_df`.

        `source_df` is the input that `df` was derived from. It identifies runs that no longer
        have any rows, which a dynamic partition overwrite alone would leave stale.
        """
        existing_names = set(filesystem.list_names(self.spark, self.path))
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run_id").save(self.path)
        retried_ids = (
            {
                run
                for run in _collect_run_ids(source_df)
                if run_partition_name(run) in existing_names
            }
            if existing_names
            else None
        )
        if retried_ids:
            for run_id in retried_ids - _collect_run_ids(df):
                self._clear(df, run_id)

    def read(self, schema: StructType) -> DataFrame:
        """Read all runs. `schema` is the schema of the DataFrame passed to `replace_runs`."""
        df = self._read(self.path, schema)
        return df.withColumn("run_id", F.coalesce("run_id", F.lit("")))

    def read_run(self, schema: StructType, run_id: str) -> DataFrame:
        return self._read(f"{self.path}/{run_partition_name(run_id)}", schema)

    def _joined_runs(self, df: DataFrame, work_dir: str) -> dict[str, str]:
        """Build one file per run under `work_dir` and return the paths keyed by partition name."""

        def list_part_files(directory: str) -> list[str]:
            names = filesystem.list_names(self.spark, directory)
            return [f"{directory}/{name}" for name in names if name.startswith("part-")]

        def concat_part_files(directory: str) -> str:
            filesystem.copy(self.spark, header_path, f"{directory}/header")
            source_paths = [f"{directory}/header", *list_part_files(directory)]
            filesystem.concat(self.spark, source_paths, f"{directory}/joined")
            return f"{directory}/joined"

        self._write_header(df, f"{work_dir}/header")
        [header_path] = list_part_files(f"{work_dir}/header")
        writer = self._writer(df.hint("rebalance", "run_id")).option("header", False)
        writer.partitionBy("run_id").save(runs_dir := f"{work_dir}/runs")
        with concurrently(self.spark) as submit:
            futures = {
                name: submit(concat_part_files, f"{runs_dir}/{name}")
                for name in self._run_folders(runs_dir)
            }
        return {name: future.result() for name, future in futures.items()}

    def _put_in_place(self, df: DataFrame, file_path: str, partition_dir: str) -> None:
        """Move a file into its partition. On retry, clear it first via a header-only overwrite."""
        if filesystem.exists(self.spark, partition_dir):
            existing_names = filesystem.list_names(self.spark, partition_dir)
            self._write_header(df, partition_dir)
            new_names = set(
                filesystem.list_names(self.spark, partition_dir)
            ).difference(existing_names)
            [header_name] = (name for name in new_names if name.startswith("part-"))
            fs, header_path = filesystem.resolve_path(
                self.spark, f"{partition_dir}/{header_name}"
            )
            fs.delete(header_path, False)
        filesystem.move(
            self.spark, file_path, f"{partition_dir}/part-00000-{uuid.uuid4()}.csv"
        )

    def _write_header(self, df: DataFrame, path: str) -> None:
        self._writer(df.drop("run_id").limit(0)).save(path)

    def _run_folders(self, path: str) -> list[str]:
        names = filesystem.list_names(self.spark, path)
        return [name for name in names if name.startswith("run_id=")]

    def _keep_readable(self, df: DataFrame, source_df: DataFrame) -> None:
        if not self._run_folders(self.path):
            self._clear(df, source_df.agg(F.max("run_id")).first()[0] or "")

    def _clear(self, df: DataFrame, run_id: str) -> None:
        self.replace_run(df.drop("run_id").limit(0), run_id)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        if self.format == "csv":
            return read_text(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _writer(self, df: DataFrame):
        is_csv = self.format == "csv"
        writer = (
            format_for_csv(df).write.options(**CSV_WRITE_OPTIONS)
            if is_csv
            else df.write
        )
        writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        return writer.format(self.format).mode("overwrite")
