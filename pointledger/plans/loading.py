"""Jobs that load the typed staging tables from processed CSV files or raw rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS, Dataset
from pointledger.functions.money import coalesce_zero, total
from pointledger.operators import cleaning, staging
from pointledger.operators.frames import (
    union_datasets,
    filter_dataset,
    materialize_for_join,
    create_local_df,
    union_by_name,
)
from pointledger.plans.summaries import publish_summary
from pointledger.session import concurrently, materialize
from pointledger.sinks.increments import IncrementalTable
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.zones import new_run_id
from pointledger.sources import processed
from pointledger.sources.csv_text import data_records
from pointledger.sources.tables import (
    RunIds,
    has_table,
    list_files,
    filter_runs,
    read_csv_files,
    read_raw,
    read_table,
)

log = logging.getLogger(__name__)

_HISTORY = """file_id bigint, dataset string, run_id string, digest string, status string,
    rows_loaded bigint"""
_CONTENT = ["dataset", "digest"]


def load_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every record that would make its file fail the staging load, with the invalid field."""
    invalid_records = _find_invalid_records(_read_processed_files(spark, input_dir))
    return invalid_records.select(
        "file_id", "record_no", "dataset", "fault", "field_text"
    )


def bulk_load_staging(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite both staging tables with the processed files, and return the staged rows."""
    lake = Lake(spark, output_root)
    bulk_load(input_dir, lake, run_id)
    return union_datasets(lake.staged)


def load_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite both staging tables with the processed files, then publish the summary."""
    lake = Lake(spark, output_root)
    bulk_load(input_dir, lake, run_id)
    return publish_summary(lake)


def preview_staged_purchases(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return up to `rows` staged purchases to spot-check a load."""
    return read_table(spark, data_dir, "staged_purchases").limit(rows)


def load_files_once(
    spark: SparkSession, input_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Backfill earlier runs, then load all files incrementally, and return the load history.

    The second load receives every file but skips those already in the load history.
    """
    files = _read_processed_files(spark, input_dir)
    loader = IncrementalLoader(Lake(spark, output_root))
    report_ignored(
        list_files(spark, input_dir, processed.TABLE), loader.lake, processed.TABLE
    )
    latest_run = files.agg(F.max("run_id")).first()[0]
    loader.load(files.filter(F.col("run_id") < F.lit(latest_run)))
    loader.load(files)
    return loader.latest().select(
        "file_id", "dataset", "run_id", "status", "rows_loaded"
    )


def raw_rows_to_summary(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Rebuild quarantine, staging and the published summary from the raw rows of all runs.

    Row counts by outcome are logged and written to `reports/row_counts`.
    """
    lake = Lake(spark, output_root)
    with concurrently(spark) as submit:
        futures = [
            submit(_rebuild_staging, read_raw(spark, data_dir, d), d, lake)
            for d in DATASETS
        ]
    with concurrently(spark) as submit:
        submit(
            _report_counts, union_by_name(future.result() for future in futures), lake
        )
        return publish_summary(lake)


def bulk_load(
    input_dir: str,
    lake: Lake,
    run_id: str | None = None,
    keep: Sequence[str] = (),
    stream_all: bool = False,
) -> dict[Dataset, DataFrame]:
    """Load the files of one or all runs by column position; each file is all-or-nothing.

    Failed and ignored files are reported in the error zone. A folder or run with no files to load
    is assumed to be a mistake: it raises `FileNotFoundError` and leaves staging unchanged. Returns
    the staging tables as written; `keep` lists extra file columns to include, such as `run_id`.
    """
    spark = lake.spark
    run_files = filter_runs(
        list_files(spark, input_dir, processed.TABLE, processed.SUFFIXES), run_id
    )
    is_full_table_load = run_id is None and has_table(spark, input_dir, processed.TABLE)
    with concurrently(spark) as submit:
        parse_futures = {
            d: submit(parse_files, input_dir, lake, d, run_id, stream_all)
            for d in DATASETS
        }
        submit(report_ignored, run_files, lake, processed.TABLE)
        if not is_full_table_load and run_files.filter("NOT ignored").isEmpty():
            raise FileNotFoundError(f"{input_dir} holds no file to load.")

    def stage_dataset(dataset: Dataset) -> DataFrame:
        valid_records = filter_valid_file_records(parse_futures[dataset].result())
        return lake.staging.replace(
            dataset.table, valid_records.select(*keep, *dataset.columns)
        )

    failed = union_datasets(
        lambda dataset: failed_files(parse_futures[dataset].result())
    )
    with concurrently(spark) as submit:
        submit(lake.errors("failed_files").report_runs, failed, run_files)
        load_futures = {dataset: submit(stage_dataset, dataset) for dataset in DATASETS}
    return {dataset: future.result() for dataset, future in load_futures.items()}


def parse_files(
    input_dir: str,
    lake: Lake,
    dataset: Dataset,
    run_id: RunIds = None,
    stream_all: bool = False,
) -> DataFrame:
    """Parse a dataset's processed records by position and materialize them with their `fault`."""
    records = processed.read_processed_records(
        lake.spark, input_dir, dataset, run_id, stream_all
    )
    return materialize(
        staging.parse_fields_by_position(records, dataset).drop("fields", "field_text")
    )


def filter_valid_file_records(records: DataFrame) -> DataFrame:
    """Keep only the records from files with no invalid records."""
    invalid_file_ids = (
        records.filter(F.col("fault").isNotNull()).select("file_id").distinct()
    )
    return records.join(materialize_for_join(invalid_file_ids), "file_id", "left_anti")


def failed_files(records: DataFrame) -> DataFrame:
    """Return each failed file with its error count, first error and that error's record number."""
    file_errors = (
        records.filter(F.col("fault").isNotNull())
        .groupBy("file_id", "run_id", "path")
        .agg(
            F.count("*").alias("faults"),
            F.min(F.struct("position", "fault")).alias("first"),
        )
    )
    file_cols = ["file_id", "run_id", "path", "faults"]
    return (
        records.select("file_id", "position")
        .join(materialize_for_join(file_errors), "file_id")
        .groupBy(*file_cols, "first.fault")
        .agg(
            F.count_if(F.col("position") <= F.col("first.position")).alias("record_no")
        )
        .select(*file_cols, "record_no", "fault")
    )


def report_ignored(files: DataFrame, lake: Lake, kind: str) -> None:
    """Report the ignored entries from `list_files`, so that no file is skipped silently."""
    lake.errors("ignored", kind).report_runs(
        files.filter("ignored").drop("ignored"), files
    )


class IncrementalLoader:
    """Appends each file to staging exactly once, using a persistent load history.

    A load writes its rows first and commits them by writing its history last. Rows from an
    interrupted load are therefore never visible, and the next load overwrites them. A file that is
    redelivered with different content is revalidated and replaces its earlier version.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.history = lake.increments("incremental_staging/load_history", _HISTORY)

    def load(self, files: DataFrame) -> None:
        """Load new files, recording each as `failed`, `repeated` (duplicate content) or `loaded`."""
        spark = self.lake.spark
        increment = self.history.next_number()
        latest_entries = self.latest()
        digest = F.sha2("content", 256).alias("digest")
        versions = materialize(files.select("file_id", "dataset", "run_id", digest))
        changed = versions.join(latest_entries, ["file_id", "digest"], "left_anti")
        unchanged = latest_entries.join(changed, "file_id", "left_anti")
        loaded_digests = unchanged.filter(F.col("status") == "loaded").select(*_CONTENT)
        # Reprocess duplicates whose original file changed, as their content is no longer loaded.
        orphans = unchanged.filter(F.col("status") == "repeated").join(
            loaded_digests, _CONTENT, "left_anti"
        )
        pending = materialize(
            union_by_name([changed, versions.join(orphans, "file_id", "left_semi")])
        )

        def parse_pending(dataset: Dataset) -> DataFrame:
            records = data_records(
                filter_dataset(files.join(pending, "file_id", "left_semi"), dataset)
            )
            parsed = staging.parse_fields_by_position(records, dataset)
            return materialize(parsed.select("file_id", "fault", *dataset.columns))

        with concurrently(spark) as submit:
            parse_futures = {
                dataset: submit(parse_pending, dataset) for dataset in DATASETS
            }
        records = union_datasets(lambda dataset: parse_futures[dataset].result())
        new_entries = materialize(
            _build_history_entries(pending, records, loaded_digests)
        )
        files_to_load = new_entries.filter(F.col("status") == "loaded")
        with concurrently(spark) as submit:
            for dataset in DATASETS:
                rows = (
                    parse_futures[dataset]
                    .result()
                    .join(files_to_load, "file_id", "left_semi")
                )
                submit(self._staging(dataset).put, rows, increment)
        self.history.put(new_entries, increment)

    def latest(self) -> DataFrame:
        """Return the latest history entry for each file, with its `increment`."""
        history = self.history.read()
        latest_increments = history.groupBy("file_id").agg(
            F.max("increment").alias("increment")
        )
        return history.join(latest_increments, ["file_id", "increment"], "left_semi")

    def staged(self, dataset: Dataset) -> DataFrame:
        """Return the committed rows from the latest version of each file."""
        committed = self._staging(dataset).read(self.history.numbers())
        current = committed.join(self.latest(), ["file_id", "increment"], "left_semi")
        return current.select(*dataset.columns)

    def _staging(self, dataset: Dataset) -> IncrementalTable:
        schema = dataset.staging_schema.add("file_id", "long")
        return self.lake.increments(f"incremental_staging/{dataset.table}", schema)


def _read_processed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_csv_files(spark, input_dir, processed.TABLE)


def _find_invalid_records(files: DataFrame) -> DataFrame:
    parsed = union_datasets(
        lambda d: staging.parse_fields_by_position(
            data_records(filter_dataset(files, d)), d
        )
    )
    return parsed.filter(F.col("fault").isNotNull())


def _build_history_entries(
    files: DataFrame, records: DataFrame, loaded_digests: DataFrame
) -> DataFrame:
    counts_by_file = records.groupBy("file_id").agg(
        F.count("*").alias("records"), F.count("fault").alias("faults")
    )
    originals = (
        files.groupBy(*_CONTENT)
        .agg(F.min(F.struct("run_id", "file_id")).alias("first"))
        .join(loaded_digests, _CONTENT, "left_anti")
        .select("first.file_id", F.lit(True).alias("is_original"))
    )
    status = F.when(F.col("faults") > 0, "failed").when(F.col("is_original"), "loaded")
    return (
        files.join(counts_by_file, "file_id", "left")
        .join(originals, "file_id", "left")
        .withColumn("status", status.otherwise("repeated"))
        .withColumn(
            "rows_loaded",
            coalesce_zero(F.when(F.col("status") == "loaded", F.col("records"))),
        )
    )


def _rebuild_staging(raw: DataFrame, dataset: Dataset, lake: Lake) -> DataFrame:
    """Overwrite a dataset's staging table and quarantine, and return row counts by outcome.

    Rows are validated only once. Counts are read back from storage, because task metrics would
    double-count retried tasks.
    """
    validated = materialize(
        staging.clear_parsed_text(cleaning.validate_rows(raw, dataset), dataset)
    )
    with concurrently(lake.spark) as submit:
        clean = cleaning.select_clean_values(validated, dataset)
        submit(lake.staging.replace, dataset.table, staging.stage(clean, dataset))
        quarantined = staging.get_quarantine_rows_from_validated(validated, dataset)
        submit(lake.rejects(dataset).replace_runs, quarantined, validated)
    is_unstageable = F.col("reject_reason").startswith(staging.UNSTAGEABLE_PREFIX)
    quarantine_counts = (
        lake.rejects(dataset)
        .read(quarantined.schema)
        .groupBy("run_id")
        .agg(
            F.count_if(~is_unstageable).alias("rejected"),
            F.count_if(is_unstageable).alias("unfit"),
        )
    )
    counts_by_run = (
        validated.groupBy("run_id").count().join(quarantine_counts, "run_id", "left")
    )
    counts = counts_by_run.agg(
        *(total(name).alias(name) for name in ("count", "rejected", "unfit"))
    )
    input_count, rejected_count, unstageable_count = (
        F.col(name) for name in counts.columns
    )
    staged_count = lake.staged(dataset).select(F.count("*")).scalar()
    return counts.select(
        F.lit(dataset.name).alias("dataset"),
        input_count.alias("input_rows"),
        rejected_count.alias("rejected_rows"),
        unstageable_count.alias("set_aside_rows"),
        staged_count.alias("staged_rows"),
        (input_count - rejected_count - unstageable_count - staged_count).alias(
            "duplicate_rows"
        ),
    )


def _report_counts(counts: DataFrame, lake: Lake) -> None:
    counts_by_dataset = counts.collect()
    log.info("Row counts: %s", [row.asDict() for row in counts_by_dataset])
    report = create_local_df(lake.spark, counts_by_dataset, counts.schema)
    lake.report("row_counts").replace_run(report, new_run_id())
