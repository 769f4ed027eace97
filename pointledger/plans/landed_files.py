"""Jobs that process landing zone CSV files, whose headers may differ from file to file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import ALL_FIELDS, DATASETS, Dataset
from pointledger.functions.money import total
from pointledger.functions.parsing import null_if_missing
from pointledger.operators import cleaning, headers, profiling, staging, validation
from pointledger.operators.frames import (
    union_datasets,
    look_up,
    filter_dataset,
    union_by_name,
)
from pointledger.plans.loading import report_ignored
from pointledger.plans.summaries import publish_summary
from pointledger.session import concurrently, materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.csv_text import parse_csv_records, data_records
from pointledger.sources.tables import (
    has_table,
    list_files,
    filter_runs,
    read_csv_files,
)

RECORD = ["file_id", "record_no"]

_TABLE = "landing_files"
_FILE = ["file_id", "dataset", "run_id"]


def read_landed_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files into one table by column name; unknown columns become `name=value` extras."""
    records = data_records(_read_landed_files(spark, input_dir))
    lineage_cols = [*RECORD, "dataset"]

    def format_extra(extra: Column) -> Column:
        return F.concat_ws(
            "", extra["name"], F.lit("="), null_if_missing(extra["value"])
        )

    return headers.select_fields_by_name(records, ALL_FIELDS, keep=lineage_cols).select(
        *lineage_cols,
        *(
            null_if_missing(F.col(field.column)).alias(field.column)
            for field in ALL_FIELDS
        ),
        F.transform("extras", format_extra).alias("extras"),
    )


def infer_csv_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    return profiling.infer_types(
        parse_csv_records(_read_landed_files(spark, input_dir))
    )


def header_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each header layout, the runs it appears in, and how it differs from the schema."""
    return headers.summarize_header_layouts(
        parse_csv_records(_read_landed_files(spark, input_dir))
    )


def validate_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate every file against its dataset's schema, and report findings per dataset and run.

    If `run_id` is set, only that run's files are read. If `strict` is set, any finding fails the
    job after the report is written.
    """
    lake = Lake(spark, output_root)
    with concurrently(spark) as submit:
        submit(_report_ignored_files, input_dir, lake, run_id)
        findings = _validate_files(
            _read_landed_files(spark, input_dir, run_id), lake, strict
        )
    return findings.select("file_id", "check_no", "dataset", "error")


def transform_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Clean all files, write the processed and error zones, and return each record's outcome.

    The outcome is `clean`, a reject reason, or `duplicate` for a purchase repeated within the
    same run. The processed files have the four columns that the bulk load expects.
    If `run_id` is set, only that run's files are read.
    """
    lake = Lake(spark, output_root)
    files = _read_landed_files(spark, input_dir, run_id)
    with concurrently(spark) as submit:
        submit(_report_ignored_files, input_dir, lake, run_id)
        futures = {
            dataset: submit(_clean_and_write, files, dataset, lake)
            for dataset in DATASETS
        }

    def get_outcomes(dataset: Dataset) -> DataFrame:
        return cleaning.with_outcome(
            futures[dataset].result(), dataset, RECORD, within=["run_id"]
        )

    is_clean = F.col("outcome") == "clean"
    return union_datasets(get_outcomes).select(
        *RECORD,
        "dataset",
        "run_id",
        "outcome",
        F.when(is_clean, F.col("parsed_time")).alias("event_time"),
        F.when(is_clean, F.col("amount")).alias("amount"),
    )


def landed_files_to_summary(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the CSV pipeline end to end: validate, clean, stage and publish.

    The summary covers all runs in the processed zone, including those from earlier calls. If
    `run_id` is set, only that run's files are read. If `strict` is set, any schema finding
    prevents publishing.
    """
    lake = Lake(spark, output_root)
    files = _read_landed_files(spark, input_dir, run_id)
    with concurrently(spark) as submit:
        submit(_report_ignored_files, input_dir, lake, run_id)
        submit(_validate_files, files, lake, strict)
        for dataset in DATASETS:
            submit(_clean_and_write, files, dataset, lake)
    with concurrently(spark) as submit:
        for dataset in DATASETS:
            schema = cleaning.clean_schema(dataset).add("run_id", "string")
            clean = lake.processed(dataset).read(schema)
            submit(
                lake.staging.replace,
                dataset.table,
                staging.stage(clean, dataset).drop("run_id"),
            )
            unstageable = staging.set_aside(clean, dataset)
            submit(
                lake.set_aside(dataset).report_runs,
                unstageable,
                filter_dataset(files, dataset),
            )
    return publish_summary(lake)


def enforce_landed_schemas(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine files that fail schema validation, stage the rest, and return row counts per file.

    Quarantined files are stored in full in `error/held_files` with their findings, and are
    excluded from deduplication. If `strict` is set, any finding fails the job after that report is
    written. The job also fails if the input folder has no CSV files. Either failure leaves staging
    unchanged.
    """
    lake = Lake(spark, output_root)
    files = _read_landed_files(spark, input_dir)
    with concurrently(spark) as submit:
        submit(_report_ignored_files, input_dir, lake, None)
        records = materialize(parse_csv_records(files.drop("path")))
    if not has_table(spark, input_dir, _TABLE) and records.isEmpty():
        raise FileNotFoundError(f"{input_dir} holds no file to load.")
    findings = materialize(validation.validate_csv_files(records))
    invalid_file_ids = findings.select("file_id").distinct()
    accepted = look_up(
        records.filter(F.col("record_no") > 0),
        invalid_file_ids,
        ["file_id"],
        "left_anti",
    )
    with concurrently(spark) as submit:
        submit(_quarantine_files, files, findings, lake)
        _report_findings(findings, files, lake, strict)
        futures = {
            d: submit(
                _stage_records,
                filter_dataset(accepted, d),
                filter_dataset(files, d),
                d,
                lake,
            )
            for d in DATASETS
        }
    return _count_rows_per_file(
        records, findings, union_datasets(lambda d: futures[d].result())
    )


def compact_landing_zone(
    spark: SparkSession, input_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Compact small files into a Parquet archive and return statistics for each partition.

    The archive is partitioned by dataset and run. It stores each record's file, position and
    fields; record 0 is the file's header.
    """
    path = Lake(spark, output_root).path("archive", "landing")
    partition_cols = ["dataset", "run_id"]
    records = parse_csv_records(_read_landed_files(spark, input_dir)).drop("header")
    compacted = records.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *RECORD
    )
    writer = compacted.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=partition_cols, compression="zstd")
    is_data = F.col("record_no") > 0
    return (
        spark.read.schema(records.schema)
        .parquet(path)
        .fillna({"run_id": ""})
        .groupBy(*partition_cols)
        .agg(
            F.count_if(~is_data).alias("source_files"),
            F.count_if(is_data).alias("data_records"),
            total(F.when(is_data, F.size("fields"))).alias("fields"),
            total(F.when(is_data, F.length(F.concat_ws("", "fields")))).alias(
                "characters"
            ),
        )
    )


def _read_landed_files(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    return read_csv_files(spark, input_dir, _TABLE, run_id)


def _report_ignored_files(input_dir: str, lake: Lake, run_id: str | None) -> None:
    report_ignored(
        filter_runs(list_files(lake.spark, input_dir, _TABLE), run_id), lake, _TABLE
    )


def _rebalance_by_run(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "run_id")


def _validate_files(files: DataFrame, lake: Lake, strict: bool) -> DataFrame:
    findings = materialize(validation.validate_csv_files(parse_csv_records(files)))
    _report_findings(findings, files, lake, strict)
    return findings


def _report_findings(
    findings: DataFrame, files: DataFrame, lake: Lake, strict: bool
) -> None:
    with concurrently(lake.spark) as submit:
        for dataset in DATASETS:
            report = lake.errors("file_findings", dataset.name)
            submit(
                report.report_runs,
                _rebalance_by_run(filter_dataset(findings, dataset)),
                filter_dataset(files, dataset),
            )
    if strict:
        validation.raise_on_findings(findings)


def _quarantine_files(files: DataFrame, findings: DataFrame, lake: Lake) -> None:
    errors = F.sort_array(F.collect_list(F.struct("check_no", "error")))["error"]
    findings_by_file = findings.groupBy("file_id").agg(errors.alias("findings"))
    quarantined = files.select(*_FILE, "path", "content").join(
        findings_by_file, "file_id"
    )
    lake.errors("held_files", format="parquet").replace_runs(quarantined, files)


def _stage_records(
    records: DataFrame, files: DataFrame, dataset: Dataset, lake: Lake
) -> DataFrame:
    """Overwrite a dataset's staging table and quarantine, and return each record's outcome."""
    raw = headers.select_fields_by_name(
        records, dataset.fields, keep=[*RECORD, "run_id"]
    )
    validated = cleaning.validate_rows(raw, dataset)
    outcomes = materialize(
        staging.with_staging_outcome(validated, dataset, RECORD, within=["run_id"])
    )
    clean = cleaning.filter_valid_rows(
        outcomes.filter(F.col("outcome") != "duplicate"), dataset
    )
    clean = clean.select(*dataset.columns, "run_id")
    rejects = cleaning.rejected(outcomes).drop("outcome")
    unstageable = staging.set_aside(clean, dataset)
    with concurrently(lake.spark) as submit:
        submit(
            lake.staging.replace,
            dataset.table,
            staging.stage(clean, dataset).drop("run_id"),
        )
        submit(lake.rejects(dataset).replace_runs, _rebalance_by_run(rejects), files)
        submit(
            lake.set_aside(dataset).replace_runs, _rebalance_by_run(unstageable), files
        )
    return outcomes.select("file_id", "run_id", "outcome", "reject_reason")


def _count_rows_per_file(
    records: DataFrame, findings: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count records, findings and outcomes per file in a single aggregation."""
    outcome = F.col("outcome")
    by_file = union_by_name(
        [records.select(*_FILE, "record_no"), findings, outcomes]
    ).groupBy(*_FILE)
    return by_file.agg(
        F.when(F.count("error") > 0, "held").otherwise("admitted").alias("status"),
        F.count("error").cast("int").alias("findings"),
        F.count_if(F.col("record_no") > 0).alias("data_records"),
        F.count("reject_reason").alias("rejected_rows"),
        F.count_if(outcome == "duplicate").alias("duplicate_rows"),
        F.count_if(outcome == "set_aside").alias("unfit_rows"),
        F.count_if(outcome == "staged").alias("staged_rows"),
    )


def _clean_and_write(files: DataFrame, dataset: Dataset, lake: Lake) -> DataFrame:
    """Write a dataset's clean rows and rejects, and return all records with validation results."""
    files = filter_dataset(files, dataset)
    records = headers.select_fields_by_name(
        data_records(files), dataset.fields, keep=[*RECORD, "run_id"]
    )
    validated = materialize(cleaning.validate_rows(records, dataset))
    with concurrently(lake.spark) as submit:
        clean = cleaning.select_clean_values(validated, dataset, within=["run_id"])
        submit(lake.processed(dataset).replace_runs, _rebalance_by_run(clean), files)
        submit(
            lake.rejects(dataset).replace_runs,
            _rebalance_by_run(cleaning.rejected(validated)),
            files,
        )
    return validated
