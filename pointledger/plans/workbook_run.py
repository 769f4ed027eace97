"""End-to-end workbook pipeline: extract, validate, clean, stage and summarise."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger import filesystem
from pointledger.datasets import ALL_FIELDS, DATASETS, Dataset
from pointledger.functions.parsing import null_if_missing
from pointledger.operators import cleaning, headers, staging, summary, validation
from pointledger.operators.frames import union_datasets, union_by_name
from pointledger.plans.summaries import publish_summary
from pointledger.session import cached, concurrently
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.warehouse import SUMMARY_TABLE
from pointledger.sinks.zones import new_run_id
from pointledger.sources import workbooks
from pointledger.sources.tables import read_workbook_files

log = logging.getLogger(__name__)

STAGES = ("extract", "validate", "clean_loyalty", "clean_purchases", "load")


def workbooks_to_summary(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline on a directory of workbooks and return the published summary.

    Schema findings and unreadable files are reported in the error zone. With `strict`, any finding
    also fails the run before the load stage. Pass the id of an earlier run to resume it, skipping
    the stages it already completed.
    """
    run = WorkbookRun(
        read_workbook_files(spark, input_dir), Lake(spark, output_root), run_id
    )
    run.advance(strict=strict)
    return run.published()


def extract_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Route sheets to datasets by header, write their rows to the landing zone and return them."""
    run = WorkbookRun(
        read_workbook_files(spark, input_dir), Lake(spark, output_root), run_id
    )
    run.extract()
    value_cols = (
        null_if_missing(F.col(field.column)).alias(field.column) for field in ALL_FIELDS
    )
    return union_datasets(run.landed).select(
        *headers.SHEET_ROW_SCHEMA.names, "dataset", *value_cols
    )


def resume_stopped_run(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    stop_before: str = "clean_purchases",
) -> DataFrame:
    """Simulate recovery by stopping and resuming a run, then return the row counts per zone."""
    stopped_run = WorkbookRun(
        read_workbook_files(spark, input_dir), Lake(spark, output_root)
    )
    stopped_run.advance(stop_before)
    resumed_run = WorkbookRun(stopped_run.files, stopped_run.lake, stopped_run.run_id)
    resumed_run.advance()
    return resumed_run.stored_row_counts()


class WorkbookRun:
    """A resumable pipeline run over a set of workbook files.

    Each stage reads the stored output of the previous stage, overwrites its own output and writes
    a completion marker under `runs/`. Resuming therefore requires only the output root and run id.
    """

    def __init__(self, files: DataFrame, lake: Lake, run_id: str | None = None):
        self.files = files
        self.lake = lake
        self.spark = lake.spark
        self.run_id = run_id or new_run_id()

    def advance(self, stop_before: str | None = None, strict: bool = False) -> None:
        """Run the pending stages, up to but excluding `stop_before`."""
        progress_dir = self.lake.progress(self.run_id)
        requested_stages = (
            STAGES[: STAGES.index(stop_before)] if stop_before else STAGES
        )
        pending_stages = set(requested_stages) - set(
            filesystem.list_names(self.spark, progress_dir)
        )

        def run_stage(name: str, stage: Callable, *args) -> None:
            if name in pending_stages:
                stage(*args)
                filesystem.touch(self.spark, f"{progress_dir}/{name}")
                log.info("Run %s finished its stage %s", self.run_id, name)

        run_stage("extract", self.extract)
        with concurrently(self.spark) as submit:
            submit(run_stage, "validate", self.validate, strict)
            for dataset in DATASETS:
                submit(run_stage, f"clean_{dataset.name}", self.clean, dataset)
        run_stage("load", self.load)

    def extract(self) -> None:
        """Write routed rows to the landing zone and report files and sheets that yielded none."""
        sheet_rows_df = workbooks.read_sheet_rows(self.files).drop("kinds")
        with cached(sheet_rows_df) as cached_df, concurrently(self.spark) as submit:
            for dataset in DATASETS:
                routed_df = headers.get_routed_rows(cached_df, dataset)
                submit(self.lake.landing(dataset).replace_run, routed_df, self.run_id)
            unprocessed_df = headers.find_unprocessed_inputs(cached_df)
            submit(
                self.lake.errors("unused_inputs").replace_run,
                unprocessed_df,
                self.run_id,
            )

    def validate(self, strict: bool = False) -> None:
        """Report landed sheets whose columns do not match their dataset's schema."""
        findings_df = union_datasets(
            lambda d: validation.validate_landed_sheets(self.landed(d), d)
        )
        self.lake.errors("sheet_findings").report_run(findings_df, self.run_id)
        if strict:
            validation.raise_on_findings(findings_df)

    def clean(self, dataset: Dataset) -> None:
        """Split the landed rows between the processed zone and the error zone."""
        clean_sheet_rows(self.landed(dataset), dataset, self.lake, self.run_id)

    def load(self) -> None:
        """Overwrite both staging tables and then the summary.

        These tables are shared by all runs, so they are loaded in a single stage. Otherwise a
        resumed run could combine its own staging table with one overwritten by another run.
        """
        with concurrently(self.spark) as submit:
            for dataset in DATASETS:
                clean_df = self.processed(dataset)
                submit(
                    self.lake.staging.replace,
                    dataset.table,
                    staging.stage(clean_df, dataset),
                )
                oversized_df = staging.set_aside(clean_df, dataset)
                submit(
                    self.lake.set_aside(dataset).replace_run, oversized_df, self.run_id
                )
        publish_summary(self.lake)

    def landed(self, dataset: Dataset) -> DataFrame:
        return self.lake.landing(dataset).read_run(
            headers.routed_schema(dataset), self.run_id
        )

    def processed(self, dataset: Dataset) -> DataFrame:
        return self.lake.processed(dataset).read_run(
            cleaning.clean_schema(dataset), self.run_id
        )

    def rejected(self, dataset: Dataset) -> DataFrame:
        schema = headers.routed_schema(dataset).add("reject_reason", "string")
        return self.lake.rejects(dataset).read_run(schema, self.run_id)

    def published(self) -> DataFrame:
        return self.lake.production.read(SUMMARY_TABLE, summary.SCHEMA)

    def stored_row_counts(self) -> DataFrame:
        """Count the stored rows in each zone and table for a completed run."""
        count_dfs = [_count_zone_rows("published", "summary", self.published())]
        for dataset in DATASETS:
            count_dfs += [
                _count_zone_rows("landing", dataset.name, self.landed(dataset)),
                _count_zone_rows("processed", dataset.name, self.processed(dataset)),
                _count_zone_rows("error", dataset.name, self.rejected(dataset)),
                _count_zone_rows("staging", dataset.name, self.lake.staged(dataset)),
            ]
        return union_by_name(count_dfs)


def clean_sheet_rows(
    rows: DataFrame, dataset: Dataset, lake: Lake, run_id: str
) -> None:
    """Write a run's valid rows to the processed zone and its rejected rows to the error zone."""
    validated_df = cleaning.validate_rows(rows, dataset)
    with concurrently(lake.spark) as submit:
        submit(
            lake.processed(dataset).replace_run,
            cleaning.select_clean_values(validated_df, dataset),
            run_id,
        )
        submit(
            lake.rejects(dataset).replace_run, cleaning.rejected(validated_df), run_id
        )


def _count_zone_rows(zone: str, dataset: str, rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit(zone).alias("zone"),
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
    )
