"""Jobs that read workbooks directly, without landing or staging their rows."""

from pyspark.sql import DataFrame, SparkSession

from pointledger.datasets import DATASETS
from pointledger.operators import cleaning, headers, profiling, summary, validation
from pointledger.plans.workbook_run import clean_sheet_rows
from pointledger.session import cached, concurrently, materialize
from pointledger.sinks.export import export_csv
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.zones import new_run_id, read_text
from pointledger.sources import workbooks
from pointledger.sources.tables import read_workbook_files

# Header names that report consumers expect for the first two columns.
REPORT_HEADINGS = {"app_date": "app date", "user_id": "userId"}


def workbook_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the input files with their status (read, ignored or unreadable) and flag duplicates."""
    return profiling.build_manifest(read_workbook_files(spark, input_dir))


def scan_workbook_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every cell of every sheet with its position and type, regardless of sheet schema."""
    return workbooks.cells(
        workbooks.read_sheet_rows(read_workbook_files(spark, input_dir))
    )


def route_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which dataset each sheet is routed to, and the row counts of skipped sheets."""
    return headers.summarize_sheet_routing(
        workbooks.read_sheet_rows(read_workbook_files(spark, input_dir))
    )


def validate_named_sheets(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate cell types in the two named sheets of each workbook and report the findings."""
    findings = materialize(
        validation.validate_named_sheets(_read_named_sheets(spark, input_dir))
    )
    Lake(spark, output_root).errors("sheet_findings").report_run(
        findings, run_id or new_run_id()
    )
    return findings


def named_sheets_to_report(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate, clean and summarize the two named sheets, and export a sorted CSV report.

    Staging is bypassed, so its size limits do not apply and amounts keep full precision until the
    report rounds them.
    """
    lake, run_id = Lake(spark, output_root), run_id or new_run_id()
    with cached(_read_named_sheets(spark, input_dir)) as sheet_rows, concurrently(
        spark
    ) as submit:
        for dataset in DATASETS:
            submit(
                clean_sheet_rows,
                headers.get_named_sheet_rows(sheet_rows, dataset),
                dataset,
                lake,
                run_id,
            )
        findings = validation.validate_named_sheets(sheet_rows)
        submit(lake.errors("sheet_findings").report_run, findings, run_id)
    cleaned_dfs = (
        lake.processed(d).read_run(cleaning.clean_schema(d), run_id) for d in DATASETS
    )
    report = summary.build_exact_report(*cleaned_dfs)
    path = lake.path("export", "summary_report")
    export_csv(report, path, summary.KEY, REPORT_HEADINGS)
    return read_text(spark, path, report.schema, REPORT_HEADINGS)


def _read_named_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    sheet_names = {dataset.sheet_name for dataset in DATASETS}
    return workbooks.read_sheet_rows(read_workbook_files(spark, input_dir), sheet_names)
