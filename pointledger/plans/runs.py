"""Per-run jobs: file loads, backfills with control totals, and value drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS, Dataset
from pointledger.functions.money import MONEY_TOTAL, as_money, total
from pointledger.operators import cleaning, drift, staging, summary
from pointledger.operators.frames import union_datasets, union_by_name
from pointledger.plans import loading
from pointledger.session import concurrently, materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.warehouse import SUMMARY_TABLE
from pointledger.sinks.zones import ZoneTable
from pointledger.sources import processed
from pointledger.sources.tables import list_files, filter_runs, read_raw, read_table


def load_large_run_files(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Export cleaned rows as one CSV file per dataset and run, then bulk load them into staging.

    Files are streamed out (in parts if the store can concatenate them) and read in chunks, so file
    size is not limited by memory and never affects how a file is read. Staged rows keep `run_id`.
    """
    lake = Lake(spark, output_root)
    with concurrently(spark) as submit:
        for dataset in DATASETS:
            submit(
                _export_run_files,
                read_raw(spark, data_dir, dataset).drop("landed_at"),
                dataset,
                lake,
            )
    staged = loading.bulk_load(
        lake.path("processed"), lake, keep=["run_id"], stream_all=True
    )
    return union_datasets(staged.get)


def backfill_runs(
    spark: SparkSession,
    input_dir: str,
    output_root: OutputRoot = None,
    run_ids: list[str] | None = None,
) -> DataFrame:
    """Load and summarize each past run from its own files only, and return per-run control totals.

    All runs, or those in `run_ids`, are processed in a single query plan. Staged rows and summaries
    are partitioned by run under `backfill/`, so a retry overwrites only the selected runs.
    """
    lake = Lake(spark, output_root)
    selected_files = filter_runs(
        list_files(spark, input_dir, processed.TABLE, processed.SUFFIXES), run_ids
    )
    with concurrently(spark) as submit:
        submit(loading.report_ignored, selected_files, lake, processed.TABLE)
        parse_futures = {
            d: submit(loading.parse_files, input_dir, lake, d, run_ids)
            for d in DATASETS
        }

    def write_backfill_table(name: str, df: DataFrame) -> DataFrame:
        table = ZoneTable(spark, lake.path("backfill", name), "parquet")
        table.replace_runs(df.hint("rebalance", "run_id"), selected_files)
        return filter_runs(table.read(df.schema), run_ids)

    def stage_dataset(dataset: Dataset) -> DataFrame:
        valid_records = loading.filter_valid_file_records(
            parse_futures[dataset].result()
        )
        return write_backfill_table(
            dataset.table, valid_records.select("run_id", *dataset.columns)
        )

    failed_files = union_datasets(
        lambda dataset: loading.failed_files(parse_futures[dataset].result())
    )
    with concurrently(spark) as submit:
        submit(lake.errors("failed_files").report_runs, failed_files, selected_files)
        stage_futures = [submit(stage_dataset, dataset) for dataset in DATASETS]
    loyalty, purchases = (future.result() for future in stage_futures)
    summaries = summary.summarize_by_group(
        loyalty, purchases.drop("transaction_id"), by="run_id"
    )
    files = selected_files.filter("NOT ignored")
    return _compute_control_totals(
        files,
        failed_files,
        loyalty,
        purchases,
        write_backfill_table(SUMMARY_TABLE, summaries),
    )


def run_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's points and prices with the staged history to detect unit changes.

    `distance` is the Kolmogorov-Smirnov statistic, and `at_value` is the lowest value where it is
    reached. `out_of_range` counts values outside the historical range. All three are null when
    there is no history.
    """

    def with_value_column(df: DataFrame, dataset: Dataset) -> DataFrame:
        return df.withColumn("value", F.col(dataset.amount.column).cast(MONEY_TOTAL))

    def build_run_histograms(dataset: Dataset) -> DataFrame:
        cleaned = cleaning.clean_rows(
            read_raw(spark, data_dir, dataset).drop("landed_at"), dataset
        )
        return drift.build_histogram(
            with_value_column(staging.stage(cleaned, dataset), dataset), ["run_id"]
        )

    def build_baseline_histogram(dataset: Dataset) -> DataFrame:
        staged = read_table(spark, data_dir, f"staged_{dataset.name}")
        return drift.build_histogram(with_value_column(staged, dataset), [])

    with concurrently(spark) as submit:
        runs_future, baseline_future = (
            submit(materialize, union_datasets(f))
            for f in (build_run_histograms, build_baseline_histogram)
        )
    return drift.compute_ks_distance(runs_future.result(), baseline_future.result())


def _export_run_files(raw: DataFrame, dataset: Dataset, lake: Lake) -> None:
    validated = materialize(
        staging.clear_parsed_text(cleaning.validate_rows(raw, dataset), dataset)
    )
    deduped = cleaning.deduplicate_rows(
        cleaning.filter_valid_rows(validated, dataset), dataset, order=["row_id"]
    )
    stageable = staging.filter_stageable(deduped, dataset).select(
        "run_id", *dataset.columns
    )
    with concurrently(lake.spark) as submit:
        submit(lake.processed(dataset).replace_runs_by_one_file, stageable, validated)
        quarantined = staging.get_quarantine_rows_from_validated(validated, dataset)
        submit(lake.rejects(dataset).replace_runs, quarantined, validated)


def _compute_control_totals(
    files: DataFrame,
    failed_files: DataFrame,
    loyalty: DataFrame,
    purchases: DataFrame,
    hours: DataFrame,
) -> DataFrame:
    """Compute per-run totals in one aggregation over all five inputs, for runs that have files."""
    count_inputs = {
        "files": files.select("run_id"),
        "failed_files": failed_files.select("run_id"),
        "loyalty_rows": loyalty.select("run_id"),
        "purchase_rows": purchases.select("run_id", "revenue"),
        "summary_rows": hours,
    }
    combined = union_by_name(
        df.withColumn("kind", F.lit(name)) for name, df in count_inputs.items()
    )
    *load_counts, summary_count = (
        F.count_if(F.col("kind") == name).alias(name) for name in count_inputs
    )
    totals = combined.groupBy("run_id").agg(
        *load_counts,
        as_money(F.sum("revenue")).alias("staged_revenue"),
        summary_count,
        total(F.col("user_total_lp_earned").cast("decimal(38,0)")).alias(
            "summary_points"
        ),
        as_money(F.sum("user_total_revenue")).alias("summary_revenue"),
        total("user_total_purchases").alias("summary_purchases"),
    )
    return totals.filter(F.col("files") > 0)
