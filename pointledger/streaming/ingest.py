"""Streaming ingestion and cleaning, using the same rules as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS, LOYALTY, PURCHASES, Dataset
from pointledger.operators import cleaning, headers
from pointledger.operators.frames import union_datasets, union_by_name
from pointledger.session import cached, concurrently
from pointledger.sinks.increments import IncrementalTable
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources import workbooks
from pointledger.sources.tables import has_table
from pointledger.streaming.replay import replay, watch_all_files
from pointledger.streaming.runner import (
    Stream,
    append,
    aggregate_batch_by_key,
    foreach_batch_writer,
    running_totals_with_arrivals,
)

_UNUSED_INPUT = (
    "file_id bigint, path string, sheet_name string, problem string, detail string"
)


def stream_workbook_landing(
    spark: SparkSession, input_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Ingest and validate workbooks added since the last call, and return row counts per file."""
    lake = Lake(spark, output_root)
    if has_table(spark, input_dir, "workbooks"):
        files = replay(lake, input_dir, "workbooks")
    else:
        files = watch_all_files(lake, str(input_dir))
    return build_workbook_landing_stream(files, lake).catch_up()


def stream_clean_loyalty(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Clean the raw loyalty rows as a stream, and return both valid and rejected rows."""
    lake = Lake(spark, output_root)
    return loyalty_cleaning(replay(lake, data_dir, "raw_loyalty"), lake).catch_up()


def stream_dedup_purchases(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Clean and deduplicate the raw purchases as a stream, however late a duplicate arrives."""
    lake = Lake(spark, output_root)
    return purchase_cleaning(replay(lake, data_dir, "raw_purchases"), lake).catch_up()


def build_workbook_landing_stream(files: DataFrame, lake: Lake) -> Stream:
    """Parse each new workbook once, writing landed rows, rejected rows and unprocessed inputs."""
    unprocessed_table = lake.increments("error/unused_inputs", _UNUSED_INPUT)

    def get_landing_table(dataset: Dataset) -> IncrementalTable:
        return lake.increments(
            f"landing/{dataset.name}", headers.routed_schema(dataset)
        )

    def get_rejects_table(dataset: Dataset) -> IncrementalTable:
        schema = headers.routed_schema(dataset).add("reject_reason", "string")
        return lake.increments(f"error/rejects/{dataset.name}", schema)

    def write_dataset(sheets_df: DataFrame, dataset: Dataset, batch_id: int) -> None:
        routed_df = headers.get_routed_rows(sheets_df, dataset)
        with concurrently(lake.spark) as submit:
            submit(get_landing_table(dataset).put, routed_df, batch_id)
            get_rejects_table(dataset).put(
                cleaning.rejected(cleaning.validate_rows(routed_df, dataset)), batch_id
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = workbooks.read_sheet_rows(batch_df).drop("kinds")
        with cached(parsed_df) as sheets_df, concurrently(lake.spark) as submit:
            for dataset in DATASETS:
                submit(write_dataset, sheets_df, dataset, batch_id)
            unprocessed_table.put(headers.find_unprocessed_inputs(sheets_df), batch_id)

    def count_rows_per_file() -> DataFrame:
        landed_count = F.count_if(F.col("reject_reason").isNull())
        rejected_count = F.count("reject_reason")
        return (
            union_datasets(
                lambda d: union_by_name(
                    [get_landing_table(d).read(), get_rejects_table(d).read()]
                )
            )
            .groupBy("file_id", "dataset")
            .agg(
                landed_count.alias("landed_rows"),
                (landed_count - rejected_count).alias("passed_rows"),
                rejected_count.alias("rejected_rows"),
            )
        )

    return Stream(
        [foreach_batch_writer(files, write_batch, lake, "landing/workbook_rows")],
        count_rows_per_file,
    )


def loyalty_cleaning(raw: DataFrame, lake: Lake) -> Stream:
    """Route incoming loyalty rows to the processed zone or the error zone, without keeping state."""
    validated_df = cleaning.validate_rows(raw, LOYALTY)
    valid_stream = append(
        cleaning.filter_valid_rows(validated_df, LOYALTY), lake, "processed/loyalty"
    )
    rejects_stream = _quarantine(validated_df, LOYALTY, lake)

    def union_with_rejects(valid_df: DataFrame) -> DataFrame:
        combined_df = union_by_name(
            [valid_df, rejects_stream.result().drop("event_time", "total_lp_earned")]
        )
        return combined_df.select("row_id", "reject_reason", *LOYALTY.columns)

    return valid_stream.along_with(rejects_stream).reading(union_with_rejects)


def purchase_cleaning(raw: DataFrame, lake: Lake) -> Stream:
    """Append the first occurrence of each valid purchase to the processed zone.

    There is no watermark, because a duplicate may arrive at any time.
    """
    validated_df = cleaning.validate_rows(raw, PURCHASES)
    running_counts_df = running_totals_with_arrivals(
        cleaning.filter_valid_rows(validated_df, PURCHASES), PURCHASES.columns
    )
    table = lake.increments("processed/purchases", cleaning.clean_schema(PURCHASES))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.put(
            aggregate_batch_by_key(batch_df, PURCHASES.columns).filter("is_new"),
            batch_id,
        )

    writer = foreach_batch_writer(
        running_counts_df, write_batch, lake, "processed/purchases"
    )
    deduplicated_stream = Stream(
        [writer], lambda: table.read().select(*PURCHASES.columns)
    )
    return deduplicated_stream.along_with(_quarantine(validated_df, PURCHASES, lake))


def _quarantine(validated_df: DataFrame, dataset: Dataset, lake: Lake) -> Stream:
    return append(
        cleaning.rejected(validated_df), lake, f"error/rejects/{dataset.name}"
    )
