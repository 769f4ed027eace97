"""Incremental jobs that apply newly landed rows to day-partitioned tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger import filesystem
from pointledger.datasets import DATASETS, LOYALTY, PURCHASES, Dataset
from pointledger.functions.times import to_day
from pointledger.operators import cleaning, merging, staging, summary
from pointledger.operators.frames import union_by_name
from pointledger.session import concurrently, materialize
from pointledger.sinks.days import (
    DAY,
    DayPartitionedTable,
    day_partition_predicate,
    filter_days,
)
from pointledger.sinks.increments import IncrementalTable
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.warehouse import SUMMARY_TABLE
from pointledger.sources.tables import read_raw, read_staged, read_table


def upsert_purchases(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Upsert landed purchases into the target table, replacing earlier versions with corrections.

    Returns the full table with this merge's action for each row: `kept`, `replaced` or `inserted`.
    """
    merge_id = uuid.uuid4().hex
    incoming = _clean_and_stage(read_raw(spark, data_dir, PURCHASES), PURCHASES)
    changes = merging.get_latest_purchases(incoming).withColumn(
        "merge_id", F.lit(merge_id)
    )
    labels = {"merge_action": "string", "merge_id": "string", "row_id": "bigint"}
    target, changes = _prepare_merge(
        Lake(spark, output_root), data_dir, PURCHASES, changes, labels
    )
    target.rewrite(merging.merge_purchases(target.read(), changes))
    action = F.when(F.col("merge_id") == merge_id, F.col("merge_action")).otherwise(
        "kept"
    )
    return target.read().select(*PURCHASES.columns, action.alias("merge_action"))


def upsert_loyalty_hours(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Upsert landed loyalty rows into the target table, keeping the latest run per user-hour.

    Returns the full table with each row's `run_id`, which is null for rows from the initial load.
    """
    incoming = _clean_and_stage(read_raw(spark, data_dir, LOYALTY), LOYALTY).drop(
        "row_id"
    )
    lake = Lake(spark, output_root)
    target, changes = _prepare_merge(
        lake, data_dir, LOYALTY, incoming, labels={"run_id": "string"}
    )
    target.rewrite(merging.merge_loyalty(target.read(), changes))
    return target.read().drop(DAY)


def refresh_summary_incrementally(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Add landed rows to a published summary, rebuilding only the affected day partitions."""
    summary_table = RefreshableSummary(Lake(spark, output_root))
    summary_table.publish(*read_staged(spark, data_dir))
    with concurrently(spark) as submit:
        for dataset in DATASETS:
            submit(summary_table.add, read_raw(spark, data_dir, dataset), dataset)
    summary_table.refresh()
    return summary_table.read()


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows would change the metrics of already published days."""
    loyalty, purchases = read_staged(spark, data_dir)
    incoming = (staging.stage_raw(read_raw(spark, data_dir, d), d) for d in DATASETS)
    existing_entries = summary.entries(loyalty, purchases).withColumn(
        DAY, to_day("app_date")
    )
    new_entries = summary.entries(*incoming).withColumn(DAY, to_day("app_date"))
    published_days = loyalty.select(to_day("event_time").alias(DAY))
    late_entries = materialize(filter_days(new_entries, published_days))
    return summary.compute_restatements(
        filter_days(existing_entries, late_entries), late_entries
    )


class RefreshableSummary:
    """A day-partitioned summary table and the staged rows it is built from.

    Daily revenue is the coarsest aggregate in the summary, so whole days are rebuilt. Every step
    persists its progress and is idempotent, so retries and accidental reruns are safe.
    """

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.lake = lake
        path = lake.path("refreshed", SUMMARY_TABLE)
        self._summary = DayPartitionedTable(
            self.spark, path, summary.SCHEMA, time_column="app_date"
        )

    def publish(self, loyalty: DataFrame, purchases: DataFrame) -> None:
        """Write the initial staged rows (increment 0) and their summary, if not already written."""
        with concurrently(self.spark) as submit:
            submit(self._summary.create, summary.summarize(loyalty, purchases))
            for dataset, df in zip(DATASETS, (loyalty, purchases)):
                table = self._staging(dataset)
                if not table.numbers():
                    submit(table.put, _with_null_columns(df, {"identity": "string"}), 0)

    def add(self, raw: DataFrame, dataset: Dataset) -> None:
        """Clean and stage the raw rows that have not been added yet, regardless of their run.

        Loyalty rows are identified by `row_id`. Purchases are identified by their unrounded values,
        so that they are deduplicated both within and across calls.
        """
        table = self._staging(dataset)
        identity = F.col(dataset.amount.column if dataset.drops_copies else "row_id")
        cleaned = cleaning.clean_rows(raw.drop("landed_at"), dataset)
        staged = staging.stage(
            cleaned.withColumn("identity", identity.cast("string")), dataset
        )
        join_keys = [
            "identity",
            *(field.column for field in dataset.fields if field != dataset.amount),
        ]
        table.put(
            staged.join(table.read(table.numbers()[1:]), join_keys, "left_anti"),
            table.next_number(),
        )

    def refresh(self) -> None:
        """Rebuild the day partitions affected by increments not yet included in the summary."""
        staged, pending_days, markers = [], [], []
        for dataset in DATASETS:
            table = self._staging(dataset)
            marker_dir = self.lake.path("refreshed", "summarised", dataset.name)
            last_processed = max(
                map(int, filesystem.list_names(self.spark, marker_dir)), default=0
            )
            staged.append(table.read())
            pending_days.append(
                staged[-1].filter(F.col("increment") > last_processed).select(DAY)
            )
            markers.append(f"{marker_dir}/{table.numbers()[-1]}")
        day_filter = day_partition_predicate(union_by_name(pending_days))
        self._summary.replace_days(
            summary.summarize(*(df.filter(day_filter) for df in staged))
        )
        for marker in markers:
            filesystem.touch(self.spark, marker)

    def read(self) -> DataFrame:
        return self._summary.read().drop(DAY)

    def _staging(self, dataset: Dataset) -> IncrementalTable:
        schema = dataset.staging_schema.add("identity", "string")
        return self.lake.increments(
            f"refreshed/{dataset.table}", schema, time_column="event_time"
        )


def _with_null_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def _clean_and_stage(raw: DataFrame, dataset: Dataset) -> DataFrame:
    return staging.stage(cleaning.clean_rows(raw.drop("landed_at"), dataset), dataset)


def _prepare_merge(
    lake: Lake,
    data_dir: str,
    dataset: Dataset,
    changes: DataFrame,
    labels: dict[str, str],
) -> tuple[DayPartitionedTable, DataFrame]:
    """Open the target, materialize the changes, and quarantine raw rows that cannot be staged.

    The target is initialized from the staged table, with the metadata columns in `labels` null.
    """
    spark = lake.spark
    initial = _with_null_columns(
        read_table(spark, data_dir, f"staged_{dataset.name}"), labels
    )
    target = DayPartitionedTable(
        spark, lake.path("merged", dataset.table), initial.schema, "event_time"
    )
    with concurrently(spark) as submit:
        submit(target.create, initial)
        changes_future = submit(materialize, changes)
        raw = read_raw(spark, data_dir, dataset)
        lake.rejects(dataset).replace_runs(
            staging.get_quarantine_rows(raw, dataset), raw
        )
    target.recover()
    return target, changes_future.result()
