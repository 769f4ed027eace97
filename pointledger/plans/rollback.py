"""Roll back a faulty run from staging and from the published summary."""

import hashlib
from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pointledger import filesystem
from pointledger.datasets import DATASETS, LOYALTY, PURCHASES, Dataset
from pointledger.functions.times import to_day
from pointledger.operators import cleaning, staging, summary
from pointledger.operators.frames import union_datasets, filter_dataset, union_by_name
from pointledger.session import concurrently, materialize
from pointledger.sinks.days import DAY, DayPartitionedTable, day_partition_predicate
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.warehouse import SUMMARY_TABLE
from pointledger.sources.tables import read_raw

_FIGURES = [name for name in summary.SCHEMA.names if name not in summary.KEY]
_ORIGIN = [StructField("row_id", LongType()), StructField("run_id", StringType())]
_RESTATED_BY = StructField("restated_by", ArrayType(StringType()))
_RUN_DAYS = f"dataset string, run_id string, {DAY} date"
# Number of hash buckets for (user, day) keys, which bounds the broadcast size during a rollback.
# Collisions are harmless: an unaffected key in an affected bucket is recomputed to the same result.
_SLOTS = 1 << 22


def roll_back_run(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish all runs, roll one back, and return the summary with changed rows flagged `restated`.

    Purchases also delivered by another run are retained. Rollbacks on the same output root are
    cumulative. If `run_id` is omitted, the middle run is rolled back to exercise the procedure.
    """
    raw = {
        dataset: read_raw(spark, data_dir, dataset).drop("landed_at")
        for dataset in DATASETS
    }
    published = RevocableSummary(Lake(spark, output_root))
    published.publish(raw)
    run_id = (
        _get_middle_run_id(union_by_name(raw.values())) if run_id is None else run_id
    )
    if run_id is not None:
        published.withdraw(run_id)
    is_restated = F.array_contains("restated_by", F.lit(run_id).cast("string"))
    return published.summary.read().select(
        *summary.SCHEMA.names, is_restated.alias("restated")
    )


class RevocableSummary:
    """Day-partitioned staging and summary tables under `revocable/` that support per-run rollback.

    Also stores each run's copy of its purchases and an index of the partitions each run has rows
    in. A rollback reads and rewrites only those partitions, recomputing the summary only for the
    run's users. Each summary row's `restated_by` lists the runs whose rollback changed it.
    """

    def __init__(self, lake: Lake):
        self.spark, self.lake = lake.spark, lake
        self.staged = {
            d: self._table(d.table, [*d.staging_schema, *_ORIGIN]) for d in DATASETS
        }
        self.copies = self._table(
            "purchase_copies", [*cleaning.clean_schema(PURCHASES), *_ORIGIN]
        )
        self.summary = self._table(
            SUMMARY_TABLE, [*summary.SCHEMA, _RESTATED_BY], "app_date"
        )

    def publish(self, raw: Mapping[Dataset, DataFrame]) -> None:
        """Rebuild all tables from the raw rows, unless their checksum matches the last build.

        Previously rolled-back runs remain excluded.
        """
        log_path = self._path("editions")
        checksum = _compute_checksum(union_datasets(raw.get))
        versions = filesystem.list_names(self.spark, log_path)
        if versions and versions[-1].partition("-")[2] == checksum:
            return
        filesystem.touch(self.spark, f"{log_path}/{len(versions):010d}-begun")
        is_active = ~F.col("run_id").isin(self.withdrawn())
        with concurrently(self.spark) as submit:
            futures = {
                d: submit(self._stage, raw[d].filter(is_active), d) for d in DATASETS
            }
        run_days = union_datasets(lambda dataset: futures[dataset].result())
        summary_df = _summarize(*(table.read() for table in self.staged.values()))
        with concurrently(self.spark) as submit:
            submit(run_days.write.mode("overwrite").parquet, self._path("run_days"))
            empty_array = F.array().cast(_RESTATED_BY.dataType)
            self.summary.replace(summary_df.withColumn("restated_by", empty_array))
        filesystem.touch(self.spark, f"{log_path}/{len(versions) + 1:010d}-{checksum}")

    def withdraw(self, run_id: str) -> None:
        """Roll back a run. Retry if interrupted; once it completes, further calls are no-ops."""
        if run_id in self.withdrawn():
            return
        for table in (*self.staged.values(), self.copies, self.summary):
            table.recover()
        run_filter = F.col("run_id") == run_id
        run_days = (
            self.spark.read.schema(_RUN_DAYS)
            .parquet(self._path("run_days"))
            .filter(run_filter)
        )
        partition_filter = day_partition_predicate(run_days)
        affected_buckets = self._affected_slots(run_id, partition_filter & run_filter)
        with concurrently(self.spark) as submit:
            submit(
                _delete_rows,
                self.staged[LOYALTY],
                run_filter,
                day_partition_predicate(filter_dataset(run_days, LOYALTY)),
            )
            submit(
                self._withdraw_purchases,
                run_filter,
                day_partition_predicate(filter_dataset(run_days, PURCHASES)),
            )
        self._restate(run_id, partition_filter, affected_buckets)
        filesystem.touch(
            self.spark, self._path("withdrawn", f"run-{quote(run_id, safe='')}")
        )

    def withdrawn(self) -> list[str]:
        """Return the IDs of runs whose rollback has completed."""
        markers = filesystem.list_names(self.spark, self._path("withdrawn"))
        return [unquote(marker.removeprefix("run-")) for marker in markers]

    def _stage(self, raw: DataFrame, dataset: Dataset) -> DataFrame:
        """Overwrite a dataset's tables and quarantine, and return its distinct (run, day) pairs."""
        validated = materialize(
            staging.clear_parsed_text(cleaning.validate_rows(raw, dataset), dataset)
        )
        stageable = staging.filter_stageable(
            cleaning.filter_valid_rows(validated, dataset), dataset
        )
        with concurrently(self.spark) as submit:
            quarantined = staging.get_quarantine_rows_from_validated(validated, dataset)
            submit(self.lake.rejects(dataset).replace_runs, quarantined, validated)
            submit(
                self.staged[dataset].replace, _deduplicate_and_stage(stageable, dataset)
            )
            if dataset.drops_copies:
                deduped_per_run = cleaning.deduplicate_rows(
                    stageable, dataset, order=["row_id"], within=["run_id"]
                )
                submit(self.copies.replace, deduped_per_run)
        return stageable.select("run_id", to_day("event_time").alias(DAY)).distinct()

    def _withdraw_purchases(self, is_own: Column, is_touched: Column) -> None:
        _delete_rows(self.copies, is_own, is_touched)
        table = self.staged[PURCHASES]
        deleted = (
            table.read().filter(is_touched & is_own).withColumn("removed", F.lit(True))
        )
        remaining = _deduplicate_and_stage(
            self.copies.read().filter(is_touched), PURCHASES
        )
        table.rewrite(
            union_by_name([deleted, remaining.withColumn("removed", F.lit(False))])
        )

    def _affected_slots(self, run_id: str, is_own: Column) -> DataFrame:
        """Return the run's hash buckets, saved before any deletes so a retry can reuse them."""
        version = len(filesystem.list_names(self.spark, self._path("editions")))
        path = self._path(
            "affected", f"{version}-{hashlib.sha256(run_id.encode()).hexdigest()}"
        )
        if not filesystem.is_write_complete(self.spark, path):
            events = union_by_name(
                table.read() for table in (self.staged[LOYALTY], self.copies)
            )
            buckets = (
                events.filter(is_own)
                .select(_user_day_bucket().alias("slot"))
                .distinct()
            )
            buckets.write.mode("overwrite").parquet(path)
        return self.spark.read.schema("slot bigint").parquet(path)

    def _restate(
        self, run_id: str, is_touched: Column, affected_buckets: DataFrame
    ) -> None:
        def filter_by_bucket(table: DayPartitionedTable, how: str) -> DataFrame:
            df = table.read().filter(is_touched)
            return df.join(
                F.broadcast(affected_buckets), _user_day_bucket() == F.col("slot"), how
            )

        with concurrently(self.spark) as submit:
            futures = [
                submit(materialize, filter_by_bucket(table, "semi"))
                for table in self.staged.values()
            ]
        measures = F.struct(*_FIGURES)
        new_measures = F.col("new")
        recomputed = _summarize(*(future.result() for future in futures))
        recomputed = recomputed.select(*summary.KEY, measures.alias("new"))
        joined = filter_by_bucket(self.summary, "semi").join(
            recomputed, summary.KEY, "left"
        )
        updated_restated_by = F.when(
            ~new_measures.eqNullSafe(measures), F.array_append("restated_by", run_id)
        )
        restated_by = F.coalesce(updated_restated_by, "restated_by").alias(
            "restated_by"
        )
        is_removed = new_measures.isNull().alias("removed")
        restated = joined.select(*summary.KEY, "new.*", restated_by, is_removed)
        unaffected = filter_by_bucket(self.summary, "anti").withColumn(
            "removed", F.lit(False)
        )
        self.summary.rewrite(union_by_name([restated, unaffected]))

    def _table(
        self, name: str, fields: list[StructField], time: str = "event_time"
    ) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, self._path(name), StructType(fields), time
        )

    def _path(self, *parts: str) -> str:
        return self.lake.path("revocable", *parts)


def _get_middle_run_id(df: DataFrame) -> str | None:
    run_ids = sorted(row.run_id for row in df.select("run_id").distinct().collect())
    return run_ids[(len(run_ids) - 1) // 2] if run_ids else None


def _compute_checksum(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order and file layout."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return "_".join(map(str, df.select(F.count("*"), F.sum(row_hash)).first()))


def _user_day_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id", DAY), _SLOTS)


def _summarize(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    return summary.summarize(loyalty, purchases.drop("transaction_id"))


def _deduplicate_and_stage(df: DataFrame, dataset: Dataset) -> DataFrame:
    return staging.stage(
        cleaning.deduplicate_rows(df, dataset, order=["row_id"]), dataset
    )


def _delete_rows(
    table: DayPartitionedTable, is_own: Column, is_touched: Column
) -> None:
    table.rewrite(table.read().filter(is_touched).withColumn("removed", is_own))
