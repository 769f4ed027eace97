"""Cleaning, quarantine and data quality reporting jobs for the raw rows of all runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.datasets import ALL_FIELDS, DATASETS, LOYALTY, PURCHASES, Dataset
from pointledger.functions.money import coalesce_zero, safe_divide, total
from pointledger.functions.parsing import is_time, parse_number
from pointledger.operators import cleaning, profiling, staging
from pointledger.operators.frames import union_datasets
from pointledger.operators.validation import ValueCheck, validate_values
from pointledger.session import concurrently, materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.zones import ZoneTable
from pointledger.sources.tables import read_raw, read_table


def _is_whole_hour(text: Column) -> Column:
    return ~text.rlike(":.*[1-9]") & is_time(text)


def _is_whole_number(text: Column) -> Column:
    return text.rlike(r"^\d{1,20}\z") | (parse_number(text) % 1 == 0)


LOYALTY_CHECKS = {
    "event_time": ValueCheck("is_whole_hour", _is_whole_hour),
    "user_id": ValueCheck(
        "is_ascii_alnum", lambda text: text.rlike(r"^[A-Za-z0-9]+\z")
    ),
    "country": ValueCheck("is_two_capitals", lambda text: text.rlike(r"^[A-Z]{2}\z")),
    "total_lp_earned": ValueCheck("is_whole_number", _is_whole_number),
}


def clean_loyalty(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Quarantine invalid loyalty rows, then cast, write and return the valid ones."""
    return _clean_and_write(
        read_raw(spark, data_dir, LOYALTY), LOYALTY, Lake(spark, output_root)
    )


def clean_purchases(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Quarantine invalid purchases, then cast, deduplicate, write and return the valid ones."""
    return _clean_and_write(
        read_raw(spark, data_dir, PURCHASES), PURCHASES, Lake(spark, output_root)
    )


def loyalty_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected loyalty rows with their original values and the first rule they fail."""
    return _find_rejects(spark, data_dir, LOYALTY)


def purchase_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected purchases with their original values and the first rule they fail."""
    return _find_rejects(spark, data_dir, PURCHASES)


def set_aside_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid rows excluded from the summary because they overflow the staging schema."""

    def find_unstageable(dataset: Dataset) -> DataFrame:
        quarantined = staging.get_quarantine_rows(
            read_raw(spark, data_dir, dataset), dataset
        )
        return quarantined.filter(
            F.col("reject_reason").startswith(staging.UNSTAGEABLE_PREFIX)
        )

    value_cols = [field.column for field in ALL_FIELDS]
    return union_datasets(find_unstageable).select(
        "dataset", "row_id", "run_id", *value_cols, "reject_reason"
    )


def reject_history(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Write rejects to the error zone and count them by run and reason, with running totals.

    Earlier runs are written first. The latest run is then written twice to simulate a retry, so
    the report also shows that retries are idempotent and do not affect other runs.
    """
    lake = Lake(spark, output_root)
    runs = union_datasets(
        lambda d: read_table(spark, data_dir, f"raw_{d.name}").select("run_id")
    )
    is_latest = F.col("run_id") == F.lit(runs.agg(F.max("run_id")).first()[0])

    def write_rejects(dataset: Dataset) -> DataFrame:
        raw = read_raw(spark, data_dir, dataset)
        rejects_table = lake.rejects(dataset)
        rejects = _find_rejects(spark, data_dir, dataset)
        for run_filter in (~is_latest, is_latest, is_latest):
            rejects_table.replace_runs(
                rejects.filter(run_filter), raw.filter(run_filter)
            )
        return rejects_table.read(rejects.schema).select("run_id", "reject_reason")

    with concurrently(spark) as submit:
        futures = {dataset: submit(write_rejects, dataset) for dataset in DATASETS}
    cumulative_window = Window.partitionBy("dataset", "reject_reason").orderBy("run_id")
    return (
        union_datasets(lambda dataset: futures[dataset].result())
        .groupBy("dataset", "run_id", "reject_reason")
        .agg(F.count("*").alias("rejected_rows"))
        .withColumn("rejected_to_date", F.sum("rejected_rows").over(cumulative_window))
    )


def replay_repaired_rejects(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Normalize whitespace and case in the loyalty rejects, and return the rows that are now valid.

    Recovered rows are written to the processed zone alongside the originally clean rows. The rest
    stay in quarantine with their original values.
    """
    lake = Lake(spark, output_root)
    rejects = materialize(_find_rejects(spark, data_dir, LOYALTY))
    repaired = cleaning.normalise_loyalty(rejects.withColumn("original", F.struct("*")))
    validated = cleaning.validate_rows(
        repaired.withColumnRenamed("reject_reason", "former_reason"), LOYALTY
    )
    recovered = cleaning.filter_valid_rows(validated, LOYALTY).drop("original")
    still_failing = cleaning.rejected(validated).select("original.*")
    recovered_table = ZoneTable(
        spark, lake.path("processed", "loyalty_recovered"), "parquet"
    )
    with concurrently(spark) as submit:
        submit(recovered_table.replace_runs, recovered, rejects)
        submit(lake.rejects(LOYALTY).replace_runs, still_failing, rejects)
    return recovered_table.read(recovered.schema).select(
        "row_id", "former_reason", *LOYALTY.columns
    )


def run_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's input row count with its clean, rejected and duplicate counts."""

    def count_rows_by_run(dataset: Dataset) -> DataFrame:
        validated = cleaning.validate_rows(
            read_raw(spark, data_dir, dataset).drop("landed_at"), dataset
        )
        is_valid = F.col("reject_reason").isNull()
        input_aggs = [
            F.count("*").alias("input_rows"),
            F.count_if(is_valid).alias("passed_rows"),
        ]
        if not dataset.drops_copies:
            unstageable_reason = F.when(
                is_valid, staging.unstageable_reason(dataset, F.col("amount"))
            )
            counts = validated.groupBy("run_id").agg(
                *input_aggs, F.count(unstageable_reason).alias("unfit_rows")
            )
            return counts.withColumn("clean_rows", F.col("passed_rows"))
        clean = cleaning.deduplicate_rows(
            cleaning.filter_valid_rows(validated, dataset), dataset, order=["row_id"]
        )
        clean_counts = clean.groupBy("run_id").agg(
            F.count("*").alias("clean_rows"),
            F.count(staging.unstageable_reason(dataset)).alias("unfit_rows"),
        )
        return (
            validated.groupBy("run_id")
            .agg(*input_aggs)
            .join(clean_counts, "run_id", "left")
        )

    rejected_count = F.col("input_rows") - F.col("passed_rows")
    return union_datasets(count_rows_by_run).select(
        "dataset",
        "run_id",
        "input_rows",
        coalesce_zero("clean_rows").alias("clean_rows"),
        rejected_count.alias("rejected_rows"),
        (F.col("passed_rows") - coalesce_zero("clean_rows")).alias("duplicate_rows"),
        coalesce_zero("unfit_rows").alias("unfit_rows"),
        safe_divide(rejected_count, F.col("input_rows")).alias("reject_rate"),
    )


def run_quality_alerts(
    spark: SparkSession, data_dir: str, history_runs: int = 14, factor: float = 1.5
) -> DataFrame:
    """Flag anomalies in each run's row count and reject rate, to catch a broken feed early.

    The baseline is the median of the previous `history_runs` runs. An alert requires a deviation
    by more than `factor` and by more than three standard deviations, to avoid noise on small runs.
    Every run has a row for both datasets. A feed that has delivered data before is flagged
    `too_few_rows` on every empty run, however long the outage lasts.
    """
    run_window = Window.partitionBy("dataset").orderBy("run_id")
    baseline_window = run_window.rowsBetween(-history_runs, -1)
    feed_counts = run_row_balance(spark, data_dir).withColumnRenamed("dataset", "feed")
    is_same_dataset = F.col("feed") == F.col("dataset")
    count_cols = ("input_rows", "rejected_rows")
    run_metrics = (
        feed_counts.withColumn(
            "dataset", F.explode(F.lit([dataset.name for dataset in DATASETS]))
        )
        .groupBy("dataset", "run_id")
        .agg(
            *(
                total(F.when(is_same_dataset, F.col(name))).alias(name)
                for name in count_cols
            )
        )
        .withColumn(
            "reject_rate", safe_divide(F.col("rejected_rows"), F.col("input_rows"))
        )
    )
    run_metrics = run_metrics.withColumns(
        {
            "usual_rows": F.percentile("input_rows", 0.5).over(baseline_window),
            "usual_reject_rate": F.percentile("reject_rate", 0.5).over(baseline_window),
        }
    )

    def significantly_exceeds(count: Column, other: Column) -> Column:
        return (count > other * factor) & (count - other > 3 * F.sqrt(count))

    row_count = F.col("input_rows")
    baseline_count = F.col("usual_rows")
    is_feed_down = (row_count == 0) & (F.max(row_count).over(run_window) > 0)
    alerts = F.array(
        F.when(
            is_feed_down | significantly_exceeds(baseline_count, row_count),
            "too_few_rows",
        ),
        F.when(significantly_exceeds(row_count, baseline_count), "too_many_rows"),
        F.when(
            significantly_exceeds(
                F.col("rejected_rows"), row_count * F.col("usual_reject_rate")
            ),
            "many_rejects",
        ),
    )
    metric_cols = ["input_rows", "usual_rows", "reject_rate", "usual_reject_rate"]
    return run_metrics.select(
        "dataset", "run_id", *metric_cols, F.array_compact(alerts).alias("alerts")
    )


def rule_failure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by their full set of failed rules, as the reject reason shows only the first."""
    return union_datasets(
        lambda d: cleaning.count_failure_combinations(read_raw(spark, data_dir, d), d)
    )


def custom_column_checks(
    spark: SparkSession,
    data_dir: str,
    checks: Mapping[str, ValueCheck] = LOYALTY_CHECKS,
    dataset: Dataset = LOYALTY,
) -> DataFrame:
    """Report, per run and column, the values that fail the caller's named checks."""
    return validate_values(read_raw(spark, data_dir, dataset), checks, unit=["run_id"])


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing and distinct values, lengths, and most frequent value."""
    return union_datasets(
        lambda d: profiling.profile_columns(read_raw(spark, data_dir, d), d.columns)
    )


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of each run's rows, to size the lookback window for refreshes."""
    raw = union_datasets(lambda d: read_table(spark, data_dir, f"raw_{d.name}"))
    return profiling.compute_arrival_delays(raw, unit=["dataset", "run_id"])


def sample_rejects(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `size` rejects per dataset and reason for manual review.

    Rows are ranked by a hash of the row id, so the sample is deterministic and independent of row
    order. Each task shuffles only its top `size` rows per reason, however frequent that reason is.
    """
    stratum_cols = ["dataset", "reject_reason"]
    columns = ["row_id", "reject_reason", "event_time", "user_id"]
    rejects = materialize(
        union_datasets(lambda d: _find_rejects(spark, data_dir, d).select(*columns))
    )
    row_hash = F.xxhash64(F.lit(seed), "dataset", "row_id")
    sample_window = Window.partitionBy(*stratum_cols).orderBy(row_hash, "row_id")
    sampled = rejects.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= size
    )
    stratum_counts = rejects.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_counts, stratum_cols).select(
        "dataset", *columns, "stratum_rows"
    )


def _find_rejects(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    raw = read_raw(spark, data_dir, dataset).drop("landed_at")
    return cleaning.rejected(cleaning.validate_rows(raw, dataset))


def _clean_and_write(raw: DataFrame, dataset: Dataset, lake: Lake) -> DataFrame:
    """Write clean rows and rejects. Each write scans the input, which is cheaper than caching."""
    validated = cleaning.validate_rows(raw.drop("landed_at"), dataset)
    clean = cleaning.filter_valid_rows(validated, dataset)
    if dataset.drops_copies:
        clean = cleaning.deduplicate_rows(clean, dataset, order=["row_id"]).hint(
            "rebalance", "run_id"
        )
    processed_table = lake.processed(dataset, "parquet")
    with concurrently(lake.spark) as submit:
        submit(processed_table.replace_runs, clean, raw)
        submit(lake.rejects(dataset).replace_runs, cleaning.rejected(validated), raw)
    return processed_table.read(clean.schema).drop("run_id")
