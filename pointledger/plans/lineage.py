"""Row-level lineage from source rows to summary metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import LOYALTY, Dataset
from pointledger.functions.money import as_money, coalesce_zero
from pointledger.functions.times import floor_hour
from pointledger.operators import cleaning, headers, staging
from pointledger.operators.frames import union_datasets, look_up, union_by_name
from pointledger.session import materialize
from pointledger.sources import workbooks
from pointledger.sources.tables import read_workbook_files

_ROW = headers.SHEET_ROW_SCHEMA.names
_HOUR = ["app_date", "user_id"]


def trace_workbook_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace every workbook row to the metrics it contributes to, or the step that dropped it.

    The outcome is a reject reason, `duplicate`, `set_aside`, `unmatched` or `published`. For each
    timestamp and user, the contributions of published rows sum to the summary's points and
    revenue. Rows are joined to counts per user and hour, which avoids a many-to-many join.
    """
    sheet_rows = materialize(
        workbooks.read_sheet_rows(read_workbook_files(spark, input_dir)).drop("kinds")
    )
    outcomes = materialize(
        union_datasets(lambda dataset: _trace_to_staging(sheet_rows, dataset))
    )
    is_staged = F.col("outcome") == "staged"
    is_loyalty = F.col("dataset") == LOYALTY.name
    staged = outcomes.filter(is_staged)
    user_hour_counts = staged.groupBy(*_HOUR).agg(
        F.count_if(is_loyalty).alias("loyalty_rows"),
        F.count_if(~is_loyalty).alias("purchases"),
    )
    is_published = F.col("loyalty_rows") > 0
    contribution_cols = {name: F.col(name) for name in _HOUR} | {
        "points_added": coalesce_zero("total_lp_earned")
        * F.greatest("purchases", F.lit(1)),
        "revenue_added": as_money(F.col("revenue") * F.col("loyalty_rows")),
    }
    staged_lineage = look_up(staged, user_hour_counts, _HOUR).select(
        *_ROW,
        "dataset",
        F.when(is_published, "published").otherwise("unmatched").alias("outcome"),
        *(
            F.when(is_published, value).alias(name)
            for name, value in contribution_cols.items()
        ),
    )
    return union_by_name(
        [
            staged_lineage,
            outcomes.filter(~is_staged).select(*_ROW, "dataset", "outcome"),
        ]
    )


def _trace_to_staging(sheet_rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the staging outcome, join keys and rounded amount of each row routed to a dataset."""
    validated = cleaning.validate_rows(
        headers.get_routed_rows(sheet_rows, dataset), dataset
    )
    join_time = (
        F.col("parsed_time") if dataset == LOYALTY else floor_hour("parsed_time")
    )
    amount = staging.round_to_stored_type(F.col("amount"), dataset.amount).alias(
        dataset.amount.column
    )
    outcomes = staging.with_staging_outcome(validated, dataset, order=_ROW)
    return outcomes.select(
        *_ROW, "outcome", join_time.alias("app_date"), "user_id", amount
    )
