"""Exact ranks and quantiles from cumulative histogram counts, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_running_totals(
    df: DataFrame,
    sort_key: Column,
    value_columns: Sequence[str],
    within: Sequence[str] = (),
    span: int = 65_536,
) -> DataFrame:
    """Add `<value>_before` (sum over lower `sort_key`) and `<value>_overall` per `within` group.

    `sort_key` must be an integer that is unique per group, as in a histogram. It is bucketed into
    ranges of `span`, so a task sorts at most `span` rows of a group, or one row per range.
    """
    df = df.withColumn("range_no", F.floor(sort_key / span))
    keys = [*within, "range_no"]
    group_window = Window.partitionBy(*within)
    offsets = (
        df.groupBy(*keys)
        .agg(*(F.sum(v).alias(v) for v in value_columns))
        .select(
            *keys,
            *(
                _sum_preceding(v, group_window.orderBy("range_no")).alias(f"{v}_before")
                for v in value_columns
            ),
            *(F.sum(v).over(group_window).alias(f"{v}_overall") for v in value_columns),
        )
    )
    # A null-safe join adds no filter to either side, so both reuse one computation of `df`.
    offsets = offsets.withColumnsRenamed({key: f"offset_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"offset_{key}")) for key in keys]
    range_window = Window.partitionBy(*keys).orderBy(sort_key)
    return (
        df.withColumns(
            {f"{v}_in_range": _sum_preceding(v, range_window) for v in value_columns}
        )
        .join(offsets, join_condition)
        .select(
            *(name for name in df.columns if name != "range_no"),
            *(
                (F.col(f"{v}_before") + F.col(f"{v}_in_range")).alias(f"{v}_before")
                for v in value_columns
            ),
            *(f"{v}_overall" for v in value_columns),
        )
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to `num_quantiles` for each integer metric, where higher is better.

    A score is 1 plus `num_quantiles` times the fraction of strictly lower rows, rounded down.
    Only each score's lower bound is collected, so the input rows are never shuffled.
    """
    metrics = {name: metric.cast("bigint") for name, metric in metrics.items()}
    unpivoted_df = df.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cumulative_counts = with_running_totals(
        unpivoted_df.groupBy("score", "merit").count(),
        F.col("merit"),
        ["count"],
        within=["score"],
    )
    quantile = (
        F.call_function(
            "div", F.col("count_before") * num_quantiles, F.col("count_overall")
        )
        + 1
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, lower_bound in sorted(
        cumulative_counts.groupBy("score", quantile).min("merit").collect()
    ):
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
