"""Upsert newly staged rows into a table partitioned by day.

Each merge returns only the rows of the affected partitions, with superseded rows flagged `removed`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.functions.money import coalesce_zero
from pointledger.functions.times import to_day
from pointledger.operators.frames import look_up, create_local_df, union_by_name
from pointledger.session import materialize
from pointledger.sinks.days import DAY, filter_days

PURCHASE_KEY = ["user_id", "transaction_id"]
LOYALTY_KEY = ["event_time", "user_id", "country"]


def get_latest_purchases(changes: DataFrame) -> DataFrame:
    """Return the most recently landed version of each user's transaction."""
    latest_version = F.max_by(
        F.struct("event_time", "revenue", "row_id"), "row_id"
    ).alias("version")
    return (
        changes.groupBy(*PURCHASE_KEY)
        .agg(latest_version)
        .select(*PURCHASE_KEY, "version.*")
    )


def merge_purchases(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert one change per key, labelled `replaced` or `inserted`, superseding all its stored rows.

    A correction may change a purchase's time, so it affects both the old and the new partition.
    Changes that landed before the stored version are skipped, so a retry cannot overwrite it.
    """
    existing_df = target.join(changes, PURCHASE_KEY, "left_semi")
    existing_df = existing_df.select(
        *PURCHASE_KEY, DAY, F.col("row_id").alias("stored_id")
    ).distinct()
    existing_df = materialize(
        existing_df.join(changes.select(*PURCHASE_KEY, "row_id"), PURCHASE_KEY)
    )
    is_stale_change = F.coalesce(F.col("stored_id") > F.col("row_id"), F.lit(False))
    changes = changes.join(
        existing_df.filter(is_stale_change), PURCHASE_KEY, "left_anti"
    )
    superseded_df = existing_df.filter(~is_stale_change).select(*PURCHASE_KEY, DAY)
    affected_days = union_by_name(
        [superseded_df, changes.withColumn(DAY, to_day("event_time"))]
    )
    matched_keys = superseded_df.select(
        *PURCHASE_KEY, F.lit(True).alias("known")
    ).distinct()
    is_matched = F.col("known").isNotNull()
    old_df = look_up(
        filter_days(target, affected_days), matched_keys, PURCHASE_KEY
    ).withColumn("removed", is_matched)
    new_df = changes.join(matched_keys, PURCHASE_KEY, "left").withColumns(
        {
            "merge_action": F.when(is_matched, "replaced").otherwise("inserted"),
            "removed": F.lit(False),
        }
    )
    return union_by_name([old_df, new_df])


def merge_loyalty(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep all rows with the highest `run_id` per key, preferring changes over the target on ties.

    Existing rows are included in the comparison, so replaying an old run cannot undo a newer one.
    """
    existing_df = filter_days(
        target, changes.withColumn(DAY, to_day("event_time"))
    ).drop(DAY)
    combined_df = union_by_name(
        [
            existing_df.withColumn("is_new", F.lit(0)),
            changes.withColumn("is_new", F.lit(1)),
        ]
    )
    # Map the few run IDs to integers: Spark hash-aggregates numbers but sort-aggregates strings.
    run_ids = sorted(
        run_id
        for (run_id,) in combined_df.select("run_id").dropna().distinct().collect()
    )
    run_numbers = create_local_df(
        combined_df.sparkSession, enumerate(run_ids, 1), "run_no int, run_id string"
    )
    combined_df = combined_df.join(run_numbers, "run_id", "left")
    priority = coalesce_zero("run_no") * 2 + F.col("is_new")
    conflicts = (
        combined_df.groupBy(*LOYALTY_KEY)
        .agg(F.max(priority).alias("winner"), F.min(priority).alias("oldest"))
        .filter(F.col("winner") > F.col("oldest"))
    )
    ranked_df = combined_df.join(materialize(conflicts), LOYALTY_KEY, "left")
    return ranked_df.withColumn("removed", priority < coalesce_zero("winner"))
