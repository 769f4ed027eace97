"""Streams where new rows update earlier results: the summary, purchase matches and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS, PURCHASES
from pointledger.functions.times import to_day, floor_hour
from pointledger.operators import summary, timelines
from pointledger.operators.frames import union_by_name
from pointledger.session import cached, concurrently
from pointledger.sinks.day_log import DayLog
from pointledger.sinks.days import DAY
from pointledger.sinks.increments import KeyedTable
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sinks.warehouse import SUMMARY_TABLE
from pointledger.streaming.replay import replay
from pointledger.streaming.runner import Stream, foreach_batch_writer


def stream_summary(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Stream both staged tables into the hourly summary, updating its metrics as rows arrive."""
    lake = Lake(spark, output_root)
    return live_summary(*_replay_staged_tables(lake, data_dir), lake).catch_up()


def stream_match_purchases(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Stream both staged tables and flag whether each purchase has a matching loyalty row."""
    lake = Lake(spark, output_root)
    return purchase_matching(*_replay_staged_tables(lake, data_dir), lake).catch_up()


def stream_earning_sessions(
    spark: SparkSession, data_dir: str, output_root: OutputRoot = None
) -> DataFrame:
    """Sessionize the staged loyalty stream, merging sessions connected by a late-arriving row."""
    lake = Lake(spark, output_root)
    return live_sessions(replay(lake, data_dir, "staged_loyalty"), lake).catch_up()


def live_summary(loyalty: DataFrame, purchases: DataFrame, lake: Lake) -> Stream:
    """Maintain the summary incrementally, regardless of arrival order or lateness.

    Each micro-batch is stored by day as partial aggregates. Affected user-days are then recomputed
    from all their partial aggregates and upserted. History is kept in storage, not executor state.
    """
    entries = summary.entries(loyalty, purchases)
    aggregate_schema = summary.aggregate_entries(entries).schema
    aggregate_log = DayLog(
        lake.spark, lake.path("live/tallies"), aggregate_schema, time_column="app_date"
    )
    summary_table = KeyedTable(
        lake.increments(f"live/{SUMMARY_TABLE}", summary.SCHEMA), summary.KEY
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        history = _append_and_read_days(
            aggregate_log, summary.aggregate_entries(batch_df), number
        )
        batch_aggregates = history.filter(F.col("batch") == number)
        affected = history.join(batch_aggregates, ["user_id", DAY], "left_semi")
        summary_table.upsert(summary.summarize_entries(affected), number)

    return Stream(
        [foreach_batch_writer(entries, process_batch, lake, f"live/{SUMMARY_TABLE}")],
        summary_table.current,
    )


def purchase_matching(loyalty: DataFrame, purchases: DataFrame, lake: Lake) -> Stream:
    """Mark each purchase as matched in the first micro-batch where both join sides are present.

    Either side can arrive arbitrarily late, so both are kept in storage by day. A stream-stream
    join would hold them in executor state indefinitely.
    """
    columns = PURCHASES.columns
    join_keys = ["user_id", "hour_start"]
    arrival_schema = PURCHASES.staging_schema.add("count", "long")
    arrival_log = DayLog(
        lake.spark, lake.path("live/arrivals"), arrival_schema, time_column="event_time"
    )
    matches = lake.increments("live/matches", PURCHASES.staging_schema)
    is_purchase = F.col("transaction_id").isNotNull()

    def process_batch(batch_df: DataFrame, number: int) -> None:
        history = _append_and_read_days(
            arrival_log, batch_df.groupBy(*columns).count(), number
        )
        history = history.withColumn("hour_start", floor_hour("event_time"))
        first_batch = F.min("batch")
        purchase_arrivals = (
            history.filter(is_purchase)
            .groupBy(*columns, "hour_start")
            .agg(first_batch.alias("bought"))
        )
        loyalty_arrivals = (
            history.filter(~is_purchase)
            .groupBy(*join_keys)
            .agg(first_batch.alias("earned"))
        )
        is_new_match = F.greatest("bought", "earned") == number
        matches.put(
            purchase_arrivals.join(loyalty_arrivals, join_keys).filter(is_new_match),
            number,
        )

    def read_match_status() -> DataFrame:
        combined = union_by_name(
            [arrival_log.read().filter(is_purchase), matches.read()]
        )
        is_matched = F.bool_or(F.col("count").isNull())
        return combined.groupBy(*columns).agg(
            F.sum("count").alias("copies"), is_matched.alias("matched")
        )

    hour_aligned_loyalty = loyalty.filter(
        F.col("event_time") == floor_hour("event_time")
    )
    events = union_by_name(
        [purchases, hour_aligned_loyalty.select("event_time", "user_id")]
    )
    return Stream(
        [foreach_batch_writer(events, process_batch, lake, "live/matches")],
        read_match_status,
    )


def live_sessions(loyalty: DataFrame, lake: Lake) -> Stream:
    """Maintain sessions as a changelog, retracting a session by appending its negated metrics.

    Sessions are stored as per-day segments, so a micro-batch reads only the days its rows fall on,
    however late those rows are. Segments that meet at midnight are merged on read.
    """
    schema = timelines.build_hourly_intervals(loyalty).schema
    changelog = DayLog(
        lake.spark, lake.path("live/sessions"), schema, time_column="session_start"
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        with cached(
            timelines.build_hourly_intervals(batch_df).withColumn(
                DAY, to_day("session_start")
            )
        ) as new_intervals:
            days = changelog.days_of(new_intervals)
            changelog.compact(days, before=number)
            history = changelog.read(days).filter(F.col("batch") < number)
            existing_sessions = _net_session_deltas(
                history.join(new_intervals, ["user_id", DAY], "left_semi")
            )
            merged_sessions = timelines.merge_intervals(
                union_by_name([existing_sessions, new_intervals]), DAY
            )
            retractions = existing_sessions.withColumns(
                {name: -F.col(name) for name in ("loyalty_rows", "points")}
            )
            changelog.put(
                _net_session_deltas(union_by_name([retractions, merged_sessions])),
                number,
            )

    writer = foreach_batch_writer(loyalty, process_batch, lake, "live/sessions")
    return Stream(
        [writer],
        lambda: timelines.merge_intervals(_net_session_deltas(changelog.read())),
    )


def _append_and_read_days(log: DayLog, batch_df: DataFrame, number: int) -> DataFrame:
    """Append a micro-batch to the log and return all logged rows for the affected days."""
    with concurrently(log.spark) as submit:
        submit(log.put, batch_df, number)
        days = log.days_of(batch_df)
    log.compact(days, before=number)
    return log.read(days)


def _net_session_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("user_id", "session_start", "session_end")
        .agg(
            F.sum("loyalty_rows").alias("loyalty_rows"), F.sum("points").alias("points")
        )
        .filter(F.col("loyalty_rows") != 0)
        .withColumn(DAY, to_day("session_start"))
    )


def _replay_staged_tables(lake: Lake, data_dir: str) -> list[DataFrame]:
    with concurrently(lake.spark) as submit:
        futures = [
            submit(replay, lake, data_dir, f"staged_{dataset.name}")
            for dataset in DATASETS
        ]
    return [future.result() for future in futures]
