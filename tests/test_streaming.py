"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import datetime

import pytest

from pointledger.sinks.day_log import DayLog
from pointledger.sinks.increments import IncrementalTable
from pointledger.sinks.lake import Lake
from pointledger.sources.tables import SCHEMAS
from pointledger.streaming import combining, ingest, results_sql, totals
from tests.helpers import (
    assert_matches_sql,
    collect_rows,
    stopping,
    read_table_rows,
    write_table,
)
from tests.odd_tables import HEADERS
from tests.xlsx_builder import build_workbook

STAGED_TABLES = ["staged_loyalty", "staged_purchases"]
# Each case: stream builder, input tables, reference SQL, and the sink class written per micro-batch.
STREAM_CASES = [
    (ingest.loyalty_cleaning, ["raw_loyalty"], results_sql.STREAM_CLEAN_LOYALTY, None),
    (
        ingest.purchase_cleaning,
        ["raw_purchases"],
        results_sql.STREAM_DEDUP_PURCHASES,
        IncrementalTable,
    ),
    (
        totals.hourly_revenue,
        ["staged_purchases"],
        results_sql.STREAM_HOURLY_REVENUE,
        IncrementalTable,
    ),
    (
        totals.points_with_cutoff,
        ["raw_loyalty"],
        results_sql.STREAM_POINTS_WITH_CUTOFF,
        IncrementalTable,
    ),
    (
        totals.user_points,
        ["staged_loyalty"],
        results_sql.STREAM_USER_POINTS,
        IncrementalTable,
    ),
    (
        combining.live_summary,
        STAGED_TABLES,
        results_sql.STREAM_SUMMARY,
        IncrementalTable,
    ),
    (
        combining.purchase_matching,
        STAGED_TABLES,
        results_sql.STREAM_MATCH_PURCHASES,
        IncrementalTable,
    ),
    (
        combining.live_sessions,
        ["staged_loyalty"],
        results_sql.STREAM_EARNING_SESSIONS,
        DayLog,
    ),
]


class FileStreamSource:
    """A streaming Parquet source backed by a directory that tests write rows to."""

    def __init__(self, spark, parent_dir, table: str):
        self.table = table
        self.folder = parent_dir / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, rows: list[tuple]) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


@pytest.mark.parametrize(
    "build, tables, sql, sink",
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_handles_out_of_order_rows_and_batch_replay(
    spark, odd_dir, tmp_path, build, tables, sql, sink
):
    sources = [FileStreamSource(spark, tmp_path, table) for table in tables]

    def run_stream():
        return build(
            *(source.stream for source in sources), Lake(spark, tmp_path / "out")
        ).catch_up()

    for batch_index in range(3):
        for source in sources:
            rows = read_table_rows(odd_dir, source.table)
            source.deliver(random.Random(4).sample(rows, len(rows))[batch_index::3])
        if batch_index == 1 and sink:
            with stopping(sink, "put", after=True):
                run_stream()
        else:
            result_df = run_stream()
    assert_matches_sql(result_df, odd_dir, sql)


def test_late_event_merges_adjacent_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "staged_loyalty")
    sessions_job = combining.live_sessions(source.stream, Lake(spark, tmp_path / "out"))
    source.deliver([(datetime(2024, 1, 1, hour), "a", "US", 1) for hour in (1, 3)])
    assert sessions_job.catch_up().count() == 2
    source.deliver([(datetime(2024, 1, 1, 2), "a", "CA", None)])
    assert collect_rows(sessions_job.catch_up()) == [
        ("a", datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 4), 3, 2)
    ]


def test_session_end_can_exceed_max_datetime(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "staged_loyalty")
    sessions_job = combining.live_sessions(source.stream, Lake(spark, tmp_path / "out"))
    for expected_count, hour in enumerate((23, 22), 1):
        source.deliver([(datetime(9999, 12, 31, hour), "a", "US", 1)])
        assert collect_rows(sessions_job.catch_up().select("loyalty_rows")) == [
            (expected_count,)
        ]


def test_purchase_match_is_recorded_once(spark, tmp_path):
    loyalty_source, purchases_source = (
        FileStreamSource(spark, tmp_path, table) for table in STAGED_TABLES
    )
    matching_job = combining.purchase_matching(
        loyalty_source.stream, purchases_source.stream, Lake(spark, tmp_path / "out")
    )
    purchase = (datetime(2024, 1, 1, 1, 30), "a", 5, "t")
    for copy_count in (1, 2, 3):
        purchases_source.deliver([purchase])
        assert collect_rows(matching_job.catch_up()) == [
            (*purchase, copy_count, copy_count > 1)
        ]
        loyalty_source.deliver([(datetime(2024, 1, 1, 1), "a", "US", 1)])
    assert spark.read.parquet(str(tmp_path / "out/live/matches")).count() == 1


def test_file_stream_ingests_each_workbook_once(spark, tmp_path):
    inbox, root = tmp_path / "in", tmp_path / "out"
    inbox.mkdir()
    workbook = build_workbook(
        {"s": [HEADERS["loyalty"], ["2024-01-01", "ab12cde", "US", 1], [1]]}
    )
    # The second file is deliberately corrupt.
    for name, content, file_count in [
        ("a", workbook, 1),
        ("broken", b"PK", 1),
        ("copy of a", workbook, 2),
    ]:
        (inbox / f"{name}.xlsx").write_bytes(content)
        counts_df = ingest.stream_workbook_landing(spark, inbox, root)
        assert (
            collect_rows(counts_df.drop("file_id"))
            == [("loyalty", 2, 1, 1)] * file_count
        )
    unprocessed_df = spark.read.parquet(str(root / "error/unused_inputs"))
    assert collect_rows(unprocessed_df.select("path")) == [("broken.xlsx",)]


def test_table_replay_is_idempotent(spark, small_dir, tmp_path):
    totals.stream_user_points(spark, small_dir, tmp_path)
    replayed_df = totals.stream_user_points(spark, small_dir, tmp_path)
    assert_matches_sql(replayed_df, small_dir, results_sql.STREAM_USER_POINTS)
    assert len(list((tmp_path / "live/user_points").iterdir())) == 3
