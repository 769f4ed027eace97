"""Tests for job output in storage, and that retries and restarts never lose or duplicate data."""

import re
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from pointledger import cli
from pointledger.datasets import DATASETS, LOYALTY
from pointledger.plans import (
    incremental,
    incremental_sql,
    landed_files,
    loading,
    quality,
    quality_sql,
    sheets,
    summaries,
    summaries_sql,
    workbook_run,
)
from pointledger.session import new_scratch_path
from pointledger.sinks import export
from pointledger.sinks.days import DayPartitionedTable
from pointledger.sinks.increments import IncrementalTable, KeyedTable
from pointledger.sinks.lake import Lake
from pointledger.sinks.zones import ZoneTable
from pointledger.sources.tables import read_csv_files
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records_by_file,
    read_csv_rows,
    list_data_files,
    collect_rows,
    run_sql,
    stopping,
    write_tables,
)
from tests.odd_tables import HEADERS, SHEET_NAMES
from tests.xlsx_builder import build_workbook

MONDAY, TUESDAY, FRIDAY = (datetime(2024, 1, day, 10) for day in (1, 2, 5))


@pytest.fixture
def inbox(tmp_path):
    """Create synthetic input: a workbook with a bad row and an extra sheet, and a corrupt file."""
    rows_by_sheet = {
        SHEET_NAMES["loyalty"]: [
            [*HEADERS["loyalty"], "note"],
            [MONDAY, "ab12cde", "US", 10, "first"],
            [MONDAY, " ab12cde", "US", 10, "padded"],
        ],
        SHEET_NAMES["purchases"]: [
            HEADERS["purchases"],
            [MONDAY, "ab12cde", "PriceInUSD=2.50", "t1"],
        ],
        "Notes": [["remark"], ["none"]],
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.xlsx").write_bytes(build_workbook(rows_by_sheet))
    (tmp_path / "in/broken.xlsx").write_bytes(b"not a workbook")
    return tmp_path / "in"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "out"


def test_end_to_end_job_writes_every_zone(spark, inbox, root):
    published_df = workbook_run.workbooks_to_summary(spark, inbox, root)
    assert collect_rows(published_df) == [
        (MONDAY, "ab12cde", "US", 10, 2.5, 1, 2.5, 2.5)
    ]
    assert collect_rows(spark.table("prod.hourly_daily_summary")) == collect_rows(
        published_df
    )
    assert collect_rows(spark.table("staging.purchases")) == [
        (MONDAY, "ab12cde", 2.5, "t1")
    ]
    (run_dir,) = (root / "landing/loyalty").iterdir()
    assert re.fullmatch(r"run_id=\d{4}(-\d\d){5}", run_dir.name)
    assert '[{"name":"note","value":"first"}]' in [
        row["extras"] for row in read_csv_rows(run_dir)
    ]
    assert read_csv_records_by_file(root / "processed/purchases") == [
        [HEADERS["purchases"], ["2024-01-01 10:00:00", "ab12cde", "2.5", "t1"]]
    ]
    rejects = [
        (row["userId"], row["reject_reason"])
        for row in read_csv_rows(root / "error/rejects")
    ]
    assert rejects == [(" ab12cde", "invalid_user_id")]
    assert [
        len(records)
        for records in read_csv_records_by_file(root / "error/rejects/purchases")
    ] == [1]
    findings = [row["error"] for row in read_csv_rows(root / "error/sheet_findings")]
    assert findings == ["Column count mismatch. Expected 4, found 5."]
    unprocessed = {
        (row["path"], row["problem"])
        for row in read_csv_rows(root / "error/unused_inputs")
    }
    assert unprocessed == {
        ("broken.xlsx", "unreadable_file"),
        ("a.xlsx", "skipped_sheet"),
    }


def test_empty_input_produces_empty_summary_and_no_findings(spark, tmp_path, root):
    (tmp_path / "in").mkdir()
    assert workbook_run.workbooks_to_summary(spark, tmp_path / "in", root).isEmpty()
    assert not (root / "error/sheet_findings").exists()


def test_rerun_is_idempotent_after_catalog_table_is_dropped(spark, inbox, root):
    first_run_rows = collect_rows(
        workbook_run.workbooks_to_summary(spark, inbox, root, "r1")
    )
    files_before = list_data_files(root)
    spark.sql("DROP TABLE prod.hourly_daily_summary")
    assert (
        collect_rows(workbook_run.workbooks_to_summary(spark, inbox, root, "r1"))
        == first_run_rows
    )
    assert list_data_files(root) == files_before


def test_restart_reruns_only_interrupted_stage(spark, inbox, root):
    with stopping(
        ZoneTable, "replace_run", lambda zone, *_: "rejects/purchases" in zone.path
    ):
        workbook_run.workbooks_to_summary(spark, inbox, root, "r1")
    assert not (root / "prod").exists()
    files_before = list_data_files(root)
    partial_output = {
        name for name in files_before if name.startswith("processed/purchases")
    }
    assert workbook_run.workbooks_to_summary(spark, inbox, root, "r1").count() == 1
    assert partial_output and files_before - list_data_files(root) == partial_output
    assert len(read_csv_rows(root / "processed/purchases")) == 1


def test_publish_does_not_modify_other_tables(spark, small_dir, inbox, root):
    Lake(spark, root).production.replace("budget", spark.range(3))
    first_run_rows = collect_rows(loading.load_and_publish(spark, small_dir, root))
    assert_same_rows(loading.load_and_publish(spark, small_dir, root), first_run_rows)
    workbook_run.workbooks_to_summary(spark, inbox)
    assert_same_rows(spark.table("prod.hourly_daily_summary"), first_run_rows)
    assert spark.table("prod.budget").count() == 3


def test_bulk_load_reports_failed_files(spark, odd_dir, root):
    loading.bulk_load_staging(spark, odd_dir, root)
    failed_ids = sorted(
        int(row["file_id"]) for row in read_csv_rows(root / "error/failed_files")
    )
    assert failed_ids == sorted(
        {row[0] for row in collect_rows(loading.load_faults(spark, odd_dir))}
    )


def test_processed_zone_is_valid_input_for_downstream_job(spark, inbox, root, tmp_path):
    expected = collect_rows(workbook_run.workbooks_to_summary(spark, inbox, root))
    assert (
        collect_rows(
            loading.load_and_publish(spark, root / "processed", tmp_path / "b")
        )
        == expected
    )


def test_reports_accumulate_rejects_and_overwrite_export(spark, inbox, root):
    for run_id in ("r1", "r2", "r2"):
        sheets.named_sheets_to_report(spark, inbox, root, run_id)
    assert len(read_csv_rows(root / "error/rejects")) == 2
    ((header, row),) = read_csv_records_by_file(root / "export")
    assert header[:3] == ["app date", "userId", "country"] and len(header) == 9
    assert row[:3] == ["2024-01-01 10:00:00", "ab12cde", "US"]


def test_export_preserves_row_order_across_files(spark, odd_dir, root, monkeypatch):
    monkeypatch.setattr(export, "ROWS_PER_FILE", 40)
    exported_df = summaries.export_summary_csv(spark, odd_dir, root)
    assert_matches_sql(exported_df, odd_dir, summaries_sql.EXPORT_SUMMARY_CSV)
    sql = f"""SELECT app_date::TEXT, user_id, country FROM ({summaries_sql.EXPORT_SUMMARY_CSV})
        ORDER BY record_no"""
    assert len(read_csv_records_by_file(root)) > 10
    assert [tuple(row.values())[:3] for row in read_csv_rows(root)] == run_sql(
        odd_dir, sql
    )[1]


def test_zone_csv_round_trip_is_lossless(spark, root):
    texts = [
        None,
        "",
        " ",
        "NA",
        '"',
        'a\\"',
        "#a",
        "\r",
        "a\r\nb",
        "\n",
        ",",
        "🎲",
        "x" * 100_000,
    ]
    df = spark.createDataFrame([(text, text) for text in texts], "a string, b string")
    zone = Lake(spark, root).landing(LOYALTY)
    zone.replace_run(df, "../a b")
    assert_same_rows(zone.read_run(df.schema, "../a b"), collect_rows(df))
    assert [path.name for path in (root / "landing/loyalty").iterdir()] == [
        "run_id=..%2Fa b"
    ]


def test_retry_overwrites_its_run_partitions_even_with_no_rows(spark, root):
    df = spark.createDataFrame(
        [("1", 1), ("a/b", 2), ("", 3), ("4", 4)], "run_id string, n int"
    )
    zone = Lake(spark, root).rejects(LOYALTY)
    zone.replace_runs(df, df)
    zone.replace_runs(df.filter("n = 4"), df.filter("n > 1"))
    assert_same_rows(zone.read(df.schema), [("1", 1), ("4", 4)])


def test_valid_files_produce_readable_empty_rejects_and_no_findings(
    spark, tmp_path, root
):
    content = "date,userId,country,total_lp_earned\n2024-01-01,ab12cde,US,1\n"
    data_dir = write_tables(
        tmp_path / "in", landing_files=[(1, "loyalty", "r1", "a.csv", content)]
    )
    landed_files.landed_files_to_summary(spark, data_dir, root)
    assert read_csv_records_by_file(root / "error/file_findings") == []
    for folder in (
        "error/rejects/loyalty",
        "error/rejects/purchases",
        "processed/purchases",
    ):
        stored_df = spark.read.csv(str(root / folder), header=True)
        assert "userId" in stored_df.columns and stored_df.isEmpty()


def test_cleaning_quarantines_original_values(spark, odd_dir, root):
    quality.clean_loyalty(spark, odd_dir, root)
    rejects_df = quality.loyalty_rejects(spark, odd_dir)
    rejects_table = Lake(spark, root).rejects(LOYALTY)
    assert_matches_sql(
        rejects_table.read(rejects_df.schema), odd_dir, quality_sql.LOYALTY_REJECTS
    )
    recovered_df = quality.replay_repaired_rejects(spark, odd_dir, root)
    assert_same_rows(
        rejects_table.read(rejects_df.schema),
        collect_rows(rejects_df.join(recovered_df, "row_id", "left_anti")),
    )


def test_rebuild_row_counts_reconcile(spark, odd_dir, root):
    loading.raw_rows_to_summary(spark, odd_dir, root)
    sql = f"""SELECT dataset, sum(input_rows), sum(rejected_rows), sum(unfit_rows),
        sum(clean_rows - unfit_rows), sum(duplicate_rows)
        FROM ({quality_sql.RUN_ROW_BALANCE}) GROUP BY dataset"""
    reported_counts = [
        tuple(row.values()) for row in read_csv_rows(root / "reports/row_counts")
    ]
    assert_same_rows(
        reported_counts, [tuple(map(str, row)) for row in run_sql(odd_dir, sql)[1]]
    )


def test_incremental_load_is_atomic_and_idempotent(spark, odd_dir, root):
    files = read_csv_files(spark, odd_dir, "processed_files")
    loader = loading.IncrementalLoader(Lake(spark, root))
    with stopping(IncrementalTable, "put", lambda table, *_: "history" in table.path):
        loader.load(files)
    assert loader.staged(LOYALTY).isEmpty()
    history = collect_rows(loading.load_files_once(spark, odd_dir, root))
    assert_same_rows(loading.load_files_once(spark, odd_dir, root), history)
    for dataset in DATASETS:
        loaded_count = sum(row[4] for row in history if row[1] == dataset.name)
        assert loader.staged(dataset).count() == loaded_count > 0


@pytest.fixture
def week(tmp_path) -> str:
    """Write three staged days, and raw rows that update Tuesday and move Monday's purchase to it."""
    days = (MONDAY, TUESDAY, FRIDAY)
    return write_tables(
        tmp_path / "week",
        staged_loyalty=[(day, "ab12cde", "US", 1) for day in days],
        staged_purchases=[(day, "ab12cde", Decimal(1), f"t{day.day}") for day in days],
        raw_loyalty=[(1, "r2", FRIDAY, str(TUESDAY), "ab12cde", "US", "5")],
        raw_purchases=[(1, "r2", FRIDAY, str(TUESDAY), "ab12cde", "7", "t1")],
    )


def get_changed_days(files_before: set[str], files_after: set[str]) -> set[str]:
    return set(
        re.findall(r"event_day=2024-01-(\d\d)", " ".join(files_before ^ files_after))
    )


def test_upsert_interrupted_between_partitions_completes_on_retry(spark, week, root):
    with stopping(
        DayPartitionedTable,
        "replace_days",
        lambda table, _: (root / "merged/purchases/_journal").exists(),
    ):
        incremental.upsert_purchases(spark, week, root)
    # Simulate a failed partition swap: Tuesday's old rows are deleted, but no new ones are written.
    spark.range(0).write.mode("overwrite").parquet(
        str(root / "merged/purchases/event_day=2024-01-02")
    )
    files_before = list_data_files(root)
    merged_df = incremental.upsert_purchases(spark, week, root).select(
        "event_time", "revenue", "transaction_id"
    )
    assert_same_rows(
        merged_df, [(TUESDAY, 7, "t1"), (TUESDAY, 1, "t2"), (FRIDAY, 1, "t5")]
    )
    assert get_changed_days(files_before, list_data_files(root)) == {"01", "02"}


def test_upserting_same_or_older_run_leaves_hourly_rows_unchanged(
    spark, week, root, tmp_path
):
    first_run_rows = collect_rows(incremental.upsert_loyalty_hours(spark, week, root))
    files_before = list_data_files(root)
    older_run_dir = write_tables(
        tmp_path / "older",
        raw_loyalty=[(1, "r1", FRIDAY, str(TUESDAY), "ab12cde", "US", "9")],
    )
    for data_dir in (week, older_run_dir):
        assert_same_rows(
            incremental.upsert_loyalty_hours(spark, data_dir, root), first_run_rows
        )
    assert get_changed_days(files_before, list_data_files(root)) == {"02"}


def test_refresh_rewrites_only_partitions_with_new_rows(spark, week, root):
    with stopping(incremental.RefreshableSummary, "refresh"):
        incremental.refresh_summary_incrementally(spark, week, root)
    for expected_days in ({"02"}, set()):
        files_before = list_data_files(root)
        refreshed_df = incremental.refresh_summary_incrementally(spark, week, root)
        assert_matches_sql(
            refreshed_df, week, incremental_sql.REFRESH_SUMMARY_INCREMENTALLY
        )
        assert get_changed_days(files_before, list_data_files(root)) == expected_days


def test_keyed_table_skips_increments_before_latest_snapshot(spark, root):
    schema = spark.createDataFrame([], "key int, value int").schema
    table = KeyedTable(
        IncrementalTable(spark, str(root), schema), ("key",), snapshot_every=2
    )
    for increment_id, rows in [
        (0, [(1, 0), (2, 0)]),
        (1, [(2, 1)]),
        (2, [(9, 9)]),
        (2, [(3, 2)]),
        (3, [(1, 3)]),
    ]:
        table.upsert(spark.createDataFrame(rows, schema), increment_id)
    assert_same_rows(table.current(), [(1, 3), (2, 1), (3, 2)])
    assert set(
        re.findall(r"increment=(\d)", " ".join(table.current().inputFiles()))
    ) == {"2", "3"}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert new_scratch_path(configured_session).startswith(
        "hdfs:///shared/pointledger-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_cli_runs_job_and_saves_result(spark, inbox, root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--output-root",
        str(root),
        "--run-id",
        "r1",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["extract_workbooks", str(inbox), *options])
    assert len(read_csv_rows(root / "landing/loyalty/run_id=r1")) == 2
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert "revenue_concentration" in cli.build_parser().format_help()
