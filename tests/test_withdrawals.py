"""Tests that run rollback and user erasure leave other data unchanged, even when interrupted."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pointledger.plans import erasure, rollback, summaries
from pointledger.sinks.days import DayPartitionedTable
from pointledger.sinks.erasable import ErasableTable
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    stopping,
    read_table_rows,
    write_tables,
)

DAYS = [datetime(2024, 1, day, 12) for day in (1, 2, 3)]
NOON = DAYS[0]
USER = "ab12cde"
OTHER = "fg34hij"
THIRD = "kl56mno"


def make_raw_loyalty_rows(*rows: tuple) -> list[tuple]:
    return [
        (i, run_id, NOON, str(ts), USER, "US", points)
        for i, (run_id, ts, points) in enumerate(rows)
    ]


def make_raw_purchase_rows(*rows: tuple) -> list[tuple]:
    return [
        (i, run_id, NOON, str(NOON), USER, *values)
        for i, (run_id, *values) in enumerate(rows)
    ]


RAW_ROWS_BY_TABLE = {
    "raw_loyalty": make_raw_loyalty_rows(
        ("r1", DAYS[0], "10"), ("r2", DAYS[1], "20"), ("r3", DAYS[2], "30")
    ),
    "raw_purchases": make_raw_purchase_rows(
        ("r2", "5", "resent"), ("r2", "7", "only"), ("r3", "5.0", "resent")
    ),
}
EXPECTED_WITHOUT_SECOND_RUN = [(DAYS[0], 10, 5, True), (DAYS[2], 30, 0, False)]


def withdraw(spark, data_dir: str, root: Path, run_id: str):
    summary_df = rollback.roll_back_run(spark, data_dir, root, run_id)
    return summary_df.select(
        "app_date", "user_total_lp_earned", "user_total_revenue", "restated"
    )


def test_rollback_restores_duplicates_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", **RAW_ROWS_BY_TABLE)
    root = tmp_path / "out"
    assert (
        withdraw(spark, data_dir, root, "unknown").filter("NOT restated").count() == 3
    )
    last_day_files = {
        name for name in list_data_files(root) if "event_day=2024-01-03" in name
    }
    assert_same_rows(withdraw(spark, data_dir, root, "r2"), EXPECTED_WITHOUT_SECOND_RUN)
    files_after_rollback = list_data_files(root)
    assert last_day_files and last_day_files <= files_after_rollback
    assert_same_rows(withdraw(spark, data_dir, root, "r2"), EXPECTED_WITHOUT_SECOND_RUN)
    assert list_data_files(root) == files_after_rollback
    assert_same_rows(withdraw(spark, data_dir, root, "r3"), [(DAYS[0], 10, 0, True)])


def test_rollback_resumes_after_interruption_and_includes_new_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **RAW_ROWS_BY_TABLE)
    root = tmp_path / "out"
    for name in ("purchase_copies", "hourly_daily_summary"):
        with stopping(
            DayPartitionedTable,
            "replace_days",
            lambda t, _: t.path.endswith(name),
            after=True,
        ):
            withdraw(spark, data_dir, root, "r2")
    assert_same_rows(withdraw(spark, data_dir, root, "r2"), EXPECTED_WITHOUT_SECOND_RUN)
    extended_rows = [
        *RAW_ROWS_BY_TABLE["raw_loyalty"],
        (9, "r4", NOON, str(DAYS[2]), USER, "US", "1"),
    ]
    write_tables(tmp_path / "in", **RAW_ROWS_BY_TABLE | {"raw_loyalty": extended_rows})
    expected = [(DAYS[0], 10, 0, True), (DAYS[2], 1, 0, True)]
    assert_same_rows(withdraw(spark, data_dir, root, "r3"), expected)


def test_rollback_recomputes_summary_only_for_affected_users(
    spark, tmp_path, monkeypatch
):
    unaffected_row = (9, "r1", NOON, str(NOON), OTHER, "US", "4")
    tables = RAW_ROWS_BY_TABLE | {
        "raw_loyalty": [*RAW_ROWS_BY_TABLE["raw_loyalty"], unaffected_row]
    }
    users_per_call = []
    original_summarize = rollback.summary.summarize

    def spy_summarize(loyalty_df, purchases_df):
        users_per_call.append({row.user_id for row in loyalty_df.collect()})
        return original_summarize(loyalty_df, purchases_df)

    monkeypatch.setattr(rollback.summary, "summarize", spy_summarize)
    summary_df = withdraw(
        spark, write_tables(tmp_path / "in", **tables), tmp_path / "out", "r2"
    )
    assert_same_rows(summary_df, [*EXPECTED_WITHOUT_SECOND_RUN, (NOON, 4, 0, False)])
    assert users_per_call == [{USER, OTHER}, {USER}]


def bare(text: str | None) -> str | None:
    return brute_force.value((text or "").strip(" \t\r\n"))


def test_erasure_matches_python_reference(spark, any_dir, tmp_path):
    table_names = ["raw_loyalty", "raw_purchases", "staged_loyalty", "staged_purchases"]
    tables = {name: read_table_rows(any_dir, name) for name in table_names}
    staged = tables["staged_loyalty"], tables["staged_purchases"]
    last_seen = {
        bare(user): ts for ts, user in sorted(row[:2] for row in staged[0] + staged[1])
    }
    users_to_erase = {
        user for user, ts in last_seen.items() if user and ts < datetime(2024, 2, 26)
    }
    files = brute_force.read_csv_table(any_dir, "landing_files")
    candidate_ids = {
        name: [[row[4 if "raw" in name else 1]] for row in tables[name]]
        for name in table_names
    }
    candidate_ids["summary"] = [[row[1]] for row in brute_force.summary(*staged)]
    candidate_ids["landing_files"] = [
        record for file in files for record in file.records
    ]
    expected = []
    for name, rows in candidate_ids.items():
        matches = [
            matched_ids
            for row in rows
            if (matched_ids := users_to_erase.intersection(map(bare, row)))
        ]
        erased_users = set().union(*matches)
        expected.append(
            (name, len(rows), len(matches), len(rows) - len(matches), len(erased_users))
        )
    assert_same_rows(erasure.erase_users(spark, any_dir, tmp_path), expected)

    stores_dir = str(tmp_path / "stores")
    for old_file, new_file in zip(
        files, brute_force.read_csv_table(stores_dir, "landing_files"), strict=True
    ):
        assert new_file.header == old_file.header
        assert new_file.records == [
            r for r in old_file.records if users_to_erase.isdisjoint(map(bare, r))
        ]
    assert_same_rows(
        summaries.hourly_daily_summary(spark, stores_dir),
        read_table_rows(stores_dir, "summary"),
    )


@pytest.mark.parametrize("step", ["journalled", "replaced"])
def test_resumed_erasure_fully_removes_users_and_preserves_other_rows(
    spark, tmp_path, step
):
    retained_record = f'"x""\n",{THIRD}\r\n'
    content = f'date,userId\n\n1,{USER}\n{retained_record}" {OTHER}\n",2\n3,\t{USER}'
    data_dir = write_tables(
        tmp_path / "in",
        landing_files=[(1, "loyalty", "r1", "a.csv", content)],
        staged_loyalty=[(NOON, user, "US", 1) for user in (USER, OTHER, THIRD)],
        staged_purchases=[(NOON, f"{USER} ", Decimal(1), "t")],
    )
    root = tmp_path / "out"
    with stopping(ErasableTable, "_record", lambda _, name: name == step, after=True):
        erasure.erase_users(spark, data_dir, root, [USER])
    (tmp_path / "users.txt").write_text(f"{OTHER}\nNA\n\n")
    audit_df = erasure.erase_users(spark, data_dir, root, str(tmp_path / "users.txt"))
    expected = [
        (name, 2, 1, 1, 1) for name in ("landing_files", "staged_loyalty", "summary")
    ]
    assert_same_rows(audit_df.filter("rows_before > 0"), expected)
    assert (
        read_table_rows(root / "stores", "landing_files")[0][4]
        == f"date,userId\n\n{retained_record}"
    )
    all_stored_data = str(
        [pq.read_table(root / name).to_pylist() for name in list_data_files(root)]
    )
    assert (
        THIRD in all_stored_data
        and USER not in all_stored_data
        and OTHER not in all_stored_data
    )
