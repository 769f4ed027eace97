"""Test jobs on real directories: each file is read once or reported, and output goes to the correct path."""

from datetime import datetime

import pytest

from pointledger import cli
from pointledger.datasets import LOYALTY
from pointledger.operators.validation import SchemaMismatchError
from pointledger.plans import landed_files, loading, quality, sheets, workbook_run
from pointledger.sinks.lake import Lake
from pointledger.sources import processed, workbooks, xlsx
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    collect_rows,
    read_table_rows,
    write_table,
    write_tables,
)
from tests.odd_tables import HEADERS, SHEET_NAMES
from tests.xlsx_builder import replace_part, build_workbook

NOON, USER = datetime(2024, 1, 1, 12), "ab12cde"


def make_loyalty_workbook(points: int, *extra_columns: str) -> bytes:
    rows = [
        [*HEADERS["loyalty"], *extra_columns],
        [NOON, USER, "US", points, *extra_columns],
    ]
    return build_workbook(
        {SHEET_NAMES["loyalty"]: rows, "Notes": [["remark"], ["none"]]}
    )


def make_loyalty_csv(points: int) -> bytes:
    return f"{','.join(HEADERS['loyalty'])}\n{NOON},{USER},US,{points}\n".encode()


@pytest.fixture
def inbox(tmp_path):
    def write_input_files(files: dict[str, bytes]):
        for name, content in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content)
        return tmp_path / "in"

    return write_input_files


@pytest.fixture
def root(tmp_path):
    return tmp_path / "out"


def test_hidden_workbooks_are_listed_and_ingested(spark, inbox):
    names = [
        "a.xlsx",
        "_b.xlsx",
        ".c.xlsx",
        "_d=1.xlsx",
        "old/_e.xlsx",
        "_drafts/f.xlsx",
    ]
    input_dir = inbox(
        {name: make_loyalty_workbook(10**n) for n, name in enumerate(names)}
        | {"_g.xlsx": b""}
    )
    expected = [(name, "read") for name in names[:4]]
    expected += [
        ("old/_e.xlsx", "ignored"),
        ("_drafts/", "ignored"),
        ("_g.xlsx", "unreadable"),
    ]
    assert_same_rows(
        sheets.workbook_manifest(spark, input_dir).select("path", "status"), expected
    )
    assert (
        workbook_run.workbooks_to_summary(spark, input_dir).first().user_total_lp_earned
        == 1111
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.bulk_load_staging,
        loading.load_files_once,
        landed_files.transform_landed_files,
    ],
)
def test_ignored_files_are_reported(spark, inbox, root, job):
    ignored = ["loyalty/a.txt", "may_loyalty.csv"]
    input_dir = inbox(
        dict.fromkeys(
            ["loyalty/_a.csv", "loyalty/_SUCCESS", *ignored], make_loyalty_csv(1)
        )
    )
    assert job(spark, input_dir, root).count() == 1
    assert (
        sorted(row["path"] for row in read_csv_rows(root / "error/ignored")) == ignored
    )


def test_load_without_input_files_raises_and_preserves_staging(spark, inbox, root):
    input_dir = inbox({"loyalty/a.csv": make_loyalty_csv(1)})
    loading.bulk_load_staging(spark, input_dir, root)
    (input_dir / "empty").mkdir()
    for subdir, run_id in [("loyalty", None), ("empty", None), ("", "no such run")]:
        with pytest.raises(FileNotFoundError):
            loading.bulk_load_staging(spark, input_dir / subdir, root, run_id)
    assert Lake(spark, root).staged(LOYALTY).count() == 1


def test_bulk_load_reads_processed_zone_written_by_cleaning_jobs(spark, tmp_path, root):
    points = [("r1", "2.5"), ("r1", "x"), ("r2", "1"), ("r2", "1e19")]
    data_dir = write_tables(
        tmp_path / "raw",
        raw_loyalty=[
            (n, run_id, NOON, str(NOON), USER, "US", p)
            for n, (run_id, p) in enumerate(points)
        ],
        raw_purchases=[(1, "r1", NOON, str(NOON), USER, "PriceInUSD=0.5", "t")],
    )
    quality.clean_loyalty(spark, data_dir, root)
    quality.clean_purchases(spark, data_dir, root)
    loaded_df = loading.bulk_load_staging(spark, root / "processed", root)
    expected = [("loyalty", 3, None), ("loyalty", None, None), ("purchases", None, 0.5)]
    assert_same_rows(
        loaded_df.select("dataset", "total_lp_earned", "revenue"), expected
    )
    (failed_file,) = read_csv_rows(root / "error/failed_files/run_id=r2")
    assert (failed_file["record_no"], failed_file["fault"]) == ("2", "total_lp_earned")


def test_streamed_load_matches_whole_file_load(
    spark, small_dir, inbox, tmp_path, monkeypatch
):
    files = read_table_rows(small_dir, "processed_files")
    contents = {f"{dataset}/{n}.csv": text.encode() for n, dataset, _, _, text in files}
    # Synthetic final records: too few fields, too many fields, empty points and a quoted newline.
    record_suffixes = [f"{USER},US", f"{USER},US,1,", f"{USER},US,", '"a""\nb",US,1']
    for index, suffix in enumerate(record_suffixes):
        contents[f"loyalty/odd{index}.csv"] = (
            make_loyalty_csv(1) + f"\n{NOON},{suffix}\n".encode()
        )
    contents["loyalty/mixed.csv"] = (
        make_loyalty_csv(1) + f"{NOON},{USER},US,2\r\n".encode()
    )
    input_dir, results = inbox(contents), []
    for threshold in (processed.STREAMED_BYTES, 0):
        monkeypatch.setattr(processed, "STREAMED_BYTES", threshold)
        rows = collect_rows(
            loading.bulk_load_staging(spark, input_dir, tmp_path / str(threshold))
        )
        failed_files = read_csv_rows(tmp_path / str(threshold) / "error/failed_files")
        results.append((rows, [tuple(row.values()) for row in failed_files]))
    for whole_file_rows, streamed_rows in zip(*results):
        assert whole_file_rows
        assert_same_rows(streamed_rows, whole_file_rows)


def test_jobs_filter_input_files_by_run_id(spark, inbox):
    single_column_file = {"loyalty/run_id=r1/b.csv": b"date\n"}
    input_dir = inbox(
        {f"loyalty/run_id=r{n}/a.csv": make_loyalty_csv(n) for n in (1, 2)}
        | single_column_file
    )
    assert (
        loading.load_and_publish(spark, input_dir, run_id="r2")
        .first()
        .user_total_lp_earned
        == 2
    )
    assert (
        landed_files.transform_landed_files(spark, input_dir, run_id="r2").count() == 1
    )
    assert landed_files.validate_landed_files(
        spark, input_dir, run_id="r2", strict=True
    ).isEmpty()
    with pytest.raises(SchemaMismatchError, match="4 schema findings"):
        landed_files.validate_landed_files(spark, input_dir, run_id="r1", strict=True)


def test_strict_mode_reports_schema_errors_and_fails_before_load(spark, inbox, root):
    input_dir = inbox({"a.xlsx": make_loyalty_workbook(1, "note")})
    with pytest.raises(SchemaMismatchError, match="Column count mismatch"):
        workbook_run.workbooks_to_summary(spark, input_dir, root, "r1", strict=True)
    assert read_csv_rows(root / "error/sheet_findings") and not (root / "prod").exists()
    assert workbook_run.workbooks_to_summary(spark, input_dir, root, "r1").count() == 1


def test_zones_support_separate_storage_roots(
    spark, inbox, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    zone_args = [
        f"--{zone}-root={tmp_path / zone}" for zone in ("landing", "processed", "error")
    ]
    input_dir = inbox(
        {"a.xlsx": make_loyalty_workbook(1), "b.xlsx": make_loyalty_workbook(-1)}
    )
    cli.main(
        [
            "workbooks_to_summary",
            str(input_dir),
            f"--output-root={root}",
            "--strict",
            *zone_args,
        ]
    )
    assert sorted(path.name for path in root.iterdir()) == ["prod", "runs", "staging"]
    row_counts = [
        len(read_csv_rows(tmp_path / zone))
        for zone in ("landing", "processed", "error/rejects")
    ]
    assert row_counts == [2, 1, 1]


def test_report_avoids_scientific_notation(spark, inbox, root):
    sheets.named_sheets_to_report(
        spark, inbox({"a.xlsx": make_loyalty_workbook(12_345_678)}), root
    )
    assert read_csv_rows(root / "export")[0]["user_total_lp_earned"] == "12345678"


def test_unselected_sheets_are_validated_without_decoding_cells(monkeypatch):
    decoded_sheets = []
    original_rows = xlsx.Workbook.rows
    monkeypatch.setattr(
        xlsx.Workbook,
        "rows",
        lambda *args: decoded_sheets.append(args[1]) or original_rows(*args),
    )
    # Deliberately corrupt the second sheet.
    content = replace_part(make_loyalty_workbook(1), "xl/tabs/1.xml", "<unclosed>")
    (result,) = workbooks._decode_file(
        1, "a.xlsx", content, 1, 0, {SHEET_NAMES["loyalty"]}
    )
    assert (
        decoded_sheets == [SHEET_NAMES["loyalty"]]
        and result.field("damage").null_count == 0
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (sheets.scan_workbook_cells, "workbooks"),
        (landed_files.read_landed_csv, "landing_files"),
    ],
)
def test_multi_file_table_is_scanned_once_without_shuffle(
    spark, small_dir, tmp_path, job, table
):
    num_parts = 2 * spark.sparkContext.defaultParallelism
    rows = read_table_rows(small_dir, table)
    (tmp_path / f"{table}.parquet").mkdir()
    for part in range(num_parts):
        write_table(
            tmp_path / f"{table}.parquet/{part}.parquet", table, rows[part::num_parts]
        )
    result_df = job(spark, tmp_path)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, _ = plan.split("FileScan")
    assert "Exchange" not in plan_above_scan
    assert_same_rows(result_df, collect_rows(job(spark, small_dir)))
