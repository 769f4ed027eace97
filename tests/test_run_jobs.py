"""Test run-, file- and row-level audit jobs against a Python reference and hand-computed cases."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from pointledger import filesystem
from pointledger.datasets import DATASETS
from pointledger.operators.validation import SchemaMismatchError
from pointledger.plans import landed_files, lineage, runs
from pointledger.session import concurrently
from pointledger.sinks.lake import Lake
from pointledger.sinks.zones import ZoneTable
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_csv_records_by_file,
    read_csv_rows,
    list_data_files,
    collect_rows,
    write_tables,
)
from tests.odd_tables import HEADERS

NOON, USER = datetime(2024, 1, 1, 12), "ab12cde"
POINTS, PURCHASES = (",".join(names) + "\n" for names in HEADERS.values())


def control_totals(folder: str) -> list[tuple]:
    files_by_run, totals = defaultdict(list), []
    for file in brute_force.read_csv_table(folder, "processed_files"):
        files_by_run[file.run_id].append(file)
    for run_id, files in files_by_run.items():
        staged, failed_count = {name: [] for name in HEADERS}, 0
        for file in files:
            rows = [
                brute_force.load_record(file.dataset, fields)[0]
                for fields in file.records
            ]
            staged[file.dataset] += rows if all(rows) else []
            failed_count += not all(rows)
        hourly_rows = brute_force.summary(*staged.values())
        staged_totals = *map(len, staged.values()), sum(
            row[2] for row in staged["purchases"]
        )
        sums = (sum(row[column] or 0 for row in hourly_rows) for column in (3, 4, 5))
        totals.append(
            (run_id, len(files), failed_count, *staged_totals, len(hourly_rows), *sums)
        )
    return totals


def classify_row(
    dataset: str, header: list, fields: list, seen: set
) -> tuple[str, tuple | None]:
    reject_reason, row = brute_force.validate_row(dataset, header, fields)
    if reject_reason or (dataset == "purchases" and row in seen):
        return reject_reason or "duplicate", None
    seen.add(row)
    row = brute_force.staged(dataset, row)
    return "staged" if row else "set_aside", row


def file_accounts(folder: str) -> list[tuple]:
    def has_type_mismatch(column: str) -> bool:
        values = file.values(file.header.index(column))
        parse = brute_force.time if column == "date" else brute_force.number
        all_parsed = all(parse(value) is not None for value in values)
        return (
            not all_parsed
            if column in ("date", "total_lp_earned")
            else values and all_parsed
        )

    audit_rows, seen_by_run = [], defaultdict(set)
    for file in brute_force.read_csv_table(folder, "landing_files"):
        error_count = len(
            brute_force.findings(file.dataset, file.header, has_type_mismatch)
        )
        records = [] if error_count else file.records
        outcomes = Counter(
            classify_row(file.dataset, file.header, r, seen_by_run[file.run_id])[0]
            for r in records
        )
        valid_counts = [outcomes[name] for name in ("duplicate", "set_aside", "staged")]
        metadata = (
            file.file_id,
            file.dataset,
            file.run_id,
            "held" if error_count else "admitted",
        )
        audit_rows.append(
            (
                *metadata,
                error_count,
                len(file.records),
                len(records) - sum(valid_counts),
                *valid_counts,
            )
        )
    return audit_rows


def traces(folder: str) -> list[tuple]:
    lineage_rows, staged, seen = [], [], set()
    for sheet in sorted(
        brute_force.read_sheets(folder), key=lambda s: (s.file_id, s.name)
    ):
        for row_no, fields in (
            sorted(sheet.data.items()) if sheet.dataset in HEADERS else []
        ):
            source = sheet.file_id, sheet.name, row_no, sheet.dataset
            outcome, row = classify_row(sheet.dataset, sheet.header, fields, seen)
            if not row:
                lineage_rows.append((*source, outcome, None, None, None, None))
            elif sheet.dataset == "loyalty":
                staged.append((source, row[:2], row[3] or 0))
            else:
                staged.append(
                    (source, (row[0].replace(minute=0, second=0), row[1]), row[2])
                )
    counts = Counter((source[3], join_key) for source, join_key, _ in staged)
    for source, join_key, amount in staged:
        if source[3] == "loyalty":
            points = amount * (counts["purchases", join_key] or 1)
            lineage_rows.append((*source, "published", *join_key, points, 0))
        elif counts["loyalty", join_key]:
            lineage_rows.append(
                (
                    *source,
                    "published",
                    *join_key,
                    0,
                    amount * counts["loyalty", join_key],
                )
            )
        else:
            lineage_rows.append((*source, "unmatched", None, None, None, None))
    return lineage_rows


@pytest.mark.parametrize(
    "job, expected",
    [
        (runs.backfill_runs, control_totals),
        (landed_files.enforce_landed_schemas, file_accounts),
        (lineage.trace_workbook_rows, traces),
    ],
)
def test_job_matches_python_reference(
    spark, medium_dir, odd_dir, empty_dir, job, expected
):
    def assert_matches_reference(folder: str) -> None:
        assert_same_rows(job(spark, folder), expected(folder))

    with concurrently(spark) as submit:
        for folder in (medium_dir, odd_dir, empty_dir):
            submit(assert_matches_reference, folder)


def test_backfill_retry_overwrites_only_retried_run(spark, tmp_path):
    def write_run_file(run_id: str, points: str) -> None:
        folder = tmp_path / "in" / "loyalty" / f"run_id={run_id}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "a.csv").write_text(f"{POINTS}{NOON},{USER},US,{points}\n")

    output_dir = tmp_path / "out"
    write_run_file("r1", "1")
    write_run_file("r2", "2")
    assert runs.backfill_runs(spark, tmp_path / "in", output_dir).count() == 2
    r1_files = {name for name in list_data_files(output_dir) if "run_id=r1" in name}
    write_run_file("r1", "100")
    write_run_file("r2", "many")
    retry_df = runs.backfill_runs(spark, tmp_path / "in", output_dir, ["r2"])
    assert collect_rows(retry_df) == [("r2", 1, 1, 0, 0, 0, 0, 0, 0, 0)]
    assert r1_files and r1_files <= list_data_files(output_dir)
    summary_df = spark.read.parquet(str(output_dir / "backfill/hourly_daily_summary"))
    assert collect_rows(summary_df.select("run_id", "user_total_lp_earned")) == [
        ("r1", 1)
    ]
    assert [r["path"] for r in read_csv_rows(output_dir / "error/failed_files")] == [
        "loyalty/run_id=r2/a.csv"
    ]


def test_invalid_files_are_quarantined_intact_and_raise_in_strict_mode(spark, tmp_path):
    record = f"{NOON},{USER},PriceInUSD=5,t"
    output_dir = tmp_path / "out"
    invalid_csv = f"{PURCHASES}{record}\r\nsoon,{USER},PriceInUSD=1,u"
    contents = [invalid_csv, f"{PURCHASES}{record}\n{record}\n"]
    files = [
        (n, "purchases", "r1", f"{n}.csv", text) for n, text in enumerate(contents)
    ]
    mixed_dir = write_tables(tmp_path / "both", landing_files=files)
    audit_df = landed_files.enforce_landed_schemas(spark, mixed_dir, output_dir).drop(
        "dataset", "run_id"
    )
    assert_same_rows(
        audit_df, [(0, "held", 1, 2, 0, 0, 0, 0), (1, "admitted", 0, 2, 0, 1, 0, 1)]
    )
    files_before = list_data_files(output_dir / "staging")
    invalid_dir = write_tables(tmp_path / "faulty", landing_files=files[:1])
    with pytest.raises(SchemaMismatchError):
        landed_files.enforce_landed_schemas(spark, invalid_dir, output_dir, strict=True)
    assert list_data_files(output_dir / "staging") == files_before
    assert [
        Lake(spark, output_dir).staged(dataset).count() for dataset in DATASETS
    ] == [0, 1]
    [quarantined] = spark.read.parquet(str(output_dir / "error/held_files")).collect()
    assert (
        quarantined.content == invalid_csv
        and "'date' has incorrect data type" in quarantined.findings[0]
    )


def test_run_load_preserves_special_characters_and_reports_bad_input(spark, tmp_path):
    # Synthetic transaction IDs that a CSV round trip might alter.
    ids = [
        " a ",
        'b"c',
        '"d"',
        "e,f",
        "g\nh",
        "i\r\nj",
        "k\r",
        "\\",
        'l\\"',
        "é😀",
        " ",
        '""',
    ]
    purchases = [
        (n, "r1", NOON, str(NOON), USER, "4.995", txn_id)
        for n, txn_id in enumerate(ids)
    ]
    purchases += [(90, "r2", NOON, str(NOON), USER, "4.995", ids[0])]
    purchases += [(91, "r2", NOON, str(NOON), USER, "1e9", "huge")]
    loyalty = [(1, "", NOON, f"{NOON}.25", f"{USER}\n", "US", "lots")]
    folder = write_tables(tmp_path / "in", raw_loyalty=loyalty, raw_purchases=purchases)
    existing_run_dir = tmp_path / "out/processed/loyalty/run_id=r0"
    existing_run_dir.mkdir(parents=True)
    (existing_run_dir / "notes.txt").write_text("no data")
    (existing_run_dir / "cut.csv").write_text(
        f"{POINTS}{NOON},{USER},US,1\n{NOON},{USER}\n"
    )
    expected = [
        ("purchases", "r1", NOON, USER, None, None, 5, txn_id) for txn_id in ids
    ]
    expected += [
        (
            "loyalty",
            "",
            NOON.replace(microsecond=250000),
            f"{USER}\n",
            "US",
            *[None] * 3,
        )
    ]
    assert_same_rows(
        runs.load_large_run_files(spark, folder, tmp_path / "out"), expected
    )
    [[header, *records]] = read_csv_records_by_file(
        tmp_path / "out/processed/purchases"
    )
    assert header == HEADERS["purchases"] and {record[2] for record in records} == {
        "4.995"
    }

    def read_report_column(report: str, column: str) -> list[str]:
        return [row[column] for row in read_csv_rows(tmp_path / "out/error" / report)]

    assert read_report_column("rejects", "reject_reason") == ["unfit_revenue"]
    assert read_report_column("failed_files", "path") == ["loyalty/run_id=r0/cut.csv"]
    assert read_report_column("ignored", "path") == ["loyalty/run_id=r0/notes.txt"]


def test_large_run_is_written_to_single_file_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    task_counts = []
    original_concat = filesystem.concat

    def concat_spy(session, sources, target):
        task_counts.append(
            len({source.rpartition("/part-")[2][:5] for source in sources[1:]})
        )
        original_concat(session, sources, target)

    monkeypatch.setattr(filesystem, "concat", concat_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = session.range(0, 40_000, 1, 8).selectExpr(
        "IF(id < 5, 'a/b', 'large') AS run_id", "id"
    )
    ZoneTable(session, str(tmp_path)).replace_runs_by_one_file(df, df)
    assert max(task_counts) > 1
    small_file, large_file = read_csv_records_by_file(tmp_path)
    assert small_file[0] == large_file[0] == ["id"] and len(small_file) == 6
    assert sorted(int(n) for [n] in large_file[1:]) == list(range(5, 40_000))
    assert {path.name for path in tmp_path.iterdir()} == {
        "run_id=a%2Fb",
        "run_id=large",
    }


@pytest.mark.parametrize("joins", [True, False])
def test_single_file_retry_overwrites_only_retried_runs(
    spark, tmp_path, monkeypatch, joins
):
    monkeypatch.setattr(filesystem, "can_concat", lambda *_: joins)
    table = ZoneTable(spark, str(tmp_path))
    df = spark.range(6).selectExpr("concat('r', id % 3) AS run_id", "id")
    table.replace_runs_by_one_file(df.limit(0), df)
    assert read_csv_records_by_file(tmp_path) == [[["id"]]]
    table.replace_runs_by_one_file(df, df)
    table.replace_runs_by_one_file(df.filter("id = 0"), df.filter("run_id < 'r2'"))
    assert [len(file) for file in read_csv_records_by_file(tmp_path)] == [2, 1, 3]
    assert_same_rows(table.read(df.schema), [("r0", 0), ("r2", 2), ("r2", 5)])


def test_drift_matches_brute_force_ks_statistic(spark, tmp_path):
    rng = random.Random(1)
    values = [0, 1, 2, 3, 1000, 1001, 1002, 1003, 2**62, 2**62 + 1, 2**63 - 1]
    history = [-5, *rng.choices(values[1:-1], k=11)]
    values_by_run = {
        f"r{n}": rng.choices(values, k=rng.randint(1, 6)) for n in range(150)
    }

    def ecdf(sample: list[int], x: int) -> Fraction:
        return Fraction(sum(value <= x for value in sample), len(sample))

    expected = [("purchases", "r1", 1, 0, None, None, None)]
    for run_id, run in values_by_run.items():
        neg_ks, ks_location = min(
            (-abs(ecdf(history, x) - ecdf(run, x)), x) for x in history + run
        )
        out_of_range = sum(not min(history) <= value <= max(history) for value in run)
        expected.append(
            (
                "loyalty",
                run_id,
                len(run),
                12,
                out_of_range,
                float(-neg_ks),
                Decimal(ks_location),
            )
        )
    raw_points = [
        (run_id, str(value))
        for run_id, run in values_by_run.items()
        for value in [*run, "x"]
    ]
    folder = write_tables(
        tmp_path,
        raw_loyalty=[
            (n, r, NOON, str(NOON), USER, "US", v)
            for n, (r, v) in enumerate(raw_points)
        ],
        raw_purchases=[(1, "r1", NOON, str(NOON), USER, "1", "t")],
        staged_loyalty=[(NOON, USER, "US", value) for value in [*history, None]],
    )
    assert_same_rows(runs.run_value_drift(spark, folder), expected)
