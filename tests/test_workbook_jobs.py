"""Tests that compare the workbook jobs with a brute-force reference implementation."""

from collections import Counter

from pointledger.plans import sheets, workbook_run
from pointledger.streaming import ingest
from tests import brute_force as slow
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.odd_tables import HEADERS, SHEET_NAMES


def get_dataset_sheets(data_dir: str, dataset: str) -> list[slow.Sheet]:
    return [sheet for sheet in slow.read_sheets(data_dir) if sheet.dataset == dataset]


def staged(data_dir: str, dataset: str) -> list[tuple]:
    clean_rows, _ = slow.clean_sheets(get_dataset_sheets(data_dir, dataset), dataset)
    return [
        staged_row for row in clean_rows if (staged_row := slow.staged(dataset, row))
    ]


def test_manifest_matches_reference(spark, any_dir):
    workbooks = slow.read_workbook_table(any_dir)
    first_id_by_content = {}
    expected = []
    for file_id, path, _, content in sorted(read_table_rows(any_dir, "workbooks")):
        if workbooks.get(file_id) is None:
            status = "unreadable" if file_id in workbooks else "ignored"
            expected.append((file_id, path, status, len(content), None, None))
        else:
            duplicate_of = first_id_by_content.get(content)
            expected.append(
                (
                    file_id,
                    path,
                    "read",
                    len(content),
                    len(workbooks[file_id]),
                    duplicate_of,
                )
            )
            first_id_by_content.setdefault(content, file_id)
    assert_same_rows(sheets.workbook_manifest(spark, any_dir), expected)


def test_cell_scan_matches_reference(spark, any_dir):
    expected = [
        (sheet.file_id, sheet.name, row_no, column_no, *cell)
        for sheet in slow.read_sheets(any_dir)
        for row_no, row in sheet.cells.items()
        for column_no, cell in row.items()
    ]
    assert_same_rows(sheets.scan_workbook_cells(spark, any_dir), expected)


def test_sheet_routing_matches_reference(spark, any_dir):
    expected = [
        (
            sheet.file_id,
            sheet.name,
            sheet.dataset,
            len(sheet.cells.get(1, {})),
            len(sheet.data),
            *map(sheet.absent, HEADERS),
        )
        for sheet in slow.read_sheets(any_dir)
    ]
    assert_same_rows(sheets.route_sheets(spark, any_dir), expected)


def test_named_sheet_validation_matches_reference(spark, any_dir):
    def validate_sheet(sheet: slow.Sheet, dataset: str) -> list[tuple]:
        def has_type_mismatch(column_name: str) -> bool:
            column_no = sheet.header.index(column_name) + 1
            expected_type = {"date": "date", "total_lp_earned": "number"}.get(
                column_name, "text"
            )
            cells = [
                sheet.cells[row_no].get(column_no, ("", "")) for row_no in sheet.data
            ]
            return any(
                cell_type != expected_type
                for cell_type, text in cells
                if slow.value(text)
            )

        return slow.findings(dataset, sheet.header, has_type_mismatch)

    expected = [
        (sheet.file_id, sheet.name, *finding)
        for sheet in slow.read_sheets(any_dir)
        for dataset, sheet_name in SHEET_NAMES.items()
        if sheet.name == sheet_name
        for finding in validate_sheet(sheet, dataset)
    ]
    assert_same_rows(sheets.validate_named_sheets(spark, any_dir), expected)


def test_extraction_matches_reference(spark, any_dir):
    expected = []
    for dataset, columns in HEADERS.items():
        for sheet in get_dataset_sheets(any_dir, dataset):
            for row_no, fields in sheet.data.items():
                raw_values = dict(
                    zip(
                        columns,
                        slow.select_fields_by_name(sheet.header, fields, columns)[0],
                    )
                )
                values = [
                    slow.value(raw_values.get(name)) for name in slow.ALL_COLUMN_NAMES
                ]
                expected.append((sheet.file_id, sheet.name, row_no, dataset, *values))
    assert_same_rows(workbook_run.extract_workbooks(spark, any_dir), expected)


def test_end_to_end_summary_matches_reference(spark, any_dir):
    expected = slow.summary(*(staged(any_dir, dataset) for dataset in HEADERS))
    assert_same_rows(workbook_run.workbooks_to_summary(spark, any_dir), expected)


def test_resumed_run_row_counts_match_uninterrupted_run(spark, any_dir):
    summary_rows = slow.summary(*(staged(any_dir, dataset) for dataset in HEADERS))
    expected = [("published", "summary", len(summary_rows))]
    for dataset in HEADERS:
        dataset_sheets = get_dataset_sheets(any_dir, dataset)
        clean_rows, reject_count = slow.clean_sheets(dataset_sheets, dataset)
        expected += [
            ("landing", dataset, sum(len(sheet.data) for sheet in dataset_sheets)),
            ("processed", dataset, len(clean_rows)),
            ("error", dataset, reject_count),
            ("staging", dataset, len(staged(any_dir, dataset))),
        ]
    assert_same_rows(workbook_run.resume_stopped_run(spark, any_dir), expected)


def test_report_matches_reference(spark, any_dir):
    def get_clean_rows(dataset: str) -> list[tuple]:
        named_sheets = [
            s for s in slow.read_sheets(any_dir) if s.name == SHEET_NAMES[dataset]
        ]
        return slow.clean_sheets(
            [s for s in named_sheets if not s.absent(dataset)], dataset
        )[0]

    def bround(amount) -> float:
        return float(round(amount or 0, 2))

    expected = [
        (
            *r[:3],
            bround(r[3]),
            bround(r[4]),
            r[5],
            bround(r[6]),
            r[0].date(),
            bround(r[7]),
        )
        for r in slow.exact_summary(
            get_clean_rows("loyalty"), get_clean_rows("purchases")
        )
    ]
    assert sorted(
        collect_rows(sheets.named_sheets_to_report(spark, any_dir))
    ) == sorted(expected)


def test_streaming_landing_counts_match_reference(spark, any_dir):
    landed_counts = Counter()
    reject_counts = Counter()
    for dataset in HEADERS:
        for sheet in get_dataset_sheets(any_dir, dataset):
            landed_counts[sheet.file_id, dataset] += len(sheet.data)
            reject_counts[sheet.file_id, dataset] += slow.clean_sheets(
                [sheet], dataset
            )[1]
    expected = [
        (*key, n, n - reject_counts[key], reject_counts[key])
        for key, n in landed_counts.items()
        if n
    ]
    assert_same_rows(ingest.stream_workbook_landing(spark, any_dir), expected)
