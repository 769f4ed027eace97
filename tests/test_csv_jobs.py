"""Test the landing and processed CSV jobs against a brute-force reference implementation."""

from collections import defaultdict

from pointledger.plans import landed_files, loading
from tests import brute_force as slow
from tests.helpers import assert_same_rows
from tests.odd_tables import HEADERS


def landed(data_dir: str) -> list[slow.CsvFile]:
    return slow.read_csv_table(data_dir, "landing_files")


def processed(data_dir: str) -> list[slow.CsvFile]:
    return slow.read_csv_table(data_dir, "processed_files")


def expected_loaded_rows(data_dir: str, dataset: str) -> list[tuple]:
    rows = []
    for file in processed(data_dir):
        parsed_rows = [
            slow.load_record(file.dataset, fields)[0] for fields in file.records
        ]
        rows += parsed_rows if file.dataset == dataset and all(parsed_rows) else []
    return rows


def test_read_landed_csv_maps_columns_by_name(spark, any_dir):
    expected = []
    for file in landed(any_dir):
        for record_no, fields in enumerate(file.records, 1):
            raw_values, extras = slow.select_fields_by_name(
                file.header, fields, slow.ALL_COLUMN_NAMES
            )
            formatted_extras = [
                f"{name}={slow.value(text) or ''}" for name, text in extras
            ]
            expected.append(
                (
                    file.file_id,
                    record_no,
                    file.dataset,
                    *map(slow.value, raw_values),
                    formatted_extras,
                )
            )
    assert_same_rows(landed_files.read_landed_csv(spark, any_dir), expected)


def test_infer_csv_types(spark, any_dir):
    expected = []
    for file in landed(any_dir):
        for index, name in enumerate(file.header):
            values = file.values(index)
            is_numeric = all(slow.number(v) is not None for v in values)
            type_matches = {
                "empty": not values,
                "integer": is_numeric and not set("".join(values)) & set(".eE"),
                "decimal": is_numeric,
                "time": all(map(slow.time, values)),
                "text": True,
            }
            inferred_type = next(filter(type_matches.get, type_matches))
            missing_count = len(file.records) - len(values)
            expected.append(
                (
                    file.file_id,
                    index + 1,
                    name,
                    inferred_type,
                    len(values),
                    missing_count,
                )
            )
    assert_same_rows(landed_files.infer_csv_types(spark, any_dir), expected)


def test_validate_landed_files(spark, any_dir):
    def get_schema_errors(file: slow.CsvFile) -> list[tuple]:
        def has_type_mismatch(name: str) -> bool:
            values = file.values(file.header.index(name))
            is_numeric = all(slow.number(v) is not None for v in values)
            if name == "date":
                return not all(map(slow.time, values))
            return (
                not is_numeric
                if name == "total_lp_earned"
                else bool(values) and is_numeric
            )

        return slow.findings(file.dataset, file.header, has_type_mismatch)

    expected = [
        (f.file_id, n, f.dataset, error)
        for f in landed(any_dir)
        for n, error in get_schema_errors(f)
    ]
    assert_same_rows(landed_files.validate_landed_files(spark, any_dir), expected)


def test_transform_landed_files(spark, any_dir):
    expected, seen = [], set()
    for file in landed(any_dir):
        for record_no, fields in enumerate(file.records, 1):
            outcome, row = slow.validate_row(file.dataset, file.header, fields)
            if row and file.dataset == "purchases" and (file.run_id, row) in seen:
                outcome = "duplicate"
            seen.add((file.run_id, row))
            amount_index = 3 if file.dataset == "loyalty" else 2
            result = (
                (outcome, None, None)
                if outcome
                else ("clean", row[0], row[amount_index])
            )
            expected.append(
                (file.file_id, record_no, file.dataset, file.run_id, *result)
            )
    assert_same_rows(landed_files.transform_landed_files(spark, any_dir), expected)


def test_landed_files_to_summary(spark, any_dir):
    valid_rows = {dataset: [] for dataset in HEADERS}
    for file in landed(any_dir):
        rows = (
            slow.validate_row(file.dataset, file.header, fields)[1]
            for fields in file.records
        )
        valid_rows[file.dataset] += [(*row, file.run_id) for row in rows if row]
    valid_rows["purchases"] = set(valid_rows["purchases"])
    staged = (
        [row for r in rows if (row := slow.staged(d, r))]
        for d, rows in valid_rows.items()
    )
    assert_same_rows(
        landed_files.landed_files_to_summary(spark, any_dir), slow.summary(*staged)
    )


def test_header_drift(spark, any_dir):
    files_by_header, expected = defaultdict(list), []
    for file in landed(any_dir):
        files_by_header[file.dataset, tuple(file.header)].append(file)
    for (dataset, header), files in files_by_header.items():
        expected_columns, run_ids = HEADERS[dataset], [file.run_id for file in files]
        positions = [header.index(name) for name in expected_columns if name in header]
        counts = len(files), sum(len(file.records) for file in files)
        changes = [n for n in expected_columns if n not in header], [
            n for n in header if n not in expected_columns
        ]
        reordered = positions != sorted(positions)
        expected.append(
            (
                dataset,
                list(header),
                *counts,
                min(run_ids),
                max(run_ids),
                *changes,
                reordered,
            )
        )
    assert_same_rows(landed_files.header_drift(spark, any_dir), expected)


def test_compact_landing_zone_counts(spark, any_dir):
    files_by_run, expected = defaultdict(list), []
    for file in landed(any_dir):
        files_by_run[file.dataset, file.run_id].append(file)
    for key, files in files_by_run.items():
        records = [record for file in files for record in file.records]
        fields = [field for record in records for field in record]
        expected.append(
            (*key, len(files), len(records), len(fields), sum(map(len, fields)))
        )
    assert_same_rows(landed_files.compact_landing_zone(spark, any_dir), expected)


def test_load_faults(spark, any_dir):
    expected = [
        (file.file_id, record_no, file.dataset, *error)
        for file in processed(any_dir)
        for record_no, fields in enumerate(file.records, 1)
        if (error := slow.load_record(file.dataset, fields)[1])
    ]
    assert_same_rows(loading.load_faults(spark, any_dir), expected)


def test_bulk_load(spark, any_dir):
    expected = [
        ("loyalty", *row, None, None)
        for row in expected_loaded_rows(any_dir, "loyalty")
    ]
    expected += [
        ("purchases", *r[:2], None, None, *r[2:])
        for r in expected_loaded_rows(any_dir, "purchases")
    ]
    assert_same_rows(loading.bulk_load_staging(spark, any_dir), expected)


def test_load_and_publish(spark, any_dir):
    expected = slow.summary(
        *(expected_loaded_rows(any_dir, dataset) for dataset in HEADERS)
    )
    assert_same_rows(loading.load_and_publish(spark, any_dir), expected)


def test_load_history(spark, any_dir):
    expected, seen = [], set()
    for file in sorted(processed(any_dir), key=lambda f: (f.run_id, f.file_id)):
        if any(slow.load_record(file.dataset, fields)[1] for fields in file.records):
            result = "failed", 0
        else:
            is_duplicate = (file.dataset, file.content) in seen
            result = ("repeated", 0) if is_duplicate else ("loaded", len(file.records))
        seen.add((file.dataset, file.content))
        expected.append((file.file_id, file.dataset, file.run_id, *result))
    assert_same_rows(loading.load_files_once(spark, any_dir), expected)
