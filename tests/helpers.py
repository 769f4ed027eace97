"""Test helpers for writing small input tables and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

TEXT = pa.string()
TIME = pa.timestamp("us")
ID = pa.int64()
_CSV_FILE_SCHEMA = {
    "file_id": ID,
    "dataset": TEXT,
    "run_id": TEXT,
    "path": TEXT,
    "content": TEXT,
}
_RAW_BASE_SCHEMA = {
    "row_id": ID,
    "run_id": TEXT,
    "landed_at": TIME,
    "event_time": TEXT,
    "user_id": TEXT,
}
_STAGED_BASE_SCHEMA = {"event_time": TIME, "user_id": TEXT}
TABLE_SCHEMAS = {
    "workbooks": {
        "file_id": ID,
        "path": TEXT,
        "modified_at": TIME,
        "content": pa.binary(),
    },
    "landing_files": _CSV_FILE_SCHEMA,
    "processed_files": _CSV_FILE_SCHEMA,
    "raw_loyalty": _RAW_BASE_SCHEMA | {"country": TEXT, "total_lp_earned": TEXT},
    "raw_purchases": _RAW_BASE_SCHEMA | {"revenue": TEXT, "transaction_id": TEXT},
    "staged_loyalty": _STAGED_BASE_SCHEMA | {"country": TEXT, "total_lp_earned": ID},
    "staged_purchases": _STAGED_BASE_SCHEMA
    | {"revenue": pa.decimal128(10, 2), "transaction_id": TEXT},
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats get a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def read_csv_records_by_file(folder: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file under `folder`, including headers, sorted by path."""
    contents = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    return [
        dict(zip(header, row))
        for header, *rows in read_csv_records_by_file(folder)
        for row in rows
    ]


def list_data_files(folder: Path) -> set[str]:
    """List the data files under `folder`. Spark never reuses names, so rewrites change this set."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


@contextmanager
def stopping(owner: type, method: str, when=lambda *_: True, after: bool = False):
    """Inject and expect a failure just before, or `after`, a `method` call that matches `when`."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
