"""Brute-force Python reference implementations of the file jobs, used to verify their results."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from xml.dom import minidom

from pointledger.functions.parsing import MISSING_TEXTS
from tests.helpers import read_table_rows
from tests.odd_tables import HEADERS

ALL_COLUMN_NAMES = [
    "date",
    "userId",
    "country",
    "total_lp_earned",
    "revenue",
    "transaction_id",
]
_HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def value(text: str | None) -> str | None:
    return None if text in MISSING_TEXTS else text


def time(text: str | None) -> datetime | None:
    iso = re.sub(r"^(\d\d)/(\d\d)/(\d{4})", r"\3-\1-\2", (text or "").strip(" "))
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?", iso, re.A
    ):
        return None
    try:
        return datetime.fromisoformat(iso)
    except ValueError:
        return None


def number(text: str | None) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.A):
        return None
    return (
        round_half_up(Decimal(text), 18) if Decimal(text).copy_abs() < 10**20 else None
    )


def round_half_up(amount: Decimal, scale: int) -> Decimal:
    return _HIGH_PRECISION_CONTEXT.quantize(amount, Decimal(10) ** -scale)


def select_fields_by_name(
    header: list, fields: list, names: list[str]
) -> tuple[list, list[tuple]]:
    """Return the values of the columns in `names`, and (name, value) for other named columns."""
    selected, extras = {}, []
    for name, text in zip(header, [*fields, *[None] * len(header)]):
        if name in names and name not in selected:
            selected[name] = text
        elif name is not None:
            extras.append((name, text))
    return [selected.get(name) for name in names], extras


def validate_row(
    dataset: str, header: list, fields: list
) -> tuple[str | None, tuple | None]:
    """Return a row's reject reason or, if valid, its four cleaned values and extra columns."""
    raw_values, extras = select_fields_by_name(header, fields, HEADERS[dataset])
    if any(
        value(text) is None for text in [*raw_values, *(text for _, text in extras)]
    ):
        return "missing_value", None
    event_time = time(raw_values[0])
    user_id = raw_values[1]
    user_id_match = re.fullmatch(r"[A-Za-z]{2}\d\d[A-Za-z]{3}\n?", user_id)
    if dataset == "loyalty":
        points = number(raw_values[3])
        clean_values = event_time, user_id, raw_values[2], points
        checks = {
            "invalid_user_id": user_id_match,
            "invalid_country": raw_values[2] in ("US", "CA"),
            "negative_points": (points or 0) >= 0,
            "invalid_date": event_time,
        }
    else:
        price = number(raw_values[2].replace("PriceInUSD=", ""))
        clean_values = (
            event_time and event_time.replace(microsecond=0),
            user_id,
            price,
            raw_values[3],
        )
        checks = {"invalid_date": event_time, "invalid_user_id": user_id_match}
        checks["invalid_revenue"] = (price or 0) > 0
    reason = next((name for name, passed in checks.items() if not passed), None)
    return reason, None if reason else (*clean_values, tuple(sorted(extras)))


def staged(dataset: str, row: tuple) -> tuple | None:
    event_time, user_id, country_or_revenue, points_or_txn_id = row[:4]
    if dataset == "loyalty":
        points = (
            None
            if points_or_txn_id is None
            else int(round_half_up(points_or_txn_id, 0))
        )
        return (
            (event_time, user_id, country_or_revenue, points)
            if -(2**63) <= (points or 0) < 2**63
            else None
        )
    price = round_half_up(country_or_revenue, 2)
    return (
        (event_time, user_id, price, points_or_txn_id)
        if abs(price) < 10**8 and len(points_or_txn_id) <= 36
        else None
    )


def exact_summary(loyalty: list[tuple], purchases: list[tuple]) -> list[tuple]:
    """Left join loyalty rows to purchases on hour and user, and aggregate using exact fractions."""
    prices = defaultdict(list)
    joined_rows = defaultdict(list)
    daily_revenue = defaultdict(Fraction)
    for event_time, user_id, price, *_ in purchases:
        prices[event_time.replace(minute=0, second=0, microsecond=0), user_id].append(
            Fraction(price)
        )
    for event_time, user_id, country, points, *_ in loyalty:
        for price in prices[event_time, user_id] or [None]:
            joined_rows[event_time, user_id, country].append((points, price))
            daily_revenue[event_time.date(), user_id] += price or 0
    rows = []
    for key, group in joined_rows.items():
        points = [Fraction(p) for p, _ in group if p is not None]
        revenues = [price for _, price in group if price is not None]
        avg_revenue = sum(revenues) / len(revenues) if revenues else 0
        daily_total = daily_revenue[key[0].date(), key[1]]
        rows.append(
            (
                *key,
                sum(points) if points else None,
                sum(revenues),
                len(revenues),
                avg_revenue,
                daily_total,
            )
        )
    return rows


def summary(loyalty: list[tuple], purchases: list[tuple]) -> list[tuple]:
    def round_to_cents(amount: Fraction) -> Decimal:
        return round_half_up(
            _HIGH_PRECISION_CONTEXT.divide(amount.numerator, amount.denominator), 2
        )

    return [
        (
            *row[:4],
            round_to_cents(row[4]),
            row[5],
            round_to_cents(row[6]),
            round_to_cents(row[7]),
        )
        for row in exact_summary(loyalty, purchases)
    ]


def findings(dataset: str, header: list, has_wrong_type) -> list[tuple[int, str]]:
    type_checks = {
        "date": "is_datetime64_any_dtype",
        "total_lp_earned": "is_numeric_dtype",
    }
    count = len([name for name in header if name is not None])
    errors = [(0, f"Column count mismatch. Expected 4, found {count}.")] * (count != 4)
    for check_no, name in enumerate(HEADERS[dataset], 1):
        check = type_checks.get(name, "is_string_dtype")
        if name not in header:
            errors.append((check_no, f"Missing expected column: {name}"))
        elif has_wrong_type(name):
            errors.append(
                (
                    check_no,
                    f"Column '{name}' has incorrect data type. Expected {check}.",
                )
            )
    return errors


@dataclass
class CsvFile:
    file_id: int
    dataset: str
    run_id: str
    content: str
    header: list[str]
    records: list[list[str]]

    def values(self, index: int) -> list[str]:
        return [
            r[index]
            for r in self.records
            if index < len(r) and value(r[index]) is not None
        ]


def read_csv_table(data_dir: str, table_name: str) -> list[CsvFile]:
    files = []
    for file_id, dataset, run_id, _, content in sorted(
        read_table_rows(data_dir, table_name)
    ):
        header, *records = [
            r for r in csv.reader(io.StringIO(content, newline="")) if r
        ] or [[]]
        if dataset in HEADERS:
            files.append(CsvFile(file_id, dataset, run_id, content, header, records))
    return files


def load_record(dataset: str, fields: list[str]) -> tuple[tuple | None, tuple | None]:
    """Return a processed record's staged row, or its first failed check and the invalid value."""
    if len(fields) != 4:
        return None, ("field_count", None)
    event_time, user_id, country_or_revenue, points_or_txn_id = (
        time(fields[0]),
        *fields[1:],
    )
    checks = {"event_time": event_time, "user_id": 1 <= len(user_id) <= 20}
    if dataset == "loyalty":
        row = staged(
            dataset, (event_time, user_id, country_or_revenue, number(points_or_txn_id))
        )
        checks["country"] = 1 <= len(country_or_revenue) <= 2
        checks["total_lp_earned"] = points_or_txn_id == "" or (
            row and row[3] is not None
        )
    else:
        row = number(country_or_revenue) is not None and staged(
            dataset, (event_time, user_id, number(country_or_revenue), "")
        )
        checks |= {"revenue": row, "transaction_id": 1 <= len(points_or_txn_id) <= 36}
        row = row and (*row[:3], points_or_txn_id)
    errors = [
        (name, text)
        for (name, passed), text in zip(checks.items(), fields)
        if not passed
    ]
    return (None, errors[0]) if errors else (row, None)


@dataclass
class Sheet:
    file_id: int
    name: str
    cells: dict[int, dict[int, tuple[str, str]]]

    def texts(self, row_no: int) -> list[str | None]:
        row = self.cells.get(row_no, {})
        return [
            row[c][1] if c in row else None for c in range(1, max(row, default=0) + 1)
        ]

    @property
    def header(self) -> list[str | None]:
        return self.texts(1)

    @property
    def data(self) -> dict[int, list[str | None]]:
        return {row_no: self.texts(row_no) for row_no in self.cells if row_no > 1}

    def absent(self, dataset: str) -> list[str]:
        return [name for name in HEADERS[dataset] if name not in self.header]

    @property
    def dataset(self) -> str:
        return next(
            (dataset for dataset in HEADERS if not self.absent(dataset)), "skipped"
        )


def read_workbook_table(data_dir: str) -> dict[int, list[Sheet] | None]:
    """Map the ID of each top-level .xlsx file to its sheets, or to None if it is unreadable."""
    workbooks = {}
    for file_id, path, _, content in read_table_rows(data_dir, "workbooks"):
        if path.endswith(".xlsx") and "/" not in path:
            try:
                workbooks[file_id] = _parse_sheets(
                    file_id, zipfile.ZipFile(io.BytesIO(content))
                )
            except Exception:
                workbooks[file_id] = None
    return workbooks


def read_sheets(data_dir: str) -> list[Sheet]:
    return [
        sheet
        for workbook in read_workbook_table(data_dir).values()
        for sheet in workbook or []
    ]


def clean_sheets(sheets: list[Sheet], dataset: str) -> tuple[list[tuple], int]:
    """Return the cleaned rows of the given sheets and the number of rejected rows."""
    validated = [
        validate_row(dataset, s.header, fields)
        for s in sheets
        for fields in s.data.values()
    ]
    valid_rows = [row for reason, row in validated if not reason]
    return list(set(valid_rows)) if dataset == "purchases" else valid_rows, len(
        validated
    ) - len(valid_rows)


def _parse_sheets(file_id: int, archive: zipfile.ZipFile) -> list[Sheet]:
    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for n in node.getElementsByTagName(tag) for c in n.childNodes
        )

    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    string_parts = [name for name in archive.namelist() if "strings" in name.lower()]
    shared_strings = [
        get_text(item, "t")
        for part in string_parts
        for item in find_elements(part, "si")
    ]
    uses_1904_epoch = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_cell(cell) -> tuple[str, str]:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        if not raw_value or cell_type == "e":
            return "", ""
        if cell_type == "b":
            return "boolean", str(raw_value == "1")
        if cell_type:
            return "text", (
                shared_strings[int(raw_value)] if cell_type == "s" else raw_value
            )
        # Styles 1 and 2 are the date formats in every test workbook.
        if cell.getAttribute("s") not in ("1", "2"):
            return "number", raw_value
        timestamp = epoch + timedelta(
            milliseconds=int(round_half_up(Decimal(raw_value) * 86_400_000, 0))
        )
        return "date", str(timestamp)[:23]

    sheets = []
    for sheet_element in find_elements("xl/workbook.xml", "sheet"):
        cells = defaultdict(dict)
        for cell in find_elements(targets[sheet_element.getAttribute("r:id")], "c"):
            address, (kind, text) = cell.getAttribute("r"), parse_cell(cell)
            if text:
                cells[int(address[1:])][ord(address[0]) - ord("A") + 1] = kind, text
        sheets.append(Sheet(file_id, sheet_element.getAttribute("name"), dict(cells)))
    return sheets
