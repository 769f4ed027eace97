"""Small test tables with many edge cases. All IDs, amounts and corrupt files are synthetic.

Values are sampled from short lists so that duplicates, ties and conflicts are common.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.xlsx_builder import (
    RawCellXml,
    build_zip_archive,
    replace_part,
    build_workbook,
)

HEADERS = {
    "loyalty": ["date", "userId", "country", "total_lp_earned"],
    "purchases": ["date", "userId", "revenue", "transaction_id"],
}
SHEET_NAMES = {"loyalty": "Loyalty Earned Hourly", "purchases": "Purchases"}
RUNS = ["2024-03-11-01-00-00", "2024-03-13-04-00-00", "007", "a/b=c %+", ""]
USER_IDS = ["gu00est", "gu00est", "ab12cde", "AB12CDE", "ab12cde\n", "zz٠١zzz"]
TRANSACTION_IDS = [
    "t1",
    "t2",
    "T2",
    "t3",
    "00000000-0000-0000-0000-000000000000",
    "🎲" * 36,
]

# For each source column: values that pass validation, and edge cases that may fail it.
TEXTS = {
    "date": (
        [
            *("2024-03-10 02:00:00", "03/10/2024 02:00", "2024-03-10T02:00:00.000000"),
            *("2024-03-10 02:30:00.9", "2024-03-10 02:30:00.1", " 2024-03-10 03:00 "),
            *(
                "2024-03-09",
                "2024-03-09 23:00:00",
                "2024-03-12 10:00:00",
                "1969-12-31 23:59:59.5",
            ),
        ],
        [
            *(
                "2024-02-30",
                "2024-03-10 24:00",
                "0000-01-01",
                "2024-3-10",
                "2024-03-10 02:00Z",
            ),
            *(
                "0001-01-01 00:00",
                "9999-12-30 23:00",
                "1582-10-10",
                "2024-03-10\n",
                "45000",
            ),
        ],
    ),
    "userId": (
        USER_IDS,
        [" ab12cde", "ab12cde\r", "ab12cde\n\n", 'a,"b"\\', "230417", "x" * 21],
    ),
    "country": (["US", "CA"], ["us", " CA\t", "ＵＳ", "uſ", "MX", "USA"]),
    "total_lp_earned": (
        ["0", "7", "2.5", "5.", "1.25E+2", " +3 ", "0.125", "0.135"],
        [
            "-0.4",
            "-0",
            "abc",
            "inf",
            "1e19",
            "99999999999999999999",
            "1e20",
            "٩",
            "1,000",
        ],
    ),
    "revenue": (
        [
            "PriceInUSD=4.99",
            "4.990",
            "PriceInUSD=4.9949",
            "PriceInUSD=5.26",
            "0.004",
            "1.005",
        ],
        [
            "PriceInUSD=0",
            "PriceInUSD=",
            "PriceInUSD=NaN",
            "$5",
            "99999999.995",
            "2PriceInUSD=5",
        ],
    ),
    "transaction_id": (TRANSACTION_IDS, ["x" * 37, 'say "hi",\r\nbye', "12345", " "]),
    "note": (["a", "b"], ["=", "line\nbreak", "1"]),
}


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "workbooks": _generate_workbooks(rng),
        "landing_files": _generate_csv_files(rng, odd_share=0.1, tagged=True),
        "processed_files": _generate_csv_files(rng, odd_share=0.02, tagged=False),
        "raw_loyalty": _generate_raw_rows(rng, "loyalty"),
        "raw_purchases": _generate_raw_rows(rng, "purchases"),
        "staged_loyalty": _generate_staged_loyalty(rng),
        "staged_purchases": _generate_staged_purchases(rng),
    }


def _text(rng: random.Random, column: str, odd_share: float = 0.15) -> str | None:
    valid_values, edge_cases = TEXTS.get(column, TEXTS["note"])
    return rng.choice(
        [*edge_cases, None, "", "NA", " "] if rng.random() < odd_share else valid_values
    )


def _generate_header(rng: random.Random, dataset: str) -> list[str]:
    header = list(HEADERS[dataset])
    if rng.random() < 0.4:
        header += rng.sample(["note", "note", "userId", "revenue", "userid", "a,b"], 2)
        rng.shuffle(header)
        del header[: rng.choice([0, 0, 1])]
    return header


def _generate_raw_rows(rng: random.Random, dataset: str) -> list[tuple]:
    landing_times = [
        datetime(2024, 3, 13, 3),
        datetime(2024, 3, 13, 3, 0, 0, 1),
        datetime(2024, 3, 11),
    ]
    return [
        (
            i,
            rng.choice(RUNS),
            rng.choice(landing_times),
            *(_text(rng, c) for c in HEADERS[dataset]),
        )
        for i in rng.sample(range(-50, 5000), 900)
    ]


def _generate_csv_files(
    rng: random.Random, odd_share: float, tagged: bool
) -> list[tuple]:
    contents = [
        ("loyalty", ""),
        ("loyalty", ""),
        ("purchases", "\n\r\n"),
        ("refunds", "a\n1\n"),
    ]
    for dataset in list(HEADERS) * 30:
        header, buffer = _generate_header(rng, dataset), io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
        )
        writer.writerow(header)
        for _ in range(rng.choice([0, 1, 5, 20])):
            fields = [_text(rng, column, odd_share) for column in [*header, "surplus"]]
            num_fields = len(header) + (
                rng.choice([-2, 1]) if rng.random() < odd_share else 0
            )
            writer.writerow(fields[:num_fields])
        content = (
            buffer.getvalue()
            if tagged
            else buffer.getvalue().replace("PriceInUSD=", "")
        )
        contents += [(dataset, content)] * rng.choice([1, 1, 2])
    return [
        (i, dataset, rng.choice(RUNS), f"{dataset}/{i % 50}.csv", content)
        for i, (dataset, content) in enumerate(contents)
    ]


def _generate_workbooks(rng: random.Random) -> list[tuple]:
    typed_values = {
        "date": [datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 2, 5, 0, 120_000)],
        "total_lp_earned": [5, 0.5, RawCellXml('s="3"><v>12</v></c>')],
        "note": [True, RawCellXml('t="e"><v>#REF!</v></c>')],
    }

    def generate_sheet(dataset: str) -> list[list]:
        header = _generate_header(rng, dataset)
        header.insert(rng.choice([1, 9, 9]), None)
        typed_fraction = rng.choice([0, 0.5, 1])

        def generate_cell(column: str | None):
            is_typed = column in typed_values and rng.random() < typed_fraction
            return (
                rng.choice(typed_values[column])
                if is_typed
                else _text(rng, column, 0.05)
            )

        rows = [
            [generate_cell(column) for column in header]
            for _ in range(rng.choice([0, 3, 25]))
        ]
        return [header, [], *rows]

    workbooks = []
    for _ in range(16):
        sheets = {
            name: generate_sheet(dataset) for dataset, name in SHEET_NAMES.items()
        }
        sheets['more, "odd"'] = generate_sheet(rng.choice(list(HEADERS)))
        sheets["other"] = rng.choice(
            [[], [["Title"], *generate_sheet("loyalty")], [[], [1]]]
        )
        workbooks.append(
            build_workbook(
                sheets, shared=rng.random() < 0.5, from_1904=rng.random() < 0.5
            )
        )
    combined_header = [[*HEADERS["purchases"], "country", "total_lp_earned"]]
    workbooks.append(
        build_workbook(
            {
                "Purchases": [
                    *combined_header,
                    ["2024-03-09", "ab12cde", "3", "t9", "US", 4],
                ]
            }
        )
    )
    workbooks += [
        workbooks[0],
        b"",
        b"",
        workbooks[1][:200],
        build_zip_archive({"notes.xml": "<notes/>"}),
    ]
    workbooks.append(
        replace_part(workbooks[2], "xl/tabs/3.xml", "<worksheet><sheetData>")
    )
    files = [(f"é [{i % 20}].xlsx", content) for i, content in enumerate(workbooks)]
    files += [(path, workbooks[0]) for path in ("A.XLSX", "a.xls", "old/a.xlsx")]
    rng.shuffle(files)
    return [
        (i, path, datetime(2024, 3, 11), content)
        for i, (path, content) in enumerate(files)
    ]


def _random_event_time(rng: random.Random, on_hour_probability: float) -> datetime:
    day = rng.choice(
        [datetime(2024, 3, 10)] * 6
        + [datetime(2024, 3, 10) - timedelta(rng.randrange(70))] * 4
    )
    hour = day + timedelta(hours=rng.choice([-25, -24, -1, 0, 1, 2, 2, 4, 6]))
    offsets = [0, 0.000001, 30, 60, 90, 90.5, 1800, 3540, 3570, 3599.999999]
    return hour + timedelta(
        seconds=0 if rng.random() < on_hour_probability else rng.choice(offsets)
    )


def _random_user_id(rng: random.Random) -> str:
    extra_ids = ["", "NA", ' a,"b"\r', "￿", "🎲", f"us{rng.randrange(25):02d}ers"]
    return rng.choice(
        [*USER_IDS, "gu00est", "gu00est", *extra_ids, *extra_ids[-1:] * 6]
    )


def _generate_staged_loyalty(rng: random.Random) -> list[tuple]:
    countries = ["US"] * 8 + ["CA"] * 3 + ["us", "all", "unknown", ""]
    points = [None, 0, 5, 5, 5, 6, 7, 40, -3, 10**9]
    rows = [
        (
            _random_event_time(rng, 0.7),
            _random_user_id(rng),
            rng.choice(countries),
            rng.choice(points),
        )
        for _ in range(700)
    ]
    return [*rows, *rows[:40], (datetime(1969, 12, 31, 23, 30), "ab12cde", "US", 1)]


def _generate_staged_purchases(rng: random.Random) -> list[tuple]:
    prices = [
        Decimal(p)
        for p in ("4.99", "4.99", "4.99", "5.26", "0", "-7.01", "99999999.99")
    ]
    rows = [
        (
            _random_event_time(rng, 0.1),
            _random_user_id(rng),
            rng.choice(prices),
            f"n{rng.randrange(9000)}",
        )
        for _ in range(500)
    ]
    rows += [
        (_random_event_time(rng, 0), u, prices[0], t)
        for u in USER_IDS[1:4]
        for t in TRANSACTION_IDS[2:]
    ]
    rows.append((datetime(2023, 6, 1), "ab12cde", prices[0], "t1"))
    return [
        *rows,
        *rows[:30],
        (datetime(1969, 12, 31, 23, 45), "ne00ver", prices[4], "t0"),
    ]
