"""Test the workbook, CSV and folder readers. All corrupt files used here are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from pointledger import filesystem
from pointledger.operators import profiling
from pointledger.plans import landed_files, sheets
from pointledger.sources import csv_text, folders, workbooks, xlsx
from tests.helpers import assert_same_rows, collect_rows
from tests.xlsx_builder import SPREADSHEET_NS, RawCellXml, replace_part, build_workbook


def read_first_row(content: bytes) -> list[tuple]:
    _, values, cell_types = next(xlsx.Workbook(content).rows("s"))
    return list(zip(cell_types, values))


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize("from_1904", [True, False])
def test_cell_text_is_independent_of_string_storage_and_date_system(shared, from_1904):
    cells = [
        " é\r\n",
        None,
        datetime(2024, 3, 10, 10),
        datetime(2024, 3, 10, 1, 2, 3, 40_000),
        False,
    ]
    assert read_first_row(build_workbook({"s": [cells]}, shared, from_1904)) == [
        ("text", " é\r\n"),
        (None, None),
        ("date", "2024-03-10 10:00:00"),
        ("date", "2024-03-10 01:02:03.040"),
        ("boolean", "False"),
    ]


@pytest.mark.parametrize(
    "stored, expected",
    [
        ("><v>1.50E+2</v>", ("number", "1.50E+2")),
        ('s="3"><v>45000</v>', ("number", "45000")),
        ('s="2"><v>45000.9999999999</v>', ("date", "2023-03-16 00:00:00")),
        ('s="1"><v>1</v>', ("date", "1900-01-01 00:00:00")),
        ('s="1"><v>1e19</v>', ("number", "1e19")),
        ('t="d"><v>2024-03-10T02:30:00Z</v>', ("date", "2024-03-10 02:30:00")),
        ("><f>2*3</f><v>6</v>", ("number", "6")),
        ("><f>2*3</f>", (None, None)),
        ('t="str"><f>A2</f><v>a_x000D_b_x005F_x0041_</v>', ("text", "a\rb_x0041_")),
        ('t="s"><v>99</v>', (None, None)),
        ('t="e"><v>#DIV/0!</v>', (None, None)),
        ('t="inlineStr"><is><t/></is>', (None, None)),
        (
            't="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>c</t></rPh></is>',
            ("text", "ab"),
        ),
    ],
)
def test_parses_cell_xml_variants(stored, expected):
    assert (
        read_first_row(build_workbook({"s": [[RawCellXml(f"{stored}</c>"), "end"]]}))[0]
        == expected
    )


def test_cell_positions_are_preserved_with_or_without_cell_references():
    body = '<row/><row><c r="AB2"><v>1</v></c><c><v>2</v></c></row>'
    sheet = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    )
    workbook = xlsx.Workbook(
        replace_part(build_workbook({"s": []}), "xl/tabs/0.xml", sheet)
    )
    assert [row[:2] for row in workbook.rows("s")] == [(2, [None] * 27 + ["1", "2"])]


def test_large_sheet_is_fully_read_across_multiple_partitions(spark):
    content = build_workbook({"s": [[n, f"text {n**3}"] for n in range(1, 50_001)]})
    files_df = spark.createDataFrame(
        [(1, "a.xlsx", content)], ["file_id", "path", "content"]
    )
    rows_df = workbooks.read_sheet_rows(files_df)
    actual = collect_rows(
        rows_df.selectExpr("row_no", "header[0]", "fields[1]", "spark_partition_id()")
    )
    assert_same_rows(
        [r[:3] for r in actual], [(n, "1", f"text {n**3}") for n in range(1, 50_001)]
    )
    assert len({row[3] for row in actual}) > 1


@pytest.mark.parametrize(
    "row",
    [
        '<row r="{n}"><c><v>{n}</v></c></row><row><c><v>0</v></c></row>',
        '\n <row r="{n}"><c><v>{n}</v></c></row><row r="{n}1"/>',
        '<x:row r="{n}"><x:c><x:v>{n}</x:v></x:c></x:row>',
        '<row r="{n}"><c t="str"><v><![CDATA[</row><row r="5"></row>]]></v></c></row>',
    ],
)
def test_combined_sheet_splits_match_full_read(monkeypatch, row):
    body = "".join(row.format(n=n) for n in range(2, 200, 2))
    sheet = f'<worksheet xmlns="{SPREADSHEET_NS}" xmlns:x="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    workbook = xlsx.Workbook(
        replace_part(build_workbook({"s": []}), "xl/tabs/0.xml", sheet)
    )
    expected = list(workbook.rows("s"))
    monkeypatch.setattr(xlsx, "_CHUNK_BYTES", 40)
    assert len(expected) >= 99
    assert (
        sorted(r for split in range(3) for r in workbook.rows("s", split, 3))
        == expected
    )


@pytest.mark.parametrize("least_share_bytes", [100, 10**6])
def test_corrupt_split_invalidates_entire_file(spark, monkeypatch, least_share_bytes):
    monkeypatch.setattr(workbooks, "LEAST_SHARE_BYTES", least_share_bytes)
    body = "".join(f'<row r="{n}"><c><v>{n}</v></c></row>' for n in range(1, 20_000))
    sheet = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    )
    content = replace_part(
        build_workbook({"s": []}), "xl/tabs/0.xml", sheet.replace(">9000<", ">&<")
    )
    files_df = spark.createDataFrame(
        [(1, "a.xlsx", content)], ["file_id", "path", "content"]
    )
    assert collect_rows(
        workbooks.read_sheet_rows(files_df).selectExpr("damage IS NOT NULL")
    ) == [(True,)]


def test_random_corruption_does_not_fail_job(spark):
    rng = random.Random(5)
    valid_xlsx = build_workbook({"s": [["a"], [1], [2]]})
    offsets = (rng.randrange(len(valid_xlsx)) for _ in range(1500))
    contents = [
        valid_xlsx[:i] + rng.randbytes(2) + valid_xlsx[i + 2 :] for i in offsets
    ]
    files = [(i, "a.xlsx", content) for i, content in enumerate(contents)]
    rows_df = workbooks.read_sheet_rows(
        spark.createDataFrame(files, ["file_id", "path", "content"])
    )
    assert {n for _, n in rows_df.groupBy("file_id").count().collect()} == {1, 3}


def parse_contents(spark, contents: list[str]) -> list[list[list[str]]]:
    files_df = spark.createDataFrame(enumerate(contents), "file_id int, content string")
    records_by_file = [[] for _ in contents]
    for file_id, _, _, fields in sorted(
        collect_rows(csv_text.parse_csv_records(files_df))
    ):
        records_by_file[file_id].append(fields)
    return records_by_file


@pytest.mark.parametrize("large_file_bytes", [0, 100])
def test_block_and_whole_file_parsing_match_stdlib_csv(
    spark, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(csv_text, "RECORDS_PER_BLOCK", 2)
    monkeypatch.setattr(csv_text, "LARGE_FILE_BYTES", large_file_bytes)
    rng = random.Random(2)
    tokens = ["a", "é", " ", "\\", ",", ",", '"', '"', "\n", "\r\n"]
    contents = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    expected = [
        [r for r in csv.reader(io.StringIO(c, newline="")) if r] or [[]]
        for c in contents
    ]
    assert parse_contents(spark, contents) == expected


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    assert parse_contents(spark, ["a\rb,c\r\r\n\r"]) == [[["a\rb", "c\r"], ["\r"]]]


def test_long_fields_and_records_are_not_truncated(spark):
    content = '"' + 'x""\n' * 300_000 + '"\n' + '"a",' * 50_000
    assert parse_contents(spark, [content]) == [
        [['x"\n' * 300_000], ["a"] * 50_000 + [""]]
    ]


def test_uniform_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text('user.id,note\nNA,"say ""hi""\nbye"\n')
    assert collect_rows(csv_text.read_uniform_csv(spark, str(tmp_path))) == [
        (None, 'say "hi"\nbye')
    ]


def test_uniform_csv_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c,d\n1,1,03/10/2024 02:30,1\nNA,2.5,,x\n")
    df = profiling.with_inferred_types(csv_text.read_uniform_csv(spark, str(tmp_path)))
    assert collect_rows(df) == [
        (1, 1, datetime(2024, 3, 10, 2, 30), "1"),
        (None, 2.5, None, "x"),
    ]


def test_workbook_manifest_reports_status_of_each_file(spark, tmp_path):
    folder = tmp_path / "in box"
    workbook = build_workbook({"s": [["a"]]})
    (folder / "old").mkdir(parents=True)
    expected = {
        "résumé [1] 5%+.xlsx": (workbook, "read"),
        "empty é+%20.xlsx": (b"", "unreadable"),
        "text.xlsx": (b"a,b", "unreadable"),
        "A.XLSX": (workbook, "ignored"),
        "old/a.xlsx": (workbook, "ignored"),
    }
    for name, (content, _) in expected.items():
        (folder / name).write_bytes(content)
    manifest_df = sheets.workbook_manifest(spark, folder).select("path", "status")
    assert_same_rows(
        manifest_df, [(name, status) for name, (_, status) in expected.items()]
    )


def test_file_names_unsupported_by_jvm_encoding_raise_error(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "_file_name_encoding", lambda _: "ANSI_X3.4-1968")
    (tmp_path / "plain.xlsx").write_bytes(b"x")
    assert folders.read_folder(spark, str(tmp_path)).count() == 1
    (tmp_path / "résumé.xlsx").write_bytes(b"x")
    with pytest.raises(OSError, match="LC_ALL"):
        folders.read_folder(spark, str(tmp_path))


def test_reads_csv_folder(spark, tmp_path):
    contents = {
        "loyalty/run_id=a%2Fb/part-0.csv": "﻿userId,date\nab12cde,today\n",
        "Purchases_2024-03-11-01-00-00.csv": "revenue,note\n5,NA\n",
        "loyalty/empty.csv": "",
        "refunds/a.csv": "a\n1\n",
        "loyalty/notes.txt": "a\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    assert_same_rows(
        folders.read_csv_folder(spark, str(tmp_path)).select("dataset", "run_id"),
        [("loyalty", "a/b"), ("loyalty", ""), ("purchases", "2024-03-11-01-00-00")],
    )
    assert_same_rows(
        landed_files.read_landed_csv(spark, tmp_path).select(
            "user_id", "revenue", "extras"
        ),
        [("ab12cde", None, []), (None, "5", ["note="])],
    )
