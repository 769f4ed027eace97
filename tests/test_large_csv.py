"""Test that whole-file and chunked CSV reads return the same records."""

import random

import pytest

from pointledger.datasets import LOYALTY
from pointledger.plans import loading
from pointledger.sinks.lake import Lake
from pointledger.sources import csv_text, processed
from tests.helpers import collect_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


@pytest.fixture
def tiny_splits(spark):
    original_conf = {
        name: spark.conf.get(name) for name in (MAX_PARTITION_BYTES_KEY, OPEN_COST_KEY)
    }
    spark.conf.set(MAX_PARTITION_BYTES_KEY, 700)
    spark.conf.set(OPEN_COST_KEY, 1)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("lines_per_piece", [1, 3, 1_000])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, tiny_splits, lines_per_piece
):
    rng = random.Random(lines_per_piece)
    # Synthetic files: mixed line endings, quoted newlines, leading blank lines, unclosed quotes and random text.
    contents = [
        'h\r\n"a\r\nb",c\r\n',
        "h\na\r\nb\nc\r",
        "\n\r\n\nh\n \n",
        '\ufeffh\n"a\n',
    ]
    contents += [
        'h\n"a',
        "h\n" + '"one\ntwo",é\n' * 200 + '"' + "long\n" * 400 + '",end',
    ]
    symbols = ["a", "é", " ", ",", ",", '"', '"', "\n", "\n", "\r\n", "\r"]
    contents += [
        "".join(rng.choices(symbols, k=size)) for size in [*range(60), 1500, 3000]
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"loyalty{index}.csv").write_bytes(content.encode())

    def read_records() -> list[tuple]:
        records_df = processed.read_processed_records(spark, tmp_path, LOYALTY)
        sorted_rows = sorted(
            collect_rows(records_df.select("path", "position", "fields"))
        )
        assert len({row[:2] for row in sorted_rows}) == len(sorted_rows)
        return [(path, fields) for path, _, fields in sorted_rows]

    whole_file_records = read_records()
    assert ("loyalty0.csv", ["a\r\nb", "c"]) in whole_file_records
    monkeypatch.setattr(processed, "STREAMED_BYTES", 0)
    monkeypatch.setattr(csv_text, "LINES_PER_PIECE", lines_per_piece)
    assert read_records() == whole_file_records


def test_load_does_not_shuffle_text_or_records(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (tmp_path / "loyalty.csv").write_text("h\n" + "2024-01-01,ab12cde,US,1\n" * 3000)
    records_df = processed.read_processed_records(
        session, tmp_path, LOYALTY, stream_all=True
    )
    parsed = loading.parse_files(tmp_path, Lake(session), LOYALTY, stream_all=True)
    for df in (records_df, loading.filter_valid_file_records(parsed)):
        df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert df.count() == 3000
