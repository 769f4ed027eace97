"""Decode workbook files into sheet rows on the executors."""

import sys
from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointledger.operators.frames import split_and_distribute
from pointledger.sources import xlsx

_TEXTS = pa.list_(pa.string())
_SHEET_ROW = pa.struct(
    [
        ("file_id", pa.int64()),
        ("path", pa.string()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("header", _TEXTS),
        ("fields", _TEXTS),
        ("kinds", _TEXTS),
        ("damage", pa.string()),
    ]
)
_BATCH_ROWS = 10_000

# Each shard decompresses the whole workbook, so limit the shard count and avoid tiny shards.
LEAST_SHARE_BYTES = 1 << 18
MOST_SHARES = 8


def is_workbook_path(path: Column) -> Column:
    """Check whether a path is directly in the input folder and ends in `.xlsx` (case-sensitive)."""
    return path.endswith(".xlsx") & ~path.contains("/")


def read_sheet_rows(
    files: DataFrame, sheet_names: Collection[str] | None = None
) -> DataFrame:
    """Read the sheet rows of the workbooks in `files`, optionally limited to `sheet_names`.

    `fields` and `kinds` hold a row's cell values and cell types by column, null for empty cells,
    and `header` holds the values of row 1. Row 1 is always emitted, so empty sheets appear in the
    output; later rows appear only if they contain a value. A file with any corruption yields a
    single row with no sheet name and the error in `damage`.

    Large workbooks flagged with `spread` are sharded across tasks.
    """

    def explode_shards(df: DataFrame) -> DataFrame:
        shards_by_size = F.least(
            F.floor(F.length("content") / LEAST_SHARE_BYTES) + 1, F.lit(MOST_SHARES)
        )
        num_shards = F.when(F.col("spread"), shards_by_size).otherwise(1)
        shard_index = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("piece_no")
        return df.select(
            "file_id", "path", "content", num_shards.alias("shares"), shard_index
        )

    return split_and_distribute(
        files.where(is_workbook_path(F.col("path"))), explode_shards
    ).mapInArrow(
        partial(_decode_files, sheet_names=sheet_names),
        from_arrow_schema(pa.schema(_SHEET_ROW)),
    )


def cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-empty cell, with its position, type and text."""
    row_key = ["file_id", "sheet_name", "row_no"]
    return (
        sheet_rows.select(
            *row_key,
            F.posexplode(F.arrays_zip("kinds", "fields")).alias("index", "cell"),
        )
        .where(F.col("cell.fields").isNotNull())
        .select(
            *row_key,
            (F.col("index") + 1).alias("column_no"),
            F.col("cell.kinds").alias("kind"),
            F.col("cell.fields").alias("cell_text"),
        )
    )


def _decode_files(
    batches: Iterator[pa.RecordBatch], sheet_names
) -> Iterator[pa.RecordBatch]:
    pending, pending_rows = [], 0
    for batch in batches:
        for file in zip(*batch.columns):
            for chunk in _decode_file(*(value.as_py() for value in file), sheet_names):
                pending.append(chunk)
                pending_rows += len(chunk)
                if pending_rows >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_struct_array(pa.concat_arrays(pending))
                    pending, pending_rows = [], 0
    if pending_rows:
        yield pa.RecordBatch.from_struct_array(pa.concat_arrays(pending))


def _decode_file(
    file_id: int,
    path: str,
    content: bytes,
    num_shards: int,
    shard_index: int,
    sheet_names,
) -> list[pa.StructArray]:
    """Decode one shard of a file, buffering rows in Arrow until the whole file is validated."""
    chunks, rows = [], []
    try:
        workbook = xlsx.Workbook(content)
        for name in workbook.sheet_names:
            if sheet_names is not None and name not in sheet_names:
                workbook.check(name)
                continue
            header, header_kinds = [], []
            for row_no, values, kinds in workbook.rows(name, shard_index, num_shards):
                if row_no == 1:
                    header, header_kinds = values, kinds
                else:
                    rows.append(
                        (file_id, path, name, row_no, header, values, kinds, None)
                    )
                if len(rows) >= _BATCH_ROWS:
                    chunks.append(pa.array(rows, _SHEET_ROW))
                    rows = []
            if shard_index == 0:
                rows.append(
                    (file_id, path, name, 1, header, header, header_kinds, None)
                )
        return [*chunks, pa.array(rows, _SHEET_ROW)]
    except xlsx.DAMAGE as error:
        error_row = {"file_id": file_id, "path": path, "damage": repr(error)}
        return [pa.array([error_row], _SHEET_ROW)] if shard_index == 0 else []


# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
