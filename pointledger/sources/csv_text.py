"""Parse CSV files into records, using each file's own header.

Spark's CSV reader applies one schema to all files by position, and exposes neither a record's
number nor its actual field count. Validation and loading need the header, number and count, so
records are extracted with regular expressions inside the JVM.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.functions.parsing import null_if_missing
from pointledger.operators.frames import (
    split_and_distribute,
    materialize_for_join,
    with_columns_evaluated_once,
)
from pointledger.session import materialize

# A quote opens a quoted field only at the start of a field, and a lone CR is ordinary text.
# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_COMMA_AND_FIELD = rf"\G,((?:{_QUOTED})?+[^,]*+)"
_NEEDLESSLY_QUOTED = r'^"[^",]*+"(?:,"[^",]*+")*+\z'
_ALL_QUOTES_CLOSED = rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,\n]*+[,\n])*+\z'
_BYTE_ORDER_MARK_BYTES = 3

RECORDS_PER_BLOCK = 10_000
# Smaller files are not worth splitting into blocks.
LARGE_FILE_BYTES = 1 << 20
LINES_PER_PIECE = 1_000
# Spark reads up to 4,096 stored chunks per batch, unless their row group ends earlier.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2 << 20, "parquet.block.row.count.limit": 64}
_DENSE_TEXT = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Explode each file's `content` into rows of `header`, `record_no` and `fields`.

    Record 0 is the header itself. An empty file gets an empty header record, so every file appears
    in the output. Empty lines are skipped. Large files are first split into blocks of whole
    records so they can be parsed in parallel.
    """
    content = F.col("content")
    first_record = F.col("first")
    passthrough_cols = [
        name for name in files.columns if name not in ("content", "size", "spread")
    ]

    def explode_blocks(df: DataFrame) -> DataFrame:
        blocks = F.posexplode(_split_blocks(content, first_record)).alias(
            "piece_no", "block"
        )
        with_header = with_columns_evaluated_once(
            df, first=F.regexp_extract(content, f"^{_RECORD}", 1)
        )
        return with_header.select(*passthrough_cols, first_record, blocks)

    header = F.when(first_record == "", F.array()).otherwise(
        _split_fields(first_record)
    )
    records = with_columns_evaluated_once(
        split_and_distribute(files, explode_blocks), header=header
    ).select(
        "*", F.posexplode_outer(_split_records(F.col("block"))).alias("index", "record")
    )
    record_no = F.col("piece_no") * RECORDS_PER_BLOCK + F.col("index")
    return with_columns_evaluated_once(
        records, fields=_split_fields(F.col("record"))
    ).select(
        *passthrough_cols,
        "header",
        F.coalesce(record_no, F.lit(0)).alias("record_no"),
        F.coalesce("fields", F.array()).alias("fields"),
    )


def data_records(files: DataFrame) -> DataFrame:
    """Return the output of `parse_csv_records` without the header records."""
    return parse_csv_records(files).filter(F.col("record_no") > 0)


def group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group consecutive lines of an LF-delimited text scan into `uri, size, place, text` chunks.

    Lines arrive in order, so they are concatenated within each partition, with no sort or shuffle.
    """

    def concat_lines(batches):
        for batch in batches:
            is_start = np.arange(len(batch)) % LINES_PER_PIECE == 0
            for key in (batch["uri"], batch["split"]):
                is_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                    zero_copy_only=False
                )
            offsets = np.append(np.flatnonzero(is_start), len(batch))
            text = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]), b"\n"
            )
            yield batch.drop_columns("text").take(offsets[:-1]).append_column(
                "text", text
            )

    numbered = lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").cast("binary").alias("text"),
    )
    sort_key = F.struct("split", "line_no").alias("place")
    text = F.concat(F.col("text").cast("string"), F.lit("\n")).alias("text")
    return numbered.mapInArrow(concat_lines, numbered.schema).select(
        "uri", "size", sort_key, text
    )


def parse_chunk_records(chunks: DataFrame, kept: list[str]) -> DataFrame:
    """Parse chunks into data records with the `kept` columns, an increasing `position` and `fields`.

    Expects the output of `group_lines_into_chunks` plus a `file_id`. A task cannot tell whether a
    chunk starts inside quotes, so it computes the end state for both cases and a window resolves
    the actual one. Text that continues a record is moved to the chunk where that record started.
    """
    chunk_key = ["file_id", "place"]
    text = F.col("text")
    starts_in_quotes = F.col("inside")
    chunks = materialize(_with_quote_state(chunks), _SMALL_ROW_GROUPS | _DENSE_TEXT)
    unpadded_text = F.when(F.col("padded"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    resolved = chunks.join(
        materialize_for_join(_resolve_chunk_boundaries(chunks)), chunk_key
    ).withColumn("text", unpadded_text)
    fragments = F.sort_array(
        F.collect_list(F.struct("place", F.left(text, "overhang").alias("part")))
    )
    continuation_text = F.array_join(fragments["part"], "")
    continuations = (
        resolved.filter(starts_in_quotes)
        .groupBy("file_id", "owner")
        .agg(continuation_text)
    )
    remaining_text = F.when(
        starts_in_quotes, F.substr(text, F.col("overhang") + 1)
    ).otherwise(text)
    blocks = resolved.join(
        materialize_for_join(continuations.toDF(*chunk_key, "ending")),
        chunk_key,
        "left",
    )
    records = with_columns_evaluated_once(
        blocks, block=F.concat_ws("", remaining_text, "ending")
    ).select(
        *kept, "number", "has_header", F.posexplode(_split_records(F.col("block")))
    )
    position = F.col("number").cast("bigint") * LINES_PER_PIECE + F.col("pos")
    data_rows = records.filter((F.col("pos") > 0) | ~F.col("has_header"))
    parsed = with_columns_evaluated_once(data_rows, fields=_split_fields(F.col("col")))
    return parsed.select(*kept, position.alias("position"), "fields")


def remove_records(files: DataFrame, record_numbers_col: str) -> DataFrame:
    """Remove the records listed in the array column `record_numbers_col` from each file's `content`.

    All other records keep their quotes and line endings. Files with a null array are not parsed.
    """
    has_removals = F.col(record_numbers_col).isNotNull()
    raw_records = F.regexp_extract_all("content", F.lit(rf"\G{_RECORD}(?:\r?\n)*+"), 0)
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("records") - 1), record_numbers_col
    )
    retained_text = F.array_join(
        F.transform(retained_numbers, lambda record_no: F.get("records", record_no)), ""
    )
    parsed = with_columns_evaluated_once(
        files, records=F.when(has_removals, raw_records)
    )
    content = F.when(has_removals, retained_text).otherwise(F.col("content"))
    return parsed.withColumn("content", content).drop("records", record_numbers_col)


def read_uniform_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files of any size that share a header as strings, with null for missing values.

    A file with a different header fails the read instead of being matched by position.
    """
    df = spark.read.csv(
        paths, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    positional_names = [f"column_{index}" for index in range(len(df.columns))]
    normalized = df.toDF(*positional_names).select(
        *(null_if_missing(F.col(name)) for name in positional_names)
    )
    return normalized.toDF(*df.columns)


def _with_quote_state(chunks: DataFrame) -> DataFrame:
    """Add the per-chunk metadata that lets `_resolve_chunk_boundaries` avoid reading the text.

    `opens` is true if the chunk ends inside quotes when it starts outside them, and `stays` if it
    does when it starts inside. For a chunk that starts inside quotes, `overhang` is the number of
    leading characters that belong to the previous record.
    """
    text = F.col("text")
    with_open_quote = F.concat(F.lit('"'), text)
    state_cols = {
        "opens": text.contains('"') & ~text.rlike(_ALL_QUOTES_CLOSED),
        "stays": ~with_open_quote.rlike(_ALL_QUOTES_CLOSED),
        "overhang": F.length(
            F.regexp_extract(with_open_quote, rf"^{_RECORD}(?:\r?\n)?", 0)
        )
        - 1,
        "characters": F.length(text),
        "bytes": F.octet_length(text),
        "is_blank": text.rlike(r"^(?:\r?\n)*+\z"),
    }
    return chunks.withColumns(state_cols)


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Find the chunks that start `inside` quotes and the `owner` chunk whose record they continue.

    A chunk whose end state is independent of its start state resets the quote state; any other
    chunk with `opens` toggles it. The last chunk is `padded` if the file has no trailing line feed.
    """
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.col("flips")
    flips_at_reset = F.max(F.when(F.col("opens") == F.col("stays"), flips)).over(
        preceding_window
    )
    starts_record = ~F.col("inside") | (F.col("overhang") < F.col("characters"))
    extra_bytes = F.sum("bytes").over(file_window) - F.col("size")
    is_last = F.lead("place").over(ordered_window).isNull()
    return (
        chunks.withColumn("flips", F.count_if("opens").over(preceding_window))
        .withColumn("inside", (flips - F.coalesce(flips_at_reset, F.lit(0))) % 2 == 1)
        .select(
            "file_id",
            "place",
            "inside",
            F.row_number().over(ordered_window).alias("number"),
            F.max(F.when(starts_record, F.col("place")))
            .over(preceding_window)
            .alias("owner"),
            (F.count_if(~F.col("is_blank")).over(preceding_window) == 0).alias(
                "has_header"
            ),
            (is_last & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES)).alias("padded"),
        )
    )


def _split_blocks(content: Column, first_record: Column) -> Column:
    """Split large files into blocks. Every file yields at least one, even if it has no records."""
    blocks = F.regexp_extract_all(
        content, F.lit(rf"\G(?:{_RECORD}){{1,{RECORDS_PER_BLOCK}}}+"), 0
    )
    is_large = (F.octet_length(content) > LARGE_FILE_BYTES) & (first_record != "")
    return F.when(is_large, blocks).otherwise(F.array(content))


def _split_records(block: Column) -> Column:
    lines = F.array_remove(
        F.split(F.replace(block, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    records = F.regexp_extract_all(block, F.lit(rf"\G{_RECORD}"), 1)
    return F.when(block.contains('"'), records).otherwise(lines)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            record.rlike(_NEEDLESSLY_QUOTED),
            F.split(F.replace(record, F.lit('"')), ","),
        )
        .otherwise(F.transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    quoted_text = F.regexp_extract(field, f'^"({_INSIDE_QUOTES})', 1)
    trailing_text = F.regexp_replace(field, f"^{_QUOTED}", "")
    return (
        F.when(~field.startswith('"'), field)
        .when(field.endswith('"') & ~inner.contains('"'), inner)
        .otherwise(
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
        )
    )
