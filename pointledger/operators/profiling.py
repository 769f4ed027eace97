"""Profile raw data before cleaning: files, column statistics, types and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.functions.money import coalesce_zero, total
from pointledger.functions.parsing import (
    is_missing,
    is_time,
    null_if_missing,
    parse_number,
    parse_time,
)
from pointledger.functions.times import floor_second, seconds_between
from pointledger.operators.frames import (
    look_up,
    create_local_df,
    union_by_name,
    with_columns_evaluated_once,
)
from pointledger.operators.ranking import with_running_totals
from pointledger.session import materialize
from pointledger.sources import workbooks

# Value types as bit flags, so all types seen in a column can be combined into one bit mask.
_INTEGER, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def build_manifest(files: DataFrame) -> DataFrame:
    """List each file as `read`, `ignored` or `unreadable`, linking duplicates to their original.

    Files are deduplicated by content hash, and only the first of each set is decoded.
    """
    is_workbook = workbooks.is_workbook_path(F.col("path"))
    listing = materialize(
        files.select(
            "file_id",
            "path",
            F.length("content").cast("bigint").alias("size_bytes"),
            F.when(is_workbook, F.sha2("content", 256)).alias("digest"),
        )
    )
    unique_files = (
        listing.filter(is_workbook)
        .groupBy("digest")
        .agg(F.min("file_id").alias("file_id"))
    )
    decode_stats = (
        workbooks.read_sheet_rows(files.join(unique_files, "file_id", "left_semi"))
        .filter((F.col("row_no") == 1) | F.col("damage").isNotNull())
        .groupBy("file_id")
        .agg(F.count("row_no").alias("sheets"), F.count("damage").alias("faults"))
    )
    stats_by_digest = unique_files.join(
        decode_stats, "file_id", "left"
    ).withColumnRenamed("file_id", "original")
    skip_status = F.when(~is_workbook, "ignored").when(
        F.col("faults") > 0, "unreadable"
    )
    return look_up(listing, stats_by_digest, ["digest"]).select(
        "file_id",
        "path",
        skip_status.otherwise("read").alias("status"),
        "size_bytes",
        F.when(skip_status.isNull(), coalesce_zero("sheets").cast("int")).alias(
            "sheet_count"
        ),
        F.when(skip_status.isNull(), F.nullif("original", "file_id")).alias("copy_of"),
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds every value, for each column of each CSV file."""
    text = F.when(F.col("record_no") > 0, F.get("fields", "index"))
    cells = records.select("*", F.posexplode("header").alias("index", "column_name"))
    return (
        with_columns_evaluated_once(cells, kind=_infer_value_type(text))
        .groupBy("file_id", (F.col("index") + 1).alias("column_no"), "column_name")
        .agg(
            _narrowest_type(F.col("kind")).alias("inferred_type"),
            F.count("kind").alias("present_values"),
            (F.max("record_no") - F.count("kind")).alias("missing_values"),
        )
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to timestamps or numbers if all values parse; missing values become null."""
    converters = {
        "integer": lambda text: parse_number(text).cast("decimal(20,0)"),
        "decimal": parse_number,
        "time": parse_time,
    }
    types = df.agg(
        *(_narrowest_type(_infer_value_type(F.col(name))) for name in df.columns)
    ).first()
    column_converters = {
        name: converters.get(t, null_if_missing) for name, t in zip(df.columns, types)
    }
    return df.withColumns(
        {name: convert(F.col(name)) for name, convert in column_converters.items()}
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing and distinct counts, lengths and the mode of string columns in one scan."""
    value, count = F.col("value"), F.col("count")
    value_counts = df.unpivot([], list(columns), "column_name", "value")
    value_counts = value_counts.groupBy("column_name", "value").count()
    column_names_df = create_local_df(
        df.sparkSession, zip(columns), "column_name string"
    )
    is_present = ~is_missing(value)
    most_frequent = F.min(F.when(is_present, F.struct((-count).alias("rank"), value)))
    return (
        union_by_name([value_counts, column_names_df])
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_values"),
            total(F.when(~is_present, count)).alias("missing_values"),
            F.count_if(is_present).alias("distinct_values"),
            F.min(F.when(is_present, F.length(value))).alias("min_length"),
            F.max(F.when(is_present, F.length(value))).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def compute_arrival_delays(
    df: DataFrame, unit: Sequence[str], late_after_hours: int = 72
) -> DataFrame:
    """Summarize the delay in seconds from `event_time` to `landed_at`, grouped by `unit`.

    Exact percentiles come from cumulative histogram counts, to avoid sorting a run in one task.
    """
    raw_counts = df.groupBy(*unit, "landed_at", "event_time").count()
    parsed_df = with_columns_evaluated_once(
        raw_counts, time=parse_time(F.col("event_time"))
    ).filter("time IS NOT NULL")
    delay_seconds = seconds_between(floor_second("time"), floor_second("landed_at"))
    histogram = parsed_df.groupBy(*unit, delay_seconds.alias("delay")).agg(
        F.sum("count").alias("count")
    )
    delay, count = F.col("delay"), F.col("count")

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("count_before") + count) * 100 >= F.col(
            "count_overall"
        ) * percent
        return F.min(F.when(reaches_percentile, delay))

    return (
        with_running_totals(histogram, delay, ["count"], within=unit)
        .groupBy(*unit)
        .agg(
            total(count).alias("timed_rows"),
            total(F.when(delay < 0, count)).alias("future_rows"),
            total(F.when(delay > late_after_hours * 3600, count)).alias("late_rows"),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def _infer_value_type(text: Column) -> Column:
    numeric_type = F.when(text.rlike("[.eE]"), _DECIMAL).otherwise(_INTEGER)
    return (
        F.when(is_missing(text), None)
        .when(parse_number(text).isNotNull(), numeric_type)
        .when(is_time(text), _TIME)
        .otherwise(_TEXT)
    )


def _narrowest_type(type_flag: Column) -> Column:
    type_mask = F.bit_or(type_flag)
    return (
        F.when(type_mask.isNull(), "empty")
        .when(type_mask == _INTEGER, "integer")
        .when(type_mask <= _INTEGER + _DECIMAL, "decimal")
        .when(type_mask == _TIME, "time")
        .otherwise("text")
    )
