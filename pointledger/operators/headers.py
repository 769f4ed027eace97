"""Header-based field extraction and routing of sheets to datasets.

Sheet rows and CSV records share one structure: a `header` array and a `fields` array. Names must
match exactly. An unnamed sheet column has a null in the header and is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pointledger.datasets import DATASETS, Dataset, Field
from pointledger.operators.frames import with_columns_evaluated_once

SKIPPED = "skipped"

EXTRAS_TYPE = ArrayType(
    StructType().add("name", StringType()).add("value", StringType())
)
SHEET_ROW_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("sheet_name", "string")
    .add("row_no", "integer")
)


def column_count() -> Column:
    return F.size(F.array_compact("header"))


def get_value_by_header(name: str, array_col: str = "fields") -> Column:
    """Return the element of `array_col` for the first header matching `name`, or null if none."""
    return F.get(array_col, _header_index(name))


def missing_column_names(dataset: Dataset) -> Column:
    """Return the dataset's column names that are missing from the header, in dataset order."""
    return F.array_except(F.lit(dataset.header), "header")


def has_required_columns(dataset: Dataset) -> Column:
    return F.least(*(F.array_position("header", name) for name in dataset.header)) > 0


def match_dataset() -> Column:
    """Return the name of the first dataset whose columns are all in the header, or `skipped`."""
    return F.coalesce(
        *(F.when(has_required_columns(d), d.name) for d in DATASETS), F.lit(SKIPPED)
    )


def select_fields_by_name(
    records: DataFrame, fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    """Select the `keep` columns, a string column for each of `fields`, and the rest as `extras`.

    `extras` lists names and values in header order. A duplicate of a known name is an extra column.
    """
    index_names = {field.column: f"{field.column}_index" for field in fields}
    indexed_df = with_columns_evaluated_once(
        records, **{index_names[f.column]: _header_index(f.header) for f in fields}
    )
    index_cols = [F.col(index) for index in index_names.values()]
    entries = F.transform(
        "header",
        lambda name, i: F.struct(name.alias("name"), F.get("fields", i).alias("value")),
    )
    extra_entries = F.filter(
        entries, lambda entry, i: entry["name"].isNotNull() & ~i.isin(*index_cols)
    )
    # Higher-order functions are interpreted, so skip them for rows with no extra columns.
    has_extras = F.size("header") > sum(
        (index >= 0).cast("int") for index in index_cols
    )
    extras = F.when(has_extras, extra_entries).otherwise(F.array()).cast(EXTRAS_TYPE)
    value_cols = (
        F.get("fields", index).alias(column) for column, index in index_names.items()
    )
    return with_columns_evaluated_once(indexed_df, extras=extras).select(
        *keep, *value_cols, "extras"
    )


def summarize_sheet_routing(df: DataFrame) -> DataFrame:
    """Return one row per sheet with its target dataset, size and missing columns per dataset."""
    sheets = (
        df.filter(F.col("damage").isNull())
        .groupBy("file_id", "sheet_name", "header")
        .agg(F.count_if(F.col("row_no") > 1).alias("data_rows"))
    )
    return sheets.select(
        "file_id",
        "sheet_name",
        match_dataset().alias("dataset"),
        column_count().alias("column_count"),
        "data_rows",
        *(missing_column_names(d).alias(f"absent_for_{d.name}") for d in DATASETS),
    )


def routed_schema(dataset: Dataset) -> StructType:
    """Return the output schema of `get_routed_rows`."""
    string_fields = [StructField(name, StringType()) for name in dataset.columns]
    return StructType(
        [*SHEET_ROW_SCHEMA, *string_fields, StructField("extras", EXTRAS_TYPE)]
    )


def get_routed_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the data rows of sheets routed to `dataset`, with fields selected by column name."""
    return _select_data_rows(df.filter(match_dataset() == dataset.name), dataset)


def get_named_sheet_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the data rows of sheets that have the dataset's sheet name and all its columns."""
    matches_sheet_name = F.col("sheet_name") == dataset.sheet_name
    return _select_data_rows(
        df.filter(matches_sheet_name & has_required_columns(dataset)), dataset
    )


def find_unprocessed_inputs(df: DataFrame) -> DataFrame:
    """Return unreadable files and skipped sheets, which would otherwise be dropped silently."""
    is_unreadable = F.col("damage").isNotNull()
    is_skipped = (F.col("row_no") == 1) & (match_dataset() == SKIPPED)
    return df.filter(is_unreadable | is_skipped).select(
        "file_id",
        "path",
        "sheet_name",
        F.when(is_unreadable, "unreadable_file")
        .otherwise("skipped_sheet")
        .alias("problem"),
        F.coalesce("damage", F.concat(F.lit("header: "), F.to_json("header"))).alias(
            "detail"
        ),
    )


def summarize_header_layouts(records: DataFrame) -> DataFrame:
    """Return one row per dataset and distinct CSV header, compared with the expected header."""
    layouts = (
        records.groupBy("dataset", "header", "run_id")
        .agg(
            F.count_if(F.col("record_no") == 0).alias("files"),
            F.count_if(F.col("record_no") > 0).alias("data_records"),
        )
        .groupBy("dataset", "header")
        .agg(
            F.sum("files").alias("files"),
            F.sum("data_records").alias("data_records"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )
    expected = F.coalesce(
        *(F.when(F.col("dataset") == d.name, F.lit(d.header)) for d in DATASETS)
    )
    actual_order = F.array_intersect("header", expected)
    return layouts.withColumns(
        {
            "absent_names": F.array_except(expected, "header"),
            "added_names": F.filter(
                "header", lambda name: ~F.array_contains(expected, name)
            ),
            "reordered": actual_order != F.array_intersect(expected, "header"),
        }
    )


def _header_index(name: str) -> Column:
    return (F.array_position("header", name) - 1).cast("int")


def _select_data_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    data_rows = df.filter(F.col("row_no") > 1)
    return select_fields_by_name(data_rows, dataset.fields, keep=SHEET_ROW_SCHEMA.names)
