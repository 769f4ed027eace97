"""Schema validation: findings about an input as a whole, which fail a run only in strict mode.

Every validator reports the same checks in the same order: a column count mismatch as check 0,
then at most one finding per expected column. Column order is not validated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from pointledger.datasets import ALL_FIELDS, DATASETS, Dataset, Field
from pointledger.functions.parsing import is_missing, is_time, parse_number
from pointledger.operators import headers
from pointledger.operators.frames import with_columns_evaluated_once

# Message templates for the schema report, and the check name reported for each column type.
COLUMN_COUNT_MESSAGE = "Column count mismatch. Expected %d, found %d."
MISSING_COLUMN_MESSAGE = "Missing expected column: %s"
TYPE_MISMATCH_MESSAGE = "Column '%s' has incorrect data type. Expected %s."
CHECK_NAMES = {
    "date": "is_datetime64_any_dtype",
    "text": "is_string_dtype",
    "number": "is_numeric_dtype",
}

_SPARK_TYPES = {
    "date": (TimestampNTZType, TimestampType, DateType),
    "text": (StringType, CharType, VarcharType),
    "number": (NumericType,),
}


class SchemaMismatchError(ValueError):
    """Raised in strict mode when an input does not match its expected schema."""


def raise_on_findings(findings: DataFrame) -> None:
    """Raise `SchemaMismatchError` if there are any findings."""
    if example := findings.first():
        raise SchemaMismatchError(
            f"{findings.count()} schema findings, such as {example.asDict()}"
        )


@dataclass(frozen=True)
class ValueCheck:
    """A predicate on single values, with a name for the report. A null result is a failure."""

    name: str
    passes: Callable[[Column], Column]


def validate_csv_files(records: DataFrame) -> DataFrame:
    """Return findings per CSV file, inferring each column's type from its text."""
    return _validate_by_header(
        _with_field_values(records, is_data=F.col("record_no") > 0),
        unit=["file_id", "dataset", "run_id"],
        belongs_to=lambda dataset: F.col("dataset") == dataset.name,
        is_wrong=_has_text_type_mismatch,
    )


def validate_named_sheets(df: DataFrame) -> DataFrame:
    """Return findings per sheet that matches a dataset's sheet name, using native cell types."""
    return _validate_by_header(
        _with_field_values(df, is_data=F.col("row_no") > 1),
        unit=["file_id", "sheet_name"],
        belongs_to=lambda dataset: F.col("sheet_name") == dataset.sheet_name,
        is_wrong=_has_cell_type_mismatch,
    )


def validate_landed_sheets(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return findings per sheet from its landed text. Routing ensures all expected columns exist."""
    unit = ["file_id", "sheet_name"]
    profile = df.groupBy(*unit).agg(
        (F.max(F.size("extras")) + len(dataset.fields)).alias("column_count"),
        *(
            _has_text_type_mismatch(f).alias(f"wrong_{f.column}")
            for f in dataset.fields
        ),
    )
    messages = _build_error_messages(
        dataset, F.col("column_count"), has=lambda field: F.lit(True)
    )
    return _build_findings(profile, unit, messages)


def validate_types(df: DataFrame, dataset: Dataset) -> list[str]:
    """Return findings about a DataFrame's column names and Spark types, without reading its rows."""
    types = {column.name: column.dataType for column in df.schema}
    actual_count = len(df.columns)
    expected_count = len(dataset.fields)
    findings = (
        []
        if actual_count == expected_count
        else [COLUMN_COUNT_MESSAGE % (expected_count, actual_count)]
    )
    for field in dataset.fields:
        if not isinstance(types.get(field.header), _SPARK_TYPES[field.kind]):
            is_absent = field.header not in types
            findings.append(
                MISSING_COLUMN_MESSAGE % field.header
                if is_absent
                else _type_message(field)
            )
    return findings


def validate_values(
    df: DataFrame, checks: Mapping[str, ValueCheck], unit: Sequence[str]
) -> DataFrame:
    """Return one finding per `unit` group and column in which any value fails its check.

    Missing values are skipped. All checks run in a single pass over the data.
    """
    results = []
    for name, check in checks.items():
        is_present = ~is_missing(F.col(name).cast("string"))
        is_invalid = is_present & ~F.coalesce(check.passes(F.col(name)), F.lit(False))
        results.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(TYPE_MISMATCH_MESSAGE % (name, check.name)).alias("error"),
                F.count_if(is_present).alias("checked_values"),
                F.count_if(is_invalid).alias("failed_values"),
            )
        )
    results_df = df.groupBy(*unit).agg(F.array(*results).alias("results"))
    return results_df.select(*unit, F.inline("results")).filter(
        F.col("failed_values") > 0
    )


def _validate_by_header(
    df: DataFrame,
    unit: Sequence[str],
    belongs_to: Callable[[Dataset], Column],
    is_wrong: Callable[[Field], Column],
) -> DataFrame:
    profile = df.groupBy(*unit, "header").agg(
        *(is_wrong(field).alias(f"wrong_{field.column}") for field in ALL_FIELDS)
    )

    def has_column(field: Field) -> Column:
        return F.array_position("header", field.header) > 0

    messages = (
        F.when(
            belongs_to(d), _build_error_messages(d, headers.column_count(), has_column)
        )
        for d in DATASETS
    )
    return _build_findings(profile, unit, F.coalesce(*messages))


def _with_field_values(df: DataFrame, is_data: Column) -> DataFrame:
    values = {
        f.column: F.when(is_data, headers.get_value_by_header(f.header))
        for f in ALL_FIELDS
    }
    return with_columns_evaluated_once(df, **values)


def _has_text_type_mismatch(field: Field) -> Column:
    """Flag a date or number column with any unparseable value, or an all-numeric text column."""
    text = F.col(field.column)
    is_parseable = (
        is_time(text) if field.kind == "date" else parse_number(text).isNotNull()
    )
    all_parseable = F.bool_and(F.when(~is_missing(text), is_parseable))
    return all_parseable if field.kind == "text" else ~all_parseable


def _has_cell_type_mismatch(field: Field) -> Column:
    cell_type = headers.get_value_by_header(field.header, "kinds")
    return F.bool_or(~is_missing(F.col(field.column)) & (cell_type != field.kind))


def _type_message(field: Field) -> str:
    return TYPE_MISMATCH_MESSAGE % (field.header, CHECK_NAMES[field.kind])


def _build_error_messages(
    dataset: Dataset, column_count: Column, has: Callable[[Field], Column]
) -> Column:
    """Build an array with each check's error message, or null where the check passes."""
    expected_count = F.lit(len(dataset.fields))
    return F.array(
        F.when(
            column_count != expected_count,
            F.format_string(COLUMN_COUNT_MESSAGE, expected_count, column_count),
        ),
        *(
            F.when(~has(field), MISSING_COLUMN_MESSAGE % field.header).when(
                F.col(f"wrong_{field.column}"), _type_message(field)
            )
            for field in dataset.fields
        ),
    )


def _build_findings(
    profile: DataFrame, unit: Sequence[str], messages: Column
) -> DataFrame:
    checks = profile.select(*unit, F.posexplode(messages).alias("check_no", "error"))
    return checks.filter(F.col("error").isNotNull())
