"""Conform rows to the staging schemas: round amounts and detect overflowing or overlong values."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pointledger.datasets import EVENT_TIME, POINTS, Dataset, Field
from pointledger.functions.parsing import parse_number, parse_time
from pointledger.operators import cleaning
from pointledger.operators.cleaning import ValidationRule, first_failure_reason
from pointledger.operators.frames import with_columns_evaluated_once

# Prefix of the reject reason for an unstageable row, followed by the column name.
UNSTAGEABLE_PREFIX = "unfit_"


def round_to_stored_type(number: Column, field: Field) -> Column:
    """Round half away from zero and cast to the field's stored type; return null on overflow."""
    return F.round(number, getattr(field.stored_type, "scale", 0)).try_cast(
        field.stored_type
    )


def unstageable_reason(dataset: Dataset, amount: Column | None = None) -> Column:
    """Return the reason a clean row cannot be staged, as `unfit_<column>`, or null if it can."""
    amount = F.col(dataset.amount.column) if amount is None else amount
    overflows = amount >= _overflow_threshold(dataset.amount)
    length_rules = [
        ValidationRule(
            UNSTAGEABLE_PREFIX + field.column, F.length(field.column) > field.max_length
        )
        for field in dataset.fields
        if field.max_length
    ]
    return first_failure_reason(
        [
            ValidationRule(UNSTAGEABLE_PREFIX + dataset.amount.column, overflows),
            *length_rules,
        ]
    )


def filter_stageable(clean_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the clean rows that fit the staging schema, without rounding them."""
    return clean_df.filter(unstageable_reason(dataset).isNull())


def stage(clean_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the stageable clean rows, with the amount rounded to its stored type."""
    amount = dataset.amount
    return filter_stageable(clean_df, dataset).withColumn(
        amount.column, round_to_stored_type(F.col(amount.column), amount)
    )


def set_aside(clean_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the clean rows that `stage` excludes, with `reject_reason`."""
    checked_df = clean_df.withColumn("reject_reason", unstageable_reason(dataset))
    return checked_df.filter(F.col("reject_reason").isNotNull())


def with_staging_outcome(
    validated_df: DataFrame,
    dataset: Dataset,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply `cleaning.with_outcome`, then classify clean rows as `staged` or `set_aside`."""
    outcome = (
        F.when(F.col("outcome") != "clean", F.col("outcome"))
        .when(unstageable_reason(dataset, F.col("amount")).isNull(), "staged")
        .otherwise("set_aside")
    )
    return cleaning.with_outcome(validated_df, dataset, order, within).withColumn(
        "outcome", outcome
    )


def stage_raw(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean, deduplicate and round raw rows, returning the staging table's four columns."""
    return stage(
        cleaning.select_clean_values(cleaning.validate_rows(raw_df, dataset), dataset),
        dataset,
    )


def get_quarantine_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return rejected or unstageable raw rows, with their original text and `reject_reason`.

    Duplicate unstageable rows appear only once, as cleaning drops all but the first.
    """
    return get_quarantine_rows_from_validated(
        cleaning.validate_rows(raw_df, dataset), dataset
    )


def clear_parsed_text(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Set the raw time and amount strings of stageable rows to null, to save storage."""
    is_invalid = F.coalesce(
        "reject_reason", unstageable_reason(dataset, F.col("amount"))
    ).isNotNull()
    raw_columns = ("event_time", dataset.amount.column)
    return validated_df.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in raw_columns}
    )


def get_quarantine_rows_from_validated(
    validated_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Like `get_quarantine_rows`, but for rows that have already been validated."""
    reason = F.col("reject_reason")
    invalid_df = (
        validated_df.withColumn(
            "rejected_id", F.when(reason.isNotNull(), F.col("row_id"))
        )
        .withColumn(
            "reject_reason",
            F.coalesce(reason, unstageable_reason(dataset, F.col("amount"))),
        )
        .filter(reason.isNotNull())
    )
    output_columns = ["row_id", "run_id", *dataset.columns, "reject_reason"]
    if not dataset.drops_copies:
        return invalid_df.select(*output_columns)
    string_columns = [field.column for field in dataset.fields if field.max_length]
    duplicate_groups = invalid_df.groupBy(
        "rejected_id", "parsed_time", "amount", *string_columns
    )
    deduplicated_df = duplicate_groups.agg(
        F.min(F.struct(*output_columns)).alias("first")
    )
    return deduplicated_df.select("first.*").hint("rebalance", "run_id")


def parse_fields_by_position(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add typed staging columns to CSV records by parsing their fields by position.

    `fault` is `field_count`, the leftmost column that staging would reject, or null for a
    valid record. `field_text` is the raw text of the rejected field.
    """
    raw_values = {
        field: F.get("fields", index) for index, field in enumerate(dataset.fields)
    }
    typed_df = with_columns_evaluated_once(
        records, **{f.column: _parse_field(text, f) for f, text in raw_values.items()}
    )
    rules = [ValidationRule("field_count", F.size("fields") != len(raw_values))]
    for field, text in raw_values.items():
        parse_failed = F.col(field.column).isNull()
        rules.append(
            ValidationRule(
                field.column,
                parse_failed & (text != "") if field == POINTS else parse_failed,
            )
        )
    invalid_text = F.coalesce(
        *(F.when(F.col("fault") == f.column, text) for f, text in raw_values.items())
    )
    return typed_df.withColumn("fault", first_failure_reason(rules)).withColumn(
        "field_text", invalid_text
    )


def _overflow_threshold(field: Field) -> Decimal:
    """Return the smallest amount that overflows the field's stored type after rounding."""
    stored_type = field.stored_type
    if isinstance(stored_type, DecimalType):
        return (10**stored_type.precision - Decimal("0.5")).scaleb(-stored_type.scale)
    return 2**63 - Decimal("0.5")


def _parse_field(text: Column, field: Field) -> Column:
    if field.max_length:
        return F.when(F.length(text).between(1, field.max_length), text)
    return (
        parse_time(text)
        if field == EVENT_TIME
        else round_to_stored_type(parse_number(text), field)
    )
