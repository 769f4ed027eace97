"""Row-level validation and deduplication.

Input rows hold a dataset's four columns as strings, any lineage columns, and optionally `extras`.
Validation is a projection, so it needs no shuffle and also runs on streaming DataFrames.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pointledger.datasets import LOYALTY, Dataset
from pointledger.functions.parsing import (
    EXACT_NUMBER,
    MISSING_TEXTS,
    cast_time,
    is_missing,
    is_time,
    parse_number,
    parse_price,
    parse_time,
)
from pointledger.functions.times import floor_second
from pointledger.operators.frames import with_columns_evaluated_once

# A user id: two letters, two Unicode digits, three letters, and an optional trailing newline.
USER_ID_PATTERN = r"^[A-Za-z]{2}\p{Nd}{2}[A-Za-z]{3}\n?\z"
# The countries in which points can be earned.
COUNTRIES = ("US", "CA")

_VALIDATION_COLUMNS = ("parsed_time", "amount", "reject_reason")


@dataclass(frozen=True)
class ValidationRule:
    """A rule that rejects a row with `reason` when `fails` is true; null counts as passing.

    `column` names the column being checked if the rule applies to a single column.
    """

    reason: str
    fails: Column
    column: str | None = None


def first_failure_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it passes all of them."""
    return F.coalesce(*(F.when(rule.fails, rule.reason) for rule in rules))


def validate_rows(
    df: DataFrame,
    dataset: Dataset,
    more_rules: Sequence[ValidationRule] = (),
    more_time_formats: Sequence[str] = (),
    missing_texts: tuple[str, ...] = MISSING_TEXTS,
) -> DataFrame:
    """Add `amount`, `reject_reason` and, for valid rows, `parsed_time`.

    `more_rules` run after the standard rules and may reference `amount`. Spark prunes conversions
    that are unused downstream, so selecting only the rejected rows is cheaper.
    """
    rules = [
        *_standard_rules(df, dataset, missing_texts, more_time_formats),
        *more_rules,
    ]
    validated_df = with_columns_evaluated_once(
        _with_amount(df, dataset), reject_reason=first_failure_reason(rules)
    )
    raw_time = F.col("event_time")
    parsed_time = (
        parse_time(raw_time, more_time_formats)
        if more_time_formats
        else cast_time(raw_time)
    )
    validated_df = validated_df.withColumn(
        "parsed_time", F.when(F.col("reject_reason").isNull(), parsed_time)
    )
    if dataset == LOYALTY:
        return validated_df
    return validated_df.withColumn("parsed_time", floor_second("parsed_time"))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values and `reject_reason`."""
    return validated_df.filter(F.col("reject_reason").isNotNull()).drop(
        "parsed_time", "amount"
    )


def filter_valid_rows(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return valid rows with a parsed time and an exact, unrounded amount. Duplicates remain."""
    typed_cols = {
        "event_time": F.col("parsed_time"),
        dataset.amount.column: F.col("amount"),
    }
    valid_df = validated_df.filter(F.col("reject_reason").isNull()).drop(*typed_cols)
    output_cols = [
        name for name in validated_df.columns if name not in _VALIDATION_COLUMNS
    ]
    return with_columns_evaluated_once(valid_df, **typed_cols).select(*output_cols)


def deduplicate_rows(
    df: DataFrame,
    dataset: Dataset,
    order: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid rows on their values, extras and `within`, keeping the first by `order`.

    A dataset in which repeated rows are real events is returned unchanged. Partial aggregation
    reduces even a heavily duplicated row to one per task before the shuffle.
    """
    if not dataset.drops_copies:
        return df
    keys = [*within, *dataset.columns]
    if "extras" in df.columns:
        keys.append("extras")
        df = df.withColumn("extras", F.sort_array("extras"))
    non_key_cols = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order)),
    ]
    if not non_key_cols:
        return df.distinct()
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(F.struct(*non_key_cols)).alias("first")
    )
    return deduplicated_df.select(*keys, "first.*").select(*df.columns)


def with_outcome(
    validated_df: DataFrame,
    dataset: Dataset,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `outcome`: the reject reason, `duplicate` or `clean`. `order` must be a unique key."""
    if not dataset.drops_copies:
        return validated_df.withColumn(
            "outcome", F.coalesce("reject_reason", F.lit("clean"))
        )
    deduplicated_df = deduplicate_rows(
        filter_valid_rows(validated_df, dataset), dataset, order, within
    )
    labelled_df = validated_df.join(
        deduplicated_df.select(*order, F.lit("clean").alias("outcome")),
        list(order),
        "left",
    )
    return labelled_df.withColumn(
        "outcome", F.coalesce("reject_reason", "outcome", F.lit("duplicate"))
    )


def clean_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate, cast and deduplicate raw rows, keeping the lowest `row_id` among duplicates."""
    return deduplicate_rows(
        filter_valid_rows(validate_rows(raw_df, dataset), dataset),
        dataset,
        order=["row_id"],
    )


def select_clean_values(
    validated_df: DataFrame, dataset: Dataset, within: Sequence[str] = ()
) -> DataFrame:
    """Select `within` and the dataset's four columns from the valid, deduplicated rows."""
    output_cols = [*within, *dataset.columns]
    dedup_cols = (
        [*output_cols, "extras"] if "extras" in validated_df.columns else output_cols
    )
    valid_df = filter_valid_rows(validated_df, dataset).select(*dedup_cols)
    return deduplicate_rows(valid_df, dataset, within=within).select(*output_cols)


def clean_schema(dataset: Dataset) -> StructType:
    """Return the output schema of `select_clean_values`."""
    types = {
        f.column: EXACT_NUMBER if f == dataset.amount else f.stored_type
        for f in dataset.fields
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def count_failure_combinations(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows per set of failed rules. A missing value fails no other rule on its column."""
    failure_reasons = [
        F.when(
            r.fails & ~is_missing(F.col(r.column)) if r.column else r.fails, r.reason
        )
        for r in _standard_rules(raw_df, dataset)
    ]
    return (
        _with_amount(raw_df, dataset)
        .groupBy(F.concat_ws(",", *failure_reasons).alias("failed_rules"))
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .replace("", "none", "failed_rules")
    )


def normalise_loyalty(df: DataFrame) -> DataFrame:
    """Trim whitespace from user ids and countries, and uppercase ASCII letters in countries."""
    whitespace = F.lit(" \t\r\n")
    letters = "abcdefghijklmnopqrstuvwxyz"
    return df.withColumns(
        {
            "user_id": F.btrim("user_id", whitespace),
            "country": F.translate(
                F.btrim("country", whitespace), letters, letters.upper()
            ),
        }
    )


def _with_amount(df: DataFrame, dataset: Dataset) -> DataFrame:
    parse = parse_number if dataset == LOYALTY else parse_price
    return df.withColumn("amount", parse(F.col(dataset.amount.column)))


def _standard_rules(
    df: DataFrame,
    dataset: Dataset,
    missing_texts: tuple[str, ...] = MISSING_TEXTS,
    more_time_formats: Sequence[str] = (),
) -> list[ValidationRule]:
    """Return the dataset's rules in order. Non-numeric points pass and are kept as null."""
    has_missing = reduce(
        operator.or_, (is_missing(F.col(c), missing_texts) for c in dataset.columns)
    )
    if "extras" in df.columns:
        # arrays_overlap returns null, rather than false, when a value is null.
        overlap = F.arrays_overlap("extras.value", F.lit(list(missing_texts)))
        has_missing |= F.coalesce(overlap, F.lit(True))
    raw_amount = F.col(dataset.amount.column)
    amount = F.col("amount")
    missing_rule = ValidationRule("missing_value", has_missing)
    user_id_rule = ValidationRule(
        "invalid_user_id", ~F.col("user_id").rlike(USER_ID_PATTERN), "user_id"
    )
    date_rule = ValidationRule(
        "invalid_date", ~is_time(F.col("event_time"), more_time_formats), "event_time"
    )
    if dataset == LOYALTY:
        country_rule = ValidationRule(
            "invalid_country", ~F.col("country").isin(*COUNTRIES), "country"
        )
        is_negative = raw_amount.contains("-") & (parse_number(raw_amount) < 0)
        points_rule = ValidationRule("negative_points", is_negative, "total_lp_earned")
        return [missing_rule, user_id_rule, country_rule, points_rule, date_rule]
    revenue_rule = ValidationRule(
        "invalid_revenue", amount.isNull() | (amount <= 0), "revenue"
    )
    return [missing_rule, date_rule, user_id_rule, revenue_rule]
