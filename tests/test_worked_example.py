"""A worked example from raw text to summary, on synthetic data small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from pointledger.datasets import DATASETS, LOYALTY, PURCHASES
from pointledger.operators import cleaning, staging, summary, validation

INPUT_ROWS = {
    LOYALTY: [
        ("2024-01-01 10:00:00", "ab12cde", "US", "100", "clean"),
        ("2024-01-01 11:00:00", "ab12cde", "US", "50", "clean"),
        ("2024-01-01 23:00:00", "ab12cde", "US", "0", "clean"),
        ("2024-01-02 00:00:00", "ab12cde", "US", "7", "clean"),
        ("2024-01-01 10:00:00", "FG34hij", "CA", "10", "clean"),
        ("2024-01-01 10:00:00", "FG34hij", "CA", "10", "clean"),
        ("2024-01-01 10:00:00", "FG34hij", "US", "5", "clean"),
        ("2024-01-01 10:30:00", "kl56mno", "US", "20", "clean"),
        ("2024-01-01 12:00:00", "kl56mno", "US", "abc", "clean"),
        ("2024-01-01 10:00:00", "", "US", "1", "missing_value"),
        ("2024-01-01 10:00:00", "pq78rst", "NA", "1", "missing_value"),
        ("2024-01-01 10:00:00", "bad", "MX", "-1", "invalid_user_id"),
        ("2024-01-01 10:00:00", "pq78rst", "us", "1", "invalid_country"),
        ("2024-01-01 10:00:00", "pq78rst", "CA", "-5", "negative_points"),
        ("not a date", "pq78rst", "CA", "5", "invalid_date"),
    ],
    PURCHASES: [
        ("2024-01-01 10:05:00.1", "ab12cde", "PriceInUSD=4.99", "t01", "clean"),
        ("2024-01-01 10:05:00.9", "ab12cde", "PriceInUSD=4.990", "t01", "duplicate"),
        ("2024-01-01 10:59:59", "ab12cde", "PriceInUSD=5.26", "t02", "clean"),
        ("2024-01-01 15:00:00", "ab12cde", "PriceInUSD=100", "t03", "clean"),
        ("2024-01-01 23:59:59", "ab12cde", "2.00", "t04", "clean"),
        ("2024-01-02 00:00:00", "ab12cde", "PriceInUSD=3", "t04", "clean"),
        ("2024-01-01 10:10:00", "FG34hij", "PriceInUSD=1.50", "t05", "clean"),
        ("2024-01-01 10:30:00", "kl56mno", "PriceInUSD=9.99", "t06", "clean"),
        ("2024-01-01 10:00:00", "ab12cde", "PriceInUSD=1", None, "missing_value"),
        ("not a date", "a12", "PriceInUSD=-1", "t07", "invalid_date"),
        ("2024-01-01 10:00:00", "a12", "PriceInUSD=-1", "t07", "invalid_user_id"),
        ("2024-01-01 10:00:00", "ab12cde", "PriceInUSD=0", "t08", "invalid_revenue"),
        ("2024-01-01 10:00:00", "ab12cde", "PriceInEUR=5", "t09", "invalid_revenue"),
    ],
}

EXPECTED_SUMMARY = """\
2024-01-01 10:00:00 FG34hij CA 20 3.00 2 1.50 4.50
2024-01-01 10:00:00 FG34hij US 5 1.50 1 1.50 4.50
2024-01-01 10:00:00 ab12cde US 200 10.25 2 5.13 12.25
2024-01-01 10:30:00 kl56mno US 20 0.00 0 0.00 0.00
2024-01-01 11:00:00 ab12cde US 50 0.00 0 0.00 12.25
2024-01-01 12:00:00 kl56mno US None 0.00 0 0.00 0.00
2024-01-01 23:00:00 ab12cde US 0 2.00 1 2.00 12.25
2024-01-02 00:00:00 ab12cde US 7 3.00 1 3.00 3.00"""


@pytest.fixture(scope="module")
def raw(spark):
    return {
        dataset: spark.createDataFrame(
            [(row_id, *row[:4]) for row_id, row in enumerate(rows)],
            ["row_id", *dataset.columns],
        )
        for dataset, rows in INPUT_ROWS.items()
    }


def format_rows(df) -> str:
    return "\n".join(
        " ".join(map(str, row)) for row in df.orderBy(*summary.KEY).collect()
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_row_outcome_reports_first_failing_rule(raw, dataset):
    outcomes_df = cleaning.with_outcome(
        cleaning.validate_rows(raw[dataset], dataset), dataset, ["row_id"]
    )
    actual = [row.outcome for row in outcomes_df.orderBy("row_id").collect()]
    assert actual == [row[-1] for row in INPUT_ROWS[dataset]]


def test_validation_accepts_custom_rules_and_null_markers(raw):
    max_points_rule = cleaning.ValidationRule("too_many_points", F.col("amount") > 99)
    validated_df = cleaning.validate_rows(
        raw[LOYALTY], LOYALTY, more_rules=[max_points_rule], missing_texts=("",)
    )
    reasons = dict(validated_df.select("row_id", "reject_reason").collect())
    assert (reasons[0], reasons[8], reasons[10]) == (
        "too_many_points",
        None,
        "invalid_country",
    )


@pytest.mark.parametrize(
    "dataset, amount, staged",
    [
        (LOYALTY, "2.5", [3]),
        (LOYALTY, "9223372036854775807.499999999999999999", [2**63 - 1]),
        (LOYALTY, "9223372036854775807.5", []),
        (PURCHASES, "0.004", [0]),
        (PURCHASES, "1.005", [Decimal("1.01")]),
        (PURCHASES, "99999999.994999999999999999", [Decimal("99999999.99")]),
        (PURCHASES, "99999999.995", []),
    ],
)
def test_staging_rounds_amounts_and_excludes_overflows(raw, dataset, amount, staged):
    input_df = (
        raw[dataset]
        .filter("row_id = 0")
        .withColumn(dataset.amount.column, F.lit(amount))
    )
    actual_rows = staging.stage_raw(input_df, dataset).collect()
    assert [row[dataset.amount.column] for row in actual_rows] == staged


def test_summary_matches_expected_rows(raw):
    staged_dfs = [staging.stage_raw(raw[dataset], dataset) for dataset in DATASETS]
    assert format_rows(summary.summarize(*staged_dfs)) == EXPECTED_SUMMARY
    assert format_rows(
        summary.summarize(*staged_dfs, points_once=True)
    ) == EXPECTED_SUMMARY.replace(" 200 ", " 100 ")


def test_report_rounds_half_to_even_and_fills_null_points(raw):
    report_df = summary.build_exact_report(
        *(cleaning.clean_rows(raw[d], d) for d in DATASETS)
    )
    lines = format_rows(report_df).splitlines()
    assert (
        lines[2] == "2024-01-01 10:00:00 ab12cde US 200.0 10.25 2 5.12 2024-01-01 12.25"
    )
    assert lines[5] == "2024-01-01 12:00:00 kl56mno US 0.0 0.0 0 0.0 2024-01-01 0.0"


def test_summary_raises_when_total_overflows(spark):
    hour = datetime(2024, 1, 1)
    loyalty_df = spark.createDataFrame(
        [(hour, "a", "US", 2**62)], LOYALTY.staging_schema
    )
    purchases_df = spark.createDataFrame(
        [(hour, "a", Decimal(1), "t")] * 2, PURCHASES.staging_schema
    )
    with pytest.raises(ArithmeticException):
        summary.summarize(loyalty_df, purchases_df).collect()


@pytest.mark.parametrize(
    "schema, findings",
    [
        (
            "country string, userId string, total_lp_earned double, date timestamp_ntz",
            [],
        ),
        (
            "date date, userId string, country string, total_lp_earned int, note string",
            ["Column count mismatch. Expected 4, found 5."],
        ),
        (
            "date timestamp, userid string, total_lp_earned string",
            [
                "Column count mismatch. Expected 4, found 3.",
                "Missing expected column: userId",
                "Missing expected column: country",
                "Column 'total_lp_earned' has incorrect data type. Expected is_numeric_dtype.",
            ],
        ),
    ],
)
def test_validates_schema_of_typed_tables(spark, schema, findings):
    assert (
        validation.validate_types(spark.createDataFrame([], schema), LOYALTY)
        == findings
    )
