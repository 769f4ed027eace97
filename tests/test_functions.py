"""Unit tests for the parsing, timestamp arithmetic and rounding column functions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from pointledger.functions import money, parsing, times
from tests import brute_force


def evaluate_column_function(
    spark, function, cases: dict, data_type: str = "string"
) -> dict:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def test_missing_values(spark):
    cases = {
        None: True,
        "": True,
        "NA": True,
        "#N/A N/A": True,
        " ": False,
        "na": False,
        "NA ": False,
    }
    assert evaluate_column_function(spark, parsing.is_missing, cases) == cases


def test_parse_time(spark):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        " 2024-03-10 02:30 ": datetime(2024, 3, 10, 2, 30),
        "03/10/2024T02:30:01.25": datetime(2024, 3, 10, 2, 30, 1, 250_000),
        "2023-02-28 23:59:59": datetime(2023, 2, 28, 23, 59, 59),
        "2023-02-29 00:00:00": None,
        "0001-01-01": datetime.min,
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid_inputs = [
        *(
            "2024",
            "2024-3-10",
            "2023-02-29",
            "13/01/2024",
            "0000-01-01",
            "01/01/0000",
            "epoch",
        ),
        *(
            "2024-03-10 24:00",
            "2024-03-10 10:00:60",
            "2024-03-10 10",
            "2024-03-10T",
            "2024-03-10\n",
        ),
        *(
            "2024-03-10 10:00:00+01:00",
            "2024-03-10 10:00:00.1234567",
            "٢٠٢٤-03-10",
            "\t2024-03-10",
        ),
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(spark, parsing.parse_time, cases) == cases
    assert evaluate_column_function(spark, parsing.is_time, cases) == {
        text: bool(t) for text, t in cases.items()
    }


def test_time_pattern_validates_leap_years_and_month_lengths(spark):
    date_parts = [(year, 2, 29) for year in range(10_000)]
    date_parts += [
        (y, m, d)
        for y in (0, 1, 1900, 2023, 2024)
        for m in range(20)
        for d in range(40)
    ]
    date_strings = [
        t
        for y, m, d in date_parts
        for t in (f"{y:04}-{m:02}-{d:02}", f"{m:02}/{d:02}/{y:04}")
    ]
    cases = {
        text: (bool(brute_force.time(text)), brute_force.time(text))
        for text in date_strings
    }
    actual = evaluate_column_function(
        spark, lambda t: F.struct(parsing.is_time(t), parsing.parse_time(t)), cases
    )
    assert actual == cases


def test_parse_time_with_extra_formats(spark):
    cases = {
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-07-01": datetime(2024, 7, 1),
        "x": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda text: parsing.parse_time(text, ["dd.MM.yyyy HH:mm"]), cases
        )
        == cases
    )


def test_parse_number(spark):
    cases = {
        **dict.fromkeys(["5", "5.", " +5 ", "005", "0.5e1", "50E-1", "5e000000"], 5),
        **dict.fromkeys(["-0", "0e99", "1e-30", "1e-999999999"], 0),
        "-.5": Decimal("-0.5"),
        "9" * 20: 10**20 - 1,
        **dict.fromkeys(
            [
                "1e20",
                "1e999999999",
                "inf",
                "NaN",
                "1d",
                "0x1F",
                "1,000",
                "٩",
                ".",
                "5\n",
            ]
        ),
    }
    assert evaluate_column_function(spark, parsing.parse_number, cases) == cases


def test_parse_price(spark):
    cases = {
        "PriceInUSD=4": 4,
        "4": 4,
        "1PriceInUSD=PriceInUSD=2": 12,
        "priceinusd=4": None,
    }
    assert evaluate_column_function(spark, parsing.parse_price, cases) == cases


def test_timestamp_truncation_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30, 5, 9): (
            datetime(2024, 3, 10, 2, 30, 5),
            datetime(2024, 3, 10, 2),
            date(2024, 3, 4),
        ),
        datetime(1969, 12, 29, 0, 0, 0, 1): (
            datetime(1969, 12, 29),
            datetime(1969, 12, 29),
            date(1969, 12, 29),
        ),
    }

    def truncate_timestamp(time):
        return F.struct(
            times.floor_second(time),
            times.floor_hour(time),
            times.week_start_date(time),
        )

    assert (
        evaluate_column_function(spark, truncate_timestamp, cases, "timestamp_ntz")
        == cases
    )


def test_mean_price_is_rounded_once_half_away_from_zero(spark):
    cases = {
        (Decimal("10.25"), 2): Decimal("5.13"),
        (Decimal("-10.25"), 2): Decimal("-5.13"),
        (Decimal("4999999.99"), 10**9): 0,
        (None, None): 0,
    }
    actual = evaluate_column_function(
        spark,
        lambda v: money.mean_price(v.r, v.n),
        cases,
        "struct<r decimal(38,2), n long>",
    )
    assert actual == cases


def test_split_cents_aggregates_without_precision_loss(spark):
    rng = random.Random(1)
    amounts = [
        "0.005",
        "0.015",
        "5.125",
        "1e-18",
        "0.004999999999999999",
        "9" * 20 + "." + "9" * 18,
    ]
    groups = {
        n: [Decimal(t) for t in rng.choices(amounts, k=rng.randint(1, 4))]
        for n in range(200)
    }
    df = spark.createDataFrame(
        [(n, v) for n in groups for v in groups[n]], "n int, v decimal(38,18)"
    )
    sums = [F.sum(part) for part in money.split_cents(F.col("v"))]
    result_df = df.groupBy("n").agg(
        money.join_cents(*sums), money.join_cents(*sums, F.count("*"))
    )
    for n, total, mean in result_df.collect():
        exact_total = sum(map(Fraction, groups[n]))
        assert (total, mean) == (
            float(round(exact_total, 2)),
            float(round(exact_total / len(groups[n]), 2)),
        )
