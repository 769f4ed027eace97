"""Test that query plans stay scalable and the cost of a skewed key is linear in its row count."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pointledger.datasets import LOYALTY
from pointledger.functions.times import time_literal
from pointledger.operators import cleaning, components, summary
from pointledger.operators.frames import look_up
from pointledger.operators.ranking import with_running_totals
from pointledger.plans import audits, kpis, landed_files, quality, summaries
from pointledger.sinks.days import DAY, DayPartitionedTable, filter_days
from pointledger.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_summary_has_two_shuffles_and_no_join(spark, small_dir, capsys):
    plan = get_query_plan(summaries.hourly_daily_summary(spark, small_dir), capsys)
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan and "Join" not in plan and "transaction_id" not in plan


def test_loyalty_cleaning_has_no_shuffle_and_parses_timestamps_once(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        cleaning.clean_rows(read_table(spark, small_dir, "raw_loyalty"), LOYALTY),
        capsys,
    )
    assert "Exchange" not in plan and plan.count("as timestamp_ntz") == 1


@pytest.mark.parametrize(
    "job",
    [
        landed_files.read_landed_csv,
        quality.run_row_balance,
        audits.loyalty_feed_gaps,
        quality.arrival_delay,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, capsys, job
):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_top_spenders_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(kpis.top_daily_spenders(spark, small_dir), capsys),
    )


def test_filter_days_prunes_partitions(spark, small_dir, tmp_path, capsys):
    loyalty_df = read_table(spark, small_dir, "staged_loyalty")
    table = DayPartitionedTable(spark, str(tmp_path), loyalty_df.schema, "event_time")
    table.create(loyalty_df)
    days_df = read_table(spark, small_dir, "staged_purchases").select(
        F.to_date("event_time").alias(DAY)
    )
    plan = get_query_plan(filter_days(table.read(), days_df), capsys, "formatted")
    assert re.search(r"PartitionFilters: \[.*(dynamicpruning|INSET| IN )", plan)


def test_lookup_join_splits_skewed_partition(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(collect_rows(joined_df)) == 200_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_summary_aggregates_hot_key_without_join_explosion(spark):
    hour = datetime(2024, 1, 1)
    events_df = spark.range(1_000_000).select(
        time_literal(hour).alias("event_time"), F.lit("gu00est").alias("user_id")
    )
    loyalty_df = events_df.selectExpr("*", "'US' AS country", "2L AS total_lp_earned")
    purchases_df = events_df.selectExpr("*", "cast(0.5 AS decimal(10,2)) AS revenue")
    expected = (hour, "gu00est", "US", 2 * 10**12, 5 * 10**11, 10**12, 0.5, 5 * 10**11)
    assert collect_rows(summary.summarize(loyalty_df, purchases_df)) == [expected]


def test_running_totals_continue_across_ranges(spark):
    rows = [(group, n, n * n) for group in ("a", None) for n in range(-20, 20, 3)]
    df = spark.createDataFrame(rows, "group string, n int, v long")
    total = sum(v for group, _, v in rows if group)
    expected = [
        (g, n, v, sum(r[2] for r in rows if r[0] == g and r[1] < n), total)
        for g, n, v in rows
    ]
    assert_same_rows(
        with_running_totals(df, F.col("n"), ["v"], ["group"], span=7), expected
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converges_quickly_on_long_chains(
    spark, monkeypatch, shuffled
):
    nodes = random.Random(1).sample(range(500), 500) if shuffled else list(range(500))
    edges = [*zip(nodes, nodes[1:]), (600, 600), (702, 700), (702, 701), (701, 702)]
    calls, materialize = [], components.materialize
    monkeypatch.setattr(
        components, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    components_df = components.connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    )
    assert_same_rows(
        components_df, [(n, 0) for n in nodes] + [(n, 700) for n in (700, 701, 702)]
    )
    assert len(calls) <= 12
