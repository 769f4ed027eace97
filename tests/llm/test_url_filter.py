"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from pointledger.llm import url_filter
from pointledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from pointledger.operators.frames import create_local_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)

RULES = [
    UrlRule(ALLOW, "org", "/"),
    *(UrlRule(verdict, "example.org", "/es/") for verdict in (ALLOW, BLOCK)),
]
LONG_PATH = "/" + "x" * 100_000


def create_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_rules_take_precedence_over_blocklist(spark, broadcast_bytes):
    blocklist = [
        "http://bad.test/a?x=1&y=2",
        "ftp://bad.test/a/?x=1&y=2",
        "ftp://a.org/b",
        None,
        "x",
    ]
    non_canonical_url = "HTTPS://me@WWW.Bad.test.:443/a/?y=2&utm_source=z&x=1#top"
    expected = [
        (
            "ftp://M.Example.org/es/1?q#f",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
            False,
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW, False),
        ("http://example.org?/es/", "example.org", "", None, ALLOW, False),
        ("http://a.org/b", "a.org", "/b", "org/", ALLOW, True),
        ("http://bad.test/A?x=1&y=2", "bad.test", "/A", None, ALLOW, False),
        ("x://É.test/p://q\n", "É.test", "/p://q\n", None, ALLOW, False),
        (f"http://a.test{LONG_PATH}", "a.test", LONG_PATH, None, ALLOW, False),
        *[(non_canonical_url, "me@www.bad.test.:443", "/a/", None, BLOCK, True)] * 2,
        *[
            (url, "", "", None, ALLOW, False)
            for url in (None, "", "x", "example.org/es/")
        ],
    ]
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected]),
        "canonical",
        "block",
        "Verdict",
    )
    result_df = filter_urls(
        pages_df,
        create_urls_df(spark, blocklist),
        RULES,
        broadcast_bytes=broadcast_bytes,
    )
    actual = result_df.select(
        "url", "host", "path", "rule", "verdict", "listed"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(result_df.first(), "canonical", "block")
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_join_removes_bloom_filter_false_positives(spark):
    pages_df = spark.range(6000).withColumn(
        "url", F.format_string("http://a.test/%d", "id")
    )
    result_df = filter_urls(pages_df, pages_df.filter("id < 2000"), urls_per_block=1000)
    blocked = result_df.filter(F.col("verdict") == BLOCK).collect()
    assert result_df.count() == 6000 and sorted(row.id for row in blocked) == list(
        range(2000)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).withColumn("canonical", F.col("id").cast("string"))
    bloom = url_filter.build_bloom_filter(keys_df.filter("id < 6400"), 200)
    candidates_df = url_filter.probe_bloom_filter(keys_df, bloom, 200).filter(
        "possible"
    )
    assert (
        candidates_df.filter("id < 6400").count() == 6400
        and candidates_df.count() < 6400 + 200
    )


def test_empty_tables(spark):
    urls_df = create_urls_df(spark, ["http://a.test/"])
    assert filter_urls(create_urls_df(spark, []), urls_df, RULES).collect() == []
    assert filter_urls(urls_df, create_urls_df(spark, [])).first().verdict == ALLOW
