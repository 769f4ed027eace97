import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from pointledger.llm import mixing
from pointledger.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    words,
)

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, n bigint"


def weights(spark, pairs):
    return create_local_df(spark, pairs, "source string, weight double")


def test_rates_are_exponentially_tilted_and_copies_meet_targets(spark):
    rng = random.Random(11)
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(2500)]
    rows = [(n, *row) for n, row in enumerate(product(["a", "b", "c", None], sizes))]
    weights_df = weights(
        spark, [("a", 20.0), ("b", 3.0), ("c", 1.0), (None, 2.0), ("absent", 9.0)]
    )
    df = create_local_df(spark, rows, DOCUMENT_SIZE_SCHEMA)
    mixed = mixing.mix_sources(df, weights_df, F.col("n"), volume=1.25).collect()

    # The total budget is 5x one source's size: `a` is capped at 2x and the other 3x is split 3:1:2.
    for source, factor in {"a": 2, "b": 1.5, "c": 0.5, None: 1}.items():
        source_rows, target = [
            row for row in mixed if row.source == source
        ], factor * sum(sizes)
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sum(sizes),
            pytest.approx(target),
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-12)

    rerun_df = mixing.mix_sources(
        df.repartition(5), weights_df, F.col("n"), volume=1.25
    )
    assert Counter(rerun_df.collect()) == Counter(mixed)


def test_weights_cycle_in_code_point_order(spark):
    sources = ["a", None, "é", "B", "a", "😀", "\uffff"]
    df = create_documents_df(spark, [(1, "", None, source) for source in sources])
    expected = {"B": 5, "a": 2, "é": 1, "\uffff": 5, "😀": 2, None: 1}
    assert dict(mixing.cyclic_weights(df, [5, 2, 1]).collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a b", None, "odd")] * 2
    rows += [(20, None, None, "blank"), (21, "a", None, "unwanted")]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "count", "lot", "weight"
    )
    weights_df = weights(spark, [("odd", 1.0), ("blank", 1.0)])
    mixed_df = mixing.mix_sources(
        df, weights_df, mixing.word_count(F.col("text")), volume=9
    )
    actual = mixed_df.collect()
    assert len(actual) == len(rows) and all(
        row.size == len(words(row.text)) for row in actual
    )
    assert all(
        r.copies == (1 if not r.size else 2 if r.source == "odd" else 0) for r in actual
    )
    assert mixing.replicate_rows(mixed_df).count() == sum(row.copies for row in actual)
    assert_conflicting_columns_preserved(actual[0], "count", "lot", "weight")


def test_empty_table(spark):
    df = create_local_df(spark, [], DOCUMENT_SIZE_SCHEMA)
    assert (
        mixing.mix_sources(df, mixing.cyclic_weights(df, [1]), F.col("n")).collect()
        == []
    )
