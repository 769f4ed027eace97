import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointledger.llm import anchors, bwt, postings, repeats
from pointledger.llm.arrays import mix64
from pointledger.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    reference_repeats,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SHARDS = st.lists(st.text("ab\0", min_size=1, max_size=60), min_size=1, max_size=4)
INTS = st.integers(0, 2**31 - 1)
POSITIONS = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(0, 2**63 - 1), INTS, INTS)
)


def assert_matches_reference(spark, rows, window, **options):
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "rank", "row_no", "n_bytes", "spans"
    )
    result_rows = find_repeats(df, window, **options).collect()
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result_rows
    )
    assert actual == Counter(reference_repeats(rows, window))
    assert_conflicting_columns_preserved(result_rows[0], "rank", "row_no", "n_bytes")


@settings(max_examples=200, deadline=None, database=None)
@given(SHARDS, st.integers(1, 25))
def test_bwt_merge_matches_sorting_all_rotations(shards, depth):
    transforms = [
        bwt.transform(np.frombuffer(shard.encode(), np.uint8), depth)
        for shard in shards
    ]
    prefixes = [
        (s * 26)[i : i + depth]
        for s, (_, starts) in zip(shards, transforms)
        for i in starts
    ]
    rows, lcp = bwt.merge_transforms([transform for transform, _ in transforms], depth)
    merged = [prefixes[row] for row in rows]
    assert sorted(rows) == list(range(len(prefixes))) and merged == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(p)) for p in zip(["", *merged], merged)
    ]


@pytest.mark.parametrize("cell_bytes", [1 << 20, 1500])
def test_handles_duplicates_shared_passages_and_edge_cases(spark, cell_bytes):
    rng = random.Random(3)
    passage = generate_text(rng, 60, "de")
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{generate_text(rng, prefix_length)} {passage} {generate_text(rng, 9)}"
        for prefix_length in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        long_text[70_001:140_000],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(rng, 30, "es") * 2,
        "x" * 49,
        "x" * 50,
        passage[:30],
        passage[30:60],
    ]
    rng.shuffle(texts)
    unrelated_text = generate_text(rng, 40, "es")
    rows = [
        *enumerate(texts, -5),
        (900, unrelated_text),
        (900, unrelated_text),
        (900, passage),
        (None, unrelated_text),
    ]
    assert_matches_reference(spark, rows, 50, cell_bytes=cell_bytes)


def test_hot_anchor_routing_matches_reference(spark, monkeypatch):
    captured = []
    find_hot_anchors = anchors._hot_anchors
    monkeypatch.setattr(
        anchors,
        "_hot_anchors",
        lambda *args: captured.append(find_hot_anchors(*args)) or captured[0],
    )
    rng = random.Random(4)
    shared_text = generate_text(rng, 50)
    rows = [
        (n, apply_random_edits(rng, shared_text, n % 3) + generate_text(rng, n % 5))
        for n in range(900)
    ]
    assert_matches_reference(spark, rows, 50)
    assert len(captured[0][0]) > 10


def test_skewed_cell_is_shuffled_in_batches(spark, monkeypatch):
    shuffle_sizes = []
    original_look_up = repeats.look_up
    monkeypatch.setattr(
        repeats,
        "look_up",
        lambda *args: shuffle_sizes.append(args[0].count()) or original_look_up(*args),
    )
    monkeypatch.setattr(repeats, "_LEAST_WAVE_BYTES", 6000)
    rng = random.Random(5)
    boilerplate = generate_text(rng, 20, "de")
    rows = [
        (n, f"{generate_text(rng, 9)} {boilerplate} {generate_text(rng, 9)}")
        for n in range(100)
    ]
    assert_matches_reference(spark, rows, 50, cell_bytes=1500)
    assert 0 < max(shuffle_sizes) <= 6000 < sum(shuffle_sizes)


def test_packed_anchors_are_smaller_than_source_text():
    rng = random.Random(6)
    texts = [generate_text(rng, 500).encode() for _ in range(200)]
    batch = pa.record_batch({"row_no": np.arange(200) + (7 << 33), "text": texts})
    packed = anchors.pack_postings(*anchors._compute_anchor_runs(batch, 50), shards=500)
    assert packed.nbytes < 0.85 * sum(map(len, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(POSITIONS, st.integers(1, 5))
def test_postings_pack_and_unpack_round_trip(positions, num_shards):
    records = np.array(positions, anchors._ANCHORED)
    packed = postings.pack_postings(records, mix64(records["anchor"]), num_shards)
    assert sorted(postings.unpack_postings(packed, records.dtype).tolist()) == sorted(
        positions
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("ab", min_size=70, max_size=110), st.integers(1, 70))
def test_anchor_depends_only_on_its_window(text, window):
    data = np.frombuffer(text.encode(), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, window)
    expected = [
        anchors._compute_minimizers(window_data, window).item()
        for window_data in windows
    ]
    assert anchors._compute_minimizers(data, window).tolist() == expected


@pytest.mark.parametrize("window", [1, 11])
def test_random_texts_with_overlapping_repeats_match_reference(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(40)]
    assert_matches_reference(spark, list(enumerate(texts)), window)


def test_removal_respects_utf8_boundaries_and_updates_lengths(spark):
    # The first two texts diverge at the second byte of a multi-byte character.
    rows = [
        (1, "0123456789é."),
        (2, "<0123456789è>"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows), "kept", "left")
    result_df = remove_repeats(df, window=10)
    assert (
        result_df.dtypes == df.dtypes
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    expected = [(1, "0123456789é.", 12), (2, "<>", 2), (4, None, 0), (5, "", 0)]
    assert sorted(result_df.select("doc_id", "text", "n_chars").collect()) == expected
    assert_conflicting_columns_preserved(result_df.first(), "kept", "left")


def test_empty_table(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []
