import random

import numpy as np
import pyarrow as pa
import pytest

from pointledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from pointledger.llm.lsh_forest import LshForest
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    connected_component_labels,
    with_conflicting_columns,
    words,
)


def reference_jaccard_join(rows):
    """Compute `doc_id, class_id, n_links, kept` by brute force. Assumes every text has words."""
    ids = [doc_id for doc_id, _ in rows]
    tokenized = [words(text) for _, text in rows]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in tokenized
    ]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in shingles] for a in shingles]
    )
    np.fill_diagonal(adjacency, False)
    class_ids = connected_component_labels(ids, adjacency)
    return sorted(zip(ids, class_ids, adjacency.sum(axis=1), np.equal(ids, class_ids)))


@pytest.mark.parametrize("pack_size", [256, 7])
def test_join_matches_brute_force(spark, pack_size):
    rng = random.Random(4)
    base_text = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 12_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(70)
    ] + chain
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        base_text.upper(),
        "two words",
        "Two\nwords",
        "two",
    ]
    texts += [f"{base_text[:400]} {generate_text(rng, 20)}" for _ in range(30)]
    # A Jaccard similarity of 8/10 shingles is exactly at the threshold; 7/9 is below it.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in zip("aabb", (14, 12, 13, 11))
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    result_df = jaccard_join(create_documents_df(spark, rows), pack_size=pack_size)
    assert sorted(result_df.collect()) == reference_jaccard_join(rows)


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [(1, None), (2, None), (3, " "), (4, "a b"), (4, "a b"), (4, "A b")]
    rows += [(None, "a  b"), (None, "c")]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "node", "digest", "class_id", "leads"
    )
    expected = [
        (1, 1, 0, True),
        (2, 2, 0, True),
        (3, 3, 0, True),
        *[(4, 4, 3, True)] * 3,
    ]
    expected += [(None, 4, 3, False), (None, None, 0, True)]
    assert sorted(map(tuple, jaccard_join(df).collect()), key=repr) == expected

    deduplicated = drop_near_duplicates(df).collect()
    assert sorted((row.doc_id for row in deduplicated), key=repr) == [1, 2, 3, 4, None]
    assert_conflicting_columns_preserved(
        deduplicated[0], "node", "digest", "class_id", "leads"
    )


def test_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_prefix_collision_rate_matches_minhash_probability():
    pairs = [
        " ".join(f"{pair}-{n}" for n in range(k))
        for pair in range(300)
        for k in (104, 84)
    ]
    paths = np.array(LshForest().paths(pa.array(pairs)).to_pylist())
    assert np.mean(paths[::2] >> 16 == paths[1::2] >> 16) == pytest.approx(
        0.8**4, abs=0.02
    )
    assert np.mean(paths[::2] == paths[1::2]) >= 0.8**8


def test_prefix_depth_depends_on_size_and_target_recall():
    paths = np.array([0x1_0000, 0x2_0000, 0x3_0000, 0x3_F000])
    sizes = np.array([1, 10, 500, 1])
    assert LshForest().depths(paths, sizes).tolist() == [6, 5, 4, 4]
    assert LshForest(recall=0.99).depths(paths, sizes).tolist() == [8, 7, 5, 8]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.5)
