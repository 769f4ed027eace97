import numpy as np
import pytest
from pyspark.sql import functions as F

from pointledger.llm import crowds, embedding_dedup
from pointledger.llm.embedding_dedup import find_near_duplicate_embeddings
from pointledger.llm.nn_descent import NNDescentConfig
from tests.llm.corpora import (
    INVALID_VECTORS,
    create_embeddings_df,
    connected_component_labels,
    normalize_vectors,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows():
    """Generate singletons, clusters near the threshold, a large cluster, an arc and duplicates."""
    rng = np.random.default_rng(5)
    cluster_sizes = [1] * 900 + [2] * 60 + [5] * 10 + [25] * 3 + [150]
    labels = np.repeat(np.arange(len(cluster_sizes)) % 2, cluster_sizes)
    vectors = np.repeat(
        rng.standard_normal((len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    vectors += 0.12 * rng.standard_normal(vectors.shape)
    records = list(zip(vectors.tolist(), labels.tolist()))
    records += [
        ([float(np.cos(0.15 * n)), float(np.sin(0.15 * n))], 0) for n in range(20)
    ]
    records += [records[-30]] * 40 + [records[900], (records[900][0], 7)]
    return [(int(n), *row) for n, row in zip(rng.permutation(len(records)), records)]


def reference_dedup(rows):
    ids, vectors, labels = map(list, zip(*rows))
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    component_ids = connected_component_labels(ids, adjacency)
    return sorted(
        zip(ids, adjacency.sum(axis=1), component_ids, np.equal(ids, component_ids))
    )


def test_edges_match_brute_force(spark, rows):
    actual = find_near_duplicate_embeddings(
        create_embeddings_df(spark, rows), pack_size=40
    ).collect()
    assert sorted(row[:4] for row in actual) == reference_dedup(rows)
    assert actual[0].audited_recall >= 0.99


def test_nn_descent_and_audit_recover_from_poor_initialization(spark, rows):
    actual = find_near_duplicate_embeddings(
        create_embeddings_df(spark, rows), NNDescentConfig(trees=1)
    ).collect()
    edge_counts = [
        (row.n_links, expected[1])
        for row, expected in zip(sorted(actual), reference_dedup(rows))
    ]
    assert all(count <= expected for count, expected in edge_counts)
    assert (
        np.mean([count / expected for count, expected in edge_counts if expected])
        >= 0.95
    )


@pytest.fixture(scope="module")
def bridged_crowds():
    """Generate two dense clusters per label, joined by a single edge.

    Each label also has two copies of a vector with one edge to the clusters. Vectors one step
    apart on a circle share an edge only if they also have the same offset from the circle.
    """
    rng, records = np.random.default_rng(7), []
    for label in range(3):
        offsets = 0.02 * normalize_vectors(rng.standard_normal((599, 62)).tolist())
        positions = (
            [(0, n) for n in range(300)]
            + [(1, n) for n in range(299, 599)]
            + [(-1, 0)] * 2
        )
        for step, n in positions:
            angle = step * np.arccos(0.98001)
            records.append(
                (np.r_[np.cos(angle), np.sin(angle), offsets[n]].tolist(), label)
            )
    return [(n, *row) for n, row in enumerate(records)]


def test_single_edge_merges_two_large_clusters(spark, bridged_crowds, monkeypatch):
    monkeypatch.setattr(crowds, "_CELL_SIDE", 4)
    actual = find_near_duplicate_embeddings(
        create_embeddings_df(spark, bridged_crowds), pack_size=100
    ).collect()
    assert sum(row.kept for row in actual) == 3
    assert sorted(row[:4] for row in actual) == reference_dedup(bridged_crowds)
    assert actual[0].audited_recall == 1


def test_audit_detects_missing_edges_beyond_neighbor_lists(
    spark, bridged_crowds, monkeypatch
):
    original_linked_nodes = embedding_dedup._linked_nodes

    def truncate_edge_counts(*args):
        return original_linked_nodes(*args).selectExpr(
            "node", "component_id", "32 AS n_links"
        )

    monkeypatch.setattr(embedding_dedup, "_linked_nodes", truncate_edge_counts)
    actual = find_near_duplicate_embeddings(
        create_embeddings_df(spark, bridged_crowds[:100])
    ).first()
    assert actual.audited_recall == pytest.approx(32 / 99)


@pytest.fixture(scope="module")
def rare_pairs(spark):
    """Generate singletons and a few pairs just above the threshold, outside the audit sample."""
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.standard_normal((3000, 64)).tolist())
    orthogonal = rng.standard_normal((100, 64))
    orthogonal = normalize_vectors(
        (
            orthogonal
            - (orthogonal * vectors[:100]).sum(axis=1)[:, None] * vectors[:100]
        ).tolist()
    )
    near_duplicates = 0.981 * vectors[:100] + np.sqrt(1 - 0.981**2) * orthogonal
    records = [
        (n, vector, 0)
        for n, vector in enumerate(np.vstack([vectors, near_duplicates]).tolist())
    ]
    audit_sample = (
        create_embeddings_df(spark, records)
        .orderBy(F.xxhash64(F.xxhash64("label"), "embedding"))
        .head(400)
    )
    excluded_ids = {row.vec_id % 3000 + 3000 for row in audit_sample}
    return [row for row in records if row[0] not in excluded_ids]


def test_finds_rare_pairs_outside_audit_sample(spark, rare_pairs):
    config = NNDescentConfig(trees=2, audit_nodes=300)
    actual = find_near_duplicate_embeddings(
        create_embeddings_df(spark, rare_pairs), config
    ).collect()
    assert sum(not row.kept for row in actual) >= 0.97 * (len(rare_pairs) - 3000)
    assert all(
        row.n_links <= expected[1]
        for row, expected in zip(sorted(actual), reference_dedup(rare_pairs))
    )
    assert len(actual) == len(rare_pairs) and actual[0].audited_recall is None


def test_warns_on_poor_initialization_when_audit_sample_has_no_edges(spark, rare_pairs):
    config = NNDescentConfig(trees=1, audit_nodes=300, max_passes=1)
    with pytest.warns(UserWarning, match="did not settle"):
        find_near_duplicate_embeddings(create_embeddings_df(spark, rare_pairs), config)


def test_handles_edge_case_rows(spark):
    vector = [1.0, 2.0]
    rows = [(1, vector, 0), (1, vector, 0), (2, [2.0, 4.0, 0.0], 0)]
    rows += [(3, vector, None), (4, vector, None)]
    rows += [
        (n, invalid_vector, 0)
        for n, invalid_vector in enumerate(INVALID_VECTORS * 2, 5)
    ] + [(None, vector, 0)]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "node", "vector", "n_links", "kept"
    )
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    expected += [(n, 0, n, True) for n, _, _ in rows[3:]]
    actual = [
        row[:4] for row in find_near_duplicate_embeddings(embeddings_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert (
        find_near_duplicate_embeddings(create_embeddings_df(spark, [])).collect() == []
    )
