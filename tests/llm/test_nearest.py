import numpy as np
import pytest

from pointledger.llm.cross_polytope import HashTables, hadamard_transform
from pointledger.llm.nearest import find_nearest_neighbours
from tests.llm.corpora import (
    INVALID_VECTORS,
    create_embeddings_df,
    normalize_vectors,
    with_conflicting_columns,
)


def test_hadamard_transform_matches_explicit_matrix():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(matrix / np.sqrt(8))


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = normalize_vectors(
        np.random.default_rng(0).standard_normal((50, 4)).tolist()
    )
    tables = HashTables(dimension=4, tables=3, depth=2)
    probes = tables.likeliest_buckets(vectors, 64)
    assert (probes[:, :, :1] == tables.likeliest_buckets(vectors, 1)).all()
    assert (probes[:, :, :7] == tables.likeliest_buckets(vectors, 7)).all()
    assert all(
        len(set(buckets.ravel())) == len(set(probes.ravel())) == 3 * 64
        for buckets in probes
    )


@pytest.mark.parametrize("clustering", [0, 3])
def test_recall_generalizes_beyond_sampled_queries(spark, clustering):
    rng = np.random.default_rng(1)
    centres = clustering * rng.standard_normal((100, 24))
    noise = rng.standard_normal((3000, 24))
    vectors = (centres[rng.integers(100, size=3000)] + noise).tolist()
    df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    actual = find_nearest_neighbours(
        df.filter("vec_id < 400"), df, sample_queries=60
    ).collect()

    cosines = normalize_vectors(vectors)[:400] @ normalize_vectors(vectors).T
    np.fill_diagonal(cosines, -2)
    exact_top_k = np.argsort(-cosines)[:, :5]
    assert sorted(row[:2] for row in actual) == [
        (q, r) for q in range(400) for r in range(1, 6)
    ]
    assert np.mean([row.vec_id in exact_top_k[row.query_id] for row in actual]) >= 0.93
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-14 for row in actual
    )


def test_ties_in_skewed_bucket_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    shared_vector = rng.standard_normal(16).tolist()
    rows = [
        (n, shared_vector if n % 2 else rng.standard_normal(16).tolist(), 0)
        for n in range(120)
    ]
    df = create_embeddings_df(spark, rows)
    actual = find_nearest_neighbours(
        df.filter("vec_id % 2 = 1"), df, tile_rows=16
    ).collect()
    for query_id in range(1, 120, 2):
        neighbour_ids = [
            row.vec_id for row in sorted(actual) if row.query_id == query_id
        ]
        assert neighbour_ids == [n for n in range(1, 120, 2) if n != query_id][:5]


def test_handles_edge_case_rows_and_too_few_candidates(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [-1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
    ]
    rows += [(None, [1.0]), *enumerate(INVALID_VECTORS, 3)]
    df = with_conflicting_columns(
        create_embeddings_df(spark, [(*row, None) for row in rows]),
        "id",
        "vector",
        "rank",
    )
    actual = sorted(find_nearest_neighbours(df.filter("vec_id != 1"), df).collect())
    assert [row[:3] for row in actual] == [(0, 1, 2), (0, 2, 1), (2, 1, 0), (2, 2, 1)]
    assert [row.score for row in actual] == pytest.approx(
        [0.5**0.5, -1, 0.5**0.5, -(0.5**0.5)]
    )


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(
            create_embeddings_df(spark, []), create_embeddings_df(spark, [])
        ).collect()
        == []
    )
