"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Corpus rows and queries are shuffled by bucket, and each query's candidates are reranked by exact
similarity. The table depth and probe count are tuned automatically: a brute-force search over a
bounded sample of queries provides the ground truth, and the cheapest configuration that reaches
the target recall is selected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointledger.llm.arrays import concat_ranges, run_offsets
from pointledger.llm.batches import Batches, to_list_array, rebatch_by_key
from pointledger.llm.cross_polytope import HashTables
from pointledger.llm.frames import repartition_and_sort
from pointledger.llm.storage import ScratchSpace, store
from pointledger.llm.vectors import (
    get_count_and_dimension,
    is_finite_nonzero,
    to_unit_vectors,
)

_DEPTHS = (1, 2, 3, 4)
_MAX_PROBES = 128
# Approximate cost of shuffling a query to one more bucket, in cosine similarity computations.
_PROBE_COST = 300
_MAX_BROADCAST_BUCKETS = 1 << 19
_VECTOR_BATCH_SIZE = 256
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    num_tables: int = 12,
    sample_queries: int = 200,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score, sample_recall` for each query's approximate top `k`.

    Both inputs need `vec_id` and `embedding`. Every row of `corpus` is indexed, but a query never
    matches its own id. `score` is the exact cosine similarity in double precision, with ties broken
    by the smaller id. `sample_recall` is measured on `sample_queries` queries and is at least
    `target_recall`. Buckets are compared in full, in tiles of `tile_rows`. Queries with fewer than
    `k` candidates in their buckets fall back to a brute-force search.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate ids are deduplicated, keeping
    the highest score. Either input may be empty, and other columns are ignored.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    corpus_size, corpus_dimension = get_count_and_dimension(corpus)
    dimension = (
        1
        << (max(corpus_dimension, get_count_and_dimension(queries)[1]) - 1).bit_length()
    )
    flat_index = HashTables(dimension, tables=1, depth=0)
    with ScratchSpace(corpus.sparkSession) as scratch:
        search = _NeighbourSearch(corpus, k, tile_rows, scratch)
        sample = scratch.store(
            queries.orderBy(F.xxhash64("id", "vector")).limit(sample_queries)
        )
        ground_truth = _collect_ground_truth_pairs(
            sample, corpus, search.run(sample, flat_index)
        )
        index, recall = _tune_index(
            replace(flat_index, tables=num_tables),
            ground_truth,
            corpus_size,
            target_recall,
        )

        neighbours = search.run(queries, index)
        complete_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_queries = scratch.store(queries.join(complete_ids, "id", "anti"))
        if not fallback_queries.isEmpty():
            neighbours = neighbours.join(
                complete_ids.toDF("query_id"), "query_id", "semi"
            )
            neighbours = neighbours.unionByName(
                search.run(fallback_queries, flat_index)
            )
        return store(neighbours.withColumn("sample_recall", F.lit(recall)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").toDF(
        "id", "vector"
    )
    return df.filter(F.col("id").isNotNull() & is_finite_nonzero(F.col("vector")))


@dataclass(frozen=True)
class _NeighbourSearch:
    corpus: DataFrame
    k: int
    tile_rows: int
    scratch: ScratchSpace

    def run(self, queries: DataFrame, index: HashTables) -> DataFrame:
        """Return `query_id, rank, vec_id, score` for the top candidates in each query's buckets."""
        hashed = _with_hash_buckets(self.corpus, index, False).union(
            _with_hash_buckets(queries, index, True)
        )
        entries = self.scratch.store(hashed).withColumn("bucket", F.explode("buckets"))
        rerank = partial(_rerank, dimension=index.dimension, k=self.k)
        hits = self._tiled(entries, index).mapInArrow(rerank, _HITS_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        deduplicated = hits.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
        return self.scratch.store(ranked.filter(F.col("rank") <= self.k))

    def _tiled(self, entries: DataFrame, index: HashTables) -> DataFrame:
        """Tile each bucket by salting both sides and replicating each across the other's salts."""
        is_query = F.col("is_query")
        part_counts = entries.groupBy("bucket").agg(
            F.ceil(F.count_if(is_query) / self.tile_rows).alias("query_parts"),
            F.ceil(F.count_if(~is_query) / self.tile_rows).alias("row_parts"),
        )
        can_broadcast = index.tables * index.buckets_per_table <= _MAX_BROADCAST_BUCKETS
        query_parts = F.col("query_parts")
        row_parts = F.col("row_parts")
        part_counts = part_counts.filter(query_parts * row_parts > 0).hint(
            "broadcast" if can_broadcast else "rebalance"
        )
        salt = F.pmod(
            F.xxhash64("id"), F.when(is_query, query_parts).otherwise(row_parts)
        )
        other_salts = F.sequence(
            F.lit(0), F.when(is_query, row_parts).otherwise(query_parts) - 1
        )
        replicated = entries.join(part_counts, "bucket").withColumn(
            "other", F.explode(other_salts)
        )
        tile_id = F.when(is_query, F.xxhash64("bucket", salt, "other"))
        tile_id = tile_id.otherwise(F.xxhash64("bucket", "other", salt))
        tiled = replicated.select(tile_id.alias("tile"), is_query, "id", "vector")
        return repartition_and_sort(tiled, "tile", is_query, "id")


def _with_hash_buckets(
    vectors: DataFrame, index: HashTables, is_query: bool
) -> DataFrame:
    probes = index.probes if is_query else 1

    @F.arrow_udf("array<bigint>")
    def compute_buckets(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[start : start + _VECTOR_BATCH_SIZE]
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE)
        )
        normalised_chunks = (
            to_unit_vectors(chunk, index.dimension) for chunk in chunks
        )
        bucket_ids = np.vstack(
            [index.likeliest_buckets(chunk, probes) for chunk in normalised_chunks]
        )
        return to_list_array(
            bucket_ids.ravel(), np.full(len(bucket_ids), bucket_ids[0].size)
        )

    return vectors.withColumns(
        {"is_query": F.lit(is_query), "buckets": compute_buckets("vector")}
    )


def _rerank(batches: Batches, dimension: int, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` corpus rows for each query in each tile.

    Within a tile, corpus rows must come first, sorted by id, followed by the queries.
    """
    for batch in rebatch_by_key(batches, "tile"):
        ids = batch["id"].to_numpy()
        vectors = to_unit_vectors(batch["vector"], dimension)
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        hits = []
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
            corpus_rows = slice(start, stop - is_query[start:stop].sum())
            for query_start in (
                range(corpus_rows.stop, stop, _VECTOR_BATCH_SIZE)
                if corpus_rows.stop > start
                else ()
            ):
                query_rows = slice(
                    query_start, min(query_start + _VECTOR_BATCH_SIZE, stop)
                )
                hits.append(
                    _select_top_k(
                        ids[query_rows],
                        vectors[query_rows],
                        ids[corpus_rows],
                        vectors[corpus_rows],
                        k,
                    )
                )
        if hits:
            columns = map(np.concatenate, zip(*hits))
            yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), columns)))


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    corpus_ids: np.ndarray,
    corpus: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Unlike a blocked matmul, einsum sums every pair in the same order, so equal vectors tie exactly.
    scores = np.einsum("qd,rd->qr", queries, corpus)
    run_starts = run_offsets(corpus_ids)[:-1]
    if len(run_starts) < len(corpus_ids):
        corpus_ids = corpus_ids[run_starts]
        scores = np.maximum.reduceat(scores, run_starts, axis=1)
    scores[query_ids[:, None] == corpus_ids] = -np.inf
    kth = max(len(corpus_ids) - k, 0)
    thresholds = np.maximum(np.partition(scores, kth, axis=1)[:, [kth]], -2)
    query_idx, corpus_idx = np.nonzero(scores >= thresholds)
    top_k = np.lexsort((-scores[query_idx, corpus_idx], query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    query_idx = query_idx[top_k]
    corpus_idx = corpus_idx[top_k]
    return query_ids[query_idx], corpus_ids[corpus_idx], scores[query_idx, corpus_idx]


def _collect_ground_truth_pairs(
    sample: DataFrame, corpus: DataFrame, ground_truth: DataFrame
) -> pa.Table:
    """Collect the vectors of each sampled query (`query`) and its exact neighbours (`answer`)."""
    ground_truth = ground_truth.join(sample.toDF("query_id", "query"), "query_id")
    pairs = corpus.toDF("vec_id", "answer").join(F.broadcast(ground_truth), "vec_id")
    return pairs.dropDuplicates(["query_id", "vec_id"]).toArrow()


def _tune_index(
    base_index: HashTables,
    ground_truth: pa.Table,
    corpus_size: int,
    target_recall: float,
) -> tuple[HashTables, float]:
    """Return the cheapest index that reaches `target_recall` on `ground_truth`, and its recall.

    Tunes the depth and probe count. A solution always exists, since a query can probe every bucket
    at depth 1.
    """
    if not len(ground_truth):
        return replace(base_index, depth=1), 1.0
    queries, neighbours = (
        to_unit_vectors(ground_truth[name], base_index.dimension)
        for name in ("query", "answer")
    )
    candidates = []
    for depth in _DEPTHS:
        index = replace(base_index, depth=depth)
        max_probes = index.buckets_per_table if depth == 1 else _MAX_PROBES
        is_hit = (
            index.likeliest_buckets(queries, max_probes)
            == index.likeliest_buckets(neighbours, 1)
        ).any(1)
        required_probes = np.sort(
            np.where(is_hit.any(axis=1), is_hit.argmax(axis=1), max_probes) + 1
        )
        probes = int(
            required_probes[math.ceil(target_recall * len(required_probes)) - 1]
        )
        if probes > max_probes:
            break
        cost = probes * (_PROBE_COST + corpus_size / index.buckets_per_table)
        candidates.append(
            (
                cost,
                replace(index, probes=probes),
                float(np.mean(required_probes <= probes)),
            )
        )
    return min(candidates, key=lambda candidate: candidate[0])[1:]
