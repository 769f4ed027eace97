"""Approximate nearest-neighbour graph built with NN-descent (Dong et al., "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures", 2011).

A neighbour's neighbour is likely a neighbour. Each iteration therefore runs a local join that
compares the forward and reverse neighbours of every node, then keeps each node's best edges. A link
is an edge at or above the similarity threshold. A neighbour list that contains only links may be
truncated, so its capacity is doubled. Random projections initialize the lists, and recall against
a brute-force audit sample determines when to stop.

When links are rare, the audit sample may contain none. Each sampled node without a link therefore
gets a probe: a synthetic neighbour just above the threshold that must be found like any other.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointledger.llm.arrays import hash_rows, concat_ranges, run_offsets
from pointledger.llm.batches import Batches, to_list_array, rebatch_by_key
from pointledger.llm.frames import repartition_and_sort
from pointledger.llm.storage import ScratchSpace
from pointledger.llm.vectors import to_unit_vectors
from pointledger.session import get_parallelism

_EDGES_SCHEMA = "node bigint, neighbour bigint, cosine double"
_LEAF_SIZE = 64
_VECTOR_BATCH_SIZE = 1024
# Number of top candidates proposed per node and group even if they are below the threshold.
_PROPOSALS = 2
# Sentinel similarity cutoffs that accept every cosine and reject every cosine, respectively.
_TAKES_ALL, _TAKES_NONE = -2.0, 2.0
# Angle between a probe and its node as a fraction of the threshold angle, with a rounding margin.
_PROBE_ANGLE = 0.999


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the neighbour graph.

    Neighbour lists start with capacity `neighbours` and grow up to `max_neighbours`. They are
    initialized from `trees` random projections, and as many more are added whenever the search
    stalls below the target `recall`. Recall is measured on `audit_nodes` sampled nodes, separately
    for links and probes. After `max_passes` iterations the graph is returned with a warning.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 8
    recall: float = 0.99
    audit_nodes: int = 2_000
    max_passes: int = 30

    @property
    def is_link(self) -> Column:
        return F.col("cosine") >= self.threshold


def build_neighbour_graph(
    nodes: DataFrame,
    ground_truth: DataFrame,
    dimension: int,
    config: NNDescentConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build neighbour lists for `node, scope, vector` rows, comparing nodes within each scope.

    Recall is measured against `ground_truth`, the output of `compute_true_link_counts`.

    The result has `node, neighbour, cosine`. `links` is the number of links in a node's list, and
    `overflows` flags lists that contain only links even at maximum capacity. Negative node ids are
    reserved for probes.
    """
    unlinked_nodes = _sample_audit_nodes(nodes, config).join(
        ground_truth, "node", "left_anti"
    )
    probes = scratch.store(
        _generate_probes(unlinked_nodes, dimension, config.threshold)
    )
    nodes = nodes.select(*probes.columns).union(probes)
    num_probes = probes.count()
    graph = scratch.store(
        _prune_edges(_generate_seed_edges(nodes, dimension, config, 0), config)
    )
    recall, stalled = 0.0, False
    for iteration in range(1, config.max_passes + 1):
        if stalled:
            candidate_edges = _generate_seed_edges(nodes, dimension, config, iteration)
        else:
            candidate_edges = _local_join(nodes, graph, dimension, config)
        existing_edges = graph.select(
            "node", "neighbour", "cosine", F.lit(False).alias("fresh")
        )
        graph = scratch.store(
            _prune_edges(existing_edges.union(candidate_edges), config)
        )
        recall, stalled = _evaluate_recall(graph, ground_truth, num_probes, config)
        if stalled and recall >= config.recall:
            break
    else:
        warnings.warn(
            f"The neighbour graph did not settle; its audited recall is {recall:.3f}."
        )
    return graph.filter(_is_non_probe_edge())


def _prune_edges(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Keep each node's top edges, sizing its list to fit its links plus one where the cap allows.

    The least similar links rank first, since they connect a dense cluster to adjacent clusters.
    """
    edges = edges.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    node_window = Window.partitionBy("node")
    sort_keys = (
        ~config.is_link,
        F.abs(F.col("cosine") - config.threshold),
        "neighbour",
    )
    edges = edges.withColumn(
        "place", F.row_number().over(node_window.orderBy(*sort_keys))
    )
    edges = edges.filter(F.col("place") <= config.max_neighbours)
    edges = edges.withColumn("links", F.count_if(config.is_link).over(node_window))
    doublings = F.greatest(
        F.ceil(F.log2((F.col("links") + 1) / config.neighbours)), F.lit(0)
    )
    capacity = config.neighbours * F.pow(2.0, doublings)
    return edges.filter(F.col("place") <= capacity).withColumns(
        {
            "fills": F.col("place") == capacity,
            "overflows": F.col("links") == config.max_neighbours,
        }
    )


def _generate_seed_edges(
    nodes: DataFrame, dimension: int, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Generate candidate edges by sorting on random-hyperplane hashes and comparing nearby rows."""
    planes = np.random.default_rng(seed).standard_normal((config.trees, dimension, 64))

    @F.arrow_udf("array<bigint>")
    def compute_hash_codes(vectors: pa.Array) -> pa.Array:
        units = to_unit_vectors(vectors, dimension)
        codes = np.hstack(
            [np.packbits(units @ tree > 0, axis=1).view(np.int64) for tree in planes]
        )
        return to_list_array(codes.ravel(), np.full(len(codes), config.trees))

    def compare_within_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_offsets = run_offsets(
                batch["tree"].to_numpy(), batch["scope"].to_numpy()
            )
            leaf_starts = np.flatnonzero(
                concat_ranges(0, np.diff(group_offsets)) % _LEAF_SIZE == 0
            )
            yield from _compare_within_groups(
                batch, np.append(leaf_starts, len(batch)), dimension, config.threshold
            )

    sort_keys = ("tree", "scope", "code", "node")
    return (
        nodes.select(
            "node",
            "scope",
            "vector",
            F.posexplode(compute_hash_codes("vector")).alias("tree", "code"),
        )
        .repartitionByRange(get_parallelism(nodes.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({"fresh": F.lit(True), "bar": F.lit(_TAKES_ALL)})
        .mapInArrow(compare_within_leaves, _EDGES_SCHEMA)
        .withColumn("fresh", F.lit(True))
    )


def _local_join(
    nodes: DataFrame, graph: DataFrame, dimension: int, config: NNDescentConfig
) -> DataFrame:
    """Compare each centre node, its neighbours and its top reverse neighbours pairwise.

    Nodes with overflowing lists are counted exactly later, so their lists are skipped and they
    accept no candidates.
    """
    active_edges = graph.filter(~F.col("overflows"))
    reverse_window = Window.partitionBy("neighbour").orderBy(
        F.desc("fresh"), F.desc("cosine"), "node"
    )
    reverse_edges = active_edges.withColumn(
        "place", F.row_number().over(reverse_window)
    )
    reverse_edges = reverse_edges.filter(F.col("place") <= config.neighbours)
    members = (
        active_edges.select("node", "neighbour", "fresh")
        .union(reverse_edges.select("neighbour", "node", "fresh"))
        .union(nodes.select("node", "node", F.lit(False)))
        .toDF("centre", "node", "fresh")
    )
    cutoff = F.when(F.col("overflows"), _TAKES_NONE).otherwise(F.col("cosine"))
    cutoffs = (
        graph.filter("fills OR overflows")
        .groupBy("node")
        .agg(F.min(cutoff).alias("bar"))
    )
    node_attrs = (
        nodes.select("node", "vector")
        .join(cutoffs, "node", "left")
        .fillna(_TAKES_ALL, "bar")
    )
    members = members.join(node_attrs.hint("rebalance"), "node")

    def compare_by_centre(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "centre"):
            group_offsets = run_offsets(batch["centre"].to_numpy())
            yield from _compare_within_groups(
                batch, group_offsets, dimension, config.threshold
            )

    candidates = repartition_and_sort(members, "centre").mapInArrow(
        compare_by_centre, _EDGES_SCHEMA
    )
    return candidates.withColumn("fresh", F.lit(True))


def _compare_within_groups(
    members: pa.RecordBatch, group_offsets: np.ndarray, dimension: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield candidate edges from pairwise comparisons within small groups.

    An edge needs at least one `fresh` endpoint and a cosine above its source node's cutoff, `bar`.
    """
    units = to_unit_vectors(members["vector"], dimension)
    nodes, cutoffs, is_fresh = (
        members[name].to_numpy(False) for name in ("node", "bar", "fresh")
    )
    sizes, edges = np.diff(group_offsets), []
    for size in np.unique(sizes[sizes > 1]):
        group_rows = group_offsets[:-1][sizes == size, None] + np.arange(size)
        for rows in np.array_split(
            group_rows, group_rows.size // _VECTOR_BATCH_SIZE + 1
        ):
            src, dst = rows[:, :, None], rows[:, None, :]
            cosines = units[rows] @ units[rows].transpose(0, 2, 1)
            is_eligible = (nodes[src] != nodes[dst]) & (is_fresh[src] | is_fresh[dst])
            cosines[~is_eligible] = -np.inf
            kth_best = np.partition(cosines, -_PROPOSALS, axis=2)[:, :, [-_PROPOSALS]]
            is_candidate = (cosines > cutoffs[src]) & (
                cosines >= np.minimum(kth_best, threshold)
            )
            group, i, j = np.nonzero(is_candidate)
            edges.append(
                (nodes[rows[group, i]], nodes[rows[group, j]], cosines[group, i, j])
            )
    if edges:
        columns = map(np.concatenate, zip(*edges))
        yield pa.record_batch(dict(zip(("node", "neighbour", "cosine"), columns)))


def _sample_audit_nodes(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    return nodes.orderBy(F.xxhash64("scope", "vector")).limit(config.audit_nodes)


def _generate_probes(nodes: DataFrame, dimension: int, threshold: float) -> DataFrame:
    """Create a probe with id -1 - n for each node n, its vector rotated in a random direction."""
    angle = _PROBE_ANGLE * np.arccos(np.clip(threshold, 0, 1))

    def build_probe_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["node"].to_numpy()
            units = to_unit_vectors(batch["vector"], dimension)
            seeds = hash_rows(units.view(np.uint64))
            tangents = np.array(
                [
                    np.random.default_rng(seed).standard_normal(dimension)
                    for seed in seeds
                ]
            )
            tangents -= (tangents * units).sum(axis=1, keepdims=True) * units
            tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(
                np.finfo(float).tiny
            )
            rotated = (np.cos(angle) * units + np.sin(angle) * tangents).astype(
                np.float32
            )
            vectors = to_list_array(rotated.ravel(), np.full(len(ids), dimension))
            yield pa.record_batch(
                {"node": -1 - ids, "scope": batch["scope"], "vector": vectors}
            )

    return nodes.mapInArrow(
        build_probe_batches, "node bigint, scope bigint, vector array<float>"
    )


def _is_non_probe_edge() -> Column:
    return F.least("node", "neighbour") >= 0


def compute_true_link_counts(
    nodes: DataFrame, dimension: int, config: NNDescentConfig
) -> DataFrame:
    """Compute exact link counts for a bounded sample by comparing it with all nodes.

    Returns `node, true_links, true_rows`, where `true_links` is the number of linked nodes and
    `true_rows` is the sum of their `copies`.
    """
    nodes = nodes.select("node", "scope", "vector", "copies")
    sample = _sample_audit_nodes(nodes, config).toArrow()
    sample_bc = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Batches) -> Iterator[pa.RecordBatch]:
        sample_vectors = to_unit_vectors(sample_bc.value["vector"], dimension)
        ids, scopes = (
            sample_bc.value[name].to_numpy()[:, None] for name in ("node", "scope")
        )
        link_counts, row_counts = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_VECTOR_BATCH_SIZE):
                is_link = (
                    sample_vectors @ to_unit_vectors(chunk["vector"], dimension).T
                    >= config.threshold
                )
                is_link &= (scopes == chunk["scope"].to_numpy()) & (
                    ids != chunk["node"].to_numpy()
                )
                link_counts += is_link.sum(axis=1)
                row_counts += np.einsum("ij,j->i", is_link, chunk["copies"].to_numpy())
        result = pa.record_batch(
            {"node": ids[:, 0], "true_links": link_counts, "true_rows": row_counts}
        )
        yield result.filter(link_counts > 0)

    partial_counts = nodes.mapInArrow(
        count_links, "node bigint, true_links bigint, true_rows bigint"
    )
    return partial_counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _evaluate_recall(
    graph: DataFrame, ground_truth: DataFrame, num_probes: int, config: NNDescentConfig
) -> tuple[float, bool]:
    """Return the current recall and whether the search has stalled.

    Recall is the minimum of link recall on the audit sample, capped at `max_neighbours` links per
    node, and probe recall. At least one of them is defined unless the graph has no nodes.
    """
    expected_links = F.least("true_links", F.lit(config.max_neighbours))
    expected_links = dict(ground_truth.select("node", expected_links).collect())
    is_audited_link = config.is_link & F.col("node").isin(*expected_links)
    is_audited_link &= _is_non_probe_edge() | F.col("overflows")
    is_probe_hit = (F.col("node") >= 0) & (F.col("neighbour") == -1 - F.col("node"))
    is_active_link = config.is_link & _is_non_probe_edge() & ~F.col("overflows")
    counts = map(
        F.count_if,
        (
            is_audited_link,
            is_probe_hit,
            is_active_link,
            is_active_link & F.col("fresh"),
        ),
    )
    link_hits, probe_hits, active_links, new_links = graph.agg(*counts).first()
    recalls = [
        hits / total
        for hits, total in (
            (link_hits, sum(expected_links.values())),
            (probe_hits, num_probes),
        )
        if total
    ]
    return min(recalls, default=1.0), new_links <= (1 - config.recall) * active_links
