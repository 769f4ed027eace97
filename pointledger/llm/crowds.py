"""Exact link counts for vectors in dense clusters, whose neighbour lists overflow.

Each cluster is split into packs, and each pack lies within some angle of its centre. By the
triangle inequality, any node linked to a member lies within that angle plus the threshold angle.
All nodes of the same scope inside this bounding ball are candidates for the pack, regardless of
their component, and are compared with every member.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import run_offsets
from pointledger.llm.batches import Batches, to_list_array, rebatch_by_key
from pointledger.llm.frames import repartition_and_sort
from pointledger.llm.storage import ScratchSpace
from pointledger.llm.tiles import count_links
from pointledger.llm.vectors import to_unit_vectors
from pointledger.operators.frames import look_up

# Target number of centres, and of nodes, per grid cell in the candidate search.
_CELL_SIDE = 1024
# Tolerance in radians; well above the rounding error of arccos for values near 1.
_SLACK = 1e-5


def count_dense_cluster_links(
    nodes: DataFrame,
    pack_assignments: DataFrame,
    dimension: int,
    threshold: float,
    pack_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return `count_links` output for all links among `nodes` with an endpoint in a pack.

    `nodes` has `node, scope, copies, vector`; `pack_assignments` has `node, pack` for a subset.
    """
    nodes = nodes.select("node", "scope", "copies", "vector")
    members = scratch.store(nodes.join(pack_assignments, "node"))
    balls = scratch.store(_compute_bounding_balls(members, dimension, threshold))
    candidates = scratch.store(
        _find_nodes_in_balls(
            nodes.join(pack_assignments, "node", "left"), balls, dimension
        )
    )

    bucket_counts = candidates.groupBy("pack").agg(
        F.ceil(F.count("*") / pack_size).alias("parties")
    )
    candidates = look_up(candidates, bucket_counts, ["pack"]).withColumn(
        "party", _hash_bucket("parties", "node")
    )
    replicated_members = look_up(members, bucket_counts, ["pack"], "inner").withColumn(
        "party", _explode_buckets("parties")
    )
    node_columns = ("node", "copies", "vector")
    salted_pack = F.xxhash64("pack", "party")
    tiles = (
        members.select(*node_columns, "pack", F.col("pack").alias("other_pack"))
        .union(replicated_members.select(*node_columns, "pack", salted_pack))
        .union(
            candidates.join(nodes, "node").select(*node_columns, salted_pack, "pack")
        )
    )

    def compute_adjacency_matrix(tile):
        unit_vectors = to_unit_vectors(tile["vector"], dimension)
        return unit_vectors @ unit_vectors.T >= threshold

    return count_links(tiles, compute_adjacency_matrix)


def _compute_bounding_balls(
    members: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Return each pack's `centre` and `bar`, the minimum cosine of a linked node with the centre."""

    def compute_pack_bounds(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "pack"):
            offsets = run_offsets(batch["pack"].to_numpy())
            starts, unit_vectors = offsets[:-1], to_unit_vectors(
                batch["vector"], dimension
            )
            sums = np.add.reduceat(unit_vectors, starts)
            # Any centre gives a valid bound, so fall back to a member if the vectors sum to zero.
            sums = np.where(sums.any(axis=1, keepdims=True), sums, unit_vectors[starts])
            centres = to_list_array(sums.ravel(), np.full(len(sums), dimension))
            member_centres = np.repeat(
                to_unit_vectors(centres, dimension), np.diff(offsets), axis=0
            )
            radii = np.maximum.reduceat(
                _angle((unit_vectors * member_centres).sum(axis=1)), starts
            )
            search_radii = radii + _angle(threshold) + _SLACK
            min_cosines = np.where(search_radii < np.pi, np.cos(search_radii), -np.inf)
            keys = {name: batch[name].take(starts) for name in ("pack", "scope")}
            yield pa.record_batch(keys | {"centre": centres, "bar": min_cosines})

    schema = "pack bigint, scope bigint, centre array<double>, bar double"
    return repartition_and_sort(members, "pack").mapInArrow(compute_pack_bounds, schema)


def _find_nodes_in_balls(
    nodes: DataFrame, balls: DataFrame, dimension: int
) -> DataFrame:
    """Return `node, pack` for the nodes inside each pack's bounding ball.

    A node that is in a pack is only matched to packs with a higher id. Each scope's centres and
    nodes are partitioned into a grid of bounded cells, so no task has to hold all of either.
    """
    n_buckets = F.ceil(F.count("*") / _CELL_SIDE)
    grid_sizes = balls.groupBy("scope").agg(n_buckets.alias("width"))
    grid_sizes = grid_sizes.join(
        nodes.groupBy("scope").agg(n_buckets.alias("height")), "scope"
    )
    balls = look_up(balls, grid_sizes, ["scope"], "inner").withColumn(
        "y", _explode_buckets("height")
    )
    nodes = look_up(nodes, grid_sizes, ["scope"], "inner").withColumn(
        "x", _explode_buckets("width")
    )
    cell_rows = balls.withColumn("x", _hash_bucket("width", "pack")).unionByName(
        nodes.withColumn("y", _hash_bucket("height", "node")), allowMissingColumns=True
    )
    cell_rows = cell_rows.select(
        F.xxhash64("scope", "x", "y").alias("cell"),
        F.col("pack").isNull().alias("loose"),
        *("node", "pack", "vector", "centre", "bar"),
    )

    def find_cell_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            for start, stop in pairwise(run_offsets(batch["cell"].to_numpy())):
                split = start + batch["node"][start:stop].null_count
                ball_rows = batch[start:split]
                node_rows = batch[split:stop]
                centres = to_unit_vectors(ball_rows["centre"], dimension)
                pack_ids = ball_rows["pack"].to_numpy()
                in_ball = (
                    to_unit_vectors(node_rows["vector"], dimension) @ centres.T
                    >= ball_rows["bar"].to_numpy()
                )
                in_lower_pack = (
                    node_rows["pack"].fill_null(0).to_numpy()[:, None] < pack_ids
                )
                node_idx, pack_idx = np.nonzero(
                    in_ball
                    & (in_lower_pack | node_rows["loose"].to_numpy(False)[:, None])
                )
                yield pa.record_batch(
                    {
                        "node": node_rows["node"].take(node_idx),
                        "pack": pack_ids[pack_idx],
                    }
                )

    cells = repartition_and_sort(cell_rows, "cell", F.asc_nulls_first("node"))
    return cells.mapInArrow(find_cell_candidates, "node bigint, pack bigint")


def _angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _hash_bucket(count: str, key: str) -> Column:
    return F.pmod(F.xxhash64(key, count), count)


def _explode_buckets(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))
