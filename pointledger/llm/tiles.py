"""Run exact pairwise comparisons within candidate groups, in bounded tiles, without emitting pairs.

Items are split into blocks ("packs") of bounded size, and each tile covers one or two blocks. Each
pair belongs to exactly one tile, so edge counts can be summed across tiles. A tile emits only the
edges needed to preserve its connected components.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import run_offsets
from pointledger.llm.batches import Batches, rebatch_by_key
from pointledger.llm.frames import repartition_and_sort


def count_links(
    members: DataFrame, adjacency_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return `node, n_links, neighbour` for each node and each tile in which it has an edge.

    Each row of `members` assigns a `node`, which represents `copies` rows and belongs to `pack`, to
    the tile for `pack` and `other_pack`. `adjacency_fn` returns a tile's adjacency matrix.
    `neighbour` is the smallest node in the same connected component within the tile.
    """

    def process_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            names = ("tile", "node", "copies", "pack", "other_pack")
            tiles, nodes, copies, packs, other_packs = (
                batch[name].to_numpy() for name in names
            )
            counts = np.empty_like(nodes)
            neighbours = np.empty_like(nodes)
            for start, stop in pairwise(run_offsets(tiles)):
                tile = slice(start, stop)
                adjacency = adjacency_fn(batch[tile]) & (
                    other_packs[tile, None] == packs[tile]
                )
                adjacency = np.triu(adjacency, 1)
                adjacency |= adjacency.T
                counts[tile] = np.einsum("ij,j->i", adjacency, copies[tile])
                neighbours[tile] = nodes[tile][_label_components(adjacency)]
            result = pa.record_batch(
                {"node": nodes, "n_links": counts, "neighbour": neighbours}
            )
            yield result.filter(counts > 0)

    tile_id = F.xxhash64(
        F.least("pack", "other_pack"), F.greatest("pack", "other_pack")
    )
    members = repartition_and_sort(members.withColumn("tile", tile_id), "tile", "node")
    return members.mapInArrow(
        process_tiles, "node bigint, n_links bigint, neighbour bigint"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
