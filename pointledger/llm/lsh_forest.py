"""A MinHash LSH forest (Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search").

A text has one path in each tree: a 64-bit integer whose high bits hash its first four MinHash
values, followed by a four-bit digit for each further value. The sorted paths form a prefix trie in
which each node is a contiguous range. Matching starts at the full depth, and a text's prefix is
shortened until the target recall is met for the number of texts in its node.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import (
    GOLDEN_RATIO,
    hash_rows,
    mix64,
    lengths_to_offsets,
    reduce_over_runs,
    concat_ranges,
    run_offsets,
)
from pointledger.llm.batches import to_list_array
from pointledger.llm.frames import shard_count
from pointledger.llm.words import word_hashes

ROOT_DEPTH, FULL_DEPTH = 4, 8

_DIGIT_BITS = 4
_PATHS_PER_SHARD = 500_000
_LEAVES = "path bigint, leaf bigint, leaf_size bigint, first_node bigint"


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `shingle_words` words, and the shingle count per text.

    A shorter text produces a single shingle containing all of its words.
    """
    hashes, counts = word_hashes(texts)
    offsets = lengths_to_offsets(np.maximum(counts, shingle_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hashes
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        shingles *= GOLDEN_RATIO
        shingles += padded[position : position + len(shingles)]
    counts = np.diff(offsets) - shingle_words + 1
    return mix64(shingles[concat_ranges(offsets[:-1], counts)]), counts


@dataclass(frozen=True)
class LshForest:
    """A MinHash LSH forest for finding similar texts.

    `recall` is the probability that a text collides with all neighbours at similarity `threshold`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999

    def __post_init__(self):
        if self.miss_probability(ROOT_DEPTH) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold."
            )

    def miss_probability(self, depth: int) -> float:
        """Return an upper bound on the probability that all trees miss a similar pair at `depth`."""
        return (1 - self.threshold**depth) ** self.trees

    def paths(self, texts: pa.Array) -> pa.Array:
        """Compute each text's path in every tree."""
        shingles, counts = shingle_hashes(texts, self.shingle_words)
        hashes = shingles.astype(np.uint32) | np.uint32(1)
        starts = lengths_to_offsets(counts)[:-1]
        permutations = mix64(np.arange(self.trees * FULL_DEPTH)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = np.stack(
            [np.minimum.reduceat(hashes * p, starts) for p in permutations], axis=1
        )
        minhashes = minhashes.reshape(len(counts), self.trees, FULL_DEPTH)
        paths = hash_rows(minhashes[..., :ROOT_DEPTH]) ^ mix64(np.arange(self.trees))
        for depth in range(ROOT_DEPTH, FULL_DEPTH):
            paths = (
                paths << _DIGIT_BITS | mix64(minhashes[..., depth]) >> 64 - _DIGIT_BITS
            )
        return to_list_array(
            paths.view(np.int64).ravel(), np.full(len(counts), self.trees)
        )

    def leaves(self, entries: DataFrame) -> DataFrame:
        """Return `path, leaf, leaf_size, first_node` for the `node, path` rows that share a leaf.

        Rows are pre-aggregated by path, so each root has at most 65,536 rows regardless of skew.
        """
        num_shards = shard_count(
            entries.sparkSession, entries.count(), _PATHS_PER_SHARD
        )
        shard = F.pmod(F.shiftright("path", _bits_below(ROOT_DEPTH)), num_shards)
        path_counts = entries.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("node")
        )
        grouped = path_counts.withColumn("shard", shard).groupBy("shard")
        return grouped.applyInArrow(lambda table: self._climb(table), _LEAVES)

    def depths(self, paths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix depth to match for each sorted path, given its text count in `sizes`.

        A node's size approximates how many neighbours one of its texts could miss. If the
        probability of any miss is too high, the node and its siblings are merged into their parent.
        """
        depths = np.full(len(paths), FULL_DEPTH)
        for depth in range(FULL_DEPTH, ROOT_DEPTH, -1):
            node_offsets, parent_offsets = (
                run_offsets(paths >> _bits_below(d)) for d in (depth, depth - 1)
            )
            miss_bound = reduce_over_runs(
                np.add, sizes, node_offsets
            ) * self.miss_probability(depth)
            too_deep = (depths == depth) & (miss_bound > 1 - self.recall)
            depths[reduce_over_runs(np.logical_or, too_deep, parent_offsets)] = (
                depth - 1
            )
        return depths

    def _climb(self, path_counts: pa.Table) -> pa.Table:
        path_counts = path_counts.sort_by("path")
        paths, sizes, nodes = (
            path_counts[name].to_numpy() for name in ("path", "size", "node")
        )
        suffix_bits = _bits_below(self.depths(paths, sizes))
        leaves = paths >> suffix_bits << suffix_bits
        offsets = run_offsets(leaves)
        sizes = reduce_over_runs(np.add, sizes, offsets)
        first_nodes = reduce_over_runs(np.minimum, nodes, offsets)
        leaf_table = pa.table(
            {
                "path": paths,
                "leaf": leaves,
                "leaf_size": sizes,
                "first_node": first_nodes,
            }
        )
        return leaf_table.filter(sizes > 1)


def _bits_below(depth: int | np.ndarray) -> int | np.ndarray:
    return (FULL_DEPTH - depth) * _DIGIT_BITS
