"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A unit vector is randomly rotated and hashed to the nearest signed axis. The rotation is
approximated in O(d log d) by three rounds of random sign flips and a fast Hadamard transform.
"""

from dataclasses import dataclass

import numpy as np

from pointledger.llm.arrays import mix64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the orthonormal Hadamard transform of each column, whose length must be a power of 2."""
    dimension, n_columns = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, dimension >> level + 1, n_columns)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, n_columns) / np.sqrt(dimension)


@dataclass(frozen=True)
class HashTables:
    """Multi-probe LSH with `tables` hash tables, each keyed by `depth` signed axes.

    A query probes its `probes` most likely buckets in every table. `dimension` must be a power of
    two. A depth of 0 gives a single bucket, which makes the search exhaustive.
    """

    dimension: int
    tables: int
    depth: int
    probes: int = 1
    seed: int = 0

    @property
    def buckets_per_table(self) -> int:
        return (2 * self.dimension) ** self.depth

    def rotate(self, unit_vectors: np.ndarray, table: int, level: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, level])
        columns = np.ascontiguousarray(unit_vectors.T)
        for signs in rng.choice([-1.0, 1.0], (3, self.dimension, 1)):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def likeliest_buckets(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return up to `n_probes` buckets per vector and table, starting with the vector's own."""
        buckets = [
            self._probe(unit_vectors, table, n_probes) for table in range(self.tables)
        ]
        return np.stack(buckets, axis=1).view(np.int64)

    def _probe(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each vector's lowest-cost buckets in one table, up to `n_probes`.

        A bucket's cost is the sum of squared distance gaps between its axes and the nearest axes.
        """
        buckets, costs = mix64(np.full((len(unit_vectors), 1), table)), np.zeros(
            (len(unit_vectors), 1)
        )
        for level in range(self.depth):
            rotated = self.rotate(unit_vectors, table, level)
            distances = -np.hstack([rotated, -rotated])
            axes = (
                distances.argmin(1)[:, None]
                if n_probes == 1
                else distances.argsort(1)[:, :n_probes]
            )
            distances = np.take_along_axis(distances, axes, 1)
            # Prune: the i-th prefix with the j-th axis ranks behind at least i * j - 1 buckets.
            min_ranks = np.outer(
                np.arange(costs.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            prefix_idx, axis_idx = np.nonzero(min_ranks <= n_probes)
            costs = (
                costs[:, prefix_idx] + (distances[:, axis_idx] - distances[:, :1]) ** 2
            )
            buckets = buckets[:, prefix_idx] + axes[:, axis_idx].astype(np.uint64)
            best_idx = costs.argsort(1, kind="stable")[:, :n_probes]
            costs, buckets = (
                np.take_along_axis(a, best_idx, 1) for a in (costs, buckets)
            )
            buckets = mix64(buckets)
        return buckets
