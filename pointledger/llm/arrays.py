"""NumPy helpers for hashing and for ragged arrays (variable-length runs stored contiguously)."""

from functools import reduce

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each sequence of unsigned integers along the last axis."""
    first, *rest = np.moveaxis(matrix, -1, 0)
    return reduce(lambda hashes, column: mix64(hashes ^ column), rest, mix64(first))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    non_empty = lengths > 0
    sums = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][non_empty], axis=0)
    result = np.zeros((len(lengths), *values.shape[1:]), sums.dtype)
    result[non_empty] = sums
    return result


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for each of its elements, like a window function."""
    return np.repeat(ufunc.reduceat(values, offsets[:-1]), np.diff(offsets))
