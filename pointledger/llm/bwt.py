"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014).
Longest common prefix (LCP) lengths are derived during refinement, as in Egidi and Manzini,
"Lightweight BWT and LCP Merging via the Gap Algorithm" (2017). The merge reads only the
transforms and never compares suffixes.

Each shard is treated as a cyclic string. Its rotations are sorted by their first `depth` bytes,
which is sufficient to find repeats of that length.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from pointledger.llm.arrays import lengths_to_offsets, run_offsets

# Indices are always in range, and wrap mode is cheaper than bounds checking.
_take = partial(np.take, mode="wrap")


def transform(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of `shard` and the start position of each sorted rotation.

    Uses prefix doubling, with as many ranks per step as fit in a 64-bit key alongside a position.
    """
    position_bits = len(shard).bit_length()
    positions = np.arange(len(shard))
    ranks = shard.astype(np.int64)
    rank_bits = 8
    prefix_len = 1
    while True:
        ranks_per_key = (63 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError(f"A shard of {len(shard)} bytes is too large.")
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_len)
        keys = np.sort(keys << position_bits | positions)
        starts = keys & (1 << position_bits) - 1
        prefixes = keys >> position_bits
        prefix_len *= ranks_per_key
        if prefix_len >= depth:
            return shard[starts - 1], starts
        ranks[starts] = lengths_to_offsets(prefixes[1:] != prefixes[:-1])
        rank_bits = position_bits


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs into one sort order, indexing rows consecutively across inputs.

    Returns the row index at each merged position and its LCP with the previous row, capped at
    `depth`. Each pass refines an interleave sorted on h bytes into one sorted on h + 1 bytes by
    stably bucketing rows on their preceding byte. Rows remain in the same block only if they come
    from the same block and have the same preceding byte.
    """
    bwt_bytes = np.concatenate(transforms)
    offsets = lengths_to_offsets([len(bwt) for bwt in transforms])
    lf_mapping = np.concatenate(
        [_last_to_first(bwt) + offset for bwt, offset in zip(transforms, offsets)]
    )
    bucket_starts = run_offsets(np.sort(bwt_bytes, kind="stable"))[:-1]

    rows = np.arange(len(bwt_bytes))
    block_ids = np.zeros(len(rows), np.int32)
    lcp = np.zeros(len(rows), np.min_scalar_type(depth))
    is_block_start = np.ones(len(rows), bool)
    for _ in range(depth):
        order = _take(bwt_bytes, rows).argsort(kind="stable")
        rows = _take(_take(lf_mapping, rows), order)
        block_ids = _take(block_ids, order)
        is_block_start[1:] = block_ids[1:] != block_ids[:-1]
        is_block_start[bucket_starts] = True
        lcp += ~is_block_start
        block_ids[:] = is_block_start
        block_ids.cumsum(out=block_ids)
        if block_ids[-1] == len(rows):
            break
    return rows, lcp


def find_repeated_intervals(lcp: np.ndarray, length: int) -> np.ndarray:
    """Return the offsets of the intervals of merged rows that share a prefix of `length` bytes."""
    return np.append(np.flatnonzero(lcp < length), len(lcp))


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each BWT row to the row whose rotation starts one byte earlier."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[bwt.argsort(kind="stable")] = np.arange(len(bwt))
    return lf_mapping
