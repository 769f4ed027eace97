"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert Curve" (2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below `2 ** bits`.

    Consecutive keys map to adjacent cells. The dimension count times `bits` must be less than 64.
    """
    if points.shape[1] * bits > 63:
        raise ValueError("A key has room for 63 bits.")
    axes = points.T.astype(np.int64)

    # From the coarsest level down, undo the reflection or axis swap that each orthant applies.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the key's Gray code.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
