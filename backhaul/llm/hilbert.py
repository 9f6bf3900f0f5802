"""Hilbert curve indexing in any number of dimensions.

A vectorized implementation of Skilling, "Programming the Hilbert curve", 2004.
"""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as lexicographically sortable bytes. Coordinates must be below 2 ** bits."""
    axes = np.array(coords.T, np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint32(2**level - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
