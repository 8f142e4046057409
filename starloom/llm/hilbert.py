"""Locality-preserving Hilbert curve keys: nearby keys correspond to nearby points."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell using Skilling's method (2004).

    ``cells`` has one row per point, with coordinates below ``2 ** bits``. Keys use ``bits`` bits
    per dimension, up to 63 in total.
    """
    axes = np.array(cells.T, np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError(
            f"{len(axes)} dimensions of {bits} bits do not fit a 63-bit key"
        )
    # Transform each sub-cube to the curve's canonical orientation, starting at the coarsest level.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect_mask = -(axis >> level & 1) & low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~reflect_mask
            axis ^= swap_mask
            axes[0] ^= reflect_mask | swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # Decode the interleaved bits from Gray code to get the index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


def curve_positions(
    points: np.ndarray, bits: int, tie_breakers: np.ndarray
) -> np.ndarray:
    """Compute 63-bit sort keys for points with approximately standard normal coordinates.

    The high bits hold the Hilbert key. The low bits come from the ``tie_breakers`` hashes, so
    range partitioning can split any number of identical points across partitions.
    """
    # This logistic function approximates the normal CDF, so points spread evenly across cells.
    uniform = 0.5 + 0.5 * np.tanh(0.85 * points)
    cells = np.minimum(uniform * (1 << bits), (1 << bits) - 1).astype(np.int64)
    spare_bits = 63 - points.shape[1] * bits
    return hilbert_keys(cells, bits) << spare_bits | (
        tie_breakers & (1 << spare_bits) - 1
    ).astype(np.int64)
