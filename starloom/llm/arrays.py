"""NumPy utilities for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_slices(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of up to ``max_elements``; an oversized row gets its own."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_elements, side="right"))
            - 1
        )
        end = max(end_within_limit, start + 1)
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to well-distributed 64-bit hashes with the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes
