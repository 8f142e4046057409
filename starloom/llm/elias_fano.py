"""Compressed integer sequences that support vectorized lookups without decompression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# For each byte value, the positions of its set bits in ascending order, padded to eight entries.
_SELECT_IN_BYTE_TABLE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


def _to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one zero word."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")


def _write_words(file: pa.NativeFile, header_value: int, words: np.ndarray) -> None:
    file.write(np.array([header_value, words.nbytes], "<i8"))
    file.write(words)


def _read_words(file: pa.NativeFile) -> tuple[int, np.ndarray]:
    header_value, num_bytes = np.frombuffer(file.read(16), "<i8").tolist()
    return header_value, np.frombuffer(file.read_buffer(num_bytes), "<u8")


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Locate the set bit of the given rank in each word, using broadword select (Vigna, 2008)."""
    ranks = ranks.view(np.uint64)
    prefix_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    skipped_bytes_mask = (
        (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts
    ) & _BYTE_MSB_MASK
    shift = np.bitwise_count(skipped_bytes_mask) << 3
    table_indices = (words >> shift & 0xFF) << 3 | ranks - (
        prefix_counts << 8 >> shift & 0xFF
    )
    return _SELECT_IN_BYTE_TABLE[table_indices.view(np.int64)] + shift


@dataclass(frozen=True)
class PackedInts:
    """A bit-packed array of non-negative integers, each ``width`` bits wide (at most 56)."""

    width: int
    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        """Pack the lowest ``width`` bits of each value."""
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        return cls(
            width, _to_words(np.unpackbits(as_bytes, 1, count=width, bitorder="little"))
        )

    @classmethod
    def read(cls, file: pa.NativeFile) -> PackedInts:
        return cls(*_read_words(file))

    def write(self, file: pa.NativeFile) -> None:
        _write_words(file, self.width, self.words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.words.nbytes - 7, "<i8", self.words, strides=1
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(largest / length)`` bits per value.

    The low bits of each value are stored verbatim. The high bits assign the values to ``buckets``,
    which are unary-coded: a zero starts each bucket, followed by a one for each value in it.
    """

    low: PackedInts
    buckets: int
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array."""
        width = max(0, int(values[-1] // len(values)).bit_length() - 1)
        num_buckets = int(values[-1] >> width) + 1
        unary = np.zeros(num_buckets + len(values), bool)
        unary[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(PackedInts.of(values, width), num_buckets, _to_words(unary))

    @classmethod
    def read(cls, file: pa.NativeFile) -> EliasFano:
        return cls(PackedInts.read(file), *_read_words(file))

    def write(self, file: pa.NativeFile) -> None:
        self.low.write(file)
        _write_words(file, self.buckets, self.high)

    @cached_property
    def _bits_before(self) -> tuple[np.ndarray, np.ndarray]:
        """Cumulative counts of zeros and ones before each word of the high bits."""
        ones = np.bitwise_count(self.high).astype(np.int64)
        ones = ones.cumsum() - ones
        return 64 * np.arange(len(ones)) - ones, ones

    def _others_before(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Count the opposite bits that precede the occurrence of ``bit`` with each given rank."""
        prefix_counts = self._bits_before[bit]
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.high[word_indices] if bit else ~self.high[word_indices]
        return (
            64 * word_indices
            + _select_in_word(words, ranks - prefix_counts[word_indices])
            - ranks
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._others_before(1, indices) - 1 << self.low.width | self.low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low.width, self.buckets)
        target_low_bits = targets & (1 << self.low.width) - 1
        lower = self._others_before(0, buckets)
        bucket_end = self._others_before(0, buckets + 1)
        upper = bucket_end.copy()
        active = np.flatnonzero(lower < upper)
        while len(active):
            left, right = lower[active], upper[active]
            middle = left + right >> 1
            below_target = self.low[middle] < target_low_bits[active]
            lower[active] = left = np.where(below_target, middle + 1, left)
            upper[active] = right = np.where(below_target, right, middle)
            active = active[left < right]
        return lower, (lower < bucket_end) & (self.low[lower] == target_low_bits)
