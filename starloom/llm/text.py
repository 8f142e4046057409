"""Contiguous UTF-8 text buffers with vectorised word splitting and hashing for use within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.arrays import mix64, sizes_to_offsets, iter_row_slices

CHUNK_BYTES = 1 << 20
# Per-row overhead counted towards batch size, which bounds the row count when texts are empty.
ROW_BYTES = 64
# Longer spans are too rare to benefit from vectorised hashing.
SHORT_SPAN_BYTES = 64

# Treat every non-ASCII byte as part of a letter.
IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextSpans:
    """Byte ranges ordered by text; ``offsets`` delimits the spans belonging to each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts stored in one contiguous byte array."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string array, without null tracking."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> TextSpans:
        """Split each text on ASCII whitespace and return the word spans."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return TextSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: TextSpans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = spans.ends - spans.starts
        hashes = mix64(
            mix64(sizes) ^ uint64_view[spans.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, SHORT_SPAN_BYTES, 8):
            remaining = sizes[pending] - offset
            blocks = uint64_view[spans.starts[pending] + offset]
            hashes[pending] = mix64(
                hashes[pending] ^ blocks & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[spans.starts[index] : spans.ends[index]]
            )
        return hashes


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of text to bound per-task memory usage."""
    for batch in batches:
        row_sizes = np.diff(TextBuffer.of(batch[column]).offsets) + ROW_BYTES
        for start, end in iter_row_slices(sizes_to_offsets(row_sizes), size):
            yield batch.slice(start, end - start)
