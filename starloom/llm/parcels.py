"""Shuffle billions of small integers as compressed blocks instead of one Spark row per value.

A block is a row with a destination id (``to``) and a few serialized integer columns (``data``).
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from starloom.llm.arrays import row_sums, run_offsets

SHUFFLE_BLOCK_SCHEMA = "to int, data binary"
MERGE_ENTRIES = 1 << 20

# Per-column header: number of values and number of byte planes.
_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)


def _compress_columns(
    compressor: zstandard.ZstdCompressor, columns: Sequence[np.ndarray]
) -> bytes:
    """Compress each column by byte plane, since bytes of equal significance tend to be similar."""
    stream, chunks = compressor.compressobj(), []
    for column in columns:
        values = column.astype("<u8")
        byte_width = -(-int(values.max(initial=0)).bit_length() // 8)
        chunks.append(stream.compress(struct.pack(_HEADER, len(values), byte_width)))
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks.append(stream.compress(plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def send(
    destinations: np.ndarray, get_columns: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> pa.RecordBatch:
    """Build one block per destination by calling ``get_columns`` on its ascending row indices."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    offsets = run_offsets(sort_keys[order])
    compressor = zstandard.ZstdCompressor(level=1)
    data = [
        _compress_columns(compressor, get_columns(order[start:end]))
        for start, end in pairwise(offsets)
    ]
    block_destinations = destinations[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"to": block_destinations, "data": pa.array(data, pa.binary())}
    )


def receive(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Decompress each block and yield its columns."""
    decompressor = zstandard.ZstdDecompressor()
    for block in (value for batch in batches for value in batch["data"]):
        data = decompressor.decompressobj().decompress(block.as_buffer())
        offset = 0
        columns = []
        while offset < len(data):
            num_values, byte_width = struct.unpack_from(_HEADER, data, offset)
            planes = np.frombuffer(
                data, np.uint8, num_values * byte_width, offset + _HEADER_BYTES
            )
            values = np.zeros((num_values, 8), np.uint8)
            for index, plane in enumerate(planes.reshape(byte_width, num_values)):
                values[:, index] = plane
            columns.append(values.view("<i8").ravel())
            offset += _HEADER_BYTES + len(planes)
        yield columns


def coalesce_blocks(
    blocks: Iterable[Sequence[np.ndarray]], target_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive blocks until their last column has about ``target_size`` entries."""
    pending, num_entries = [], 0
    for columns in blocks:
        pending.append(columns)
        num_entries += len(columns[-1])
        if num_entries >= target_size:
            merged = list(map(np.concatenate, zip(*pending, strict=True)))
            pending = []
            num_entries = 0
            yield merged
    if pending:
        yield list(map(np.concatenate, zip(*pending, strict=True)))


def totals(blocks: Iterable[Sequence[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their summed values. Memory scales with key cardinality."""
    keys = values = np.empty(0, np.int64)
    for merged in coalesce_blocks(blocks, MERGE_ENTRIES):
        values = np.append(values, merged.pop())
        keys = np.append(keys, merged.pop())
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        values = row_sums(values[order], offsets)
    return keys, values
