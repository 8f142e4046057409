"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's hashed token counts are randomly projected to a few dimensions and mapped to a
Hilbert curve position, placing it near documents with similar words. Documents are concatenated in
curve order and split at every multiple of the sequence length, so only the last sequence needs
padding.

Texts are tokenized once. The curve is range-partitioned, and only each range's start position and
token count are collected to the driver. The token ids are then shuffled once and sorted within
their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from starloom.llm.frames import iter_groups, materialize, select_texts
from starloom.llm.hilbert import curve_positions
from starloom.llm.text import TextBuffer, rebatch_by_size
from starloom.llm.tokenization import Encoder

HASHED_FEATURES = 1 << 12
PROJECTION_DIMENSIONS = 8
BITS_PER_DIMENSION = 5
TOKENS_PER_WEIGHT_UNIT = 1024
BYTES_PER_BATCH = 2 << 20

PIECE_SCHEMA = (
    "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, "
    "ids binary"
)


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the rows of a flat array in an Arrow binary array without copying the values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _project(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Randomly project each document's unit vector of square-rooted, hashed token frequencies."""
    features = (mix64(ids) % HASHED_FEATURES).astype(np.int32)
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) * HASHED_FEATURES + features, return_counts=True
    )
    doc_indices, features = np.divmod(keys, HASHED_FEATURES)
    weights = np.sqrt(counts / np.diff(offsets)[doc_indices])
    return np.column_stack(
        [
            np.bincount(doc_indices, weights * component[features])
            for component in projection
        ]
    )


def _compute_range_partitions(tokenized_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition the curve and return each range's start position and global token offset.

    Long documents cluster on the curve, so rows are weighted by token count to avoid skew.
    """
    num_partitions = int(
        tokenized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_tokens = F.least("share", F.lit(TOKENS_PER_WEIGHT_UNIT))
    partition_stats = (
        tokenized_df.select("position", "doc_id", "doc_tokens")
        .distinct()
        .withColumn(
            "share",
            F.expr(f"explode(sequence(doc_tokens, 1, -{TOKENS_PER_WEIGHT_UNIT}))"),
        )
        .repartitionByRange(num_partitions, "position")
        .groupBy(F.spark_partition_id())
        .agg(F.min("position").alias("first"), F.sum(row_tokens).alias("tokens"))
        .toArrow()
        .sort_by("first")
    )
    return partition_stats["first"].to_numpy(), sizes_to_offsets(
        partition_stats["tokens"].to_numpy()
    )


def _split_into_pieces(
    batch: pa.RecordBatch, ids: np.ndarray, token_offset: int, sequence_length: int
) -> pa.RecordBatch:
    """Split consecutive documents at sequence boundaries, starting from global ``token_offset``."""
    doc_lengths = batch["doc_tokens"].to_numpy()
    doc_offsets = token_offset + sizes_to_offsets(doc_lengths)
    first_seq = doc_offsets[:-1] // sequence_length
    last_seq = (doc_offsets[1:] - 1) // sequence_length
    sequence_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
    doc_indices = offsets_to_row_indices(sizes_to_offsets(last_seq - first_seq + 1))
    piece_offsets = np.append(
        np.maximum(sequence_ids * sequence_length, doc_offsets[doc_indices]),
        doc_offsets[-1],
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "offset": piece_offsets[:-1] % sequence_length,
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": _as_binary(ids.astype("<u4"), piece_offsets - token_offset),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    eos_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and split them into pieces assigned to sequences.

    Each document is encoded as its token ids followed by ``eos_id``, for a total of ``doc_tokens``.
    Null or empty text yields only ``eos_id``. A piece holds ``length`` tokens from document index
    ``start``, stored in ``ids`` as little-endian uint32, and is located at ``offset`` in sequence
    ``sequence_id``. Identical texts are ordered by a hash of their doc_ids, and duplicate rows are
    dropped. The layout is independent of partitioning. ``tokenizer_file`` is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = np.min_scalar_type(max_token_id)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        encoder = state.pop("encoder", None) or Encoder(state["definition"])
        projection = np.random.default_rng(seed).standard_normal(
            (PROJECTION_DIMENSIONS, HASHED_FEATURES)
        )
        for batch in rebatch_by_size(batches, size=BYTES_PER_BATCH):
            ids, offsets = encoder.encode(TextBuffer.of(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            points = _project(ids, offsets, projection)
            tiebreakers = mix64(batch["doc_id"].to_numpy())
            yield pa.record_batch(
                {
                    "position": curve_positions(
                        points, BITS_PER_DIMENSION, tiebreakers
                    ),
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": _as_binary(ids.astype(id_dtype), offsets),
                }
            )
        state["encoder"] = encoder

    schema = "position long, doc_id long, doc_tokens long, ids binary"
    tokenized_df = materialize(select_texts(documents).mapInArrow(tokenize, schema))
    range_starts, range_token_offsets = _compute_range_partitions(tokenized_df)

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids"):
            insertion_points = np.searchsorted(
                range_starts, batch["position"].to_numpy(), side="right"
            )
            yield batch.append_column("range", pa.array(insertion_points - 1))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, range_batches in iter_groups(batches, "range"):
            token_offset = range_token_offsets[range_id]
            last_doc_id = None
            for batch in rebatch_by_size(range_batches, "ids"):
                doc_ids = batch["doc_id"].to_numpy()
                batch = batch.filter(
                    np.append(doc_ids[0] != last_doc_id, doc_ids[1:] != doc_ids[:-1])
                )
                ids = TextBuffer.of(batch["ids"]).data.view(id_dtype)
                yield _split_into_pieces(batch, ids, token_offset, sequence_length)
                token_offset = token_offset + len(ids)
                last_doc_id = doc_ids[-1]

    return (
        tokenized_df.mapInArrow(assign_ranges, f"{schema}, range long")
        .repartitionById(max(1, len(range_starts)), F.col("range").cast("int"))
        .sortWithinPartitions("range", "position", "doc_id")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )
