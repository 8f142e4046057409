"""Count and serialize n-grams over a vocabulary of any size.

A word is encoded as its id if it is one of the ``listed`` words in the vocabulary shared by all
tasks, and as its 64-bit hash otherwise. N-grams are stored as the columns of an array of codes. The
rows are the previous word, the word before that (trigrams only), and the predicted word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import row_sums, run_offsets
from starloom.llm.parcels import MERGE_ENTRIES, coalesce_blocks, receive, send

# The vocabulary starts at END. RARE is a placeholder for a word whose hash is stored separately.
START, RARE, END = range(3)


def sort_and_group_ngrams(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort n-grams of word ids, and the run offsets of equal n-grams."""
    keys, radix = ids[0], int(ids.max(initial=0)) + 1
    for row in ids[1:]:
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + row
    sort_indices = np.argsort(keys)
    return sort_indices, run_offsets(keys[sort_indices])


@dataclass(frozen=True)
class WordCodes:
    """Word encoding in which codes below ``listed`` are ids and all others are rare-word hashes."""

    listed: int

    def is_rare(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint64) >= self.listed

    def split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split codes into small ids, which compress well, and the rare-word hashes as bytes."""
        is_rare = self.is_rare(codes)
        return np.where(is_rare, RARE, codes), codes[is_rare].astype("<i8").view(
            np.uint8
        )

    def join(self, rows: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
        """Reconstruct the codes from the output of ``split``."""
        codes = np.stack(rows)
        codes[codes == RARE] = hashes.astype(np.uint8).view("<i8")
        return codes

    def numbered(self, codes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Map codes to dense ids: vocabulary, then sorted ``rare_hashes``, then one unknown id."""
        ids, is_rare = codes.copy(), self.is_rare(codes)
        hashes, inverse = np.unique(codes[is_rare], return_inverse=True)
        start, end = (
            np.searchsorted(rare_hashes, hashes, side) for side in ("left", "right")
        )
        ids[is_rare] = (
            self.listed + np.where(start < end, start, len(rare_hashes))[inverse]
        )
        return ids

    def add_up(
        self, ngrams: np.ndarray, counts: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return the distinct n-grams, sorted by their ``numbered`` ids, and their total counts."""
        sort_indices, offsets = sort_and_group_ngrams(
            self.numbered(ngrams, np.unique(ngrams[self.is_rare(ngrams)]))
        )
        counts = (
            np.diff(offsets)
            if counts is None
            else row_sums(counts[sort_indices], offsets)
        )
        return [ngrams.take(sort_indices[offsets[:-1]], 1), counts]

    def send(
        self, destinations: np.ndarray, ngrams: np.ndarray, *values: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize n-grams and values. Contexts are delta-encoded, so sorted input packs best."""

        def encode_columns(indices: np.ndarray) -> list[np.ndarray]:
            ids, hashes = self.split(ngrams.take(indices, 1))
            deltas = np.diff(ids[:-1], prepend=0)
            deltas[deltas < 0] += self.listed
            return [hashes, ids[-1], *deltas, *(column[indices] for column in values)]

        return send(destinations, encode_columns)

    def receive(
        self, batches: Iterable[pa.RecordBatch], order: int
    ) -> Iterator[list[np.ndarray]]:
        """Deserialize each block into ``order`` rows of n-gram codes followed by their values."""
        for hashes, words, *rest in receive(batches):
            contexts = [deltas.cumsum() % self.listed for deltas in rest[: order - 1]]
            yield [*self.join([*contexts, words], hashes), *rest[order - 1 :]]

    def totals(self, batches: Iterable[pa.RecordBatch], order: int) -> list[np.ndarray]:
        """Sum serialized counts with ``add_up``. Memory scales with the distinct n-gram count."""
        ngrams = np.empty((order, 0), np.int64)
        counts = np.empty(0, np.int64)
        for block in coalesce_blocks(self.receive(batches, order), MERGE_ENTRIES):
            counts = np.append(counts, block.pop())
            ngrams = np.hstack([ngrams, block])
            block.clear()
            ngrams, counts = self.add_up(ngrams, counts)
        return [ngrams, counts]
