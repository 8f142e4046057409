"""Batch tokenization with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from starloom.llm.text import TextSpans, TextBuffer

MAX_REMEMBERED_IDS = 6_000_000
BYTES_PER_CALL = 2048

_BYTES = np.arange(256)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space or line feed not followed by more whitespace."""
    is_space = (data[positions] == ord(" ")) | (data[positions] == ord("\n"))
    return is_space & ~_MAY_BEGIN_SPACE[data.take(positions + 1, mode="clip")]


class Encoder:
    """Caching encoder that matches ``tokenizers`` output for full texts without special tokens.

    A byte-level tokenizer always splits at the whitespace before a word, and at a comma or full
    stop after a letter. Texts can therefore be split at these boundaries and each segment looked
    up in a cache. Other tokenizers receive unsplit texts. Special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        self._may_cut = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and "".join(self._tokenizer.encode("zqxj", add_special_tokens=False).tokens)
            == "zqxj"
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level token has one character per byte.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._forget()

    def _forget(self) -> None:
        self._known = pd.Index(np.empty(0, np.uint64))
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode_uncut(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.empty(0, np.uint32)]
        for start, end in pairwise(texts.offsets):
            text = texts.data[start:end].tobytes().decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, np.uint32))
        return np.concatenate(encoded), np.cumsum(list(map(len, encoded)))

    @staticmethod
    def _pieces(texts: TextBuffer) -> TextSpans:
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(data <= ord(" "))
        is_boundary[spaces] = _is_word_start(data, spaces)
        punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
        # Trailing whitespace in one text must not count as the start of a word in the next.
        is_boundary[texts.offsets - 1] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextSpans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
        )

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new segments and cache their token IDs.

        A segment that starts a word can safely follow any other, so such segments are concatenated
        to reduce the number of tokenizer calls.
        """
        sizes = ends - starts
        byte_offsets = sizes_to_offsets(sizes)
        needs_split = ~_is_word_start(data, starts) | (sizes < 2)
        batch_offsets = run_offsets(
            needs_split.cumsum() + byte_offsets[:-1] // BYTES_PER_CALL
        )
        ids, _ = self._encode_uncut(
            TextBuffer(data[concat_ranges(starts, sizes)], byte_offsets[batch_offsets])
        )
        offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), byte_offsets[1:], side="right"
        )
        self._offsets = np.append(self._offsets, len(self._ids) + offsets)
        self._ids = np.append(self._ids, ids)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if not self._may_cut:
            return self._encode_uncut(texts)
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        segments = self._pieces(texts)
        hashes = texts.hashes(segments)
        slots = self._known.get_indexer(hashes)
        misses = np.flatnonzero(slots < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        slots[misses] = len(self._known) + inverse
        self._learn(
            texts.data,
            segments.starts[misses[first_indices]],
            segments.ends[misses[first_indices]],
        )
        self._known = pd.Index(np.append(self._known, new_hashes))
        sizes = self._offsets[slots + 1] - self._offsets[slots]
        return (
            self._ids[concat_ranges(self._offsets[slots], sizes)],
            sizes_to_offsets(sizes)[segments.offsets],
        )
