"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Word ids are local to the shard. A word pair is packed into one integer: the id of the previous
word, followed by the id of its successor (a bigram) or its predecessor (a context). The root level
lists previous words. Each has its bigrams and contexts as children, and each context has its own
successors (trigrams) as children. Instead of a word id, a trigram stores the word's rank among the
successors of the previous word, which is a much smaller number.

Probabilities are smoothed by interpolated absolute discounting and stored as costs: negative
base-10 logarithms, quantised to ``COST_BITS`` bits. Sums of costs are exact and order-independent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from starloom.llm.elias_fano import EliasFano, PackedInts

ID_BITS = 31
ID_MASK = (1 << ID_BITS) - 1
COST_BITS = 10
COST_UNITS_PER_LOG10 = 64


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to integer costs, accurate to 2% for probabilities down to 1e-16."""
    costs = np.rint(-COST_UNITS_PER_LOG10 * np.log10(probabilities))
    return np.clip(costs, 0, (1 << COST_BITS) - 1).astype(np.int64)


class RareWords(NamedTuple):
    """Sorted hashes and unigram costs of a shard's words outside the broadcast vocabulary."""

    hashes: np.ndarray
    costs: np.ndarray

    @classmethod
    def read(cls, file: pa.NativeFile) -> RareWords:
        (size,) = np.frombuffer(file.read(8), "<i8").tolist()
        hashes = np.frombuffer(file.read_buffer(8 * size), "<i8")
        return cls(hashes, np.frombuffer(file.read_buffer(2 * size), "<i2"))

    def write(self, file: pa.NativeFile) -> None:
        file.write(np.append(len(self.hashes), self.hashes).astype("<i8"))
        file.write(self.costs.astype("<i2").tobytes())


class TrieLevel(NamedTuple):
    """One trie level, holding the children of all nodes in the parent level and their costs.

    ``pointers`` holds the start offset of each parent's children. Their sorted ids are offset by
    the last entry before them, which makes the whole level one increasing sequence.
    """

    pointers: EliasFano
    ids: EliasFano
    costs: PackedInts

    @classmethod
    def of(
        cls, pointers: np.ndarray, ids: np.ndarray, probabilities: np.ndarray
    ) -> TrieLevel:
        sizes = np.diff(pointers)
        spans = np.where(sizes > 0, np.append(ids, 0)[pointers[1:] - 1] + 1, 0)
        entries = np.append(0, sizes_to_offsets(spans)[:-1].repeat(sizes) + ids + 1)
        costs = PackedInts.of(quantise(probabilities), COST_BITS)
        return cls(EliasFano.of(pointers), EliasFano.of(entries), costs)

    def find(self, parents: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up (parent, id) pairs and return each match's input index, node and sibling rank."""
        offsets = run_offsets(parents)
        run_parents = parents[offsets[:-1]]
        run_indices = offsets_to_row_indices(offsets)
        starts = self.pointers[run_parents]
        ends = self.pointers[run_parents + 1]
        entries, is_equal = self.ids.successor(self.ids[starts][run_indices] + ids + 1)
        matched = np.flatnonzero(is_equal & (entries <= ends[run_indices]))
        return (
            matched,
            entries[matched] - 1,
            entries[matched] - 1 - starts[run_indices[matched]],
        )


def _smooth_counts(
    counts: np.ndarray,
    context_offsets: np.ndarray,
    lower_order_probs: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed probability of each n-gram and the backoff weight of each context."""
    totals = row_sums(counts, context_offsets)
    sizes = np.diff(context_offsets)
    backoff = discount * sizes / totals
    return (counts - discount) / totals.repeat(sizes) + backoff.repeat(
        sizes
    ) * lower_order_probs, backoff


class Trie(NamedTuple):
    """N-gram trie with backoff weights in ``words`` and ``contexts``, probabilities elsewhere."""

    words: TrieLevel
    bigrams: TrieLevel
    contexts: TrieLevel
    trigrams: TrieLevel

    @classmethod
    def of(
        cls,
        unigram_probs: np.ndarray,
        bigram_counts: tuple[np.ndarray, np.ndarray],
        trigram_counts: tuple[np.ndarray, np.ndarray],
        discount: float,
    ) -> Trie:
        """Build a trie from unigram probabilities and sorted n-grams with their counts.

        For each context, the input must include all its trigrams and all bigrams of its previous
        word.
        """
        (prev_word, word), counts = bigram_counts
        bigrams = prev_word << ID_BITS | word
        word_offsets = run_offsets(bigrams >> ID_BITS)
        words = bigrams[word_offsets[:-1]] >> ID_BITS
        bigram_probs, word_backoff = _smooth_counts(
            counts, word_offsets, unigram_probs[bigrams & ID_MASK], discount
        )

        (prev_word, prev2_word, word), counts = trigram_counts
        contexts = prev_word << ID_BITS | prev2_word
        context_offsets = run_offsets(contexts)
        contexts = contexts[context_offsets[:-1]]
        suffixes = np.searchsorted(bigrams, prev_word << ID_BITS | word)
        trigram_probs, context_backoff = _smooth_counts(
            counts, context_offsets, bigram_probs[suffixes], discount
        )
        word_context_offsets = np.append(
            np.searchsorted(contexts >> ID_BITS, words), len(contexts)
        )
        return cls(
            TrieLevel.of(np.array([0, len(words)]), words, word_backoff),
            TrieLevel.of(word_offsets, bigrams & ID_MASK, bigram_probs),
            TrieLevel.of(word_context_offsets, contexts & ID_MASK, context_backoff),
            TrieLevel.of(
                context_offsets,
                suffixes - word_offsets[offsets_to_row_indices(word_offsets)[suffixes]],
                trigram_probs,
            ),
        )

    @classmethod
    def read(cls, file: pa.NativeFile) -> Trie:
        """Read a trie as views of the file's buffers, without decoding them."""
        return cls._make(
            TrieLevel(EliasFano.read(file), EliasFano.read(file), PackedInts.read(file))
            for _ in cls._fields
        )

    def write(self, file: pa.NativeFile) -> None:
        for level in self:
            for component in level:
                component.write(file)

    def costs(self, trigrams: np.ndarray, unigram_costs: np.ndarray) -> np.ndarray:
        """Return the cost of each trigram's last word, with backoff. Fastest on sorted input."""
        prev_word, prev2_word, word = trigrams
        costs = unigram_costs[word]
        word_offsets = run_offsets(prev_word)
        prev_word = prev_word[word_offsets[:-1]]
        matched, nodes, _ = self.words.find(np.zeros_like(prev_word), prev_word)
        parents = np.full(len(prev_word), -1)
        parents[matched] = nodes
        parents = parents.repeat(np.diff(word_offsets))
        candidates = np.flatnonzero(parents >= 0)
        parents = parents[candidates]
        costs[candidates] += self.words.costs[parents]

        matched, nodes, matched_ranks = self.bigrams.find(parents, word[candidates])
        costs[candidates[matched]] = self.bigrams.costs[nodes]
        ranks = np.full(len(word), -1)
        ranks[candidates[matched]] = matched_ranks

        matched, parents, _ = self.contexts.find(parents, prev2_word[candidates])
        candidates = candidates[matched]
        costs[candidates] += self.contexts.costs[parents]

        candidates, parents = (
            candidates[ranks[candidates] >= 0],
            parents[ranks[candidates] >= 0],
        )
        matched, nodes, _ = self.trigrams.find(parents, ranks[candidates])
        costs[candidates[matched]] = self.trigrams.costs[nodes]
        return costs
