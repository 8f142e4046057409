"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is classified as good or bad using its words, its shape features and those of
the adjacent lines. Learned transition weights model dependencies between neighbouring labels.
A document's score is the length-weighted mean of its lines' probabilities of being good.

Labels are only available per document. During training, each line inherits its document's label,
and documents are concatenated in pairs so that the CRF also sees label changes within a sequence.
Scoring takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import mix64, offsets_to_row_indices, row_sums, run_offsets
from starloom.llm.frames import sanitize_text, select_texts
from starloom.llm.text import IS_LETTER, TextBuffer, rebatch_by_size
from starloom.llm.training import Adam, load_arrays, save_arrays, sample_training_data

# Byte classes whose frequencies are used as line features; all other bytes form one extra class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
SHAPE_FEATURES = len(BYTE_CLASSES) + 1 + 8
QUANTISATION_LEVELS = 12
WORD_BUCKETS = 1 << 14
# L2 penalties for the weights of the previous, current and next line. All three usually share a
# label during training, but a good neighbour must not cause a bad line to be classified as good.
SHAPE_PENALTIES = (10, 1, 10)
WORD_PENALTY = 0.01

_BYTE_CLASS = np.array(
    [
        next(
            (
                index
                for index, byte_class in enumerate(BYTE_CLASSES)
                if byte in byte_class
            ),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LineFeatures:
    """Line-level features for a batch of texts; ``offsets`` marks the sequence boundaries."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    levels: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> LineFeatures:
        words = texts.words()
        hashes = texts.hashes(words)
        word_to_text = offsets_to_row_indices(words.offsets)
        newlines = np.flatnonzero(texts.data == ord("\n"))
        newlines_before = np.searchsorted(newlines, words.starts)
        word_offsets = run_offsets(newlines_before + word_to_text)
        first_words = word_offsets[:-1]
        word_counts = np.diff(word_offsets)
        starts = words.starts[first_words]
        ends = words.ends[word_offsets[1:] - 1]
        line_to_text = word_to_text[first_words]
        lengths = ends - starts

        def byte_fraction(mask: np.ndarray) -> np.ndarray:
            line_boundaries = np.column_stack([starts, ends]).ravel()
            counts = np.add.reduceat(
                np.append(mask, False), line_boundaries, dtype=np.int32
            )
            return counts[::2] / lengths

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return row_sums(mask, word_offsets) / word_counts

        def is_duplicate(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
            return pd.Index(values ^ mix64(group_ids)).duplicated(keep=False)

        previous_hashes = np.roll(hashes, 1)
        previous_hashes[first_words] = 0
        bigram_hashes = mix64(previous_hashes) + hashes
        class_ids = _BYTE_CLASS[texts.data]
        is_lexical = (
            IS_LETTER[texts.data[words.starts]] | IS_LETTER[texts.data[words.ends - 1]]
        )
        features = [
            *(
                np.sqrt(byte_fraction(class_ids == class_id))
                for class_id in range(len(BYTE_CLASSES) + 1)
            ),
            np.log2(lengths) / 12,
            lengths / word_counts / 16,
            word_fraction(~is_lexical),
            np.sqrt(word_fraction(is_lexical & (words.ends - words.starts <= 3))),
            word_fraction(previous_hashes == hashes),
            word_fraction(is_duplicate(hashes, offsets_to_row_indices(word_offsets))),
            word_fraction(is_duplicate(bigram_hashes, word_to_text)),
            is_duplicate(
                row_sums(mix64(bigram_hashes), word_offsets, np.uint64), line_to_text
            ),
        ]
        return cls(
            offsets=np.searchsorted(first_words, words.offsets),
            numbers=newlines_before[first_words]
            - np.searchsorted(newlines, texts.offsets)[line_to_text],
            lengths=lengths,
            levels=np.minimum(
                np.column_stack(features) * QUANTISATION_LEVELS, QUANTISATION_LEVELS - 1
            ).astype(np.uint8),
            words=(hashes % WORD_BUCKETS).astype(np.intp),
            word_offsets=word_offsets,
        )

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of lines before and after each line in its sequence."""
        index = np.arange(len(self.lengths))
        sequence = offsets_to_row_indices(self.offsets)
        return index - self.offsets[sequence], self.offsets[sequence + 1] - index - 1

    def contexts(self) -> np.ndarray:
        """Return quantised levels of the previous, current and next line, one row per feature.

        At a sequence boundary, the current line replaces the missing neighbour.
        """
        index, (num_before, num_after) = np.arange(len(self.lengths)), self.neighbours()
        rows = (index - (num_before > 0), index, index + (num_after > 0))
        return np.vstack([self.levels[row].T for row in rows])


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, num_before: np.ndarray
) -> np.ndarray:
    """Compute each line's label distribution given its sequence up to and including that line.

    Messages are prefix products of 2 x 2 matrices. A parallel prefix scan doubles the stride at
    each step, so the number of steps is logarithmic in the sequence length.
    """
    products = (
        np.where(num_before[:, None, None] > 0, transitions, 1.0)
        * potentials[:, None, :]
    )
    stride = 1
    while len(pending := np.flatnonzero(num_before >= stride)):
        combined = products[pending - stride] @ products[pending]
        products[pending] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products[:, 0] / products[:, 0].sum(axis=1, keepdims=True)


def forward_backward(
    logits: np.ndarray,
    transition_weights: np.ndarray,
    num_before: np.ndarray,
    num_after: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good and the expected transition counts.

    ``logits`` holds each line's log-odds of good versus bad, based on its features alone.
    """
    potentials = np.exp(np.clip(logits, -40, 40)[:, None] * [-0.5, 0.5])
    transitions = np.exp(transition_weights)
    forward = _forward_messages(potentials, transitions, num_before)
    backward = _forward_messages(potentials[::-1], transitions.T, num_after[::-1])[::-1]
    beliefs = forward * backward / potentials
    edge_targets = np.flatnonzero(num_before > 0)
    edge_marginals = (
        forward[edge_targets - 1, :, None]
        * transitions
        * backward[edge_targets, None, :]
    )
    edge_marginals /= edge_marginals.sum(axis=(1, 2), keepdims=True)
    return beliefs[:, 1] / beliefs.sum(axis=1), edge_marginals.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """CRF weights (about 140 kB).

    A feature's weight is the cumulative sum of its ``steps`` up to its quantisation level, so an
    update to one level also applies to all higher levels.
    """

    steps: np.ndarray = field(
        default_factory=lambda: np.zeros((3 * SHAPE_FEATURES, QUANTISATION_LEVELS))
    )
    words: np.ndarray = field(default_factory=lambda: np.zeros(WORD_BUCKETS))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    @classmethod
    def load(cls, uri: str) -> QualityModel:
        """Load a model written by ``save``."""
        return cls(**load_arrays(uri))

    def save(self, uri: str) -> None:
        """Save the model to a file so it can be reused to score unlabelled corpora."""
        save_arrays(uri, vars(self))

    def infer(self, lines: LineFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-line logits and return the result of ``forward_backward``."""
        logits = row_sums(self.words[lines.words], lines.word_offsets, np.float64)
        logits /= np.diff(lines.word_offsets)
        for weights, levels in zip(
            self.steps.cumsum(axis=1), lines.contexts(), strict=True
        ):
            logits += weights[levels]
        return forward_backward(logits, self.transitions, *lines.neighbours())

    def scores(self, strings: pa.Array) -> np.ndarray:
        """Return the quality score of each text; blank texts score 0."""
        lines = LineFeatures.of(TextBuffer.of(strings))
        good_length = row_sums(
            self.infer(lines)[0] * lines.lengths, lines.offsets, np.float64
        )
        return np.minimum(
            good_length / np.maximum(row_sums(lines.lengths, lines.offsets), 1), 1
        )


def _train(lines: LineFeatures, is_good: np.ndarray, iterations: int) -> QualityModel:
    """Maximise the L2-regularised conditional likelihood of the line labels ``is_good``."""
    model = QualityModel()
    optimiser = Adam([model.steps, model.words, model.transitions])
    contexts = lines.contexts()
    word_counts = np.diff(lines.word_offsets)
    edge_targets = np.flatnonzero(lines.neighbours()[0] > 0)
    observed = np.bincount(
        2 * is_good[edge_targets - 1] + is_good[edge_targets], minlength=4
    ).reshape(2, 2)
    step_penalties = np.repeat(SHAPE_PENALTIES, SHAPE_FEATURES)[:, None]
    for iteration in range(iterations):
        probabilities, expected = model.infer(lines)
        errors = probabilities - is_good
        level_grads = np.array(
            [np.bincount(levels, errors, QUANTISATION_LEVELS) for levels in contexts]
        )
        word_grads = np.bincount(
            lines.words, (errors / word_counts).repeat(word_counts), WORD_BUCKETS
        )
        gradients = [
            level_grads[:, ::-1].cumsum(axis=1)[:, ::-1] + step_penalties * model.steps,
            word_grads + WORD_PENALTY * model.words,
            expected - observed + model.transitions,
        ]
        # Errors shrink quickly, so normalise to keep early gradients from dominating later ones.
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients)) + 1e-12
        learning_rate = 0.1 * (1 - iteration / iterations)
        optimiser.step([gradient / grad_norm for gradient in gradients], learning_rate)
    return model


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_chars: int = 3000,
    iterations: int = 120,
) -> QualityModel:
    """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Training uses at most ``max_documents`` labelled documents and ``max_chars`` characters of
    each. Other values of ``quality``, including null, are ignored. If there are no labels, the
    returned model gives every line a score of 1.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    labels = labels.where(F.col("label").isin(0, 1))
    sample = sample_training_data(
        select_texts(documents), labels, max_documents, max_chars
    )
    lines = LineFeatures.of(TextBuffer.of(sample["text"].combine_chunks()))
    if not len(lines.lengths):
        return QualityModel(steps=np.ones_like(QualityModel().steps))
    is_good = sample["label"].to_numpy().repeat(np.diff(lines.offsets))
    paired_offsets = np.append(lines.offsets[:-1:2], lines.offsets[-1])
    return _train(replace(lines, offsets=paired_offsets), is_good, iterations)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score text quality from 0 (bad) to 1 (good); null or blank texts score 0."""

    @F.arrow_udf("double")
    def score(strings: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": strings})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return score(sanitize_text(text))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, preserving all columns."""
    return documents.where(quality_score("text", model) >= threshold)


def label_lines(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, line (zero-based), n_bytes and probability ``good`` per non-blank line."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            lines = LineFeatures.of(TextBuffer.of(batch["text"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        offsets_to_row_indices(lines.offsets)
                    ),
                    "line": lines.numbers,
                    "n_bytes": lines.lengths,
                    "good": model.infer(lines)[0],
                }
            )

    schema = "doc_id long, line long, n_bytes long, good double"
    return select_texts(documents).mapInArrow(label_batches, schema)
