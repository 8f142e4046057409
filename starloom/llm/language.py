"""Language identification with a small convolutional network over UTF-8 bytes.

The network consists of byte embeddings, convolution filters of several widths, max pooling over
each window, and a softmax output layer. Each text is lowercased and split into fixed-length
windows, whose predictions are averaged, weighted by letter count. Inference is a single pass over
the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from starloom.llm.frames import select_texts
from starloom.llm.text import IS_LETTER, TextBuffer, rebatch_by_size
from starloom.llm.training import Adam, load_arrays, save_arrays, sample_training_data

UNDETERMINED = "und"

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
WINDOWS_PER_BATCH = 96

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_BYTE = ord(" ")


def _has_letter(strings: pa.Array) -> pa.Array:
    return pc.match_substring_regex(strings, r"\pL")


def _extract_windows(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte windows at ``starts``, extended for the widest filter and padded from ``ends``."""
    indices = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    return np.where(
        indices < ends[:, None], texts.data.take(indices, mode="clip"), _PADDING_BYTE
    )


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the language classifier. Narrower filters are zero-padded to the maximum width."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        languages: tuple[str, ...],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> LanguageModel:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) * np.float32(0.2)

        filter_sizes = np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_SIZE
        filter_mask = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < filter_sizes
        )
        return cls(
            languages,
            embeddings=init_weights(256, EMBEDDING_SIZE),
            filters=init_weights(*filter_mask.shape) * filter_mask,
            filter_bias=np.zeros(len(filter_sizes), np.float32),
            output=init_weights(len(filter_sizes), len(languages)),
            output_bias=np.zeros(len(languages), np.float32),
        )

    @classmethod
    def load(cls, uri: str) -> LanguageModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(uri)
        return cls(tuple(arrays.pop("languages").tolist()), **arrays)

    def save(self, uri: str) -> None:
        """Save the model to a file for reuse on other corpora."""
        save_arrays(uri, vars(self) | {"languages": np.array(self.languages, str)})

    def weights(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by (position, window, filter)."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = patches.transpose(1, 0, 2).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        return self._classify(self._convolve(windows).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        # Max pooling propagates gradients only to the bytes at each filter's argmax position.
        patch_bytes = windows[
            rows[:, None, None],
            feature_maps.argmax(axis=0)[..., None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        patches = self.embeddings[patch_bytes].reshape(*grad_pooled.shape, -1)
        grad_patches = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return [
            np.column_stack(
                [
                    np.bincount(patch_bytes.ravel(), column, 256)
                    for column in grad_patches.T
                ]
            ),
            np.einsum("wft,wf->tf", patches, grad_pooled) * (self.filters != 0),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def vote(self, strings: pa.Array) -> np.ndarray:
        """Average the language probabilities over each text's windows, weighted by letter count."""
        texts = TextBuffer.of(pc.utf8_lower(strings))
        window_offsets = sizes_to_offsets(-(-np.diff(texts.offsets) // WINDOW_BYTES))
        text_indices = offsets_to_row_indices(window_offsets)
        starts = (
            texts.offsets[text_indices]
            + (np.arange(len(text_indices)) - window_offsets[text_indices])
            * WINDOW_BYTES
        )
        scores = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _extract_windows(
                texts, starts[batch], texts.offsets[text_indices[batch] + 1]
            )
            letter_counts = IS_LETTER[windows[:, :WINDOW_BYTES]].sum(
                axis=1, keepdims=True
            )
            np.add.at(
                scores, text_indices[batch], self.probabilities(windows) * letter_counts
            )
        return scores / np.maximum(scores.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    documents: DataFrame,
    max_documents: int = 6000,
    max_chars: int = 2000,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``documents`` (doc_id, text, lang).

    Training uses at most ``max_documents`` documents, roughly balanced across languages, and up to
    ``max_chars`` characters of each. Documents with no language label or no letters are ignored.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_training_data(
        select_texts(documents), labels, max_documents, max_chars, balanced=True
    )
    sample = sample.filter(_has_letter(sample["text"]))
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageModel.untrained(tuple(languages), filters_per_width, rng)
    if len(languages) < 2:
        return model
    texts = TextBuffer.of(pc.utf8_lower(sample["text"].combine_chunks()))
    sampling_probs = 1 / (np.bincount(class_ids)[class_ids] * len(languages))
    optimiser = Adam(model.weights())
    for step in range(steps):
        batch_indices = rng.choice(len(texts), WINDOWS_PER_BATCH, p=sampling_probs)
        text_starts = texts.offsets[batch_indices]
        text_ends = texts.offsets[batch_indices + 1]
        # Truncate about half of the windows to simulate short texts.
        sizes = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(batch_indices)),
            text_ends - text_starts,
        )
        starts = rng.integers(text_starts, text_ends - sizes, endpoint=True)
        gradients = model.gradients(
            _extract_windows(texts, starts, starts + sizes), class_ids[batch_indices]
        )
        optimiser.step(gradients, rate=0.02 * (1 - step / steps))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, the predicted language ``lang_pred`` and its probability ``score`` per row.

    Ties go to the first language in sort order. Texts that are null or contain no letters are
    labelled ``und`` with score 0, as are all texts if the model has no languages.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            scores = np.zeros((len(batch), len(labels)))
            if model.languages:
                texts = batch["text"]
                scores[:, 1:] = model.vote(pc.if_else(_has_letter(texts), texts, ""))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(scores.argmax(axis=1)),
                    "score": scores.max(axis=1),
                }
            )

    return select_texts(documents).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )
