"""Shared classifier training utilities: bounded sampling, an optimiser and weight serialisation."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import files
from starloom.operators.joins import lookup


def sample_training_data(
    texts: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_chars: int,
    balanced: bool = False,
) -> pa.Table:
    """Sample ``text`` and ``label`` from up to ``max_documents`` documents in pseudo-random order.

    Long texts are cropped to ``max_chars`` characters at a pseudo-random offset. Sampling is based
    on hashes of ``doc_id``, so it is independent of partitioning. With ``balanced``, classes are
    sampled about equally, subject to the number of documents available in each.
    """
    labels = (
        labels.where(F.col("label").isNotNull())
        .join(texts, "doc_id", "left_semi")
        .distinct()
    )
    if balanced:
        labels = lookup(labels, labels.groupBy("label").count(), "label")
    else:
        labels = labels.withColumn("count", F.lit(labels.count()))
    # Estimate each document's rank in a random ordering; drop ranks far past the limit before sorting.
    rank = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) * F.col("count")
    sampled_labels = labels.where(rank < 2 * max_documents).orderBy(
        rank, "doc_id", "label"
    )
    sampled_labels = sampled_labels.limit(max_documents).select("doc_id", "label")
    sort_key = F.xxhash64("doc_id", F.lit(1))
    start = F.pmod(
        sort_key, F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    ).cast("int")
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        sort_key.alias("order"),
        "label",
        F.substring("text", start + 1, max_chars).alias("text"),
    )
    sample = (
        sample.distinct()
        .toArrow()
        .sort_by([("order", "ascending"), ("label", "ascending")])
    )
    return sample.drop_columns("order")


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with per-weight step sizes; updates weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(array) for array in weights]
        self._squares = [np.zeros_like(array) for array in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        state = zip(self._weights, self._means, self._squares, gradients, strict=True)
        for weights, first_moment, second_moment, gradient in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to a single compressed NumPy ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    with files.create(uri) as file:
        file.write(buffer.getvalue())


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``. Pickle is disabled to prevent code execution."""
    with files.open_file(uri) as file:
        return dict(np.load(io.BytesIO(file.read()), allow_pickle=False))
