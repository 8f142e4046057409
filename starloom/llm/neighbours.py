"""Approximate maximum inner product search on shifted Hilbert curves (Liao, Lopez and Leutenegger).

Vectors are normalized, projected to a few dimensions, shifted and ordered along a Hilbert curve.
This is repeated with different projections and shifts, so neighbours separated on one curve stay
close on another. Each curve is split into equal-sized cells, which Spark range-partitions. A query
searches a window of cells around its own on every curve, and the results are merged and ranked by
exact inner product.

The window size and number of curves are tuned automatically. A brute-force search on a sample of
the queries provides the ground truth, and the configuration that reaches the target recall with the
fewest shuffled rows is used. On clustered vectors it searches a small part of a few curves; on
unstructured vectors the cost approaches that of a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import mix64
from starloom.llm.frames import iter_groups, materialize
from starloom.llm.hilbert import curve_positions
from starloom.operators.joins import lookup

PROJECTION_DIMENSIONS = 8
BITS_PER_DIMENSION = 6
MIN_CELLS = 64
MIN_CURVES = 4
PROJECTION_SAMPLE_SIZE = 2048
ROWS_PER_PRODUCT = 512

Batches = Iterator[pa.RecordBatch]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of a materialized DataFrame, independently of its partitioning."""
    uniform_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / (1 << 40)
    return (
        vectors.where(uniform_hash * vectors.count() < 2 * size)
        .orderBy(uniform_hash, "vec_id")
        .limit(size)
    )


def _to_matrix(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Convert the embeddings to a float64 matrix, zero-padded to ``width`` columns."""
    sizes = pc.list_value_length(batch["embedding"]).to_numpy()
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(
        batch["embedding"]
    ).to_numpy()
    return matrix


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class HilbertIndex:
    """The projection, shift and cell boundaries of each Hilbert curve."""

    projections: np.ndarray
    shifts: np.ndarray
    boundaries: np.ndarray | None = None

    @classmethod
    def fit(cls, vectors: DataFrame, width: int, count: int, seed: int) -> HilbertIndex:
        """Generate random projections, standardize them on a sample and add random shifts."""
        sample = _l2_normalize(
            _to_matrix(
                _sample_vectors(vectors, PROJECTION_SAMPLE_SIZE).toArrow(), width
            )
        )
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((count, width, PROJECTION_DIMENSIONS))
        projections /= (sample @ projections).std(axis=1, keepdims=True) + 1e-9
        means = (sample @ projections).mean(axis=1)
        return cls(projections, rng.uniform(-0.25, 0.25, means.shape) - means)

    @property
    def width(self) -> int:
        return self.projections.shape[1]

    def positions(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return each row's position on every curve, with shape (curves, rows)."""
        unit_vectors = _l2_normalize(_to_matrix(batch, self.width))
        tie_breakers = mix64(batch["vec_id"].to_numpy())
        return np.array(
            [
                curve_positions(
                    unit_vectors @ projection + shift, BITS_PER_DIMENSION, tie_breakers
                )
                for projection, shift in zip(self.projections, self.shifts, strict=True)
            ]
        )

    def cut(self, sample: DataFrame, num_cells: int) -> HilbertIndex:
        """Return a copy with each curve split into ``num_cells`` cells at the sample quantiles."""
        names = [f"curve_{i}" for i in range(len(self.shifts))]

        def compute_positions(batches: Batches) -> Batches:
            return (
                pa.record_batch(list(self.positions(batch)), names=names)
                for batch in batches
            )

        positions = sample.mapInArrow(
            compute_positions, ", ".join(f"{name} long" for name in names)
        ).toArrow()
        ranks = np.arange(1, num_cells) * len(positions) // num_cells
        boundaries = np.array([np.sort(column)[ranks] for column in positions.columns])
        return replace(self, boundaries=boundaries)

    def first(self, count: int) -> HilbertIndex:
        """Return an index of the first ``count`` curves. Requires the boundaries set by ``cut``."""
        return HilbertIndex(
            self.projections[:count], self.shifts[:count], self.boundaries[:count]
        )

    def cells(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return each row's cell on every curve, with shape (rows, curves)."""
        by_curve = zip(self.boundaries, self.positions(batch), strict=True)
        return np.column_stack(
            [np.searchsorted(*pair, side="right") for pair in by_curve]
        )

    def index(self, vectors: DataFrame) -> DataFrame:
        """Explode each vector into one row per ``curve``, with its assigned ``cell``."""

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column("cells", pa.array(list(self.cells(batch))))

        schema = vectors.withColumn("cells", F.lit(None).cast("array<long>")).schema
        with_cells = vectors.mapInArrow(assign_cells, schema)
        return with_cells.select(
            *vectors.columns, F.posexplode("cells").alias("curve", "cell")
        )


def _top_k_in_block(
    queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores for each query's top ``k`` candidates.

    Matrix product rounding varies between blocks, so it is only used to build a shortlist. The
    shortlist is rescored one dimension at a time, so a pair gets the same score in every block.
    """
    approx_scores = queries @ candidates.T
    kth = max(0, len(candidates) - k)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(candidates).max()
    rows, columns = np.nonzero(
        approx_scores >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
    )
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(
        queries.T.copy(), candidates.T.copy(), strict=True
    ):
        scores += query_values[rows] * candidate_values[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order], scores[order]


def _merge_top_k(matches: DataFrame, query_col: str, k: int) -> DataFrame:
    """Keep the top ``k`` distinct candidates per query. Each task prunes before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).distinct()


def recall_by_window(
    index: HilbertIndex, probes: pa.Table, candidates: DataFrame, k: int
) -> np.ndarray:
    """Compute recall@k on the probe queries for every curve count and window size.

    Entry ``[i, j]`` is the recall using the first ``i + 1`` curves and ``j`` cells on each side.
    """
    probe_matrix = _to_matrix(probes, index.width)
    probe_cells = index.cells(probes)

    def scan_candidates(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            rows, columns, scores = _top_k_in_block(
                probe_matrix, _to_matrix(batch, index.width), ids, k
            )
            gaps = list(np.abs(probe_cells[rows] - index.cells(batch.take(columns))))
            top_k = {
                "probe": rows,
                "vec_id": ids[columns],
                "score": scores,
                "gaps": gaps,
            }
            yield pa.record_batch(top_k)

    matches = candidates.mapInArrow(
        scan_candidates, "probe long, vec_id long, score double, gaps array<long>"
    )
    gaps = np.array(_merge_top_k(matches, "probe", k).toArrow()["gaps"].to_pylist())
    min_gaps = np.minimum.accumulate(gaps.T)
    num_windows = gaps.max() + 1
    counts = np.array([np.bincount(row, minlength=num_windows) for row in min_gaps])
    return counts.cumsum(axis=1) / len(gaps)


def choose_search_params(
    recalls: np.ndarray, recall: float, visit_cost: float
) -> tuple[int, int]:
    """Choose the curve count and window size that reach ``recall`` with the fewest shuffled rows.

    ``recalls`` is the output of ``recall_by_window``. Each curve shuffles every candidate once,
    plus ``visit_cost`` query rows per candidate for each cell in the window.
    """
    curve_counts = np.arange(min(MIN_CURVES, len(recalls)), len(recalls) + 1)
    windows = np.argmax(recalls[curve_counts - 1] >= recall, axis=1)
    best = np.argmin(curve_counts * (1 + visit_cost * (2 * windows + 1)))
    return int(curve_counts[best]), int(windows[best])


def _search_blocks(batches: Batches, width: int, k: int) -> Batches:
    """Buffer each block's candidates, which must be sorted first, and score queries in chunks."""
    for _, block_batches in iter_groups(batches, "block"):
        ids = None
        for is_query, group in iter_groups(block_batches, "is_query"):
            if not is_query:
                candidates = pa.concat_batches(list(group))
                ids = candidates["vec_id"].to_numpy()
                matrix = _to_matrix(candidates, width)
            elif ids is not None:
                for batch in group:
                    for start in range(0, len(batch), ROWS_PER_PRODUCT):
                        queries = batch.slice(start, ROWS_PER_PRODUCT)
                        rows, columns, scores = _top_k_in_block(
                            _to_matrix(queries, width), matrix, ids, k
                        )
                        keys = queries["vec_id"].take(rows)
                        top_k = {"key": keys, "vec_id": ids[columns], "score": scores}
                        yield pa.record_batch(top_k)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    curve_count: int = 16,
    block_rows: int = 2048,
    index_sample: int = 200_000,
    recall_sample: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` candidates by inner product.

    Both inputs have vec_id and embedding columns. The result has query_id, a 1-based ``rank``,
    vec_id and the exact ``score``. A query never matches its own id, ties are broken by the smaller
    vec_id, and all candidates are returned if there are at most ``k``. Vectors that are null, empty
    or all zero, or contain a null or non-finite value, are ignored. Shorter vectors are zero-padded
    and duplicate rows are counted once.

    Cell boundaries are fitted on at most ``index_sample`` candidates. The window size and number of
    curves (up to ``curve_count``) are tuned on at most ``recall_sample`` queries. All candidates
    are indexed, and each task holds about ``block_rows`` of them in memory.
    """
    # Search identical queries once, fetching one extra result so self-matches can be dropped. Among
    # identical candidates, only the k + 1 with the smallest ids can appear in a result.
    search_k = k + 1
    keyed_queries = _filter_valid_vectors(queries).withColumn(
        "key", F.xxhash64("embedding")
    )
    queries = materialize(
        keyed_queries.select(F.col("key").alias("vec_id"), "embedding").distinct()
    )
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        _filter_valid_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= search_k)
    )
    candidates = materialize(candidates.drop("copy").distinct())
    num_candidates = candidates.count()
    probes = _sample_vectors(queries, recall_sample).toArrow()
    if not num_candidates or not len(probes):
        schema = "query_id long, rank int, vec_id long, score double"
        return candidates.sparkSession.createDataFrame([], schema)

    width = candidates.union(queries).agg(F.max(F.size("embedding"))).first()[0]
    num_cells = max(
        1,
        min(
            max(MIN_CELLS, -(-num_candidates // block_rows)),
            min(num_candidates, index_sample) // search_k,
        ),
    )
    hilbert_index = HilbertIndex.fit(candidates, width, curve_count, seed)
    hilbert_index = hilbert_index.cut(
        _sample_vectors(candidates, index_sample), num_cells
    )
    # Salt oversized cells into multiple blocks and replicate their queries to every block.
    blocks_per_cell = -(-num_candidates // (num_cells * block_rows))
    recalls = recall_by_window(hilbert_index, probes, candidates, search_k)
    num_curves, window = choose_search_params(
        recalls, recall, queries.count() * blocks_per_cell / num_candidates
    )
    hilbert_index = hilbert_index.first(num_curves)

    first_block = (
        F.col("curve").cast("long") * num_cells + F.col("cell")
    ) * blocks_per_cell
    query_blocks = F.sequence(
        first_block - F.least("cell", F.lit(window)) * blocks_per_cell,
        first_block
        + F.least(num_cells - F.col("cell"), F.lit(window + 1)) * blocks_per_cell
        - 1,
    )
    candidate_block = first_block + F.pmod(F.xxhash64("vec_id"), F.lit(blocks_per_cell))
    matches = (
        hilbert_index.index(candidates)
        .select(
            "vec_id",
            "embedding",
            candidate_block.alias("block"),
            F.lit(False).alias("is_query"),
        )
        .union(
            hilbert_index.index(queries).select(
                "vec_id", "embedding", F.explode(query_blocks), F.lit(True)
            )
        )
        .repartitionByRange("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(
            partial(_search_blocks, width=width, k=search_k),
            "key long, vec_id long, score double",
        )
    )
    keyed_queries = keyed_queries.select("key", F.col("vec_id").alias("query_id"))
    top_k = F.collect_list(F.struct("vec_id", "score")).alias("best")
    results = lookup(
        keyed_queries,
        _merge_top_k(matches, "key", search_k).groupBy("key").agg(top_k),
        "key",
    )
    results = results.select("query_id", F.inline("best")).where("vec_id != query_id")
    return _merge_top_k(results, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )
