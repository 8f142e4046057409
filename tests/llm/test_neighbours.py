import math
from collections import defaultdict

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.neighbours import (
    HilbertIndex,
    choose_search_params,
    nearest_neighbours,
    recall_by_window,
)
from tests.llm.support import column, table


def create_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def collect_neighbours(df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def compute_recall(neighbours_by_query, vectors, k):
    """Return recall@k against brute-force search, and assert that scores and ordering are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(zip(ids, matrix @ vectors[query_id], strict=True))
        del scores[query_id]
        assert len(neighbours) == k
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (-neighbour[1], neighbour[0])
        )
        assert dict(neighbours) == pytest.approx(
            {vec_id: scores[vec_id] for vec_id, _ in neighbours}, 1e-12
        )
        hits += len(
            dict(neighbours).keys()
            & sorted(scores, key=lambda vec_id: -scores[vec_id])[:k]
        )
    return hits / (k * len(neighbours_by_query))


def generate_clustered_vectors(size):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 32))[np.arange(size) % 30] + rng.normal(
        0, 0.2, (size, 32)
    )
    return dict(enumerate((points * rng.uniform(0.8, 1.25, (size, 1))).tolist()))


def test_recall_on_sample_embeddings(spark, sample):
    vectors = column(sample.folder, "embeddings", "vec_id", "embedding")
    neighbours = collect_neighbours(queries.embedding_neighbours(spark, sample.folder))
    assert neighbours.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert compute_recall(neighbours, vectors, 20) >= 0.9


def test_recall_with_varying_norms_small_samples_and_multi_block_cells(spark):
    vectors = generate_clustered_vectors(3000)
    vectors_df = create_vectors_df(spark, vectors.items())
    options = dict(
        k=10, block_rows=30, index_sample=700, recall_sample=40, curve_count=6
    )
    neighbours = collect_neighbours(
        nearest_neighbours(vectors_df.where("vec_id % 13 = 0"), vectors_df, **options)
    )
    assert len(neighbours) == 231 and compute_recall(neighbours, vectors, 10) >= 0.9


def test_single_cell_search_has_high_recall_on_clustered_vectors(spark):
    vectors_df = create_vectors_df(
        spark, generate_clustered_vectors(3000).items()
    ).select("vec_id", "embedding")
    index = HilbertIndex.fit(vectors_df, 32, 16, seed=0).cut(vectors_df, 64)
    assert (
        recall_by_window(index, vectors_df.limit(50).toArrow(), vectors_df, 10)[-1, 0]
        > 0.95
    )


@pytest.mark.parametrize("visit_cost, expected", [(0.001, (4, 2)), (1.0, (6, 0))])
def test_higher_visit_cost_prefers_more_curves_over_wider_windows(visit_cost, expected):
    recalls = np.array([[0.1, 0.2, 1]] * 4 + [[0.5, 0.96, 1]] + [[0.95, 1, 1]] * 2)
    assert choose_search_params(recalls, 0.95, visit_cost) == expected
    assert choose_search_params(recalls[:2], 0.95, visit_cost) == (2, 2)


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [3.0]),
        (10, [3.0]),
        (11, [-1.0, 5.0]),
    ]
    vectors_df = create_vectors_df(
        spark, rows + [(vec_id, [1.0, 1.0]) for vec_id in range(100, 400)]
    )
    neighbours = collect_neighbours(nearest_neighbours(vectors_df, vectors_df, k=3))
    assert neighbours.keys() == {10, 11, *range(100, 400)}
    assert neighbours[10] == [(100, 3.0), (101, 3.0), (102, 3.0)]
    assert neighbours[100] == [(11, 4.0), (10, 3.0), (101, 2.0)]
    assert neighbours[399] == [(11, 4.0), (10, 3.0), (100, 2.0)]


def test_handles_fewer_than_k_candidates_and_no_candidates(spark):
    vectors_df = create_vectors_df(
        spark, [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 2.0])]
    )
    neighbours_df = nearest_neighbours(vectors_df.where("vec_id = 1"), vectors_df)
    assert collect_neighbours(neighbours_df) == {1: [(3, 0.0), (2, -1.0)]}
    empty_df = nearest_neighbours(vectors_df, create_vectors_df(spark, []))
    assert empty_df.dtypes == neighbours_df.dtypes and empty_df.count() == 0
