"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import materialize

EDGES_PER_TASK = 200_000


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with its component's smallest node, given edges ``(a, b)``."""
    roots = np.arange(size)
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes = np.unique(endpoints)
    roots = local_components(len(nodes), *np.searchsorted(nodes, endpoints))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _relabel(rows: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = rows.join(leaders_df.toDF(column, "replacement"), column, "left")
    return joined_df.withColumn(column, F.coalesce("replacement", column)).select(
        rows.columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges_df`` has two id columns. Each component is labelled deterministically with one of its
    node ids. Each iteration merges every node into the leader of its neighbourhood (local
    contraction; Lacki, Mirrokni and Wlodarczyk, 2018). The first iteration picks leaders by
    smallest id, which collapses star graphs immediately; later ones pick by hash, so that chains
    converge in a logarithmic number of iterations. The neighbours of a high-degree node are
    aggregated, never collected. Once at most ``EDGES_PER_TASK`` edges remain, a single task
    finishes the computation.
    """
    leader_dfs: list[DataFrame] = []
    edges_df = materialize(edges_df.toDF("a", "b").where("a != b").distinct())
    while edges_df.count() > EDGES_PER_TASK:
        rank = (
            (lambda node: F.xxhash64(node, F.lit(len(leader_dfs))))
            if leader_dfs
            else F.col
        )
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(rank("a") < rank("b"), F.col("a"))
            .otherwise(F.col("b"))
            .alias("leader"),
        )
        leader = F.min_by("leader", rank("leader")).alias("component")
        leader_dfs.append(materialize(endpoints_df.groupBy("node").agg(leader)))
        contracted_df = _relabel(
            _relabel(edges_df, "a", leader_dfs[-1]), "b", leader_dfs[-1]
        ).where("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    components_df = materialize(
        edges_df.coalesce(1).mapInArrow(
            _solve_components_locally, "node long, component long"
        )
    )
    for leaders_df in reversed(leader_dfs):
        components_df = materialize(_relabel(leaders_df, "component", components_df))
    return components_df
