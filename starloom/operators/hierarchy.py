"""Roll up measures over parent-child hierarchies of any depth, including those with cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup
from starloom.session import materialize


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping step, advancing the state from distance ``r`` to ``2r``.

    At distance ``r``, a node's ``_target`` is its ``r``-th ancestor, its measures cover the nodes
    fewer than ``r`` levels below it, and ``_lowest`` is the minimum ID on the path to the target.
    """
    measure_sums = [F.sum(measure).alias(measure) for measure in measures]
    ancestors = state.selectExpr(
        "_node AS _target", "_target AS _beyond", "_lowest AS _lowest_beyond"
    )
    advanced = lookup(state, ancestors, "_target").selectExpr(
        "_node",
        "_beyond AS _target",
        "least(_lowest, _lowest_beyond) AS _lowest",
        "_lowest_beyond < _lowest AS _lowered",
        *measures,
    )
    propagated = state.where("_target IS NOT NULL").selectExpr(
        "_target AS _node", *measures
    )
    pointer_aggs = [
        F.max(column).alias(column) for column in ("_target", "_lowest", "_lowered")
    ]
    return (
        union_by_name([advanced, propagated])
        .groupBy("_node")
        .agg(*pointer_aggs, *measure_sums)
        .dropna(subset="_lowest")
    )


def _compute_cycle_totals(
    initial_state: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each node on a cycle, sum the measures of all nodes whose parent chain enters it."""
    unrooted_nodes = state.where("_target IS NOT NULL").select("_node", "_target")
    cycle_nodes = state.selectExpr("_node AS _target", "_lowest AS _cycle").join(
        unrooted_nodes.select("_target").distinct(), "_target", "left_semi"
    )
    totals = (
        lookup(
            unrooted_nodes.join(initial_state.select("_node", *measures), "_node"),
            cycle_nodes,
            "_target",
        )
        .groupBy("_cycle")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    return lookup(cycle_nodes, totals, "_cycle").selectExpr(
        "_target AS _node", *measures
    )


def roll_up(
    nodes: DataFrame, node: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and all of its descendants.

    A node with a null or unknown parent is a root. Every node counts once per total, so all nodes
    on a cycle get the same totals.

    Uses pointer jumping: each pass doubles the distance covered and keeps one row per node, so
    depth ``d`` takes about log2(d) passes and the transitive closure is never built. Once the set
    of pointer targets stops shrinking, the remaining targets are the nodes on cycles.
    """
    initial_state = materialize(
        nodes.selectExpr(
            f"{node} AS _node", f"{parent} AS _target", f"{node} AS _lowest", *measures
        )
    )
    state, previous_num_targets = initial_state, None
    while True:
        state = materialize(_pointer_jump(state, measures))
        num_targets, num_min_id_updates = state.agg(
            F.count_distinct("_target"), F.count_if("_lowered")
        ).first()
        if num_targets == 0 or (
            num_targets == previous_num_targets and num_min_id_updates == 0
        ):
            break
        previous_num_targets = num_targets

    totals = state.select("_node", *measures)
    if num_targets:
        cycle_totals = _compute_cycle_totals(initial_state, state, measures)
        cycle_nodes = state.selectExpr("_target AS _node").distinct()
        totals = totals.join(cycle_nodes, "_node", "left_anti").unionByName(
            cycle_totals
        )
    return totals.withColumnRenamed("_node", node)
