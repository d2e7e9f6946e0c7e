"""Traverse trees and chains stored as adjacency lists: one row per node with its parent or successor id."""

from pyspark.sql import DataFrame

from headrace.functions.sql import (
    aggregate,
    with_columns,
    ident,
    project,
    union_by_name,
)
from headrace.operators.joins import lookup_join
from headrace.storage.scratch import materialize, observe_metrics


def add_lineage(
    nodes_df: DataFrame,
    id_column: str,
    parent_column: str,
    node_expr: str | None = None,
) -> DataFrame:
    """Add ``lineage``, the path from the root to each node as an array of ``node_expr`` values (ids by default).

    Ids must be unique, and roots have a null parent. Nodes with an unknown parent or in a cycle are dropped
    along with their subtrees.

    Uses pointer jumping: each iteration prepends the partial lineage of the next ancestor, doubling the path
    length, so the iteration count is logarithmic in the tree depth. Once an iteration resolves no new
    nodes, the remaining ones cannot reach a root and the loop stops.
    """
    initial_df = with_columns(
        nodes_df,
        lineage=f"array({node_expr or ident(id_column)})",
        _above=ident(parent_column),
    )
    resolved_dfs: list[DataFrame] = []
    pending_df, resolved_count, pending_count = _checkpoint_iteration(
        initial_df, resolved_dfs
    )
    while resolved_count and pending_count:
        all_nodes_df = union_by_name([pending_df, *resolved_dfs])
        ancestors_df = project(
            all_nodes_df, _above=ident(id_column), _prefix="lineage", _further="_above"
        )
        joined_df = lookup_join(pending_df, ancestors_df, ["_above"], "inner")
        extended_df = project(
            joined_df,
            *nodes_df.columns,
            lineage="concat(_prefix, lineage)",
            _above="_further",
        )
        pending_df, resolved_count, pending_count = _checkpoint_iteration(
            extended_df, resolved_dfs
        )
    return union_by_name(resolved_dfs).drop("_above")


def compute_distance_from_start(
    nodes_df: DataFrame, id_column: str, next_column: str, start_column: str
) -> DataFrame:
    """Return the id and shortest distance (``steps``) of each node reachable from a start node via ``next_column``.

    Uses pointer jumping: each iteration propagates distances from the nodes reached so far and doubles the jump
    length, so the iteration count is logarithmic in the chain length. Chains may merge or contain cycles.
    """
    state_df = project(
        nodes_df,
        _id=ident(id_column),
        _jump=ident(next_column),
        steps=f"IF({ident(start_column)}, 0L, NULL)",
    )
    reached_count, jump_length = 0, 1
    while True:
        observed_df, metrics = observe_metrics(state_df, reached="count(steps)")
        state_df = materialize(observed_df)
        if metrics.get["reached"] == reached_count:
            return project(
                state_df.filter("steps IS NOT NULL"), "steps", **{id_column: "_id"}
            )
        active_df = state_df.filter("steps IS NOT NULL AND _jump IS NOT NULL")
        targets_df = project(active_df, _id="_jump", steps=f"steps + {jump_length}")
        next_jumps_df = lookup_join(
            state_df, project(state_df, _jump="_id", _further="_jump"), ["_jump"]
        )
        candidates_df = union_by_name(
            [project(next_jumps_df, "_id", "steps", _jump="_further"), targets_df]
        )
        state_df = aggregate(
            candidates_df, ["_id"], _jump="max(_jump)", steps="min(steps)"
        )
        reached_count = metrics.get["reached"]
        jump_length = 2 * jump_length


def _checkpoint_iteration(
    nodes_df: DataFrame, resolved_dfs: list[DataFrame]
) -> tuple[DataFrame, int, int]:
    """Materialize an iteration, append resolved nodes to ``resolved_dfs``, and return pending nodes and both counts."""
    observed_df, metrics = observe_metrics(
        nodes_df, rooted="count_if(_above IS NULL)", pending="count(_above)"
    )
    checkpoint_df = materialize(observed_df)
    resolved_dfs.append(checkpoint_df.filter("_above IS NULL"))
    return (
        checkpoint_df.filter("_above IS NOT NULL"),
        metrics.get["rooted"],
        metrics.get["pending"],
    )
