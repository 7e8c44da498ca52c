"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.functions.expressions import aliased_columns
from tallywick.operators.skew import busy_keys, lookup_join
from tallywick.sources.scratch import materialize, temporary_folder


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return the distinct ``(node, neighbour)`` edges in both directions, excluding self-loops."""
    symmetric_df = edges_df.filter("node != neighbour").selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return symmetric_df.distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in the output of ``symmetrize_edges`` with ``component`` and ``component_size``.

    ``component`` is the smallest reachable node. In each iteration, every node is merged into the
    member of its neighbourhood with the smallest hash, using a different hash each time. This
    shrinks any graph, including long chains, by a constant factor in expectation (Boegeholz, Brand
    and Todor, "In-database connected component analysis", ICDE 2020). Each iteration is materialized
    to shared storage to truncate the lineage, and high-degree nodes are salted.
    """
    steps: list[tuple[DataFrame, str]] = []
    with temporary_folder(edges_df.sparkSession) as temp_dir:
        while not steps or not edges_df.isEmpty():
            targets_df, is_hot_key = materialize(
                _find_merge_targets(edges_df, step=len(steps)), temp_dir
            ), busy_keys(edges_df, ["node"])
            edges_df = materialize(
                symmetrize_edges(
                    _relabel_edges(
                        _relabel_edges(edges_df, targets_df, is_hot_key),
                        targets_df,
                        is_hot_key,
                    )
                ),
                temp_dir,
            )
            steps.append((targets_df, is_hot_key))

        roots_df, _ = steps.pop()
        for targets_df, is_hot_key in reversed(steps):
            members_df = targets_df.selectExpr("target AS node", "node AS neighbour")
            roots_df = _relabel_edges(
                members_df, roots_df, is_hot_key
            ).withColumnRenamed("neighbour", "target")
        roots_df = materialize(roots_df)
    components_df = roots_df.groupBy("target").agg(
        *aliased_columns(component="min(node)", component_size="count(*)")
    )
    return lookup_join(roots_df, components_df, ["target"], spread_by="node").drop(
        "target"
    )


def _find_merge_targets(edges_df: DataFrame, step: int) -> DataFrame:
    def sort_key(node_col: str) -> str:
        return f"named_struct('hash', xxhash64({step}, {node_col}), 'node', {node_col})"

    min_hash_node = f"min(least({sort_key('node')}, {sort_key('neighbour')})).node"
    return edges_df.groupBy("node").agg(*aliased_columns(target=min_hash_node))


def _relabel_edges(
    edges_df: DataFrame, targets_df: DataFrame, is_hot_key: str
) -> DataFrame:
    """Replace each edge's ``node`` with its merge target, if any, and reverse the edge."""
    joined_df = lookup_join(
        edges_df, targets_df, ["node"], spread_by="neighbour", busy=is_hot_key
    )
    return joined_df.selectExpr(
        "neighbour AS node", "coalesce(target, node) AS neighbour"
    )
