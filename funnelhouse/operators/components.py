"""Connected components by iterative graph contraction.

Follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each iteration maps every node to the node with the lowest pseudo-random priority within
two hops and merges nodes with the same target. A star contracts in one iteration and a path
shrinks to about a third, so the number of iterations is logarithmic. Fully contracted components
are dropped from the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct, xxhash64

from funnelhouse.operators import skew
from funnelhouse.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected edge list `links` (`node`, `neighbour`).

    Returns one row for each node connected to another: `node`, `component` (the smallest node ID
    in its component) and that component's `size`.
    """
    bidirectional_edges = expr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )
    edges = cut_lineage(links.filter("node != neighbour").select(bidirectional_edges))

    target_mappings: list[DataFrame] = []
    while not target_mappings or not edges.isEmpty():
        hot_keys = skew.find_hot_keys(edges, "node")
        targets = cut_lineage(
            _choose_targets(edges, hot_keys, seed=len(target_mappings))
        )
        edges = cut_lineage(_contract_edges(edges, targets, hot_keys))
        target_mappings.append(targets)

    final_targets = cut_lineage(_resolve_final_targets(target_mappings))
    components = final_targets.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew.salted_join(final_targets, components, "target", spread_by="node").drop(
        "target"
    )


def _join_node_attributes(
    edges: DataFrame, attrs: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    return skew.salted_join(edges, attrs, "node", spread_by="neighbour", hot=hot_keys)


def _choose_targets(edges: DataFrame, hot_keys: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` with the lowest priority within two hops."""

    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("id")
        )

    one_hop_min = edges.groupBy("node").agg(
        F.min(least(priority("node"), priority("neighbour"))).alias("best")
    )
    joined = _join_node_attributes(edges, one_hop_min, hot_keys)
    return joined.groupBy(col("neighbour").alias("node")).agg(
        F.min("best")["id"].alias("target")
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Replace edge endpoints with their targets, dropping duplicates and self-loops.

    Each of the two steps relabels one endpoint and reverses the edge.
    """
    for _ in range(2):
        joined = _join_node_attributes(edges, targets, hot_keys)
        edges = joined.selectExpr("neighbour AS node", "target AS neighbour").distinct()
    return edges.filter("node != neighbour")


def _resolve_final_targets(moves: list[DataFrame]) -> DataFrame:
    """Return the final target of each original node.

    Composes the per-iteration mappings in `moves` in reverse, starting from the last and smallest.
    """
    *earlier_mappings, resolved = moves
    for targets in reversed(earlier_mappings):
        lookup = resolved.selectExpr("node AS target", "target AS destination")
        joined = skew.salted_join(
            targets, lookup, "target", spread_by="node", how="left"
        )
        resolved = joined.selectExpr("node", "coalesce(destination, target) AS target")
    return resolved
