"""Louvain-style community detection by multi-level greedy modularity optimization.

See Blondel et al., "Fast unfolding of communities in large networks", 2008. Nodes are updated
synchronously, so two rules prevent neighbours from swapping communities: the first step of a level
splits the nodes by hash and only lets one half join the other, and later steps only move nodes to
larger communities. Weights are integers and ties are broken by id, so the result doesn't depend on
partitioning.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from martflow.operators.joins import KeySkewStats, skew_join, skew_join_materialized
from martflow.sources.scratch import materialize

SWEEPS_PER_LEVEL = 2
MIN_MODULARITY_GAIN = 0.03


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and its ``community``.

    Communities are labelled with their smallest node id. ``edges`` has one row per undirected edge
    and three columns: two nodes and an integer weight. Iteration stops when a level merges nothing
    or further merging can't raise the modularity by at least ``MIN_MODULARITY_GAIN``.
    """
    graph = materialize(_with_degrees(edges))
    total_weight = float(graph.agg(F.sum("weight")).first()[0] or 1)
    levels = []
    for level in count():
        skew_stats = KeySkewStats(graph, "node")
        nodes = _with_volumes(_merge_with_best_neighbour(graph, total_weight, level))
        for _ in range(SWEEPS_PER_LEVEL):
            nodes = _with_volumes(_move_nodes(graph, skew_stats, nodes, total_weight))
        levels.append(nodes)
        if nodes.filter("volume > degree").isEmpty():
            break
        graph = materialize(_contract_graph(graph, skew_stats, nodes))
        if _max_remaining_gain(graph, total_weight) < MIN_MODULARITY_GAIN:
            break
    return _flatten_levels(levels)


def _join_on_endpoint(
    df: DataFrame, nodes: DataFrame, endpoint: str, skew_stats: KeySkewStats
) -> DataFrame:
    """Join ``nodes`` on one endpoint. Edges are symmetric, so both have the same hot keys."""
    spread_by = [
        name for name in ("node", "neighbour", "community") if name in df.columns
    ]
    return skew_join(
        df, nodes, [endpoint], "inner", spread_by=spread_by, census=skew_stats
    )


def _join_on_community(nodes: DataFrame, communities: DataFrame) -> DataFrame:
    return skew_join_materialized(
        nodes, communities, ["community"], "inner", spread_by=["node"]
    )


def _edge_modularity_gain(total_weight: float) -> Column:
    return col("weight") - col("degree") / total_weight * col("neighbour_degree")


def _max_remaining_gain(graph: DataFrame, total_weight: float) -> float:
    """Return an upper bound on the modularity gain from merging this graph's nodes."""
    gains = graph.filter("node != neighbour").agg(
        F.sum(greatest(_edge_modularity_gain(total_weight), lit(0)))
    )
    return (gains.first()[0] or 0) / total_weight


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with the weighted degrees of both endpoints."""
    forward_edges = materialize(edges.toDF("node", "neighbour", "weight"))
    graph = forward_edges.union(forward_edges.select("neighbour", "node", "weight"))
    skew_stats = KeySkewStats(graph, "node")
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree"))
    graph = _join_on_endpoint(graph, degrees, "node", skew_stats)
    return _join_on_endpoint(
        graph, degrees.toDF("neighbour", "neighbour_degree"), "neighbour", skew_stats
    )


def _with_volumes(assignments: DataFrame) -> DataFrame:
    """Add the ``volume`` (total degree) of each node's community and materialize the result."""
    nodes = materialize(assignments)
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    return materialize(_join_on_community(nodes, volumes))


def _merge_with_best_neighbour(
    graph: DataFrame, total_weight: float, level: int
) -> DataFrame:
    """Split the nodes by hash and assign one half to their highest-gain neighbours in the other."""
    can_move, neighbour_can_move = (
        xxhash64(endpoint, lit(level)) < 0 for endpoint in ("node", "neighbour")
    )
    gain = _edge_modularity_gain(total_weight)
    merge_score = when(
        can_move & ~neighbour_can_move & (gain > 0), struct(gain, "neighbour")
    )
    community = coalesce(max_by("neighbour", merge_score), "node")
    return graph.groupBy("node").agg(
        F.max("degree").alias("degree"), community.alias("community")
    )


def _move_nodes(
    graph: DataFrame, skew_stats: KeySkewStats, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Assign each node to the highest-gain community among its own and larger adjacent ones."""
    neighbour_communities = nodes.selectExpr("node AS neighbour", "community", "volume")
    community_weights = (
        _join_on_endpoint(
            graph.filter("node != neighbour"),
            neighbour_communities,
            "neighbour",
            skew_stats,
        )
        .select("node", "community", "volume", "weight")
        .union(nodes.select("node", "community", "volume", lit(0)))
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("pull"))
    )
    candidate = struct("volume", "community")
    volume_without_node = col("volume") - when(
        candidate == col("home"), col("degree")
    ).otherwise(0)
    gain = col("pull") - col("degree") / total_weight * volume_without_node
    best_community = max_by("community", struct(gain, "community"))
    return (
        _join_on_endpoint(
            community_weights,
            nodes.select("node", "degree", candidate.alias("home")),
            "node",
            skew_stats,
        )
        .filter(candidate >= col("home"))
        .groupBy("node")
        .agg(F.max("degree").alias("degree"), best_community.alias("community"))
    )


def _contract_graph(
    graph: DataFrame, skew_stats: KeySkewStats, nodes: DataFrame
) -> DataFrame:
    """Contract each community into a single node, summing the edge weights."""
    edges = graph.select("node", "neighbour", "weight")
    for endpoint in ("node", "neighbour"):
        assignments = nodes.select("node", "community", "volume").toDF(
            endpoint, f"{endpoint}_home", f"{endpoint}_size"
        )
        edges = _join_on_endpoint(edges, assignments, endpoint, skew_stats)
    grouped = edges.groupBy(
        "node_home", "node_size", "neighbour_home", "neighbour_size"
    )
    return grouped.sum("weight").toDF(
        "node", "degree", "neighbour", "neighbour_degree", "weight"
    )


def _flatten_levels(levels: list[DataFrame]) -> DataFrame:
    """Map the original nodes to their final communities, labelled by smallest node id."""
    *lower_levels, nodes = (
        level.select("node", "degree", "community") for level in levels
    )
    for level in reversed(lower_levels):
        joined = _join_on_community(
            level, nodes.selectExpr("node AS community", "community AS top")
        )
        nodes = materialize(joined.selectExpr("node", "degree", "top AS community"))
    labels = nodes.groupBy("community").agg(F.min("node").alias("name"))
    return _join_on_community(nodes, labels).selectExpr(
        "node", "degree", "name AS community"
    )
