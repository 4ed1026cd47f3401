"""Connected components by alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given a two-column edge list.

    Components are labelled with their smallest node id. That node is omitted from the result, as
    are isolated nodes; use a left join and ``coalesce`` to cover both.
    """
    endpoints = edges.columns
    ordered_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    stars = materialize(ordered_edges.filter("high != low").distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return stars.toDF("node", "component")


def _with_smallest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("smallest")
    )
    return skew_join_materialized(
        edges, min_neighbours, [endpoint], "left", spread_by=["high", "low"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    joined = _with_smallest_neighbour(edges, "low")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_smallest_neighbour(edges, "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND bool_or(end = 'high') AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
