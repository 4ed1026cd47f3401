"""Tiling and connected-component helpers shared by MinHash and embedding deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from martflow.operators.components import connected_components
from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize

NUM_COMPARISON_GROUPS = 3
LINKS_PER_TASK = 1_000_000


def with_tiles(members_df: DataFrame, block_fraction: Column) -> DataFrame:
    """Partition each cell's pairwise comparisons into tiles of at most two size-limited blocks.

    ``members_df`` must be materialized and have ``cell``, ``id`` and ``camp``, a comparison group
    below ``NUM_COMPARISON_GROUPS``. Members of the same group aren't compared, except in group 0.
    ``block_fraction`` is the fraction of a block that a member occupies. Each member gets a
    ``block``, numbered in group order, and one row per ``tile`` that needs it. Each pair to be
    compared maps to exactly one tile, identified by its two blocks.
    """
    block_counts = (
        ceil(F.sum(when(col("camp") == n, block_fraction).otherwise(0)))
        for n in range(NUM_COMPARISON_GROUPS)
    )
    block_offsets = array(*accumulate(block_counts, initial=lit(0))).alias("borders")
    cells_df = materialize(members_df.groupBy("cell").agg(block_offsets))
    start, end, num_blocks = (
        expr(f"borders[{index}]")
        for index in ("camp", "camp + 1", NUM_COMPARISON_GROUPS)
    )
    partner_start = when(col("camp") == 0, start).otherwise(end)
    partner_blocks = concat(
        _index_range(lit(0), start), _index_range(partner_start, num_blocks)
    )
    return (
        skew_join_materialized(
            members_df, cells_df, ["cell"], "inner", spread_by=["id"]
        )
        .withColumn("block", start + pmod(xxhash64("id"), end - start))
        .withColumn("partner", explode(partner_blocks))
        .select(
            *members_df.columns,
            "block",
            sort_array(array("block", "partner")).alias("tile"),
        )
    )


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each of ``count`` nodes to the smallest node in its connected component.

    Edge ``i`` connects ``left[i]`` and ``right[i]``.
    """
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def compute_components(links: DataFrame) -> DataFrame:
    """Compute connected components from a materialized edge list with two id columns.

    Returns ``id`` and ``component`` for every node except the roots. Each task first contracts
    size-limited batches of edges into star graphs. Edges from the same tile are stored together,
    so this leaves little work for the iterations of the distributed algorithm.
    """
    num_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
    star_edges_df = links.coalesce(num_partitions).mapInArrow(
        _contract_edge_batches, "id long, root long"
    )
    return connected_components(star_edges_df).toDF("id", "component")


def assign_duplicate_groups(
    rows: DataFrame, canonical_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Join materialized ``rows`` on ``fingerprint`` to their canonical record and its component.

    Adds ``component_id`` and ``kept``. A row with no canonical record is kept as its own component.
    """
    clustered_df = canonical_df.join(components_df, "id", "left")
    clustered_df = clustered_df.withColumn(
        "component", coalesce("component", "id")
    ).drop("id")
    return (
        skew_join_materialized(
            rows, clustered_df, ["fingerprint"], "left", spread_by=["id"]
        )
        .withColumn("component_id", coalesce("component", "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )


def _index_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)`` as an array, which may be empty."""
    return array_remove(sequence(start, end), end)


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(np.column_stack(batch.columns))
        if sum(map(len, edge_buffer)) >= LINKS_PER_TASK:
            yield _contract_to_stars(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _contract_to_stars(np.concatenate(edge_buffer))


def _contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    ids, endpoint_indices = np.unique(links, return_inverse=True)
    roots = ids[find_component_roots(len(ids), *endpoint_indices.reshape(-1, 2).T)]
    return pa.RecordBatch.from_pydict({"id": ids, "root": roots})
