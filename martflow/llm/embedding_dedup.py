"""Find near-duplicate vectors with an exact range join partitioned into Voronoi cells.

For unit vectors, a cosine similarity of at least ``t`` equals a Euclidean distance of at most
``r = sqrt(2 - 2t)``. Each vector's home cell is that of its nearest pivot. If two vectors within
``r`` have different home cells, the segment between them crosses the boundary between those cells,
so by the triangle inequality one of them lies within ``r / 2`` of it. Each vector is therefore
replicated to every cell whose boundary is that close, and cells are then joined independently.

By the same inequality, all vectors within ``r / 2`` of a pivot match each other. In dense regions
this *core* is counted instead of compared pairwise, avoiding quadratic work on large clusters of
near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from martflow.llm.arrays import group_into_lists
from martflow.llm.groups import (
    compute_components,
    find_component_roots,
    assign_duplicate_groups,
    with_tiles,
)
from martflow.llm.ids import deduplicate_by_id
from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize

MAX_PIVOTS = 16_384
MAX_PIVOT_VALUES = 4 << 20
SIMILARITY_BATCH_SIZE = 256
ROUNDING_TOLERANCE = 1e-6

_CELL_ASSIGNMENT_SCHEMA = "home long, in_core boolean, cells array<long>"
_IS_VALID_VECTOR_SQL = """
    forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)
"""


class _Pivots(NamedTuple):
    """The unit-length pivots of a space, and a mask of those in dense regions, which get a core."""

    centres: np.ndarray
    crowded: np.ndarray


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    cell_rows: int = 256,
    block_rows: int = 1024,
) -> DataFrame:
    """Match all vectors whose cosine similarity, in double precision, is at least ``threshold``.

    ``embeddings_df`` has ``vec_id`` and ``embedding``; other columns are ignored. With ``within``,
    only rows with equal, non-null values in that column are compared. Returns one row per vector:
    ``vec_id``, ``n_links`` (the number of other vectors it matches directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). An empty
    input produces no rows.

    Null, empty and zero vectors, those with a null or non-finite element and rows with a null id
    match nothing and are kept. Vectors of different dimensions never match. Rows are deduplicated
    by id. Identical vectors are joined only once, and matching pairs are counted, not materialized.

    One pivot is sampled per ``cell_rows`` vectors, up to ``MAX_PIVOTS``, and cells are compared in
    blocks of about ``block_rows``. Neither setting affects the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"A cosine threshold lies between -1 and 1, unlike {threshold}"
        )
    fingerprinted_df = materialize(_add_fingerprints(embeddings_df, within))
    distinct_df = materialize(
        fingerprinted_df.dropna(subset="fingerprint")
        .groupBy("fingerprint", "space")
        .agg(F.min("id"), count("*"), first("vector"))
        .toDF("fingerprint", "space", "id", "copies", "vector")
    )
    radius = math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE
    vectors_df = distinct_df.select("id", "space", "copies", "vector")
    assign_fn = partial(
        _assign_cells,
        pivots=_sample_pivots(vectors_df, cell_rows, radius),
        radius=radius,
    )
    assigned_df = materialize(
        vectors_df.mapInArrow(
            assign_fn, f"{vectors_df.schema.toDDL()}, {_CELL_ASSIGNMENT_SCHEMA}"
        )
    )
    similarity_edges_df = materialize(
        _find_similarity_edges(assigned_df, threshold, block_rows)
    )
    edges_df = similarity_edges_df.union(materialize(_build_core_edges(assigned_df)))
    degrees_df = distinct_df.join(
        edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    degrees_df = degrees_df.selectExpr(
        "id", "fingerprint", "copies - 1 + coalesce(links, 0) AS links"
    )
    components_df = compute_components(edges_df.select("id", "root"))
    return assign_duplicate_groups(
        fingerprinted_df.select("id", "fingerprint"), degrees_df, components_df
    ).selectExpr(
        "id AS vec_id", "coalesce(links, 0) AS n_links", "component_id", "kept"
    )


def _add_fingerprints(embeddings_df: DataFrame, within: str | None) -> DataFrame:
    """Add the blocking key ``space``, and a ``fingerprint`` for vectors eligible for matching."""
    scope = col(within).cast("string") if within else lit("")
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long").alias("id"),
        concat(size("embedding").cast("string"), lit(":"), scope).alias("space"),
        col("embedding").alias("vector"),
    )
    is_valid = expr(f"id IS NOT NULL AND space IS NOT NULL AND {_IS_VALID_VECTOR_SQL}")
    fingerprint = array(*(xxhash64(lit(seed), "space", "vector") for seed in (1, 2)))
    return deduplicate_by_id(vectors_df, "id", "space", "vector").withColumn(
        "fingerprint", when(is_valid, fingerprint)
    )


def _sample_pivots(
    vectors_df: DataFrame, cell_rows: int, radius: float
) -> dict[str, _Pivots]:
    """Sample pivots for each space, up to ``MAX_PIVOT_VALUES`` vector elements in total.

    A space with no pivots is a single cell. Each sampled vector is shifted to the centroid of the
    samples within ``radius`` of it. Among pivots that close together only the first is kept, since
    nearby vectors would otherwise be replicated to all of their cells.
    """
    num_vectors, max_dim = vectors_df.agg(count("*"), F.max(size("vector"))).first()
    pivot_limit = max(1, min(MAX_PIVOTS, MAX_PIVOT_VALUES // (max_dim or 1)))
    num_buckets = max(cell_rows, math.ceil(num_vectors / pivot_limit))
    sample = (
        vectors_df.filter(pmod(F.hash("id"), lit(num_buckets)) == 0)
        .limit(pivot_limit)
        .toArrow()
    )
    pivots = {}
    for space, rows in _group_by_space(sample):
        unit_vectors = _normalize_vectors(_scale_vectors(rows))
        centroids = _normalize_vectors(
            np.vstack(
                [
                    mask @ unit_vectors
                    for mask in _iter_neighbour_masks(unit_vectors, min(radius, 1))
                ]
            )
        )
        first_neighbours = np.concatenate(
            [mask.argmax(axis=1) for mask in _iter_neighbour_masks(centroids, radius)]
        )
        pivot_indices = np.flatnonzero(
            first_neighbours == np.arange(len(first_neighbours))
        )
        pivots[space] = _Pivots(
            centroids[pivot_indices], np.bincount(first_neighbours)[pivot_indices] > 1
        )
    return pivots


def _iter_neighbour_masks(
    unit_vectors: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Yield row batches of the boolean matrix marking vector pairs within ``radius``."""
    for start in range(0, len(unit_vectors), SIMILARITY_BATCH_SIZE):
        yield _cosine_to_euclidean(
            unit_vectors[start : start + SIMILARITY_BATCH_SIZE] @ unit_vectors.T
        ) <= radius


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: dict[str, _Pivots], radius: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``home`` cell, its ``in_core`` flag and all its assigned ``cells``."""
    for batch in batches:
        for space, rows in _group_by_space(pa.table(batch)):
            for start in range(0, len(rows), SIMILARITY_BATCH_SIZE):
                chunk = rows.slice(start, SIMILARITY_BATCH_SIZE)
                unit_vectors = _normalize_vectors(_scale_vectors(chunk))
                centres, is_dense = pivots.get(
                    space, (unit_vectors[:1], np.array([False]))
                )
                cosines = unit_vectors @ centres.T
                home_cells = cosines.argmax(axis=1)
                max_cosines = cosines.max(axis=1)
                in_core = is_dense[home_cells] & (
                    _cosine_to_euclidean(max_cosines) <= radius / 2 - ROUNDING_TOLERANCE
                )
                # The cosine margin over another pivot, divided by the distance between the two
                # pivots, is the distance to the boundary between their cells.
                pivot_distances = _cosine_to_euclidean(centres[home_cells] @ centres.T)
                row_indices, cells = np.nonzero(
                    max_cosines[:, None] - cosines <= radius / 2 * pivot_distances
                )
                cell_lists = group_into_lists(row_indices, pa.array(cells), len(chunk))
                chunk = chunk.append_column("home", [home_cells]).append_column(
                    "in_core", [in_core]
                )
                yield from chunk.append_column("cells", cell_lists).to_batches()


def _find_similarity_edges(
    assigned_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Self-join each cell, skipping pairs within its core (``camp`` 1) or replicas (``camp`` 2)."""
    members_df = assigned_df.withColumn("pivot", explode("cells")).selectExpr(
        "concat(pivot, ':', space) AS cell",
        "id",
        "if(pivot = home, int(in_core), 2) AS camp",
    )
    tiles_df = with_tiles(members_df, lit(1 / block_rows)).join(
        assigned_df.drop("space"), "id"
    )
    return tiles_df.groupBy("cell", "tile").applyInArrow(
        lambda key, tile: _compare_tile(tile, *key[1].as_py(), threshold),
        "id long, root long, links long",
    )


def _build_core_edges(assigned_df: DataFrame) -> DataFrame:
    """Connect each core vector to the core's smallest id, and count the core's other vectors."""
    core_df = assigned_df.filter("in_core").select("space", "home", "id", "copies")
    by_cell = core_df.groupBy("space", "home")
    totals_df = by_cell.agg(F.min("id").alias("root"), F.sum("copies").alias("n"))
    joined_df = skew_join_materialized(
        core_df, totals_df, ["space", "home"], "inner", spread_by=["id"]
    )
    return joined_df.selectExpr("id", "root", "n - copies AS links")


def _compare_tile(
    tile: pa.Table, left_block: int, right_block: int, threshold: float
) -> pa.Table:
    """Compare two blocks of a cell and return each matched vector's degree and component root."""
    blocks = tile["block"].to_numpy()
    left_rows = np.flatnonzero(blocks == left_block)
    right_rows = np.flatnonzero(blocks == right_block)
    vectors = _scale_vectors(tile)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    norm_products = np.sqrt(
        np.outer(squared_norms[left_rows], squared_norms[right_rows])
    )
    is_match = (
        np.maximum(vectors[left_rows] @ vectors[right_rows].T / norm_products, -1)
        >= threshold
    )
    is_match = (
        np.triu(is_match, 1)
        if left_block == right_block
        else is_match & ~_is_duplicate_pair(tile, left_rows, right_rows)
    )

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(ids), np.int64)
    degrees[left_rows] += is_match @ copies[right_rows]
    degrees[right_rows] += copies[left_rows] @ is_match
    rows, columns = np.nonzero(is_match)
    roots = ids[find_component_roots(len(ids), left_rows[rows], right_rows[columns])]
    return pa.table({"id": ids, "root": roots, "links": degrees}).filter(degrees > 0)


def _is_duplicate_pair(
    tile: pa.Table, home_rows: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Flag the pairs that are counted in another cell.

    Two vectors replicated to each other's home cell are counted only in the lower-numbered cell.
    """
    home_cells = tile["home"].to_numpy()
    cell_lists = tile["cells"].combine_chunks()
    row_indices = cell_lists.value_parent_indices().to_numpy()
    cells = cell_lists.flatten().to_numpy()
    in_lower_cell = np.zeros((len(tile), cells.max() + 1), bool)
    in_lower_cell[row_indices, cells] = cells < home_cells[row_indices]
    return in_lower_cell[np.ix_(home_rows, home_cells[others])]


def _group_by_space(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    index_table = pa.table({"space": rows["space"], "row": np.arange(len(rows))})
    groups = index_table.group_by("space", use_threads=False).aggregate(
        [("row", "list")]
    )
    for space, row_indices in zip(groups["space"], groups["row_list"]):
        yield space.as_py(), rows.take(row_indices.values)


def _scale_vectors(rows: pa.Table) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two so that squaring can't overflow."""
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(rows), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
