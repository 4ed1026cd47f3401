"""Tests for the pivot-based range join, validated against an all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from martflow.llm import embedding_dedup
from martflow.llm.embedding_dedup import find_near_duplicate_vectors
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.llm.corpus import (
    spy_on_tile_row_counts,
    reference_connected_components,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        len(unit_vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(3, 0.995), (5, 0.95), (32, 0.98)]
)
def test_counts_each_pair_once_across_cells_and_tiles(
    spark, as_if_large, dimensions, threshold
):
    random = np.random.default_rng(dimensions)
    background = random.normal(size=(900, dimensions))
    cluster = background[0] + random.uniform(0, 0.2, (500, 1)) * random.normal(
        size=(500, dimensions)
    )
    vectors = random.permutation(
        np.vstack([background, cluster, cluster[:5].repeat(20, axis=0)])
    )
    labels = random.integers(2, size=len(vectors))
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, threshold, within="label", cell_rows=25, block_rows=40
    )
    assert collect_sorted(result_df) == brute_force_dedup(vectors, labels, threshold)


def test_counts_dense_cluster_pairs_without_tiling(spark, monkeypatch):
    tile_row_counts = spy_on_tile_row_counts(embedding_dedup, monkeypatch)
    vectors = 1 + 0.03 * np.random.default_rng(0).normal(size=(20_000, 16))
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    result_df = find_near_duplicate_vectors(embeddings_df)
    assert collect_sorted(result_df, "n_links", "component_id") == [
        (19_999, 0)
    ] * 20_000 and tile_row_counts == [0]


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [7.0, 1.0, 0.0], 1),
        (21, [7.0, 0.0, 1.0], 1),
        (21, [7.0, 0.0, 1.0], 1),
        (22, [7.0, 1.0, 0.0], 2),
        (23, [7.0, 1.0, 0.0], None),
        (24, [7.0, 1.0, 0.0], None),
        (None, [7.0, 1.0, 0.0], 1),
        (25, [7e300, 1e300], 1),
        (26, [7e-300, 1e-300], 1),
    ]
    embeddings_df = with_clashing_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    result_df = find_near_duplicate_vectors(embeddings_df, within="label")
    unmatched = {(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, 24, None]}
    matched = {
        (20, 1, 20, True),
        (21, 1, 20, False),
        (25, 1, 25, True),
        (26, 1, 25, False),
    }
    assert sorted(collect_sorted(result_df), key=repr) == sorted(
        unmatched | matched, key=repr
    )


def test_compares_across_labels_by_default(spark):
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0], 1), (2, [2.0, 4.0], None)]
    )
    assert collect_sorted(find_near_duplicate_vectors(embeddings_df, 1.0)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(embeddings_df, 98)
