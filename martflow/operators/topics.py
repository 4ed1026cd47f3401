"""Latent Dirichlet allocation (LDA) with vectorized inference over batches of documents.

The model and its updates follow Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet
Allocation", NIPS 2010, using the full corpus in every iteration. MLlib's ``LDA`` runs inference one
document at a time, which dominates its cost for short documents. Here each task runs vectorized
inference and Spark aggregates the counts. The driver holds only the topics matrix, of shape
(vocabulary size, number of topics).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, unwrap_udt

from martflow.sources.scratch import cached
from martflow.sources.sizes import get_core_count

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONVERGENCE_TOLERANCE = 1e-3
CELLS_PER_CHUNK = 1 << 21
# Large enough that the product of two factors doesn't underflow in float32.
MIN_WORD_FACTOR = 1e-15


def fit_topics(documents: DataFrame, lda: LDA) -> np.ndarray:
    """Fit and return the topics matrix. Document features must be non-empty sparse vectors.

    ``lda`` provides the features column, topic and iteration counts, seeded initialization and
    learning rate. Both Dirichlet priors are ``1 / k``, where ``k`` is the number of topics.
    """
    features_col = lda.getFeaturesCol()
    num_cores = get_core_count(documents)
    initial_model = lda.fit(documents.select(features_col).limit(1), {lda.maxIter: 0})
    topics = initial_model.topicsMatrix().toArray()
    bow_df = documents.select(_to_bag_of_words(features_col).alias("bag"))
    # Each iteration waits for its slowest task, so balance the partitions evenly across cores.
    with cached(
        bow_df.repartition(num_cores * ceil(bow_df.rdd.getNumPartitions() / num_cores))
    ) as bow_df:
        for iteration in range(1, lda.getMaxIter() + 1):
            rate = (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay()
            topics = (1 - rate) * topics + rate * (
                _compute_topic_word_counts(bow_df, topics) + 1 / lda.getK()
            )
    return topics


def infer_topic_distribution(topics: np.ndarray, features_col: str) -> Column:
    """Return each document's topic distribution as an array. Features are as in ``fit_topics``."""
    factors = _compute_word_factors(topics)

    @arrow_udf("array<double>")
    def topic_distribution(documents: pa.Array) -> pa.Array:
        distributions = np.empty((len(documents), factors.shape[1]))
        for rows, word_ids, weights in _iter_padded_batches(
            documents, factors.shape[1]
        ):
            distributions[rows] = _infer_topic_weights(factors[word_ids], weights)
        distributions /= distributions.sum(axis=1, keepdims=True)
        offsets = np.arange(
            0, distributions.size + 1, distributions.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, distributions.ravel())

    return topic_distribution(_to_bag_of_words(features_col))


def _to_bag_of_words(features_col: str) -> Column:
    vector = unwrap_udt(features_col)
    weights = vector["values"].cast("array<float>")
    return struct(vector["indices"].alias("slots"), weights.alias("weights"))


def _compute_topic_word_counts(bow_df: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Compute the expected weighted count of each word per topic over the corpus (E-step)."""
    factors = _compute_word_factors(topics)
    topic_cols = [f"topic{topic}" for topic in range(topics.shape[1])]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(factors.T.shape)
        for batch in batches:
            for _, word_ids, weights in _iter_padded_batches(
                batch["bag"], len(topic_cols)
            ):
                word_factors = factors[word_ids]
                mixtures = _exp_digamma(_infer_topic_weights(word_factors, weights))
                scaled_weights = _parts(word_factors, weights, mixtures)
                for row, mixture in zip(sums, mixtures.T):
                    row += np.bincount(
                        word_ids.ravel(),
                        (scaled_weights * mixture[:, None]).ravel(),
                        len(row),
                    )
        nonzero_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_ids, *(sums * factors.T)[:, nonzero_ids]], ["slot", *topic_cols]
        )

    partial_counts = bow_df.mapInArrow(
        compute_partial_counts,
        ", ".join(["slot long", *(f"{n} double" for n in topic_cols)]),
    )
    word_ids, *sums = partial_counts.groupBy("slot").sum(*topic_cols).toArrow().columns
    counts = np.zeros(topics.shape)
    counts[word_ids.to_numpy()] = np.column_stack(sums)
    return counts


def _iter_padded_batches(
    documents: pa.StructArray, topic_count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, word ids and zero-padded weights for documents batched by length."""
    word_ids, weights = (
        list_array.flatten().to_numpy() for list_array in documents.flatten()
    )
    lengths = documents.field("slots").value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        rows = remaining[: max(CELLS_PER_CHUNK // (len(positions) * topic_count), 1)]
        rows = rows[2 * lengths[rows] >= len(positions)]
        valid_mask = positions < lengths[rows, None]
        flat_indices = offsets[rows, None] + positions * valid_mask
        yield rows, word_ids[flat_indices], weights[flat_indices] * valid_mask
        remaining = remaining[len(rows) :]


def _infer_topic_weights(word_factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Infer each document's topic weights from its word factors, iterating until convergence.

    While the topics are still similar, plain updates take hundreds of small steps in the same
    direction, so Nesterov momentum is applied to weights whose update direction is unchanged.
    """
    document_count, _, topic_count = word_factors.shape
    result, current, lookahead = np.ones(
        (3, document_count, topic_count), word_factors.dtype
    )
    rows, active, steps = np.arange(document_count), np.ones(document_count, bool), 0
    while len(rows):
        mixtures = _exp_digamma(lookahead)
        previous = current
        scaled_weights = _parts(word_factors, weights, mixtures)
        current = (
            mixtures * (scaled_weights[:, None] @ word_factors)[:, 0] + 1 / topic_count
        )
        residual = current - lookahead
        velocity = current - previous
        converged = active & ~(
            np.einsum("ij->i", np.abs(residual)) > CONVERGENCE_TOLERANCE * topic_count
        )
        result[rows[converged]] = current[converged]
        active ^= converged
        momentum = steps / (steps + 3) * velocity * (residual * velocity > 0)
        lookahead, steps = np.maximum(current + momentum, current / 2), steps + 1
        # Dropping converged documents copies the arrays, so wait until a quarter have converged.
        if 4 * np.count_nonzero(active) <= 3 * len(rows):
            rows, word_factors, weights, current, lookahead, active = (
                array[active]
                for array in (rows, word_factors, weights, current, lookahead, active)
            )
    return result


def _parts(
    word_factors: np.ndarray, weights: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by the dot product of its factors and its document's mixture."""
    return weights / (word_factors @ mixtures[:, :, None])[:, :, 0]


def _compute_word_factors(topics: np.ndarray) -> np.ndarray:
    """Compute exp(E[log beta]) per word and topic, scaled so that each word's maximum is 1."""
    factors = _exp_digamma(topics) / _exp_digamma(topics.sum(axis=0))
    factors /= factors.max(axis=1, keepdims=True)
    return np.ascontiguousarray(np.maximum(factors, MIN_WORD_FACTOR), np.float32)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) to five digits via the asymptotic series at x + 3 and recurrence."""
    z = x + 2.5
    series = z + (1 / 24 - 37 / 5760 / (z * z)) / z
    return np.maximum(
        series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2)), MIN_WORD_FACTOR
    )
