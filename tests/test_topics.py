"""Test the batched topic model's parity with MLlib and its computational cost."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from martflow.operators import topics
from martflow.operators.topics import fit_topics, infer_topic_distribution

SLOTS = 400


@pytest.fixture(scope="module")
def counts() -> np.ndarray:
    """Term counts for three overlapping topics, plus a single-term and an all-terms document."""
    rng = np.random.default_rng(2)
    counts = np.zeros((120, SLOTS))
    for doc_index, row in enumerate(counts[2:]):
        np.add.at(
            row, doc_index % 3 * 10 + rng.integers(14, size=rng.integers(10, 60)), 1
        )
    counts[0, 5], counts[1] = 9, 1
    return counts


@pytest.fixture(scope="module")
def texts(spark, counts):
    vectors = [
        (Vectors.sparse(SLOTS, np.flatnonzero(row), row[row > 0]),) for row in counts
    ]
    return spark.createDataFrame(vectors, ["features"])


def test_topic_distribution_matches_mllib_for_same_topics(texts, monkeypatch):
    monkeypatch.setattr(topics, "CELLS_PER_CHUNK", 200)
    lda = LDA(k=3, seed=1, maxIter=5, subsamplingRate=1.0, learningOffset=1.0)
    model = lda.setOptimizeDocConcentration(False).fit(texts)
    distribution = infer_topic_distribution(model.topicsMatrix().toArray(), "features")
    rows = (
        model.transform(texts)
        .select(distribution, vector_to_array("topicDistribution"))
        .collect()
    )
    actual, expected = map(np.array, zip(*rows))
    assert actual == pytest.approx(expected, abs=2e-3)


def test_training_iteration_counts_each_token_exactly_once(texts, counts):
    lda = LDA(k=3, seed=1, maxIter=1, learningOffset=3.0, learningDecay=1.0)
    initial_topics = lda.fit(texts, {lda.maxIter: 0}).topicsMatrix().toArray()
    expected = 0.75 * initial_topics.sum(axis=1) + 0.25 * (counts.sum(axis=0) + 1)
    assert fit_topics(texts, lda).sum(axis=1) == pytest.approx(expected, rel=1e-5)


def test_inference_is_batched_and_converges_quickly_for_similar_topics(monkeypatch):
    exp_digamma, batch_sizes = topics._exp_digamma, []

    def exp_digamma_spy(weights):
        batch_sizes.append(len(weights))
        return exp_digamma(weights)

    monkeypatch.setattr(topics, "_exp_digamma", exp_digamma_spy)
    term_weights = (
        np.random.default_rng(3).gamma(100, 0.01, (1000, 20, 16)).astype(np.float32)
    )
    topic_weights = topics._infer_topic_weights(
        term_weights, np.full((1000, 20), 10, np.float32)
    )
    assert len(batch_sizes) < 1000 and sum(batch_sizes) < 100 * 1000

    scores = term_weights * exp_digamma(topic_weights)[:, None]
    next_weights = 1 / 16 + 10 * (scores / scores.sum(axis=2, keepdims=True)).sum(
        axis=1
    )
    assert (
        np.abs(next_weights - topic_weights).mean(axis=1).max()
        < 2 * topics.CONVERGENCE_TOLERANCE
    )
