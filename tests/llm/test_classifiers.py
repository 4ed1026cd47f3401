"""Tests for quality and toxicity classifiers and their sampling. Insults and spam are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from martflow.llm.examples import sample_labelled_examples, remove_shared_lines
from martflow.llm.optimize import calibrate
from martflow.llm.quality import fit_quality, quality_of
from martflow.llm.toxicity import STEM_LENGTHS, BlockMaxIndex, fit_toxicity, toxicity_of
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    prose,
    evaluate_on_texts,
    with_clashing_columns,
)

INSULTS = ["blorp", "grumwit", "grumwad", "zonkface", "fleeb"]

CLASSIFIERS = {
    "quality": (fit_quality, quality_of),
    "toxicity": (fit_toxicity, toxicity_of),
}


def spam(random: Random, words: int) -> str:
    return "!!! $$$ ".join(prose(random, words).upper().split())


def insulting(random: Random, words: int) -> str:
    return " ".join([prose(random, words), *random.choices(INSULTS, k=2 + words // 40)])


def score_texts(spark, column, texts) -> list[float]:
    return [row["score"] for row in evaluate_on_texts(spark, column, texts)]


@pytest.fixture(scope="module")
def remarks() -> list[str]:
    random = Random(0)
    return [
        (prose if n % 4 else insulting)(random, random.randint(20, 200))
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark, remarks):
    labels_df = make_labels_df(spark, [int(doc_id % 4 == 0) for doc_id in range(500)])
    return fit_toxicity(
        with_clashing_columns(make_documents_df(spark, remarks)), labels_df
    )


def test_sample_respects_limits_and_is_weighted_by_distinct_text_counts(spark):
    random = Random(0)
    texts = (
        [prose(random, 5) for _ in range(310)]
        + ["copied"] * 200
        + ["long " * 9_000, None, ""]
    )
    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, [1] * 300 + [0] * 213)
    sample = collect_sorted(
        sample_labelled_examples(docs_df, labels_df, 40, 10_000),
        "label",
        "weight",
        "text",
    )
    assert Counter(row[:2] for row in sample) == {(0, 12 / 11): 11, (1, 15): 20}
    assert sample == collect_sorted(
        sample_labelled_examples(docs_df.repartition(7), labels_df, 40, 10_000),
        "label",
        "weight",
        "text",
    )
    small_sample = collect_sorted(
        sample_labelled_examples(docs_df, labels_df, 40, 400), "text"
    )
    assert 200 < sum(len(text) for (text,) in small_sample) <= 400


def test_removes_only_lines_shared_across_labels():
    texts = ["menu\ngood", "menu\nbad\nbad", "good"]
    assert remove_shared_lines(texts, [1, 0, 1]) == ["good", "bad\nbad", "good"]


def test_calibration_recovers_logistic_coefficients_with_downsampled_negatives():
    random = np.random.default_rng(0)
    raw_scores = random.normal(size=60_000)
    labels = (
        random.random(len(raw_scores)) < 1 / (1 + np.exp(2 - 3 * raw_scores))
    ).astype(int)
    sample_mask = (labels == 1) | (random.random(len(raw_scores)) < 0.25)
    coefficients = calibrate(
        raw_scores[sample_mask],
        labels[sample_mask],
        np.where(labels[sample_mask], 1, 4),
    )
    assert coefficients == pytest.approx((3, -2), abs=0.1)


def test_quality_model_generalizes_and_scores_full_text(spark):
    random = Random(0)
    texts = [
        (prose if n % 4 else spam)(random, random.randint(30, 300)) for n in range(400)
    ]
    labels = [int(doc_id % 4 > 0) for doc_id in range(400)]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    model = fit_quality(docs_df, make_labels_df(spark, labels[:300]))
    held_out_scores = score_texts(spark, quality_of(model, "text"), texts[300:])
    assert [round(score) for score in held_out_scores] == labels[300:]
    long_texts = [
        prose(random, 500) + spam(random, 50_000),
        spam(random, 500) + prose(random, 50_000),
    ]
    spam_score, prose_score, null_score, empty_score = score_texts(
        spark, quality_of(model, "text"), [*long_texts, None, ""]
    )
    assert spam_score < 0.1 and prose_score > 0.9 and 0 < null_score == empty_score < 1


def test_block_max_index_neighbours_match_full_scan():
    random = np.random.default_rng(0)
    # Use few distinct weights to force ties, which must be broken by lowest row index.
    matrix = (
        random.integers(1, 4, (3_000, 40)) * (random.random((3_000, 40)) < 0.08) / 4
    )
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(rows, terms, matrix[rows, terms])
    for num_terms, k in zip(
        random.integers(1, 9, 200), random.choice([1, 10, 500], 200)
    ):
        query_terms = np.sort(random.choice(40, num_terms, False))
        weights = random.integers(1, 3, num_terms)
        scores = matrix[:, query_terms] @ weights
        top_rows = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_rows, actual_scores = index.nearest(query_terms, weights, k)
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            top_rows.tolist(),
            scores[top_rows].tolist(),
        )


def test_toxicity_model_flags_only_toxic_texts(spark, remarks, toxicity_model):
    random = Random(1)
    long_texts = [insulting(random, 80_000), prose(random, 80_000) + " blorp"]
    scores = score_texts(
        spark,
        toxicity_of(toxicity_model, "text"),
        [*remarks[500:], *long_texts, None, ""],
    )
    expected = [i % 4 == 0 for i in range(100)] + [True, False, False, False]
    assert [score >= 0.5 for score in scores] == expected


def test_toxicity_neighbours_have_highest_exact_cosine_similarity(
    spark, remarks, toxicity_model
):
    def count_terms(text: str) -> list[int]:
        words = text.split()
        stems = [
            word[:n] + "*" for word in words for n in STEM_LENGTHS if len(word) > n
        ]
        return [
            [*words, *stems].count(term) for term in toxicity_model.terms.to_pylist()
        ]

    term_counts = np.array([count_terms(text) for text in remarks])
    idf = 1 + np.log((1 + len(remarks)) / (1 + np.count_nonzero(term_counts, axis=0)))
    vectors = (term_counts > 0) * (1 + np.log(term_counts.clip(1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    (prediction,) = evaluate_on_texts(
        spark, toxicity_of(toxicity_model, "text"), [remarks[504]]
    )
    cosines = vectors[:500] @ vectors[504]
    ids, labels, actual_cosines = zip(
        *(neighbour.values() for neighbour in prediction["neighbours"])
    )
    assert actual_cosines == pytest.approx(np.sort(cosines)[:-11:-1])
    assert actual_cosines == pytest.approx(cosines[list(ids)]) and set(labels) == {1}
    assert set(remarks[504].split()) & set(INSULTS) <= set(prediction["terms"])


@pytest.mark.parametrize(
    ("name", "labels", "positive"),
    [
        ("quality", [None, 7], True),
        ("quality", [1, 1, 1], True),
        ("quality", [0, 0, 0], False),
        ("toxicity", [None, 7], False),
        ("toxicity", [0, 0, 0], False),
    ],
)
def test_missing_or_single_class_labels_yield_constant_score(
    spark, name, labels, positive
):
    fit, predict = CLASSIFIERS[name]
    texts = ["kato mi", "shira", None, "unseen"]
    model = fit(make_documents_df(spark, texts), make_labels_df(spark, labels))
    (score,) = set(score_texts(spark, predict(model, "text"), texts))
    assert 0 <= score <= 1 and (score >= 0.5) == positive
