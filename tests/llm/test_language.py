"""Tests for the language detection CRF: marginals versus brute force, and held-out accuracy."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from martflow.llm import language
from martflow.llm.language import fit_language_model, detect_language
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_labels_df,
    prose,
    evaluate_on_texts,
    with_clashing_columns,
)

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    random, languages = Random(0), LANGUAGES * 20
    texts = [prose(random, 80, lang) for lang in languages] + [
        None,
        "",
        "123",
        "unlabelled",
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    labels_df = make_labels_df(spark, [*languages, "ka", "ka", "digits", None])
    return fit_language_model(
        docs_df.union(docs_df), labels_df.union(labels_df), stretches=300
    )


def test_forward_backward_matches_brute_force_marginals(monkeypatch):
    monkeypatch.setattr(language, "SEGMENT_WORDS", 2)
    random = np.random.default_rng(0)
    lengths = [1, 7, 2, 5]
    potentials = random.random((sum(lengths), 3))
    transitions = random.random((3, 3)) + 50 * np.eye(3)
    starts = np.cumsum(lengths) - lengths
    expected = np.zeros_like(potentials)
    for start, length in zip(starts, lengths):
        positions = np.arange(start, start + length)
        for path in map(np.array, product(range(3), repeat=length)):
            weight = (
                potentials[positions, path].prod()
                * transitions[path[:-1], path[1:]].prod()
            )
            expected[positions, path] += weight
    is_start = np.isin(np.arange(len(potentials)), starts)
    forward, backward = language._forward_backward(potentials, is_start, transitions)
    actual = forward * potentials * backward
    assert np.allclose(
        actual / actual.sum(1)[:, None], expected / expected.sum(1)[:, None]
    )


def test_training_gradient_matches_finite_difference(spark, monkeypatch):
    def check_gradient(objective, size, tolerance):
        point, step = np.random.default_rng(0).normal(size=(2, size)) * [[0.3], [1e-6]]
        loss_delta = objective(point + step)[0] - objective(point - step)[0]
        assert loss_delta == pytest.approx(2 * objective(point)[1] @ step, rel=1e-5)
        return point

    monkeypatch.setattr(language, "minimize", check_gradient)
    texts = [prose(Random(0), 30, lang) for lang in LANGUAGES]
    fit_language_model(
        make_documents_df(spark, texts), make_labels_df(spark, LANGUAGES), stretches=30
    )


def test_detects_language_of_unseen_texts_of_any_length(spark, model):
    random = Random(1)
    cases = list(product(LANGUAGES, [2, 5, 50, 60_000]))
    texts = [prose(random, num_words, lang).title() for lang, num_words in cases]
    predictions = evaluate_on_texts(spark, detect_language(model, "text"), texts)
    assert [(row["language"], row["n_words"]) for row in predictions] == cases
    assert all(0.8 < row["score"] <= 1 for row in predictions)
    assert model.languages == LANGUAGES
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_detects_code_switching_spans_and_dominant_language(spark, model):
    random = Random(2)
    segments = [("st", 300), ("ζε", 8), ("ka", 692)]
    text = ", ".join(prose(random, num_words, lang) for lang, num_words in segments)
    (prediction,) = evaluate_on_texts(spark, detect_language(model, "text"), [text])
    spans = [tuple(span.values()) for span in prediction["spans"]]
    assert spans == [(0, 300, "st"), (300, 8, "ζε"), (308, 692, "ka")]
    assert (prediction["language"], prediction["score"]) == (
        "ka",
        pytest.approx(0.692, abs=0.01),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 34 = ?", "«…» ½ 🙂", "\u0301"]
    undetermined = {"language": "und", "score": 0, "n_words": 0, "spans": []}
    assert evaluate_on_texts(spark, detect_language(model, "text"), texts) == [
        undetermined
    ] * len(texts)


def test_language_is_undetermined_without_training_labels(spark):
    untrained_model = fit_language_model(
        make_documents_df(spark, ["kato"]), make_labels_df(spark, [None])
    )
    predictions = evaluate_on_texts(
        spark, detect_language(untrained_model, "text"), ["kato", None]
    )
    assert [(row["language"], row["score"]) for row in predictions] == [
        ("und", 1),
        ("und", 0),
    ]
