"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A text compresses better
with the dictionary of the class it resembles. The bytes saved per byte of text are mapped to a
probability by a calibration fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from martflow.llm.arrays import make_struct_array
from martflow.llm.examples import (
    filter_binary_labels,
    sample_labelled_examples,
    remove_shared_lines,
)
from martflow.llm.optimize import Calibration, calibrate
from martflow.llm.texts import map_texts

BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
NUM_FOLDS = 5
PRIOR_BYTES = 128


class QualityModel(NamedTuple):
    """The (bad, good) compression dictionaries, mean saving per byte and score calibration."""

    dictionaries: tuple[bytes, bytes]
    usual_saving: float
    calibration: Calibration


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    max_bytes: int = 12 << 20,
    dictionary_bytes: int = 16 << 10,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` labelled texts, totalling at most ``max_bytes``.

    ``documents`` has ``doc_id`` and ``text``. ``labels`` has ``doc_id`` and ``label``, which is 1
    for good and 0 for bad; other labels are ignored. With only one class, every text gets the same
    score, biased towards that class. With no labelled examples, every text scores 0.5.
    """
    sampled = sample_labelled_examples(
        documents, filter_binary_labels(labels), max_examples, max_bytes
    )
    examples = sampled.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    if not len(examples):
        return QualityModel((b"", b""), 0, Calibration(0, 0))
    targets = examples["label"].to_numpy()
    texts = examples["text"].to_pylist()
    train_texts = [text.encode() for text in remove_shared_lines(texts, targets)]

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        rows_by_label = [
            np.flatnonzero(train_mask & (targets == label)) for label in (0, 1)
        ]
        if not all(map(len, rows_by_label)):
            return b"", b""
        return tuple(
            _train_dictionary([train_texts[row] for row in rows], dictionary_bytes)
            for rows in rows_by_label
        )

    folds = np.argsort(np.argsort(targets, kind="stable")) % NUM_FOLDS
    bytes_saved = np.zeros(len(texts))
    sizes = pc.binary_length(examples["text"]).to_numpy()
    for fold in range(NUM_FOLDS):
        holdout_texts = [texts[row].encode() for row in np.flatnonzero(folds == fold)]
        bytes_saved[folds == fold] = _compute_bytes_saved(
            train_dictionaries(folds != fold), holdout_texts
        )
    weights = examples["weight"].to_numpy()
    mean_saving = np.average(bytes_saved / sizes, weights=weights)
    calibration = calibrate(
        _smooth_savings_per_byte(bytes_saved, sizes, mean_saving), targets, weights
    )
    return QualityModel(
        train_dictionaries(np.full(len(texts), True)), mean_saving, calibration
    )


def quality_of(model: QualityModel, text: Column | str) -> Column:
    """Return a struct of ``score`` (the probability that the full text is good) and raw ``saving``.

    The result depends only on the text, so identical texts get the same score. Null and empty texts
    carry no signal and get the score of a text with the mean saving.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        bytes_saved = _compute_bytes_saved(
            model.dictionaries, texts.cast(pa.binary()).to_pylist()
        )
        savings = _smooth_savings_per_byte(
            bytes_saved, pc.binary_length(texts).to_numpy(), model.usual_saving
        )
        return make_struct_array(
            score=model.calibration.probability(savings), saving=savings
        )

    return map_texts(score_texts, text, "score double, saving double")


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there are too few samples."""
    samples = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compute_bytes_saved(
    dictionaries: Sequence[bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes saved per text by using the good dictionary instead of the bad one."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    bytes_saved = [
        sum(
            len(compress_bad(block)) - len(compress_good(block))
            for block in _split_into_blocks(text)
        )
        for text in texts
    ]
    return np.array(bytes_saved)


def _smooth_savings_per_byte(
    bytes_saved: np.ndarray, sizes: np.ndarray, mean_saving: float
) -> np.ndarray:
    """Return the saving per byte, smoothed towards the mean for texts too short to compress."""
    return (bytes_saved + mean_saving * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split a text evenly into blocks, so that a long text doesn't act as its own dictionary."""
    num_blocks = math.ceil(len(text) / BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]
