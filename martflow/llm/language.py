"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon entry. Learned
transitions model dependencies between adjacent words, and the forward-backward algorithm computes
per-word language probabilities. Labels are only available per document, so training sequences
simulate code-switched text by concatenating spans from documents in different languages.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from martflow.llm.arrays import (
    group_into_lists,
    count_pairs,
    find_indices,
    concat_ranges,
    make_struct_array,
)
from martflow.llm.examples import sample_labelled_examples, remove_shared_lines
from martflow.llm.optimize import minimize
from martflow.llm.texts import TokenizedTexts, split_letter_words, map_texts

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 20
LEXICON_MIN_DOCUMENTS = 3
LEXICON_CONFIDENCE_LEVELS = 4
MAX_SPAN_WORDS = 40
SPANS_PER_SEQUENCE = 4
REGULARIZATION_STRENGTH = 2.0
SEGMENT_WORDS = 128
INFERENCE_CHUNK_BUDGET = 4 << 20

_RESULT_SCHEMA = """
    language string, score double, n_words long,
    spans array<struct<start: long, length: long, language: string>>
"""


class LanguageModel(NamedTuple):
    """A trained language identifier: its languages, lexicon words and entries, and CRF weights."""

    languages: list[str]
    lexicon: pa.Array
    entries: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    max_bytes: int = 8 << 20,
    stretches: int = 2_400,
) -> LanguageModel:
    """Train on up to ``max_examples`` labelled texts, totalling at most ``max_bytes``.

    ``documents`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and the language as
    ``label``; null labels are ignored. The lexicon is built from all the examples, and the weights
    are fitted on random spans of them; ``stretches`` sets the number of spans. If there are no
    labelled words, the model's only language is ``und``.
    """
    sampled_df = sample_labelled_examples(documents, labels, max_examples, max_bytes)
    examples = sampled_df.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    label_names = examples["label"].cast(pa.string()).to_pylist()
    texts = remove_shared_lines(examples["text"].to_pylist(), label_names)
    words = split_letter_words(pa.array(texts, pa.string()))
    nonempty_indices = np.flatnonzero(np.diff(words.offsets))
    if not len(nonempty_indices):
        empty = np.zeros(0, int)
        return LanguageModel(
            [UNDETERMINED],
            words.vocabulary,
            empty,
            empty,
            np.zeros((1, 0)),
            np.zeros((1, 1)),
        )
    words = words._replace(
        offsets=np.r_[words.offsets[nonempty_indices], len(words.codes)]
    )
    languages, text_labels = np.unique(
        np.array(label_names)[nonempty_indices], return_inverse=True
    )
    lexicon, entries = _build_lexicon(words, text_labels)
    sequences, targets = _sample_code_switched_sequences(words, text_labels, stretches)
    crf = _train_crf(
        sequences,
        targets,
        _extract_features(sequences.vocabulary, lexicon, entries),
        len(languages),
    )
    return LanguageModel(languages.tolist(), lexicon, entries, *crf)


def detect_language(model: LanguageModel, text: Column | str) -> Column:
    """Return a struct column with each text's ``language``, ``score``, ``n_words`` and ``spans``.

    The language is the one with the largest expected fraction of words, and the score is that
    fraction; ties are broken alphabetically. Spans are runs of words with the same most likely
    language, located by the index of their first word. A text that is null or has no letters gets
    zero words, language ``und`` and score 0. Each result is independent of the other rows.
    """
    chunk_bytes = INFERENCE_CHUNK_BUDGET // max(len(model.languages), 4)
    return map_texts(
        partial(_detect_language_batch, model), text, _RESULT_SCHEMA, chunk_bytes
    )


def _detect_language_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = split_letter_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    )
    word_ids, features = _extract_features(
        words.vocabulary, model.lexicon, model.entries
    )
    feature_to_index = np.full(1 << FEATURE_BITS, len(model.features), np.int32)
    feature_to_index[model.features] = np.arange(len(model.features))
    weights = np.pad(model.weights, ((0, 0), (0, 1)))
    emissions = _compute_emission_scores(
        weights, word_ids, feature_to_index[features], len(words.vocabulary)
    )
    potentials = np.exp(emissions)[words.codes]
    text_indices = words.owners()
    is_start = np.diff(text_indices, prepend=-1) != 0
    forward, backward = _forward_backward(
        potentials, is_start, np.exp(model.transitions)
    )
    marginals = _normalize_rows(forward * potentials * backward)

    n_words = np.diff(words.offsets)
    expected_counts = np.column_stack(
        [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
    )
    scores = np.round(expected_counts / np.maximum(n_words, 1)[:, None], 9)
    language_names = pa.array([*model.languages, UNDETERMINED])
    predictions = marginals.argmax(axis=1)
    span_starts = np.flatnonzero(is_start | (np.diff(predictions, prepend=-1) != 0))
    spans = make_struct_array(
        start=span_starts - words.offsets[text_indices[span_starts]],
        length=np.diff(span_starts, append=len(predictions)),
        language=language_names.take(predictions[span_starts]),
    )
    return make_struct_array(
        language=language_names.take(
            np.where(n_words > 0, scores.argmax(axis=1), len(model.languages))
        ),
        score=scores.max(axis=1),
        n_words=n_words,
        spans=group_into_lists(text_indices[span_starts], spans, len(texts)),
    )


def _build_lexicon(
    words: TokenizedTexts, text_labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return words meeting the minimum document frequency, and entries encoding top language and confidence."""
    text_indices, word_ids, _ = count_pairs(words.owners(), words.codes)
    is_frequent = np.bincount(word_ids) >= LEXICON_MIN_DOCUMENTS
    lexicon_indices = np.cumsum(is_frequent) - 1
    in_lexicon = is_frequent[word_ids]
    doc_counts = np.zeros((is_frequent.sum(), text_labels.max() + 1))
    np.add.at(
        doc_counts,
        (lexicon_indices[word_ids[in_lexicon]], text_labels[text_indices[in_lexicon]]),
        1,
    )
    language_probs = _normalize_rows(
        doc_counts / np.bincount(text_labels[text_indices])
    )
    confidence = np.ceil(language_probs.max(axis=1) * LEXICON_CONFIDENCE_LEVELS).astype(
        int
    )
    return (
        words.vocabulary.filter(is_frequent),
        language_probs.argmax(axis=1) * LEXICON_CONFIDENCE_LEVELS + confidence,
    )


def _extract_features(
    vocabulary: pa.Array, lexicon: pa.Array, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and their hashed features.

    Words are padded as ``^word$``, so prefixes and suffixes are distinct n-grams with their own
    weights. Entry 0 represents a word that is not in the lexicon.
    """
    padded_words = "".join(f"^{word}$" for word in vocabulary.to_pylist())
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), np.uint32)
    vocabulary_ids = np.arange(len(vocabulary))
    char_word_ids = np.repeat(vocabulary_ids, pc.utf8_length(vocabulary).to_numpy() + 2)
    word_ids = [vocabulary_ids]
    features = [np.r_[entries, 0][find_indices(vocabulary, lexicon)]]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        within_word = char_word_ids[: len(ngram_hashes)] == char_word_ids[offset:]
        word_ids.append(char_word_ids[offset:][within_word])
        features.append(ngram_hashes[within_word] >> (32 - FEATURE_BITS))
    return np.concatenate(word_ids), np.concatenate(features)


def _compute_emission_scores(
    weights: np.ndarray,
    word_ids: np.ndarray,
    feature_indices: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Sum the feature weights per word and language, then subtract each word's maximum score."""
    scores = np.column_stack(
        [np.bincount(word_ids, row[feature_indices], vocab_size) for row in weights]
    )
    return scores - scores.max(axis=1, keepdims=True)


def _forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages into each word.

    The sequences are concatenated, and ``is_start`` marks the first word of each.
    """
    is_end = np.roll(is_start, -1)
    backward = _forward(potentials[::-1], is_end[::-1], transitions.T)[::-1]
    return _forward(potentials, is_start, transitions), backward


def _forward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each word, for sequences of any length.

    The words are split into segments that are processed as a vectorised batch. Each segment passes
    its final message to the next, and is recomputed until its incoming message converges.
    """
    n_words, n_labels = potentials.shape
    padding = -n_words % SEGMENT_WORDS
    padded = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    steps = padded.reshape(-1, SEGMENT_WORDS, n_labels).transpose(1, 2, 0).copy()
    reset_masks = np.pad(is_start, (0, padding)).reshape(-1, SEGMENT_WORDS).T
    messages = np.empty(steps.shape)
    incoming = np.ones((n_labels, steps.shape[2] + 1))
    stale_segments = np.arange(steps.shape[2])
    while len(stale_segments):
        message = incoming[:, stale_segments]
        step_messages = []
        for step, reset_mask in zip(
            steps.take(stale_segments, axis=2), reset_masks.take(stale_segments, axis=1)
        ):
            step_messages.append(np.where(reset_mask, 1, message))
            message = transitions.T @ (step_messages[-1] * step)
            message /= message.sum(axis=0)
        messages[:, :, stale_segments] = step_messages
        changed = ~np.isclose(
            message, incoming[:, stale_segments + 1], rtol=1e-12, atol=0, equal_nan=True
        )
        incoming[:, stale_segments + 1] = message
        stale_segments = (
            stale_segments[changed.any(axis=0) & (stale_segments + 1 < steps.shape[2])]
            + 1
        )
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]


def _sample_code_switched_sequences(
    words: TokenizedTexts, text_labels: np.ndarray, stretches: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return sequences of random spans and each word's label. Texts must be sorted by language."""
    rng = np.random.default_rng(0)
    span_labels = rng.permutation(stretches) % (text_labels.max() + 1)
    text_indices = rng.integers(
        text_labels.searchsorted(span_labels),
        text_labels.searchsorted(span_labels, "right"),
    )
    text_lengths = np.diff(words.offsets)[text_indices]
    span_lengths = np.minimum(
        rng.integers(1, MAX_SPAN_WORDS + 1, stretches), text_lengths
    )
    span_starts = words.offsets[text_indices] + rng.integers(
        text_lengths - span_lengths + 1
    )
    word_ids, codes = np.unique(
        words.codes[concat_ranges(span_starts, span_lengths)], return_inverse=True
    )
    offsets = np.r_[
        (np.cumsum(span_lengths) - span_lengths)[::SPANS_PER_SEQUENCE], len(codes)
    ]
    return TokenizedTexts(words.vocabulary.take(word_ids), codes, offsets), np.repeat(
        span_labels, span_lengths
    )


def _train_crf(
    sequences: TokenizedTexts,
    targets: np.ndarray,
    word_features: tuple[np.ndarray, np.ndarray],
    labels: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by L2-regularised maximum likelihood and return the observed features, weights and transitions."""
    word_ids, (features, feature_indices) = word_features[0], np.unique(
        word_features[1], return_inverse=True
    )
    is_start = np.diff(sequences.owners(), prepend=-1) != 0
    next_positions = np.flatnonzero(~is_start)
    vocab_size = len(sequences.vocabulary)
    one_hot = np.eye(labels)[targets]
    transition_counts = one_hot[next_positions - 1].T @ one_hot[next_positions]

    def unpack_params(params: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(params.reshape(labels, -1), [len(features)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        emissions = _compute_emission_scores(
            weights, word_ids, feature_indices, vocab_size
        )[sequences.codes]
        potentials = np.exp(emissions)
        transition_potentials = np.exp(transitions)
        forward, backward = _forward_backward(
            potentials, is_start, transition_potentials
        )
        alpha = forward * potentials
        prev_scores = alpha[next_positions - 1]
        next_scores = (potentials * backward)[next_positions]
        # The partition function is the product of the forward messages' normalisation constants.
        scales = alpha.sum(axis=1)
        scales[next_positions - 1] = prev_scores @ transition_potentials.sum(axis=1)
        loss = (
            np.log(scales).sum()
            - np.vdot(one_hot, emissions)
            - np.vdot(transition_counts, transitions)
        )

        normalizers = np.einsum(
            "ij,ij->i", prev_scores @ transition_potentials, next_scores
        )[:, None]
        transition_grad = (
            transition_potentials * (prev_scores.T @ (next_scores / normalizers))
            - transition_counts
        )
        emission_grad = _normalize_rows(alpha * backward) - one_hot
        word_grad = [
            np.bincount(sequences.codes, column, vocab_size)
            for column in emission_grad.T
        ]
        feature_grad = [
            np.bincount(feature_indices, row[word_ids]) for row in word_grad
        ]
        gradient = (
            np.hstack([feature_grad, transition_grad]).ravel()
            + REGULARIZATION_STRENGTH * params
        )
        return (loss + REGULARIZATION_STRENGTH / 2 * (params @ params)) / len(
            targets
        ), gradient / len(targets)

    return features, *unpack_params(
        minimize(objective, labels * (len(features) + labels), 2e-5)
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
