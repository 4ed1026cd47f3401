"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

A few words can make a long text toxic while barely affecting its cosine similarity. Vectors are
therefore restricted to terms associated with toxicity, selected by a likelihood-ratio test.
Examples are stored in an inverted index that records each term's maximum weight per block of
examples. A search scans blocks in descending order of their cosine upper bound, and stops when no
other block can change its result (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
Indexes", SIGIR 2011).
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count_if,
    explode_outer,
    expr,
    inline_outer,
    least,
    lit,
    log,
    size,
    when,
)

from martflow.llm.arrays import (
    group_into_lists,
    count_pairs,
    find_indices,
    concat_ranges,
    make_struct_array,
)
from martflow.llm.examples import filter_binary_labels, sample_labelled_examples
from martflow.llm.optimize import Calibration, calibrate
from martflow.llm.texts import split_letter_words, map_texts
from martflow.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERM_COUNT_PER_EXAMPLE = 3
PRIOR_WORDS = 100
EXAMPLES_PER_BLOCK = 64
CALIBRATION_EXAMPLES = 4_000

_BAG_OF_WORDS_SCHEMA = "n_words long, terms array<struct<term: long, count: long>>"
_RESULT_SCHEMA = """
    score double, terms array<string>,
    neighbours array<struct<doc_id: long, label: int, cosine: double>>
"""


class BlockMaxIndex:
    """Inverted index of sparse vectors. A run is one term's postings within one block of vectors."""

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        sort_order = np.lexsort((rows, terms))
        self.rows = rows[sort_order]
        self.weights = weights[sort_order]
        self.run_terms, self.run_blocks, self.run_sizes = count_pairs(
            terms, rows // EXAMPLES_PER_BLOCK
        )
        self.run_starts = np.cumsum(self.run_sizes) - self.run_sizes
        self.run_maxima = np.maximum.reduceat(self.weights, self.run_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows and their positive dot products, breaking ties by lowest row."""
        starts = self.run_terms.searchsorted(terms)
        counts = self.run_terms.searchsorted(terms, "right") - starts
        runs = concat_ranges(starts, counts)
        weights = np.repeat(weights, counts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, weights * self.run_maxima[runs])
        block_ranks = np.argsort(np.argsort(-upper_bounds))[blocks]
        rows = np.zeros(0, int)
        scores = np.zeros(0)
        threshold = 0.0
        n_scanned = 0
        while (
            is_candidate := (block_ranks >= n_scanned)
            & (upper_bounds[blocks] >= threshold)
        ).any():
            n_scanned = 4 * n_scanned + 4
            in_batch = is_candidate & (block_ranks < n_scanned)
            sizes = self.run_sizes[runs[in_batch]]
            postings = concat_ranges(self.run_starts[runs[in_batch]], sizes)
            batch_rows, inverse = np.unique(self.rows[postings], return_inverse=True)
            batch_scores = np.bincount(
                inverse, np.repeat(weights[in_batch], sizes) * self.weights[postings]
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            threshold = scores[-1] if len(top_k) == k else 0.0
        return rows, scores


class ToxicityModel(NamedTuple):
    """The discriminative terms and their IDF, the indexed examples, and the score calibration."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    min_evidence: float = 10.83,
    min_lift: float = 8.0,
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled texts, totalling at most ``max_bytes``.

    ``documents`` has ``doc_id`` and ``text``. ``labels`` has ``doc_id`` and ``label``, which is 1
    for toxic and 0 for non-toxic; other labels are ignored. Terms are words and their stems. A term
    is selected if it is over ``min_lift`` times as dense in toxic examples as in non-toxic ones,
    with a G statistic of at least ``min_evidence`` (by default, 0.1% significance). IDF is computed
    over all ``documents``. Without toxic examples, every text scores below 0.5.
    """
    labels = filter_binary_labels(labels)
    sampled = materialize(
        sample_labelled_examples(documents, labels, max_examples, max_bytes)
    )
    terms = _select_discriminative_terms(sampled, min_evidence, min_lift)
    bag = map_texts(
        lambda texts: _build_bags_of_words(texts, terms)[0],
        "text",
        _BAG_OF_WORDS_SCHEMA,
    ).alias("bag")
    idf = _compute_idf(documents.select(bag), len(terms))

    examples = sampled.select(
        col("doc_id").cast("long"), "label", "draw", "weight", bag
    )
    # Cluster similar examples into the same block to tighten the block-max upper bounds.
    top_term = expr(
        "array_max(transform(bag.terms, t -> struct(t.count, t.term))).term"
    )
    examples = examples.withColumns(
        {"main": top_term, "breadth": size("bag.terms")}
    ).toArrow()
    examples = examples.sort_by(
        [(key, "ascending") for key in ("main", "breadth", "draw", "label")]
    )
    bags = examples["bag"].combine_chunks()
    example_labels = examples["label"].to_numpy()
    index = BlockMaxIndex(*_build_tfidf_vectors(bags, idf))
    ids = examples["doc_id"].to_numpy()
    model = ToxicityModel(
        terms, idf, index, ids, example_labels, neighbours, Calibration(0, -np.inf)
    )
    if not len(examples):
        return model
    calibration_rows = np.random.default_rng(0).permutation(len(examples))[
        :CALIBRATION_EXAMPLES
    ]
    votes, _ = _compute_knn_votes(
        model, bags.take(calibration_rows), own_rows=calibration_rows
    )
    weights = examples["weight"].to_numpy()[calibration_rows]
    return model._replace(
        calibration=calibrate(votes, example_labels[calibration_rows], weights)
    )


def toxicity_of(model: ToxicityModel, text: Column | str) -> Column:
    """Return a struct of ``score``, the probability that the full text is toxic, and its evidence.

    The evidence is the text's discriminative ``terms`` and its ``neighbours``, nearest first, with
    deterministic tie-breaking. A text without such terms (e.g. null or empty) has no neighbours
    and gets the score of the examples that had none. The result depends only on the text.
    """
    return map_texts(partial(_score_batch, model), text, _RESULT_SCHEMA)


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    bags, _ = _build_bags_of_words(texts, model.terms)
    votes, neighbours = _compute_knn_votes(model, bags)
    terms = _decode_bags(bags, model.terms).field("term")
    return make_struct_array(
        score=model.calibration.probability(votes), terms=terms, neighbours=neighbours
    )


def _compute_knn_votes(
    model: ToxicityModel, bags: pa.StructArray, own_rows: np.ndarray | None = None
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's toxicity vote and neighbours, excluding self-matches in ``own_rows``.

    Neighbour votes are weighted by cosine similarity. One extra non-toxic vote of weight 1 acts as
    a prior, so a few distant neighbours can't decide the result. The toxic vote share is scaled by
    the density of discriminative terms, so an isolated word doesn't flag a long document.
    """
    text_indices, terms, weights = _build_tfidf_vectors(bags, model.idf)
    offsets = text_indices.searchsorted(np.arange(len(bags) + 1))
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for i in np.flatnonzero(np.diff(offsets)):
        span = slice(offsets[i], offsets[i + 1])
        own_row = -1 if own_rows is None else own_rows[i]
        rows, cosines = model.index.nearest(
            terms[span], weights[span], model.neighbours + 1
        )
        top_k = np.flatnonzero(rows != own_row)[: model.neighbours]
        matches.append((np.full(len(top_k), i), rows[top_k], cosines[top_k]))
    query_indices, rows, cosines = map(np.concatenate, zip(*matches))
    toxic_votes, total_votes = (
        np.bincount(query_indices, cosines * mask, len(bags))
        for mask in (model.labels[rows], 1)
    )
    term_counts = np.bincount(
        text_indices, bags.field("terms").flatten().field("count"), len(bags)
    )
    density = term_counts / np.maximum(bags.field("n_words"), 1)
    neighbours = make_struct_array(
        doc_id=model.ids[rows], label=model.labels[rows], cosine=cosines
    )
    return np.sqrt(toxic_votes / (total_votes + 1) * density), group_into_lists(
        query_indices, neighbours, len(bags)
    )


def _build_bags_of_words(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.StructArray, pa.Array]:
    """Return per-text counts of ``terms`` (default: all), and the vocabulary indexed by term id."""
    words = split_letter_words(texts)
    forms = [
        words.vocabulary,
        *(_prefix_stems(words.vocabulary, length) for length in STEM_LENGTHS),
    ]
    all_forms = pa.concat_arrays(forms)
    terms = all_forms.drop_null().unique() if terms is None else terms
    term_ids = (
        find_indices(all_forms, terms).reshape(len(forms), -1).take(words.codes, axis=1)
    )
    form_indices, positions = np.nonzero(term_ids >= 0)
    text_indices, matched_ids, counts = count_pairs(
        words.owners()[positions], term_ids[form_indices, positions]
    )
    term_counts = group_into_lists(
        text_indices, make_struct_array(term=matched_ids, count=counts), len(texts)
    )
    return make_struct_array(n_words=np.diff(words.offsets), terms=term_counts), terms


def _prefix_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` letters plus ``*``, or null if the word isn't longer."""
    stems = pc.utf8_replace_slice(words, length, 1 << 31, "*")
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _build_decoded_bags(texts: pa.Array) -> pa.StructArray:
    return _decode_bags(*_build_bags_of_words(texts))


def _decode_bags(bags: pa.StructArray, terms: pa.Array) -> pa.StructArray:
    """Decode each bag of words into parallel lists of term strings and counts."""
    term_lists = bags.field("terms")
    term_ids, counts = term_lists.flatten().flatten()
    to_lists = partial(pa.ListArray.from_arrays, term_lists.offsets)
    decoded_terms = to_lists(terms.take(term_ids))
    return make_struct_array(
        n_words=bags.field("n_words"), term=decoded_terms, count=to_lists(counts)
    )


def _build_tfidf_vectors(
    bags: pa.StructArray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalized TF-IDF vectors with sublinear TF, as rows, terms and weights."""
    term_lists = bags.field("terms")
    rows = term_lists.value_parent_indices().to_numpy()
    terms, counts = (column.to_numpy() for column in term_lists.flatten().flatten())
    weights = (1 + np.log(counts)) * idf[terms]
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _select_discriminative_terms(
    examples: DataFrame, min_evidence: float, min_lift: float
) -> pa.Array:
    """Return the sorted terms that are significantly overrepresented in toxic examples.

    A term must occur in at least two toxic examples. The G-test caps its count per example at
    ``MAX_TERM_COUNT_PER_EXAMPLE`` to limit the effect of repetition.
    """
    example_counts = examples.agg(count_if(col("label") == 1), F.count("*")).first()
    toxic_trials, total_trials = (
        MAX_TERM_COUNT_PER_EXAMPLE * count for count in example_counts
    )
    bag = map_texts(
        _build_decoded_bags,
        "text",
        "n_words long, term array<string>, count array<long>",
    )
    label = col("label")
    capped_count = least("count", lit(MAX_TERM_COUNT_PER_EXAMPLE))
    density = col("count") / (col("n_words") + PRIOR_WORDS)
    toxic_hits = F.sum(label * capped_count)
    total_hits = F.sum(capped_count)
    alt_log_likelihood = _log_likelihood(toxic_hits, total_hits) + _log_likelihood(
        toxic_trials - toxic_hits, total_trials - total_hits
    )
    is_significant = (
        2 * (alt_log_likelihood - _log_likelihood(lit(toxic_trials), lit(total_trials)))
        >= min_evidence
    )
    toxic_density = F.sum(label * density)
    non_toxic_density = F.sum((1 - label) * density)
    exceeds_min_lift = (
        toxic_density * (total_trials - toxic_trials)
        > min_lift * non_toxic_density * toxic_trials
    )
    selected_terms = (
        examples.select("label", bag.alias("bag"))
        .select("label", "bag.*")
        .select("label", "n_words", inline_outer(arrays_zip("term", "count")))
        .groupBy("term")
        .agg((is_significant & exceeds_min_lift & (F.sum(label) > 1)).alias("telling"))
        .filter("telling")
    )
    return selected_terms.select("term").toArrow()["term"].combine_chunks().sort()


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of the trials at the maximum-likelihood success rate."""
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )


def _compute_idf(bags: DataFrame, terms: int) -> np.ndarray:
    """Compute each term's smoothed IDF. A sentinel term added to every bag counts the documents."""
    doc_terms = bags.select(
        explode_outer(array_append("bag.terms.term", terms)).alias("term")
    )
    term_counts = doc_terms.groupBy("term").count().toArrow()
    doc_freqs = np.bincount(term_counts["term"], term_counts["count"], terms + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
