"""Tests for MinHash deduplication, validated against all-pairs Jaccard similarity."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from martflow.llm import groups, minhash
from martflow.llm.minhash import drop_near_duplicates, find_near_duplicate_texts
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.llm.corpus import (
    spy_on_tile_row_counts,
    make_documents_df,
    replace_random_words,
    prose,
    reference_connected_components,
    with_clashing_columns,
)


def brute_force_dedup(
    texts: list[str | None], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    )
    roots = reference_connected_components(len(shingle_sets), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 80), (3, 70)])
def test_matches_brute_force_near_threshold_across_text_lengths(
    spark, as_if_large, width, percent
):
    random, texts = Random(width), []
    for num_words in [*range(1, 90), *range(90, 900, 9)]:
        original = prose(random, num_words)
        edits_at_threshold = num_words * (100 - percent) // ((100 + percent) * width)
        num_edits = min(num_words, edits_at_threshold + random.randint(0, 1))
        truncated = " ".join(
            original.split()[: num_words * percent // 100 + random.randint(0, 2)]
        )
        texts += [
            original,
            replace_random_words(random, original, num_edits),
            truncated,
        ]
    docs_df = make_documents_df(spark, texts)
    result_df = find_near_duplicate_texts(
        docs_df, shingle_words=width, threshold=percent / 100
    )
    expected = brute_force_dedup(texts, width, percent)
    assert collect_sorted(result_df) == expected
    assert 100 < sum(not is_kept for *_, is_kept in expected) < 330


def test_matches_brute_force_with_large_clusters_and_shared_passage(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 16)
    random = Random(1)
    base_text, shared_passage, chained_text = (prose(random, 120) for _ in range(3))
    texts = [base_text] * 50 + [
        replace_random_words(random, base_text, random.randint(1, 9))
        for _ in range(200)
    ]
    texts += [
        f"{shared_passage} {prose(random, random.randint(12, 60))}" for _ in range(200)
    ]
    texts += [
        chained_text := replace_random_words(random, chained_text, 6) for _ in range(60)
    ]
    random.shuffle(texts)
    result_df = find_near_duplicate_texts(
        make_documents_df(spark, texts), shingle_words=2
    )
    assert collect_sorted(result_df) == brute_force_dedup(texts, 2)


def test_resolves_near_duplicates_and_templated_texts_without_tiling(
    spark, monkeypatch
):
    tile_row_counts = spy_on_tile_row_counts(minhash, monkeypatch)
    random = Random(3)
    base_text = prose(random, 200)
    template = prose(random, 150, "st")
    texts = [replace_random_words(random, base_text, 1) for _ in range(4_000)]
    texts += [f"{template} {prose(random, 50)}" for _ in range(4_000)]
    deduped_df = find_near_duplicate_texts(make_documents_df(spark, texts)).filter(
        "kept"
    )
    assert collect_sorted(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (0, *range(4_000, 8_000))
    ] and tile_row_counts == [0]


def test_handles_edge_case_and_very_long_texts(spark):
    random = Random(2)
    prefix = prose(random, 100_000)
    suffix = prose(random, 100_000, "st")
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x0bB",
        "a a a a",
    ]
    texts += [
        prefix,
        f"{prefix} {suffix}",
        replace_random_words(random, f"{prefix} {suffix}", 1_000),
    ]
    assert collect_sorted(
        find_near_duplicate_texts(make_documents_df(spark, texts))
    ) == brute_force_dedup(texts, 5)


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    rows = [(2, "a b"), (2, "a b"), (3, "A  b"), (None, "a b"), (4, None), (5, None)]
    docs_df = with_clashing_columns(make_df(spark, "doc_id long, text string", rows))
    deduped_df = drop_near_duplicates(docs_df.select(docs_df.columns[::-1]))
    assert deduped_df.columns == docs_df.columns[::-1]
    assert collect_sorted(deduped_df, "doc_id", "size") == [
        (None, "?"),
        (2, "?"),
        (4, "?"),
        (5, "?"),
    ]


def test_rejects_threshold_too_low_for_sketches(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_texts(make_documents_df(spark, ["a"]), threshold=0.3)


def test_connected_components_merge_across_task_batches(spark, monkeypatch):
    monkeypatch.setattr(groups, "LINKS_PER_TASK", 100)
    edges = np.random.default_rng(0).integers(400, size=(300, 2)).tolist()
    components_df = groups.compute_components(
        make_df(spark, "one long, other long", edges).repartition(3)
    )
    roots = reference_connected_components(400, edges)
    assert collect_sorted(components_df) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
