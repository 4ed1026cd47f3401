"""Tests for suffix-array decontamination, validated against a brute-force search."""

from __future__ import annotations

from itertools import product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm import ids
from martflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    get_longest_matches,
    build_suffix_array,
)
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.llm.corpus import make_documents_df, prose, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{i}" for i in range(20))


def brute_force_matches(
    words: list[str], items: list[list[str]], window: int
) -> list[tuple]:
    """Return (start, length, item ID) for matches not contained in an earlier match of that item."""
    matches, last_match_ends = [], [0] * len(items)
    for start, (item_id, item) in product(range(len(words)), enumerate(items)):
        lengths = (
            len(commonprefix([words[start:], item[offset:]]))
            for offset in range(len(item))
        )
        length = max(lengths, default=0)
        if (
            length >= min(window, len(item)) > 0
            and start + length > last_match_ends[item_id]
        ):
            matches.append((start, length, item_id))
            last_match_ends[item_id] = start + length
    return sorted(matches)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols), len(symbols)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 150}])
def test_finds_all_maximal_matches_regardless_of_shard_and_block_size(spark, sizes):
    random = Random(0)
    texts = [
        random.choices("abc", [6, 3, 1], k=random.randint(0, 80)) for _ in range(120)
    ]
    items = [random.choices("abcd", [6, 3, 1, 1], k=length) for length in range(20)] + [
        ["a"] * 12
    ]
    result_df = find_contamination(
        with_clashing_columns(make_documents_df(spark, map(" ".join, texts))),
        with_clashing_columns(
            make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
        ),
        window=6,
        **sizes,
    )
    for row, words in zip(
        result_df.toArrow().sort_by("doc_id").to_pylist(), texts, strict=True
    ):
        expected, matches = brute_force_matches(words, items, 6), [
            (*m.values(),) for m in row["matches"]
        ]
        assert [match[:3] for match in matches] == expected
        for start, length, item_id, item_start in matches:
            assert words[start:][:length] == items[item_id][item_start:][:length]
        matched_positions = {
            pos for start, length, _ in expected for pos in range(start, start + length)
        }
        assert (row["n_words"], row["n_hit"]) == (len(words), len(matched_positions))
        assert row["item_ids"] == sorted({item_id for *_, item_id in expected})


def test_five_percent_overlap_is_contaminated_regardless_of_position(spark):
    random = Random(0)
    window = " ".join(QUESTION.split()[3:16])
    texts = [
        f"{prose(random, 247)} {window.upper().replace(' ', ',_')}",
        f"{prose(random, 248)} {window}",
        f"{prose(random, 200_000)} {QUESTION}",
        window.partition(" ")[2],
        "Été, short",
        "été short",
        "?!",
        None,
    ]
    items = [(1, QUESTION), (1, QUESTION), (None, "Été short"), (3, ""), (4, None)]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            result_df, "doc_id", "n_hit", "item_ids", "contaminated"
        )
    ] == [
        (13, [1], True),
        (13, [1], False),
        (20, [1], False),
        (0, [], False),
        (2, [None], True),
        *[(0, [], False)] * 3,
    ]
    assert collect_sorted(get_longest_matches(result_df)) == [
        (None, 1, 2, 4, 0, 0),
        (1, 3, 20, 2, 200_000, 0),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_df(
        spark, "doc_id long, text string", [(1, QUESTION[:29]), (2, QUESTION[29:])]
    )
    result_df = find_contamination(
        docs_df.coalesce(1), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    assert collect_sorted(result_df, "n_words", "n_hit") == [(10, 0), (10, 0)]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(
    spark, as_if_large, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(ids, "BROADCAST_KEYS", broadcast_keys)
    clean_rows = [(None, "fine"), (1, "fine"), (2, None), (2, None)]
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [*clean_rows, (None, QUESTION), (1, QUESTION)],
    )
    docs_df = with_clashing_columns(docs_df)
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]))
    assert (
        clean_df.columns == docs_df.columns
        and collect_sorted(clean_df, "doc_id", "text") == clean_rows
    )
    assert drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count() == 6
