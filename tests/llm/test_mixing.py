"""Tests for data mixing: target allocation, block sizes, epochs and source interleaving."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from martflow.llm import mixing
from martflow.llm.queries import compute_mix_targets
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.llm.corpus import with_clashing_columns
from tests.probes import NO_BROADCASTS, get_physical_plan, settings

SIZES_SCHEMA = "doc_id long, source string, size long"
BLOCK_SIZE = 50


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    total_weight = sum(weights.values())
    allocations = {
        source: budget * weight / total_weight for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in allocations
        if allocations[source] > 2 * sizes[source]
    }
    if not capped:
        return allocations
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | reference_budget_allocation(
        sizes, remaining_weights, budget - sum(capped.values())
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(0)
    sources = random.choices(
        ["B", "a", "b", "c", "é", "𝒳", None], [1, 9, 3, 2, 1, 4, 2], k=900
    )
    size_rows = [
        (doc_id, source, random.randint(0, 120))
        for doc_id, source in enumerate(sources)
    ]
    return [*size_rows, (900, "a", 5_000), (901, "\uffee", 0)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    sizes_df = make_df(spark, SIZES_SCHEMA, rows)
    targets_df = compute_mix_targets(sizes_df)
    return (
        sizes_df,
        targets_df,
        mixing.schedule_mix(sizes_df, targets_df, block_size=BLOCK_SIZE),
    )


def test_redistributes_budget_until_no_source_exceeds_two_epochs(rows, mix):
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    weights = dict(zip(["B", "a", "b", "c", "é", "\uffee", "𝒳", None], [5, 2, 1] * 3))
    expected = reference_budget_allocation(sizes, weights, 1.5 * sizes.total())
    assert dict(collect_sorted(mix[1], "source", "target")) == pytest.approx(expected)


def test_sources_meet_targets_and_complete_epochs_in_order(mix):
    sampled_words, targets = Counter(), {}
    for _, size, source_size, target, num_words, source in collect_sorted(
        mixing.count_sampled_words(*mix)
    ):
        full_epochs = int(target // (source_size or 1))
        assert full_epochs * size <= num_words <= min(full_epochs + 1, 2) * size
        sampled_words[source] += num_words
        targets[source] = target
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_schedule_has_equal_blocks_and_every_prefix_preserves_source_proportions(mix):
    slots = defaultdict(list)
    for slot, position, source, length in collect_sorted(
        mix[2], "slot", "position", "source", "length"
    ):
        assert position == sum(slots[slot, source])
        slots[slot, source].append(length)
    assert len({slot for slot, _ in slots}) == len(slots)
    last_slot = {source: slot for slot, source in slots}
    assert {
        sum(sizes)
        for (slot, source), sizes in slots.items()
        if slot < last_slot[source]
    } == {BLOCK_SIZE}
    for source, num_blocks in Counter(source for _, source in slots).items():
        running_counts = enumerate(
            accumulate(slot_source == source for _, slot_source in slots), 1
        )
        assert (
            max(
                abs(count - prefix_len * num_blocks / len(slots))
                for prefix_len, count in running_counts
            )
            < 5
        )


def test_schedule_depends_on_seed_but_not_partitioning(spark, mix):
    sizes_df, targets_df, schedule_df = mix
    expected = collect_sorted(schedule_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "23", **NO_BROADCASTS}):
        rerun_df = mixing.schedule_mix(
            sizes_df.repartition(5), targets_df, block_size=BLOCK_SIZE
        )
        assert collect_sorted(rerun_df) == expected
        assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(rerun_df))
    assert (
        collect_sorted(
            mixing.schedule_mix(sizes_df, targets_df, block_size=BLOCK_SIZE, seed=1)
        )
        != expected
    )


def test_handles_edge_case_documents_and_sources_without_weights(spark):
    rows = [
        (1, None, "a\tb\x0bc\xa0d"),
        (1, None, "a\tb\x0bc\xa0d"),
        (2, None, None),
        (None, None, "nameless"),
        (3, "unwanted", "x y"),
        (4, "books", "w " * 100_000),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    assert collect_sorted(sizes_df, "doc_id", "size") == [
        (1, 3),
        (2, 0),
        (3, 2),
        (4, 100_000),
    ]
    weight = mixing.weights_by_source({None: 0.1, "books": 0.7})
    targets_df = mixing.compute_source_targets(sizes_df, weight, share=9, max_epochs=2)
    mixed_df = mixing.build_mixed_documents(
        docs_df, mixing.schedule_mix(sizes_df, targets_df)
    )
    expected = [(1, 0, 3), (1, 1, 3), (4, 0, 100_000), (4, 1, 100_000)]
    assert collect_sorted(mixed_df, "doc_id", "epoch", "taken") == expected
