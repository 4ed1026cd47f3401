"""Compare skew-safe operators with brute-force results on synthetic data with hot keys and typos."""

from __future__ import annotations

import statistics
from datetime import timedelta
from itertools import accumulate, groupby, product
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import spark_partition_id

from martflow.operators.fuzzy import MAX_EDITS, find_closest_matches
from martflow.operators.joins import KeySkewStats, repeated_skew_join, skew_join
from martflow.operators.median import exact_median
from martflow.operators.running import with_running_max
from martflow.operators.runs import build_version_history
from martflow.operators.sessions import merge_sessions
from tests.comparison import collect_sorted
from tests.inputs import at_minute, make_df
from tests.probes import get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_keys(
    rng: Random, num_rows: int, others: int = 60
) -> list[int | None]:
    """Generate random keys where about a third are 0 and a few are null."""
    weights = [others / 2, 2, *[1] * (others - 1)]
    return rng.choices([0, None, *range(1, others)], weights, k=num_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left = make_df(
        spark, "row int, key int", enumerate(generate_skewed_keys(Random(1), 300))
    )
    right = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    joined_df = skew_join(left, right, ["key"], how, spread_by=["row"])
    assert collect_sorted(joined_df) == collect_sorted(left.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        left = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
        joined_df = skew_join(
            left, left.groupBy("key").count(), ["key"], "inner", spread_by=["id"]
        )
        partition_sizes = collect_sorted(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert KeySkewStats(left, "id").is_even()
    assert max(partition_sizes) < (60_000 / 6,)


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 0, nullif(id, 1))"])
def test_repeated_join_shuffles_only_right_side(spark, key):
    left = spark.range(6_000).selectExpr("id AS row", f"{key} AS key")
    with repeated_skew_join(left, ["key"], "inner", spread_by=["row"]) as join:
        for step in (2, 5):
            right = spark.range(0, 100, step).toDF("key")
            assert collect_sorted(join(right)) == collect_sorted(
                left.join(right, "key")
            )
        assert get_physical_plan(join(right)).count("ENSURE_REQUIREMENTS") == 1
    assert "InMemoryRelation" not in get_physical_plan(join(right))


def test_median_is_exact_with_low_sketch_accuracy(spark):
    rng = Random(2)
    values = (
        rng.choice([None, 1.0, rng.random(), rng.gauss(0, 9)]) for _ in range(3000)
    )
    rows = list(zip(generate_skewed_keys(rng, 3000, others=30), values))
    expected = {
        key: statistics.median(v for k, v in rows if k == key and v is not None)
        for key in dict(rows)
    }
    result_df = exact_median(
        make_df(spark, "key int, value double", rows), "key", "value", accuracy=20
    )
    assert dict(collect_sorted(result_df)) == pytest.approx(expected)


def test_running_max_carries_across_block_boundaries(spark):
    rng = Random(3)
    numbers = sorted(rng.sample(range(-500, 500), 300))
    rows = [
        (key, number, number + rng.randrange(90)) for key in "ab" for number in numbers
    ]
    expected = [
        *accumulate((value for *_, value in rows[:300]), max),
        *accumulate((value for *_, value in rows[300:]), max),
    ]
    input_df = make_df(spark, "key string, number bigint, value int", rows)
    result_df = with_running_max(input_df, "key", "number", "value", block_bits=3)
    assert [row[-1] for row in collect_sorted(result_df)] == expected


def test_version_history_matches_brute_force_for_hot_and_regular_keys(spark):
    rng = Random(4)
    rows = [
        (
            key,
            at_minute(rng.randrange(400) / 2),
            landing_id,
            rng.choice(["a"] * 8 + ["b", None]),
        )
        for landing_id, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    expected = []
    for key in sorted({row[0] for row in rows} - {None}):
        timeline = {
            time: value for _, time, _, value in sorted(r for r in rows if r[0] == key)
        }
        starts = [next(times) for _, times in groupby(timeline, timeline.get)]
        periods = enumerate(zip(starts, [*starts[1:], None]), 1)
        expected += [
            (key, n, start, end, timeline[start]) for n, (start, end) in periods
        ]
    input_df = make_df(
        spark, "key int, fetched_at timestamp_ntz, landing_id int, title string", rows
    )
    assert collect_sorted(build_version_history(input_df, "key", ["title"])) == expected


def test_incremental_sessionization_matches_brute_force(spark):
    rng, gap = Random(5), timedelta(minutes=10)
    events = [
        (key or 0, at_minute(rng.randrange(900)))
        for key in generate_skewed_keys(rng, 300, others=4)
    ]
    expected = []
    for key, time in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    schema = "key int, first_at timestamp_ntz, last_at timestamp_ntz, events bigint"
    first_batch, second_batch = (
        make_df(spark, schema, [(key, time, time, 1) for key, time in batch])
        for batch in (events[:200], events[200:])
    )
    sessions = merge_sessions(first_batch, "key", gap, ["events"])
    assert (
        collect_sorted(
            merge_sessions(sessions.union(second_batch), "key", gap, ["events"])
        )
        == expected
    )


def edit_distance(left: str, right: str) -> int:
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_costs[j] + (left_char != right_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


@pytest.mark.parametrize("max_rivals", [1, 10_000], ids=["crowded", "sparse"])
def test_fuzzy_matching_agrees_with_brute_force(spark, max_rivals):
    rng = Random(6)
    texts = ["".join(rng.choices("abéè🎬 ", k=rng.randrange(16))) for _ in range(120)]
    candidates = [(match_id % 2, text, match_id) for match_id, text in enumerate(texts)]

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randrange(2) :]
        return text

    probes = sorted({(block, add_typos(text)) for block, text, _ in candidates * 2})
    closest_matches = (
        (
            block,
            probe,
            *min((edit_distance(probe, t), n) for b, t, n in candidates if b == block),
        )
        for block, probe in probes
    )
    result_df = find_closest_matches(
        make_df(spark, "block int, probe string", [*probes, (None, "a"), (0, None)]),
        make_df(
            spark, "block int, text string, match int", [*candidates, (None, "a", -1)]
        ),
        max_rivals,
    )
    assert collect_sorted(result_df) == [
        row for row in closest_matches if row[2] <= MAX_EDITS
    ]


def test_fuzzy_matching_finds_all_two_edit_variants_at_every_length(spark):
    def generate_edits(text: str) -> set[str]:
        operations = product(range(len(text) + 1), ["", "#"], [0, 1])
        return {
            text[:pos] + inserted + text[pos + removed :]
            for pos, inserted, removed in operations
        }

    candidates = [(length, ascii_lowercase[:length], 0) for length in range(18)]
    probes = {
        (block, edit2)
        for block, text, _ in candidates
        for edit1 in generate_edits(text)
        for edit2 in generate_edits(edit1)
    }
    result_df = find_closest_matches(
        make_df(spark, "block int, probe string", probes),
        make_df(spark, "block int, text string, match int", candidates),
    )
    assert collect_sorted(result_df, "block", "probe") == sorted(probes)
