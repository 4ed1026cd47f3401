"""Test the graph jobs on casts with hub actors, large ensembles, long chains and isolated nodes."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from martflow.operators import blocks, memberships, partners
from martflow.operators.components import connected_components
from martflow.operators.partners import MEMBERS_PER_TILE
from martflow.plans import network
from martflow.sources.scratch import materialize
from martflow.statements import get_equivalent_sql
from tests.comparison import assert_matches_sql, collect_sorted, run_sql
from tests.inputs import cast_of, make_df
from tests.probes import NO_BROADCASTS, settings, measure_shuffle_bytes


def test_costar_pairs_match_sql_when_large_casts_are_tiled(spark, source, as_if_large):
    large_cast = range(100, 100 + MEMBERS_PER_TILE + 50)
    casts = [
        large_cast,
        [*large_cast[40:], 1],
        [*large_cast[::9], 1, 2],
        [1, 2],
        [1, 1, 3],
        [4],
    ]
    path = source.add(film_credits=[cast_of(*film) for film in enumerate(casts)])
    assert_matches_sql(network.costar_pairs(spark, path), network.costar_pairs, path)


def test_actor_separation_traverses_entire_chain(spark, source, monkeypatch):
    monkeypatch.setattr(memberships, "LEVELS_PER_MERGE", 3)
    casts = [[0], [0], *pairwise(range(8)), [20, 21], []]
    path = source.add(film_credits=[cast_of(*film) for film in enumerate(casts)])
    expected = [*zip(range(8), range(8)), (20, None), (21, None)]
    assert collect_sorted(network.actor_separation(spark, path)) == expected


def test_actor_separation_materializes_only_reachable_nodes(spark, source, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(memberships, "materialize", materialize_and_count)
    casts = [[0], [0], *pairwise(range(4)), *([person] for person in range(100, 600))]
    network.actor_separation(
        spark, source.add(film_credits=[*map(cast_of, range(600), casts)])
    )
    assert sum(row_counts) == 5 + 4


def test_influence_matches_dense_page_rank(spark, source, as_if_large):
    rng = Random(3)
    casts = [{0, *rng.sample(range(1, 20), rng.randint(1, 5))} for _ in range(25)]
    casts += [{1, 20, 21, 22}, {1, 2, 20, 21, 22, 23, 24}, {1, 2, 23, 24}, {99}]
    people = sorted(set().union(*casts) - {99})
    incidence = np.array(
        [[person in cast for cast in casts] for person in people], float
    )
    adjacency = incidence @ incidence.T * (1 - np.eye(len(people)))
    scores = np.full(len(people), 1 / len(people))
    for _ in range(20):
        scores = 0.15 / len(people) + 0.85 * adjacency @ (
            scores / adjacency.sum(axis=0)
        )
    path = source.add(film_credits=[cast_of(*film) for film in enumerate(casts)])
    ids, costar_counts, actual_scores = zip(
        *collect_sorted(network.person_influence(spark, path))
    )
    assert (list(ids), list(costar_counts)) == (
        people,
        np.count_nonzero(adjacency, axis=0).tolist(),
    )
    assert actual_scores == pytest.approx(scores, rel=1e-12)


def test_influence_matches_sql_when_hub_and_large_cast_span_many_blocks(
    spark, source, monkeypatch
):
    monkeypatch.setattr(blocks, "MEMBERSHIPS_PER_BLOCK", 8)
    rng = Random(5)
    casts = [{0, *rng.sample(range(-9, 60), rng.randint(1, 5))} for _ in range(60)]
    casts += [range(40, 100), range(40, 100), [200, 1 << 40], [300]]
    path = source.add(film_credits=[cast_of(*film) for film in enumerate(casts)])
    assert_matches_sql(
        network.person_influence(spark, path), network.person_influence, path
    )


def test_page_rank_iteration_shuffles_at_most_two_values_per_membership(
    spark, as_if_large, monkeypatch
):
    shuffle_bytes = []

    def measure_and_materialize(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr(memberships, "materialize", measure_and_materialize)
    monkeypatch.setattr(blocks, "MEMBERSHIPS_PER_BLOCK", 4_000)
    memberships_df = spark.range(40_000).selectExpr(
        "id div 8 `group`", "8 size", "pmod(xxhash64(id), 2000) * 8 + id % 8 member"
    )
    memberships.page_rank(materialize(memberships_df), iterations=4, damping=0.85)
    assert 0 < sum(shuffle_bytes) / (4 * 40_000) <= 2 * 8


def test_count_partners_generates_no_pairs_for_identical_large_groups(
    spark, monkeypatch
):
    generate_pairs, pair_dfs = partners._meetings, []

    def record_pairs(prefixes):
        pair_dfs.append(generate_pairs(prefixes))
        return pair_dfs[-1]

    monkeypatch.setattr(partners, "_meetings", record_pairs)
    memberships_df = spark.range(40_000).selectExpr(
        "id % 2 `group`", "20000 size", "id div 2 member"
    )
    assert (
        collect_sorted(partners.count_partners(memberships_df), "partners")
        == [(19_999,)] * 20_000
    )
    assert pair_dfs[0].isEmpty()


def test_similar_films_finds_all_pairs_at_custom_threshold(spark, source):
    rng, threshold = Random(7), Fraction(2, 5)
    casts = [{0, *rng.sample(range(1, 22), rng.randint(3, 12))} for _ in range(70)]
    casts += casts[:5] * 2
    path = source.add(film_credits=[cast_of(*film) for film in enumerate(casts)])
    expected = [
        (film_a, film_b, len(cast_a & cast_b))
        for (film_a, cast_a), (film_b, cast_b) in combinations(enumerate(casts), 2)
        if min(len(cast_a), len(cast_b)) >= 5
        and Fraction(len(cast_a & cast_b), len(cast_a | cast_b)) >= threshold
    ]
    result_df = network.similar_films_by_cast(spark, path, threshold)
    assert collect_sorted(result_df, "film_a", "film_b", "shared") == expected


def test_connected_components_labels_long_random_chains_by_min_node(spark):
    nodes = Random(8).sample(range(-50, 1000), 120)
    chains = nodes[:100], nodes[100:]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [(2000, 2000)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_community_modularity_is_at_least_one_half(spark, medium_source):
    people = collect_sorted(network.collaboration_communities(spark, medium_source))
    pairs = run_sql(medium_source, get_equivalent_sql(network.costar_pairs)).to_pylist()
    community_of = {person: community for person, _, community in people}
    degrees = Counter()
    volumes = Counter()
    internal_weight = 0
    for pair in pairs:
        endpoints, weight = (pair["person_a"], pair["person_b"]), pair["shared_films"]
        internal_weight += (
            2 * weight * (community_of[endpoints[0]] == community_of[endpoints[1]])
        )
        for person in endpoints:
            degrees[person] += weight
            volumes[community_of[person]] += weight
    total = degrees.total()
    assert {person: weight for person, weight, _ in people} == degrees
    assert all(
        community_of[community] == community <= person
        for person, community in community_of.items()
    )
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        >= 0.5
    )


def test_communities_do_not_depend_on_partitioning_or_join_strategy(
    spark, small_source
):
    baseline = collect_sorted(network.collaboration_communities(spark, small_source))
    with settings(spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted(network.collaboration_communities(spark, small_source))
            == baseline
        )


def test_disconnected_cliques_form_separate_communities(spark, source, as_if_large):
    cliques = [range(0, 8), range(10, 18), range(20, 28)]
    casts = [*cliques, *cliques, [0, 10, 20]]
    path = source.add(film_credits=[cast_of(*film) for film in enumerate(casts)])
    actual = collect_sorted(network.collaboration_communities(spark, path))
    assert actual == [
        (person, 14, clique[0]) for clique in cliques for person in clique
    ]
