"""Co-star network analysis. Cast lists are never truncated, regardless of size."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, desc

from martflow.model.films import get_current_casts
from martflow.operators.communities import detect_communities
from martflow.operators.memberships import (
    get_memberships,
    page_rank,
    shortest_path_lengths,
)
from martflow.operators.partners import count_partners, find_repeated_partners
from martflow.operators.similarity import find_similar_sets
from martflow.session import run_concurrently
from martflow.sources.inputs import read_input
from martflow.sources.scratch import materialize

PAGE_RANK_ITERATIONS = 20
DAMPING = 0.85
MIN_CAST_SIZE = 5
MIN_JACCARD = Fraction(1, 2)


def costar_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find all pairs of actors who appear together in at least two films."""
    pairs = find_repeated_partners(_read_cast_members(spark, source))
    return pairs.toDF("person_a", "person_b", "shared_films", "films_a", "films_b")


def actor_separation(spark: SparkSession, source: str) -> DataFrame:
    """Compute degrees of separation from the actor with the most films; null if unreachable."""
    casts = materialize(_read_casts(spark, source))
    films_per_actor = get_memberships(casts).groupBy("member").count()
    top_actor = films_per_actor.orderBy(desc("count"), "member").limit(1)
    return shortest_path_lengths(casts, top_actor).toDF("person_id", "degrees")


def person_influence(spark: SparkSession, source: str) -> DataFrame:
    """Compute each actor's co-star count and weighted PageRank in the co-star graph."""
    members = _read_cast_members(spark, source)
    costar_counts, scores = run_concurrently(
        spark,
        lambda: materialize(count_partners(members)),
        lambda: page_rank(members, PAGE_RANK_ITERATIONS, DAMPING),
    )
    return costar_counts.join(scores, "member").toDF("person_id", "costars", "score")


def collaboration_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities of actors whose repeat collaborations are mostly with each other."""
    edges = find_repeated_partners(_read_cast_members(spark, source)).select(
        "a", "b", "shared"
    )
    return detect_communities(edges).toDF("person_id", "link_weight", "community_id")


def similar_films_by_cast(
    spark: SparkSession, source: str, threshold: Fraction = MIN_JACCARD
) -> DataFrame:
    """Find all pairs of films whose casts have a Jaccard similarity of at least ``threshold``.

    Films with fewer than five actors are excluded.
    """
    casts = _read_casts(spark, source).filter(array_size("members") >= MIN_CAST_SIZE)
    pairs = find_similar_sets(casts, "group", "members", threshold)
    return pairs.selectExpr(
        "a AS film_a", "b AS film_b", "bigint(shared) AS shared", "jaccard"
    )


def _read_casts(spark: SparkSession, source: str) -> DataFrame:
    return get_current_casts(read_input(spark, source, "film_credits")).toDF(
        "group", "members"
    )


def _read_cast_members(spark: SparkSession, source: str) -> DataFrame:
    return materialize(get_memberships(_read_casts(spark, source)))
