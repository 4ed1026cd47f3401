"""Exact co-membership queries using prefix filtering.

Two members are *partners* if they share a group. A member's *prefix* is all of its groups except
the largest. Candidate pairs are generated from prefixes only, and the largest group is checked with
a single membership lookup. A large group therefore generates no pairs among members for whom it is
the largest, and a member of a single group generates no candidates. See Chaudhuri, Ganti and
Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize

MEMBERS_PER_TILE = 256


def find_repeated_partners(memberships: DataFrame) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that share at least two groups.

    Each pair has the group counts ``shared``, ``groups_a`` and ``groups_b``. Such a pair shares at
    least one group within both prefixes. Outside them it can share only the smaller of the two
    members' largest groups.
    """
    a_largest_is_smaller = col("a.largest") < col("b.largest")
    candidates = (
        _meetings(materialize(_get_prefix_memberships(memberships)))
        .groupBy(
            col("a.member").alias("a"),
            col("b.member").alias("b"),
            col("a.groups").alias("groups_a"),
            col("b.groups").alias("groups_b"),
            least("a.largest", "b.largest")["group"].alias("group"),
            when(a_largest_is_smaller, col("b.member"))
            .otherwise(col("a.member"))
            .alias("member"),
        )
        .count()
    )
    shared_count = col("count") + col("size").isNotNull().cast("int")
    return (
        candidates.join(memberships, ["group", "member"], "left")
        .select("a", "b", shared_count.alias("shared"), "groups_a", "groups_b")
        .filter("shared > 1")
    )


def count_partners(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` and its number of distinct ``partners``.

    Counts the other members in each of its groups, then subtracts repeat co-occurrences. Members
    with identical groups form an equivalence class and are paired through one representative, so a
    large group that appears twice generates no pairs.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "group")).alias(f"hash{seed}") for seed in (1, 2)
    )
    profiles = materialize(
        memberships.groupBy("member").agg(
            struct(count("*").alias("groups"), *hashes).alias("profile"),
            F.sum(col("size") - 1).alias("meetings"),
        )
    )
    class_summary = struct(F.min("member").alias("first"), count("*").alias("twins"))
    classes = materialize(
        profiles.groupBy("profile", "meetings").agg(class_summary.alias("kind"))
    )
    representatives = classes.selectExpr("kind.first AS member", "kind")
    class_memberships = skew_join_materialized(
        memberships, representatives, ["member"], "inner", spread_by=["group"]
    )
    pairs = find_repeated_partners(
        materialize(class_memberships.selectExpr("group", "size", "kind AS member"))
    )
    base_counts = classes.selectExpr(
        "kind", "meetings - (kind.twins - 1) * (profile.groups - 1) AS partners"
    )
    corrections = pairs.selectExpr(
        "stack(2, a, (1 - shared) * b.twins, b, (1 - shared) * a.twins)"
    )
    class_counts = (
        base_counts.union(corrections)
        .groupBy("kind")
        .agg(F.sum("partners").alias("partners"))
    )
    profile_counts = classes.join(class_counts, "kind").select("profile", "partners")
    partner_counts = skew_join_materialized(
        profiles, profile_counts, ["profile"], "inner", spread_by=["member"]
    )
    return partner_counts.select("member", "partners")


def _get_prefix_memberships(memberships: DataFrame) -> DataFrame:
    """Return prefix memberships, with each member's ``groups`` count and ``largest`` group."""
    member_stats = (
        memberships.groupBy("member")
        .agg(
            count("*").alias("groups"), F.max(struct("size", "group")).alias("largest")
        )
        .filter("groups > 1")
    )
    with_stats = skew_join_materialized(
        memberships, member_stats, ["member"], "inner", spread_by=["group"]
    )
    return with_stats.filter("group != largest.group")


def _meetings(prefixes: DataFrame) -> DataFrame:
    """Return member pairs ``a`` < ``b`` per shared prefix group, salting large groups by tile."""
    member_stats = struct("member", "groups", "largest")
    num_tiles = ceil(col("size") / MEMBERS_PER_TILE)
    member_tile = pmod(xxhash64("member"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = prefixes.select("group", member_tile.alias("tile"), member_stats.alias("a"))
    right = prefixes.select("group", all_tiles.alias("tile"), member_stats.alias("b"))
    return left.join(right, ["group", "tile"]).filter("a.member < b.member")
