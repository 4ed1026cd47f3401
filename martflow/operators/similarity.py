"""An exact Jaccard similarity self-join using prefix, length and positional filters.

With members ordered by ascending frequency, two similar sets must share a member in their prefixes.
Frequent members sort last, so they rarely generate candidate pairs. See Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", WWW 2008.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    count,
    desc,
    expr,
    least,
    row_number,
)

from martflow.operators.joins import KeySkewStats, skew_join, skew_join_materialized
from martflow.operators.memberships import get_memberships
from martflow.sources.scratch import materialize


def find_similar_sets(
    df: DataFrame, key: str, members_col: str, threshold: Fraction
) -> DataFrame:
    """Return all key pairs ``a`` < ``b`` with a Jaccard similarity of at least ``threshold``.

    Each pair has its intersection size ``shared`` and its similarity ``jaccard``. ``members_col``
    must be a sorted, non-empty array without duplicates. Identical sets are deduplicated for the
    search and expanded back to their keys in the result.
    """
    keyed_sets = materialize(
        df.select(col(key).alias("owner"), col(members_col).alias("members"))
    )
    sets = materialize(
        keyed_sets.groupBy("members").agg(
            F.min("owner").alias("set"), count("*").alias("owners")
        )
    )
    identical_pairs = sets.filter("owners > 1").selectExpr(
        "set AS set_a", "set AS set_b", "size(members) AS shared", "1.0D AS jaccard"
    )
    pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(sets, threshold), sets, threshold
    ).union(identical_pairs)
    set_keys = skew_join_materialized(
        keyed_sets, sets, ["members"], "inner", spread_by=["owner"]
    )
    return _expand_to_key_pairs(pairs, materialize(set_keys.select("set", "owner")))


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return (
        numerator.cast("bigint") * threshold.denominator
        >= denominator.cast("bigint") * threshold.numerator
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's rarest members with ``room``, the length of the suffix starting there.

    ``room`` is an upper bound on the overlap of two sets whose rarest shared member is this one.
    """
    memberships = get_memberships(sets.withColumnRenamed("set", "group"))
    shared_member_counts = memberships.groupBy("member").count().filter("count > 1")
    frequency_window = Window.partitionBy("group").orderBy(
        desc("count"), desc("member")
    )
    return (
        skew_join_materialized(
            memberships, shared_member_counts, ["member"], "inner", spread_by=["group"]
        )
        .select(
            "member", "size", "group", row_number().over(frequency_window).alias("room")
        )
        .filter(_meets_threshold(col("room"), col("size"), threshold))
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct sets that pass the prefix and positional filters."""
    prefixes = materialize(_build_prefix_index(sets, threshold))
    min_overlap_ratio = threshold / (1 + threshold)
    # The overlap must cover a larger fraction of the smaller set, so its prefix is shorter.
    short_prefixes = prefixes.filter(
        _meets_threshold(col("room"), 2 * col("size"), min_overlap_ratio)
    )
    smaller = short_prefixes.toDF("member", "size_a", "set_a", "room_a")
    larger = prefixes.toDF("member", "size_b", "set_b", "room_b")
    return (
        skew_join_materialized(
            smaller, larger, ["member"], "inner", spread_by=["set_a"]
        )
        .filter("(size_a, set_a) < (size_b, set_b)")
        .filter(
            _meets_threshold(
                least("room_a", "room_b"), expr("size_a + size_b"), min_overlap_ratio
            )
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = materialized = materialize(candidates)
    for side in "ab":
        key = f"set_{side}"
        members = sets.select("set", "members").toDF(key, f"members_{side}")
        skew_stats = KeySkewStats(materialized, key)
        pairs = skew_join(
            pairs,
            members,
            [key],
            "inner",
            spread_by=materialized.columns,
            census=skew_stats,
        )
    intersection_size = array_size(array_intersect("members_a", "members_b"))
    union_size = array_size("members_a") + array_size("members_b") - col("shared")
    return (
        pairs.withColumn("shared", intersection_size)
        .filter(_meets_threshold(col("shared"), union_size, threshold))
        .select(
            "set_a", "set_b", "shared", (col("shared") / union_size).alias("jaccard")
        )
    )


def _expand_to_key_pairs(pairs: DataFrame, set_keys: DataFrame) -> DataFrame:
    keys_a = set_keys.toDF("set_a", "first")
    keys_b = set_keys.toDF("set_b", "second")
    with_keys_a = skew_join_materialized(
        keys_a, pairs, ["set_a"], "inner", spread_by=["first"]
    )
    return (
        skew_join(with_keys_a, keys_b, ["set_b"], "inner", spread_by=["first"])
        .filter("set_a != set_b OR first < second")
        .selectExpr(
            "least(first, second) a", "greatest(first, second) b", "shared", "jaccard"
        )
    )
