"""Exact nearest-match search within an edit distance of two, without an all-pairs comparison.

Each string is split into equal segments. Two edits affect at most two segments, so for some pair of
excluded segments the rest appear unchanged in the other string, offset by any insertions or
deletions. Joining on hashes of the remaining segments (*signatures*) finds every match with few
false positives. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011.

Any number of numbered strings ("Part 1", "Part 2", ...) can share a signature, so these fall back
to a join on deletion variants, formed by deleting up to two characters. This generates more rows
per string, but reference strings that differ only at the deleted positions can be deduplicated to
the preferred match before the join. See Bocek, Hunt and Stiller, "Fast Similarity Search in Large
Dictionaries", 2007.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from martflow.operators.joins import skew_join, skew_join_materialized
from martflow.sources.scratch import materialize
from martflow.sources.sizes import get_core_count, repartition_if_needed

MAX_EDITS = 2
NUM_SEGMENTS = 5
MAX_CANDIDATES = 32
REPARTITION_THRESHOLD_BYTES = 50_000

# Each variant holds two excluded segments and their length deltas. For adjacent segments only the
# sum of the deltas matters, and those variants also cover two edits within one segment.
_UNEDITED_VARIANTS = [
    (*segments, 0, 0) for segments in combinations(range(NUM_SEGMENTS), 2)
]
_EDITED_VARIANTS = [
    (first, second, *deltas)
    for first, second in combinations(range(NUM_SEGMENTS), 2)
    for deltas in (
        product(range(-2, 3), [0])
        if second == first + 1
        else product(range(-1, 2), repeat=2)
    )
]


def find_closest_matches(
    probes: DataFrame, reference: DataFrame, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Return ``block``, ``probe``, ``distance`` and ``match`` for each probe's closest match.

    ``probes`` has the columns ``block`` and ``probe``, and ``reference`` has ``block``, ``text``
    and ``match``. Strings are compared by code point, and only within the same block. Ties are
    broken by the smallest ``match``, and probes with no match within ``MAX_EDITS`` are omitted.
    Signatures shared by more than ``max_candidates`` reference strings fall back to deletion
    variants; this threshold doesn't affect the result.
    """
    probe_signatures = materialize(
        _explode_signatures(probes, "probe", _EDITED_VARIANTS)
    )
    candidates = materialize(
        _join_on_signature(
            _explode_signatures(reference, "text", _UNEDITED_VARIANTS),
            _distinct_signatures(probe_signatures),
        )
    )
    candidate_counts = candidates.groupBy("signature").agg(count("*").alias("rivals"))
    matched_probes = materialize(_join_on_signature(probe_signatures, candidate_counts))
    hot_probes = matched_probes.filter(col("rivals") > max_candidates)
    regular_probes = matched_probes.filter(
        col("rivals") <= max_candidates
    ).withColumnRenamed("block", "sought_in")
    pairs = _join_on_signature(candidates, regular_probes).filter("block = sought_in")
    if not hot_probes.isEmpty():
        hot_candidates = _join_on_signature(
            candidates, _distinct_signatures(hot_probes)
        )
        pairs = pairs.unionByName(
            _match_by_deletion(hot_probes, hot_candidates), allowMissingColumns=True
        )
    return (
        pairs.withColumn("distance", levenshtein("probe", "text", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("block", "probe")
        .agg(F.min(struct("distance", "match")).alias("nearest"))
        .select("block", "probe", "nearest.*")
    )


def _explode_signatures(
    df: DataFrame, text_col: str, variants: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Explode each row into one row per segment variant, with that variant's ``signature``."""
    variant = expr(f"inline(array({', '.join(map(str, variants))}))")
    first, second = col("first"), col("second")
    first_delta = col("grew_first")
    total_delta = col("grew_first") + col("grew_second")
    reference_length = col("length") - total_delta

    def get_offset(segment: Column) -> Column:
        return floor(segment * reference_length / NUM_SEGMENTS).cast("int")

    prefix = substring(text_col, 1, get_offset(first))
    middle_length = get_offset(second) - get_offset(first + 1)
    middle = substring(text_col, get_offset(first + 1) + first_delta + 1, middle_length)
    suffix = substring(
        text_col, get_offset(second + 1) + total_delta + 1, col("length")
    )
    signature = xxhash64(
        "block", reference_length, first, second, prefix, middle, suffix
    )
    return (
        repartition_if_needed(df, REPARTITION_THRESHOLD_BYTES)
        .withColumn("length", F.length(text_col))
        .select("*", variant.alias("first", "second", "grew_first", "grew_second"))
        .filter(reference_length >= 0)
        .select(*df.columns, signature.alias("signature"))
    )


def _distinct_signatures(df: DataFrame) -> DataFrame:
    return df.select("signature").distinct()


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    return skew_join_materialized(
        left, right, ["signature"], "inner", spread_by=left.columns
    )


def _match_by_deletion(probes: DataFrame, reference: DataFrame) -> DataFrame:
    """Join each probe to the preferred matching reference string per pair of deleted positions."""
    reference_variants = (
        _generate_deletion_variants(reference.select("block", "text", "match"), "text")
        .groupBy("rest", "block", "first", "second")
        .agg(F.min(struct("match", "text")).alias("preferred"))
        # Spark's size estimates ignore the rows added by explode, so prevent a broadcast join.
        .hint("merge")
    )
    probe_variants = _generate_deletion_variants(
        probes.select("block", "probe"), "probe"
    )
    pairs = skew_join(
        probe_variants,
        reference_variants,
        ["rest", "block"],
        "inner",
        spread_by=["probe"],
    )
    return pairs.select("block", "probe", "preferred.*")


def _generate_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each distinct row into variants (``rest``) with up to two characters deleted.

    Positions 0 and ``length + 1`` are outside the string and delete nothing.
    """
    first = col("first")
    second = col("second")
    length = F.length(text_col)
    variant = concat(
        substring(text_col, 1, first - 1),
        substring(text_col, first + 1, second - first - 1),
        substring(text_col, second + 1, length),
    )
    return (
        # An explicit partition count stops AQE from coalescing the small input before the explode.
        df.repartition(get_core_count(df), text_col)
        .distinct()
        .withColumn("first", explode(sequence(lit(0), length)))
        .withColumn("second", explode(sequence(first + 1, length + 1)))
        .withColumn("rest", variant)
    )
