"""Algorithms on co-membership graphs, where two members are adjacent if they share a group.

A group of n members implies n(n-1)/2 edges, so these operators work on the groups and never build
the edge list. *Groups* have one row per ``group`` with an array of its distinct ``members``.
*Memberships* have one row per ``group`` and ``member``, with the group's ``size``. A member may
belong to any fraction of the groups. Both inputs are read repeatedly and should be materialized.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    explode,
    inline,
    lit,
    transform,
    zip_with,
)

from martflow.operators.blocks import in_blocks
from martflow.operators.joins import repeated_skew_join
from martflow.sources.scratch import materialize

CHECKPOINT_INTERVAL = 5
LEVELS_PER_MERGE = 32


def get_memberships(groups: DataFrame) -> DataFrame:
    """Explode groups into one row per ``group`` and ``member``, with the group's ``size``."""
    # Compute the size first so the whole array isn't copied into every exploded row.
    with_size = groups.withColumn("size", array_size("members"))
    return with_size.select("group", "size", explode("members").alias("member"))


def shortest_path_lengths(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member`` and its ``steps`` from the nearest source, or null if unreachable.

    Runs a breadth-first search that materializes only each level's new groups and members. Anything
    a level reaches is either new or from the previous level, so no full visited set is needed.
    """
    memberships = get_memberships(groups)
    frontier = materialize(sources.select("member"))
    frontier_groups = groups.select("group").limit(0)
    distances = [memberships.selectExpr("member", "int(NULL) AS steps")]
    levels = []
    with _prepare_member_join(memberships, "left_semi") as join_memberships:
        for depth in count():
            if frontier.isEmpty():
                break
            levels.append(frontier.withColumn("steps", lit(depth)))
            if len(levels) == LEVELS_PER_MERGE:
                distances.append(materialize(reduce(DataFrame.union, levels)))
                levels = []
            frontier_groups = materialize(
                join_memberships(frontier).select("group").subtract(frontier_groups)
            )
            neighbours = get_memberships(
                groups.join(frontier_groups, "group", "left_semi")
            ).select("member")
            frontier = materialize(
                neighbours.distinct().join(frontier, "member", "anti")
            )
    by_member = reduce(DataFrame.union, distances + levels).groupBy("member")
    return by_member.agg(F.min("steps").alias("steps"))


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``member`` and its PageRank ``score``, weighting edges by shared group count.

    From each of its groups a member receives the sum of all contributions, minus its own. An
    iteration therefore shuffles at most two numbers per membership, and no ids. Isolated members
    are omitted.
    """
    with in_blocks(memberships.filter("size > 1")) as blocks:
        uniform_score = 1 / (
            blocks.members.agg(F.sum(array_size("members"))).first()[0] or 1
        )
        contributions = zip_with(
            "scores", "members.weight", lambda score, weight: score / weight
        )
        new_scores = transform(
            "totals", lambda total: (1 - damping) * uniform_score + damping * total
        )

        initial_scores = array_repeat(lit(uniform_score), array_size("members"))
        scored = blocks.members.withColumn("scores", initial_scores)
        for iteration in range(1, iterations + 1):
            messages = blocks.send(scored, contributions)
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                messages = materialize(messages)
            scored = blocks.receive(messages).withColumn("scores", new_scores)
        scores = scored.select(inline(arrays_zip("members.member", "scores")))
        return materialize(scores.toDF("member", "score"))


def _prepare_member_join(memberships: DataFrame, how: str) -> AbstractContextManager:
    """Prepare a reusable join on ``member`` that shuffles the memberships only once."""
    pairs = memberships.select("group", "member")
    return repeated_skew_join(pairs, ["member"], how, spread_by=["group"])
